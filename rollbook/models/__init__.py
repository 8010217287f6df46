"""Jobs that fit a statistical model and score students, schools or staff with it."""
