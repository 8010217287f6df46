"""Trace views that expose each step of the weekly report, for debugging a student's message.

Each view applies one of the report's own rules or operators and returns its input and output.
By default, cohort views cover the schools scheduled on the run date and other views cover all schools.
Pass ``schools`` to override this. Filter a view by student to trace a single case.
"""
