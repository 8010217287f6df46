"""DuckDB reference query for the default ad hoc statement."""

from rollbook.plans.common_sql import RUN_DATE

ENTERED_STUDENTS = f"""
SELECT student_id, school_id, student_no, grade, enter_date FROM students WHERE enter_date <= {RUN_DATE}"""
