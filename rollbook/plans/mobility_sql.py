"""DuckDB SQL equivalents of the enrollment jobs."""

from rollbook.plans.common_sql import (
    ABSENCES,
    CURRENT_ENROLLMENTS,
    CURRENT_YEAR,
    RUN_DATE,
    SCHOOL_DATES,
)

ENROLLMENT_SPANS = f"""
SELECT student_id, school_id, student_no, min(enter_date) AS first_entry,
    first(leave_date ORDER BY leave_date DESC NULLS FIRST) AS last_exit,
    count(*) FILTER (leave_date IS NULL) AS open_rows, count(leave_date) AS closed_rows
FROM enrollments WHERE school_year = {CURRENT_YEAR} GROUP BY ALL"""

_COVERED_DATES = f"""{CURRENT_ENROLLMENTS},
covered AS (
    SELECT student_id, school_id, student_no, enter_date, coalesce(leave_date, {RUN_DATE}) AS until,
        CAST(unnest(generate_series(enter_date, until, INTERVAL 1 DAY)) AS DATE) AS day
    FROM current_enrollments WHERE school_id IS NOT NULL)"""

MERGED_ENROLLMENTS = f"""
WITH {_COVERED_DATES},
islands AS (
    SELECT *, day - CAST(dense_rank() OVER (PARTITION BY school_id, student_no ORDER BY day) AS INT)
        AS island
    FROM covered WHERE student_no IS NOT NULL)
SELECT school_id, student_no, min(day) AS from_date, max(day) AS to_date,
    count(DISTINCT (enter_date, until)) AS intervals
FROM islands GROUP BY school_id, student_no, island"""

CONCURRENT_ENROLLMENTS = f"""
WITH {_COVERED_DATES}, days AS (SELECT DISTINCT student_id, school_id, day FROM covered)
SELECT student_id, a.school_id AS school_a, b.school_id AS school_b, min(day) AS first_shared,
    max(day) AS last_shared, count(*) AS shared_days
FROM days a JOIN days b USING (student_id, day) WHERE a.school_id < b.school_id GROUP BY ALL"""

STUDENT_TRANSFERS = f"""
WITH {CURRENT_ENROLLMENTS}
SELECT student_id, lag(school_id) OVER in_order AS from_school, school_id AS to_school,
    lag(leave_date) OVER in_order AS left_on, enter_date AS entered_on,
    CAST(entered_on - left_on - 1 AS INT) AS gap_days
FROM (SELECT DISTINCT student_id, school_id, enter_date, leave_date FROM current_enrollments
      WHERE student_id IS NOT NULL AND school_id IS NOT NULL AND enter_date IS NOT NULL)
WINDOW in_order AS (PARTITION BY student_id ORDER BY enter_date, school_id, leave_date NULLS LAST)
QUALIFY from_school <> to_school"""

YEAR_TO_YEAR_FLOWS = """
WITH placed AS (
    SELECT student_id, school_year, school_id FROM enrollments
    WHERE deleted = 0 AND student_id IS NOT NULL AND school_id IS NOT NULL AND school_year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id, school_year
                               ORDER BY enter_date DESC NULLS LAST, school_id) = 1)
SELECT a.school_year, a.school_id AS from_school, b.school_id AS to_school, count(*) AS students,
    count(*) / sum(count(*)) OVER (PARTITION BY a.school_year, a.school_id) AS share
FROM placed a LEFT JOIN placed b ON b.student_id = a.student_id AND b.school_year = a.school_year + 1
WHERE a.school_year < (SELECT max(school_year) FROM placed)
GROUP BY a.school_year, a.school_id, b.school_id"""

DISTRICT_ABSENCE_TOTALS = f"""
WITH {CURRENT_ENROLLMENTS}, {SCHOOL_DATES}, {ABSENCES}
SELECT student_id, count(DISTINCT e.school_id) AS school_count,
    count(DISTINCT cal_date) AS enrolled_days, count(DISTINCT att_date) AS absent_days,
    absent_days / enrolled_days AS absence_rate
FROM current_enrollments e
JOIN school_dates d ON d.school_id = e.school_id
    AND cal_date BETWEEN enter_date AND coalesce(leave_date, {RUN_DATE})
LEFT JOIN absences a ON a.school_id = e.school_id AND a.student_no = e.student_no AND att_date = cal_date
WHERE student_id IS NOT NULL AND e.student_no IS NOT NULL AND cal_date <= {RUN_DATE}
GROUP BY student_id"""
