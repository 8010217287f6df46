"""DuckDB SQL equivalents of the attendance rate jobs."""

from rollbook.plans.common_sql import LEDGER, unpivot_cells_sql

STUDENT_DAY_LEDGER = f"""
WITH {LEDGER},
tardies AS (
    SELECT DISTINCT school_id, student_no, att_date AS cal_date, true AS late
    FROM ({unpivot_cells_sql("dated")}) WHERE upper(rtrim(cell, ' ')) = 'T')
SELECT school_id, student_no, cal_date, absent, late IS NOT NULL AS tardy,
    count(*) FILTER (absent) OVER (PARTITION BY school_id, student_no ORDER BY cal_date)
        AS absences_to_date
FROM ledger LEFT JOIN tardies USING (school_id, student_no, cal_date)"""

CHRONIC_ABSENCE_TIERS = f"""
WITH {LEDGER}
SELECT *, absent_days / enrolled_days AS absence_rate,
    CASE WHEN absent_days = 0 THEN 'perfect'
         WHEN absent_days * 20 < enrolled_days THEN 'satisfactory'
         WHEN absent_days * 10 < enrolled_days THEN 'at_risk'
         WHEN absent_days * 5 < enrolled_days THEN 'chronic' ELSE 'severe' END AS tier
FROM totals"""

DAILY_ATTENDANCE_RATES = f"""
WITH {LEDGER},
daily AS (
    SELECT school_id, cal_date, count(*) AS enrolled, count(*) FILTER (absent) AS absent
    FROM ledger GROUP BY ALL)
SELECT *, 1 - absent / enrolled AS attendance_rate,
    1 - sum(absent) OVER five_days / sum(enrolled) OVER five_days AS rate_5_days,
    1 - sum(absent) OVER so_far / sum(enrolled) OVER so_far AS rate_to_date
FROM daily
WINDOW so_far AS (PARTITION BY school_id ORDER BY cal_date),
    five_days AS (PARTITION BY school_id ORDER BY cal_date ROWS 4 PRECEDING)"""

MONTHLY_ATTENDANCE_ROLLUP = f"""
WITH {LEDGER},
grades AS (SELECT school_id, student_no, max(grade) AS grade FROM students WHERE deleted = 0 GROUP BY ALL),
days AS (
    SELECT *, CAST(date_trunc('month', cal_date) AS DATE) AS month_start
    FROM ledger LEFT JOIN grades USING (school_id, student_no))
SELECT CAST(grouping(school_id, grade, month_start) AS INT) AS grain, school_id, grade, month_start,
    count(DISTINCT (school_id, student_no)) AS students, count(*) AS enrolled_days,
    count(*) FILTER (absent) AS absent_days, absent_days / enrolled_days AS absence_rate
FROM days GROUP BY CUBE (school_id, grade, month_start) HAVING count(*) > 0"""

LANGUAGE_GROUP_ABSENCE = f"""
WITH {LEDGER},
languages AS (
    SELECT school_id, student_no, min(trim(home_lang, ' ')) AS home_lang
    FROM students WHERE deleted = 0 AND trim(home_lang, ' ') <> '' GROUP BY ALL),
school_rates AS (SELECT school_id, avg(CAST(absent AS INT)) AS school_rate FROM ledger GROUP BY ALL)
SELECT home_lang, count(DISTINCT (school_id, student_no)) AS students, count(*) AS enrolled_days,
    count(*) FILTER (absent) AS absent_days, fsum(school_rate) AS expected_days,
    absent_days / nullif(expected_days, 0) AS absence_ratio
FROM ledger JOIN school_rates USING (school_id) LEFT JOIN languages USING (school_id, student_no)
GROUP BY home_lang"""

BREAK_ADJACENT_ABSENCE = f"""
WITH {LEDGER},
kinds AS (
    SELECT *, CASE WHEN lead(cal_date) OVER by_date - cal_date >= 4 THEN 'before_break'
                   WHEN cal_date - lag(cal_date) OVER by_date >= 4 THEN 'after_break'
                   ELSE 'ordinary' END AS day_kind
    FROM school_dates WINDOW by_date AS (PARTITION BY school_id ORDER BY cal_date))
SELECT school_id, day_kind, count(*) AS enrolled_days, count(*) FILTER (absent) AS absent_days,
    absent_days / enrolled_days AS absence_rate
FROM ledger JOIN kinds USING (school_id, cal_date) GROUP BY school_id, day_kind"""
