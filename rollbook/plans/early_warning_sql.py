"""DuckDB SQL equivalents of the early-warning jobs."""

from rollbook.plans.common_sql import (
    ABSENCES,
    DATED_ATTENDANCE,
    LEDGER,
    RUN_DATE,
    SCHOOL_DATES,
    unpivot_cells_sql,
)

ABSENCE_STREAKS = f"""
WITH {LEDGER},
islands AS (
    SELECT *, max(cal_date) OVER (PARTITION BY school_id, student_no) AS last_day,
        row_number() OVER (PARTITION BY school_id, student_no ORDER BY cal_date)
            - row_number() OVER (PARTITION BY school_id, student_no, absent ORDER BY cal_date) AS island
    FROM ledger)
SELECT school_id, student_no, min(cal_date) AS first_date, max(cal_date) AS last_date,
    count(*) AS absent_days, max(cal_date) = max(last_day) AS ongoing
FROM islands WHERE absent GROUP BY school_id, student_no, island HAVING count(*) >= 3"""

ROLLING_ABSENCE_PEAK = f"""
WITH {ABSENCES},
stretches AS (
    SELECT school_id, student_no, a.att_date, count(*) AS missed
    FROM absences a JOIN absences b USING (school_id, student_no)
    WHERE a.att_date <= {RUN_DATE} AND b.att_date BETWEEN a.att_date - 29 AND a.att_date GROUP BY ALL)
SELECT school_id, student_no, max(missed) AS peak_absences,
    first(att_date ORDER BY missed DESC, att_date) AS peak_end,
    count(*) FILTER (att_date >= {RUN_DATE} - 29) AS recent_absences, count(*) AS total_absences
FROM stretches GROUP BY ALL"""

TRUANCY_MILESTONES = f"""
WITH {DATED_ATTENDANCE},
sheet AS (
    SELECT * FROM code_map
    QUALIFY row_number() OVER (PARTITION BY upper(rtrim(code, ' ')) ORDER BY sheet_row) = 1),
days AS (
    SELECT DISTINCT school_id, student_no, att_date,
        dense_rank() OVER (PARTITION BY school_id, student_no ORDER BY att_date) AS nth
    FROM ({unpivot_cells_sql("dated")}) JOIN sheet ON upper(rtrim(code, ' ')) = upper(rtrim(cell, ' '))
    WHERE attended = 0 AND code_type = 1 AND att_date <= {RUN_DATE})
SELECT school_id, student_no, count(*) AS unexcused_days, max(att_date) FILTER (nth = 3) AS third_on,
    max(att_date) FILTER (nth = 6) AS sixth_on, max(att_date) FILTER (nth = 9) AS ninth_on
FROM days GROUP BY ALL HAVING count(*) >= 3"""

ABSENCE_SPIKE_DAYS = f"""
WITH {SCHOOL_DATES}, {ABSENCES},
daily AS (
    SELECT d.school_id, cal_date, count(student_no) AS n
    FROM school_dates d LEFT JOIN absences a ON a.school_id = d.school_id AND att_date = cal_date
    WHERE cal_date <= {RUN_DATE} GROUP BY ALL),
with_baseline AS (
    SELECT *, avg(n) OVER earlier AS baseline_mean, stddev_pop(n) OVER earlier AS baseline_sd,
        sum(n) OVER earlier AS total, sum(n * n) OVER earlier AS squares
    FROM daily
    WINDOW earlier AS (PARTITION BY school_id ORDER BY cal_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 20)
SELECT school_id, cal_date, n AS absences, baseline_mean, baseline_sd,
    n >= 3 AND 20 * n > total
        AND (20 * n - total) * (20 * n - total) > 9 * (20 * squares - total * total) AS is_spike
FROM with_baseline"""
