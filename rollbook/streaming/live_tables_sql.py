"""DuckDB reference queries for the live tables after the stream has processed all input."""

from rollbook.plans.common_sql import (
    DATED_ATTENDANCE,
    RUN_DATE,
    VERSIONS,
    absent_predicate,
)
from rollbook.plans.report_sql import REPORT_DAYS

CLEAN_ATTENDANCE = """
SELECT DISTINCT entry_id, school_id, student_no, day_no, att_date,
    nullif(upper(rtrim(COLUMNS('^(all_day|p[0-6])$'), ' ')), ''), deleted, recorded_at,
    CAST(recorded_at AS DATE) - att_date > 7 AS is_late
FROM attendance"""

DAILY_COUNTS = f"""
WITH {DATED_ATTENDANCE}
SELECT school_id, att_date, upper(rtrim(all_day, ' ')) AS code, count(DISTINCT student_no) AS students,
    max(recorded_at) AS last_recorded
FROM dated WHERE rtrim(all_day, ' ') <> '' GROUP BY ALL"""

_MISSED_PERIODS = " + ".join(
    f"CAST({absent_predicate(f'p{p}', 'E', 'M')} AS INT)" for p in range(1, 7)
)

ABSENCE_TOTALS = f"""
WITH {VERSIONS},
judged AS (
    SELECT *, {absent_predicate("all_day", "N")} AS all_day_missed, {_MISSED_PERIODS} AS periods_missed
    FROM newest_versions a)
SELECT school_id, student_no, count(*) FILTER (deleted = 0 AND all_day_missed) AS all_day_absences,
    CAST(coalesce(sum(periods_missed) FILTER (deleted = 0), 0) AS BIGINT) AS period_absences,
    count(*) FILTER (deleted = 0) AS marked_days
FROM judged GROUP BY ALL"""

_DAY_CODE_COLUMNS = ", ".join(
    f"coalesce(max(upper(rtrim(all_day, ' '))) FILTER (report_day = {day} AND deleted = 0), '') AS d{day}_code"
    for day in range(1, 6)
)

WEEK_GRID = f"""
WITH runs AS (SELECT {RUN_DATE} AS run_date), {REPORT_DAYS},
newest AS (
    SELECT * FROM attendance JOIN report_days ON att_date = cal_date
    WHERE school_id IS NOT NULL AND student_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school_id, student_no, att_date
                               ORDER BY recorded_at DESC, entry_id DESC) = 1)
SELECT school_id, student_no, {_DAY_CODE_COLUMNS} FROM newest GROUP BY ALL"""
