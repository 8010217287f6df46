"""DuckDB SQL for the adjusted absence rates, fitted on one row per student and day."""

from rollbook.plans.common_sql import LEDGER

_ITERATION_CTES = ",".join(
    f"""
rates_{step} AS MATERIALIZED (
    SELECT school_id, student_no, coalesce(count(*) FILTER (absent) / nullif(sum(factor), 0), 0) AS rate
    FROM ledger JOIN factors_{step - 1} USING (school_id, cal_date) GROUP BY ALL),
factors_{step} AS (
    SELECT school_id, cal_date, coalesce(count(*) FILTER (absent) / nullif(sum(rate), 0), 0) AS factor
    FROM ledger JOIN rates_{step} USING (school_id, student_no) GROUP BY ALL)"""
    for step in range(1, 11)
)

ADJUSTED_ABSENCE_RATES = f"""
WITH {LEDGER},
factors_0 AS (SELECT school_id, cal_date, CAST(1 AS DOUBLE) AS factor FROM school_dates),
{_ITERATION_CTES}
SELECT school_id, student_no, rates_1.rate AS raw_rate, rates_10.rate AS adjusted_rate
FROM rates_1 JOIN rates_10 USING (school_id, student_no)"""
