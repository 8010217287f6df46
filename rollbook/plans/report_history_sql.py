"""DuckDB SQL equivalents of the counts snapshot and report history jobs."""

from rollbook.plans.common_sql import RUN_DATE
from rollbook.plans.report_sql import (
    COMPARISON,
    COUNT_COLUMNS,
    COUNTS,
    scheduled_runs_cte,
)

COUNTS_SNAPSHOT = f"""
WITH runs AS (
    SELECT max(run_date) AS run_date, school_id, '' AS layout
    FROM (SELECT {RUN_DATE} - 7 AS run_date, school_id FROM students
          UNION SELECT d, school_id FROM (VALUES ({RUN_DATE}), ({RUN_DATE} + 1)) dates(d)
                JOIN cohort_schedule ON weekday = isodow(d) - 1)
    GROUP BY school_id),
{COUNTS}
SELECT run_date, {COUNT_COLUMNS} FROM counts"""

REPORT_HISTORY_BY_SCHOOL = f"""
WITH {scheduled_runs_cte("DATE '2023-08-14'", "DATE '2024-05-31'")}, {COMPARISON}
SELECT run_date, sc, count(*) AS students, CAST(sum(a) AS BIGINT) AS total_absences,
    num_days_avg_miss,
    count(*) FILTER (abs_graph_bg = 'greenbar') AS green,
    count(*) FILTER (abs_graph_bg = 'yellowbar') AS yellow,
    count(*) FILTER (abs_graph_bg = 'redbar') AS red
FROM comparison GROUP BY ALL"""
