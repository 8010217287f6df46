"""DuckDB SQL equivalents of the published reports."""

from rollbook.plans.common_sql import RUN_DATE
from rollbook.plans.report_sql import COMPARISON_COLUMNS, GRID, comparison_cte


def report_summaries_sql(runs_cte: str, partition_by: str = "run_date") -> str:
    """Build the comparison and legend query for ``runs_cte``, with one median per ``partition_by`` group."""
    return f"""
WITH {runs_cte}, {comparison_cte(partition_by)}, {GRID}
SELECT run_date, {COMPARISON_COLUMNS}, coalesce(codes_used, '') AS codes_used
FROM comparison LEFT JOIN legend USING (run_date, sc, id)"""


_LAST_PUBLICATIONS = f"""runs AS (
    SELECT DISTINCT {RUN_DATE} + if(school_id IN (11, 12, 16), 2, 0) AS run_date, school_id, '' AS layout
    FROM students)"""

REPUBLISHED_REPORTS = report_summaries_sql(_LAST_PUBLICATIONS, "school_id")
