"""DuckDB SQL equivalent of the code sheet validation."""

from rollbook.plans.common_sql import unpivot_cells_sql


def validated_lines_sql(attendance_table: str) -> str:
    """Build a query for the ``code_map`` rows with their status and usage count in ``attendance_table``."""
    return f"""
SELECT sheet_row, code, title, attended, code_type,
    CASE WHEN code IS NULL OR code = ' ' THEN 'no_code'
         WHEN EXISTS (FROM code_map m WHERE m.code = l.code AND m.sheet_row < l.sheet_row) THEN 'shadowed'
         WHEN title IS NULL OR attended IS NULL OR code_type IS NULL THEN 'incomplete'
         ELSE 'ok' END AS status,
    if(code <> ' ' AND sheet_row = min(sheet_row) OVER (PARTITION BY code), coalesce(uses, 0), 0) AS marks
FROM (SELECT * REPLACE (nullif(code, '') AS code, nullif(title, '') AS title) FROM code_map) l
LEFT JOIN (SELECT cell AS code, count(*) AS uses FROM ({unpivot_cells_sql(attendance_table)}) GROUP BY ALL) USING (code)"""
