"""DuckDB SQL equivalents of the data quality checks."""

from rollbook.plans.common_sql import (
    CURRENT_ENROLLMENTS,
    LEDGER,
    RUN_DATE,
    SCHOOL_DATES,
    unpivot_cells_sql,
)
from rollbook.plans.report_sql import COUNTS, WEEK, all_school_runs_cte

_KEYS = {
    "students": ["school_id", "student_no"],
    "contacts": ["student_id", "upper(rtrim(email, ' '))"],
    "enrollments": ["school_id", "student_no", "school_year", "enter_date"],
    "attendance": ["school_id", "student_no", "day_no"],
    "calendar": ["school_id", "day_no"],
    "absence_codes": ["school_id", "upper(rtrim(code, ' '))"],
    "schools": ["school_id"],
    "staff": ["school_id", "staff_no"],
    "code_lookup": [
        "upper(rtrim(table_code, ' '))",
        "upper(rtrim(field_code, ' '))",
        "upper(rtrim(code, ' '))",
    ],
}


def _key_audit_sql(table: str, keys: list[str]) -> str:
    has_complete_key = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS total_rows,
    (SELECT count(*) FROM {table} WHERE NOT ({has_complete_key})) AS null_key_rows,
    count(*) FILTER (n > 1) AS repeated_keys, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS surplus_rows,
    (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
        AS exact_repeats
FROM (SELECT count(*) AS n FROM {table} WHERE {has_complete_key} GROUP BY {", ".join(keys)})"""


SOURCE_KEY_AUDIT = " UNION ALL ".join(
    _key_audit_sql(table, keys) for table, keys in _KEYS.items()
)

ORPHAN_MARKS = f"""
WITH {CURRENT_ENROLLMENTS}, {SCHOOL_DATES},
judged AS (
    SELECT DISTINCT entry_id, school_id, student_no, att_date, CASE
        WHEN school_id IS NULL OR student_no IS NULL OR att_date IS NULL THEN 'missing_key'
        WHEN NOT EXISTS (FROM students s WHERE s.deleted = 0 AND s.school_id = a.school_id
                             AND s.student_no = a.student_no) THEN 'unknown_student'
        WHEN NOT EXISTS (FROM school_dates d WHERE d.school_id = a.school_id
                             AND cal_date = att_date) THEN 'not_school_day'
        WHEN NOT EXISTS (FROM current_enrollments e
                         WHERE e.school_id = a.school_id AND e.student_no = a.student_no
                             AND att_date BETWEEN enter_date AND coalesce(leave_date, {RUN_DATE}))
            THEN 'not_enrolled' END AS reason
    FROM attendance a WHERE deleted = 0)
SELECT * FROM judged WHERE reason IS NOT NULL"""

REPORT_OVERCOUNT_AUDIT = f"""
WITH {all_school_runs_cte()}, {COUNTS}, {LEDGER}
SELECT DISTINCT school_id, student_no, num_all_day_abs AS reported,
    coalesce(t.absent_days, 0) AS absent_days, num_all_day_abs - coalesce(t.absent_days, 0) AS excess
FROM counts LEFT JOIN totals t USING (school_id, student_no) WHERE excess <> 0"""

STORED_TOTALS_RECONCILIATION = f"""
WITH {LEDGER},
compared AS (
    SELECT school_id, student_no, max(days_enrolled) AS stored_enrolled,
        max(days_absent) AS stored_absent, coalesce(max(enrolled_days), 0) AS enrolled_days,
        coalesce(max(absent_days), 0) AS absent_days
    FROM students LEFT JOIN totals USING (school_id, student_no)
    WHERE deleted = 0 AND school_id IS NOT NULL AND student_no IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN stored_enrolled IS NULL OR stored_absent IS NULL THEN 'no_counter'
               WHEN stored_enrolled <> enrolled_days THEN 'enrolled_differs'
               WHEN stored_absent <> absent_days THEN 'absent_differs' ELSE 'agrees' END AS status
FROM compared"""

CODE_DEFINITION_CONFLICTS = f"""
WITH saves AS (SELECT DISTINCT * FROM attendance WHERE deleted = 0 AND school_id IS NOT NULL),
in_use AS (
    SELECT school_id, upper(rtrim(cell, ' ')) AS code, count(*) AS marks,
        count(DISTINCT student_no) AS students
    FROM ({unpivot_cells_sql("saves")}) WHERE rtrim(cell, ' ') <> '' GROUP BY ALL),
by_school AS (
    SELECT school_id, upper(rtrim(code, ' ')) AS code, bool_or(attended IS NOT DISTINCT FROM 0) AS school
    FROM absence_codes GROUP BY ALL),
by_sheet AS (
    SELECT upper(rtrim(code, ' ')) AS code, arg_min(attended IS NOT DISTINCT FROM 0, sheet_row) AS sheet
    FROM code_map GROUP BY ALL)
SELECT school_id, code,
    CASE WHEN school IS NULL AND sheet IS NULL THEN 'undefined' WHEN school IS NULL THEN 'not_in_school'
         WHEN sheet IS NULL THEN 'not_in_map' WHEN school <> sheet THEN 'disagree' END AS problem,
    marks, students
FROM in_use LEFT JOIN by_school USING (school_id, code) LEFT JOIN by_sheet USING (code)
WHERE problem IS NOT NULL"""

REPORT_GRID_AUDIT = f"""
WITH {all_school_runs_cte()}, {WEEK},
stays AS (SELECT DISTINCT school_id, student_id, student_no FROM students WHERE deleted = 0 AND student_id IS NOT NULL),
last_rows AS (
    SELECT * FROM attendance JOIN stays USING (school_id, student_no) JOIN report_days ON att_date = cal_date
    QUALIFY row_number() OVER (PARTITION BY school_id, student_id, att_date
                               ORDER BY recorded_at DESC, entry_id DESC) = 1),
on_record AS (
    SELECT school_id AS sc, student_id AS id, report_day, CAST(replace(slot, 'AL', '0') AS INT) AS slot, cell
    FROM ({unpivot_cells_sql("last_rows")}) WHERE deleted = 0),
in_grid AS (SELECT * FROM week SEMI JOIN stays ON sc = school_id AND id = student_id)
SELECT sc, id, report_day, slot,
    coalesce(upper(rtrim(code, ' ')), '') AS shown_code, coalesce(upper(rtrim(cell, ' ')), '') AS current_code,
    CASE WHEN shown_code = '' THEN 'not_shown' WHEN current_code = '' THEN 'not_on_record'
         ELSE 'other_code' END AS problem
FROM in_grid FULL JOIN on_record USING (sc, id, report_day, slot) WHERE shown_code <> current_code"""
