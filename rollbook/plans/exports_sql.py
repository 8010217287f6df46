"""DuckDB SQL queries that reproduce the contents of the exported files."""

from rollbook.plans.common_sql import DATED_ATTENDANCE
from rollbook.plans.report_sql import REPORT, REPORT_COLUMNS, scheduled_runs_cte

_NUMBERED = f"""{scheduled_runs_cte()}, {REPORT},
numbered AS (
    SELECT row_number() OVER (ORDER BY num_class_abs, sc, student_no, id NULLS FIRST,
                              ln NULLS FIRST, fn NULLS FIRST, cl NULLS FIRST) - 1 AS row_no,
        {REPORT_COLUMNS}
    FROM report)"""

_NUMBERS = [
    "sc",
    "id",
    "cl",
    "num_all_day_abs",
    "num_days_avg_miss",
    "stumiss_width",
    "avgmiss_width",
]
_CSV_COLUMNS = ", ".join(
    (
        column
        if column in _NUMBERS
        else f"nullif({column}, '') AS {column.replace('_al', '_aL')}"
    )
    for column in REPORT_COLUMNS.split(", ")
)

NUMBERED_REPORT = f"WITH {_NUMBERED} SELECT * FROM numbered"

REPORT_HEAD = (
    f"WITH {_NUMBERED} SELECT * EXCLUDE (row_no) FROM numbered WHERE row_no < 5"
)

REPORT_CSV = f"WITH {_NUMBERED} SELECT row_no, {_CSV_COLUMNS} FROM numbered"

REPORT_PREVIEW = f"{REPORT_CSV} WHERE row_no < 5"

STUDENT_HISTORIES = f"""
WITH {DATED_ATTENDANCE},
records AS (SELECT * FROM students WHERE deleted = 0 AND student_id IS NOT NULL),
stays AS (
    SELECT student_id, list(DISTINCT school_id ORDER BY school_id) AS school_ids
    FROM records WHERE school_id IS NOT NULL AND student_no IS NOT NULL GROUP BY ALL),
marked AS (
    SELECT student_id,
        list(struct_pack(att_date, school_id, code) ORDER BY att_date, school_id, code) AS marks
    FROM (SELECT DISTINCT student_id, att_date, school_id, upper(rtrim(all_day, ' ')) AS code
          FROM records JOIN dated USING (school_id, student_no) WHERE rtrim(all_day, ' ') <> '')
    GROUP BY ALL)
SELECT student_id, coalesce(school_ids, []) AS school_ids, coalesce(marks, []) AS marks,
    CAST(coalesce(len(marks), 0) AS INT) AS mark_count
FROM (SELECT DISTINCT student_id FROM records)
LEFT JOIN stays USING (student_id) LEFT JOIN marked USING (student_id)"""
