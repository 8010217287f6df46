"""DuckDB SQL for the attendance grid trace views."""

from rollbook.plans.common_sql import DATED_ATTENDANCE, unpivot_cells_sql
from rollbook.plans.mobility_sql import ENROLLMENT_SPANS
from rollbook.plans.report_sql import (
    GRID,
    GRID_CELLS,
    STUDENT_SCHOOL_COUNTS,
    all_school_runs_cte,
    period_flag,
    scheduled_runs_cte,
)
from rollbook.sources.code_sheet_sql import validated_lines_sql

_BASE_CTES = f"""
WITH {all_school_runs_cte()}, {GRID}, {DATED_ATTENDANCE},
recent_saves AS (SELECT dated.*, report_day FROM dated JOIN report_days ON att_date = cal_date)"""

_CODE_COLUMNS = "all_day, p0, p1, p2, p3, p4, p5, p6"
_SELECT_RECORDS = f"{_BASE_CTES} SELECT student_id, school_id, student_no"
_SELECT_STUDENTS = f"{_BASE_CTES} SELECT sc AS school_id, id AS student_id"
_SELECT_CELLS = f"{_SELECT_STUDENTS}, report_day, slot, code"

REPORT_DAY_SAVES = f"{_BASE_CTES} SELECT entry_id, school_id, student_no, att_date, {_CODE_COLUMNS} FROM recent_saves"

SAVES_PER_REPORT_DAY = f"""{_BASE_CTES}
SELECT school_id, report_day, att_date, count(*) AS saves FROM recent_saves GROUP BY ALL"""

RECORD_DAYS = f"""{_SELECT_RECORDS}, cal_date, day_no, holiday
FROM students JOIN runs USING (school_id) JOIN calendar USING (school_id)
JOIN report_days USING (run_date, cal_date)"""

STAY_SPANS = f"{_SELECT_RECORDS}, first_entry, last_exit FROM ({ENROLLMENT_SPANS})"

DAYS_SINCE_ENTRY = f"{_SELECT_RECORDS}, first_entry, cal_date FROM student_days"

DAY_HEADINGS = f"""{_SELECT_RECORDS}, report_day, day_label AS heading
FROM student_days JOIN report_days USING (run_date, report_day)"""

PERIODS_MET = f"{_SELECT_RECORDS}, cal_date, bell, {', '.join(map(period_flag, range(7)))} FROM student_days"

MARKS_BY_DAY_NUMBER = (
    f"{_SELECT_RECORDS}, cal_date, day_no, {_CODE_COLUMNS} FROM recent"
)

MARKS_BY_DATE = f"""
WITH {all_school_runs_cte()}, {STUDENT_SCHOOL_COUNTS}, {DATED_ATTENDANCE}
SELECT school_id, student_no, att_date, slot, code
FROM (SELECT DISTINCT school_id, student_no, att_date FROM covered_days)
LEFT JOIN (SELECT DISTINCT school_id, student_no, att_date, slot, upper(rtrim(cell, ' ')) AS code
           FROM ({unpivot_cells_sql("dated")}) WHERE rtrim(cell, ' ') <> '')
    USING (school_id, student_no, att_date)"""

CHOSEN_ROWS = f"{_BASE_CTES} SELECT school_id, student_id, report_day, {_CODE_COLUMNS} FROM shown WHERE saved"

GRID_MARKS = f"{_SELECT_CELLS} FROM week"

SLOT_NAMES = f"{_SELECT_CELLS}, ['AL', '1', '2', '3', '4', '5', '6'][slot + 1] AS slot_name FROM week"

SHEET_LINES = f"""
WITH {scheduled_runs_cte()}, cohort_rows AS (SELECT * FROM attendance SEMI JOIN runs USING (school_id))
{validated_lines_sql("cohort_rows")}"""

MARK_DEFINITIONS = f"{_SELECT_CELLS}, title, attended, code_type FROM week LEFT JOIN sheet USING (code)"

MARK_LABELS = f"{_SELECT_CELLS}, label FROM week"

MARK_COLOURS = f"{_SELECT_CELLS}, attended, code_type, colour FROM week LEFT JOIN sheet USING (code)"

LEGEND_ENTRIES = f"{_SELECT_STUDENTS}, labels FROM legend"

LEGEND_LINES = f"{_SELECT_STUDENTS}, codes_used FROM legend"

WIDE_GRIDS = f"{_SELECT_STUDENTS}, {', '.join(GRID_CELLS)} FROM grid"
