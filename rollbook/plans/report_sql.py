"""DuckDB SQL for the weekly report and its intermediate tables.

Every query starts from the ``runs`` CTE, which holds the (run date, school) pairs in scope.
"""

from rollbook.plans.common_sql import (
    CURRENT_YEAR,
    RUN_DATE,
    unpivot_cells_sql,
    eligible_predicate,
)


def all_school_runs_cte(run_date: str = RUN_DATE) -> str:
    """Build the ``runs`` CTE for a single date and every school with student records."""
    return f"runs AS (SELECT DISTINCT {run_date} AS run_date, school_id, '' AS layout FROM students)"


def scheduled_runs_cte(
    first: str = RUN_DATE, last: str = RUN_DATE, step_days: int = 1
) -> str:
    """Build the ``runs`` CTE for a date range and the schools scheduled on each date."""
    return f"""runs AS (
    SELECT CAST(d AS DATE) AS run_date, school_id, layout
    FROM generate_series({first}, {last}, INTERVAL {step_days} DAY) dates(d)
    JOIN cohort_schedule ON weekday = isodow(d) - 1)"""


SEND_WEEK = scheduled_runs_cte(last=f"{RUN_DATE} + 2")

LANGUAGE_TEXT = (
    "CASE WHEN rtrim(corr_lang, ' ') <> '' THEN corr_lang ELSE home_lang END"
)
LANGUAGE_NUMBER = f"""CASE WHEN regexp_full_match(trim({LANGUAGE_TEXT}, ' '), '[+-]?[0-9]+')
    THEN TRY_CAST(trim({LANGUAGE_TEXT}, ' ') AS BIGINT) END"""

ROSTER = f"""roster AS (
    SELECT r.run_date, r.layout, s.*, CAST(s.birth_ts AS DATE) AS birth_date, h.school_name,
        CASE WHEN s.grade >= 6 THEN t.staff_name ELSE '' END AS counselor,
        l.description AS fluency_label, {LANGUAGE_NUMBER} AS cl
    FROM students s
    JOIN runs r ON r.school_id IS NOT DISTINCT FROM s.school_id
    LEFT JOIN schools h ON h.school_id = s.school_id
    LEFT JOIN staff t ON t.school_id = s.school_id AND t.staff_no = s.counselor_no
    LEFT JOIN code_lookup l ON upper(rtrim(l.code, ' ')) = upper(rtrim(s.fluency, ' '))
        AND upper(rtrim(l.table_code, ' ')) = 'STU' AND upper(rtrim(l.field_code, ' ')) = 'LF'
    WHERE {eligible_predicate("r.run_date")})"""

INTERVALS = f"""intervals AS (
    SELECT DISTINCT run_date, student_id, school_id, student_no, enter_date,
        coalesce(leave_date, run_date) AS leave_date
    FROM enrollments JOIN runs USING (school_id)
    WHERE deleted = 0 AND school_year = {CURRENT_YEAR}
        AND student_no IS NOT NULL AND enter_date IS NOT NULL)"""

STUDENT_SCHOOL_COUNTS = f"""{INTERVALS},
covered_days AS (
    SELECT run_date, school_id, student_no, day_no, cal_date AS att_date, bell
    FROM intervals JOIN calendar USING (school_id)
    WHERE rtrim(holiday, ' ') = '' AND cal_date BETWEEN enter_date AND leave_date),
absent_marks AS (
    SELECT m.school_id, m.student_no, m.att_date, m.slot, upper(rtrim(m.cell, ' ')) AS code
    FROM ({unpivot_cells_sql("attendance")}) m
    JOIN absence_codes k ON k.school_id = m.school_id AND upper(rtrim(k.code, ' ')) = upper(rtrim(m.cell, ' '))
    WHERE m.deleted = 0 AND k.attended = 0),
missed AS (
    SELECT run_date, school_id, student_no,
        count(*) FILTER (slot = 'AL' AND code <> 'N') AS all_day,
        count(*) FILTER (code NOT IN ('E', 'M')
                         AND (rtrim(bell, ' ') = '' OR contains(upper(bell), slot))) AS classes
    FROM covered_days JOIN absent_marks USING (school_id, student_no, att_date) GROUP BY ALL),
stay_counts AS (
    SELECT run_date, school_id, student_no, coalesce(all_day, 0) AS num_all_day_abs,
        coalesce(classes, 0) AS num_class_abs, num_days_enr
    FROM (SELECT run_date, school_id, student_no, count(DISTINCT day_no) AS num_days_enr
          FROM covered_days GROUP BY ALL)
    LEFT JOIN missed USING (run_date, school_id, student_no))"""

COUNTS = f"""{ROSTER}, {STUDENT_SCHOOL_COUNTS},
counts AS (SELECT * FROM roster JOIN stay_counts USING (run_date, school_id, student_no))"""


def comparison_cte(partition_by: str) -> str:
    """Build the ``comparison`` CTE, computing the median per ``partition_by`` group."""
    return f"""{COUNTS},
with_median AS (
    SELECT *, num_all_day_abs AS a,
        CAST(round_even(median(CAST(num_all_day_abs AS DOUBLE)) OVER (PARTITION BY {partition_by}), 0)
             AS BIGINT) AS m
    FROM counts),
comparison AS (
    SELECT *, school_id AS sc, student_id AS id, last_name AS ln, first_name AS fn,
        m AS num_days_avg_miss,
        CAST(CASE WHEN a >= m THEN 100 ELSE round_even((a / m) * 100, 0) END AS BIGINT) AS stumiss_width,
        CAST(CASE WHEN m >= a THEN 100 ELSE round_even((m / a) * 100, 0) END AS BIGINT) AS avgmiss_width,
        CASE WHEN a <= greatest(3, m) THEN 'greenbar'
             WHEN a <= 2 * greatest(3, m) THEN 'yellowbar' ELSE 'redbar' END AS abs_graph_bg
    FROM with_median)"""


COMPARISON = comparison_cte("run_date")

REPORT_DAYS = """report_days AS (
    SELECT run_date, cal_date, strftime(cal_date, '%A %-m/%-d') AS day_label,
        CAST(row_number() OVER (PARTITION BY run_date ORDER BY cal_date) AS INT) AS report_day
    FROM (SELECT DISTINCT run_date, cal_date
          FROM (SELECT DISTINCT run_date FROM runs) JOIN calendar ON cal_date <= run_date
          WHERE school_id = 16 AND rtrim(holiday, ' ') = ''
          QUALIFY dense_rank() OVER (PARTITION BY run_date ORDER BY cal_date DESC) <= 5))"""

RECENT_ATTENDANCE_CTES = f"""{REPORT_DAYS},
spans AS (
    SELECT student_id, school_id, student_no, min(enter_date) AS first_entry
    FROM enrollments WHERE school_year = {CURRENT_YEAR} GROUP BY ALL),
student_days AS (
    SELECT r.run_date, d.report_day, s.student_id, s.student_no, p.first_entry, c.*
    FROM students s
    JOIN runs r ON r.school_id = s.school_id
    JOIN report_days d ON d.run_date = r.run_date
    JOIN calendar c ON c.school_id = s.school_id AND c.cal_date = d.cal_date
    JOIN spans p ON p.school_id = s.school_id AND p.student_no = s.student_no
        AND p.first_entry <= c.cal_date),
recent AS (
    SELECT d.*, entry_id IS NOT NULL AS saved, all_day, p0, p1, p2, p3, p4, p5, p6
    FROM student_days d LEFT JOIN attendance USING (school_id, student_no, day_no))"""

CODE_SHEET_CTE = """sheet AS (
    SELECT * FROM code_map QUALIFY row_number() OVER (PARTITION BY code ORDER BY sheet_row) = 1)"""

CELL_LABEL = "coalesce(cell || ' - ' || title, cell)"
CELL_COLOUR = """CASE WHEN cell = 'T' THEN 'yellowbg' WHEN code_type = 2 THEN 'greenbg'
    WHEN attended = 0 THEN 'redbg' WHEN code_type IN (4, 5) THEN 'greenbg' ELSE '' END"""

_GREATEST_CELLS = ", ".join(
    f"{c} DESC NULLS LAST" for c in ["all_day", *(f"p{p}" for p in range(7))]
)

WEEK = f"""{RECENT_ATTENDANCE_CTES}, {CODE_SHEET_CTE},
shown AS (
    SELECT * FROM recent WHERE student_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, school_id, student_id, cal_date
                               ORDER BY {_GREATEST_CELLS}, saved DESC) = 1),
week AS (
    SELECT run_date, school_id AS sc, student_id AS id, report_day,
        CAST(replace(slot, 'AL', '0') AS INT) AS slot, cell AS code,
        {CELL_LABEL} AS label, {CELL_COLOUR} AS colour
    FROM ({unpivot_cells_sql("shown")}) m LEFT JOIN sheet ON sheet.code = m.cell
    WHERE cell NOT IN ('', ' '))"""


def _day_cell_expressions(day: int) -> dict[str, str]:
    expressions = {}
    for slot in range(7):
        name = f"d{day}_p{slot}" if slot else f"d{day}_al"
        filter_clause = f"FILTER (report_day = {day} AND slot = {slot})"
        expressions[name] = f"max({'code' if slot else 'label'}) {filter_clause}"
        expressions[f"{name}_bg"] = f"max(colour) {filter_clause}"
    return expressions


DAYS = range(1, 6)
GRID_CELLS = {
    name: expr for day in DAYS for name, expr in _day_cell_expressions(day).items()
}
COMPARISON_COLUMNS = "sc, id, ln, fn, cl, num_all_day_abs, num_days_avg_miss, stumiss_width, avgmiss_width, abs_graph_bg"
COUNT_COLUMNS = """student_id, grade, last_name, first_name, student_no, school_id, cl,
    num_all_day_abs, num_class_abs, num_days_enr, days_absent, days_enrolled, days_present"""
_TEXT_COLUMNS = [
    "codes_used",
    *(name for day in DAYS for name in (f"d{day}_date", *_day_cell_expressions(day))),
]
REPORT_COLUMNS = ", ".join([COMPARISON_COLUMNS, *_TEXT_COLUMNS])

GRID = f"""{WEEK},
grid AS (
    SELECT run_date, sc, id,
        {", ".join(f"coalesce({expr}, '') AS {name}" for name, expr in GRID_CELLS.items())}
    FROM week GROUP BY ALL),
legend AS (
    SELECT run_date, sc, id, list(label ORDER BY first_seen) AS labels,
        string_agg(label, ', ' ORDER BY first_seen) AS codes_used
    FROM (SELECT run_date, sc, id, label, min(report_day * 10 + slot) AS first_seen
          FROM week GROUP BY ALL)
    GROUP BY ALL)"""

REPORT = f"""{COMPARISON}, {GRID},
headings AS (
    SELECT run_date,
        {", ".join(f"max(day_label) FILTER (report_day = {day}) AS d{day}_date" for day in DAYS)}
    FROM report_days GROUP BY ALL),
report AS (
    SELECT run_date, layout, student_no, num_class_abs, {COMPARISON_COLUMNS},
        {", ".join(f"coalesce({name}, '') AS {name}" for name in _TEXT_COLUMNS)}
    FROM comparison
    LEFT JOIN grid USING (run_date, sc, id)
    LEFT JOIN legend USING (run_date, sc, id)
    LEFT JOIN headings USING (run_date))"""

ABSENCE_COUNTS = (
    f"WITH {all_school_runs_cte()}, {COUNTS} SELECT {COUNT_COLUMNS} FROM counts"
)

COHORT_COMPARISON = f"WITH {scheduled_runs_cte()}, {COMPARISON} SELECT {COMPARISON_COLUMNS} FROM comparison"

RECENT_SCHOOL_DAYS = f"""
WITH runs AS (SELECT {RUN_DATE} AS run_date), {REPORT_DAYS}
SELECT report_day, cal_date, day_label FROM report_days"""


def period_flag(period: int) -> str:
    """Return a SQL expression that flags whether the ``bell`` schedule includes the period."""
    return (
        f"if(rtrim(bell, ' ') = '' OR contains(bell, '{period}'), 'X', '') AS d{period}"
    )


RECENT_ATTENDANCE = f"""
WITH {all_school_runs_cte()}, {RECENT_ATTENDANCE_CTES}
SELECT school_id, student_id, cal_date, all_day,
    {", ".join(f"p{period}, {period_flag(period)}" for period in range(7))}
FROM recent"""

WEEK_MARKS = (
    f"WITH {all_school_runs_cte()}, {WEEK} SELECT * EXCLUDE (run_date) FROM week"
)

ABSENCE_CODE_CATALOG = f"""
WITH {scheduled_runs_cte()}
SELECT DISTINCT upper(rtrim(code, ' ')) AS code, title
FROM absence_codes JOIN runs USING (school_id) WHERE deleted = 0"""

WEEKLY_REPORT = (
    f"WITH {scheduled_runs_cte()}, {REPORT} SELECT {REPORT_COLUMNS} FROM report"
)

SEND_WEEK_REPORTS = (
    f"WITH {SEND_WEEK}, {REPORT} SELECT run_date, layout, {REPORT_COLUMNS} FROM report"
)
