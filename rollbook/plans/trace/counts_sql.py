"""DuckDB SQL for the absence count trace views."""

from rollbook.plans.common_sql import CURRENT_YEAR, DATED_ATTENDANCE, unpivot_cells_sql
from rollbook.plans.report_sql import (
    COMPARISON,
    COUNT_COLUMNS,
    COUNTS,
    all_school_runs_cte,
    scheduled_runs_cte,
)

_BASE_CTES = f"""
WITH {all_school_runs_cte()}, {COUNTS}, {DATED_ATTENDANCE},
year_rows AS (SELECT * FROM enrollments WHERE school_year = {CURRENT_YEAR}),
saved_cells AS ({unpivot_cells_sql("dated")}),
school_days AS (SELECT school_id, cal_date AS att_date, bell FROM calendar WHERE rtrim(holiday, ' ') = '')"""

_SELECT_STUDENT_SCHOOLS = f"{_BASE_CTES} SELECT school_id, student_no"
_SELECT_RECORDS = f"{_BASE_CTES} SELECT student_id, school_id, student_no"
_SELECT_ENTRIES = f"{_BASE_CTES} SELECT entry_id, school_id, student_no, att_date"
_COHORT_CTES = f"WITH {scheduled_runs_cte()}, {COMPARISON}"
_SELECT_COMPARISON = f"{_COHORT_CTES} SELECT student_id, school_id, student_no, num_all_day_abs, num_days_avg_miss"

CURRENT_SCHOOL_YEAR = f"SELECT {CURRENT_YEAR} AS school_year"

CURRENT_YEAR_ROWS = f"{_SELECT_RECORDS}, enter_date, leave_date, deleted FROM year_rows"

OPEN_AND_CLOSED_ROWS = f"""{_SELECT_RECORDS}, enter_date, leave_date, leave_date IS NULL AS is_open
FROM year_rows WHERE deleted = 0"""

COUNTED_INTERVALS = f"{_SELECT_STUDENT_SCHOOLS}, enter_date, leave_date, count(*) AS filings FROM intervals GROUP BY ALL"

SCHOOL_DAY_SAVES = f"""{_SELECT_ENTRIES}, all_day, p1, p2, p3, p4, p5, p6
FROM dated SEMI JOIN school_days USING (school_id, att_date)"""

SAVED_CELLS = (
    f"{_SELECT_ENTRIES}, slot, cell AS code FROM saved_cells WHERE cell IS NOT NULL"
)

CELL_MEANINGS = f"""{_SELECT_ENTRIES}, slot, upper(rtrim(cell, ' ')) AS code,
    (SELECT bool_or(attended IS NOT DISTINCT FROM 0) FROM absence_codes k
     WHERE k.school_id = m.school_id AND upper(rtrim(k.code, ' ')) = upper(rtrim(m.cell, ' '))) AS means_absent
FROM saved_cells m WHERE rtrim(cell, ' ') <> ''"""

CELL_SCHEDULES = f"""{_SELECT_ENTRIES}, slot, bell, rtrim(bell, ' ') = '' OR contains(upper(bell), slot) AS scheduled
FROM saved_cells JOIN (SELECT DISTINCT * FROM school_days) USING (school_id, att_date)
WHERE rtrim(cell, ' ') <> ''"""

COVERED_ABSENCES = f"""{_SELECT_STUDENT_SCHOOLS}, att_date, enter_date, leave_date, count(*) AS weight
FROM absent_marks JOIN school_days USING (school_id, att_date) JOIN intervals USING (school_id, student_no)
WHERE slot = 'AL' AND code <> 'N' AND att_date BETWEEN enter_date AND leave_date GROUP BY ALL"""

MISSED_DAYS = f"{_SELECT_STUDENT_SCHOOLS}, num_all_day_abs FROM stay_counts"

MISSED_CLASSES = f"{_SELECT_STUDENT_SCHOOLS}, num_class_abs FROM stay_counts"

ENROLLED_DAYS = f"{_SELECT_STUDENT_SCHOOLS}, num_days_enr FROM stay_counts"

COUNTED_ROSTER = f"{_SELECT_RECORDS}, school_name, counselor, num_days_enr FROM counts"

SORTED_COUNTS = f"{_COHORT_CTES} SELECT {COUNT_COLUMNS} FROM counts ORDER BY num_class_abs, school_id, student_no"

EXACT_MEDIAN = f"{_COHORT_CTES} SELECT run_date, median(num_all_day_abs) AS median FROM counts GROUP BY ALL"

COHORT_MEDIANS = f"{_SELECT_COMPARISON} FROM comparison"

SCHOOL_MEDIANS = f"""{_BASE_CTES}
SELECT school_id, median(num_all_day_abs) AS median,
    CAST(round_even(median(num_all_day_abs), 0) AS BIGINT) AS num_days_avg_miss
FROM counts GROUP BY ALL"""

BAND_BASELINES = f"{_SELECT_COMPARISON}, greatest(3, m) AS baseline FROM comparison"

STUDENT_BARS = f"{_SELECT_COMPARISON}, stumiss_width FROM comparison"

COHORT_BARS = f"{_SELECT_COMPARISON}, avgmiss_width FROM comparison"

BANDS = f"{_SELECT_COMPARISON}, abs_graph_bg FROM comparison"
