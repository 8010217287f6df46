"""DuckDB SQL equivalents of the comparison views of the report's counts."""

from rollbook.plans.common_sql import RUN_DATE, SCHOOL_DATES
from rollbook.plans.report_sql import (
    COMPARISON,
    COUNTS,
    all_school_runs_cte,
    scheduled_runs_cte,
)

BAND_TRANSITIONS = f"""
WITH {scheduled_runs_cte(first=f"{RUN_DATE} - 7", step_days=7)}, {COMPARISON},
worst AS (
    SELECT run_date, sc, id, max(a) AS absences, arg_max(abs_graph_bg, a) AS band,
        max(list_position(['greenbar', 'yellowbar', 'redbar'], abs_graph_bg)) AS level
    FROM comparison WHERE id IS NOT NULL GROUP BY ALL)
SELECT sc, id, earlier.absences AS absences_before, earlier.band AS band_before,
    later.absences AS absences_after, later.band AS band_after,
    CASE WHEN earlier.band IS NULL THEN 'new' WHEN later.band IS NULL THEN 'gone'
         WHEN later.level > earlier.level THEN 'worse'
         WHEN later.level < earlier.level THEN 'better' ELSE 'same' END AS movement
FROM (FROM worst WHERE run_date < {RUN_DATE}) earlier
FULL JOIN (FROM worst WHERE run_date = {RUN_DATE}) later USING (sc, id)"""

SCHOOL_GRADE_COMPARISON = f"""
WITH {all_school_runs_cte()}, {COUNTS}
SELECT student_id, school_id, student_no, grade, num_all_day_abs,
    median(num_all_day_abs) OVER (PARTITION BY school_id) AS school_median,
    median(num_all_day_abs) OVER (PARTITION BY school_id, grade) AS grade_median,
    (rank() OVER (PARTITION BY school_id ORDER BY num_all_day_abs) - 1)
        / count(*) OVER (PARTITION BY school_id) AS share_below
FROM counts"""

COUNSELOR_WATCHLIST = f"""
WITH {all_school_runs_cte()}, {COUNTS}
SELECT school_id, counselor,
    CAST(row_number() OVER (PARTITION BY school_id, counselor
        ORDER BY num_class_abs DESC, num_all_day_abs DESC, student_no) AS INT) AS list_rank,
    student_no, num_class_abs, num_all_day_abs
FROM (SELECT DISTINCT school_id, counselor, student_no, num_class_abs, num_all_day_abs
      FROM counts WHERE grade >= 6 AND num_class_abs >= 12)
QUALIFY list_rank <= 10"""

SCHOOL_RECENT_DAYS = f"""
WITH {SCHOOL_DATES},
latest AS (
    SELECT * FROM school_dates WHERE cal_date <= {RUN_DATE}
    QUALIFY row_number() OVER (PARTITION BY school_id ORDER BY cal_date DESC) <= 5)
SELECT school_id, cal_date,
    CAST(row_number() OVER (PARTITION BY school_id ORDER BY cal_date) AS INT) AS day_rank,
    cal_date IN (SELECT cal_date FROM latest WHERE school_id = 16) AS in_report,
    (SELECT count(DISTINCT student_no) FROM attendance a
     WHERE a.deleted = 0 AND a.school_id = l.school_id AND a.att_date = l.cal_date) AS marked_students
FROM latest l"""
