"""DuckDB SQL equivalents of the mark versioning and correction jobs."""

from rollbook.plans.common_sql import RUN_DATE, VERSIONS, absent_predicate

CURRENT_MARKS = f"""
WITH {VERSIONS}
SELECT school_id, student_no, day_no, att_date, all_day, p0, p1, p2, p3, p4, p5, p6, entry_id,
    recorded_at
FROM newest_versions WHERE deleted = 0"""

REFRESHED_ABSENCE_TOTALS = f"""
WITH {VERSIONS},
judged AS (
    SELECT *, recorded_at < {RUN_DATE} - 7 AS early,
        coalesce(deleted = 0 AND {absent_predicate("all_day", "N")}, false) AS is_absence
    FROM versions a),
days AS (
    SELECT school_id, student_no, day_no, arg_max(is_absence, version_no) FILTER (early) AS was_absent,
        arg_max(is_absence, version_no) AS is_absent, bool_or(NOT early) AS changed
    FROM judged GROUP BY ALL)
SELECT school_id, student_no, count(*) FILTER (was_absent) AS absences_before,
    count(*) FILTER (is_absent) AS absences_after, absences_after - absences_before AS difference,
    bool_or(changed) AS touched
FROM days GROUP BY school_id, student_no"""

MARK_HISTORY = f"""
WITH {VERSIONS},
openings AS (
    SELECT * FROM versions
    QUALIFY code IS DISTINCT FROM lag(code) OVER (PARTITION BY school_id, student_no, day_no
                                                  ORDER BY version_no))
SELECT school_id, student_no, day_no, CAST(row_number() OVER in_order AS INT) AS stage_no, code,
    recorded_at AS valid_from, lead(recorded_at) OVER in_order AS valid_to,
    coalesce(lead(version_no) OVER in_order, version_count + 1) - version_no AS versions
FROM openings WINDOW in_order AS (PARTITION BY school_id, student_no, day_no ORDER BY version_no)"""

ENTRY_LAG = f"""
WITH {VERSIONS},
lags AS (
    SELECT school_id, teacher_no, CAST(recorded_at AS DATE) - att_date AS days,
        count(*) OVER (PARTITION BY school_id, teacher_no ORDER BY days) * 10
            >= count(*) OVER (PARTITION BY school_id, teacher_no) * 9 AS covers_most
    FROM first_versions WHERE att_date IS NOT NULL)
SELECT school_id, teacher_no, count(*) AS entries, count(*) FILTER (days < 0) AS ahead,
    count(*) FILTER (days = 0) AS same_day, count(*) FILTER (days > 0) AS late,
    median(days) AS median_lag, CAST(min(days) FILTER (covers_most) AS INT) AS p90_lag
FROM lags GROUP BY ALL"""

MARK_CORRECTIONS = f"""
WITH {VERSIONS}
SELECT school_id, f.code AS from_code, n.code AS to_code, n.deleted IS DISTINCT FROM 0 AS withdrawn,
    count(*) AS student_days,
    median((epoch_us(n.recorded_at) - epoch_us(f.recorded_at)) / 3600000000) AS median_hours
FROM first_versions f JOIN newest_versions n USING (school_id, student_no, day_no)
WHERE f.version_count > 1 GROUP BY ALL"""

CORRECTIONS_AFTER_SEND = f"""
WITH {VERSIONS},
sends AS (
    SELECT school_id, student_no, day_no, att_date,
        min(att_date + CAST((weekday - (isodow(att_date) - 1) + 7) % 7 AS INT)) AS send_date
    FROM first_versions JOIN cohort_schedule USING (school_id) WHERE att_date IS NOT NULL GROUP BY ALL)
SELECT school_id, student_no, day_no, s.att_date, send_date,
    coalesce(arg_max(code, version_no) FILTER (recorded_at < send_date + 1), '') AS sent_code,
    arg_max(code, version_no) AS final_code
FROM sends s JOIN versions USING (school_id, student_no, day_no)
GROUP BY ALL HAVING sent_code <> final_code"""
