"""DuckDB reference queries for the follow-up tables after the stream has processed all input."""

from rollbook.plans.common_sql import (
    ABSENCES,
    DATED_ATTENDANCE,
    VERSIONS,
    MAIL_CONTACT_PREDICATE,
    valid_address_predicate,
)

ABSENCE_NOTICES = f"""
WITH {DATED_ATTENDANCE}
SELECT student_id, att_date, lower(trim(email, ' ')) AS address, min(recorded_at) AS first_recorded
FROM dated JOIN students s USING (school_id, student_no) JOIN contacts c USING (student_id)
WHERE upper(rtrim(all_day, ' ')) = 'A' AND s.deleted = 0 AND {MAIL_CONTACT_PREDICATE} AND {valid_address_predicate("email")}
GROUP BY ALL"""

THRESHOLD_ALERTS = f"""
WITH {ABSENCES}
SELECT school_id, student_no,
    CAST(row_number() OVER (PARTITION BY school_id, student_no ORDER BY first_recorded, att_date) - 1
         AS INT) AS threshold,
    att_date, first_recorded AS reached_at
FROM absences QUALIFY threshold IN (3, 6)"""

ABSENCE_EPISODES = f"""
WITH {ABSENCES},
gaps AS (
    SELECT *, att_date - lag(att_date) OVER (PARTITION BY school_id, student_no ORDER BY att_date) AS gap
    FROM absences),
numbered AS (
    SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY school_id, student_no ORDER BY att_date)
        AS episode
    FROM gaps)
SELECT school_id, student_no, min(att_date) AS first_date, max(att_date) AS last_date,
    count(*) AS absent_days
FROM numbered GROUP BY school_id, student_no, episode"""

EXCUSE_MATCHES = f"""
WITH {VERSIONS}
SELECT a.entry_id, a.school_id, a.student_no, a.day_no, e.entry_id AS excuse_entry_id,
    e.code AS excuse_code,
    (epoch_us(e.recorded_at) - epoch_us(a.recorded_at)) // 1000000 AS wait_seconds
FROM versions a
LEFT JOIN versions e ON e.school_id = a.school_id AND e.student_no = a.student_no
    AND e.day_no = a.day_no AND e.code IN ('I', 'E', 'M')
    AND e.recorded_at BETWEEN a.recorded_at AND a.recorded_at + INTERVAL 72 HOUR
WHERE a.code = 'A'
QUALIFY row_number() OVER (PARTITION BY a.entry_id ORDER BY e.recorded_at, e.entry_id) = 1"""

ILLNESS_WINDOWS = """
SELECT school_id, window_start, count(DISTINCT entry_id) AS reports,
    count(DISTINCT student_no) AS students
FROM (SELECT *, CAST(recorded_at AS DATE) - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
      FROM attendance WHERE deleted = 0 AND school_id IS NOT NULL AND upper(rtrim(all_day, ' ')) = 'I')
GROUP BY ALL"""
