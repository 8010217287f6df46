"""DuckDB SQL equivalents of the family jobs."""

from rollbook.plans.common_sql import ABSENCES

FAMILY_GROUPS = """
WITH RECURSIVE children AS (
    SELECT DISTINCT student_id FROM students WHERE deleted = 0 AND student_id IS NOT NULL),
holders AS (
    SELECT student_id, address
    FROM (SELECT student_id, lower(trim(parent_email, ' ')) AS address FROM students WHERE deleted = 0
          UNION SELECT student_id, lower(trim(email, ' ')) FROM contacts WHERE deleted = 0)
    JOIN children USING (student_id) WHERE contains(address, '@')
    QUALIFY count(*) OVER (PARTITION BY address) <= 20),
links AS (
    SELECT DISTINCT a.student_id AS relative, b.student_id AS further
    FROM holders a JOIN holders b USING (address)),
reached(student_id, relative) AS (
    SELECT student_id, student_id FROM children
    UNION SELECT student_id, further FROM reached JOIN links USING (relative))
SELECT student_id, min(relative) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL"""

SIBLING_ABSENCE_DAYS = f"""
WITH {ABSENCES},
members AS (
    SELECT lower(trim(parent_email, ' ')) AS address, student_id, school_id, student_no,
        count(DISTINCT student_id) OVER (PARTITION BY lower(trim(parent_email, ' '))) AS home_size
    FROM students WHERE deleted = 0 AND student_id IS NOT NULL AND contains(parent_email, '@'))
SELECT address, att_date, home_size, count(DISTINCT student_id) AS absent_students,
    count(DISTINCT school_id) AS school_count
FROM members JOIN absences USING (school_id, student_no) WHERE home_size BETWEEN 2 AND 20
GROUP BY ALL HAVING absent_students >= 2"""
