"""DuckDB SQL for the student record jobs."""

from rollbook.plans.common_sql import (
    RUN_DATE,
    MAIL_CONTACT_PREDICATE,
    eligible_predicate,
    valid_address_predicate,
)
from rollbook.plans.report_sql import ROSTER, all_school_runs_cte

_ROSTER_COLUMNS = """student_id, school_id, student_no, last_name, first_name, birth_date, grade,
    corr_lang, home_lang, parent_email, days_absent, days_enrolled, days_present, school_name,
    counselor, fluency_label"""

ACTIVE_ROSTER = f"""
WITH {all_school_runs_cte()}, {ROSTER}
SELECT {_ROSTER_COLUMNS},
    CAST(row_number() OVER (PARTITION BY student_id
                            ORDER BY leave_date IS NOT NULL, enter_date, {_ROSTER_COLUMNS}) AS INT) AS rn
FROM roster"""


def contact_pairs_sql(run_date: str) -> str:
    """Build a query for the distinct contact and parent emails of students eligible on ``run_date``."""
    return f"""SELECT DISTINCT s.student_id, c.email, s.parent_email
    FROM students s
    LEFT JOIN contacts c ON c.student_id = s.student_id AND rtrim(c.email, ' ') <> '' AND {MAIL_CONTACT_PREDICATE}
    WHERE {eligible_predicate(run_date)}"""


STUDENT_CONTACTS = f"""
SELECT student_id, coalesce(email, '') AS email, coalesce(parent_email, '') AS parent_email
FROM ({contact_pairs_sql(RUN_DATE)})"""

UNREACHABLE_STUDENTS = f"""
WITH active AS (SELECT * FROM students s WHERE {eligible_predicate(RUN_DATE)} AND student_id IS NOT NULL),
willing AS (SELECT * FROM contacts c WHERE {MAIL_CONTACT_PREDICATE}),
unreachable AS (
    SELECT student_id FROM active
    EXCEPT SELECT student_id FROM active WHERE {valid_address_predicate("parent_email")}
    EXCEPT SELECT student_id FROM willing WHERE {valid_address_predicate("email")})
SELECT student_id,
    (SELECT count(*) FROM contacts c WHERE c.student_id = u.student_id) AS contact_rows,
    CASE WHEN NOT EXISTS (FROM contacts c WHERE c.student_id = u.student_id) THEN 'no_contacts'
         WHEN NOT EXISTS (FROM willing w WHERE w.student_id = u.student_id) THEN 'none_willing'
         ELSE 'no_usable_address' END AS reason
FROM unreachable u"""

RECORD_ORDER = """deleted NULLS FIRST, leave_date IS NOT NULL, enter_date NULLS LAST,
    upper(rtrim(status_tag, ' ')) NULLS FIRST, school_id NULLS LAST, student_no NULLS LAST"""

PRIMARY_STUDENT_RECORD = f"""
SELECT student_id, school_id, student_no, enter_date, deleted, leave_date IS NULL AS is_open,
    count(*) OVER (PARTITION BY student_id) AS records,
    count(DISTINCT school_id) OVER (PARTITION BY student_id) AS school_count
FROM students WHERE student_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY {RECORD_ORDER}) = 1"""

STUDENT_CODE_DECODE = """
WITH coded AS (
    SELECT school_id, unnest(['LF', 'HL', 'CL', 'SP', 'TG']) AS field_code,
        upper(rtrim(unnest([fluency, home_lang, corr_lang, program, status_tag]), ' ')) AS code
    FROM students WHERE deleted = 0),
counted AS (SELECT *, count(*) AS records FROM coded WHERE code <> '' GROUP BY ALL)
SELECT school_id, field_code, code,
    (SELECT min(description) FROM code_lookup l
     WHERE upper(rtrim(l.table_code, ' ')) = 'STU' AND upper(rtrim(l.field_code, ' ')) = c.field_code
         AND upper(rtrim(l.code, ' ')) = c.code) AS description,
    records
FROM counted c"""

# DuckDB's levenshtein operates on bytes, so re-encode each name pair with one byte per distinct character.
DUPLICATE_STUDENTS = """
WITH children AS (
    SELECT student_id, CAST(birth_ts AS DATE) AS born, lower(trim(last_name, ' ')) AS family,
        regexp_extract_all(lower(trim(first_name, ' ')), '(?s).') AS letters
    FROM students WHERE deleted = 0 AND trim(last_name, ' ') <> '' AND trim(first_name, ' ') <> ''),
pairs AS (
    SELECT a.student_id AS id_a, b.student_id AS id_b, a.letters || b.letters AS alphabet,
        a.letters AS letters_a, b.letters AS letters_b
    FROM children a JOIN children b USING (born, family) WHERE a.student_id < b.student_id)
SELECT id_a, id_b, CAST(min(levenshtein(
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
)) AS INT) AS distance
FROM (SELECT * REPLACE (list_distinct(alphabet) AS alphabet) FROM pairs)
GROUP BY id_a, id_b HAVING distance <= 2"""
