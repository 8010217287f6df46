"""DuckDB SQL equivalents of the roster trace views."""

from rollbook.plans.common_sql import (
    RUN_DATE,
    MAIL_CONTACT_PREDICATE,
    eligible_predicate,
)
from rollbook.plans.report_sql import (
    LANGUAGE_NUMBER,
    LANGUAGE_TEXT,
    ROSTER,
    all_school_runs_cte,
    scheduled_runs_cte,
)
from rollbook.plans.roster_sql import RECORD_ORDER

_BASE_CTES = f"""
WITH {all_school_runs_cte()}, {ROSTER},
records AS (SELECT *, {RUN_DATE} AS run_date FROM students),
eligible AS (SELECT * FROM records s WHERE {eligible_predicate(RUN_DATE)}),
willing AS (SELECT * FROM contacts c WHERE rtrim(email, ' ') <> '' AND {MAIL_CONTACT_PREDICATE}),
pairs AS (SELECT DISTINCT student_id, email, parent_email FROM eligible LEFT JOIN willing USING (student_id))"""

_SELECT_RECORDS = f"{_BASE_CTES} SELECT student_id, school_id, student_no"

_COHORT_CTES = f"WITH {scheduled_runs_cte()}, records AS (SELECT * FROM students JOIN runs USING (school_id))"

RECORDS_DUE = f"{_COHORT_CTES} SELECT run_date, student_id, school_id, student_no, layout FROM records"

RUN_SUMMARY = f"""{_BASE_CTES}
SELECT strftime(e.run_date, '%Y-%m-%d') AS run_date, CAST(isodow(e.run_date) - 1 AS INT) AS weekday,
    school_id, count(*) AS records
FROM eligible e GROUP BY ALL"""

UNDELETED_RECORDS = f"{_SELECT_RECORDS} FROM records WHERE deleted = 0"

ACTIVE_RECORDS = f"""{_COHORT_CTES}
SELECT student_id, school_id, student_no, status_tag FROM records WHERE rtrim(status_tag, ' ') = ''"""

REGULAR_CLASS_RECORDS = f"""{_SELECT_RECORDS}, grade, program FROM records
WHERE grade NOT IN (-2, 14, 17, 18) AND upper(rtrim(program, ' ')) NOT IN ('K', 'N')"""

ENTERED_RECORDS = (
    f"{_SELECT_RECORDS}, enter_date FROM records WHERE enter_date <= run_date"
)

RANKED_RECORDS = f"""{_SELECT_RECORDS}, deleted, enter_date,
    CAST(row_number() OVER (PARTITION BY student_id ORDER BY {RECORD_ORDER}) AS INT) AS rn
FROM students"""

SCHOOL_NAMES = (
    f"{_SELECT_RECORDS}, school_name FROM eligible LEFT JOIN schools USING (school_id)"
)

ASSIGNED_COUNSELORS = f"""{_SELECT_RECORDS}, counselor_no, staff_name FROM eligible
LEFT JOIN (SELECT * RENAME (staff_no AS counselor_no) FROM staff) USING (school_id, counselor_no)"""

SHOWN_COUNSELORS = f"{_SELECT_RECORDS}, grade, counselor FROM roster"

FLUENCY_LABELS = f"""{_SELECT_RECORDS}, fluency, description AS fluency_label FROM eligible
LEFT JOIN code_lookup ON upper(rtrim(code, ' ')) = upper(rtrim(fluency, ' '))
    AND upper(rtrim(table_code, ' ')) = 'STU' AND upper(rtrim(field_code, ' ')) = 'LF'"""

BIRTH_DATES = (
    f"{_SELECT_RECORDS}, birth_ts, CAST(birth_ts AS DATE) AS birth_date FROM eligible"
)

LETTER_LANGUAGES = f"{_SELECT_RECORDS}, corr_lang, home_lang, {LANGUAGE_TEXT} AS language FROM eligible"

LANGUAGE_NUMBERS = f"{_SELECT_RECORDS}, {LANGUAGE_TEXT} AS language, {LANGUAGE_NUMBER} AS cl FROM eligible"

REPORT_IDENTITIES = f"""{_BASE_CTES}
SELECT run_date, school_id AS sc, student_id AS id, last_name AS ln, first_name AS fn FROM roster"""

WILLING_CONTACTS = f"{_BASE_CTES} SELECT * FROM willing"

CONTACTS_BY_RECORD = f"""{_SELECT_RECORDS}, email FROM eligible
LEFT JOIN (SELECT DISTINCT student_id, email FROM willing) USING (student_id)"""

ADDRESS_PAIRS = f"{_BASE_CTES} SELECT * FROM pairs"

MAILING_LIST = f"""{_BASE_CTES}
SELECT student_id, coalesce(email, '') AS email, coalesce(parent_email, '') AS parent_email FROM pairs"""
