"""Shared DuckDB CTEs and predicates for the jobs' SQL queries, using the default settings.

They implement the definitions row by row, without the masks, weights and histograms that the
Spark jobs use, so the two implementations are unlikely to share a bug.
"""

RUN_DATE = "DATE '2024-05-28'"

CURRENT_YEAR = "(SELECT max(school_year) FROM enrollments WHERE deleted = 0)"

MAIL_CONTACT_PREDICATE = """upper(rtrim(c.notify, ' ')) IN ('', 'Y')
    AND (upper(rtrim(c.is_primary, ' ')) = 'Y' OR upper(rtrim(c.lives_with, ' ')) = 'Y')
    AND c.deleted = 0 AND rtrim(c.relation, ' ') NOT IN ('23', '99') AND c.notify_pref <> 0"""


def eligible_predicate(run_date: str) -> str:
    """Build a predicate that checks whether the students row ``s`` is eligible for a report."""
    return f"""s.deleted = 0 AND rtrim(s.status_tag, ' ') = '' AND s.grade NOT IN (-2, 14, 17, 18)
    AND upper(rtrim(s.program, ' ')) NOT IN ('K', 'N') AND s.enter_date <= {run_date}"""


def valid_address_predicate(address: str) -> str:
    """Build a predicate that checks whether an email address is valid."""
    normalized = f"lower(trim({address}, ' '))"
    return f"""({normalized} LIKE '_%@_%' AND {normalized} NOT LIKE '%@%@%'
    AND {normalized} NOT LIKE '% %' AND {normalized} NOT LIKE '%.invalid')"""


def absent_predicate(column: str, *exempt_codes: str) -> str:
    """Build a predicate that checks whether ``column`` of the attendance row ``a`` counts as an absence."""
    exemptions = "".join(
        f" AND upper(rtrim(k.code, ' ')) <> '{code}'" for code in exempt_codes
    )
    return f"""EXISTS (SELECT 1 FROM absence_codes k WHERE k.school_id = a.school_id
        AND k.attended = 0 AND upper(rtrim(k.code, ' ')) = upper(rtrim(a.{column}, ' ')){exemptions})"""


def unpivot_cells_sql(source: str) -> str:
    """Build SQL that unpivots ``source`` to one row per counted cell, with ``slot`` and the raw ``cell``."""
    slots = [
        ("AL", "all_day"),
        *((str(period), f"p{period}") for period in range(1, 7)),
    ]
    return " UNION ALL ".join(
        f"SELECT *, '{slot}' AS slot, {column} AS cell FROM {source}"
        for slot, column in slots
    )


CURRENT_ENROLLMENTS = f"""current_enrollments AS (
    SELECT * FROM enrollments WHERE deleted = 0 AND school_year = {CURRENT_YEAR})"""

SCHOOL_DATES = """school_dates AS (
    SELECT DISTINCT school_id, cal_date FROM calendar
    WHERE rtrim(holiday, ' ') = '' AND school_id IS NOT NULL AND cal_date IS NOT NULL)"""

DATED_ATTENDANCE = """dated AS (
    SELECT * FROM attendance
    WHERE deleted = 0 AND school_id IS NOT NULL AND student_no IS NOT NULL AND att_date IS NOT NULL)"""

ABSENCES = f"""{DATED_ATTENDANCE},
absences AS (
    SELECT school_id, student_no, att_date, min(recorded_at) AS first_recorded
    FROM dated a WHERE {absent_predicate("all_day", "N")} GROUP BY ALL)"""

LEDGER = f"""{CURRENT_ENROLLMENTS}, {SCHOOL_DATES}, {ABSENCES},
ledger AS (
    SELECT DISTINCT e.school_id, e.student_no, d.cal_date, a.att_date IS NOT NULL AS absent
    FROM current_enrollments e
    JOIN school_dates d ON d.school_id = e.school_id
        AND d.cal_date BETWEEN e.enter_date AND coalesce(e.leave_date, {RUN_DATE})
    LEFT JOIN absences a
        ON a.school_id = e.school_id AND a.student_no = e.student_no AND a.att_date = d.cal_date
    WHERE e.student_no IS NOT NULL AND d.cal_date <= {RUN_DATE}),
totals AS (
    SELECT school_id, student_no, count(*) AS enrolled_days, count(*) FILTER (absent) AS absent_days
    FROM ledger GROUP BY ALL)"""

VERSIONS = """versions AS (
    SELECT *, coalesce(upper(rtrim(all_day, ' ')), '') AS code,
        row_number() OVER (PARTITION BY school_id, student_no, day_no
                           ORDER BY recorded_at, entry_id) AS version_no,
        count(*) OVER (PARTITION BY school_id, student_no, day_no) AS version_count
    FROM (SELECT DISTINCT * FROM attendance)
    WHERE school_id IS NOT NULL AND student_no IS NOT NULL AND day_no IS NOT NULL),
first_versions AS (SELECT * FROM versions WHERE version_no = 1),
newest_versions AS (SELECT * FROM versions WHERE version_no = version_count)"""
