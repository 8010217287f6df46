"""DuckDB SQL equivalents of the message routing, rendering and addressing jobs."""

from rollbook.plans.common_sql import RUN_DATE, valid_address_predicate
from rollbook.plans.report_sql import (
    COUNTS,
    REPORT,
    REPORT_COLUMNS,
    SEND_WEEK,
    WEEK,
    all_school_runs_cte,
)
from rollbook.plans.roster_sql import contact_pairs_sql

_LOCALIZED_TEMPLATE = "(SELECT min(template_name) FROM templates t WHERE t.layout = r.layout AND t.lang = r.cl)"
_DEFAULT_TEMPLATE = "(SELECT min(template_name) FROM templates t WHERE t.layout = r.layout AND t.lang IS NULL)"

_ROUTED = f"""{SEND_WEEK}, {COUNTS},
routed AS (
    SELECT run_date, school_id AS sc, student_id AS id, cl, layout,
        coalesce({_LOCALIZED_TEMPLATE}, {_DEFAULT_TEMPLATE}) AS template_name, {_LOCALIZED_TEMPLATE} IS NULL AS is_fallback
    FROM counts r)"""

TEMPLATE_ROUTING = f"WITH {_ROUTED} SELECT * FROM routed"

_FIELDS = {
    column if column == "num_all_day_abs" else column.replace("_al", "_aL"): column
    for column in REPORT_COLUMNS.split(", ")
} | {
    "student.first_name": "fn",
    "student.last_name": "ln",
    "MGU": "message_id",
    "contact_school_text": "'Please call the office.'",
    "mailset_link": "'https://mail.example/set/' || message_id",
    "unsub_link": "'https://mail.example/stop/' || message_id",
}
_PLACEHOLDER = r"'\{\{([A-Za-z0-9_.]+)\}\}'"

RENDERED_MESSAGES = f"""
WITH {SEND_WEEK}, {REPORT},
routed AS MATERIALIZED (
    SELECT row_number() OVER () AS message_no, run_date, sc, id,
        coalesce({_LOCALIZED_TEMPLATE}, {_DEFAULT_TEMPLATE}) AS template_name,
        concat(run_date, '-', sc, '-', id) AS message_id,
        [{", ".join(f"CAST({value} AS VARCHAR)" for value in _FIELDS.values())}] AS field_values
    FROM report r),
pieces AS (
    SELECT template_name, unnest(literals) AS literal, generate_subscripts(literals, 1) AS place,
        list_position({list(_FIELDS)}, unnest(regexp_extract_all(body, {_PLACEHOLDER}, 1))) AS field_no
    FROM (SELECT *, regexp_split_to_array(body, {_PLACEHOLDER}) AS literals FROM templates))
SELECT run_date, sc, id, template_name,
    string_agg(literal || coalesce(field_values[field_no], '')
        .replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
        .replace('"', '&quot;').replace('''', '&#x27;'), '' ORDER BY place) AS body
FROM routed LEFT JOIN pieces USING (template_name)
GROUP BY message_no, run_date, sc, id, template_name"""


def _addresses_sql(run_date: str) -> str:
    return f"""SELECT DISTINCT {run_date} AS run_date, student_id AS id, lower(trim(raw, ' ')) AS address
    FROM (SELECT student_id, unnest([email, parent_email]) AS raw FROM ({contact_pairs_sql(run_date)}))
    WHERE student_id IS NOT NULL AND {valid_address_predicate("raw")}"""


MAIL_OUTBOX = f"""
WITH {_ROUTED},
addresses AS ({" UNION ALL ".join(_addresses_sql(f"{RUN_DATE} + {day}") for day in range(3))})
SELECT run_date, sc, id, address, min(template_name) AS template_name
FROM routed JOIN addresses USING (run_date, id) WHERE template_name IS NOT NULL GROUP BY ALL"""

HOUSEHOLD_DIGEST = f"""
WITH {all_school_runs_cte()}, {WEEK}, addresses AS ({_addresses_sql(RUN_DATE)})
SELECT address, list(DISTINCT a.id ORDER BY a.id) AS student_ids, count(DISTINCT a.id) AS students,
    count(w.id) AS red_marks, count(DISTINCT w.id) AS students_with_red
FROM addresses a LEFT JOIN week w ON w.id = a.id AND w.colour = 'redbg' GROUP BY ALL"""
