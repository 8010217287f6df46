"""DuckDB SQL equivalents of the class period jobs."""

from rollbook.plans.common_sql import (
    DATED_ATTENDANCE,
    absent_predicate,
    unpivot_cells_sql,
)

PERIOD_MARKS = f"""
WITH saves AS (SELECT DISTINCT * FROM attendance WHERE deleted = 0)
SELECT entry_id, slot, school_id, student_no, att_date, upper(rtrim(cell, ' ')) AS code,
    (SELECT min(attended) FROM absence_codes k
     WHERE k.school_id = m.school_id AND upper(rtrim(k.code, ' ')) = upper(rtrim(m.cell, ' '))) AS attended,
    EXISTS (FROM calendar c
            WHERE c.school_id = m.school_id AND cal_date = m.att_date AND rtrim(holiday, ' ') = ''
                AND (rtrim(bell, ' ') = '' OR contains(upper(bell), m.slot))) AS scheduled
FROM ({unpivot_cells_sql("saves")}) m WHERE rtrim(cell, ' ') <> ''"""

_CLASSES = f"""{DATED_ATTENDANCE},
classes AS (
    SELECT school_id, student_no, att_date, TRY_CAST(slot AS INT) AS period_no, cell
    FROM ({unpivot_cells_sql("dated")}) WHERE slot <> 'AL' AND coalesce(rtrim(all_day, ' '), '') = '')"""

PERIOD_ABSENCE_PROFILE = f"""
WITH {_CLASSES},
judged AS (
    SELECT *, {absent_predicate("cell", "E", "M")} AS is_missed, upper(rtrim(cell, ' ')) = 'T' AS is_tardy
    FROM classes a)
SELECT school_id, CAST(isodow(att_date) - 1 AS INT) AS weekday, period_no,
    count(DISTINCT (student_no, att_date)) FILTER (is_missed) AS missed,
    count(DISTINCT (student_no, att_date)) FILTER (is_tardy) AS tardy,
    count(DISTINCT student_no) FILTER (is_missed) AS students_missing
FROM judged WHERE is_missed OR is_tardy GROUP BY ALL"""

FREQUENT_DAY_PATTERNS = """
SELECT array_to_string([coalesce(nullif(upper(rtrim(cell, ' ')), ''), '-')
                        FOR cell IN [all_day, p1, p2, p3, p4, p5, p6]], '|') AS pattern,
    count(*) AS estimated_rows
FROM attendance WHERE deleted = 0 GROUP BY 1
HAVING count(*) >= (SELECT count(*) FROM attendance WHERE deleted = 0) * CAST(0.0015 AS DOUBLE)"""

MISSED_PERIOD_RULES = f"""
WITH RECURSIVE {_CLASSES},
days AS (
    SELECT list(DISTINCT period_no ORDER BY period_no) AS basket FROM classes a
    WHERE {absent_predicate("cell")} GROUP BY school_id, student_no, att_date),
kinds AS (SELECT basket, count(*) AS n FROM days GROUP BY ALL),
periods AS (SELECT unnest([1, 2, 3, 4, 5, 6]) AS then_period),
period_sets(given) AS (
    SELECT [then_period] FROM periods
    UNION ALL SELECT given || [then_period] FROM period_sets JOIN periods ON then_period > given[-1])
SELECT array_to_string(given, '') AS given_periods, then_period,
    CAST(sum(n) FILTER (list_has_all(basket, given || [then_period])) AS BIGINT) AS baskets,
    baskets / sum(n) FILTER (list_has_all(basket, given)) AS confidence,
    confidence / (sum(n) FILTER (list_contains(basket, then_period)) / sum(n)) AS lift
FROM period_sets, periods, kinds WHERE NOT list_contains(given, then_period)
GROUP BY given, then_period HAVING baskets * 100 >= sum(n) AND confidence >= 0.3"""
