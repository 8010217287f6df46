"""Run ad hoc Spark SQL over the district's tables, with the run date and schools as bind parameters."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.sources.district import District
from rollbook.sources.schemas import SCHEMAS

ENTERED_STUDENTS = """
SELECT student_id, school_id, student_no, grade, enter_date
FROM {students}
WHERE enter_date <= :run_date AND (:all_schools OR array_contains(:schools, school_id))"""


def run_statement(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = ENTERED_STUDENTS,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Sequence[int] | None = None,
) -> DataFrame:
    """Run a SQL statement. The default lists students whose entry date is on or before the run date.

    Reference tables by name in braces. ``:run_date``, ``:schools`` and ``:all_schools`` (true if
    ``schools`` is None) are bound after parsing, so they cannot be used for SQL injection.
    """
    district = District(spark, data_dir)
    tables = {
        name: district.table(name) for name in SCHEMAS if f"{{{name}}}" in statement
    }
    params = {
        "run_date": run_date,
        "schools": lit(list(schools or [])),
        "all_schools": schools is None,
    }
    return spark.sql(statement, args=params, **tables)
