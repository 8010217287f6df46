"""Ingestion jobs for the source database, settings files and CSV deliveries."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.functions.records import is_not_deleted
from rollbook.sources.change_log import ChangeLog
from rollbook.sources.code_sheet import load_code_sheet, read_code_sheet
from rollbook.sources.csv_files import read_csv
from rollbook.sources.database import DATABASE_TABLES, Database, extract_students
from rollbook.sources.deliveries import load_deliveries
from rollbook.sources.district import District
from rollbook.sources.schemas import SCHEMAS
from rollbook.sources.short_names import read_abbreviated, with_first_seen
from rollbook.sources.storage import resolve_job_dir
from rollbook.sources.template_files import read_templates


def _replace_district_tables(
    district: District, tables: dict[str, DataFrame]
) -> DataFrame:
    """Atomically replace the given district tables and return their row counts."""
    loaded = district.replace(tables)
    counts = [
        loaded.table(name).agg(lit(name), count("*")).toDF("table_name", "rows")
        for name in tables
    ]
    return reduce(DataFrame.union, counts)


def import_database(
    spark: SparkSession, data_dir: str, *, abbreviated: bool = False
) -> DataFrame:
    """Load the student information system's nine tables into ``data_dir`` as a full refresh.

    The source uses the declared names and types, or the ``abbreviated`` schema (STU, ATT, etc.).
    """
    database = Database.of(spark)
    district = District(spark, data_dir)
    reader = read_abbreviated if abbreviated else Database.read
    tables = {name: reader(database, name) for name in DATABASE_TABLES}
    if abbreviated and district.has("attendance"):
        tables["attendance"] = with_first_seen(
            tables["attendance"], district.attendance
        )
    return _replace_district_tables(district, tables)


def import_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    extract_dir: str | None = None,
    sheet_path: str | None = None,
) -> DataFrame:
    """Overwrite tables in ``data_dir`` from a Parquet extract, and the code map from a CSV file.

    An invalid column, header or row in any input fails the load and leaves all tables unchanged.
    """
    tables = {}
    if extract_dir:
        extract = District(spark, extract_dir)
        tables = {
            name: extract.checked_table(name) for name in SCHEMAS if extract.has(name)
        }
    if not tables and (extract_dir or not sheet_path):
        raise ValueError(f"there is no table to import in {extract_dir}")
    if sheet_path:
        tables["code_map"] = read_code_sheet(spark, sheet_path)
    return _replace_district_tables(District(spark, data_dir), tables)


def import_settings(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_path: str,
    schedule_path: str,
    templates_dir: str,
) -> DataFrame:
    """Load the code sheet CSV, schedule CSV and HTML templates into ``data_dir``."""
    tables = {
        "code_map": read_code_sheet(spark, sheet_path),
        "cohort_schedule": read_csv(
            spark, schedule_path, SCHEMAS["cohort_schedule"]
        ).distinct(),
        "templates": read_templates(spark, templates_dir),
    }
    return _replace_district_tables(District(spark, data_dir), tables)


def log_mark_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Log attendance inserts, updates and deletes since the last import, and summarize the full log.

    Run this after each full import from a source that keeps only the current version of a mark.
    """
    change_log = ChangeLog(spark, resolve_job_dir(spark, output_dir, "mark_changes"))
    change_log.add_extract(
        District(spark, data_dir).attendance.filter(is_not_deleted()), run_date
    )
    return change_log.summary()


def import_students(
    spark: SparkSession,
    data_dir: str,
    *,
    schools: Sequence[int],
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Extract only the student records for the given schools from the database into ``data_dir``."""
    return extract_students(Database.of(spark), run_date, schools, data_dir)


def import_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate CSV deliveries against the calendar and codes, and add valid rows to the attendance table."""
    return load_deliveries(
        District(spark, data_dir), deliveries_dir, output_dir, extend_district=True
    )


def import_code_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the manually maintained code sheet CSV and count the attendance marks that use each row."""
    return load_code_sheet(sheet_path, District(spark, data_dir).attendance, output_dir)
