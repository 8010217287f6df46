"""Report publishing jobs: per-school reports and the weekly refresh-and-publish run."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.operators.counts import ALL_DAY, CLASS
from rollbook.operators.joins import materialize_lookup
from rollbook.operators.ordering import with_row_number
from rollbook.operators.report import (
    COMPARISON_FIELDS,
    FILE_SORT_COLUMNS,
    merge_spelling,
    build_report_rows,
    build_wide_report,
)
from rollbook.operators.scope import Schools, load_schools
from rollbook.plans.exports import publish_weekly_report
from rollbook.plans.loads import import_deliveries, import_extract
from rollbook.sources.csv_files import csv_write_options
from rollbook.sources.storage import (
    resolve_job_dir,
    read_table,
    replace_school_partitions,
)

SUMMARY_COLUMNS = ["run_date", *COMPARISON_FIELDS, "codes_used"]


def publish_school_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a report per school, using that school's median, and return the full stored table.

    Overwrites the partitions for ``schools`` (default: all) in ``report`` and ``report_csv``. The latter
    holds one mail-merge file per school, sorted by ascending class absences and numbered from 0. A school
    that no longer has any rows is cleared. Partitions of other schools are left unchanged.
    """
    district, scope = load_schools(spark, data_dir, run_date, schools)
    job_dir = resolve_job_dir(spark, output_dir, "school_reports")
    report_rows = build_report_rows(district, scope, [ALL_DAY, CLASS], by=["school_id"])
    # Derive per-school row numbers from one global sort, which scales to schools of any size.
    ordered = with_row_number(report_rows, ["school_id", *FILE_SORT_COLUMNS], "row_no")
    school_offsets = materialize_lookup(
        ordered.groupBy("school_id").agg(F.min("row_no").alias("first"))
    )
    numbered = ordered.join(school_offsets, "school_id").withColumn(
        "row_no", col("row_no") - col("first")
    )

    report = build_wide_report(ordered, district.rules, "run_date")
    csv_rows = build_wide_report(
        numbered, district.rules, "row_no"
    ).sortWithinPartitions("sc", "row_no")
    csv_rows = csv_rows.toDF(*map(merge_spelling, csv_rows.columns))
    replace_school_partitions(report, f"{job_dir}/report", "sc", schools)
    replace_school_partitions(
        csv_rows,
        f"{job_dir}/report_csv",
        "sc",
        schools,
        **csv_write_options(quote_empty=False),
    )
    return read_table(spark, f"{job_dir}/report", report.schema)


def school_report_republish(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Sequence[int] = (11, 12, 16),
    days_later: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all school reports, republish ``schools`` after ``days_later`` days, and return a summary.

    This models a week in which a few schools correct their attendance marks after the send day.
    """
    job_dir = resolve_job_dir(spark, output_dir, "republished")
    publish_school_reports(spark, data_dir, run_date=run_date, output_dir=job_dir)
    republish_date = run_date + timedelta(days=days_later)
    stored = publish_school_reports(
        spark, data_dir, run_date=republish_date, schools=schools, output_dir=job_dir
    )
    return stored.select(*SUMMARY_COLUMNS)


def refresh_and_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    extract_dir: str | None = None,
    deliveries_dir: str | None = None,
    sheet_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest new inputs into the store at ``data_dir``, then publish the report using only stored data.

    A full extract or code sheet overwrites the stored data, and accepted delivery rows are appended.
    The job is idempotent for a given run date. Returns the published report with its ``run_date``.
    """
    if extract_dir or sheet_path:
        import_extract(spark, data_dir, extract_dir=extract_dir, sheet_path=sheet_path)
    if deliveries_dir:
        import_deliveries(
            spark, data_dir, deliveries_dir=deliveries_dir, output_dir=output_dir
        )
    published = publish_weekly_report(
        spark, data_dir, run_date=run_date, output_dir=output_dir
    )
    return published.select(lit(run_date).alias("run_date"), "*")
