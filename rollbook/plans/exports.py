"""Exports for downstream systems: the mail-merge CSV, its preview, typed snapshots and JSON histories.

Each export job returns its output as read back from storage. Empty CSV fields are read as null.
Report jobs cover the schools scheduled for the run date unless ``schools`` overrides the cohort.
"""

from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    size,
    sort_array,
    struct,
    when,
)

from rollbook.config import DEFAULT_RUN_DATE, BusinessRules
from rollbook.functions.records import all_not_null, is_not_deleted
from rollbook.functions.text import as_code, is_not_blank
from rollbook.operators.counts import ALL_DAY, CLASS, compute_roster_counts
from rollbook.operators.marks import filter_valid_attendance
from rollbook.operators.ordering import with_row_number
from rollbook.operators.report import (
    COMPACT_COLUMNS,
    FILE_SORT_COLUMNS,
    merge_spelling,
    build_report_from_counts,
    build_report_rows,
    build_wide_report,
)
from rollbook.operators.roster import get_contact_pairs, get_eligible_students
from rollbook.operators.scope import Schools, Scope, load_cohort
from rollbook.plans.report import COUNT_COLUMNS
from rollbook.sources.csv_files import read_csv, write_csv
from rollbook.sources.district import District
from rollbook.sources.schemas import (
    STUDENT_SCHOOL_KEY,
    STUDENT_SCHOOL_JOIN_KEY,
    get_schema_ddl,
)
from rollbook.sources.storage import checkpointed, resolve_job_dir, replace_table

PREVIEW_ROWS = 5

STUDENT_HISTORY_SCHEMA = (
    "student_id bigint, school_ids array<bigint>, "
    "marks array<struct<att_date: date, school_id: bigint, code: string>>, mark_count int"
)


def _number_report_rows(report: DataFrame) -> DataFrame:
    return with_row_number(
        report.select(*COMPACT_COLUMNS, CLASS, "student_no"),
        FILE_SORT_COLUMNS,
        "row_no",
    )


def _write_merge_file(report: DataFrame, rules: BusinessRules, path: str) -> DataFrame:
    """Write compact report rows as a numbered CSV, globally sorted across part files."""
    wide_report = build_wide_report(_number_report_rows(report), rules, "row_no")
    wide_report = wide_report.toDF(*map(merge_spelling, wide_report.columns))
    write_csv(wide_report, path, quote_empty=False)
    return read_csv(report.sparkSession, path, get_schema_ddl(wide_report))


def _get_first_rows(report: DataFrame, rows: int) -> DataFrame:
    return report.orderBy(*FILE_SORT_COLUMNS).limit(rows)


def numbered_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Return the weekly report with a zero-based ``row_no`` in export order (class absences ascending)."""
    district, scope = load_cohort(spark, data_dir, run_date, schools)
    report = _number_report_rows(build_report_rows(district, scope, [ALL_DAY, CLASS]))
    return build_wide_report(report, district.rules, "row_no")


def report_head(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the first rows of the weekly report in export order, without a full sort."""
    district, scope = load_cohort(spark, data_dir, run_date, schools)
    first_rows = _get_first_rows(
        build_report_rows(district, scope, [ALL_DAY, CLASS]), rows
    )
    return build_wide_report(first_rows, district.rules)


def report_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the weekly report as a mail-merge CSV, overwriting the previous export."""
    district, scope = load_cohort(spark, data_dir, run_date, schools)
    report = build_report_rows(district, scope, [ALL_DAY, CLASS])
    return _write_merge_file(
        report, district.rules, resolve_job_dir(spark, output_dir, "report_csv")
    )


def report_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
    rows: int = PREVIEW_ROWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the first rows of the mail-merge CSV as a separate export for testing templates."""
    district, scope = load_cohort(spark, data_dir, run_date, schools)
    first_rows = _get_first_rows(
        build_report_rows(district, scope, [ALL_DAY, CLASS]), rows
    )
    return _write_merge_file(
        first_rows, district.rules, resolve_job_dir(spark, output_dir, "report_preview")
    )


def _write_snapshot(
    district: District, scope: Scope, output_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Write the counts and report tables, and return the compact rows and the stored report."""
    job_dir = resolve_job_dir(district.spark, output_dir, "report_snapshot")
    counts = checkpointed(
        compute_roster_counts(district, scope).select("run_date", *COUNT_COLUMNS)
    )
    report = checkpointed(build_report_from_counts(counts, district, scope))
    replace_table(counts.drop("run_date"), f"{job_dir}/counts", divided_by="school_id")
    return report, replace_table(
        build_wide_report(report, district.rules), f"{job_dir}/report", divided_by="sc"
    )


def report_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the cohort's raw counts and report as typed tables partitioned by school."""
    _, snapshot = _write_snapshot(
        *load_cohort(spark, data_dir, run_date, schools), output_dir
    )
    return snapshot


def publish_weekly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all outputs for a run date: snapshots, mail-merge CSV, preview and mailing list.

    The report is computed once, so the outputs are consistent under concurrent attendance writes.
    An explicit ``schools`` list gets its own directory to avoid overwriting the scheduled cohort.
    """
    district, scope = load_cohort(spark, data_dir, run_date, schools)
    suffix = (
        ""
        if schools is None
        else f"-schools-{sha256(str(sorted(set(schools))).encode()).hexdigest()[:12]}"
    )
    job_dir = resolve_job_dir(spark, output_dir, f"weekly_report/{run_date}{suffix}")
    report, snapshot = _write_snapshot(district, scope, job_dir)
    _write_merge_file(report, district.rules, f"{job_dir}/report_csv")
    _write_merge_file(
        _get_first_rows(report, PREVIEW_ROWS),
        district.rules,
        f"{job_dir}/report_preview",
    )
    addresses = get_contact_pairs(
        get_eligible_students(district, scope), district.contacts, district.rules
    )
    write_csv(addresses, f"{job_dir}/mailing_list", quote_empty=False)
    return snapshot


def student_history_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON line per student with their schools and all-day attendance marks across them.

    This lets a lookup service fetch a student's history in a single read. Marks are deduplicated
    before aggregation, so a record has at most one entry per date, school and code.
    """
    district = District(spark, data_dir)
    student_schools = (
        district.students.filter(is_not_deleted() & all_not_null("student_id"))
        .select("student_id", *STUDENT_SCHOOL_KEY)
        .distinct()
    )
    schools = student_schools.groupBy("student_id").agg(
        sort_array(
            collect_set(when(all_not_null(*STUDENT_SCHOOL_KEY), col("school_id")))
        ).alias("school_ids")
    )
    marks = (
        filter_valid_attendance(district.attendance)
        .filter(is_not_blank("all_day"))
        .select(*STUDENT_SCHOOL_KEY, "att_date", as_code("all_day").alias("code"))
        .distinct()
        .join(student_schools, STUDENT_SCHOOL_JOIN_KEY)
        .groupBy("student_id")
        .agg(
            sort_array(collect_set(struct("att_date", "school_id", "code"))).alias(
                "marks"
            )
        )
    )
    histories = (
        schools.join(marks, "student_id", "left")
        .withColumn("marks", coalesce("marks", array()))
        .withColumn("mark_count", size("marks"))
    )
    path = resolve_job_dir(spark, output_dir, "student_histories")
    histories.write.json(path, "overwrite")
    return spark.read.schema(STUDENT_HISTORY_SCHEMA).json(path, mode="FAILFAST")
