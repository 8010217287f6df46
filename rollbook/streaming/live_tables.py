"""Streaming jobs that incrementally maintain attendance tables. Each job returns its output table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.functions.dates import days_late
from rollbook.functions.records import all_not_null, is_not_deleted
from rollbook.functions.text import as_code, code_or_null, is_not_blank, null_to_empty
from rollbook.operators.marks import filter_valid_attendance
from rollbook.operators.repeats import DuplicateKeyFilter
from rollbook.operators.school_days import report_days
from rollbook.operators.totals import RunningTotals
from rollbook.operators.versions import save
from rollbook.sources.district import District
from rollbook.sources.schemas import ALL_CELLS, STUDENT_SCHOOL_KEY, STUDENT_DAY_KEY
from rollbook.sources.storage import (
    append_rows,
    resolve_job_dir,
    not_yet_stored,
    read_table,
)
from rollbook.streaming.runner import (
    read_attendance_stream,
    count_distinct_by_bucket,
    run_foreach_batch,
    run_rollup,
    run_upserts,
)


def stream_attendance_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    late_after_days: int = 7,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest each entry exactly once into a clean table, normalizing codes and flagging late entries.

    Each batch is deduplicated against the target table by entry id, so replayed batches and
    duplicates that arrive months later add no rows, and the query is stateless. Only files whose
    id range overlaps the batch's are scanned, and full rows are shuffled only for potential
    duplicates.
    """
    job_dir = resolve_job_dir(spark, output_dir, "clean_attendance")
    path = f"{job_dir}/table"
    is_late = days_late(col("recorded_at"), col("att_date")) > late_after_days
    cleaned = read_attendance_stream(District(spark, data_dir)).select(
        "entry_id",
        *STUDENT_DAY_KEY,
        "att_date",
        *[code_or_null(col_name).alias(col_name) for col_name in ALL_CELLS],
        "deleted",
        "recorded_at",
        is_late.alias("is_late"),
    )

    def append_new_entries(batch: DataFrame, _label: str) -> None:
        in_range = col("entry_id").between(
            *batch.agg(F.min("entry_id"), F.max("entry_id")).first()
        )
        batch_ids = batch.select("entry_id")
        existing_ids = read_table(batch.sparkSession, path, batch_ids.schema).filter(
            in_range
        )
        duplicate_filter = DuplicateKeyFilter.of(
            batch_ids.union(existing_ids), col("entry_id")
        )
        unique, maybe_duplicates = duplicate_filter.split(batch)
        append_rows(
            unique.unionByName(
                not_yet_stored(
                    maybe_duplicates.distinct(), path, ["entry_id"], in_range
                )
            ),
            path,
        )

    run_foreach_batch(cleaned, job_dir, append_new_entries)
    return read_table(spark, path, cleaned.schema)


def stream_daily_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain the exact distinct student count and latest ``recorded_at`` per school, date and all-day code."""
    keys = ["school_id", "att_date", "code"]
    attendance = (
        filter_valid_attendance(read_attendance_stream(District(spark, data_dir)))
        .filter(is_not_blank("all_day"))
        .withColumn("code", as_code("all_day"))
    )
    partials = count_distinct_by_bucket(
        attendance, keys, "student_no", F.max("recorded_at").alias("latest")
    )
    aggs = [F.sum("members").alias("students"), F.max("latest").alias("last_recorded")]
    return run_rollup(
        partials,
        keys,
        "att_date",
        ["bucket"],
        aggs,
        resolve_job_dir(spark, output_dir, "daily_counts"),
    )


def stream_absence_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain running totals per student, retracting counts when a record is corrected or deleted."""
    district = District(spark, data_dir)
    job_dir = resolve_job_dir(spark, output_dir, "live_absence_totals")
    running_totals = RunningTotals(district, job_dir)
    run_foreach_batch(read_attendance_stream(district), job_dir, running_totals.apply)
    return running_totals.read()


def stream_week_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each student's all-day codes for a run, pivoted to one column per report day.

    The state holds only the latest version of each student-day. Each run date has its own table.
    """
    district = District(spark, data_dir)
    days = report_days(district.calendar, [run_date], district.rules)
    version = save(when(is_not_deleted(), as_code("all_day")).alias("code"))

    def latest_code_for_day(day: int) -> Column:
        latest_version = F.max(when(col("report_day") == day, version))
        return null_to_empty(latest_version["code"]).alias(f"d{day}_code")

    grid = (
        read_attendance_stream(district)
        .filter(all_not_null(*STUDENT_SCHOOL_KEY))
        .join(broadcast(days), col("att_date") == col("cal_date"))
        .groupBy(*STUDENT_SCHOOL_KEY)
        .agg(*[latest_code_for_day(day) for day in district.rules.day_numbers])
    )
    return run_upserts(
        grid,
        STUDENT_SCHOOL_KEY,
        resolve_job_dir(spark, output_dir, f"week_grid/{run_date}"),
    )
