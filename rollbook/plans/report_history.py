"""Persisted report metrics: the latest snapshot per school and the full-year history."""

from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit
from pyspark.sql.types import StructType

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.functions.display import BANDS
from rollbook.operators.counts import ALL_DAY, compute_roster_counts, with_comparison
from rollbook.operators.report import comparison_columns
from rollbook.operators.scope import (
    ScheduledRuns,
    Scope,
    SingleRun,
    resolve_cohort_scope,
    consecutive_dates,
)
from rollbook.operators.timeline import (
    get_counts_as_of_run_dates,
    build_roster_timeline,
)
from rollbook.plans.report import COUNT_COLUMNS
from rollbook.sources.district import District
from rollbook.sources.storage import (
    append_rows,
    checkpointed,
    resolve_job_dir,
    read_table,
    replace_partitions,
    replace_school_partitions,
    replace_table,
)

SNAPSHOT_SCHEMA = (
    "run_date date, student_id bigint, grade int, last_name string, first_name string, "
    "student_no bigint, school_id bigint, cl bigint, num_all_day_abs bigint, num_class_abs bigint, "
    "num_days_enr bigint, days_absent int, days_enrolled int, days_present int"
)
HISTORY_SCHEMA = (
    "run_date date, sc bigint, id bigint, ln string, fn string, cl bigint, num_all_day_abs bigint, "
    "num_days_avg_miss bigint, stumiss_width bigint, avgmiss_width bigint, abs_graph_bg string"
)


def _build_snapshot_rows(district: District, scope: Scope) -> DataFrame:
    return compute_roster_counts(district, scope).select("run_date", *COUNT_COLUMNS)


def load_snapshot(district: District, path: str, run_date: date) -> None:
    """Overwrite the snapshot with the counts for all schools."""
    replace_table(
        _build_snapshot_rows(district, SingleRun(run_date)),
        path,
        divided_by="school_id",
    )


def refresh_snapshot(district: District, path: str, run_date: date) -> None:
    """Overwrite the snapshot partitions of the scheduled schools, leaving other partitions unchanged."""
    # Collects only one row per scheduled school, each corresponding to a snapshot partition.
    scheduled_schools = [
        row.school_id
        for row in ScheduledRuns(district.cohort_schedule, [run_date]).due.collect()
    ]
    counts = _build_snapshot_rows(district, resolve_cohort_scope(district, run_date))
    replace_school_partitions(
        counts.hint("rebalance", "school_id"), path, "school_id", scheduled_schools
    )


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the counts snapshot table."""
    return read_table(spark, path, StructType.fromDDL(SNAPSHOT_SCHEMA))


def counts_snapshot_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a snapshot table of each school's counts as of its latest report.

    An empty snapshot first gets a full load as of one week before ``run_date``. Each of the
    ``days`` run dates then overwrites the partitions of the schools scheduled for that date.
    """
    district = District(spark, data_dir)
    path = resolve_job_dir(spark, output_dir, "counts_snapshot")
    if read_snapshot(spark, path).isEmpty():
        load_snapshot(district, path, run_date - timedelta(weeks=1))
    for day in consecutive_dates(run_date, days):
        refresh_snapshot(district, path, day)
    return read_snapshot(spark, path)


def _get_pending_run_dates(
    spark: SparkSession, progress_path: str, run_dates: list[date]
) -> list[date]:
    progress = read_table(spark, progress_path, StructType.fromDDL("run_date date"))
    in_range = progress.filter(col("run_date").between(run_dates[0], run_dates[-1]))
    # Collects at most one row per requested date.
    completed_dates = {row.run_date for row in in_range.distinct().collect()}
    return [day for day in run_dates if day not in completed_dates]


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = date(2023, 8, 14),
    last_date: date = date(2024, 5, 31),
    dates_per_step: int = 100,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the cohort comparison over a date range and return a summary per run date and school.

    Student rows are written to a history table partitioned by run date. A date is marked complete
    only after its rows are committed, so a retry skips completed dates and overwrites the rest.
    The source tables are read once, regardless of the length of the range.
    """
    if last_date < first_date:
        raise ValueError(
            f"the range ends on {last_date}, before it starts on {first_date}"
        )
    district = District(spark, data_dir)
    job_dir = resolve_job_dir(spark, output_dir, "report_history")
    history_path = f"{job_dir}/students"
    progress_path = f"{job_dir}/finished_dates"
    run_dates = consecutive_dates(first_date, (last_date - first_date).days + 1)

    if pending_dates := _get_pending_run_dates(spark, progress_path, run_dates):
        timeline = checkpointed(
            build_roster_timeline(
                district, ScheduledRuns(district.cohort_schedule, pending_dates)
            )
        )
        for batch_dates in batched(pending_dates, dates_per_step):
            counts = get_counts_as_of_run_dates(
                timeline, ScheduledRuns(district.cohort_schedule, batch_dates)
            )
            history_rows = with_comparison(counts, district.rules).select(
                "run_date", *comparison_columns()
            )
            replace_partitions(history_rows, history_path, divided_by="run_date")
            completed_dates = spark.range(1, numPartitions=1).select(
                explode(lit(list(batch_dates)))
            )
            append_rows(completed_dates.toDF("run_date"), progress_path)

    band_counts = [
        count_if(col("abs_graph_bg") == band).alias(band.removesuffix("bar"))
        for band in BANDS
    ]
    return (
        read_table(spark, history_path, StructType.fromDDL(HISTORY_SCHEMA))
        .filter(col("run_date").between(first_date, last_date))
        .groupBy("run_date", "sc")
        .agg(
            count("*").alias("students"),
            F.sum(ALL_DAY).alias("total_absences"),
            F.max("num_days_avg_miss").alias("num_days_avg_miss"),
            *band_counts,
        )
    )
