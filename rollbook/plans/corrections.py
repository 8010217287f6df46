"""Jobs that maintain the current version of each attendance mark and measure how marks change."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    date_add,
    get,
    lit,
    pmod,
    trunc,
    when,
)

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    day_partition_bucket,
    days_late,
    micros_between,
    utc_date,
    utc_midnight,
)
from rollbook.functions.records import all_not_null, content_hash, is_not_deleted
from rollbook.functions.text import code_or_empty, null_to_empty
from rollbook.operators.ordering import OrderedGroups
from rollbook.operators.quantiles import (
    compute_bucketed_medians,
    build_histogram,
    histogram_median,
    histogram_percentile,
)
from rollbook.operators.totals import RunningTotals
from rollbook.operators.versions import (
    VERSION_ORDER,
    get_first_and_latest_versions,
    latest_first_order,
    get_latest_versions,
    save,
    filter_valid_versions,
)
from rollbook.sources.arrivals import IncrementalReader
from rollbook.sources.district import District
from rollbook.sources.schemas import ALL_CELLS, STUDENT_SCHOOL_KEY, STUDENT_DAY_KEY
from rollbook.sources.storage import resolve_job_dir, replace_table
from rollbook.sources.upsert_table import UpsertTable

CURRENT_MARKS_SCHEMA = (
    "school_id bigint, student_no bigint, day_no int, att_date date, all_day string, p0 string, "
    "p1 string, p2 string, p3 string, p4 string, p5 string, p6 string, entry_id bigint, "
    "recorded_at timestamp, deleted int"
)


def _all_day_code() -> Column:
    return code_or_empty("all_day").alias("code")


class CurrentMarks:
    """Persisted table holding the latest version of each student-day.

    Versions are ordered by recorded time rather than merge time, so batches may arrive out of
    order. A deleted student-day is retained as a tombstone, which is hidden from reads and prevents
    an older version from restoring it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(
            spark,
            path,
            CURRENT_MARKS_SCHEMA,
            STUDENT_DAY_KEY,
            latest_first_order(),
            day_partition_bucket("day_no"),
        )

    def merge(self, attendance: DataFrame, label: str) -> None:
        """Merge a batch of attendance rows, inserting, updating or soft-deleting each student-day in it."""
        self.table.upsert(
            get_latest_versions(attendance, ["att_date", *ALL_CELLS, "deleted"]), label
        )

    def read(self) -> DataFrame:
        """Return the current row for each student-day, excluding tombstones."""
        return self.table.read().filter(is_not_deleted()).drop("deleted")


def attendance_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert attendance versions into the current marks table in quarterly batches and return the table.

    A batch is identified by its quarter and content hash, so a rerun skips quarters that are
    unchanged since their last merge and reprocesses those in which any row has changed.
    """
    versions = filter_valid_versions(District(spark, data_dir).attendance)
    marks = CurrentMarks(spark, resolve_job_dir(spark, output_dir, "current_marks"))
    recorded_at = col("recorded_at")
    # Collects only four rows per year of data. Summing the hashes makes the checksum independent of row order.
    quarters = (
        versions.groupBy(trunc(utc_date(recorded_at), "quarter").alias("start"))
        .agg(
            F.sum(content_hash(*versions.columns).cast("decimal(38, 0)")),
            F.min("entry_id"),
            F.max("entry_id"),
        )
        .collect()
    )
    for quarter_start, hash_sum, min_entry_id, max_entry_id in sorted(quarters):
        digest = f"{int(hash_sum) % 2**64:016x}"
        merged_labels = [
            label
            for label in marks.table.labels()
            if label.startswith(f"{quarter_start:%Y_%m}_")
        ]
        if merged_labels and merged_labels[-1].endswith(digest):
            continue
        start_ts, end_ts = (
            utc_midnight(add_months(lit(quarter_start), n)) for n in (0, 3)
        )
        # The entry_id filter is logically redundant, but lets Parquet skip files through predicate pushdown.
        batch = versions.filter(col("entry_id").between(min_entry_id, max_entry_id))
        batch = batch.filter((recorded_at >= start_ts) & (recorded_at < end_ts))
        marks.merge(batch, f"{quarter_start:%Y_%m}_{len(merged_labels)}_{digest}")
    marks.table.compact()
    return marks.read()


def _resolve_totals_dir(district: District, output_dir: str | None, cutoff: str) -> str:
    """Return the totals directory, or a separate one for a backfill, as settled versions cannot be rolled back."""
    totals_dir = resolve_job_dir(district.spark, output_dir, "absence_totals")
    settled_labels = RunningTotals(district, f"{totals_dir}/settled").days.labels()
    return (
        f"{totals_dir}/as_of_{cutoff}"
        if any(label.split("_")[1] > cutoff for label in settled_labels)
        else totals_dir
    )


def absence_totals_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply versions recorded since a week before the run date to the stored totals and return the change.

    Only students with versions since that cutoff are recomputed and written. They are compared with the
    ``settled`` totals, which cover only versions before the cutoff, including late-arriving ones. A run reads
    only files that are new or still held unsettled versions, which avoids a full scan of the year.
    """
    district = District(spark, data_dir)
    cutoff_date = run_date - timedelta(weeks=1)
    totals_dir = _resolve_totals_dir(district, output_dir, f"{cutoff_date:%Y%m%d}")
    settled = RunningTotals(district, f"{totals_dir}/settled")
    running = RunningTotals(district, totals_dir, base=settled)
    reader = IncrementalReader(district, f"{totals_dir}/files")
    batch_label = f"{cutoff_date:%Y%m%d}_{reader.digest}"
    cutoff_ts = utc_midnight(lit(cutoff_date))

    is_before_cutoff = col("recorded_at") < cutoff_ts
    settled.apply(reader.unsettled.filter(is_before_cutoff), f"before_{batch_label}")
    # Seed from the settled totals so the first run aggregates the year only once. Later runs lack only late arrivals.
    running.start_from_base(f"before_{batch_label}")
    running.apply(reader.new.filter(is_before_cutoff), f"before_{batch_label}")
    running.apply(reader.unsettled_since(cutoff_ts), f"since_{batch_label}")
    reader.settle(cutoff_ts, batch_label)

    def select_absences(totals: DataFrame, alias: str) -> DataFrame:
        return totals.select(*STUDENT_SCHOOL_KEY, col("all_day_absences").alias(alias))

    return (
        select_absences(running.read(), "absences_after")
        .join(
            select_absences(settled.read(), "absences_before"),
            STUDENT_SCHOOL_KEY,
            "left",
        )
        .join(
            select_absences(
                running.totals.changes(f"since_{batch_label}"), "recounted"
            ),
            STUDENT_SCHOOL_KEY,
            "left",
        )
        .fillna(0, ["absences_before"])
        .select(
            *STUDENT_SCHOOL_KEY,
            "absences_before",
            "absences_after",
            (col("absences_after") - col("absences_before")).alias("difference"),
            all_not_null("recounted").alias("touched"),
        )
    )


def mark_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each student-day's all-day code, one row per stage.

    Consecutive versions with the same code form a stage, valid until the next one begins.
    """
    versions = filter_valid_versions(District(spark, data_dir).attendance).select(
        *STUDENT_DAY_KEY, *VERSION_ORDER, _all_day_code()
    )
    is_stage_end = col("next.code") != col("code")
    is_last_occurrence = ~col("next.entry_id").eqNullSafe(col("entry_id"))
    history = (
        OrderedGroups.of(versions, STUDENT_DAY_KEY, VERSION_ORDER)
        .with_next("next", save("code"))
        .with_sum_before("stages_ended", is_stage_end.cast("int"))
        .rows()
        .groupBy(
            *STUDENT_DAY_KEY,
            (col("stages_ended") + 1).cast("int").alias("stage_no"),
            "code",
        )
        .agg(
            F.min("recorded_at").alias("valid_from"),
            F.max(when(is_stage_end, col("next.recorded_at"))).alias("valid_to"),
            count_if(is_last_occurrence).alias("versions"),
        )
    )
    return replace_table(history, resolve_job_dir(spark, output_dir, "mark_history"))


def entry_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each teacher's lag in days between the school day and the first entry of its marks.

    A mark that is entered late misses the weekly report.
    """
    teacher_key = ["school_id", "teacher_no"]
    lag = days_late(col("first.recorded_at"), col("first.att_date"))
    entries = (
        get_first_and_latest_versions(
            District(spark, data_dir).attendance, ["att_date", "teacher_no"]
        )
        .select("school_id", "first.teacher_no", lag.alias("lag"))
        .filter(all_not_null("lag"))
    )

    def count_entries_if(condition: Column) -> Column:
        return F.sum(when(condition, col("frequency")).otherwise(0))

    return (
        build_histogram(entries, teacher_key, "lag")
        .groupBy(*teacher_key)
        .agg(
            F.sum("frequency").alias("entries"),
            count_entries_if(col("lag") < 0).alias("ahead"),
            count_entries_if(col("lag") == 0).alias("same_day"),
            count_entries_if(col("lag") > 0).alias("late"),
            histogram_median("lag").alias("median_lag"),
            histogram_percentile("lag", 90).alias("p90_lag"),
        )
    )


def mark_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-day code corrections by school, original code and final code, with the median delay in hours."""
    correction_key = ["school_id", "from_code", "to_code", "withdrawn"]
    delay_micros = micros_between("first.recorded_at", "newest.recorded_at")
    corrections = (
        get_first_and_latest_versions(
            District(spark, data_dir).attendance, [_all_day_code(), "deleted"]
        )
        .filter(col("first.entry_id") != col("newest.entry_id"))
        .select(
            "school_id",
            col("first.code").alias("from_code"),
            col("newest.code").alias("to_code"),
            (~col("newest.deleted").eqNullSafe(0)).alias("withdrawn"),
            delay_micros.alias("waited"),
        )
    )
    return compute_bucketed_medians(
        corrections, correction_key, "waited", MICROS_PER_MINUTE
    ).select(
        *correction_key,
        col("total").alias("student_days"),
        (col("median") / MICROS_PER_HOUR).alias("median_hours"),
    )


def corrections_after_send(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student-days whose all-day code changed after the school's next report was sent.

    The reports that these families received are now out of date.
    """
    district = District(spark, data_dir)
    send_offsets = [
        F.min(pmod(col("weekday") - weekday, lit(7))) for weekday in range(7)
    ]
    schedules = (
        district.cohort_schedule.filter(col("weekday").between(0, 6))
        .groupBy("school_id")
        .agg(array(*send_offsets).alias("days_to_send"))
    )
    versions = filter_valid_versions(district.attendance).select(
        *STUDENT_DAY_KEY, *VERSION_ORDER, "att_date", _all_day_code()
    )
    send_date = date_add("first_date", get("days_to_send", F.weekday("first_date")))
    is_on_time = utc_date("recorded_at") <= col("send_date")
    was_sent_and_replaced = is_on_time & (utc_date("next_saved") > col("send_date"))
    is_late_and_final = ~is_on_time & col("next_saved").isNull()
    return (
        OrderedGroups.of(versions, STUDENT_DAY_KEY, VERSION_ORDER)
        .with_first("first_date", col("att_date"))
        .with_next("next_saved", col("recorded_at"))
        .rows()
        .join(schedules, "school_id")
        .withColumn("send_date", send_date)
        .filter(was_sent_and_replaced | is_late_and_final)
        .groupBy(*STUDENT_DAY_KEY, col("first_date").alias("att_date"), "send_date")
        .agg(
            null_to_empty(F.max(when(is_on_time, col("code")))).alias("sent_code"),
            F.max(when(~is_on_time, col("code"))).alias("final_code"),
        )
        .filter(col("sent_code") != col("final_code"))
    )
