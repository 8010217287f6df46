"""Streaming jobs that flag attendance for office follow-up. Each job returns its output table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    asc,
    col,
    collect_list,
    collect_set,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from rollbook.config import BusinessRules
from rollbook.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    day_partition_bucket,
    micros_between,
    utc_date,
)
from rollbook.functions.records import all_not_null, is_not_deleted, is_valid_email
from rollbook.functions.text import as_code, normalize_text
from rollbook.operators.joins import materialize_lookup
from rollbook.operators.marks import filter_full_day_absences, filter_valid_attendance
from rollbook.operators.ordering import OrderedGroups
from rollbook.operators.roster import filter_mail_contacts
from rollbook.operators.versions import VERSION_ORDER, save, filter_valid_versions
from rollbook.sources.district import District
from rollbook.sources.schemas import (
    STUDENT_SCHOOL_KEY,
    STUDENT_SCHOOL_JOIN_KEY,
    STUDENT_DAY_KEY,
)
from rollbook.sources.storage import resolve_job_dir
from rollbook.sources.upsert_table import UpsertTable
from rollbook.streaming.runner import (
    read_attendance_stream,
    count_distinct_by_bucket,
    run_foreach_batch,
    run_rollup,
    run_upserts,
)

NOTICES_SCHEMA = (
    "student_id bigint, att_date date, address string, first_recorded timestamp"
)
EARLIEST_ABSENCES_SCHEMA = "school_id bigint, student_no bigint, earliest array<struct<reached_at timestamp, att_date date>>"
ALERTS_SCHEMA = "school_id bigint, student_no bigint, threshold int, att_date date, reached_at timestamp"
ENTRIES_SCHEMA = (
    "school_id bigint, student_no bigint, day_no int, recorded_at timestamp, entry_id bigint, "
    "code string"
)
MATCHES_SCHEMA = (
    "entry_id bigint, school_id bigint, student_no bigint, day_no int, excuse_entry_id bigint, "
    "excuse_code string, wait_seconds bigint"
)


def stream_absence_notices(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Queue a notice for each opted-in contact as soon as an unexplained absence arrives.

    Notices are deduplicated by student, date and address, even if the absence is recorded again or
    at another school. Late data can only make a notice's ``first_recorded`` earlier. Nothing is sent.
    """
    district = District(spark, data_dir)
    job_dir = resolve_job_dir(spark, output_dir, "absence_notices")
    keys = ["student_id", "att_date", "address"]
    partition_expr = day_partition_bucket(unix_date("att_date"))
    notices = UpsertTable(
        spark,
        f"{job_dir}/table",
        NOTICES_SCHEMA,
        keys,
        [asc("first_recorded")],
        partition_expr,
    )
    students = district.students.filter(is_not_deleted()).select(
        "student_id", *STUDENT_SCHOOL_KEY
    )
    addresses = (
        filter_mail_contacts(district.contacts, district.rules)
        .select("student_id", normalize_text("email").alias("address"))
        .filter(is_valid_email(col("address")))
    )
    first_recorded = F.min("first_recorded").alias("first_recorded")

    def queue_notices(batch: DataFrame, label: str) -> None:
        # Semi-join students and contacts against the batch to reduce them before the shuffle.
        absence_days = materialize_lookup(
            batch.groupBy(*STUDENT_SCHOOL_KEY, "att_date").agg(first_recorded)
        )
        absent_students = students.join(
            absence_days, STUDENT_SCHOOL_JOIN_KEY, "left_semi"
        ).distinct()
        absences = materialize_lookup(
            absent_students.join(absence_days, STUDENT_SCHOOL_JOIN_KEY)
            .groupBy("student_id", "att_date")
            .agg(first_recorded)
        )
        recipients = addresses.join(absences, "student_id", "left_semi").distinct()
        notices.upsert(recipients.join(absences, "student_id"), label)

    unexplained_absences = (
        filter_valid_attendance(read_attendance_stream(district))
        .filter(as_code("all_day") == district.rules.unexplained_code)
        .select(
            *STUDENT_SCHOOL_KEY, "att_date", col("recorded_at").alias("first_recorded")
        )
    )
    run_foreach_batch(unexplained_absences, job_dir, queue_notices)
    return notices.read()


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when a student's absence count exceeds the minimum threshold for the yellow or red band.

    An alert identifies the absence that crossed the threshold and when it was first recorded. Absences
    are re-ranked for every student in a batch, so late data updates alerts instead of duplicating them.

    The state is one row per student with their earliest absences, up to the one that crosses the highest
    threshold. Later absences are safe to drop: an absence can only move earlier in the ranking through
    a new row, in which case it is part of the current batch.
    """
    district = District(spark, data_dir)
    rules = district.rules
    job_dir = resolve_job_dir(spark, output_dir, "threshold_alerts")
    day_keys = [*STUDENT_SCHOOL_KEY, "att_date"]
    thresholds = [rules.band_floor, rules.band_floor * rules.band_factor]
    state_table = UpsertTable(
        spark, f"{job_dir}/earliest", EARLIEST_ABSENCES_SCHEMA, STUDENT_SCHOOL_KEY
    )
    alerts = UpsertTable(
        spark, f"{job_dir}/table", ALERTS_SCHEMA, [*STUDENT_SCHOOL_KEY, "threshold"]
    )
    # One entry per date, so the array size is bounded by the number of calendar days.
    sorted_absences = sort_array(collect_list(struct("reached_at", "att_date")))

    def update_alerts(batch: DataFrame, label: str) -> None:
        existing = state_table.lookup(
            batch.select(*STUDENT_SCHOOL_JOIN_KEY).distinct()
        ).select(*STUDENT_SCHOOL_KEY, inline("earliest"))
        absences = batch.withColumnRenamed("recorded_at", "reached_at").unionByName(
            existing
        )
        deduplicated = absences.groupBy(*day_keys).agg(
            F.min("reached_at").alias("reached_at")
        )
        state_table.upsert(
            deduplicated.groupBy(*STUDENT_SCHOOL_KEY).agg(
                F.slice(sorted_absences, 1, max(thresholds) + 1).alias("earliest")
            ),
            label,
        )
        ranked = state_table.changes(label).select(
            *STUDENT_SCHOOL_KEY, posexplode("earliest").alias("threshold", "absence")
        )
        alerts.upsert(
            ranked.filter(col("threshold").isin(thresholds)).select(
                *STUDENT_SCHOOL_KEY, "threshold", "absence.*"
            ),
            label,
        )

    full_day_absences = filter_full_day_absences(
        read_attendance_stream(district), district.absence_codes, rules
    )
    run_foreach_batch(
        full_day_absences.select(*day_keys, "recorded_at"), job_dir, update_alerts
    )
    return alerts.read()


def stream_absence_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    max_gap_days: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Sessionize each student's absences into episodes. The default gap spans a weekend.

    The state is the student's set of absence dates, bounded by the number of calendar days. Any change
    replaces all of the student's episodes, so a late record that fills a gap merges the adjacent episodes.
    """
    district = District(spark, data_dir)

    def boundary_dates(offset: int) -> Column:
        def is_boundary(day: Column, index: Column) -> Column:
            gap = F.abs(datediff(get("days", index + offset), day))
            return gap.isNull() | (gap > max_gap_days)

        return F.filter("days", is_boundary)

    first_pos, last_pos = (
        array_position("days", col(col_name))
        for col_name in ("first_date", "last_date")
    )
    episodes = (
        filter_full_day_absences(
            read_attendance_stream(district), district.absence_codes, district.rules
        )
        .groupBy(*STUDENT_SCHOOL_KEY)
        .agg(sort_array(collect_set("att_date")).alias("days"))
        .select(
            "*",
            inline(arrays_zip(boundary_dates(-1), boundary_dates(1))).alias(
                "first_date", "last_date"
            ),
        )
        .select(
            *STUDENT_SCHOOL_KEY,
            "first_date",
            "last_date",
            (last_pos - first_pos + 1).alias("absent_days"),
        )
    )
    return run_upserts(
        episodes,
        STUDENT_SCHOOL_KEY,
        resolve_job_dir(spark, output_dir, "absence_episodes"),
    )


def match_excuses(
    entries: DataFrame, rules: BusinessRules, within_hours: int
) -> DataFrame:
    """Match each unexplained entry to the first excuse recorded at or after it for the same student-day.

    Entries are sorted newest first and the last excuse seen is carried forward to each absence. This
    takes a single sort, whereas a join would produce every absence-excuse pair of a student-day.
    """
    is_unexplained = col("code") == rules.unexplained_code
    newest_first = [desc("recorded_at"), is_unexplained.asc(), desc("entry_id")]
    wait_micros = micros_between("recorded_at", "excuse.recorded_at")
    return (
        OrderedGroups.of(entries, STUDENT_DAY_KEY, newest_first)
        .with_previous("excuse", when(~is_unexplained, save("code")))
        .rows()
        .filter(is_unexplained)
        .withColumn(
            "excuse", when(wait_micros <= within_hours * MICROS_PER_HOUR, col("excuse"))
        )
        .select(
            "entry_id",
            *STUDENT_DAY_KEY,
            col("excuse.entry_id").alias("excuse_entry_id"),
            col("excuse.code").alias("excuse_code"),
            floor(wait_micros / MICROS_PER_SECOND).alias("wait_seconds"),
        )
    )


def stream_excuse_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    within_hours: int = 72,
    output_dir: str | None = None,
) -> DataFrame:
    """Match each unexplained absence to the first excuse recorded in the next ``within_hours`` hours, if any.

    An absence is written immediately with a null excuse and updated when one arrives. Unmatched
    absences form the office's call list.
    """
    district = District(spark, data_dir)
    rules = district.rules
    job_dir = resolve_job_dir(spark, output_dir, "excuse_matches")
    keys = [*STUDENT_DAY_KEY, "entry_id"]
    partition_expr = day_partition_bucket("day_no")
    entries = UpsertTable(
        spark, f"{job_dir}/saves", ENTRIES_SCHEMA, keys, divided_by=partition_expr
    )
    matches = UpsertTable(
        spark, f"{job_dir}/table", MATCHES_SCHEMA, keys, divided_by=partition_expr
    )

    def update_matches(batch: DataFrame, label: str) -> None:
        entries.upsert(batch.distinct(), label)
        affected_entries = entries.touched_by(
            label, [*STUDENT_SCHOOL_JOIN_KEY, "day_no"]
        )
        matches.upsert(match_excuses(affected_entries, rules, within_hours), label)

    absences_and_excuses = (
        filter_valid_versions(read_attendance_stream(district))
        .select(*STUDENT_DAY_KEY, *VERSION_ORDER, as_code("all_day").alias("code"))
        .filter(col("code").isin(rules.unexplained_code, *rules.excuse_codes))
    )
    run_foreach_batch(absences_and_excuses, job_dir, update_matches)
    return matches.read()


def stream_illness_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    window_days: int = 7,
    output_dir: str | None = None,
) -> DataFrame:
    """Count illness reports and distinct ill students per school over sliding windows starting each midnight.

    A report belongs to a single day, so reports are counted per day and summed into each window containing
    that day. A student can be ill on several days, so students are counted per window. Both counts are
    exact, and the output includes windows that are still open.
    """
    district = District(spark, data_dir)
    recorded_date = utc_date("recorded_at")
    is_report = col("is_report")

    def member_struct(id_col: str, days_back: int) -> Column:
        day = date_sub(recorded_date, days_back).alias("day")
        return struct(
            lit(id_col == "entry_id").alias("is_report"),
            day,
            col(id_col).alias("member"),
        )

    members = [
        member_struct("entry_id", 0),
        *[member_struct("student_no", offset) for offset in range(window_days)],
    ]
    illnesses = (
        read_attendance_stream(district)
        .filter(is_not_deleted() & all_not_null("school_id"))
        .filter(as_code("all_day") == district.rules.illness_code)
        .select("school_id", inline(array(*members)))
    )
    first_window_start = when(is_report, date_sub("day", window_days - 1)).otherwise(
        col("day")
    )
    partials = count_distinct_by_bucket(
        illnesses, ["day", "school_id", "is_report"], "member"
    ).withColumn("window_start", explode(sequence(first_window_start, "day")))
    aggs = [
        F.sum(when(condition, col("members"))).alias(name)
        for name, condition in {"reports": is_report, "students": ~is_report}.items()
    ]
    job_dir = resolve_job_dir(spark, output_dir, "illness_windows")
    keys = ["school_id", "window_start"]
    return run_rollup(
        partials, keys, "window_start", ["is_report", "day", "bucket"], aggs, job_dir
    )
