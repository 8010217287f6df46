"""Compute the report's all-day absence count for many run dates without aggregating once per date.

A student's count at a school changes on only a few run dates. These deltas are computed in one
pass, and their cumulative sum is a step function that supports an as-of lookup for any run date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    inline,
    lead,
    lit,
    struct,
    when,
)

from rollbook.functions.daymask import mask_date_range, lowest_set_bit
from rollbook.functions.display import template_language_id
from rollbook.functions.records import all_not_null, has_enrollment_started
from rollbook.operators.counts import ALL_DAY, daily_absences
from rollbook.operators.enrollment import get_current_enrollments, is_open_enrollment
from rollbook.operators.roster import build_roster
from rollbook.operators.school_days import build_day_number_masks
from rollbook.operators.scope import ScheduledRuns, SingleRun
from rollbook.sources.district import District
from rollbook.sources.schemas import STUDENT_SCHOOL_KEY, STUDENT_SCHOOL_JOIN_KEY


def _get_enrollment_intervals(district: District, scope: ScheduledRuns) -> DataFrame:
    """Count ``filings`` per student, school, ``enter_date`` and ``leave_date``, as in ``get_report_intervals``.

    ``twins`` counts the closed enrollment records that have a matching open record. When the run
    date equals the leave date, both records describe the same interval and are counted once.
    """
    grouped_enrollments = (
        scope.restrict(get_current_enrollments(district.enrollments))
        .filter(all_not_null(*STUDENT_SCHOOL_KEY, "enter_date"))
        .groupBy("student_id", *STUDENT_SCHOOL_KEY, "enter_date")
        .agg(
            collect_set(struct("leave_date")).alias("ends"),
            bool_or(is_open_enrollment()).alias("open"),
        )
    )
    return (
        grouped_enrollments.select(
            *STUDENT_SCHOOL_KEY, "enter_date", "open", inline("ends")
        )
        .groupBy(*STUDENT_SCHOOL_KEY, "enter_date", "leave_date")
        .agg(
            count("*").alias("filings"),
            count_if(col("open") & ~is_open_enrollment()).alias("twins"),
        )
    )


def _build_delta(valid_from: Column, amount: Column) -> Column:
    return struct(valid_from.alias("valid_from"), amount.cast("bigint").alias("change"))


def build_count_timeline(district: District, scope: ScheduledRuns) -> DataFrame:
    """Return ``num_all_day_abs`` per student and school for run dates in ``[valid_from, valid_until)``.

    The first step starts on the first run date on which the enrollment covers a school day.
    """

    def get_effective_date(day: Column) -> Column:
        """Return the date from which ``day`` counts: itself in an open interval, otherwise the first run date."""
        return when(is_open_enrollment(), day).otherwise(lit(min(scope.run_dates)))

    intervals = _get_enrollment_intervals(district, scope).withColumn(
        "end", coalesce("leave_date", lit(date.max))
    )
    enrolled_mask = mask_date_range(
        col("open_days"), col("origin"), col("enter_date"), col("end")
    )
    first_day = date_add("origin", lowest_set_bit(enrolled_mask))
    start_events = (
        intervals.join(build_day_number_masks(district.calendar), "school_id")
        .filter(enrolled_mask != 0)
        .groupBy(*STUDENT_SCHOOL_KEY)
        .agg(F.min(get_effective_date(first_day)).alias("valid_from"))
        .withColumns({"change": lit(0), "opens": lit(True)})
    )
    weight = col(ALL_DAY)
    duplicate_count = col("twins")
    deltas = array(
        _build_delta(get_effective_date(col("att_date")), weight * col("filings")),
        _build_delta(col("leave_date"), -weight * duplicate_count),
        _build_delta(date_add("leave_date", 1), weight * duplicate_count),
    )
    absence_deltas = (
        daily_absences(district, scope, [ALL_DAY])
        .join(intervals, STUDENT_SCHOOL_JOIN_KEY)
        .filter(col("att_date").between(col("enter_date"), col("end")))
        .select(*STUDENT_SCHOOL_KEY, inline(deltas))
        .filter(col("change") != 0)
    )
    window = Window.partitionBy(*STUDENT_SCHOOL_JOIN_KEY).orderBy("valid_from")
    return (
        start_events.unionByName(absence_deltas, allowMissingColumns=True)
        .groupBy(*STUDENT_SCHOOL_KEY, "valid_from")
        .agg(F.sum("change").alias("change"), bool_or("opens").alias("opens"))
        .select(
            *STUDENT_SCHOOL_KEY,
            "valid_from",
            lead("valid_from").over(window).alias("valid_until"),
            F.sum("change").over(window).alias(ALL_DAY),
            bool_or("opens").over(window).alias("opened"),
        )
        .filter("opened")
        .drop("opened")
    )


def build_roster_timeline(district: District, scope: ScheduledRuns) -> DataFrame:
    """Return every roster row eligible by the last run date, with its count timeline as a ``steps`` array.

    There is at most one step per student, school and date. Each row is exploded downstream, so
    the result is repartitioned round-robin rather than by key to avoid skew.
    """
    students = build_roster(district, SingleRun(max(scope.run_dates))).select(
        *STUDENT_SCHOOL_KEY,
        "student_id",
        "last_name",
        "first_name",
        "enter_date",
        template_language_id().alias("cl"),
    )
    step = struct("valid_from", "valid_until", ALL_DAY)
    steps = (
        build_count_timeline(district, scope)
        .groupBy(*STUDENT_SCHOOL_JOIN_KEY)
        .agg(collect_list(step).alias("steps"))
    )
    num_partitions = int(district.spark.conf.get("spark.sql.shuffle.partitions"))
    return students.join(steps, STUDENT_SCHOOL_JOIN_KEY).repartition(num_partitions)


def get_counts_as_of_run_dates(timeline: DataFrame, scope: ScheduledRuns) -> DataFrame:
    """Look up each run date in the roster timeline, returning the same rows as ``compute_roster_counts``."""
    run_date = col("run_date")
    valid_until = col("valid_until")
    is_effective = (col("valid_from") <= run_date) & (
        valid_until.isNull() | (run_date < valid_until)
    )
    in_range = (col("valid_from") <= max(scope.run_dates)) & (
        valid_until.isNull() | (valid_until > min(scope.run_dates))
    )
    return scope.per_run(timeline.select("*", inline("steps")).filter(in_range)).filter(
        is_effective & has_enrollment_started(run_date)
    )
