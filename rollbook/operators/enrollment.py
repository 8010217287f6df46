"""Enrollment intervals. Both bounds are inclusive, and a null leave date means the interval is open-ended."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lit,
    when,
)

from rollbook.functions.records import all_not_null, is_not_deleted
from rollbook.operators.scope import Scope
from rollbook.sources.schemas import STUDENT_SCHOOL_KEY


def is_open_enrollment() -> Column:
    """Check whether the enrollment has no leave date."""
    return col("leave_date").isNull()


def get_latest_school_year(enrollments: DataFrame) -> DataFrame:
    """Return one row with the current ``school_year``, the maximum over all schools' non-deleted rows."""
    return enrollments.filter(is_not_deleted()).agg(
        F.max("school_year").alias("school_year")
    )


def filter_current_year(enrollments: DataFrame) -> DataFrame:
    """Filter to the current school year, including soft-deleted rows."""
    return enrollments.filter(
        col("school_year") == get_latest_school_year(enrollments).scalar()
    )


def get_current_enrollments(enrollments: DataFrame) -> DataFrame:
    """Return the non-deleted enrollments for the current school year."""
    return filter_current_year(enrollments).filter(is_not_deleted())


class SchoolYear(NamedTuple):
    """The current year's non-deleted enrollments and earliest entry date, before which marks are ignored.

    The year and date are collected eagerly and used as literals, so scans can skip files from earlier years.
    """

    enrollments: DataFrame
    first_entry: Column

    @classmethod
    def of(cls, enrollments: DataFrame) -> Self:
        non_deleted = enrollments.filter(is_not_deleted())
        year_starts = non_deleted.groupBy("school_year").agg(F.min("enter_date"))
        year, first_entry = year_starts.orderBy(desc("school_year")).first() or (
            None,
            None,
        )
        return cls(
            non_deleted.filter(col("school_year") == year),
            lit(first_entry).cast("date"),
        )

    def filings(self, scope: Scope) -> DataFrame:
        """Return the enrollment intervals for each run, filling null leave dates with the run date.

        Leave dates after the run date are preserved. The output has ``run_date``, the student-school key,
        ``enter_date`` and ``leave_date``, with one row per distinct student id recorded for the interval.
        """
        leave_date = coalesce("leave_date", "run_date").alias("leave_date")
        valid_df = scope.per_run(self.enrollments).filter(
            all_not_null(*STUDENT_SCHOOL_KEY, "enter_date")
        )
        return (
            valid_df.select(
                "student_id", "run_date", *STUDENT_SCHOOL_KEY, "enter_date", leave_date
            )
            .distinct()
            .drop("student_id")
        )


def get_report_intervals(enrollments: DataFrame, scope: Scope) -> DataFrame:
    """Deduplicate the intervals from ``SchoolYear.filings``, adding each one's row count as ``filings``."""
    intervals = SchoolYear.of(enrollments).filings(scope)
    return intervals.groupBy(*intervals.columns).agg(count("*").alias("filings"))


def get_enrollment_spans(enrollments: DataFrame) -> DataFrame:
    """Return the current year's first entry and last exit per student id and student-school key.

    ``last_exit`` is null if any of the enrollments is still open.
    """
    return (
        filter_current_year(enrollments)
        .groupBy("student_id", *STUDENT_SCHOOL_KEY)
        .agg(
            F.min("enter_date").alias("first_entry"),
            when(count_if(is_open_enrollment()) == 0, F.max("leave_date")).alias(
                "last_exit"
            ),
            count_if(is_open_enrollment()).alias("open_rows"),
            count("leave_date").alias("closed_rows"),
        )
    )


def merge_intervals(
    enrollments: DataFrame, keys: Sequence[str], run_date: date
) -> DataFrame:
    """Merge overlapping or adjacent current-year intervals for each key.

    Returns the keys, ``from_date``, ``to_date`` and the number of distinct ``intervals`` merged.
    Open-ended intervals end on the run date. Intervals are pre-aggregated by start date, so each
    window partition has at most one row per date.
    """
    by_start_date = (
        get_current_enrollments(enrollments)
        .withColumn("leave_date", coalesce("leave_date", lit(run_date)))
        .filter(all_not_null(*keys) & (col("enter_date") <= col("leave_date")))
        .groupBy(*keys, "enter_date")
        .agg(
            F.max("leave_date").alias("reach"),
            count_distinct("leave_date").alias("intervals"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("enter_date")
    prev_max_leave_date = F.max("reach").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        by_start_date.withColumn(
            "after_gap", datediff("enter_date", prev_max_leave_date) > 1
        )
        .withColumn("gaps", count_if("after_gap").over(window))
        .groupBy(*keys, "gaps")
        .agg(
            F.min("enter_date").alias("from_date"),
            F.max("reach").alias("to_date"),
            F.sum("intervals").alias("intervals"),
        )
        .drop("gaps")
    )
