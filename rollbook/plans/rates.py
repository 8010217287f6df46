"""Attendance rates by student, day, month and group. Every enrolled day counts exactly once."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    getbit,
    grouping,
    grouping_id,
    trim,
    try_divide,
    when,
)

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.functions.daymask import count_bits_through
from rollbook.functions.records import all_not_null, is_not_deleted
from rollbook.functions.text import is_not_blank
from rollbook.operators.ledger import (
    absence_rate,
    day_total_aggregates,
    explode_day_mask,
    compute_daily_headcounts,
    count_days_in_prior_months,
    build_student_months,
    compute_student_totals,
)
from rollbook.operators.marks import filter_valid_attendance, is_tardy
from rollbook.operators.school_days import classify_school_days
from rollbook.session import session_defaults
from rollbook.sources.district import District
from rollbook.sources.schemas import STUDENT_SCHOOL_KEY, STUDENT_SCHOOL_JOIN_KEY
from rollbook.sources.storage import resolve_job_dir, replace_table

# Exclusive upper bound of each tier, as a percentage of enrolled days missed.
TIER_THRESHOLDS = {"satisfactory": 5, "at_risk": 10, "chronic": 20}


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def student_day_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the fact table with one row per student and enrolled school day, partitioned by month.

    Monthly rows are exploded into days just before the write, so the daily rows are never shuffled
    or sorted.
    """
    district = District(spark, data_dir)
    tardies = filter_valid_attendance(district.attendance).filter(
        is_tardy(district.rules)
    )
    student_months = build_student_months(district, run_date, tardy=tardies)
    student_months = student_months.withColumn(
        "absent_before", count_days_in_prior_months("absent")
    )
    absences_to_date = col("absent_before") + count_bits_through(
        col("absent"), col("position")
    )
    flags = [
        (getbit(mask, "position") == 1).alias(mask) for mask in ("absent", "tardy")
    ]
    ledger = explode_day_mask(student_months, "enrolled").select(
        *STUDENT_SCHOOL_KEY,
        "cal_date",
        *flags,
        absences_to_date.alias("absences_to_date"),
        "month_start",
    )
    path = resolve_job_dir(spark, output_dir, "student_day_ledger")
    # Concurrent writers keep one file open per month, so tasks avoid sorting by the partition column.
    with session_defaults(spark, {"spark.sql.maxConcurrentOutputFileWriters": "16"}):
        return replace_table(
            ledger, path, divided_by="month_start", rebalance=False
        ).drop("month_start")


def chronic_absence_tiers(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute each student's absence rate and assign a tier from ``perfect`` to ``severe``."""
    tier = when(col("absent_days") == 0, "perfect")
    for name, percent in TIER_THRESHOLDS.items():
        tier = tier.when(
            col("absent_days") * 100 < col("enrolled_days") * percent, name
        )
    totals = compute_student_totals(District(spark, data_dir), run_date)
    return totals.withColumns(
        {"absence_rate": absence_rate(), "tier": tier.otherwise("severe")}
    )


def daily_attendance_rates(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute each school's daily headcount and its daily, rolling five-day and year-to-date attendance rates."""
    present = col("enrolled") - col("absent")
    enrolled = col("enrolled")
    date_window = Window.partitionBy("school_id").orderBy("cal_date")

    def compute_rate(window: WindowSpec) -> Column:
        return F.sum(present).over(window) / F.sum(enrolled).over(window)

    return compute_daily_headcounts(
        build_student_months(District(spark, data_dir), run_date)
    ).withColumns(
        {
            "attendance_rate": present / enrolled,
            "rate_5_days": compute_rate(date_window.rowsBetween(-4, 0)),
            "rate_to_date": compute_rate(
                date_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def monthly_attendance_rollup(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate enrolled and absent days by school, grade and month, with all subtotals.

    ``grain`` is the grouping ID: it adds 4, 2 and 1 when school, grade and month are rolled up.
    Each student-school key has one school and one grade, so student counts are additive across
    those dimensions. Across months, each key is counted only in its first month. The cube can
    therefore run on pre-aggregated totals without a distinct count.
    """
    district = District(spark, data_dir)
    grades = (
        district.students.filter(is_not_deleted() & all_not_null(*STUDENT_SCHOOL_KEY))
        .groupBy(*STUDENT_SCHOOL_JOIN_KEY)
        .agg(F.max("grade").alias("grade"))
    )
    first_month = F.min("month_start").over(
        Window.partitionBy(*STUDENT_SCHOOL_JOIN_KEY)
    )
    dimensions = ["school_id", "grade", "month_start"]
    monthly_totals = (
        build_student_months(district, run_date)
        .withColumn("is_first", col("month_start") == first_month)
        .join(grades, STUDENT_SCHOOL_JOIN_KEY, "left")
        .groupBy(*dimensions)
        .agg(
            count("*").alias("present"),
            count_if("is_first").alias("new"),
            *day_total_aggregates(),
        )
    )
    student_count = when(grouping("month_start") == 1, F.sum("new")).otherwise(
        F.sum("present")
    )
    return (
        monthly_totals.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("grain"),
            student_count.alias("students"),
            *_sum_columns("enrolled_days", "absent_days"),
        )
        .select("grain", *dimensions, "students", "enrolled_days", "absent_days")
        .withColumn("absence_rate", absence_rate())
    )


def language_group_absence(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare observed absent days per home language with those expected from school-level rates.

    The ratio controls for school, so an ``absence_ratio`` above 1 is not due to the schools a group attends.
    """
    district = District(spark, data_dir)
    languages = (
        district.students.filter(
            is_not_deleted()
            & all_not_null(*STUDENT_SCHOOL_KEY)
            & is_not_blank("home_lang")
        )
        .groupBy(*STUDENT_SCHOOL_KEY)
        .agg(F.min(trim("home_lang")).alias("home_lang"))
    )
    school_window = Window.partitionBy("school_id")
    school_rate = F.sum("absent_days").over(school_window) / F.sum(
        "enrolled_days"
    ).over(school_window)
    return (
        compute_student_totals(district, run_date)
        .join(languages, STUDENT_SCHOOL_KEY, "left")
        .groupBy("school_id", "home_lang")
        .agg(
            count("*").alias("students"), *_sum_columns("enrolled_days", "absent_days")
        )
        .withColumn("expected_days", col("enrolled_days") * school_rate)
        .groupBy("home_lang")
        .agg(*_sum_columns("students", "enrolled_days", "absent_days", "expected_days"))
        .withColumn("absence_ratio", try_divide("absent_days", "expected_days"))
    )


def break_adjacent_absence(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute each school's absence rate for days just before a break, just after one, and all other days."""
    district = District(spark, data_dir)
    return (
        compute_daily_headcounts(build_student_months(district, run_date))
        .join(classify_school_days(district.calendar), ["school_id", "cal_date"])
        .groupBy("school_id", "day_kind")
        .agg(
            F.sum("enrolled").alias("enrolled_days"),
            F.sum("absent").alias("absent_days"),
        )
        .withColumn("absence_rate", absence_rate())
    )
