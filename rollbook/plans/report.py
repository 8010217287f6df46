"""The weekly attendance report and its intermediate tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.functions.dates import day_label
from rollbook.functions.display import schedule_flag
from rollbook.functions.records import is_not_deleted
from rollbook.functions.text import as_code
from rollbook.operators.counts import (
    compute_cohort_counts,
    compute_roster_counts,
    with_comparison,
)
from rollbook.operators.report import (
    comparison_columns,
    build_report_rows,
    build_wide_report,
)
from rollbook.operators.school_days import report_days
from rollbook.operators.scope import (
    ScheduledRuns,
    Schools,
    SingleRun,
    consecutive_dates,
    load_cohort,
)
from rollbook.operators.week import ReportWeek
from rollbook.sources.district import District
from rollbook.sources.schemas import PERIODS

# Reports for high, elementary and middle schools are sent on three consecutive days.
SEND_DAYS = 3

COUNT_COLUMNS = [
    "student_id",
    "grade",
    "last_name",
    "first_name",
    "student_no",
    "school_id",
    "cl",
    "num_all_day_abs",
    "num_class_abs",
    "num_days_enr",
    "days_absent",
    "days_enrolled",
    "days_present",
]


def absence_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Count each eligible student's all-day absences, class absences and enrolled days this school year."""
    district = District(spark, data_dir)
    return compute_roster_counts(district, SingleRun(run_date, schools)).select(
        *COUNT_COLUMNS
    )


def cohort_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare each student's absent days with the cohort median, as two bar widths and a colour band.

    The cohort is the schools scheduled for the run date, unless overridden by ``schools``. ``by`` lists
    grouping columns, such as ``school_id``, for computing a separate median per group.
    """
    district, scope = load_cohort(spark, data_dir, run_date, schools)
    return with_comparison(
        compute_cohort_counts(district, scope), district.rules, by
    ).select(*comparison_columns())


def recent_school_days(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the school days shown in the report, labelled and numbered in date order."""
    district = District(spark, data_dir)
    days = report_days(district.calendar, [run_date], district.rules)
    return days.select(
        "report_day", "cal_date", day_label("cal_date").alias("day_label")
    )


def recent_attendance(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Return each student's raw codes on the report days, with an X flag for each scheduled period.

    This is the unfiltered source data for the grid, including all record versions and duplicates.
    """
    week = ReportWeek.of(District(spark, data_dir), SingleRun(run_date, schools))
    period_columns = [
        column
        for period in (0, *PERIODS)
        for column in (
            col(f"p{period}"),
            schedule_flag("bell", period).alias(f"d{period}"),
        )
    ]
    return week.saved_rows().select(
        "school_id", "student_id", "cal_date", "all_day", *period_columns
    )


def week_marks(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Return each mark on the report days with its label and colour, one row per grid cell."""
    week = ReportWeek.of(District(spark, data_dir), SingleRun(run_date, schools))
    return week.marks().select(
        col("school_id").alias("sc"),
        col("student_id").alias("id"),
        "report_day",
        "slot",
        "code",
        "label",
        "colour",
    )


def absence_code_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Return the distinct (code, title) pairs defined by the scheduled schools, or by ``schools`` if given."""
    district, scope = load_cohort(spark, data_dir, run_date, schools)
    return (
        scope.restrict(district.absence_codes.filter(is_not_deleted()))
        .select(as_code("code").alias("code"), "title")
        .distinct()
    )


def weekly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build one wide row per student with all fields of the weekly message: bars, grid and legend.

    The cohort is the schools scheduled for the run date, unless overridden by ``schools``. ``by`` lists
    grouping columns, such as ``school_id``, for computing a separate median per group. Row order is
    not guaranteed; use ``numbered_report`` for sorted output.
    """
    district, scope = load_cohort(spark, data_dir, run_date, schools)
    return build_wide_report(build_report_rows(district, scope, by=by), district.rules)


def send_week_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = SEND_DAYS,
) -> DataFrame:
    """Build the weekly reports for consecutive run dates in one pass, each with its own cohort."""
    district = District(spark, data_dir)
    scope = ScheduledRuns(district.cohort_schedule, consecutive_dates(run_date, days))
    return build_wide_report(
        scope.with_layout(build_report_rows(district, scope)),
        district.rules,
        "run_date",
        "layout",
    )
