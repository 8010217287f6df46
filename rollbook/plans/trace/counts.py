"""Trace views for a student's absence counts, bar widths and colour band."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.functions.display import green_band_threshold, round_half_even
from rollbook.functions.records import is_scheduled
from rollbook.operators.counts import (
    ALL_DAY,
    CLASS,
    compute_cohort_counts,
    daily_absences,
    compute_roster_counts,
    with_comparison,
    join_covering_intervals,
    compute_year_counts,
)
from rollbook.operators.enrollment import (
    get_current_enrollments,
    filter_current_year,
    is_open_enrollment,
    get_latest_school_year,
    get_report_intervals,
)
from rollbook.operators.marks import (
    filter_valid_attendance,
    unpivot_coded_cells,
    aggregate_school_codes,
    unpivot_cells,
)
from rollbook.operators.quantiles import compute_medians
from rollbook.operators.report import FILE_SORT_COLUMNS
from rollbook.operators.school_days import filter_school_days
from rollbook.operators.scope import Schools, Scope, load_cohort, load_schools
from rollbook.plans.report import COUNT_COLUMNS
from rollbook.sources.district import District
from rollbook.sources.schemas import COUNTED_CELLS, STUDENT_SCHOOL_KEY

RECORD_KEY = ["student_id", *STUDENT_SCHOOL_KEY]
INTERVAL_COLUMNS = ["enter_date", "leave_date"]
ENTRY_COLUMNS = ["entry_id", *STUDENT_SCHOOL_KEY, "att_date"]


def _get_attendance_entries(district: District, scope: Scope) -> DataFrame:
    return scope.restrict(filter_valid_attendance(district.attendance))


def _get_school_days(district: District) -> DataFrame:
    return filter_school_days(district.calendar).withColumnRenamed(
        "cal_date", "att_date"
    )


def _select_comparison(
    district: District, scope: Scope, *extra_columns: Column | str
) -> DataFrame:
    comparison = with_comparison(compute_cohort_counts(district, scope), district.rules)
    return comparison.select(*RECORD_KEY, ALL_DAY, "num_days_avg_miss", *extra_columns)


def current_school_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current school year, derived from all schools rather than only the scheduled ones."""
    return get_latest_school_year(District(spark, data_dir).enrollments)


def current_year_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the current year's enrollment rows, including soft-deleted ones."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    return scope.restrict(filter_current_year(district.enrollments)).select(
        *RECORD_KEY, *INTERVAL_COLUMNS, "deleted"
    )


def open_and_closed_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the current year's non-deleted enrollment rows with an ``is_open`` flag."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    enrollments = scope.restrict(get_current_enrollments(district.enrollments))
    return enrollments.select(
        *RECORD_KEY, *INTERVAL_COLUMNS, is_open_enrollment().alias("is_open")
    )


def counted_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the distinct enrollment intervals used in the counts, ending open ones on the run date."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    return get_report_intervals(district.enrollments, scope).select(
        *STUDENT_SCHOOL_KEY, *INTERVAL_COLUMNS, "filings"
    )


def school_day_saves(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the non-deleted attendance rows dated on a school day."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    entries = _get_attendance_entries(district, scope).join(
        _get_school_days(district), ["school_id", "att_date"], "left_semi"
    )
    return entries.select(*ENTRY_COLUMNS, *COUNTED_CELLS)


def saved_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Unpivot the counted cells of non-deleted attendance rows, keeping raw values and blanks."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    return unpivot_cells(_get_attendance_entries(district, scope), ENTRY_COLUMNS)


def cell_meanings(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Flag whether the school defines each non-blank cell's code as an absence (null if undefined)."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    marks = unpivot_coded_cells(_get_attendance_entries(district, scope), ENTRY_COLUMNS)
    enriched_marks = marks.join(
        aggregate_school_codes(district.absence_codes), ["school_id", "code"], "left"
    )
    return enriched_marks.select(*ENTRY_COLUMNS, "slot", "code", "means_absent")


def cell_schedules(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Join each non-blank cell to its school day's bell schedules and flag whether its slot is scheduled."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    bell_schedules = (
        _get_school_days(district).select("school_id", "att_date", "bell").distinct()
    )
    marks = unpivot_coded_cells(
        _get_attendance_entries(district, scope), ENTRY_COLUMNS
    ).join(bell_schedules, ["school_id", "att_date"])
    return marks.select(
        *ENTRY_COLUMNS,
        "slot",
        "bell",
        is_scheduled("bell", col("slot")).alias("scheduled")
    )


def covered_absences(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return one row per absent day and covering interval, as each interval counts the day separately."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    intervals = get_report_intervals(district.enrollments, scope)
    absences = join_covering_intervals(
        daily_absences(district, scope, [ALL_DAY]), intervals
    )
    weight = (col(ALL_DAY) * col("filings")).alias("weight")
    return absences.select(*STUDENT_SCHOOL_KEY, "att_date", *INTERVAL_COLUMNS, weight)


def missed_days(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Count all-day absences per student and school, including students not on the roster."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    return compute_year_counts(district, scope, [ALL_DAY]).select(
        *STUDENT_SCHOOL_KEY, ALL_DAY
    )


def missed_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Count class absences per student and school, including students not on the roster."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    return compute_year_counts(district, scope, [CLASS]).select(
        *STUDENT_SCHOOL_KEY, CLASS
    )


def enrolled_days(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Count distinct enrolled school days per student and school, including students not on the roster."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    return compute_year_counts(district, scope, []).select(
        *STUDENT_SCHOOL_KEY, "num_days_enr"
    )


def counted_roster(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the roster rows that get a report: those enrolled for at least one school day."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    return compute_roster_counts(district, scope, []).select(
        *RECORD_KEY, "school_name", "counselor", "num_days_enr"
    )


def sorted_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the cohort's counts in report file order, ascending by class absences."""
    district, scope = load_cohort(spark, data_dir, run_date, schools)
    return (
        compute_roster_counts(district, scope)
        .select(*COUNT_COLUMNS)
        .orderBy(*FILE_SORT_COLUMNS)
    )


def exact_median(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the cohort's unrounded median of all-day absences."""
    district, scope = load_cohort(spark, data_dir, run_date, schools)
    return compute_medians(
        compute_roster_counts(district, scope, [ALL_DAY]), ["run_date"], ALL_DAY
    )


def cohort_medians(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return each student's all-day absence count with the cohort's rounded median."""
    district, scope = load_cohort(spark, data_dir, run_date, schools)
    return _select_comparison(district, scope)


def school_medians(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the exact and rounded median of all-day absences, treating each school as its own cohort."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    medians = compute_medians(
        compute_roster_counts(district, scope, [ALL_DAY]), ["school_id"], ALL_DAY
    )
    return medians.withColumn("num_days_avg_miss", round_half_even(col("median")))


def band_baselines(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return each student's green band threshold, the maximum all-day absences allowed in that band."""
    district, scope = load_cohort(spark, data_dir, run_date, schools)
    threshold = green_band_threshold(col("num_days_avg_miss"), district.rules)
    return _select_comparison(district, scope, threshold.alias("baseline"))


def student_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the width of each student's absence bar."""
    district, scope = load_cohort(spark, data_dir, run_date, schools)
    return _select_comparison(district, scope, "stumiss_width")


def cohort_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the width of the cohort median bar in each student's message."""
    district, scope = load_cohort(spark, data_dir, run_date, schools)
    return _select_comparison(district, scope, "avgmiss_width")


def bands(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None
) -> DataFrame:
    """Return the colour band of each student's absence bar."""
    district, scope = load_cohort(spark, data_dir, run_date, schools)
    return _select_comparison(district, scope, "abs_graph_bg")
