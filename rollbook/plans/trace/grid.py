"""Trace views for building the attendance grid and its legend from report-day marks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, get, when

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.functions.dates import day_label
from rollbook.functions.display import format_legend, schedule_flag
from rollbook.operators.enrollment import get_report_intervals, get_enrollment_spans
from rollbook.operators.ledger import expand_intervals_to_days
from rollbook.operators.marks import filter_valid_attendance, unpivot_coded_cells
from rollbook.operators.report import cell_names, build_cell_values, legend_labels
from rollbook.operators.school_days import report_days
from rollbook.operators.scope import Schools, Scope, load_cohort, load_schools
from rollbook.operators.week import (
    ALL_DAY_SLOT,
    ReportWeek,
    build_grids,
    unpivot_marked_cells,
)
from rollbook.sources.code_sheet import with_line_status, with_mark_counts
from rollbook.sources.district import District
from rollbook.sources.schemas import (
    ALL_CELLS,
    PERIODS,
    CELL_TO_SLOT,
    STUDENT_SCHOOL_KEY,
    STUDENT_SCHOOL_JOIN_KEY,
)

RECORD_KEY = ["student_id", *STUDENT_SCHOOL_KEY]
STUDENT_KEY = ["school_id", "student_id"]
CELL_COLUMNS = [*STUDENT_KEY, "report_day", "slot", "code"]


def _days(district: District, scope: Scope) -> DataFrame:
    days = report_days(district.calendar, scope.run_dates, district.rules)
    return broadcast(days.withColumnRenamed("cal_date", "att_date"))


def report_day_saves(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Return the non-deleted attendance rows dated on a report day."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    entries = scope.restrict(filter_valid_attendance(district.attendance)).join(
        _days(district, scope), "att_date", "left_semi"
    )
    return entries.select("entry_id", *STUDENT_SCHOOL_KEY, "att_date", *ALL_CELLS)


def saves_per_report_day(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Count attendance rows per school and report day. A gap indicates late data entry."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    entries = scope.restrict(filter_valid_attendance(district.attendance)).join(
        _days(district, scope), "att_date"
    )
    return entries.groupBy("school_id", "report_day", "att_date").agg(
        count("*").alias("saves")
    )


def record_days(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Join each student record to its school's calendar rows for the report days."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    student_days = district.students.join(
        ReportWeek.of(district, scope).calendar, "school_id"
    )
    return student_days.select(*RECORD_KEY, "cal_date", "day_no", "holiday")


def stay_spans(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Return enrollment spans. The grid is populated from ``first_entry`` and ignores ``last_exit``."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    return scope.restrict(get_enrollment_spans(district.enrollments)).select(
        *RECORD_KEY, "first_entry", "last_exit"
    )


def days_since_entry(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Return each student record's report days on or after its first entry date."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    return (
        ReportWeek.of(district, scope)
        .student_days()
        .select(*RECORD_KEY, "first_entry", "cal_date")
    )


def day_headings(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Return the grid heading for each student record and report day."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    heading = day_label("cal_date").alias("heading")
    return (
        ReportWeek.of(district, scope)
        .student_days()
        .select(*RECORD_KEY, "report_day", heading)
    )


def periods_met(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Return the bell schedule per student record and report day, flagging scheduled periods with ``X``."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    flags = [
        schedule_flag("bell", period).alias(f"d{period}") for period in (0, *PERIODS)
    ]
    return (
        ReportWeek.of(district, scope)
        .student_days()
        .select(*RECORD_KEY, "cal_date", "bell", *flags)
    )


def marks_by_day_number(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Return report days joined to attendance on day number, the join key used by the grid."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    attendance = ReportWeek.of(district, scope).saved_rows()
    return attendance.select(*RECORD_KEY, "cal_date", "day_no", *ALL_CELLS)


def marks_by_date(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Left join the year's enrolled school days to their distinct non-deleted marks on date.

    Date is the join key used by the absence counts. Days covered by several intervals are deduplicated.
    """
    district, scope = load_schools(spark, data_dir, run_date, schools)
    marks = unpivot_coded_cells(
        scope.restrict(filter_valid_attendance(district.attendance)),
        [*STUDENT_SCHOOL_JOIN_KEY, "att_date"],
    )
    daily_marks = expand_intervals_to_days(
        get_report_intervals(district.enrollments, scope), district.calendar, marks
    )
    return daily_marks.withColumnRenamed("cal_date", "att_date")


def chosen_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Return the grid's attendance rows, deduplicated to one per student and report day."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    return (
        ReportWeek.of(district, scope)
        .shown_rows()
        .select(*STUDENT_KEY, "report_day", *ALL_CELLS)
    )


def grid_marks(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Unpivot the deduplicated attendance rows into the cells displayed in the grid."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    return unpivot_marked_cells(ReportWeek.of(district, scope).shown_rows()).select(
        *CELL_COLUMNS
    )


def slot_names(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Return each displayed cell with the slot name used by the counts and bell schedules."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    slot = col("slot")
    slot_name = when(slot == ALL_DAY_SLOT, CELL_TO_SLOT["all_day"]).otherwise(
        slot.cast("string")
    )
    return unpivot_marked_cells(ReportWeek.of(district, scope).shown_rows()).select(
        *CELL_COLUMNS, slot_name.alias("slot_name")
    )


def sheet_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Return each line of the stored code sheet with its status and the cohort's mark count."""
    district, scope = load_cohort(spark, data_dir, run_date, schools)
    return with_mark_counts(
        with_line_status(district.code_map), scope.restrict(district.attendance)
    )


def mark_definitions(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Return the code sheet definition of each mark in the grid, with nulls for unmatched codes."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    return (
        ReportWeek.of(district, scope)
        .marks()
        .select(*CELL_COLUMNS, "title", "attended", "code_type")
    )


def mark_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Return the label of each mark in the grid."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    return ReportWeek.of(district, scope).marks().select(*CELL_COLUMNS, "label")


def mark_colours(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Return the background colour of each mark in the grid, with the columns that determine it."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    return (
        ReportWeek.of(district, scope)
        .marks()
        .select(*CELL_COLUMNS, "attended", "code_type", "colour")
    )


def legend_entries(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Return the distinct labels for each student with marks, ordered by first appearance in the grid."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    return build_grids(ReportWeek.of(district, scope).marks()).select(
        *STUDENT_KEY, legend_labels().alias("labels")
    )


def legend_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Format each student's labels as the legend text printed below the grid."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    legend_text = format_legend(legend_labels()).alias("codes_used")
    return build_grids(ReportWeek.of(district, scope).marks()).select(
        *STUDENT_KEY, legend_text
    )


def wide_grids(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    schools: Schools = None,
) -> DataFrame:
    """Return every cell's text and background per student with marks, including those not on the roster."""
    district, scope = load_schools(spark, data_dir, run_date, schools)
    cells = [
        get("grid", index).alias(name)
        for index, name in enumerate(cell_names(district.rules))
    ]
    grids = build_grids(ReportWeek.of(district, scope).marks())
    return grids.withColumn("grid", build_cell_values(district.rules)).select(
        *STUDENT_KEY, *cells
    )
