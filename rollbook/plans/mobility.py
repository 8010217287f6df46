"""Student mobility jobs: enrollment spans, transfers and concurrent enrollments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.functions.records import all_not_null, is_not_deleted
from rollbook.operators.enrollment import (
    SchoolYear,
    get_current_enrollments,
    is_open_enrollment,
    merge_intervals,
    get_enrollment_spans,
)
from rollbook.operators.ledger import (
    STAY_MONTH_KEY,
    absence_rate,
    day_total_aggregates,
    build_enrollment_masks,
    build_attendance_masks,
)
from rollbook.operators.marks import filter_full_day_absences
from rollbook.sources.district import District
from rollbook.sources.schemas import STUDENT_SCHOOL_KEY


def enrollment_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this year's first entry and last exit per student and school; exit is null if any row is open."""
    return get_enrollment_spans(District(spark, data_dir).enrollments)


def merged_enrollments(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Merge overlapping and adjacent enrollment intervals per student and school."""
    return merge_intervals(
        District(spark, data_dir).enrollments, STUDENT_SCHOOL_KEY, run_date
    )


def student_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this year's transfers between schools, with the gap in days between exit and entry.

    ``gap_days`` is 0 for adjacent enrollments, negative for an overlap and null if the previous
    school recorded no exit. Rows are deduplicated by school and entry date, keeping the latest
    exit, so each student's window partition has at most one row per school and date.
    """
    exit_date = when(~bool_or(is_open_enrollment()), F.max("leave_date"))
    student_window = Window.partitionBy("student_id").orderBy("enter_date", "school_id")
    return (
        get_current_enrollments(District(spark, data_dir).enrollments)
        .filter(all_not_null("student_id", "school_id", "enter_date"))
        .groupBy("student_id", "school_id", "enter_date")
        .agg(exit_date.alias("left_on"))
        .select(
            "student_id",
            col("school_id").alias("from_school"),
            lead("school_id").over(student_window).alias("to_school"),
            "left_on",
            lead("enter_date").over(student_window).alias("entered_on"),
        )
        .filter(col("from_school") != col("to_school"))
        .withColumn("gap_days", datediff("entered_on", "left_on") - 1)
    )


def year_to_year_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each school's students by next year's school; ``to_school`` is null if they did not return.

    For each year, a student is assigned to the school with the latest entry date.
    """
    valid_enrollments = District(spark, data_dir).enrollments.filter(
        is_not_deleted() & all_not_null("student_id", "school_id", "school_year")
    )
    latest_entry_first = struct(
        col("enter_date").isNull(), -unix_date("enter_date"), "school_id"
    )
    student_window = Window.partitionBy("student_id").orderBy("school_year")
    is_enrolled_next_year = lead("school_year").over(student_window) - 1 == col(
        "school_year"
    )
    origin_window = Window.partitionBy("school_year", "from_school")
    return (
        valid_enrollments.groupBy("student_id", "school_year")
        .agg(min_by("school_id", latest_entry_first).alias("from_school"))
        .withColumn(
            "to_school",
            when(is_enrolled_next_year, lead("from_school").over(student_window)),
        )
        .groupBy("school_year", "from_school", "to_school")
        .agg(count("*").alias("students"))
        .filter(
            col("school_year") < valid_enrollments.agg(F.max("school_year")).scalar()
        )
        .withColumn("share", col("students") / F.sum("students").over(origin_window))
    )


def concurrent_enrollments(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return students enrolled at two schools at the same time, with the overlapping dates.

    Two intervals overlap if and only if one contains the other's start date. Each interval is
    therefore equi-joined on only the student's start dates that it contains, so the join never
    produces non-overlapping pairs.
    """
    enrollments = District(spark, data_dir).enrollments
    student_window = Window.partitionBy("student_id")
    intervals = (
        merge_intervals(enrollments, ["student_id", "school_id"], run_date)
        .withColumns(
            {
                "starts": collect_set("from_date").over(student_window),
                "has_two_schools": F.min("school_id").over(student_window)
                < F.max("school_id").over(student_window),
            }
        )
        .filter("has_two_schools")
    )
    contained_starts = F.filter(
        "starts", lambda day: day.between(col("from_date"), col("to_date"))
    )
    other_intervals = intervals.select(
        "student_id",
        col("school_id").alias("other_school"),
        col("from_date").alias("start"),
        col("to_date").alias("other_end"),
    )
    # Intervals with the same start date match twice; deduplicate by keeping the lower school ID's row.
    is_canonical_pair = (col("from_date") < col("start")) | (
        col("school_id") < col("other_school")
    )
    school_cols = ["school_id", "other_school"]
    overlap_end = least("to_date", "other_end")
    return (
        intervals.withColumn("start", explode(contained_starts))
        .join(other_intervals, ["student_id", "start"])
        .filter(is_canonical_pair)
        .groupBy(
            "student_id",
            least(*school_cols).alias("school_a"),
            greatest(*school_cols).alias("school_b"),
        )
        .agg(
            F.min("start").alias("first_shared"),
            F.max(overlap_end).alias("last_shared"),
            F.sum(datediff(overlap_end, "start") + 1).alias("shared_days"),
        )
    )


def district_absence_totals(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each student's enrolled and absent days across all schools, counting each date once.

    Per-school totals reset at each transfer, so they undercount absences for students who move.
    """
    district = District(spark, data_dir)
    full_day_absences = filter_full_day_absences(
        district.attendance, district.absence_codes, district.rules
    )
    absence_masks = (
        build_attendance_masks(full_day_absences, "absent", run_date)
        .groupBy(*STAY_MONTH_KEY)
        .agg(bit_or("absent").alias("absent"))
    )
    absent_while_enrolled = coalesce("absent", lit(0)).bitwiseAND(col("enrolled"))
    year = SchoolYear.of(district.enrollments)
    enrollment_masks = build_enrollment_masks(year, district.calendar, run_date).filter(
        all_not_null("student_id")
    )
    school_counts = enrollment_masks.groupBy("student_id").agg(
        count_distinct("school_id").alias("school_count")
    )
    day_totals = (
        enrollment_masks.join(absence_masks, STAY_MONTH_KEY, "left")
        .groupBy("student_id", "month_start")
        .agg(
            bit_or("enrolled").alias("enrolled"),
            bit_or(absent_while_enrolled).alias("absent"),
        )
        .groupBy("student_id")
        .agg(*day_total_aggregates())
    )
    return school_counts.join(day_totals, "student_id").withColumn(
        "absence_rate", absence_rate()
    )
