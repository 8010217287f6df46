"""Deduplicated enrolled and absent days, the basis for all rates and trends.

The ledger has one row per student, school and month, with days stored as bitmasks. That is about
1/18 of the rows of a student-by-day table. It is built in a single aggregation: enrollments and
marks are unioned and combined with bitwise OR instead of being joined.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    date_add,
    explode,
    expr,
    getbit,
    lit,
    posexplode,
    sequence,
    when,
)

from rollbook.functions.dates import month_start
from rollbook.functions.daymask import MONTH_BITS, day_of_month_mask, mask_date_range
from rollbook.functions.records import all_not_null
from rollbook.operators.enrollment import SchoolYear
from rollbook.operators.marks import filter_full_day_absences
from rollbook.operators.ordering import repartition_evenly
from rollbook.operators.school_days import build_school_month_masks
from rollbook.sources.district import District
from rollbook.sources.schemas import STUDENT_SCHOOL_KEY, STUDENT_SCHOOL_JOIN_KEY

STAY_MONTH_KEY = [*STUDENT_SCHOOL_JOIN_KEY, "month_start"]


def build_enrollment_masks(
    year: SchoolYear, calendar: DataFrame, end_date: date
) -> DataFrame:
    """Return ``student_id`` and the ``enrolled`` school-day bitmask for each current enrollment and month."""
    leave_date = coalesce("leave_date", lit(end_date))
    enrolled_mask = mask_date_range(
        col("open_days"), col("month_start"), col("enter_date"), leave_date
    )
    return (
        year.enrollments.filter(all_not_null(*STUDENT_SCHOOL_KEY))
        .join(build_school_month_masks(calendar, end_date), "school_id")
        .select("student_id", *STAY_MONTH_KEY, enrolled_mask.alias("enrolled"))
        .filter(col("enrolled") != 0)
    )


def build_attendance_masks(
    attendance: DataFrame, mask_col: str, end_date: date
) -> DataFrame:
    """Return each attendance row's student-school key and month, with its day as a bitmask in ``mask_col``."""
    return attendance.filter(col("att_date") <= end_date).select(
        *STUDENT_SCHOOL_KEY,
        month_start("att_date").alias("month_start"),
        day_of_month_mask("att_date").alias(mask_col),
    )


def build_student_months(
    district: District, end_date: date, **extra_marks: DataFrame
) -> DataFrame:
    """Build the ``enrolled`` and ``absent`` bitmasks per student, school and month with an enrolled day.

    Each extra keyword argument adds a bitmask column of that name, built from the given attendance rows.
    All bitmasks are restricted to enrolled days.
    """
    absences = filter_full_day_absences(
        district.attendance, district.absence_codes, district.rules
    )
    marks_by_name = {"absent": absences} | extra_marks
    year = SchoolYear.of(district.enrollments)
    in_year = col("att_date") >= year.first_entry
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            build_attendance_masks(df.filter(in_year), name, end_date)
            for name, df in marks_by_name.items()
        ),
        build_enrollment_masks(year, district.calendar, end_date),
    )
    enrolled_mask = bit_or("enrolled")
    mark_masks = [
        coalesce(bit_or(name), lit(0)).bitwiseAND(enrolled_mask).alias(name)
        for name in marks_by_name
    ]
    return (
        combined.groupBy(*STAY_MONTH_KEY)
        .agg(enrolled_mask.alias("enrolled"), *mark_masks)
        .filter(all_not_null("enrolled"))
    )


def day_total_aggregates() -> list[Column]:
    """Return expressions that aggregate student-months to ``enrolled_days`` and ``absent_days``."""
    return [
        F.sum(bit_count(mask)).alias(f"{mask}_days") for mask in ("enrolled", "absent")
    ]


def absence_rate() -> Column:
    """Return the ratio of ``absent_days`` to ``enrolled_days``."""
    return col("absent_days") / col("enrolled_days")


def compute_student_totals(district: District, end_date: date) -> DataFrame:
    """Compute ``enrolled_days`` and ``absent_days`` for each student-school pair with an enrolled day."""
    return (
        build_student_months(district, end_date)
        .groupBy(*STUDENT_SCHOOL_KEY)
        .agg(*day_total_aggregates())
    )


def count_days_in_prior_months(mask_col: Column | str) -> Column:
    """Count the days set in the bitmask over all earlier months for the same student and school."""
    window = Window.partitionBy(*STUDENT_SCHOOL_JOIN_KEY).orderBy("month_start")
    return F.sum(bit_count(mask_col)).over(window) - bit_count(mask_col)


def explode_day_mask(monthly_masks: DataFrame, mask_col: str) -> DataFrame:
    """Explode a day bitmask into one row per set bit, with its bit ``position`` and ``cal_date``."""
    return (
        monthly_masks.withColumn(
            "position", explode(sequence(lit(0), lit(MONTH_BITS - 1)))
        )
        .filter(getbit(mask_col, "position") == 1)
        .withColumn("cal_date", date_add("month_start", "position"))
    )


def expand_intervals_to_days(
    intervals: DataFrame, calendar: DataFrame, marks: DataFrame
) -> DataFrame:
    """Expand closed intervals to distinct school days (``cal_date``) per student and school, with their marks.

    Each day has one row per distinct ``slot, code`` in ``marks`` for that student, school and ``att_date``,
    or one row with nulls if there are none. Intervals and marks are combined as bitmasks before exploding,
    so the daily rows are never shuffled.
    """
    enrolled_mask = mask_date_range(
        col("open_days"), col("month_start"), col("enter_date"), col("leave_date")
    )
    interval_months = intervals.join(
        build_school_month_masks(calendar), "school_id"
    ).filter(enrolled_mask != 0)
    mark_masks = marks.filter(
        all_not_null(*STUDENT_SCHOOL_KEY, "att_date", "slot")
    ).select(
        *STUDENT_SCHOOL_KEY,
        month_start("att_date").alias("month_start"),
        day_of_month_mask("att_date").alias("days"),
        "slot",
        "code",
    )
    combined = mark_masks.unionByName(
        interval_months.select(*STAY_MONTH_KEY, enrolled_mask.alias("days")),
        allowMissingColumns=True,
    )
    grouped = repartition_evenly(combined, *STAY_MONTH_KEY).groupBy(
        *STAY_MONTH_KEY, "slot", "code"
    )
    day_mask = col("days")
    is_mark = col("slot").isNotNull()

    def bit_or_if(condition: Column) -> Column:
        return bit_or(when(condition, day_mask).otherwise(0)).over(
            Window.partitionBy(*STAY_MONTH_KEY)
        )

    output_mask = day_mask.bitwiseAND(
        when(is_mark, bit_or_if(~is_mark)).otherwise(bitwise_not(bit_or_if(is_mark)))
    )
    monthly_masks = grouped.agg(bit_or(day_mask).alias("days")).withColumn(
        "shown", output_mask
    )
    return explode_day_mask(monthly_masks, "shown").select(
        *STUDENT_SCHOOL_KEY, "cal_date", "slot", "code"
    )


def compute_daily_headcounts(student_months: DataFrame) -> DataFrame:
    """Count ``enrolled`` and ``absent`` students per ``school_id, cal_date``, omitting days with no enrollment.

    The bitmasks are summed per bit position first, so only school-level rows are exploded into days.
    """

    def sum_by_bit_position(mask_col: str) -> Column:
        sums = ", ".join(
            f"sum(getbit({mask_col}, {position}))" for position in range(MONTH_BITS)
        )
        return expr(f"array({sums})").alias(mask_col)

    exploded_days = posexplode(arrays_zip("enrolled", "absent")).alias(
        "position", "day"
    )
    return (
        student_months.groupBy("school_id", "month_start")
        .agg(sum_by_bit_position("enrolled"), sum_by_bit_position("absent"))
        .select("school_id", "month_start", exploded_days)
        .select(
            "school_id", date_add("month_start", "position").alias("cal_date"), "day.*"
        )
        .filter(col("enrolled") > 0)
    )
