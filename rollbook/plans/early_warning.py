"""Early-warning jobs: absence streaks, rolling peaks, truancy milestones and absence spikes.

Every window runs over the distinct dates of one student or one school, so partition size is
bounded by the calendar rather than by the input row count.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bit_count,
    col,
    collect_set,
    count_if,
    datediff,
    get,
    lit,
    min_by,
    size,
    sort_array,
    sqrt,
    struct,
    unix_date,
)

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.functions.daymask import count_bits_through
from rollbook.functions.display import UNEXCUSED_TYPE
from rollbook.functions.text import as_code
from rollbook.operators.ledger import (
    explode_day_mask,
    count_days_in_prior_months,
    build_student_months,
)
from rollbook.operators.marks import (
    absences,
    filter_valid_attendance,
    deduplicate_code_map,
)
from rollbook.operators.ordering import aggregate_by
from rollbook.operators.school_days import get_school_dates
from rollbook.sources.district import District
from rollbook.sources.schemas import (
    COUNTED_CELLS,
    STUDENT_SCHOOL_KEY,
    STUDENT_SCHOOL_JOIN_KEY,
)

# Unexcused day counts that trigger a truancy letter.
TRUANCY_LETTER_THRESHOLDS = {"third_on": 3, "sixth_on": 6, "ninth_on": 9}


def absence_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    min_days: int = 3,
) -> DataFrame:
    """Return streaks of consecutive absences on enrolled days, flagging those still ``ongoing``.

    Only a day present ends a streak; weekends, holidays and enrollment gaps do not. Absences can
    therefore be grouped into streaks by the cumulative count of days present (gaps and islands).
    """
    present_mask = col("enrolled").bitwiseXOR(col("absent"))
    student_months = (
        build_student_months(District(spark, data_dir), run_date)
        .withColumns(
            {
                "present_earlier": count_days_in_prior_months(present_mask),
                "present_in_all": F.sum(bit_count(present_mask)).over(
                    Window.partitionBy(*STUDENT_SCHOOL_JOIN_KEY)
                ),
            }
        )
        .filter(col("absent") != 0)
    )
    present_before = col("present_earlier") + count_bits_through(
        present_mask, col("position")
    )
    return (
        explode_day_mask(student_months, "absent")
        .groupBy(
            *STUDENT_SCHOOL_KEY,
            (col("present_in_all") - present_before).alias("present_after"),
        )
        .agg(
            F.min("cal_date").alias("first_date"),
            F.max("cal_date").alias("last_date"),
            F.count("*").alias("absent_days"),
        )
        .filter(col("absent_days") >= min_days)
        .withColumn("ongoing", col("present_after") == 0)
        .drop("present_after")
    )


def rolling_absence_peak(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = 30,
) -> DataFrame:
    """Return each student's rolling calendar-day absence count at its peak and as of the run date."""
    epoch_day = unix_date("att_date")
    rolling_window = (
        Window.partitionBy(*STUDENT_SCHOOL_JOIN_KEY)
        .orderBy(epoch_day)
        .rangeBetween(1 - window_days, 0)
    )
    is_recent = datediff(lit(run_date), "att_date") < window_days
    return (
        absences(District(spark, data_dir))
        .filter(col("att_date") <= run_date)
        .withColumn("missed", F.count("*").over(rolling_window))
        .groupBy(*STUDENT_SCHOOL_KEY)
        .agg(
            F.max("missed").alias("peak_absences"),
            min_by("att_date", struct(-col("missed"), "att_date")).alias("peak_end"),
            count_if(is_recent).alias("recent_absences"),
            F.count("*").alias("total_absences"),
        )
    )


def truancy_milestones(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each student's third, sixth and ninth unexcused dates, which trigger truancy letters.

    A single unexcused period makes the whole day unexcused. Unexcused codes are defined by the
    district code map, not by the school.
    """
    district = District(spark, data_dir)
    # Scalar subquery returning the small set of unexcused codes.
    unexcused_codes = (
        deduplicate_code_map(district.code_map, as_code("code"))
        .filter((col("attended") == 0) & (col("code_type") == UNEXCUSED_TYPE))
        .agg(collect_set("code"))
        .scalar()
    )
    unexcused_df = (
        filter_valid_attendance(district.attendance)
        .filter(col("att_date") <= run_date)
        .filter(arrays_overlap(array(*map(as_code, COUNTED_CELLS)), unexcused_codes))
    )
    letter_dates = [
        get("days", threshold - 1).alias(name)
        for name, threshold in TRUANCY_LETTER_THRESHOLDS.items()
    ]
    return (
        aggregate_by(
            unexcused_df,
            STUDENT_SCHOOL_KEY,
            sort_array(collect_set("att_date")).alias("days"),
        )
        .filter(size("days") >= min(TRUANCY_LETTER_THRESHOLDS.values()))
        .select(
            *STUDENT_SCHOOL_KEY,
            size("days").cast("bigint").alias("unexcused_days"),
            *letter_dates,
        )
    )


def absence_spike_days(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    baseline_days: int = 20,
    deviations: int = 3,
    min_absences: int = 3,
) -> DataFrame:
    """Compare each school's daily absences with a trailing baseline of school days and flag spikes.

    The comparison is scaled by the baseline length and squared to use exact integer arithmetic,
    so rounding error never flags a day that is exactly at the threshold.
    """
    district = District(spark, data_dir)
    join_keys = ["school_id", "cal_date"]
    daily_absences = (
        absences(district)
        .groupBy("school_id", col("att_date").alias("cal_date"))
        .agg(F.count("*").alias("absences"))
    )
    baseline_window = (
        Window.partitionBy("school_id")
        .orderBy("cal_date")
        .rowsBetween(-baseline_days, -1)
    )
    count = col("absences").cast("decimal(14,0)")
    total = col("total")
    scaled_diff = count * baseline_days - total
    scaled_var = col("squares") * baseline_days - total * total
    is_spike = (
        (count >= min_absences)
        & (scaled_diff > 0)
        & (scaled_diff * scaled_diff > scaled_var * deviations**2)
    )
    return (
        get_school_dates(district.calendar, run_date)
        .join(daily_absences, join_keys, "left")
        .fillna(0, ["absences"])
        .withColumns(
            {
                "days": F.count("*").over(baseline_window),
                "total": F.sum(count).over(baseline_window),
                "squares": F.sum(count * count).over(baseline_window),
            }
        )
        .filter(col("days") == baseline_days)
        .select(
            *join_keys,
            "absences",
            (total.cast("double") / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_var) / baseline_days).alias("baseline_sd"),
            is_spike.alias("is_spike"),
        )
    )
