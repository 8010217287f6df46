"""Derive school days from the calendar.

The calendar is always deduplicated by date first, so the size of a school's window partition or
array is bounded by the length of its calendar.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    pmod,
    posexplode,
    reverse,
    sort_array,
    when,
)

from rollbook.config import BusinessRules
from rollbook.functions.dates import date_array, month_start
from rollbook.functions.daymask import MASK_BITS, single_bit_mask, day_of_month_mask
from rollbook.functions.records import all_not_null, is_scheduled, is_school_day
from rollbook.sources.schemas import CELL_TO_SLOT

# Minimum gap between school days, in calendar days, that counts as a break rather than a weekend.
BREAK_GAP_DAYS = 4


def filter_school_days(calendar: DataFrame, end_date: date | None = None) -> DataFrame:
    """Filter the calendar to school days, keeping duplicates."""
    school_days = calendar.filter(
        is_school_day() & all_not_null("school_id", "cal_date")
    )
    return (
        school_days
        if end_date is None
        else school_days.filter(col("cal_date") <= end_date)
    )


def get_school_dates(calendar: DataFrame, end_date: date | None = None) -> DataFrame:
    """Return the distinct ``school_id, cal_date`` pairs that are school days."""
    return (
        filter_school_days(calendar, end_date)
        .select("school_id", "cal_date")
        .distinct()
    )


def build_school_month_masks(
    calendar: DataFrame, end_date: date | None = None
) -> DataFrame:
    """Encode each month's school days as a bitmask: ``school_id, month_start, open_days``."""
    return (
        filter_school_days(calendar, end_date)
        .groupBy("school_id", month_start("cal_date").alias("month_start"))
        .agg(bit_or(day_of_month_mask("cal_date")).alias("open_days"))
    )


def build_day_number_masks(calendar: DataFrame) -> DataFrame:
    """Encode school days as bitmasks over day numbers: ``school_id, block, origin, open_days``.

    Bit ``n`` represents both day number ``block + n`` and date ``origin + n``, so a mask can be
    restricted to a date range and its set bits counted as distinct day numbers. A calendar whose
    day numbers advance with its dates needs five rows per year; each irregularity adds a row with
    a different origin. Days with a null day number have a null block.
    """
    bit_index = coalesce(pmod("day_no", lit(MASK_BITS)), lit(0))
    return (
        filter_school_days(calendar)
        .groupBy(
            "school_id",
            (col("day_no") - bit_index).alias("block"),
            date_sub("cal_date", bit_index).alias("origin"),
        )
        .agg(bit_or(single_bit_mask(bit_index)).alias("open_days"))
    )


def count_scheduled_cells_by_date(calendar: DataFrame) -> DataFrame:
    """Count school-day calendar rows per ``school_id, att_date``: the total as ``listings``, and
    those that schedule each counted cell as ``meets_<cell>``."""
    scheduled_counts = [
        count_if(is_scheduled("bell", slot)).alias(f"meets_{cell}")
        for cell, slot in CELL_TO_SLOT.items()
    ]
    return (
        filter_school_days(calendar)
        .groupBy("school_id", col("cal_date").alias("att_date"))
        .agg(count("*").alias("listings"), *scheduled_counts)
    )


def get_latest_dates(
    df: DataFrame, key: str, limit: int, rank_column: str
) -> DataFrame:
    """Return the latest ``limit`` distinct ``cal_date`` values per key, ranked from 1, oldest first."""
    latest_dates = reverse(
        F.slice(sort_array(collect_set("cal_date"), asc=False), 1, limit)
    )
    return (
        df.groupBy(key)
        .agg(latest_dates.alias("dates"))
        .select(key, posexplode("dates").alias("index", "cal_date"))
        .select(key, (col("index") + 1).alias(rank_column), "cal_date")
    )


def report_days(
    calendar: DataFrame, run_dates: Sequence[date], rules: BusinessRules
) -> DataFrame:
    """Return the days shown in each run's reports: ``run_date, report_day, cal_date``.

    The anchor school's calendar is used for all schools. The result has at most
    ``rules.report_days`` rows per run date, so it is always safe to broadcast.
    """
    candidates = (
        filter_school_days(calendar)
        .filter(col("school_id") == rules.anchor_school)
        .withColumn("run_date", explode(date_array(run_dates)))
        .filter(col("cal_date") <= col("run_date"))
    )
    return get_latest_dates(candidates, "run_date", rules.report_days, "report_day")


def classify_school_days(calendar: DataFrame) -> DataFrame:
    """Return the ``day_kind`` per ``school_id, cal_date``: ``before_break``, ``after_break`` or ``ordinary``."""
    window = Window.partitionBy("school_id").orderBy("cal_date")
    gap_after = datediff(lead("cal_date").over(window), "cal_date")
    gap_before = datediff("cal_date", lag("cal_date").over(window))
    day_kind = (
        when(gap_after >= BREAK_GAP_DAYS, "before_break")
        .when(gap_before >= BREAK_GAP_DAYS, "after_break")
        .otherwise("ordinary")
    )
    return get_school_dates(calendar).withColumn("day_kind", day_kind)
