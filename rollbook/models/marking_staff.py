"""Detect staff whose attendance marking is an outlier within their school."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from rollbook.config import BusinessRules
from rollbook.functions.dates import days_late
from rollbook.functions.records import all_not_null, any_of
from rollbook.functions.text import as_code
from rollbook.operators.marks import has_no_all_day_mark, is_tardy
from rollbook.sources.district import District
from rollbook.sources.schemas import COUNTED_CELLS

TEACHER_KEY = ["school_id", "teacher_no"]
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Relative differences in volume below roughly this fraction are never flagged as unusual.
VOLUME_TOLERANCE = 0.25


def _save_indicators(rules: BusinessRules) -> dict[str, Column]:
    """Return boolean indicators for a save: three for its codes and two for its timing."""
    lag = days_late(col("recorded_at"), col("att_date"))
    return {
        "all_day_share": ~has_no_all_day_mark(),
        "unexplained_share": any_of(
            as_code(c) == rules.unexplained_code for c in COUNTED_CELLS
        ),
        "tardy_share": is_tardy(rules),
        "late_share": lag > 0,
        "ahead_share": lag < 0,
    }


def unusual_marking_staff(
    spark: SparkSession, data_dir: str, *, min_score: float = 4.0, min_saves: int = 20
) -> DataFrame:
    """Score staff who save marks by how far their code mix, timing or volume deviates from their school's.

    Each metric gets a robust z-score: its deviation from the school median, scaled by the spread among
    colleagues plus the sampling variance for the teacher's number of saves. ``score`` is the largest
    absolute z-score, ``signal`` its metric and ``direction`` its sign. ``is_unusual`` flags staff for
    review and is not conclusive: an attendance clerk, for example, is an expected outlier.
    """
    district = District(spark, data_dir)
    indicators = _save_indicators(district.rules)
    teacher_stats = (
        district.attendance.filter(all_not_null(*TEACHER_KEY))
        .select(
            "entry_id",
            *TEACHER_KEY,
            *[condition.alias(name) for name, condition in indicators.items()],
        )
        .distinct()
        .groupBy(*TEACHER_KEY)
        .agg(
            count("*").alias("saves"),
            *[(count_if(n) / count("*")).alias(n) for n in indicators],
        )
        .withColumn("volume", log("saves"))
    )
    metrics = ["volume", *indicators]
    school_quartiles = teacher_stats.groupBy("school_id").agg(
        *[
            percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"usual_{name}")
            for name in metrics
        ]
    )

    def score_metric(name: str) -> Column:
        q1, median, q3 = (col(f"usual_{name}")[i] for i in range(3))
        saves = col("saves")
        if name == "volume":
            sampling_variance = 1 / saves + VOLUME_TOLERANCE**2
        else:
            smoothed_rate = (median * saves + 1) / (saves + 2)
            sampling_variance = smoothed_rate * (1 - smoothed_rate) / saves
        z_score = (col(name) - median) / sqrt(
            ((q3 - q1) / NORMAL_IQR) ** 2 + sampling_variance
        )
        direction = when(z_score < 0, "low").otherwise("high")
        return struct(
            F.abs(z_score).alias("score"),
            lit(name).alias("signal"),
            direction.alias("direction"),
        )

    staff_names = district.staff.groupBy(
        "school_id", col("staff_no").alias("teacher_no")
    ).agg(F.min("staff_name").alias("staff_name"))
    return (
        teacher_stats.join(school_quartiles, "school_id")
        .join(staff_names, TEACHER_KEY, "left")
        .withColumn("furthest", greatest(*[score_metric(name) for name in metrics]))
        .select(*TEACHER_KEY, "staff_name", "saves", *indicators, "furthest.*")
        .withColumn(
            "is_unusual", (col("score") >= min_score) & (col("saves") >= min_saves)
        )
    )
