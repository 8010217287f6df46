"""Absence rates adjusted for the days on which each student was enrolled."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.operators.joins import broadcast_if_small
from rollbook.operators.ledger import (
    absence_rate,
    day_total_aggregates,
    explode_day_mask,
    compute_daily_headcounts,
    build_student_months,
)
from rollbook.sources.district import District
from rollbook.sources.schemas import STUDENT_SCHOOL_KEY
from rollbook.sources.storage import checkpointed

SCHOOL_DAY_KEY = ["school_id", "cal_date"]
PATTERN_KEY = ["school_id", "pattern_no"]


def _compute_exposures(
    pattern_days: DataFrame, days: DataFrame, iterations: int
) -> DataFrame:
    """Return each enrollment pattern's exposure: the sum of its day factors in the final iteration.

    ``pattern_days`` has one row per pattern and day and is partitioned by pattern, so each iteration
    shuffles only one partial sum per school day.
    """
    school_day_count = days.count()

    def join_factors(factors: DataFrame) -> DataFrame:
        return pattern_days.join(
            broadcast_if_small(factors, school_day_count), SCHOOL_DAY_KEY
        )

    def estimate_factors(rates: DataFrame) -> DataFrame:
        return rates.groupBy(*SCHOOL_DAY_KEY, "absent").agg(
            (col("absent") / F.sum("rate")).alias("factor")
        )

    absent_days = col("absent_days")
    factors = estimate_factors(
        join_factors(days).withColumn("rate", absent_days / col("enrolled_days"))
    )
    exposure = F.sum("factor").over(Window.partitionBy(*PATTERN_KEY))
    for _ in range(iterations - 2):
        factors = estimate_factors(
            join_factors(factors).withColumn("rate", absent_days / exposure)
        )
    return (
        join_factors(factors)
        .groupBy(*PATTERN_KEY)
        .agg(F.sum("factor").alias("exposure"))
    )


def adjusted_absence_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    iterations: int = 10
) -> DataFrame:
    """Return each student's ``raw_rate`` of absence and an ``adjusted_rate`` that controls for day effects.

    Absence probability is modelled as a student rate times a school-day factor, and the two are
    fitted alternately. For example, a student enrolled only in winter is not penalised for the
    flu season.

    Students at a school with identical enrolled days are grouped into one enrollment pattern.
    Patterns and days with no absences are filtered out, since their rate or factor is 0. The
    iterations therefore run on far fewer rows than there are student-days.
    """
    if iterations < 2:
        raise ValueError(
            "the first iteration gives the raw rate, so at least two are needed"
        )
    students = checkpointed(
        build_student_months(District(spark, data_dir), run_date)
        .groupBy(*STUDENT_SCHOOL_KEY)
        .agg(
            sort_array(collect_list(struct("month_start", "enrolled", "absent"))).alias(
                "months"
            ),
            *day_total_aggregates(),
        )
    )
    daily_absences = checkpointed(
        compute_daily_headcounts(students.select("school_id", inline("months")))
        .filter(col("absent") > 0)
        .drop("enrolled")
    )
    students = students.withColumn(
        "months", transform("months", lambda m: m.dropFields("absent"))
    )
    patterns = checkpointed(
        students.filter(col("absent_days") > 0)
        .groupBy("school_id", "months", "enrolled_days")
        .agg(
            F.min("student_no").alias("pattern_no"),
            F.sum("absent_days").alias("absent_days"),
        )
    )
    pattern_months = patterns.repartition(*PATTERN_KEY).select(
        *PATTERN_KEY, "enrolled_days", "absent_days", inline("months")
    )
    exposures = _compute_exposures(
        explode_day_mask(pattern_months, "enrolled"), daily_absences, iterations
    )
    # A school's full-year students share one pattern, so broadcast the patterns if small to avoid a skewed shuffle.
    pattern_month_count = patterns.agg(F.sum(size("months"))).first()[0] or 0
    exposure_lookup = broadcast_if_small(
        patterns.select(*PATTERN_KEY, "months").join(exposures, PATTERN_KEY),
        pattern_month_count,
    )
    return students.join(exposure_lookup, ["school_id", "months"], "left").select(
        *STUDENT_SCHOOL_KEY,
        absence_rate().alias("raw_rate"),
        coalesce(col("absent_days") / col("exposure"), lit(0.0)).alias("adjusted_rate"),
    )
