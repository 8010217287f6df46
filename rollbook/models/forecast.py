"""Forecast daily absence counts for each school."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    weekday,
    when,
)

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.models.logistic import write_quality_metrics
from rollbook.operators.ledger import compute_daily_headcounts, build_student_months
from rollbook.operators.school_days import classify_school_days
from rollbook.sources.district import District
from rollbook.sources.storage import checkpointed, resolve_job_dir

RECENT_WEEKS = 8
# Pseudocount added to both observed and expected absences to shrink each factor towards 1.
PRIOR_ABSENCES = 50


def _smoothed_factor(expected: Column) -> Column:
    observed, predicted = (
        coalesce(F.sum(c), lit(0)) for c in (col("absent"), expected)
    )
    return (observed + PRIOR_ABSENCES) / (predicted + PRIOR_ABSENCES)


def _poisson_median(mean: Column) -> Column:
    """Return the standard closed-form approximation of the Poisson median, which minimises expected absolute error."""
    return greatest(floor(mean + 1 / 3 - try_divide(lit(0.02), mean)), lit(0))


def school_absence_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    split_date: date = date(2024, 5, 1),
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each school's daily ``forecast`` and ``actual`` absence counts from ``split_date`` onward.

    The baseline is the school's historical absence rate times its enrollment. The forecast adjusts it
    for day type (weekday and proximity to a break) and for the district's absence level in recent
    weeks. All estimates use marks before ``split_date``. Forecast and baseline errors are written out.
    """
    district = District(spark, data_dir)
    is_training = col("cal_date") < split_date

    def training_total(column: str) -> Column:
        return F.sum(when(is_training, col(column))).over(
            Window.partitionBy("school_id")
        )

    school_rate = coalesce(
        training_total("absent") / training_total("enrolled"), lit(0)
    )
    daily_counts = checkpointed(
        compute_daily_headcounts(build_student_months(district, run_date))
        .join(classify_school_days(district.calendar), ["school_id", "cal_date"])
        .withColumns(
            {"weekday": weekday("cal_date"), "baseline": col("enrolled") * school_rate}
        )
    )

    day_type_key = ["weekday", "day_kind"]
    day_factors = (
        daily_counts.filter(is_training)
        .groupBy(*day_type_key)
        .agg(_smoothed_factor(col("baseline")).alias("day_factor"))
    )
    # Small enough to broadcast: at most seven weekdays times three day types.
    daily_counts = daily_counts.join(
        broadcast(day_factors), day_type_key, "left"
    ).fillna(1.0, ["day_factor"])
    expected_absences = col("baseline") * col("day_factor")
    is_recent = is_training & (
        col("cal_date") >= split_date - timedelta(weeks=RECENT_WEEKS)
    )
    level_factor = (
        daily_counts.filter(is_recent)
        .agg(_smoothed_factor(expected_absences))
        .first()[0]
    )
    forecast = least(
        _poisson_median(expected_absences * level_factor), col("enrolled")
    ).cast("double")
    predictions = daily_counts.filter(~is_training).withColumns(
        {"actual": col("absent"), "forecast": forecast}
    )

    error_metrics = [
        avg(F.abs(col(name) - col("actual"))).alias(f"{name}_mean_absolute_error")
        for name in ("forecast", "baseline")
    ]
    write_quality_metrics(
        predictions.agg(count("*").alias("school_days"), *error_metrics),
        resolve_job_dir(spark, output_dir, "school_absence_forecast"),
    )
    return predictions.select("school_id", "cal_date", "enrolled", "actual", "forecast")
