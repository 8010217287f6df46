"""Predict which unexplained absences a family will excuse without follow-up."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    log1p,
    posexplode,
    unix_micros,
    weekday,
    when,
)

from rollbook.functions.dates import utc_midnight
from rollbook.functions.records import all_not_null
from rollbook.functions.text import code_or_empty
from rollbook.models.logistic import (
    fit_logistic,
    evaluate_predictions,
    write_quality_metrics,
)
from rollbook.operators.versions import aggregate_by_student_day, save
from rollbook.sources.district import District
from rollbook.sources.schemas import STUDENT_SCHOOL_JOIN_KEY, STUDENT_DAY_KEY
from rollbook.sources.storage import checkpointed, resolve_job_dir

MONDAY, FRIDAY = 0, 4


def _build_cases_with_history(district: District, split_date: date) -> DataFrame:
    """Return one row per student-day first marked unexplained, with point-in-time history features.

    Each student-day produces at most two events: its first save and, if unexplained, its first
    excuse. A student's window partition is therefore bounded by the number of days.
    """
    rules = district.rules
    split_ts = utc_midnight(lit(split_date))
    code = col("code")
    recorded_at = col("recorded_at")

    def is_excuse(value: Column) -> Column:
        return value.isin(*rules.excuse_codes)

    student_days = aggregate_by_student_day(
        district.attendance.withColumn("code", code_or_empty("all_day")),
        F.min(save("code", "att_date")).alias("first"),
        is_excuse(F.max(save("code"))["code"]).alias("excused"),
        is_excuse(F.max(when(recorded_at < split_ts, save("code")))["code"]).alias(
            "excused_by_split"
        ),
        F.min(when(is_excuse(code), recorded_at)).alias("first_excuse"),
    ).select("*", "first.*")
    is_first_save = col("event") == 0
    is_unexplained = code == rules.unexplained_code
    event_times = array(recorded_at, when(is_unexplained, col("first_excuse")))
    history_window = (
        Window.partitionBy(*STUDENT_SCHOOL_JOIN_KEY)
        .orderBy(unix_micros("time"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    history_aggs = {
        "past_cases": count_if(is_first_save & is_unexplained),
        "past_excused": count_if(~is_first_save),
        "past_announced": count_if(is_first_save & is_excuse(code)),
        "last_missed": F.max(
            when(is_first_save & (is_unexplained | is_excuse(code)), col("day_no"))
        ),
    }
    return (
        student_days.filter(is_unexplained | is_excuse(code))
        .select("*", posexplode(event_times).alias("event", "time"))
        .filter(all_not_null("time"))
        .withColumns(
            {
                name: agg_expr.over(history_window)
                for name, agg_expr in history_aggs.items()
            }
        )
        .filter(is_first_save & is_unexplained)
        .select(
            *STUDENT_DAY_KEY,
            "att_date",
            "excused",
            "excused_by_split",
            (recorded_at < split_ts).alias("is_training"),
            *history_aggs,
        )
    )


def _feature_columns() -> list[Column]:
    excused_count = col("past_excused")
    unexcused_count = col("past_cases") - col("past_excused")
    days_since_absence = col("day_no").cast("bigint") - col("last_missed")
    return [
        (excused_count + 1) / (excused_count + unexcused_count + 2),
        log1p(excused_count),
        log1p(unexcused_count),
        log1p("past_announced"),
        days_since_absence.between(1, 3).eqNullSafe(True),
        weekday("att_date").isin(MONDAY, FRIDAY).eqNullSafe(True),
    ]


def excuse_likelihood(
    spark: SparkSession,
    data_dir: str,
    *,
    split_date: date = date(2024, 3, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the ``probability`` that each unexplained absence from ``split_date`` onward will be excused.

    This lets the office follow up on low-probability cases first. To avoid data leakage, the model
    is trained on earlier cases as of that date, and history features use only the student's saves
    before each case. ``excused`` is the observed outcome. Evaluation metrics are written out.
    """
    cases = checkpointed(
        _build_cases_with_history(District(spark, data_dir), split_date)
    )
    model = fit_logistic(
        cases.filter("is_training"), _feature_columns(), "excused_by_split"
    )
    predictions = cases.filter(~col("is_training")).select(
        *STUDENT_DAY_KEY, "excused", model.probability.alias("probability")
    )
    write_quality_metrics(
        evaluate_predictions(
            predictions, "excused", "probability", model.training_share
        ),
        resolve_job_dir(spark, output_dir, "excuse_likelihood"),
    )
    return predictions
