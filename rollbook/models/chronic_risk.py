"""Predict chronic absence risk from first-term attendance."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    col,
    date_sub,
    least,
    lit,
    shiftleft,
    sqrt,
)

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.functions.daymask import mask_date_range
from rollbook.models.logistic import (
    fit_logistic,
    evaluate_predictions,
    write_quality_metrics,
)
from rollbook.operators.ledger import build_student_months
from rollbook.sources.district import District
from rollbook.sources.schemas import STUDENT_SCHOOL_KEY
from rollbook.sources.storage import checkpointed, resolve_job_dir

CHRONIC_PERCENT = 10
MIN_DAYS_PER_TERM = 20
# One in this many students is held out of training for evaluation. All students are scored.
HOLDOUT_MODULUS = 5


def _compute_term_totals(
    district: District, split_date: date, run_date: date
) -> DataFrame:
    month = col("month_start")
    split = lit(split_date)

    def count_days(mask: Column, start_date: Column, end_date: Column) -> Column:
        return F.sum(bit_count(mask_date_range(mask, month, start_date, end_date)))

    early_range = (month, date_sub(split, 1))
    late_range = (split, lit(run_date))
    enrolled = col("enrolled")
    absent = col("absent")
    # First day of each run of consecutive absences. One long illness is less predictive than many separate absences.
    spell_starts = absent.bitwiseAND(bitwise_not(shiftleft(absent, 1)))
    return (
        build_student_months(district, run_date)
        .groupBy(*STUDENT_SCHOOL_KEY)
        .agg(
            count_days(enrolled, *early_range).alias("early_days"),
            count_days(absent, *early_range).alias("early_absent"),
            count_days(spell_starts, *early_range).alias("early_spells"),
            count_days(enrolled, *late_range).alias("late_days"),
            count_days(absent, *late_range).alias("late_absent"),
        )
        .filter(least("early_days", "late_days") >= MIN_DAYS_PER_TERM)
    )


def chronic_absence_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    split_date: date = date(2024, 1, 1),
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each student's ``risk`` of missing at least 10% of enrolled days from ``split_date`` onward.

    Features use only the days before that date. ``chronic`` is the observed outcome. The
    ``held_out`` students are excluded from training, and evaluation metrics for them are written out.
    """
    students = checkpointed(
        _compute_term_totals(
            District(spark, data_dir), split_date, run_date
        ).withColumns(
            {
                "chronic": col("late_absent") * 100
                >= col("late_days") * CHRONIC_PERCENT,
                "held_out": col("student_no") % HOLDOUT_MODULUS == 0,
            }
        )
    )
    features = [
        sqrt(col(count_col) / col("early_days"))
        for count_col in ("early_absent", "early_spells")
    ]
    model = fit_logistic(students.filter(~col("held_out")), features, "chronic")
    predictions = students.select(
        *STUDENT_SCHOOL_KEY, "chronic", "held_out", model.probability.alias("risk")
    )
    write_quality_metrics(
        evaluate_predictions(
            predictions.filter("held_out"), "chronic", "risk", model.training_share
        ),
        resolve_job_dir(spark, output_dir, "chronic_absence_risk"),
    )
    return predictions
