"""MLlib logistic regression training and evaluation metrics."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    floor,
    lit,
    try_divide,
)

from rollbook.sources.storage import checkpointed, replace_table

log = logging.getLogger(__name__)

# Training rows whose features match to this many decimals are aggregated into one weighted row.
FEATURE_DECIMALS = 2
RIDGE = 1e-3
# Number of evenly spaced probability thresholds used to compute the ROC curve.
ROC_STEPS = 10_000


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model as an expression over the feature columns, with the training set's positive rate."""

    probability: Column
    training_share: float


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label_col: str
) -> LogisticFit:
    """Fit a model of the boolean ``label_col``. If either class is missing, predict a smoothed positive rate."""
    rounded_features = array(
        *[F.round(feature.cast("double"), FEATURE_DECIMALS) for feature in features]
    )
    weighted_df = checkpointed(
        train_df.groupBy(
            rounded_features.alias("features"),
            col(label_col).cast("int").alias("label"),
        ).count()
    )
    class_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    row_count = sum(class_counts.values())
    positive_count = class_counts.get(1, 0)
    if len(class_counts) < 2:
        smoothed_rate = (positive_count + 1) / (row_count + 2)
        return LogisticFit(lit(smoothed_rate), smoothed_rate)

    estimator = LogisticRegression(weightCol="count", regParam=RIDGE, tol=1e-5)
    model = estimator.fit(
        weighted_df.withColumn("features", array_to_vector("features"))
    )
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    log_odds = model.intercept + sum(
        feature.cast("double") * weight for feature, weight in terms
    )
    return LogisticFit(1 / (1 + exp(-log_odds)), positive_count / row_count)


def evaluate_predictions(
    predictions: DataFrame, label_col: str, probability_col: str, baseline: float
) -> DataFrame:
    """Return one row with ``cases``, ``roc_auc`` and the mean squared errors of the model and a constant baseline."""
    actual = col(label_col).cast("double")
    predicted = col(probability_col)
    bins = predictions.groupBy(floor(predicted * ROC_STEPS).alias("step")).agg(
        count("*").alias("cases"),
        F.sum(actual).alias("positives"),
        F.sum(1 - actual).alias("negatives"),
        F.sum((predicted - actual) ** 2).alias("error"),
        F.sum((baseline - actual) ** 2).alias("baseline_error"),
    )
    # The unpartitioned window covers at most ROC_STEPS + 1 rows. A tie counts as half a concordant pair.
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - col("negatives") / 2
    )
    return bins.withColumn("wins", col("positives") * negatives_below).agg(
        coalesce(F.sum("cases"), lit(0)).alias("cases"),
        try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives")).alias(
            "roc_auc"
        ),
        (F.sum("error") / F.sum("cases")).alias("squared_error"),
        (F.sum("baseline_error") / F.sum("cases")).alias("baseline_squared_error"),
    )


def write_quality_metrics(metrics_df: DataFrame, output_dir: str) -> None:
    """Write a single row of metrics to the ``quality`` table and log it."""
    path = f"{output_dir}/quality"
    log.info(
        "model quality in %s: %s",
        path,
        replace_table(metrics_df, path).first().asDict(),
    )
