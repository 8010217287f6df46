"""Exact medians and quantiles, computed from histograms to avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, when


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Build a histogram with one row per group and value, for low-cardinality values such as day counts.

    ``frequency`` counts the rows with that value, ``below`` the group's rows with a smaller value
    and ``total`` all rows in the group. If ``weight_col`` is given, the counts are weighted by it.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*keys, value_col)
        .agg((F.sum(weight_col) if weight_col else count("*")).alias("frequency"))
        .withColumns(
            {
                "below": F.sum("frequency").over(cumulative_window) - col("frequency"),
                "total": F.sum("frequency").over(group_window),
            }
        )
    )


def _contains_median() -> Column:
    """Check whether the histogram bin contains the group's middle row, or either of its two middle rows."""
    below, total = col("below"), col("total")
    return (below * 2 <= total) & ((below + col("frequency")) * 2 >= total)


def histogram_median(value_col: str) -> Column:
    """Aggregate a group's histogram to its median, averaging the two middle values for an even count."""
    return avg(when(_contains_median(), col(value_col)))


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a group's histogram to the smallest value with at least ``percent``% of rows at or below it."""
    reaches_percentile = (col("below") + col("frequency")) * 100 >= col(
        "total"
    ) * percent
    return F.min(when(reaches_percentile, col(value_col)))


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Compute the ``median`` of each group, for low-cardinality values."""
    return (
        build_histogram(df, keys, value_col, weight_col)
        .groupBy(*keys)
        .agg(histogram_median(value_col).alias("median"))
    )


def compute_bucketed_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, width: int
) -> DataFrame:
    """Compute the row count (``total``) and exact ``median`` of each group, for high-cardinality values.

    A coarse histogram with buckets of the given width locates the median. Only the one or two buckets
    that contain it are then expanded to individual values. The keys must not be null.
    """
    bucketed = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("bucket", floor(col(value_col) / width))
    )
    bucket_keys = [*keys, "bucket"]
    median_buckets = (
        build_histogram(bucketed, keys, "bucket", "count")
        .filter(_contains_median())
        .select(
            *bucket_keys,
            col("below").alias("skipped"),
            col("total").alias("group_total")
        )
    )
    return (
        build_histogram(
            bucketed.join(median_buckets, bucket_keys),
            [*bucket_keys, "skipped", "group_total"],
            value_col,
            "count",
        )
        .withColumns(
            {"below": col("below") + col("skipped"), "total": col("group_total")}
        )
        .groupBy(*keys, "total")
        .agg(histogram_median(value_col).alias("median"))
    )
