"""Join strategy helpers.

Jobs add a broadcast hint only when a DataFrame's size is bounded by construction or has been counted.
Most other joins are left to Spark, which broadcasts below its auto-broadcast threshold and otherwise
shuffles and splits skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from rollbook.config import TuningConfig
from rollbook.sources.storage import checkpointed


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, an upper bound on the row count, is within the configured limit."""
    return (
        broadcast(df)
        if max_rows <= TuningConfig.of(df.sparkSession).broadcast_rows
        else df
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint and count an aggregate of a large table, adding a broadcast hint if it is small.

    Spark estimates an aggregate to be about as large as its input. Without the hint, it would shuffle
    the other side of the join before runtime statistics reveal the actual size.
    """
    df = checkpointed(df)
    return broadcast_if_small(df, df.count())


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a hash join to avoid sorting. Expects numeric and date columns, with one row per join key.

    Uses a broadcast join within Spark's auto-broadcast threshold, and otherwise a shuffle hash join with ``df``
    as the build side. The size is based on a row count, since estimates from compressed files are far too low.
    """
    threshold_bytes = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    # Each row takes eight bytes per column plus eight for the null bitmap.
    size_bytes = df.count() * 8 * (len(df.columns) + 1)
    return df.hint("broadcast" if size_bytes <= threshold_bytes else "shuffle_hash")
