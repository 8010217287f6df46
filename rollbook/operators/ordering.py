"""Skew-tolerant window functions and row numbering that avoid processing a large group in a single task."""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from rollbook.config import TuningConfig
from rollbook.operators.joins import materialize_lookup
from rollbook.sources.storage import checkpointed

_GROUP = "_group"
_SEGMENT = "_segment"
_POSITION = "_position"
_CARRY = "_carry"
_HASH = "_hash"

# Expected number of sampled rows for a group at the hot-key threshold.
_PROBE_HITS = 100


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return coalesce(F.sum(value).over(_preceding_rows_frame(window)), lit(0))


def _sort_into_segments(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into sorted segments of similar size and assign monotonically increasing positions.

    The source partition id acts as a salt, so rows with equal sort keys can span segments. Spark resamples
    the range bounds on every evaluation, so the result is checkpointed to give all consumers the same segments.
    """
    return checkpointed(
        df.withColumn(_POSITION, spark_partition_id())
        .repartitionByRange(*order_by, _POSITION)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {_SEGMENT: spark_partition_id(), _POSITION: monotonically_increasing_id()}
        )
    )


def _key_hash(keys: Sequence[str]) -> Column:
    """Return a hash of the keys to use as the leading key in sort-based grouping.

    Spark sorts on an eight-byte prefix of the first key and compares full rows only on ties. With
    the school id first, nearly every prefix ties and the sort takes about twice as long.
    """
    return F.hash(*keys).alias(_HASH)


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Run ``groupBy(...).agg(...)`` with a leading key hash, for sort-based aggregates of structs, strings or arrays."""
    return df.groupBy(_key_hash(keys), *keys).agg(*aggregates).drop(_HASH)


def repartition_evenly(
    df: DataFrame, *keys: Column | str, at_most: int | None = None
) -> DataFrame:
    """Repartition by keys that have few rows each, targeting about ``task_rows`` rows per partition.

    Grouping by these keys then skips map-side aggregation, which would sort every row without reducing the
    data. Spark's own partition sizing uses compressed bytes, which puts too many narrow rows in each task.
    Triggers a count unless ``at_most`` provides an upper bound on the number of rows.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        (df.count() if at_most is None else at_most) / TuningConfig.of(spark).task_rows
    )
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def _repartition_with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.repartition(*keys).select("*", _key_hash(keys))


def top_ranked_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top-ranked rows for each key, including ties. Assumes few rows per key."""
    rank = F.rank().over(Window.partitionBy(_HASH, *keys).orderBy(*order_by))
    ranked = _repartition_with_key_hash(df, keys).withColumn(_POSITION, rank)
    return ranked.filter(col(_POSITION) == 1).select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key. Spark applies the limit within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(_POSITION, row_number).filter(col(_POSITION) == 1).drop(_POSITION)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort the rows and prepend a zero-based global row number as ``output_col``."""
    segments = _sort_into_segments(df, order_by)
    # One row per shuffle partition, so the unpartitioned window and the broadcast both stay small.
    offsets = (
        segments.groupBy(_SEGMENT)
        .agg(count("*").alias("size"), F.min(_POSITION).alias("start"))
        .select(
            _SEGMENT,
            (
                _sum_preceding(col("size"), Window.orderBy(_SEGMENT)) - col("start")
            ).alias(_CARRY),
        )
    )
    row_number = (col(_POSITION) + col(_CARRY)).alias(output_col)
    return segments.join(broadcast(offsets), _SEGMENT).select(row_number, *df.columns)


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-tolerant window operations over ordered groups of unbounded size.

    Regular keys use a standard window. A hot key, such as a null id shared by many records, is
    split into ordered segments. The window runs per segment, and one aggregate row per segment
    propagates the result across segment boundaries. Both paths are exact and preserve every row.
    Without hot keys, the plan is just the standard window.
    """

    ordinary: DataFrame
    hot: DataFrame | None
    window: WindowSpec

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> Self:
        """Split rows into regular and hot groups by estimated size, which requires one scan of the keys.

        Sizes are estimated from a sample. A wrong estimate affects performance but not correctness.
        """
        hot_threshold = TuningConfig.of(df.sparkSession).hot_group_rows
        fraction = min(1.0, _PROBE_HITS / hot_threshold)
        window = Window.partitionBy(_HASH, *keys).orderBy(*order_by)
        # A struct key makes the joins null-safe, so null keys form a group like any other.
        keyed = df.withColumn(_GROUP, struct(*keys))
        sample_counts = (
            keyed.select(_GROUP).sample(fraction, seed=0).groupBy(_GROUP).count()
        )
        hot_keys = sample_counts.filter(
            col("count") >= hot_threshold * fraction
        ).select(_GROUP)
        if hot_keys.isEmpty():
            return cls(_repartition_with_key_hash(df, keys), None, window)
        hot_keys = materialize_lookup(hot_keys)
        regular_df = _repartition_with_key_hash(
            keyed.join(hot_keys, _GROUP, "left_anti").drop(_GROUP), keys
        )
        hot_df = _sort_into_segments(
            keyed.join(hot_keys, _GROUP, "left_semi"), [*keys, *order_by]
        )
        return cls(regular_df, hot_df, window)

    def with_sum_before(self, output_col: str, value: Column) -> Self:
        """Add the running sum of ``value`` over the group's preceding rows, or 0 if there are none."""
        return self._extend(
            output_col, value, _sum_preceding, F.sum(value), operator.add
        )

    def with_previous(self, output_col: str, value: Column) -> Self:
        """Add the last non-null ``value`` among the group's preceding rows."""

        def previous_non_null(column: Column, window: WindowSpec) -> Column:
            return last(column, ignorenulls=True).over(_preceding_rows_frame(window))

        last_non_null = max_by(value, when(value.isNotNull(), col(_POSITION)))
        return self._extend(
            output_col, value, previous_non_null, last_non_null, coalesce
        )

    def with_next(self, output_col: str, value: Column) -> Self:
        """Add the ``value`` of the group's next row. ``value`` must never be null."""

        def next_value(column: Column, window: WindowSpec) -> Column:
            return lead(column).over(window)

        return self._extend(
            output_col, value, next_value, min_by(value, _POSITION), coalesce
        )

    def with_first(self, output_col: str, value: Column) -> Self:
        """Add the ``value`` of the group's first row, even if it is null."""

        def first_value(column: Column, window: WindowSpec) -> Column:
            return first(column).over(window.rowsBetween(Window.unboundedPreceding, 0))

        return self._extend(
            output_col,
            value,
            first_value,
            min_by(value, _POSITION),
            lambda _, carry: carry,
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        regular_df = self.ordinary.drop(_HASH)
        if self.hot is None:
            return regular_df
        return regular_df.unionByName(self.hot.drop(_GROUP, _SEGMENT, _POSITION))

    def _extend(
        self,
        output_col: str,
        value: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
        segment_agg: Column,
        combine_fn: Callable[[Column, Column], Column],
    ) -> Self:
        regular_df = self.ordinary.withColumn(output_col, window_fn(value, self.window))
        if self.hot is None:
            return replace(self, ordinary=regular_df)
        carry_by_segment = materialize_lookup(
            self.hot.groupBy(_GROUP, _SEGMENT)
            .agg(segment_agg.alias(_CARRY))
            .withColumn(
                _CARRY,
                window_fn(col(_CARRY), Window.partitionBy(_GROUP).orderBy(_SEGMENT)),
            )
        )
        segment_window = Window.partitionBy(_GROUP, _SEGMENT).orderBy(_POSITION)
        hot_df = (
            self.hot.withColumn(output_col, window_fn(value, segment_window))
            .join(carry_by_segment, [_GROUP, _SEGMENT])
            .withColumn(output_col, combine_fn(col(output_col), col(_CARRY)))
            .drop(_CARRY)
        )
        return replace(self, ordinary=regular_df, hot=hot_df)
