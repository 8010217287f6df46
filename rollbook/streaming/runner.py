"""Helpers for reading the attendance stream and writing streaming queries to tables.

A query's offsets and state are checkpointed next to its tables. On restart, Spark replays the
in-flight micro-batch with the same batch id, and the tables skip ids they have already committed.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, shiftright, size, unix_date

from rollbook.config import TuningConfig
from rollbook.functions.dates import day_partition_bucket
from rollbook.session import session_defaults
from rollbook.sources.district import District
from rollbook.sources.schemas import SCHEMAS, get_schema_ddl
from rollbook.sources.upsert_table import UpsertTable

# Without a watermark the state spans the whole school year, so keep it off-heap in RocksDB.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A bucket holds 2**12 consecutive ids.
_BUCKET_BITS = 12


def read_attendance_stream(district: District) -> DataFrame:
    """Read existing and newly loaded attendance files as a stream, using the declared schema."""
    return (
        district.spark.readStream.schema(SCHEMAS["attendance"])
        .option("maxFilesPerTrigger", TuningConfig.of(district.spark).files_per_batch)
        # By default, Spark ignores new files that are over a week older than the latest file.
        .option("maxFileAge", "36500d")
        .parquet(district.arrivals("attendance"))
    )


def run_foreach_batch(
    updates: DataFrame, job_dir: str, process_batch: Callable[[DataFrame, str], None]
) -> None:
    """Call ``process_batch`` on each micro-batch of new or updated rows, with a label that is stable across replays.

    Returns once all available data is processed, or runs indefinitely if ``stream_interval`` is set.
    """
    spark = updates.sparkSession
    interval = TuningConfig.of(spark).stream_interval
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: process_batch(batch, f"batch_{batch_id}"))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with session_defaults(spark, _STATE_STORE_CONFIG):
        query = writer.start(checkpointLocation=f"{job_dir}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _upsert_batch(table: UpsertTable, batch: DataFrame, label: str) -> None:
    if label in table.labels():
        # Spark commits state while evaluating a batch, so a replayed batch must still be evaluated.
        batch.write.format("noop").mode("append").save()
    else:
        table.upsert(batch, label)


def run_upserts(updates: DataFrame, keys: Sequence[str], job_dir: str) -> DataFrame:
    """Upsert each micro-batch of changed rows into the output table and return that table."""
    table = UpsertTable(
        updates.sparkSession, f"{job_dir}/table", get_schema_ddl(updates), keys
    )
    run_foreach_batch(updates, job_dir, partial(_upsert_batch, table))
    return table.read()


def count_distinct_by_bucket(
    df: DataFrame, keys: Sequence[str], id_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the exact distinct count of ``id_col`` per group and ``bucket`` of ids.

    A group's bucket counts sum to its distinct count. Bucketing bounds the size of each state row
    and spreads a skewed group over many tasks.
    """
    bucket = shiftright(id_col, _BUCKET_BITS).alias("bucket")
    return df.groupBy(*keys, bucket).agg(
        size(collect_set(id_col)).alias("members"), *extra_aggs
    )


def run_rollup(
    partials: DataFrame,
    keys: Sequence[str],
    date_col: str,
    partial_keys: Sequence[str],
    aggs: Sequence[Column],
    job_dir: str,
) -> DataFrame:
    """Upsert each group's partial aggregates, roll them up into a totals table and return that table.

    ``date_col`` is the date column in ``keys``. Both tables are partitioned by buckets of it, so a batch
    reads only the partitions it affects.
    """

    def roll_up(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*aggs)

    spark = partials.sparkSession
    partition_expr = day_partition_bucket(unix_date(date_col))
    partials_table = UpsertTable(
        spark,
        f"{job_dir}/parts",
        get_schema_ddl(partials),
        [*keys, *partial_keys],
        divided_by=partition_expr,
    )
    totals_table = UpsertTable(
        spark,
        f"{job_dir}/table",
        get_schema_ddl(roll_up(partials)),
        keys,
        divided_by=partition_expr,
    )

    def update_totals(batch: DataFrame, label: str) -> None:
        _upsert_batch(partials_table, batch, label)
        totals_table.upsert(roll_up(partials_table.touched_by(label, keys)), label)

    run_foreach_batch(partials, job_dir, update_totals)
    return totals_table.read()
