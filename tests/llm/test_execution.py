"""Tests for size-limited batching and salted joins."""

from pyspark.sql.functions import spark_partition_id

from rollbook.llm.execution import map_batches, salted_join
from tests.llm.corpus import to_sorted_tuples
from tests.support import session_settings


def test_map_batches_limits_batch_size_without_splitting_rows(spark):
    texts_df = spark.range(40, numPartitions=1).selectExpr(
        "repeat('x', if(id = 20, 5000, 100)) AS text"
    )
    batch_sizes_df = map_batches(
        texts_df, lambda batch: [[batch.num_rows]], "rows long", batch_bytes=1000
    )
    assert [row.rows for row in batch_sizes_df.collect()] == [10, 10, 1, 10, 9]


def test_salted_join_distributes_skewed_key_without_losing_rows(spark):
    skewed_df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = salted_join(
            skewed_df, lookup_df, skewed_df.groupBy("key").count(), "left"
        )
        assert to_sorted_tuples(joined_df) == to_sorted_tuples(
            skewed_df.join(lookup_df, "key", "left")
        )
        assert (
            max(
                row["count"]
                for row in joined_df.groupBy(spark_partition_id()).count().collect()
            )
            < 12_000
        )
