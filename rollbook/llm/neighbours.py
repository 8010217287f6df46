"""Approximate nearest neighbour search by inner product, using one small-world graph per shard.

Rows are hash-partitioned by id, so shards are balanced regardless of the vector distribution. The
index is a regular table with one row of flat arrays per shard. Queries run against every shard in
bounded-size blocks, and the per-shard results are merged by a top-k that Spark prunes before the shuffle.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    exists,
    explode,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from rollbook.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from rollbook.llm.execution import materialize, distribute_package
from rollbook.llm.small_world import Graph

INDEX_SCHEMA = (
    "shard long, dimensions long, vectors array<double>, members array<long>, member_counts array<long>,"
    " layer_sizes array<long>, layer_widths array<long>, neighbours array<int>"
)
_RESCORE_BATCH_SIZE = 512
# Cap graph vectors at this multiple of the median magnitude so that inner products do not overflow.
_MAX_GRAPH_MAGNITUDE = 1e12


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a non-zero vector whose values are all finite."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_df = df.where(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    dimensions = F.size("embedding").cast("long")
    return valid_df.select(
        col("vec_id").cast("long"), "embedding", dimensions.alias("dimensions")
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(table.num_rows, -1)
    )


def _scale_index_vectors(vectors: np.ndarray) -> np.ndarray:
    """Convert to float32, scaling by the median magnitude so that an outlier cannot underflow the rest to zero."""
    magnitudes = np.abs(vectors).max(axis=1, keepdims=True)
    return (
        vectors / np.maximum(np.median(magnitudes), magnitudes / _MAX_GRAPH_MAGNITUDE)
    ).astype(np.float32)


def _scale_query_vectors(queries: np.ndarray) -> np.ndarray:
    """Convert to float32, scaling each query independently. Scaling does not affect its neighbour ranking."""
    return (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(np.float32)


def _repartition_and_group(df: DataFrame, num_groups: int, *keys: str):
    """Group with a fixed partition count. The groups are small but expensive, so Spark must not coalesce them."""
    return df.repartition(4 * num_groups, *keys).groupBy(*keys)


def build_index(
    embeddings: DataFrame, shard_rows: int = 8192, links: int = 16, beam: int = 80
) -> DataFrame:
    """Index the valid ``vec_id, embedding`` rows in shards of about ``shard_rows`` rows.

    A row is skipped if its id is null or its vector is null, zero, or contains a null or non-finite
    value. Vectors of different dimensions are indexed separately. Identical vectors in a shard share
    one node, so duplicates cannot crowd out other neighbours. Other columns are ignored. Empty input
    produces an empty index.
    """
    if links < 2:
        raise ValueError("links must be at least 2")

    def build_shard(table: pa.Table) -> pa.Table:
        unique_vectors, inverse_indices = np.unique(
            _to_embedding_matrix(table), axis=0, return_inverse=True
        )
        node_ids = np.random.default_rng(table["shard"][0].as_py()).permutation(
            len(unique_vectors)
        )
        vectors = unique_vectors[np.argsort(node_ids)]
        nodes, members = np.unique(
            [node_ids[inverse_indices], table["vec_id"].to_numpy()], axis=1
        )
        layers = Graph.build(_scale_index_vectors(vectors), links, beam).layers
        sizes, widths = np.transpose([layer.shape for layer in layers])
        arrays = {
            "vectors": vectors.ravel(),
            "members": members,
            "member_counts": np.bincount(nodes),
            "layer_sizes": sizes,
            "layer_widths": widths,
            "neighbours": np.concatenate([layer.ravel() for layer in layers]),
        }
        list_cols = {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }
        return pa.table(
            {
                "shard": table["shard"][:1],
                "dimensions": table["dimensions"][:1],
                **list_cols,
            }
        )

    distribute_package(embeddings.sparkSession)
    valid_df = _filter_valid_embeddings(embeddings)
    num_shards = max(math.ceil(valid_df.count() / shard_rows), 1)
    sharded_df = valid_df.distinct().withColumn(
        "shard", pmod(xxhash64("vec_id"), num_shards)
    )
    return materialize(
        _repartition_and_group(
            sharded_df, num_shards, "shard", "dimensions"
        ).applyInArrow(build_shard, INDEX_SCHEMA)
    )


def _brute_force_search(vectors: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Return the exact ``k`` nearest nodes for each query, padded with -1 to match the graph search output."""
    nodes = np.argsort(-(queries @ vectors.T), axis=1)[:, :k]
    return np.pad(nodes, [(0, 0), (0, k - nodes.shape[1])], constant_values=-1)


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, beam: int | None
) -> pd.DataFrame:
    arrays = {
        name: shard[name][0].values.to_numpy()
        for name in shard.column_names
        if shard[name].type.num_fields
    }
    vectors = arrays["vectors"].reshape(len(arrays["member_counts"]), -1)
    layers = np.split(
        arrays["neighbours"],
        np.cumsum(arrays["layer_sizes"] * arrays["layer_widths"])[:-1],
    )
    layers = [
        layer.reshape(size, -1)
        for layer, size in zip(layers, arrays["layer_sizes"], strict=True)
    ]
    graph = Graph(_scale_index_vectors(vectors), layers)
    member_offsets = lengths_to_offsets(arrays["member_counts"])

    results = []
    for start in range(0, queries.num_rows, _RESCORE_BATCH_SIZE):
        batch = queries.slice(start, _RESCORE_BATCH_SIZE)
        query_vectors = _to_embedding_matrix(batch)
        if beam is None:
            nodes = _brute_force_search(vectors, query_vectors, k + 1)
        else:
            nodes = graph.search(_scale_query_vectors(query_vectors), max(beam, k + 1))
        scores = np.where(
            nodes < 0,
            -np.inf,
            np.stack(
                [
                    (vectors[node_ids] * query_vectors).sum(axis=1)
                    for node_ids in nodes.T
                ],
                1,
            ),
        )
        # The top k + 1 nodes (with ties) and the k + 1 smallest ids of each are enough: one may be the query itself.
        query_idx, candidate_idx = np.nonzero(
            (nodes >= 0) & (scores >= np.sort(scores)[:, [-k - 1]])
        )
        counts = np.minimum(
            arrays["member_counts"][nodes[query_idx, candidate_idx]], k + 1
        )
        candidates = {
            "query_id": np.repeat(batch["vec_id"].to_numpy()[query_idx], counts),
            "vec_id": arrays["members"][
                concat_ranges(member_offsets[nodes[query_idx, candidate_idx]], counts)
            ],
            "score": np.repeat(scores[query_idx, candidate_idx], counts),
        }
        results.append(pd.DataFrame(candidates).query("query_id != vec_id"))
    return pd.concat(results).groupby(["query_id", "vec_id"], as_index=False).max()


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 128,
    block_rows: int = 8192,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding the query itself.

    Returns ``query_id, rank, vec_id, score``, where ``score`` is the double-precision inner product of
    the original vectors. Ranks start at 1, with ties broken by the smaller id. Queries are validated
    like indexed rows and only compared with vectors of the same dimension. An id with multiple rows
    appears once, with its best score. The result is empty if there are no queries or the index is empty.
    """
    return _find_nearest_neighbours(index, queries, k, beam, block_rows)


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 128,
    block_rows: int = 8192,
) -> DataFrame:
    """Measure recall@k of ``search_index`` with the given ``beam``, returning ``query_id, recall``.

    Ground truth comes from a brute-force scan of every shard for each query block. A row that ties with
    the last true neighbour counts as a hit. Queries that are invalid or have no candidates are omitted.
    """
    exact_df = _find_nearest_neighbours(index, queries, k, None, block_rows)
    ground_truth_df = exact_df.groupBy("query_id").agg(
        F.min("score").alias("least"), F.count("*").alias("wanted")
    )
    joined_df = ground_truth_df.join(
        search_index(index, queries, k, beam, block_rows), "query_id", "left"
    )
    hits = count_if(col("score") >= col("least"))
    return joined_df.groupBy("query_id").agg(
        least(hits / F.max("wanted"), lit(1.0)).alias("recall")
    )


def _find_nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int, beam: int | None, block_rows: int
) -> DataFrame:
    """Search every shard and merge the results. If ``beam`` is None, use brute force instead of graph search."""
    schema = pa.schema({"query_id": "int64", "vec_id": "int64", "score": "double"})

    def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (shard.num_rows and query_block.num_rows):
            return schema.empty_table()
        return pa.Table.from_pandas(
            _search_shard(shard, query_block, k, beam), schema, preserve_index=False
        )

    def explode_range(count: int):
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    distribute_package(index.sparkSession)
    valid_df = _filter_valid_embeddings(queries)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(math.ceil(valid_df.count() / block_rows), 1)
    shard_queries_df = valid_df.distinct().withColumns(
        {
            "block": pmod(xxhash64("vec_id"), num_blocks),
            "shard": explode_range(num_shards),
        }
    )
    cogroup_inputs = [
        index.withColumn("block", explode_range(num_blocks)),
        shard_queries_df,
    ]
    grouped_index, grouped_queries = (
        _repartition_and_group(
            df, num_shards * num_blocks, "shard", "block", "dimensions"
        )
        for df in cogroup_inputs
    )
    candidates_df = grouped_index.cogroup(grouped_queries).applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)
