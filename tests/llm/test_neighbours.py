"""Test graph-based approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from rollbook.llm import queries
from rollbook.llm.neighbours import build_index, measure_recall, search_index
from rollbook.llm.small_world import Graph
from tests.llm.corpus import to_sorted_tuples
from tests.support import assert_scalable_plan, get_sample_dir


def embeddings(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr(
        "*", "'x' AS shard", "'x' AS block", "'x' AS dimensions", "'x' AS score"
    )


def recall(neighbours_df, vectors: np.ndarray, k: int) -> float:
    scores = vectors[::20] @ vectors.T
    scores[np.arange(len(scores)), np.arange(0, len(vectors), 20)] = -np.inf
    exact_top_k = np.argsort(-scores, kind="stable")[:, :k]
    rows = neighbours_df.collect()
    assert [row.score for row in rows] == pytest.approx(
        [scores[row.query_id // 20, row.vec_id] for row in rows]
    )
    return (
        sum(row.vec_id in exact_top_k[row.query_id // 20] for row in rows)
        / exact_top_k.size
    )


def test_graph_layers_shrink_and_have_valid_distinct_neighbours():
    graph = Graph.build(
        np.random.default_rng(1).normal(size=(600, 8)).astype(np.float32),
        links=4,
        beam=16,
    )
    assert [layer.shape for layer in graph.layers] == [
        (600, 8),
        (150, 4),
        (37, 4),
        (9, 4),
        (2, 4),
    ]
    for layer in graph.layers:
        for node, row in enumerate(layer):
            assert 0 < len(set(row[row >= 0]) - {node}) == (
                row >= 0
            ).sum() and row.max() < len(layer)


def test_saved_index_recall_on_clustered_vectors_with_varying_norms(spark, tmp_path):
    rng = np.random.default_rng(2)
    clustered = (
        rng.normal(size=(30, 32))[rng.integers(30, size=6000)]
        + rng.normal(size=(6000, 32)) / 2
    )
    vectors = clustered * rng.lognormal(0, 0.5, (6000, 1))
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
    build_index(vectors_df, shard_rows=2000).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    neighbours_df = search_index(
        index_df, vectors_df.filter("vec_id % 20 = 0"), 20, block_rows=200
    )
    assert_scalable_plan(neighbours_df)
    assert recall(neighbours_df, vectors, 20) > 0.95


def test_measure_recall_detects_low_quality_index(spark):
    vectors = np.random.default_rng(4).normal(size=(2000, 32))
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index_df = build_index(vectors_df, shard_rows=1000, links=2, beam=2)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    recalls = [
        row.recall for row in measure_recall(index_df, query_df, 5, beam=6).collect()
    ]
    assert len(recalls) == 100 and np.mean(recalls) < 0.9
    assert np.mean(recalls) == pytest.approx(
        recall(search_index(index_df, query_df, 5, beam=6), vectors, 5)
    )


def test_recall_is_perfect_with_ties_and_fewer_than_k_candidates(spark):
    vectors_df = embeddings(
        spark,
        [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 5.0]), (4, None), (5, [1.0])],
    )
    assert to_sorted_tuples(
        measure_recall(build_index(vectors_df), vectors_df, 20)
    ) == [(1, 1.0), (2, 1.0), (3, 1.0)]


def test_recall_is_robust_to_large_norm_outlier(spark):
    vectors = np.random.default_rng(3).normal(size=(1000, 8))
    vectors[7] *= 1e60
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
    assert (
        recall(
            search_index(
                build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), 20
            ),
            vectors,
            20,
        )
        > 0.95
    )


def test_recall_on_sample_embeddings(spark):
    vectors_df = queries.read_corpus_table(
        spark, get_sample_dir("sf0.1"), "embeddings"
    ).orderBy("vec_id")
    vectors = np.array([row.embedding for row in vectors_df.collect()])
    assert (
        recall(queries.nearest_neighbours(spark, get_sample_dir("sf0.1")), vectors, 20)
        > 0.95
    )


def test_ties_between_duplicate_vectors_resolve_to_smallest_id(spark):
    vectors_df = embeddings(
        spark, [(n, [0.1, 0.7] if n % 3 else [0.0, -n - 1.0]) for n in range(900)]
    )
    neighbours_df = search_index(
        build_index(vectors_df, shard_rows=300), vectors_df.filter("vec_id = 2"), 3
    )
    assert to_sorted_tuples(neighbours_df.select("rank", "vec_id")) == [
        (1, 1),
        (2, 4),
        (3, 5),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1e100]),
        (3, [3.0, 0.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    vectors_df = embeddings(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    expected = [
        (1, 1, 3, 3.0),
        (1, 2, 2, -2.0),
        (2, 1, 1, -2.0),
        (2, 2, 3, -6.0),
        (3, 1, 1, 3.0),
        (3, 2, 2, -6.0),
    ]
    assert (
        to_sorted_tuples(search_index(build_index(vectors_df), vectors_df, 20))
        == expected
    )
    assert search_index(build_index(embeddings(spark, [])), vectors_df, 20).isEmpty()
    assert search_index(build_index(vectors_df), embeddings(spark, []), 20).isEmpty()
