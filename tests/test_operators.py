"""Test the generic operators against brute-force implementations on skewed inputs."""

import random
import statistics
from functools import cache
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, collect_list, lit, sort_array, spark_partition_id

from rollbook.operators.components import connected_components
from rollbook.operators.ordering import OrderedGroups, with_row_number
from rollbook.operators.quantiles import compute_bucketed_medians, compute_medians
from rollbook.operators.similar_names import (
    SHORT_NAME_LENGTH,
    generate_candidate_pairs,
    similar_names,
)
from tests.support import override_config, collect_sorted_rows, session_settings

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.mark.parametrize("hot_group_rows", [50, 10**6])
def test_ordered_groups_match_sequential_scan(spark, hot_group_rows):
    choice = random.Random(3).choice
    rows = [
        (choice([None, None, 1, 1, n % 40 + 2]), n, choice([None] * 30 + [1, 5]))
        for n in range(600)
    ]
    expected = {}
    for key in {row[0] for row in rows}:
        _, positions, values = zip(*(row for row in rows if row[0] == key), strict=True)
        for index, position in enumerate(positions):
            prior_values = [value for value in values[:index] if value is not None]
            expected[position] = (
                sum(prior_values),
                (prior_values or [None])[-1],
                (*positions, None)[index + 1],
                values[0],
            )

    with override_config(spark, hot_group_rows=hot_group_rows), session_settings(
        spark, NO_COALESCE_CONFIG
    ):
        groups = OrderedGroups.of(
            spark.createDataFrame(rows, "key int, place int, value int"),
            ["key"],
            ["place"],
        )
        windowed = (
            groups.with_sum_before("total", col("value"))
            .with_previous("previous", col("value"))
            .with_next("next", col("place"))
            .with_first("first", col("value"))
        )
        actual = collect_sorted_rows(
            windowed.rows(), "place", "total", "previous", "next", "first"
        )
    assert actual == [(position, *expected[position]) for position in range(600)]
    assert (groups.hot is not None) == (hot_group_rows == 50)


def test_hot_group_of_duplicates_is_split_across_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=16).select(
        (col("id") * 0).alias("key")
    )
    with override_config(spark, hot_group_rows=100), session_settings(
        spark, NO_COALESCE_CONFIG
    ):
        groups = OrderedGroups.of(duplicates_df, ["key"], ["key"])
        partition_sizes = [
            size
            for _, size in groups.hot.groupBy(spark_partition_id()).count().collect()
        ]
        row_numbers = collect_sorted_rows(
            groups.with_sum_before("number", lit(1)).rows(), "number"
        )
    assert max(partition_sizes) <= 1000
    assert row_numbers == [(number,) for number in range(4000)]


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(1).choices(range(30), k=500)
    with session_settings(spark, NO_COALESCE_CONFIG):
        df = spark.createDataFrame([(value,) for value in values], "value int")
        assert collect_sorted_rows(with_row_number(df, ["value"], "number")) == list(
            enumerate(sorted(values))
        )


def test_medians_are_exact(spark):
    randrange = random.Random(2).randrange
    groups = {
        size: [randrange(-5000, 5000) for _ in range(size)]
        for size in (1, 2, 3, 4, 501, 1000)
    }
    groups |= {0: [7] * 10, -1: [99, 100], -2: [0, 0, 100, 100]}
    df = spark.createDataFrame(
        [(k, v) for k, values in groups.items() for v in values], "k int, v long"
    )
    expected = sorted(
        (key, statistics.median(values)) for key, values in groups.items()
    )
    assert collect_sorted_rows(compute_medians(df, ["k"], "v")) == expected
    assert (
        collect_sorted_rows(
            compute_bucketed_medians(df, ["k"], "v", width=100), "k", "median"
        )
        == expected
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    chain = range(1000)
    star = range(2000, 2300)
    ring = [3000, 3001, 3002]
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in star),
        *pairwise([*ring, 3000, 3001]),
        (9999, 9999),
    ]
    labelled_df = connected_components(
        spark.createDataFrame(edges, "node long, neighbour long")
    )
    components_df = labelled_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(components_df, "nodes") == [
        (list(chain),),
        (list(star),),
        (ring,),
    ]


@cache
def edits(left: str, right: str, budget: int = 3) -> int:
    """Return the Levenshtein distance, capped at ``budget``."""
    if not left or not right or budget == 0:
        return min(len(left) + len(right), budget)
    if left[0] == right[0]:
        return edits(left[1:], right[1:], budget)
    suffix_pairs = [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    return 1 + min(edits(*pair, budget - 1) for pair in suffix_pairs)


def test_long_names_with_common_prefix_generate_few_candidate_pairs(spark):
    rng = random.Random(5)
    names = [
        (1, "maria " + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)))
        for _ in range(2000)
    ]
    assert generate_candidate_pairs(
        spark.createDataFrame(names, "block int, name string"), ["block"]
    ).count() < len(names)


@pytest.mark.parametrize("tile_names", [3, 1000])
def test_similar_names_finds_all_pairs_across_name_lengths(
    spark, monkeypatch, tile_names
):
    monkeypatch.setattr("rollbook.operators.similar_names.TILE_NAMES", tile_names)
    rng = random.Random(4)
    alphabet = "abé李🌱"

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(name) + 1)
            name = (
                name[:position]
                + rng.choice(["", "", *alphabet])
                + name[position + rng.randrange(2) :]
            )
        return name

    lengths = [
        1,
        2,
        3,
        6,
        *range(SHORT_NAME_LENGTH - 2, SHORT_NAME_LENGTH + 5),
        40,
        120,
    ]
    base_names = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    names = sorted({add_typos(name) for name in base_names for _ in range(30)} - {""})
    expected = [
        (a, b, edits(a, b)) for a, b in combinations(names, 2) if edits(a, b) <= 2
    ]

    df = spark.createDataFrame(
        [(1, name) for name in names] + [(2, names[0])], "block int, name string"
    )
    assert (
        collect_sorted_rows(similar_names(df, ["block"]), "name", "other", "distance")
        == expected
    )
