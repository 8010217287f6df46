"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import expr

from rollbook.llm import execution, golay, queries
from rollbook.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    ascii_lower,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
    split_words,
)
from tests.support import get_sample_dir


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_fingerprints(fingerprints: set[int]) -> dict[int, frozenset]:
    groups = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if ((left ^ right) % 2**64).bit_count() <= 4 and right not in groups[left]:
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return groups


def expected_groups(rows: list[tuple]) -> list[tuple]:
    hashed = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = group_fingerprints({value for _, value in hashed})

    def get_min_doc_id(simhash: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, value in hashed
                if value in groups[simhash] and doc_id is not None
            ),
            default=None,
        )

    return to_sorted_tuples(
        (doc_id, f"{value:016x}", get_min_doc_id(value)) for doc_id, value in hashed
    )


def test_fingerprints_within_hamming_distance_four_share_an_lsh_key():
    rng = random.Random(1)
    blocks = [range(23), range(23, 46), range(46, 64)]
    for flip_counts in [
        counts for counts in product(range(5), repeat=3) if sum(counts) <= 4
    ] * 60:
        bits = [
            bit
            for block, count in zip(blocks, flip_counts, strict=True)
            for bit in rng.sample(block, count)
        ]
        value = rng.getrandbits(64)
        keys, _ = golay.compute_lsh_keys(
            np.array([value, value ^ sum(1 << bit for bit in bits)], np.uint64).view(
                np.int64
            )
        )
        assert len(set(keys)) < len(keys), flip_counts


def test_unrelated_fingerprints_rarely_share_an_lsh_key():
    keys, _ = golay.compute_lsh_keys(
        np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    )
    bucket_sizes = np.unique(keys, return_counts=True)[1]
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / 20_000**2 < 4e-6


@pytest.mark.parametrize("tile_rows", [8, 1024])
def test_finds_connected_components_of_chains_and_dense_clusters(spark, tile_rows):
    rng = random.Random(2)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(63), num_bits))

    chain = [-rng.getrandbits(63)]
    for _ in range(150):
        chain.append(flip_random_bits(chain[-1], rng.choice([3, 4, 4, 4, 5])))
    values = {*chain, *(flip_random_bits(12345, rng.randint(2, 5)) for _ in range(250))}
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    components = (
        cluster_fingerprints(df, tile_rows=tile_rows)
        .toPandas()
        .groupby("component")
        .fingerprint.apply(frozenset)
    )
    assert set(components) == {
        group for group in group_fingerprints(values).values() if len(group) > 1
    }


def test_edge_case_rows_match_reference_with_salted_and_unsalted_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(execution, "ROWS_PER_SALT", 2)
    rows = make_edge_case_rows(5000)
    rows += [(100 + n, rows[9][1].upper() + " more" * n) for n in range(0, 40, 4)]
    assert to_sorted_tuples(
        find_near_duplicate_groups(make_documents_df(spark, rows))
    ) == expected_groups(rows)


def test_sample_corpus_matches_reference(spark):
    rows = (
        queries.read_corpus_table(spark, get_sample_dir("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_sorted_tuples(
        queries.simhash_groups(spark, get_sample_dir("sf0.001"))
    ) == expected_groups(rows)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    first, second, third = (
        generate_text(random.Random(seed), 900) for seed in range(3)
    )
    rows = [
        (5, first),
        (2, first + " end"),
        (None, first),
        (7, second),
        (7, second),
        (None, third),
        (None, third),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == to_sorted_tuples(
        [rows[1], rows[3], rows[5]]
    )
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_remaining_columns_break_ties_on_id_and_text(spark):
    rows = [(1, "same words", source) for source in "bac"] + [
        (2, None, "a"),
        (2, "", "a"),
    ]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, rows, ", source string").withColumn(
            "tags", expr("map(1, 2)")
        )
    )
    assert to_sorted_tuples(deduped_df.select("doc_id", "text", "source")) == [
        (1, "same words", "a"),
        (2, "", "a"),
    ]


def test_rejects_max_distance_above_supported_limit(spark):
    with pytest.raises(ValueError, match="0 to 4"):
        cluster_fingerprints(spark.range(1).toDF("fingerprint"), max_distance=5)
