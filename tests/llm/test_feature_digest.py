"""Test similarity digests against naive reference implementations and on documents with known edits."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from rollbook.llm import feature_digest
from rollbook.llm.arrays import utf8_bytes
from rollbook.llm.feature_digest import (
    compare_fingerprints,
    fingerprint_documents,
    fit_entropy_ranks,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def rarity(spark):
    return fit_entropy_ranks(make_documents_df(spark, make_edge_case_rows()))


def entropy(window: bytes) -> float:
    return (
        -sum(
            count / 64 * math.log(count / 64, 64) for count in Counter(window).values()
        )
        * 1000
    )


def test_rolling_entropy_and_feature_selection_match_reference(rarity, monkeypatch):
    monkeypatch.setattr(feature_digest, "_BLOCK_BYTES", 100)
    rng = random.Random(1)
    texts = [
        generate_text(rng, 90),
        "short",
        "",
        "x" * 200 + generate_text(rng, 50),
        "".join(map(chr, range(32, 96))),
        "é" * 40,
    ]
    data, offsets = utf8_bytes(pa.array(texts))
    entropies = feature_digest.compute_window_entropies(data, offsets)
    expected = []
    for start, end in zip(offsets, offsets[1:], strict=False):
        window_starts = range(start, end - 63)
        exact = [entropy(bytes(data[pos : pos + 64])) for pos in window_starts]
        assert list(entropies[start:end]) == pytest.approx(
            exact + [-1] * (end - start - len(exact)), abs=1.001
        )
        ranked = [
            (rarity[entropies[pos]], pos)
            for pos in window_starts
            if entropies[pos] > 100
        ]
        runs = (
            [entry for entry in ranked if first <= entry[1] < first + 64]
            for first in range(start - 63, end)
        )
        expected += sorted(
            pos
            for pos, votes in Counter(min(run)[1] for run in runs if run).items()
            if votes >= 16
        )
    assert (
        list(feature_digest.select_feature_windows(entropies, rarity)) == expected != []
    )


def test_most_frequent_entropy_ranks_last(spark):
    ranks = fit_entropy_ranks(
        make_documents_df(spark, [(1, "ab" * 90), (2, "abcd" * 20)])
    )
    assert (ranks[int(entropy(b"ab" * 32))], ranks[int(entropy(b"abcd" * 16))]) == (
        1000,
        999,
    )


@pytest.mark.parametrize("words", [300, 40_000])
def test_similarity_increases_with_text_overlap(spark, rarity, words):
    text, other_text = (generate_text(random.Random(seed), words) for seed in (2, 3))
    quarter = len(text) // 4
    mixed_texts = [
        text[:-quarter] + other_text[:quarter],
        text[:quarter] + other_text[quarter:],
    ]
    variants = [text, "Moved along. " + text, *mixed_texts, other_text]
    docs_df = make_documents_df(
        spark,
        [(n, text, variant) for n, variant in enumerate(variants)],
        ", variant string",
    )
    fingerprints_df = fingerprint_documents(docs_df, rarity, ["variant"])
    results = (
        compare_fingerprints(fingerprints_df, "variant_fingerprint", "fingerprint")
        .orderBy("doc_id")
        .collect()
    )
    identical, shifted, high_overlap, low_overlap, unrelated = (
        row.near_variant for row in results
    )
    assert (
        identical == 1
        and shifted > 0.9 > high_overlap > 0.55 > low_overlap > 0.05 > unrelated
    )
    assert [row.likeness for row in results] == pytest.approx(
        [row.near_variant for row in results]
    )


def test_edge_case_fingerprints_match_themselves_and_are_independent_of_partitioning(
    spark, rarity
):
    docs_df = make_documents_df(
        spark, [(*row, row[1] or "") for row in make_edge_case_rows()], ", twin string"
    )
    results = fingerprint_documents(
        docs_df, rarity, ["twin"], ["twin", "fingerprint"]
    ).collect()
    assert all(
        row.near_twin == 1 and row.fingerprint == row.twin_fingerprint
        for row in results
    )
    assert len({row.fingerprint for row in results}) == len(
        {row.twin for row in results}
    )
    repartitioned_df = fingerprint_documents(
        docs_df.repartition(7), rarity, keep=["twin"]
    )
    assert to_sorted_tuples(repartitioned_df) == to_sorted_tuples(
        row[:2] for row in results
    )


def test_handles_null_fingerprints_and_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert fingerprint_documents(
        empty_df, ranks := fit_entropy_ranks(empty_df)
    ).isEmpty()
    fingerprints_df = fingerprint_documents(
        make_documents_df(spark, [(1, "a")]), ranks
    ).selectExpr("*", "string(NULL) AS lost")
    for left_col in ("fingerprint", "lost"):
        assert (
            compare_fingerprints(fingerprints_df, left_col, "lost").first().likeness
            == 0
        )
