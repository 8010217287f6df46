"""Test lattice likelihoods against brute-force enumeration of segmentations, and word counts against a Counter."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rollbook.llm import queries
from rollbook.llm.lattice import END_MARKER, PieceTrie
from rollbook.llm.likelihood import score_documents
from rollbook.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    ascii_lower,
    make_edge_case_rows,
    make_documents_df,
    to_sorted_tuples,
    split_words,
)
from tests.support import get_sample_dir


def enumerate_segmentations(
    data: bytes, piece_ids: dict[bytes, int]
) -> list[list[int]]:
    if not data:
        return [[]]
    prefix_ends = [end for end in range(1, len(data) + 1) if data[:end] in piece_ids]
    return [
        [piece_ids[data[:end]], *rest]
        for end in prefix_ends
        for rest in enumerate_segmentations(data[end:], piece_ids)
    ]


def test_marginals_and_expected_counts_match_brute_force(vocabulary):
    trie = PieceTrie(vocabulary)
    words = ["a", "nothing", "été", "🌱x", END_MARKER]
    counts = np.array([1, 2, 3, 4, 5])
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(trie.pieces)}
    marginals = []
    expected_counts = np.zeros(len(piece_ids))
    for word, count in zip(words, counts, strict=True):
        paths = enumerate_segmentations(f" {word}".encode(), piece_ids)
        weights = np.exp([trie.log_probabilities[path].sum() for path in paths])
        marginals.append(math.log(weights.sum()))
        for path, weight in zip(paths, weights, strict=True):
            np.add.at(expected_counts, path, count * weight / weights.sum())

    lattice = trie.lattice(pa.array(words))
    np.testing.assert_allclose(lattice.log_marginals(trie.log_probabilities), marginals)
    np.testing.assert_allclose(
        lattice.expected_uses(trie.log_probabilities, counts), expected_counts
    )


def test_long_text_without_spaces_splits_into_short_segments(vocabulary):
    trie = PieceTrie(vocabulary)
    lattice = trie.lattice(pa.array(["汉字" * repeats for repeats in (1, 2, 100_000)]))
    single_score, double_score, long_score = lattice.log_marginals(
        trie.log_probabilities
    )
    assert long_score == pytest.approx(
        single_score + 99_999 * (double_score - single_score)
    )
    assert (lattice.last - lattice.first).max() < 10


def test_unigram_vocabulary_scores_are_used_as_log_probabilities(spark):
    probs = {" ": 0.1, "a": 0.2, "b": 0.1, " a": 0.25, "ab": 0.1}
    unigram_vocab = Vocabulary(
        dict.fromkeys(probs, 0),
        {piece: math.log(prob) for piece, prob in probs.items()},
        {},
        5,
    )
    (row,) = score_documents(
        make_documents_df(spark, [(1, "AB")]), unigram_vocab, lit(False), em_steps=0
    ).collect()
    # Sum over the three segmentations, times the end marker, which gets the remaining 0.25 probability mass.
    assert row.score == pytest.approx(
        math.log10((0.1 * 0.2 * 0.1 + 0.25 * 0.1 + 0.1 * 0.1) * 0.25), abs=0.01
    )


@pytest.mark.parametrize("broadcast_words", [0, 300, 100_000])
def test_edge_case_scores_are_independent_of_broadcast_size(
    spark, vocabulary, broadcast_words
):
    rows = make_edge_case_rows()
    trie = PieceTrie(vocabulary)
    tokenized = [
        (doc_id, doc_id in (3, 9), [*split_words(ascii_lower(text)), END_MARKER])
        for doc_id, text in rows
    ]
    counts = Counter(
        word for _, held_out, words in tokenized if not held_out for word in words
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            *(
                doc_id,
                held_out,
                len(words),
                sum(word in counts for word in words),
                counts.total(),
            ),
            sum(math.log10((counts[word] + 0.5) / denominator) for word in words),
            float(
                trie.lattice(pa.array(words))
                .log_marginals(trie.log_probabilities)
                .sum()
                / math.log(10)
            ),
        )
        for doc_id, held_out, words in tokenized
    ]
    held_out = col("doc_id").isin(3, 9)
    scored_df = score_documents(
        make_documents_df(spark, rows),
        vocabulary,
        held_out,
        1,
        broadcast_words=broadcast_words,
    )
    assert to_sorted_tuples(scored_df.drop("score")) == [
        pytest.approx(row) for row in to_sorted_tuples(expected)
    ]


def test_training_improves_held_out_likelihood(spark):
    held_out_df = queries.lattice_likelihood(spark, get_sample_dir("sf0.001")).filter(
        "held_out"
    )
    trained_score, baseline_score = held_out_df.agg(
        F.sum("score"), F.sum("vocabulary_score")
    ).first()
    assert 0.8 * baseline_score < trained_score < 0


def test_handles_empty_input_and_empty_training_set(spark, vocabulary):
    assert score_documents(
        make_documents_df(spark, []), vocabulary, lit(False)
    ).isEmpty()
    (row,) = score_documents(
        make_documents_df(spark, [(1, "a b")]), vocabulary, lit(True)
    ).collect()
    assert (row.n_known, row.train_tokens, row.score) == (
        0,
        0,
        pytest.approx(row.vocabulary_score),
    )
