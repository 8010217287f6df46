"""Test passage deduplication against a reference implementation that tracks every seen window in a set."""

import hashlib
import random
from itertools import pairwise
from unittest.mock import Mock

import ahocorasick
import duckdb
import pyarrow as pa
import pytest

from rollbook.llm import queries
from rollbook.llm.arrays import WordBounds
from rollbook.llm.queries_sql import PASSAGE_REMOVAL
from rollbook.llm.repeated_passages import _scan_shard, remove_repeated_passages
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
    split_words,
)
from tests.support import assert_same_rows, get_sample_dir


def reference_passage_removal(rows: list[tuple], window_words: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window_words + 1):
            window = tuple(words[start : start + window_words])
            if window in seen:
                removed_indices.update(range(start, start + window_words))
            seen.add(window)
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_indices),
            " ".join(remaining_words),
        )
    return to_sorted_tuples(results[row] for row in rows)


def run_passage_removal(
    spark, rows: list[tuple], window_words: int, shard_stretches: int = 512
) -> list[tuple]:
    cleaned = remove_repeated_passages(
        make_documents_df(spark, rows), window_words, shard_stretches
    ).collect()
    return to_sorted_tuples(
        (r.row.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.row.text)))
        for r in cleaned
    )


@pytest.mark.parametrize("shard_stretches", [3, 512])
def test_removes_duplicate_passages_among_edge_case_rows(spark, shard_stretches):
    rng = random.Random(4)
    passage = generate_text(rng, 90).split()
    rows = [
        *make_edge_case_rows(),
        (20, "echo " * 700),
        (21, "tick tock " * 15),
        (None, " ".join(passage)),
    ]
    for doc_id in rng.sample(range(30, 200), 60):
        start = rng.randrange(50)
        length = rng.choice([19, 20, 21, 40])
        rows.append(
            (
                doc_id,
                "\n".join(
                    [
                        generate_text(rng, 9),
                        *passage[start : start + length],
                        generate_text(rng, 9),
                    ]
                ),
            )
        )
    assert run_passage_removal(
        spark, rows, 20, shard_stretches
    ) == reference_passage_removal(rows, 20)


@pytest.mark.parametrize("width", [1, 7])
def test_removes_overlapping_repeats_with_small_vocabulary(spark, width):
    rng = random.Random(5)
    rows = [
        (doc_id, " ".join(rng.choices("aAb", k=rng.randrange(60))))
        for doc_id in range(40)
    ]
    assert run_passage_removal(
        spark, rows, width, shard_stretches=20
    ) == reference_passage_removal(rows, width)


def test_automaton_scans_duplicate_spans_once(monkeypatch):
    automaton = Mock(wraps=ahocorasick.Automaton(ahocorasick.STORE_INTS))
    monkeypatch.setattr(ahocorasick, "Automaton", lambda _: automaton)
    span = {
        "salt": 0,
        "text_hash": 0,
        "start": 3,
        "text": " ".join(map(str, range(25))),
    }
    shard = pa.RecordBatch.from_pylist(
        [span | {"doc_order": doc_id} for doc_id in range(300)]
    )
    matches = [
        run
        for doc_ids, _, starts, windows, _ in _scan_shard(shard, 20)
        for run in zip(doc_ids.to_pylist(), starts, windows, strict=True)
    ]
    assert matches == [(doc_id, 3, 6) for doc_id in range(1, 300)]
    assert [len(call.args[0]) for call in automaton.iter.call_args_list] == [26]


def test_word_bounds_locates_and_hashes_words_in_place():
    similar_words = " ".join(
        "x" * index + "y" + "x" * (20 - index) for index in range(21)
    )
    texts = [text or "" for _, text in make_edge_case_rows()] + [
        similar_words,
        f"a a\0 \0a\t{similar_words}",
    ]
    bounds = WordBounds.of(pa.array(texts))
    words = [
        bounds.data[start:end].tobytes().decode()
        for start, end in zip(bounds.starts, bounds.ends, strict=True)
    ]
    assert [words[start:end] for start, end in pairwise(bounds.offsets)] == [
        split_words(text) for text in texts
    ]
    hashes = bounds.hashes().tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " a  b\tc\n"), (2, "x\n\na b c\n\ny  z a b c")]
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, rows), window_words=3
    )
    assert to_sorted_tuples(cleaned_df.select("row.doc_id", "row.text")) == [
        rows[0],
        (2, "x\n\ny  z "),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert run_passage_removal(spark, rows, 20) == reference_passage_removal(rows, 20)


def test_sample_corpus_matches_reference_and_duckdb(spark):
    sample_dir = get_sample_dir("sf0.01")
    result_df = queries.passage_removal(spark, sample_dir)
    rows = to_sorted_tuples(
        queries.read_corpus_table(spark, sample_dir, "documents").select(
            "doc_id", "text"
        )
    )
    expected = [
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in reference_passage_removal(rows, 20)
    ]
    assert to_sorted_tuples(result_df) == expected
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        assert_same_rows(
            result_df.toArrow(), connection.sql(PASSAGE_REMOVAL).to_arrow_table()
        )
