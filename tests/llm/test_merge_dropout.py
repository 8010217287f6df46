"""Test BPE-dropout against SentencePiece and a reference implementation, and check encode/decode round trips."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import every, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from rollbook.llm import queries
from rollbook.llm.arrays import GOLDEN_GAMMA, MASK_64, splitmix64_finalize
from rollbook.llm.merge_dropout import _NO_MERGE, _PairLookupTable, decode, encode
from rollbook.llm.vocabulary import PIECE_MODEL, Vocabulary, resolve_tokenizer_path
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
)
from tests.support import get_physical_plan, get_sample_dir


def reference_bpe_dropout(
    text: str, doc_seed: int, dropout: float, vocabulary: Vocabulary
) -> list[int]:
    symbols = list(enumerate(" " + text))
    while True:
        candidates = []
        for index, ((position, left), (_, right)) in enumerate(
            zip(symbols, symbols[1:], strict=False)
        ):
            piece_id = vocabulary.ids.get(left + right)
            if (
                piece_id
                and splitmix64_finalize(
                    (doc_seed + position * GOLDEN_GAMMA + piece_id) & MASK_64
                )
                / 2**64
                >= dropout
            ):
                candidates.append(
                    (-vocabulary.scores[left + right], index, (position, left + right))
                )
        if not candidates:
            return [vocabulary.ids[piece] for _, piece in symbols]
        _, index, merged = min(candidates)
        symbols[index : index + 2] = [merged]


def test_zero_dropout_matches_sentencepiece(spark, vocabulary):
    rows = [
        (doc_id, text)
        for doc_id, text in make_edge_case_rows()
        if "▁" not in (text or "")
    ] + [(50, " " * 99 + "x")]
    model = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    expected = [(doc_id, model.encode(text or "")) for doc_id, text in rows]
    assert to_sorted_tuples(
        encode(make_documents_df(spark, rows), vocabulary, dropout=0)
    ) == to_sorted_tuples(expected)


def test_dropout_matches_reference_for_short_and_long_words(spark, vocabulary):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, 40).replace(" ", separator))
        for n, separator in enumerate([" ", "", "   "] * 4)
    ]
    keyed_df = make_documents_df(spark, rows).withColumn(
        "key", xxhash64(lit(7).cast("long"), "doc_id")
    )
    for row in encode(
        keyed_df, vocabulary, dropout=0.3, seed=7, keep=["text", "key", "ids"]
    ).collect():
        assert row.ids == reference_bpe_dropout(row.text, row.key, 0.3, vocabulary)


@pytest.mark.parametrize("dropout", [0.1, 1.0])
def test_encode_decode_round_trip(spark, vocabulary, dropout):
    rows = make_edge_case_rows()
    decoded_df = decode(
        encode(make_documents_df(spark, rows), vocabulary, dropout), vocabulary
    )
    assert to_sorted_tuples(decoded_df) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_segmentations_vary_with_seed_and_id_but_not_with_partitioning(
    spark, vocabulary
):
    duplicates_df = make_documents_df(
        spark, [(doc_id, generate_text(random.Random(3), 80)) for doc_id in range(6)]
    )
    first, second = (
        to_sorted_tuples(encode(duplicates_df, vocabulary, seed=seed))
        for seed in (1, 2)
    )
    assert len({tuple(ids) for _, ids in first + second}) == 12
    assert (
        to_sorted_tuples(encode(duplicates_df.repartition(5), vocabulary, seed=1))
        == first
    )


def test_decode_handles_special_ids_invalid_ids_and_empty_input(spark, vocabulary):
    id_lists = [
        None,
        [1, vocabulary.ids[" a"], 2],
        [None, -1, 10**6],
        [vocabulary.byte_ids[0xFF]],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    assert to_sorted_tuples(decode(encoded_df, vocabulary)) == list(
        enumerate(["", "a", "���", "�"])
    )
    assert decode(
        encode(make_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()
    assert to_sorted_tuples(
        decode(encode(make_documents_df(spark, [(1, None)]), vocabulary), vocabulary)
    ) == [(1, "")]


def test_passthrough_ids_column_is_sent_to_decoder_once(spark, vocabulary):
    ids = [vocabulary.ids[" a"]]
    encoded_df = spark.createDataFrame([(1, ids)], "doc_id long, ids array<int>")
    decoded_df = decode(encoded_df, vocabulary, keep=encoded_df.columns)
    assert re.search(r"MapInArrow\nInput \[2\]", get_physical_plan(decoded_df))
    assert to_sorted_tuples(decoded_df) == [(1, ids, "a")]


def test_pair_lookup_table_resolves_hash_collisions():
    pairs = random.Random(6).sample(range(2**30), 20_000)
    entries = {pair: entry for entry, pair in enumerate(pairs[::4])}
    assert _PairLookupTable(entries).get(np.array(pairs)).tolist() == [
        entries.get(pair, _NO_MERGE) for pair in pairs
    ]


def test_sample_corpus_encoding_is_lossless(spark):
    assert (
        queries.dropout_encoding(spark, get_sample_dir("sf0.001"))
        .agg(every("lossless"))
        .first()[0]
    )
