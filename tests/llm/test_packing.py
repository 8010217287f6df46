"""Test sequence packing by reconstructing the documents and comparing them with whole-document tokenization."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm import queries
from rollbook.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from rollbook.llm.vocabulary import WORD_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpus import make_edge_case_rows, make_documents_df, to_sorted_tuples
from tests.support import get_sample_dir


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_sequences_contain_each_document_exactly_once(spark, name):
    rows = make_edge_case_rows()
    tokenizer_path = resolve_tokenizer_path(name)
    pieces_df = pack_documents(
        make_documents_df(spark, rows), tokenizer_path, end_id=1, sequence_length=100
    )
    sequences = (
        assemble_sequences(pieces_df, pad_id=0, sequence_length=100)
        .orderBy("sequence_id")
        .collect()
    )
    assert [(row.sequence_id, row.n_tokens) for row in sequences[:-1]] == [
        (n, 100) for n in range(len(sequences) - 1)
    ]

    rebuilt = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        offset = 0
        for piece in sequence.boundaries:
            if piece.start == 0:
                rebuilt.append((piece.doc_id, []))
            assert (piece.offset, piece.doc_id, piece.start) == (
                offset,
                rebuilt[-1][0],
                len(rebuilt[-1][1]),
            )
            rebuilt[-1][1].extend(ids[offset : offset + piece.length])
            offset += piece.length
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(rebuilt) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    ("texts", "ids"), [(3, [1, 1, 1, 7, 7, 7, 7, 7]), (4, [1, 1, 1, 1])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, texts, ids):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, None)] * texts),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        8,
    )
    (sequence,) = assemble_sequences(pieces_df, pad_id=7, sequence_length=8).collect()
    assert np.frombuffer(sequence.ids, ID_TYPE).tolist() == ids


def test_empty_input_produces_no_pieces(spark):
    assert pack_documents(
        make_documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER), 1
    ).isEmpty()


def test_packing_preserves_sample_corpus_token_counts(spark):
    sample_dir = get_sample_dir("sf0.001")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    counts_df = (
        queries.packed_pieces(spark, sample_dir)
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("packed"))
    )
    for row in (
        queries.read_corpus_table(spark, sample_dir, "documents")
        .join(counts_df, "doc_id", "left")
        .collect()
    ):
        assert (
            row.doc_tokens
            == row.packed
            == len(tokenizer.encode(row.text, add_special_tokens=False)) + 1
        )
