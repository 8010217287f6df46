"""Pack documents into training sequences by concatenating their tokens and splitting the stream.

The first pass tokenizes and records each document's offset within its partition. Prefix sums of the
partition totals then give every document's global offset, and the second pass splits the stream at
multiples of the sequence length. No tokens are shuffled until the sequences are assembled.
"""

import os
from collections.abc import Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
)
from tokenizers import Tokenizer

from rollbook.llm.arrays import (
    Words,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
)
from rollbook.llm.documents import doc_id, sanitize_text
from rollbook.llm.execution import MEGABYTE, Columns, map_partitions, materialize
from rollbook.operators.joins import broadcast_if_small

# Token ids are stored as little-endian uint32, which a training data loader can memory-map directly.
ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 48 * MEGABYTE
_WHITESPACE_PROBE = " It's  a\ttest,\n\nof 12 spaces .\r\n"


class _CachingEncoder:
    """Tokenizer with a word cache local to each worker process.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. In that
    case each distinct word is tokenized once and cached, up to a fixed memory limit.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = (
            self._ids([_WHITESPACE_PROBE]).flatten()
            == self._ids(_WHITESPACE_PROBE.split()).flatten()
        )
        self.words, self.word_ids = pa.array([], pa.string()), self._ids([])

    def _ids(self, texts: list[str]) -> pa.Array:
        id_lists = []
        for start in range(0, len(texts), 256):
            encodings = self.tokenizer.encode_batch_fast(
                texts[start : start + 256], add_special_tokens=False
            )
            id_lists.extend(encoding.ids for encoding in encodings)
        lengths = np.fromiter(map(len, id_lists), np.int64)
        return to_list_array(
            np.fromiter(chain.from_iterable(id_lists), ID_TYPE),
            lengths_to_offsets(lengths),
        )

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        # Build the hash table from the batch, which is smaller than the cache.
        batch_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        ids = pa.concat_arrays(
            [
                self.word_ids,
                self._ids(new_words.to_numpy(zero_copy_only=False).tolist()),
            ]
        )
        if ids.nbytes + self.words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self.words, self.word_ids = pa.concat_arrays([self.words, new_words]), ids
        return ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts into a ragged array, returned as flat token ids and offsets."""
        if not self.by_word:
            ids = self._ids(texts.to_pylist())
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        words = Words.of(texts)
        ids = self._ids_of_words(words.distinct).take(words.ids)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.offsets]


def _tokenize_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Return ``doc_id, ids, doc_tokens, before, part``, where ``before`` is the token offset in partition ``part``."""
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(
        _CachingEncoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Spark gives each task one core, so the tokenizer's threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        batch_offset = 0
        for batch in batches:
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield batch["doc_id"], to_binary_array(ids, offsets), np.diff(
                offsets
            ), batch_offset + offsets[:-1]
            batch_offset += len(ids)

    texts_df = documents.select(doc_id(), sanitize_text().alias("text"))
    tokens_df = map_partitions(
        texts_df,
        tokenize_partition,
        "doc_id long, ids binary, doc_tokens long, before long",
    )
    return tokens_df.withColumn("part", spark_partition_id())


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per chunk.

    Each document is encoded as its token ids followed by ``end_id``. The columns are ``doc_id``;
    ``start``, the chunk's token offset in the document; ``length``; ``ids``, as bytes of ``ID_TYPE``;
    ``doc_tokens``; a zero-based ``sequence_id``; and ``offset`` within that sequence. All sequences
    except the last are full. Documents are packed in input partition and row order.

    A null or empty text is encoded as just ``end_id``, and a long text spans as many sequences as
    needed. Duplicate rows and rows with a null id are all packed. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    # Checkpoint to pin each document's position, so both passes agree even if tasks are retried.
    tokens_df = materialize(_tokenize_documents(documents, tokenizer_path, end_id))
    partition_totals = dict(
        sorted(tokens_df.groupBy("part").sum("doc_tokens").collect())
    )
    partition_offsets = {
        "part": list(partition_totals),
        "base": list(accumulate(partition_totals.values(), initial=0))[:-1],
    }
    offsets_df = documents.sparkSession.createDataFrame(
        pa.table(partition_offsets, pa.schema({"part": "int32", "base": "int64"}))
    )

    doc_start = col("first")
    sequence_ids = expr(
        f"sequence(first div {sequence_length:d}, (first + doc_tokens - 1) div {sequence_length:d})"
    )
    sequence_start = col("sequence_id") * sequence_length
    chunk_start = greatest(doc_start, sequence_start) - doc_start
    chunk_length = (
        least(col("doc_tokens"), sequence_start + sequence_length - doc_start)
        - chunk_start
    )
    return (
        tokens_df.join(broadcast_if_small(offsets_df, len(partition_totals)), "part")
        .withColumn("first", col("base") + col("before"))
        .withColumn("sequence_id", explode(sequence_ids))
        .select(
            "doc_id",
            chunk_start.alias("start"),
            chunk_length.alias("length"),
            substring(
                "ids",
                chunk_start * ID_TYPE.itemsize + 1,
                chunk_length * ID_TYPE.itemsize,
            ).alias("ids"),
            "doc_tokens",
            "sequence_id",
            (doc_start + chunk_start - sequence_start).alias("offset"),
        )
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Assemble ``pack_documents`` chunks into training rows of ``sequence_id, n_tokens, ids, boundaries``.

    A short sequence is padded to ``sequence_length`` unless its length is a power of two.
    ``boundaries`` lists ``offset, length, doc_id, start`` in order, for masking attention between
    documents. Each group has at most ``sequence_length`` chunks.
    """
    num_tokens = col("n_tokens")
    pad_length = when(bit_count(num_tokens) == 1, 0).otherwise(
        sequence_length - num_tokens
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length.cast("int"))
    )
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces", lit(b""), lambda acc, chunk: concat(acc, chunk.ids)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            concat(concatenated_ids, padding).alias("ids"),
            transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )
