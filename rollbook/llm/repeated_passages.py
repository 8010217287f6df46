"""Remove repeated passages using sharded Aho-Corasick automata.

A word is removed if it lies in a window of consecutive words that also starts earlier in the corpus.
Running every automaton over every document would be quadratic in the corpus size, so text is routed
only to the shard that can match it:

1. Documents are split into *segments*: runs of adjacent windows with the same *anchor* (minimizer),
   the short n-gram with the smallest hash in the window. Identical windows have identical anchors, so
   a segment with a unique anchor has no duplicates and is filtered out before its text is shuffled.
2. The remaining segments are sharded by anchor. Each shard identifies its repeated windows, builds a
   word-level automaton from them, and scans its segments in corpus order. Segments with identical
   text are scanned once and share their matches. Every match after a phrase's first is a duplicate.
3. Skewed anchors are salted across multiple shards. The first occurrence of each phrase in each shard
   is then compared across shards.
"""

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    left,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from rollbook.llm.arrays import (
    WordBounds,
    Words,
    to_binary_array,
    to_list_array,
    splitmix64_finalize,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_starts,
    segment_sums,
    rebatch_by_group,
    hash_windows,
)
from rollbook.llm.documents import DOCUMENT_KEY, document_key_columns, sanitize_text
from rollbook.llm.execution import (
    MEGABYTE,
    Columns,
    derive_columns,
    map_batches,
    map_partitions,
    materialize,
    salted_join,
)

_DOCUMENT_KEY_SCHEMA = "doc_order long, text_hash long"
_POSITION_KEY = [*DOCUMENT_KEY, "start"]
_SHARD_KEY = ["anchor", "salt"]
# Target text size per automaton. The last anchor's segments may exceed it.
_SHARD_BYTES = MEGABYTE // 8


def _get_window_starts(offsets: np.ndarray, window_words: int) -> np.ndarray:
    return concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_words + 1, 0)
    )


def _join_word_spans(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    word_lists = to_list_array(
        words.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
    )
    return pc.binary_join(word_lists, pa.scalar(" ", words.type))


def _compute_anchor_segments(batch: pa.RecordBatch, window_words: int) -> Columns:
    """Return the anchor, document key, start position and window count of each segment."""
    words = WordBounds.of(batch["text"])
    anchor_words = max(2 * window_words // 5, 1)
    anchors = hash_windows(words.hashes(), anchor_words)
    # Pack the position into the low 32 bits so the sliding minimum also yields the argmin.
    minima = anchors >> 32 << 32 | np.arange(len(anchors), dtype=np.uint64)
    covered = 1
    anchors_per_window = window_words - anchor_words + 1
    while shift := min(covered, anchors_per_window - covered):
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered = covered + shift
    windows = _get_window_starts(words.offsets, window_words)
    anchor_indices = minima[windows] & 0xFFFFFFFF
    run_starts = find_run_starts(anchor_indices)
    rows = offsets_to_parent_indices(
        np.searchsorted(windows[run_starts], words.offsets)
    )
    doc_keys = [batch[name].take(rows) for name in DOCUMENT_KEY]
    starts = windows[run_starts] - words.offsets[rows]
    return (
        anchors[anchor_indices[run_starts]].view(np.int64),
        *doc_keys,
        starts,
        np.diff(run_starts, append=len(windows)),
    )


def _find_candidate_segments(
    texts: DataFrame, window_words: int, segments_per_shard: int
) -> DataFrame:
    """Collect each document's segments that have a non-unique anchor, along with their shard keys."""
    schema = f"anchor long, {_DOCUMENT_KEY_SCHEMA}, start int, windows int"
    # Segmenting the texts twice is cheaper than materializing a row for every seventh word.
    anchors = map_batches(
        texts,
        lambda batch: _compute_anchor_segments(batch, window_words)[:1],
        "anchor long",
        2 * MEGABYTE,
    )
    segments = map_batches(
        texts,
        lambda batch: _compute_anchor_segments(batch, window_words),
        schema,
        2 * MEGABYTE,
    )
    repeated_anchors = materialize(
        anchors.groupBy("anchor").count().filter("count > 1")
    )
    num_shards = ceil(col("count") / segments_per_shard)
    # The salt is 0 for single-shard anchors and starts at 1 for anchors split across shards.
    salt = (
        when(num_shards > 1, pmod(xxhash64(*_POSITION_KEY), num_shards) + 1)
        .otherwise(0)
        .alias("salt")
    )
    segment_set = collect_set(struct("anchor", salt, "start", "windows")).alias(
        "stretches"
    )
    return (
        salted_join(segments, repeated_anchors, repeated_anchors)
        .groupBy(*DOCUMENT_KEY)
        .agg(segment_set)
    )


def _extract_segment_texts(batch: pa.RecordBatch, window_words: int) -> Columns:
    words = WordBounds.of(batch["text"])
    rows = pc.list_parent_indices(batch["stretches"]).to_numpy()
    anchor, salt, start, windows = batch["stretches"].flatten().flatten()
    first_word = words.offsets[rows] + start.to_numpy()
    bounds = zip(
        words.starts[first_word].tolist(),
        words.ends[first_word + windows.to_numpy() + window_words - 2].tolist(),
        strict=True,
    )
    data = words.data.tobytes()
    texts = pa.array([data[begin:end] for begin, end in bounds], pa.binary()).view(
        pa.string()
    )
    return (
        anchor,
        salt,
        *(batch[name].take(rows) for name in DOCUMENT_KEY),
        start,
        texts,
    )


def _find_repeated_windows(
    words: Words, has_duplicates: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word offsets of repeated windows in the distinct segments, and a mask of non-first occurrences."""
    windows = _get_window_starts(words.offsets, window_words)
    hashes = hash_windows(
        splitmix64_finalize(words.ids.astype(np.uint64) + 1), window_words
    )[windows]
    phrase_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    first_starts = windows[find_run_starts(np.maximum.accumulate(phrase_ids))]
    repeated_starts = first_starts[
        (np.bincount(phrase_ids) > 1)
        | has_duplicates[offsets_to_parent_indices(words.offsets)[first_starts]]
    ]
    if not len(repeated_starts):
        return repeated_starts, np.zeros(0, bool)

    # Encode each distinct word as one character. U+0001 terminates a segment so matches cannot cross segments.
    symbols = np.insert(words.ids + 2, words.offsets[1:], 1).astype("<u4")
    stream = symbols.tobytes().decode("utf-32-le", "surrogatepass")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for start in np.flatnonzero(symbols > 1)[repeated_starts].tolist():
        automaton.add_word(stream[start : start + window_words], start)
    automaton.make_automaton()
    ends, earliest_starts = (
        np.fromiter(chain.from_iterable(automaton.iter(stream)), np.int64)
        .reshape(-1, 2)
        .T
    )
    starts = ends - window_words + 1
    return lengths_to_offsets(symbols > 1)[starts], starts > earliest_starts


def _scan_shard(shard: pa.RecordBatch, window_words: int) -> Iterator[Columns]:
    """Yield runs of duplicate windows, then the windows that need a cross-shard check, with their digests."""
    shard = shard.sort_by([(name, "ascending") for name in _POSITION_KEY])
    encoded = shard["text"].dictionary_encode()
    text_ids = encoded.indices.to_numpy()
    first_rows = find_run_starts(np.maximum.accumulate(text_ids))
    words = Words.of(encoded.dictionary)

    def get_position_keys(rows: np.ndarray, positions: np.ndarray) -> list:
        starts = (
            shard["start"].to_numpy()[rows] + positions - words.offsets[text_ids[rows]]
        )
        return [*(shard[name].take(rows) for name in DOCUMENT_KEY), starts]

    def merge_adjacent_windows(window_starts: np.ndarray, rows: np.ndarray) -> Columns:
        window_text_ids = offsets_to_parent_indices(
            np.searchsorted(window_starts, words.offsets)
        )
        run_starts = find_run_starts(
            window_starts - np.arange(len(window_starts)), window_text_ids
        )
        run_offsets = np.searchsorted(window_starts[run_starts], words.offsets)
        counts = np.diff(run_offsets)[text_ids[rows]]
        run_ids = concat_ranges(run_offsets[text_ids[rows]], counts)
        lengths = np.diff(run_starts, append=len(window_starts))[run_ids]
        return (
            *get_position_keys(
                np.repeat(rows, counts), window_starts[run_starts][run_ids]
            ),
            lengths,
            pa.nulls(len(run_ids), pa.binary()),
        )

    matches, is_duplicate = _find_repeated_windows(
        words, np.bincount(text_ids) > 1, window_words
    )
    yield merge_adjacent_windows(matches[is_duplicate], first_rows)
    yield merge_adjacent_windows(
        matches, np.delete(np.arange(len(text_ids)), first_rows)
    )

    is_salted = shard["salt"].to_numpy()[first_rows] > 0
    if is_salted.any():
        windows = concat_ranges(
            words.offsets[:-1][is_salted], words.lengths[is_salted] - window_words + 1
        )
        unresolved = np.setdiff1d(windows, matches[is_duplicate], assume_unique=True)
        phrases = _join_word_spans(
            words.distinct.take(words.ids),
            unresolved,
            np.full(len(unresolved), window_words),
        )
        digests = list(
            map(
                xxhash.xxh3_128_digest,
                phrases.cast(pa.binary()).to_numpy(zero_copy_only=False),
            )
        )
        rows = first_rows[offsets_to_parent_indices(words.offsets)[unresolved]]
        yield *get_position_keys(rows, unresolved), np.ones(
            len(unresolved), np.int32
        ), digests


def find_repeated_spans(
    documents: DataFrame, window_words: int = 20, shard_stretches: int = 512
) -> DataFrame:
    """Return the ``DOCUMENT_KEY``, ``start`` and ``length`` (in words) of spans that repeat earlier text.

    Spans may overlap. An anchor with more than ``shard_stretches`` segments is salted across multiple shards.
    """
    if not (1 <= window_words <= 200 and 1 <= shard_stretches <= 2048):
        raise ValueError(
            "window_words must be from 1 to 200, and shard_stretches from 1 to 2048"
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in rebatch_by_group(batches, _SHARD_KEY):
            yield from _scan_shard(shard, window_words)

    texts = documents.select(*document_key_columns(), sanitize_text().alias("text"))
    candidates = materialize(
        _find_candidate_segments(texts, window_words, shard_stretches)
    )
    segments = map_batches(
        texts.dropDuplicates(DOCUMENT_KEY).join(candidates, DOCUMENT_KEY),
        lambda batch: _extract_segment_texts(batch, window_words),
        f"anchor long, salt long, {_DOCUMENT_KEY_SCHEMA}, start int, text string",
        MEGABYTE,
    )
    sharded = segments.repartition(*_SHARD_KEY).sortWithinPartitions(*_SHARD_KEY)
    scan_results = map_partitions(
        sharded,
        scan_partition,
        f"{_DOCUMENT_KEY_SCHEMA}, start int, windows int, digest binary",
        _SHARD_BYTES,
    )
    scan_results = materialize(scan_results)

    unresolved = scan_results.filter(col("digest").isNotNull())
    earliest = unresolved.groupBy("digest").agg(
        F.min(struct(*_POSITION_KEY)).alias("earliest"), count("*").alias("shards")
    )
    with_earliest = salted_join(
        unresolved, earliest, earliest.select("digest", "shards")
    )
    cross_shard_duplicates = with_earliest.filter(
        struct(*_POSITION_KEY) > col("earliest")
    ).select(*scan_results.columns)
    duplicates = scan_results.filter(col("digest").isNull()).unionByName(
        cross_shard_duplicates
    )
    return duplicates.select(
        *_POSITION_KEY, (col("windows") + window_words - 1).alias("length")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    """Remove the words in ``spans`` and their trailing whitespace; return word counts, removed counts and texts."""
    words = WordBounds.of(texts)
    start, length = (field.to_numpy() for field in spans.flatten().flatten())
    first_word = (
        np.repeat(
            words.offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
        )
        + start
    )
    is_removed = np.zeros(len(words.starts), bool)
    is_removed[concat_ranges(first_word, length)] = True

    # Each text consists of a padding space, its leading whitespace, and its words.
    insert_indices = np.repeat(words.offsets[:-1], 2)
    part_starts = np.insert(
        words.starts, insert_indices, (words.text_offsets[:-1, None] + [0, 1]).ravel()
    )
    keep_mask = np.insert(
        ~is_removed, insert_indices, np.tile([False, True], len(texts))
    )
    sizes = np.diff(part_starts, append=len(words.data))
    cleaned_offsets = lengths_to_offsets(sizes * keep_mask)[
        words.offsets + 2 * np.arange(len(words.offsets))
    ]
    cleaned_texts = to_binary_array(
        words.data[np.repeat(keep_mask, sizes)], cleaned_offsets
    )
    return (
        np.diff(words.offsets),
        segment_sums(is_removed, words.offsets),
        cleaned_texts,
    )


def remove_repeated_passages(
    documents: DataFrame, window_words: int = 20, shard_stretches: int = 512
) -> DataFrame:
    """Return ``row, n_words, n_removed`` per input row; ``row`` is a struct of its columns with deduplicated text.

    Words are compared without normalization. A word is removed if it lies in a window of ``window_words``
    words that also starts in a document with a smaller id, or earlier in the same document. Windows are
    matched against the original input, before any removal. Remaining text keeps its spacing and line breaks.

    Null texts stay null, texts shorter than a window are unchanged, and long texts are not truncated.
    Rows with the same id and text count as one document and get the same result. Null ids sort last,
    and different texts with the same id are ordered by hash. Other columns may have any name, and empty
    input produces empty output.
    """
    spans = find_repeated_spans(documents, window_words, shard_stretches)
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("start", "length")).alias("spans")
    )
    # The text is passed as a separate column; the struct keeps an empty placeholder that preserves nulls.
    row_without_text = struct("*").withField("text", left("text", lit(0)))
    rows = documents.select(
        *document_key_columns(), row_without_text.alias("row"), "text"
    ).join(spans_by_doc, DOCUMENT_KEY, "left")
    schema = "n_words long, n_removed long, kept string"
    cleaned = derive_columns(
        rows, ["row"], [sanitize_text(), col("spans")], _remove_spans, schema, MEGABYTE
    )
    return cleaned.withColumn(
        "row", col("row").withField("text", concat("row.text", "kept"))
    ).drop("kept")
