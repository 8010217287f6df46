"""Similarity digests of documents, built from statistically improbable byte windows.

Implements Roussev, "Data Fingerprinting with Similarity Digests" (2010). Each 64-byte window is
ranked by how rare its entropy is in the corpus. A window that is the rarest in many sliding
neighbourhoods is selected as a feature. Features are inserted into a sequence of small Bloom filters,
and the similarity of two digests measures how far their filters overlap beyond chance.
"""

import base64
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    GOLDEN_GAMMA,
    splitmix64_finalize,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    segment_sums,
    hash_texts,
    utf8_bytes,
)
from rollbook.llm.documents import sanitize_text
from rollbook.llm.execution import MEGABYTE, Columns, derive_columns, map_partitions

WINDOW_BYTES = 64
# Entropy is scaled so that 64 distinct bytes score 1000. Windows at or below LOW_ENTROPY_THRESHOLD are ignored.
MAX_ENTROPY = 1000
LOW_ENTROPY_THRESHOLD = 100
# A feature is the rarest window in at least MIN_POPULARITY runs of POPULARITY_WINDOW_SIZE consecutive windows.
POPULARITY_WINDOW_SIZE = 64
MIN_POPULARITY = 16
BLOOM_FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160

_UNRANKED = 2**15
_BLOCK_BYTES = 2**17
_PAIR_BATCH_SIZE = 2**15
# Change in window entropy per additional occurrence of a byte value, in fixed point so that sums are exact.
_FRACTION_BITS = 16
_BYTE_PROBABILITIES = np.arange(1, WINDOW_BYTES + 1) / WINDOW_BYTES
_ENTROPY_TERMS = (
    -_BYTE_PROBABILITIES
    * np.log(_BYTE_PROBABILITIES)
    / np.log(WINDOW_BYTES)
    * MAX_ENTROPY
    * 2**_FRACTION_BITS
)
_ENTROPY_DELTAS = np.diff(np.round(_ENTROPY_TERMS), prepend=0).astype(np.int32)


def _compute_block_entropies(data: np.ndarray) -> np.ndarray:
    """Compute rolling entropy incrementally: each step changes only the incoming and outgoing bytes' counts."""
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        matches = (data[lag:] == data[:-lag]).view(np.uint8)
        matches_before[lag:] += matches
        matches_after[:-lag] += matches
    deltas = _ENTROPY_DELTAS.take(matches_before)
    deltas[WINDOW_BYTES:] -= _ENTROPY_DELTAS.take(matches_after[:-WINDOW_BYTES])
    return np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :] >> _FRACTION_BITS


def compute_window_entropies(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy of the window starting at each byte, or -1 if it extends past the end of its text."""
    entropies = np.empty(len(data), np.int16)
    for start in range(0, len(data) - WINDOW_BYTES + 1, _BLOCK_BYTES):
        block = _compute_block_entropies(
            data[start : start + _BLOCK_BYTES + WINDOW_BYTES - 1]
        )
        entropies[start : start + len(block)] = block
    tail_lengths = np.minimum(np.diff(offsets), WINDOW_BYTES - 1)
    entropies[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = -1
    return entropies


def fit_entropy_ranks(documents: DataFrame) -> np.ndarray:
    """Rank each entropy value by its frequency across all windows in the corpus, rarest first.

    Digests are comparable only if they were built with the same ranks, so store the ranks with them.
    """

    def count_entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(MAX_ENTROPY + 2, np.int64)
        for batch in batches:
            counts += np.bincount(
                compute_window_entropies(*utf8_bytes(batch["text"])) + 1,
                minlength=len(counts),
            )
        yield np.arange(MAX_ENTROPY + 1), counts[1:]

    partial_counts = map_partitions(
        documents.select(sanitize_text().alias("text")),
        count_entropies,
        "entropy long, n long",
        MEGABYTE,
    )
    totals = partial_counts.groupBy("entropy").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(MAX_ENTROPY + 1, np.int64)
    counts[totals["entropy"].to_numpy()] = totals["n"].to_numpy()
    return np.argsort(np.argsort(counts, kind="stable"))


def select_feature_windows(
    entropies: np.ndarray, entropy_ranks: np.ndarray
) -> np.ndarray:
    """Return the start positions of the windows selected as features. Ties go to the earliest window.

    The last 63 positions of each text have no window, so no neighbourhood spans two texts.
    """
    rank_keys = (
        np.append(
            np.where(
                np.arange(len(entropy_ranks)) > LOW_ENTROPY_THRESHOLD,
                entropy_ranks,
                _UNRANKED,
            ),
            _UNRANKED,
        )
        << 32
    )
    padded = np.pad(entropies, (POPULARITY_WINDOW_SIZE - 1, 0), constant_values=-1)
    rolling_min = rank_keys.take(padded) | np.arange(len(padded))
    for span in 2 ** np.arange(POPULARITY_WINDOW_SIZE.bit_length() - 1):
        rolling_min = np.minimum(rolling_min[:-span], rolling_min[span:])
    run_starts = find_run_starts(rolling_min)
    selected = rolling_min[
        run_starts[np.diff(run_starts, append=len(rolling_min)) >= MIN_POPULARITY]
    ]
    return (selected[selected >> 32 < _UNRANKED] & 0xFFFFFFFF) - (
        POPULARITY_WINDOW_SIZE - 1
    )


def _extract_features(texts: pa.Array, entropy_ranks: np.ndarray) -> pd.DataFrame:
    """Return ``text, hash`` for each text's distinct features, in order. Texts with no features are hashed whole."""
    data, offsets = utf8_bytes(texts)
    starts = select_feature_windows(
        compute_window_entropies(data, offsets), entropy_ranks
    )
    lanes = sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)[
        starts
    ].view("<u8")
    hashes = splitmix64_finalize(
        lanes + np.arange(lanes.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    ).sum(axis=1)
    text_ids = np.searchsorted(offsets, starts, side="right") - 1
    featureless_ids = np.setdiff1d(np.arange(len(texts)), text_ids)
    features = pd.DataFrame(
        {
            "text": np.append(text_ids, featureless_ids),
            "hash": np.append(hashes, hash_texts(texts.take(featureless_ids))),
        }
    )
    return features.drop_duplicates().sort_values("text", kind="stable")


class _Digests:
    """Digests for a batch of texts, stored as a ragged array of Bloom filters, each a row of 64-bit words."""

    def __init__(self, buffer: bytes, offsets: np.ndarray):
        self.filters = np.frombuffer(buffer, np.uint64).reshape(
            -1, BLOOM_FILTER_BITS // 64
        )
        self.offsets = offsets
        self.set_bits = np.bitwise_count(self.filters).sum(axis=1, dtype=np.int64)

    @classmethod
    def of(cls, texts: pa.Array, entropy_ranks: np.ndarray) -> "_Digests":
        features = _extract_features(texts, entropy_ranks)
        counts = np.bincount(features["text"])
        offsets = lengths_to_offsets(-(-counts // FEATURES_PER_FILTER))
        filter_ids = (
            np.repeat(offsets[:-1], counts)
            + concat_ranges(0, counts) // FEATURES_PER_FILTER
        )
        bits = np.zeros((offsets[-1], BLOOM_FILTER_BITS), bool)
        for hash_index in range(BITS_PER_FEATURE):
            bits[
                filter_ids,
                features["hash"].to_numpy()
                // BLOOM_FILTER_BITS**hash_index
                % BLOOM_FILTER_BITS,
            ] = True
        return cls(np.packbits(bits).tobytes(), offsets)

    @classmethod
    def parsed(cls, fingerprints: Sequence[str]) -> "_Digests":
        decoded = [
            base64.b64decode(fingerprint, validate=True) for fingerprint in fingerprints
        ]
        return cls(
            b"".join(decoded),
            lengths_to_offsets(
                [8 * len(digest) // BLOOM_FILTER_BITS for digest in decoded]
            ),
        )

    def printed(self) -> pa.Array:
        return pa.array(
            [
                base64.b64encode(self.filters[start:end])
                for start, end in pairwise(self.offsets)
            ]
        )

    def _overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Score filter pairs from 0 (overlap explainable by chance) to 1 (one is a subset of the other)."""
        common_bits = np.bitwise_count(self.filters[left] & self.filters[right]).sum(
            axis=1
        )
        max_common_bits = np.minimum(self.set_bits[left], self.set_bits[right])
        expected = self.set_bits[left] * self.set_bits[right] / BLOOM_FILTER_BITS
        cutoff = np.minimum(expected + 3 * np.sqrt(expected) + 1, max_common_bits - 1)
        return np.clip((common_bits - cutoff) / (max_common_bits - cutoff), 0, 1)

    def likeness(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Score digest pairs by the mean best overlap of the smaller digest's filters, weighted by set bits."""
        bit_counts = segment_sums(self.set_bits, self.offsets)
        filter_counts = np.diff(self.offsets)
        smaller, larger = np.where(
            bit_counts[left] <= bit_counts[right], [left, right], [right, left]
        )
        query_filters = concat_ranges(self.offsets[smaller], filter_counts[smaller])
        target_digests = np.repeat(larger, filter_counts[smaller])
        best_overlaps = np.zeros(len(query_filters))
        batch_starts = find_run_starts(
            np.cumsum(filter_counts[target_digests]) // _PAIR_BATCH_SIZE
        )
        for start, end in pairwise([*batch_starts, len(query_filters)]):
            pair_counts = filter_counts[target_digests[start:end]]
            overlaps = self._overlap(
                np.repeat(query_filters[start:end], pair_counts),
                concat_ranges(self.offsets[target_digests[start:end]], pair_counts),
            )
            best_overlaps[start:end] = np.maximum.reduceat(
                overlaps, lengths_to_offsets(pair_counts)[:-1]
            )
        return segment_sums(
            best_overlaps * self.set_bits[query_filters],
            lengths_to_offsets(filter_counts[smaller]),
        ) / np.maximum(bit_counts[smaller], 1)


def fingerprint_documents(
    documents: DataFrame,
    entropy_ranks: np.ndarray,
    compare_with: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and ``fingerprint``, the Base64 digest of the full text, for every row.

    Each additional text column ``x`` in ``compare_with`` adds ``x_fingerprint`` and ``near_x``.
    The latter is the similarity of the two digests, from 0 for unrelated texts to 1 if one contains the other.

    Identical texts have identical digests, and null is treated as empty. A text that is too short or too
    low in entropy to have features matches only itself. Longer texts have longer digests. Duplicate rows
    are preserved, output columns replace ``keep`` columns of the same name, and empty input gives empty output.
    """

    def fingerprint_batch(*columns: pa.Array) -> Columns:
        texts = pa.concat_arrays(columns).dictionary_encode()
        text_ids, *comparison_ids = texts.indices.to_numpy().reshape(len(columns), -1)
        digests = _Digests.of(texts.dictionary, entropy_ranks)
        fingerprints = digests.printed()
        results = [fingerprints.take(text_ids)]
        for other_ids in comparison_ids:
            results += [
                fingerprints.take(other_ids),
                digests.likeness(text_ids, other_ids),
            ]
        return results

    fields = [
        "fingerprint string",
        *(
            f"`{name}_fingerprint` string, `near_{name}` double"
            for name in compare_with
        ),
    ]
    texts = [sanitize_text(name) for name in ("text", *compare_with)]
    return derive_columns(
        documents, keep, texts, fingerprint_batch, ", ".join(fields), MEGABYTE // 2
    )


def compare_fingerprints(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Add ``likeness``, the similarity (0 to 1) of two stored fingerprint columns. It is 0 if either is null."""

    def compare_batch(
        left_fingerprints: pa.Array, right_fingerprints: pa.Array
    ) -> Columns:
        row_indices = np.arange(len(left_fingerprints))
        return [
            _Digests.parsed(
                left_fingerprints.to_pylist() + right_fingerprints.to_pylist()
            ).likeness(row_indices, row_indices + len(row_indices))
        ]

    return derive_columns(
        pairs,
        pairs.columns,
        [sanitize_text(left), sanitize_text(right)],
        compare_batch,
        "likeness double",
    )
