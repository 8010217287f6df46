"""NumPy and Arrow helpers for vectorized processing of text batches, avoiding per-word loops.

A ragged array is a flat array plus ``offsets``: segment ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MASK_64 = 2**64 - 1
# 2**64 divided by the golden ratio, the standard odd multiplier for dispersing consecutive integers.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def splitmix64_finalize(value):
    """Apply the SplitMix64 finalizer to a Python integer or a ``uint64`` array."""
    value = (value ^ (value >> 30)) * 0xBF58476D1CE4E5B9 & MASK_64
    value = (value ^ (value >> 27)) * 0x94D049BB133111EB & MASK_64
    return value ^ (value >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    totals = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=0, dtype=totals.dtype
    )
    return totals


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including index 0."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array containing the bytes of each segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy ragged view of the bytes of a string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def add_prefix_and_suffix(texts: pa.Array, prefix: str, suffix: str = "") -> pa.Array:
    """Add a prefix and a suffix to each text."""
    prefix, suffix, separator = (
        pa.scalar(part, texts.type) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text, deterministic across processes."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``window_size`` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return splitmix64_finalize(combined)


def hash_char_ngrams(
    words: pa.Array, orders: Iterable[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a ragged array of n-gram hashes of the space-padded words for each order. Unigrams exclude the padding."""
    padded = add_prefix_and_suffix(words, " ", " ")
    code_points = np.frombuffer(
        utf8_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    hashes = splitmix64_finalize(code_points.astype(np.uint64) + 1)
    lengths = pc.utf8_length(padded).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    for order in orders:
        trim = int(order == 1)
        counts = np.maximum(lengths - order + 1 - 2 * trim, 0)
        yield hash_windows(hashes, order)[
            concat_ranges(starts + trim, counts)
        ], lengths_to_offsets(counts)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a ragged array of words on ASCII whitespace only (U+0020 and U+0009 to U+000D)."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    return flat.filter(is_word), lengths_to_offsets(is_word)[parts.offsets.to_numpy()]


@dataclass(frozen=True)
class WordBounds:
    """Byte offsets of the words in a batch of texts, for processing them without copying each word.

    ``data`` holds the texts, each prefixed with a space and starting at its entry in ``text_offsets``. ``starts``
    and ``ends`` are ragged arrays segmented by ``offsets``. Word boundaries match ``split_words``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "WordBounds":
        data, text_offsets = utf8_bytes(add_prefix_and_suffix(texts, " "))
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=1)

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = 8 * np.maximum(8 - remaining, 0)
            return splitmix64_finalize(
                (blocks[starts] << excess_bits.view(np.uint64))
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        num_extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, num_extra_blocks)
        byte_offsets = 8 * concat_ranges(1, num_extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            ),
        )
        return hashes


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, stored as a ragged array of indices into ``distinct``."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def counts(self, text_weights: np.ndarray | None = None) -> np.ndarray:
        """Count the occurrences of each distinct word, optionally weighted per text."""
        weights = (
            None if text_weights is None else np.repeat(text_weights, self.lengths)
        )
        return np.bincount(self.ids, weights, len(self.distinct)).astype(np.int64)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one entry per distinct word, over the words of each text."""
        return segment_sums(word_values.take(self.ids, axis=0), self.offsets)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by the numeric ``keys``."""
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        last_group_start = find_run_starts(*(batch[key].to_numpy() for key in keys))[-1]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending_group = batch.slice(last_group_start)
    if pending_group is not None:
        yield pending_group
