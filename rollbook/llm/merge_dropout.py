"""SentencePiece BPE encoding with seeded dropout, and lossless decoding.

Implements Provilkov, Emelianenko and Voita, "BPE-Dropout" (ACL 2020). A priority queue holds every
pair of adjacent symbols that forms a vocabulary piece. The best-ranked pair is popped, leftmost
first on ties, and merged unless it is dropped. Dropout is decided by a hash of the seed, document,
position and piece, so results are deterministic across partitionings and retries. No shuffle is needed.
"""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from rollbook.llm.arrays import (
    GOLDEN_GAMMA,
    MASK_64,
    to_binary_array,
    to_list_array,
    splitmix64_finalize,
    lengths_to_offsets,
    add_prefix_and_suffix,
    utf8_bytes,
)
from rollbook.llm.documents import doc_id, sanitize_text
from rollbook.llm.execution import MEGABYTE, Columns, derive_columns
from rollbook.llm.vocabulary import Vocabulary

# Runs up to this length are merged in vectorized blocks; longer runs each use a heap.
_SHORT_RUN = 64
# Symbols per vectorized block, sized so that the merge candidates fit in the CPU cache.
_BLOCK_SYMBOLS = 2**16
# A merge entry is a packed integer that sorts by piece rank, then position, with the piece id in the low bits.
_PIECE_BITS = 24
_PIECE_MASK = 2**_PIECE_BITS - 1
_RANK = _SHORT_RUN << _PIECE_BITS
_NO_ENTRY = 2**60
# Sentinel for two symbols that are never adjacent within any piece.
_NO_MERGE = 2 * _NO_ENTRY


class _PairLookupTable:
    """Vectorized hash table from pair keys to merge entries. Falls back to binary search on collisions."""

    def __init__(self, entries: dict[int, int]):
        self.pairs, self.entries = np.array(
            [*sorted(entries.items()), (_NO_MERGE, _NO_MERGE)]
        ).T.copy()
        self.bits = (8 * len(self.pairs)).bit_length()
        rank_order = np.argsort(self.entries, kind="stable")
        slots, first_indices = np.unique(
            self._slots(self.pairs[rank_order]), return_index=True
        )
        self.held = np.full((2**self.bits, 2), _NO_MERGE)
        self.held[slots] = np.column_stack([self.pairs, self.entries])[
            rank_order[first_indices]
        ]

    def _slots(self, pair_keys: np.ndarray) -> np.ndarray:
        return (pair_keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - self.bits).view(
            np.int64
        )

    def get(self, pair_keys: np.ndarray) -> np.ndarray:
        stored_keys, entries = self.held.take(self._slots(pair_keys), axis=0).T
        (collisions,) = (
            (stored_keys != pair_keys) & (stored_keys != _NO_MERGE)
        ).nonzero()
        colliding_keys = pair_keys[collisions]
        indices = self.pairs.searchsorted(colliding_keys)
        entries[collisions] = np.where(
            self.pairs[indices] == colliding_keys, self.entries[indices], _NO_MERGE
        )
        return entries


class _MergeTables:
    """Byte, character and merge lookup tables built from a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        if len(vocabulary.byte_ids) < 256:
            raise ValueError("lossless encoding needs a vocabulary with byte fallback")
        ids, self.size = vocabulary.ids, vocabulary.size
        self.of_byte = np.array([vocabulary.byte_ids[byte] for byte in range(256)])
        self.of_byte[:0x80] = [
            ids.get(chr(byte), self.of_byte[byte]) for byte in range(0x80)
        ]
        self.of_character = np.full(0x110000, -1, np.int32)
        ranks = np.unique(
            [-vocabulary.scores[piece] for piece in ids], return_inverse=True
        )[1].tolist()
        entries = {
            piece: rank * _RANK + ids[piece]
            for piece, rank in zip(ids, ranks, strict=True)
        }

        # Include characters that are adjacent within some piece, even if the pair is not a piece itself.
        self.of_pair: dict[int, int] = {}
        for piece, piece_id in ids.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = piece_id
            splits = [(piece[:i], piece[i:]) for i in range(1, len(piece))]
            for left, right in [*pairwise(piece), *splits]:
                if left in ids and right in ids:
                    self.of_pair[self.pair(ids[left], ids[right])] = entries.get(
                        left + right, _NO_ENTRY
                    )
        self._table = _PairLookupTable(self.of_pair)

    def pair(self, left, right):
        """Combine two symbol ids into one integer key, element-wise for arrays."""
        return left * self.size + right

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge entries for symbol pairs, with the position bits unset."""
        return self._table.get(self.pair(left, right))

    def first_symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split each non-empty text into a leading space and its characters, with byte fallback for unknown ones."""
        data, offsets = utf8_bytes(
            pc.if_else(pc.equal(texts, ""), texts, add_prefix_and_suffix(texts, " "))
        )
        symbols = self.of_byte.take(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        is_lead_byte = data[non_ascii] & 0xC0 != 0x80
        piece_ids = self.of_character.take(code_points)[np.cumsum(is_lead_byte) - 1]
        in_vocab = piece_ids >= 0
        symbols[non_ascii[in_vocab]] = piece_ids[in_vocab]
        continuation_indices = non_ascii[in_vocab & ~is_lead_byte]
        return np.delete(symbols, continuation_indices), offsets - np.searchsorted(
            continuation_indices, offsets
        )


class _Segmentation:
    """BPE merge state for a batch. A piece's id is stored at its first position, with -1 at the rest."""

    def __init__(
        self,
        merges: _MergeTables,
        texts: pa.Array,
        doc_keys: np.ndarray,
        dropout: float,
    ):
        self.merges = merges
        self.symbols, self.offsets = merges.first_symbols(texts)
        self.threshold = round(dropout * 2**32)

        self.entries = np.empty_like(self.symbols)
        for start in range(0, len(self.symbols), _BLOCK_SYMBOLS):
            block = self.symbols[start : start + _BLOCK_SYMBOLS + 1]
            self.entries[start : start + len(block) - 1] = merges.find(
                block[:-1], block[1:]
            )
        self.entries[self.offsets[self.offsets > 0] - 1] = _NO_MERGE
        # No merge can span two characters that are never adjacent in a piece, so split there into independent runs.
        ends = np.flatnonzero(self.entries == _NO_MERGE) + 1
        self.lengths = np.diff(ends, prepend=0)
        self.starts = ends - self.lengths
        base_keys = doc_keys - self.offsets[:-1].astype(np.uint64) * GOLDEN_GAMMA
        runs_per_text = np.diff(np.searchsorted(self.starts, self.offsets))
        self.keys = (
            np.repeat(base_keys, runs_per_text)
            + self.starts.view(np.uint64) * GOLDEN_GAMMA
        )

    def _survives(self, run_key, position, piece_id):
        return (
            splitmix64_finalize(
                (run_key + position * GOLDEN_GAMMA + piece_id) & MASK_64
            )
            >> 32
            >= self.threshold
        )

    def _merge_side_by_side(self, run_ids: np.ndarray, length: int) -> None:
        """Merge equal-length runs as one vectorized block, with a column per run and a row per position."""
        merges = self.merges
        keys = self.keys[run_ids]
        num_runs = len(run_ids)
        rows = np.arange(length)
        positions = (self.starts[run_ids] + rows[:, None]).ravel()
        position_bits = np.repeat(rows << _PIECE_BITS, num_runs)
        symbols = self.symbols.take(positions)
        candidates = self.entries.take(positions) + position_bits
        prev_idx = np.arange(-num_runs, len(symbols))
        next_idx = np.arange(num_runs, len(symbols) + num_runs)
        candidates_by_run = candidates.reshape(length, num_runs)[:-1]

        while len(
            active_runs := (
                (best := candidates_by_run.min(axis=0)) < _NO_ENTRY
            ).nonzero()[0]
        ):
            best = best.take(active_runs)
            row = best >> _PIECE_BITS & _SHORT_RUN - 1
            piece_ids = best & _PIECE_MASK
            left = row * num_runs + active_runs
            candidates[left] = _NO_ENTRY
            (accepted,) = self._survives(
                keys.take(active_runs), row.view(np.uint64), piece_ids.view(np.uint64)
            ).nonzero()
            left = left.take(accepted)
            piece_ids = piece_ids.take(accepted)

            before = prev_idx.take(left)
            right = next_idx.take(left)
            after = next_idx.take(right)
            symbols[left], symbols[right], candidates[right] = piece_ids, -1, _NO_ENTRY
            next_idx[left], prev_idx[after] = after, left
            left = np.concatenate(
                [before.compress(before >= 0), left.compress(after < len(symbols))]
            )
            candidates[left] = merges.find(
                symbols.take(left), symbols.take(next_idx.take(left))
            ) + position_bits.take(left)
        self.symbols[positions] = symbols

    def _merge_by_heap(self, run_id: int) -> None:
        """Merge a single long run using a heap, in O(n log n) time."""
        merges, key = self.merges, int(self.keys[run_id])
        span = slice(self.starts[run_id], self.starts[run_id] + self.lengths[run_id])
        symbols = self.symbols[span].tolist()
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                entry = merges.of_pair.get(
                    merges.pair(symbols[left], symbols[right]), _NO_MERGE
                )
                if entry < _NO_ENTRY:
                    heapq.heappush(
                        heap,
                        (
                            entry // _RANK,
                            left,
                            right,
                            next_idx[right],
                            entry & _PIECE_MASK,
                        ),
                    )

        for left in range(len(symbols)):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, after, piece_id = heapq.heappop(heap)
            unchanged = (
                symbols[left] >= 0
                and next_idx[left] == right
                and next_idx[right] == after
            )
            if unchanged and self._survives(key, left, piece_id):
                symbols[left], symbols[right] = piece_id, -1
                next_idx[left], prev_idx[after] = after, left
                push_candidate(prev_idx[left], left)
                push_candidate(left, after)
        self.symbols[span] = symbols

    def finish(self) -> pa.Array:
        """Process all merge candidates and return the token ids of each text."""
        length_buckets = np.minimum(self.lengths, _SHORT_RUN + 1).astype(np.uint8)
        bounds = np.cumsum(np.bincount(length_buckets, minlength=_SHORT_RUN + 2))[:-1]
        *short_runs_by_length, long_runs = np.split(
            np.argsort(length_buckets, kind="stable"), bounds
        )
        for length, run_ids in enumerate(short_runs_by_length[2:], 2):
            runs_per_block = _BLOCK_SYMBOLS // length
            for start in range(0, len(run_ids), runs_per_block):
                self._merge_side_by_side(
                    run_ids[start : start + runs_per_block], length
                )
        for run_id in long_runs:
            self._merge_by_heap(run_id)
        piece_starts = np.flatnonzero(self.symbols >= 0)
        return to_list_array(
            self.symbols[piece_starts].astype(np.int32),
            np.searchsorted(piece_starts, self.offsets),
        )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = 0.1,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each full text, returning the ``keep`` columns and token ``ids``. Use a different ``seed`` per epoch.

    Texts are not normalised. With no dropout the ids match SentencePiece, except that a literal
    U+2581 is encoded as bytes so that it does not decode to a space. Null and empty texts produce no
    ids. Rows with the same document id (including null) and text get the same token ids. An ``ids``
    column in ``keep`` is overwritten. Empty input returns an empty DataFrame.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    broadcast_merges = documents.sparkSession.sparkContext.broadcast(
        _MergeTables(vocabulary)
    )

    def encode_batch(texts: pa.Array, doc_keys: pa.Array) -> Columns:
        return [
            _Segmentation(
                broadcast_merges.value,
                texts,
                doc_keys.to_numpy().view(np.uint64),
                dropout,
            ).finish()
        ]

    input_cols = [sanitize_text(), xxhash64(lit(seed).cast("long"), doc_id())]
    return derive_columns(
        documents, keep, input_cols, encode_batch, "ids array<int>", MEGABYTE
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids``, returning the ``keep`` columns and the text as ``decoded``.

    A null list decodes to an empty string and control pieces are skipped. Null ids, unknown ids and
    invalid UTF-8 bytes decode to U+FFFD.
    """
    unknown_id = vocabulary.size
    piece_bytes = [b""] * unknown_id + ["�".encode()]
    for piece, piece_id in vocabulary.ids.items():
        piece_bytes[piece_id] = piece.encode()
    for byte, piece_id in vocabulary.byte_ids.items():
        piece_bytes[piece_id] = bytes([byte])
    broadcast_pieces = encoded_df.sparkSession.sparkContext.broadcast(
        pa.array(piece_bytes, pa.large_binary())
    )

    def decode_batch(id_lists: pa.Array) -> Columns:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, offsets = utf8_bytes(
            broadcast_pieces.value.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        texts = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )
        return [
            pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        ]

    decoded_df = derive_columns(
        encoded_df, keep, ["ids"], decode_batch, "decoded binary"
    )
    return decoded_df.withColumn("decoded", sanitize_text("decoded"))
