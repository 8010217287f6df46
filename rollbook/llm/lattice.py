"""The unigram subword model of Kudo, "Subword Regularization" (ACL 2018).

A text is a sequence of independently drawn pieces, followed by an end marker. Its probability is
the sum over all segmentations. That sum factorizes at any position that no piece spans, such as
a word boundary. A batch of words therefore forms one lattice of many short, independent parts,
even in scripts without spaces, and the computation is vectorized across those parts.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from rollbook.llm.arrays import (
    offsets_to_parent_indices,
    segment_sums,
    add_prefix_and_suffix,
    utf8_bytes,
)
from rollbook.llm.vocabulary import Vocabulary

# The end marker is a separator character, so it cannot collide with a word.
END_MARKER = "\n"

# Penalty for byte-fallback pieces relative to the rarest vocabulary piece, in natural log units.
_FALLBACK_PENALTY = 10.0


def _scores_to_log_weights(scores: np.ndarray) -> np.ndarray:
    """Return unigram log-probabilities unchanged, or convert BPE merge ranks to log weights using Zipf's law."""
    if np.any(scores != np.round(scores)):
        return scores
    return -np.log(pd.Series(scores).rank(ascending=False).to_numpy())


def _compute_log_path_sums(
    node_count: int, start_nodes, sources, targets, log_weights, steps
) -> np.ndarray:
    """Return the log of the total weight of all paths from a start node to each node.

    Edges are processed in order of ``steps``. Edges in the same step must have distinct targets.
    """
    log_sums = np.full(node_count, -np.inf)
    log_sums[start_nodes] = 0.0
    order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
    for edges in np.split(order, np.cumsum(np.bincount(steps))[:-1]):
        step_targets = targets[edges]
        log_sums[step_targets] = np.logaddexp(
            log_sums[step_targets], log_sums[sources[edges]] + log_weights[edges]
        )
    return log_sums


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice for a batch of words, with one ``source`` to ``target`` edge per piece occurrence.

    ``word_offsets`` groups the parts by word as a ragged array. Each part has a ``first`` and a ``last`` node.
    """

    word_offsets: np.ndarray
    first: np.ndarray
    last: np.ndarray
    part: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        steps = self.source - self.first[self.part]
        return _compute_log_path_sums(
            self.last[-1] + 1, self.first, self.source, self.target, log_weights, steps
        )

    def _backward(self, log_weights: np.ndarray) -> np.ndarray:
        steps = self.last[self.part] - self.target
        return _compute_log_path_sums(
            self.last[-1] + 1, self.last, self.target, self.source, log_weights, steps
        )

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over all segmentations."""
        return segment_sums(
            self._forward(log_probabilities[self.piece])[self.last], self.word_offsets
        )

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighted by ``word_counts``."""
        log_weights = log_probabilities[self.piece]
        forward = self._forward(log_weights)
        backward = self._backward(log_weights)
        posterior = np.exp(
            forward[self.source]
            + log_weights
            + backward[self.target]
            - forward[self.last][self.part]
        )
        part_counts = word_counts[offsets_to_parent_indices(self.word_offsets)]
        return np.bincount(
            self.piece, posterior * part_counts[self.part], len(log_probabilities)
        )


class PieceTrie:
    """A UTF-8 byte trie of vocabulary pieces, with probabilities derived from the vocabulary's scores.

    Single bytes are added as fallback pieces, so every word has a segmentation. The end marker is
    initialized to the probability of the most likely piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        scores = {
            piece: score
            for piece, score in vocabulary.scores.items()
            if " " not in piece[1:]
        }
        log_weights = _scores_to_log_weights(np.array(list(scores.values())))
        piece_weights = {
            bytes([byte]): log_weights.min() - _FALLBACK_PENALTY for byte in range(256)
        }
        piece_weights |= {
            piece.encode(): weight
            for piece, weight in zip(scores, log_weights, strict=True)
        }
        piece_weights = {
            piece: weight
            for piece, weight in piece_weights.items()
            if END_MARKER.encode() not in piece
        }
        piece_weights[f" {END_MARKER}".encode()] = log_weights.max()

        self.pieces = list(piece_weights)
        log_weights = np.array(list(piece_weights.values()))
        self.log_probabilities = log_weights - np.logaddexp.reduce(log_weights)

        nodes, terminal_nodes = {}, []
        for piece in self.pieces:
            node = -1
            for byte in piece:
                node = nodes.setdefault(node * 256 + byte, len(nodes))
            terminal_nodes.append(node)
        self._nodes = pd.Index(list(nodes))
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice for one or more words, prefixing each with a space.

        The trie is traversed from all byte positions at once.
        """
        data, offsets = utf8_bytes(add_prefix_and_suffix(words, " "))
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        data = np.append(data, np.uint8(ord(" ")))
        matches = []
        while len(starts):
            nodes = self._nodes.get_indexer(nodes * 256 + data[starts + len(matches)])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            pieces = self._piece_at[nodes]
            edge_starts = starts[pieces >= 0]
            matches.append(
                (edge_starts, edge_starts + len(matches) + 1, pieces[pieces >= 0])
            )
        edge_starts, edge_ends, pieces = map(np.concatenate, zip(*matches, strict=True))
        start_counts, end_counts = (
            np.bincount(positions, minlength=len(data))
            for positions in (edge_starts + 1, edge_ends)
        )
        boundaries = np.flatnonzero(np.cumsum(start_counts - end_counts) == 0)
        # Offset node IDs by the part index so that a part's last node is distinct from the next part's first.
        part = offsets_to_parent_indices(boundaries)[edge_starts]
        shift = np.arange(len(boundaries) - 1)
        first = boundaries[:-1] + shift
        last = boundaries[1:] + shift
        return Lattice(
            np.searchsorted(boundaries, offsets),
            first,
            last,
            part,
            edge_starts + part,
            edge_ends + part,
            pieces,
        )
