"""Per-shard hierarchical navigable small world (HNSW) index for maximum inner product search.

Based on Malkov and Yashunin (TPAMI 2020). Nodes are numbered in random order, and each layer contains
a prefix of the layer below it. A layer is a fixed-width adjacency array padded with -1. Searches are
vectorized across queries, and nodes are inserted in small batches.
"""

from dataclasses import dataclass

import numpy as np

from rollbook.llm.arrays import concat_ranges

_SEARCH_BATCH_SIZE = 256


def _select_top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


@dataclass
class Graph:
    """An HNSW index of vectors and their adjacency layers, ordered from the base layer up."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> "Graph":
        """Build an index with up to ``links`` neighbours per node in upper layers and twice that in the base layer."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * links:
            layer_sizes.append(layer_sizes[-1] // links)
        graph = cls(vectors, [])
        for size in reversed(layer_sizes):
            max_degree = 2 * links if size == len(vectors) else links
            graph.layers.insert(0, graph._next_layer(size, max_degree, links, beam))
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return a row of ``beam`` approximate nearest neighbours per query, unordered and padded with -1."""
        batches = np.split(
            queries, range(_SEARCH_BATCH_SIZE, len(queries), _SEARCH_BATCH_SIZE)
        )
        base_layer, *upper_layers = self.layers
        return np.vstack(
            [
                self._explore(
                    base_layer, batch, self._descend(upper_layers, batch), beam
                )[0]
                for batch in batches
            ]
        )

    def _descend(self, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
        """Find each query's entry point by greedy search through ``layers`` from the top down."""
        entry_points = np.zeros(len(queries), np.int32)
        for layer in reversed(layers):
            entry_points = self._explore(layer, queries, entry_points, 1)[0][:, 0]
        return entry_points

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ):
        """Run best-first search on one layer until each query's top ``beam`` candidates are all expanded."""
        active = np.arange(len(queries))
        max_degree = layer.shape[1]
        nodes = np.full((len(queries), beam + max_degree), -1, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        frontier = np.zeros(nodes.shape, bool)
        nodes[:, 0], scores[:, 0], frontier[:, 0] = (
            entry_points,
            np.vecdot(queries, self.vectors[entry_points]),
            True,
        )
        # The padding value -1 indexes the extra column, so padding always counts as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = visited[active, entry_points] = True

        while len(active := active[frontier[active, :beam].any(axis=1)]):
            best_slot = np.where(
                frontier[active, :beam], scores[active, :beam], -np.inf
            ).argmax(axis=1)
            frontier[active, best_slot] = False
            neighbours = layer[nodes[active, best_slot]]
            row, column = np.nonzero(~visited[active[:, None], neighbours])
            query = active[row]
            node = neighbours[row, column]
            slot = beam + column
            visited[query, node] = frontier[query, slot] = True
            nodes[query, slot] = node
            scores[query, slot] = np.vecdot(
                queries.take(query, axis=0), self.vectors.take(node, axis=0)
            )

            top_indices = np.argpartition(scores[active], max_degree, axis=1)[
                :, max_degree:
            ] + active[:, None] * (beam + max_degree)
            for array, fill_value in (
                (nodes, -1),
                (scores, -np.inf),
                (frontier, False),
            ):
                array[active, :beam] = array.take(top_indices)
                array[query, slot] = fill_value
        return nodes[:, :beam], scores[:, :beam]

    def _diverse(self, nodes: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` neighbours per row, preferring those closer to the row's node than to any already selected."""
        nodes, scores = _select_top_k(nodes, scores, nodes.shape[1])
        vectors = self.vectors[nodes]
        occludes = vectors @ vectors.mT > scores[:, None, :]
        is_pruned = nodes < 0
        for rank in range(nodes.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                occludes[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return _select_top_k(nodes, np.where(is_pruned, 0, 1), k)[0]

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges for the new nodes and prune adjacency lists that exceed the maximum degree."""
        row, column = np.nonzero(layer[new_nodes] >= 0)
        neighbours = layer[new_nodes[row], column]
        targets, counts = np.unique(neighbours, return_counts=True)
        reverse_edges = np.full((len(targets), counts.max()), -1, np.int32)
        reverse_edges[
            np.repeat(np.arange(len(targets)), counts), concat_ranges(0, counts)
        ] = new_nodes[row[np.argsort(neighbours, kind="stable")]]
        adjacency = -np.sort(-np.hstack([layer[targets], reverse_edges]))
        max_degree = layer.shape[1]
        layer[targets] = adjacency[:, :max_degree]
        degrees = (adjacency >= 0).sum(axis=1)
        for degree in np.unique(degrees[degrees > max_degree]):
            overflow_nodes = targets[degrees == degree]
            candidates = adjacency[degrees == degree, :degree]
            scores = np.vecdot(
                self.vectors[candidates], self.vectors[overflow_nodes, None]
            )
            layer[overflow_nodes] = self._diverse(candidates, scores, max_degree)

    def _next_layer(
        self, size: int, max_degree: int, links: int, beam: int
    ) -> np.ndarray:
        layer = np.full((size, max_degree), -1, np.int32)
        num_inserted = 1
        while num_inserted < size:
            # Nodes in the same batch cannot link to each other, so keep batches small relative to the graph.
            new_nodes = np.arange(
                num_inserted,
                min(
                    num_inserted + np.clip(num_inserted // 16, 1, _SEARCH_BATCH_SIZE),
                    size,
                ),
            )
            entry_points = self._descend(self.layers, self.vectors[new_nodes])
            candidates = self._explore(
                layer,
                self.vectors[new_nodes],
                np.where(entry_points < num_inserted, entry_points, 0),
                max(beam, links),
            )
            layer[new_nodes, :links] = self._diverse(*candidates, links)
            self._link_back(layer, new_nodes)
            num_inserted += len(new_nodes)
        return layer
