"""Per-shard hierarchical navigable small-world (HNSW) index for inner product search (Malkov and Yashunin, 2018).

Nodes arrive in random order, and each layer contains the first `1 / degree` of the layer below, so a node has
the same id in every layer. Each layer is a matrix of neighbour ids, padded with -1. Insertions and searches
process a batch of vectors in lockstep, so the inner loops are vectorized in NumPy.
"""

from dataclasses import dataclass

import numpy as np

from tillflow.llm.arrays import run_start_mask, concat_ranges, sorted_distinct

_POINTS_PER_BATCH = 256
_EXPANSIONS_PER_STEP = 6

# Beam entries sort nearest first. Each packs the negated score, the node id and an "expanded" flag (lowest bit).
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """An HNSW graph, storing the scaled vectors and the layers from top to bottom."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @staticmethod
    def build(vectors: np.ndarray, degree: int, beam_width: int) -> "Graph":
        """Build the graph, linking each node to `degree` of its `beam_width` nearest in the same or earlier batches."""
        graph = Graph(_scale_to_float32(vectors), [])
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        for size in reversed(layer_sizes):
            links = np.full((size, 2 * degree), -1, np.int32)
            start = 0
            while start < size:
                nodes = np.arange(
                    start,
                    min(
                        size,
                        start + min(max(2 * degree, start // 4), _POINTS_PER_BATCH),
                    ),
                )
                graph._insert(links, nodes, degree, beam_width)
                start += len(nodes)
            graph.layers.append(links)
        return graph

    @staticmethod
    def from_flat(
        vectors: np.ndarray, neighbours: np.ndarray, layer_sizes: np.ndarray
    ) -> "Graph":
        rows = neighbours.reshape(layer_sizes.sum(), -1)
        return Graph(
            _scale_to_float32(vectors), np.split(rows, np.cumsum(layer_sizes)[:-1])
        )

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened neighbour array and the number of nodes in each layer."""
        return np.concatenate(self.layers).ravel(), np.array(
            [len(layer) for layer in self.layers], np.int32
        )

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return up to `beam_width` approximate nearest neighbours per query, nearest first and padded with -1."""
        queries = _scale_to_float32(queries, axis=1)
        batches = np.split(
            queries, range(_POINTS_PER_BATCH, len(queries), _POINTS_PER_BATCH)
        )
        *upper, bottom = self.layers
        return np.vstack(
            [
                self._explore(bottom, batch, self._descend(upper, batch), beam_width)
                for batch in batches
            ]
        )

    def _descend(self, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
        entry_points = np.zeros(len(queries), np.int64)
        for links in layers:
            entry_points = self._explore(links, queries, entry_points, 1)[:, 0]
        return entry_points

    def _explore(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run best-first search on one layer until each query's `beam_width` nearest candidates are all expanded."""
        stride = len(links) + 1
        visited = np.zeros(len(queries) * stride, bool)
        visited[::stride] = True
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        frontier = np.arange(len(queries)) * stride + entry_points + 1
        while True:
            visited[frontier] = True
            query, node = np.divmod(frontier - 1, stride)
            entries = _pack_entries(
                np.einsum(
                    "ij,ij->i", queries.take(query, 0), self.vectors.take(node, 0)
                ),
                node,
            )
            closer = entries < beams[query, -1]
            beams = np.sort(
                np.hstack(
                    [
                        beams,
                        _to_padded_matrix(
                            query[closer], entries[closer], len(queries), _EMPTY_ENTRY
                        ),
                    ]
                )
            )
            beams = beams[:, :beam_width]
            unexpanded = beams & 1 == 0
            query, slot = np.nonzero(
                unexpanded & (unexpanded.cumsum(axis=1) <= _EXPANSIONS_PER_STEP)
            )
            if not len(query):
                return np.where(beams == _EMPTY_ENTRY, -1, _unpack_nodes(beams))
            beams[query, slot] |= 1
            frontier = (
                links[_unpack_nodes(beams[query, slot])] + (query * stride + 1)[:, None]
            ).ravel()
            frontier = sorted_distinct(frontier[~visited.take(frontier)])

    def _insert(
        self, links: np.ndarray, nodes: np.ndarray, degree: int, beam_width: int
    ) -> None:
        vectors = self.vectors[nodes]
        pairwise_scores = vectors @ vectors.T
        np.fill_diagonal(pairwise_scores, -np.inf)
        candidates = nodes[
            np.argsort(-pairwise_scores)[:, : min(degree, len(nodes) - 1)]
        ]
        if nodes[0]:
            entry_points = self._descend(
                [layer for layer in self.layers if len(layer) <= nodes[0]], vectors
            )
            candidates = np.hstack(
                [candidates, self._explore(links, vectors, entry_points, beam_width)]
            )
        neighbours = self._diverse(nodes, candidates, degree)
        links[nodes, : neighbours.shape[1]] = neighbours

        # Add missing reverse links, then prune the neighbours of any node that exceeds the maximum degree.
        sources = np.repeat(nodes, neighbours.shape[1])
        targets = neighbours.ravel()
        pending = np.flatnonzero(
            (targets >= 0) & ~(links[targets] == sources[:, None]).any(axis=1)
        )
        pending = pending[np.argsort(targets[pending], kind="stable")]
        while len(pending):
            affected, row, counts = np.unique(
                targets[pending], return_inverse=True, return_counts=True
            )
            in_batch = concat_ranges(0, counts) < degree // 2
            merged = np.hstack(
                [
                    links[affected],
                    _to_padded_matrix(
                        row[in_batch], sources[pending[in_batch]], len(affected), -1
                    ),
                ]
            )
            merged = np.sort(merged)[:, ::-1]
            links[affected] = merged[:, : 2 * degree]
            overflow = merged[:, 2 * degree] >= 0
            links[affected[overflow]] = self._diverse(
                affected[overflow], merged[overflow], 2 * degree
            )
            pending = pending[~in_batch]

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select `k` neighbours per node, preferring those closer to it than to any nearer selected neighbour."""
        scores = np.einsum("ijk,ik->ij", self.vectors[candidates], self.vectors[nodes])
        order = np.argsort(np.where(candidates < 0, np.inf, -scores))
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1).copy() > scores[:, None, :]
        selected = candidates >= 0
        for rank in range(candidates.shape[1] - 1):
            selected[:, rank + 1 :] &= ~(
                dominates[:, rank, rank + 1 :] & selected[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(~selected, kind="stable")[:, :k], 1
        )


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Apply max-abs scaling and cast to float32. Scaling preserves the score ranking and prevents overflow."""
    return (vectors / np.abs(vectors).max(axis, keepdims=True)).astype(np.float32)


def _pack_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-scores).view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | nodes << 1


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _to_padded_matrix(
    rows: np.ndarray, values: np.ndarray, num_rows: int, fill_value: int
) -> np.ndarray:
    """Group `values` by row index into a matrix padded with `fill_value`. `rows` must be sorted."""
    columns = concat_ranges(
        0, np.diff(np.flatnonzero(run_start_mask(rows)), append=len(rows))
    )
    matrix = np.full((num_rows, columns.max(initial=0) + 1), fill_value)
    matrix[rows, columns] = values
    return matrix
