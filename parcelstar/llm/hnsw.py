"""A hierarchical navigable small-world (HNSW) inner product index (Malkov and Yashunin, 2018).

The graph is stored in flat arrays and searches are batched, so the work is vectorised in NumPy.
Nodes are inserted in batches that are small relative to the current graph.
"""

from dataclasses import dataclass

import numpy as np

from parcelstar.llm.arrays import lengths_to_bounds

NO_NODE = -1
# Maximum queries per batch. The visited-node matrix has one row per query.
_BATCH_SIZE = 512


@dataclass(frozen=True)
class Graph:
    """An HNSW graph with nodes ordered by descending level: layer l holds the first ``sizes[l]``.

    ``neighbours`` concatenates the adjacency lists of all layers, with ``2 * links`` slots per node
    in the bottom layer and ``links`` in the upper layers. Node 0 is the entry point.
    """

    vectors: np.ndarray
    links: int
    sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam_width: int) -> "Graph":
        """Build an index from one or more vectors, which should be distinct and in random order."""
        samples = np.random.default_rng(0).exponential(1 / np.log(links), len(vectors))
        levels = samples.astype(int)
        sizes = np.cumsum(np.bincount(levels)[::-1])[::-1]
        neighbours = np.full((sizes.sum() + sizes[0]) * links, NO_NODE, np.int32)
        graph = cls(vectors, links, sizes, neighbours)
        n_inserted = 1
        while n_inserted < len(vectors):
            batch = np.arange(
                n_inserted,
                min(n_inserted + min(n_inserted // 8 + 1, _BATCH_SIZE), len(vectors)),
            )
            graph._insert(batch, beam_width)
            n_inserted += len(batch)
        return graph

    def layer(self, level: int) -> np.ndarray:
        """Return a view of the layer with one neighbour row per node, padded with ``NO_NODE``."""
        widths = np.where(np.arange(len(self.sizes)) == 0, 2 * self.links, self.links)
        bounds = lengths_to_bounds(self.sizes * widths)
        return self.neighbours[bounds[level] : bounds[level + 1]].reshape(
            -1, widths[level]
        )

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes found per query, best first, ``NO_NODE``-padded."""
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            nodes = np.zeros((len(batch), 1), np.int32)
            for level in reversed(range(len(self.sizes))):
                nodes, _ = self._search_layer(
                    batch, nodes[:, 0], level, 1 if level else beam_width
                )
            results.append(nodes)
        return np.concatenate(results)

    def _insert(self, batch: np.ndarray, beam_width: int) -> None:
        entry_points = np.zeros(len(batch), np.int32)
        for level in reversed(range(len(self.sizes))):
            in_layer = batch < self.sizes[level]
            width = beam_width if in_layer.any() else 1
            nodes, scores = self._search_layer(
                self.vectors[batch], entry_points, level, width
            )
            entry_points = nodes[:, 0]
            if in_layer.any():
                selected = self._diverse(nodes[in_layer], scores[in_layer], self.links)
                self.layer(level)[batch[in_layer], : selected.shape[1]] = selected
                self._link_back(self.layer(level), batch[in_layer], selected)

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search, expanding each query's best unexpanded node at every step.

        Each beam entry packs the score (the sort key), node ID and unexpanded flag into an integer.
        """
        layer = self.layer(level)
        rows = np.arange(len(queries))
        # Column 0 is a sentinel for NO_NODE and is always marked as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, 0] = visited[rows, entry_points + 1] = True
        visited = visited.ravel()
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        beams[:, 0] = _pack_entries(
            _row_dot_products(queries, self.vectors[entry_points]), entry_points
        )
        active = beams
        while len(rows):
            best = (active & 1).argmax(axis=1)
            expanded = active[np.arange(len(rows)), best]
            active[np.arange(len(rows)), best] = expanded - 1
            neighbours = layer.take(_unpack_nodes(expanded), axis=0)
            flat_indices = (neighbours + (rows * (len(layer) + 1) + 1)[:, None]).ravel()
            unvisited = np.flatnonzero(~visited.take(flat_indices))
            visited[flat_indices.take(unvisited)] = True
            nodes = neighbours.take(unvisited)
            query_vectors = queries.take(
                rows.take(unvisited // neighbours.shape[1]), axis=0
            )
            candidates = np.full(neighbours.shape, _EMPTY_ENTRY)
            candidates.put(
                unvisited,
                _pack_entries(
                    _row_dot_products(query_vectors, self.vectors.take(nodes, axis=0)),
                    nodes,
                ),
            )

            active = np.sort(np.hstack([active, candidates]), axis=1)[:, :beam_width]
            has_unexpanded = (active & 1).any(axis=1)
            if not has_unexpanded.all():
                beams[rows[~has_unexpanded]] = active[~has_unexpanded]
                rows = rows[has_unexpanded]
                active = active[has_unexpanded]
        return np.where(
            beams == _EMPTY_ENTRY, NO_NODE, _unpack_nodes(beams)
        ), _unpack_scores(beams)

    def _diverse(self, nodes: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Select ``count`` neighbours per row from candidates sorted best first.

        Prefer candidates closer to the base node than to any already selected neighbour, so that
        edges point in diverse directions. Fill the remaining slots with the best pruned candidates.
        """
        vectors = self.vectors[nodes]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        dominates &= ~np.tri(nodes.shape[1], dtype=bool)
        pruned = nodes == NO_NODE
        for rank in range(nodes.shape[1]):
            pruned |= dominates[:, rank] & ~pruned[:, rank, None]
        order = np.argsort(pruned, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(nodes, order, axis=1)

    def _link_back(
        self, layer: np.ndarray, batch: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes, pruning neighbour lists that exceed capacity."""
        batch_index, slot = np.nonzero(selected != NO_NODE)
        order = np.argsort(selected[batch_index, slot], kind="stable")
        targets = selected[batch_index, slot][order]
        sources = batch[batch_index][order]
        bases, starts, row = np.unique(targets, return_index=True, return_inverse=True)
        column = (
            np.arange(len(targets))
            - starts[row]
            + (layer[bases] != NO_NODE).sum(axis=1)[row]
        )
        max_degree = layer.shape[1]
        nodes = np.full(
            (len(bases), max(column.max(), max_degree) + 1), NO_NODE, np.int32
        )
        nodes[:, :max_degree] = layer[bases]
        nodes[row, column] = sources
        layer[bases] = nodes[:, :max_degree]

        over_capacity = nodes[:, max_degree] != NO_NODE
        bases, nodes = bases[over_capacity], nodes[over_capacity]
        scores = np.einsum("bd,bnd->bn", self.vectors[bases], self.vectors[nodes])
        scores[nodes == NO_NODE] = -np.inf
        order = np.argsort(-scores, axis=1)
        ranked = (
            np.take_along_axis(values, order, axis=1) for values in (nodes, scores)
        )
        layer[bases] = self._diverse(*ranked, max_degree)


# Sentinel that sorts after every real entry and has its unexpanded flag cleared.
_EMPTY_ENTRY = np.iinfo(np.int64).max - 1


def _row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("nd,nd->n", left, right)


def _ordered_bits(bits: np.ndarray) -> np.ndarray:
    """Convert float bits to an order-preserving integer. The conversion is its own inverse."""
    return bits ^ (bits >> 31 & 0x7FFFFFFF)


def _pack_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return (
        _ordered_bits((-scores).view(np.int32)).astype(np.int64) << 32 | nodes << 1 | 1
    )


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _unpack_scores(entries: np.ndarray) -> np.ndarray:
    return -_ordered_bits((entries >> 32).astype(np.int32)).view(np.float32)
