"""A hierarchical navigable small-world graph (Malkov and Yashunin, 2018) stored in flat arrays.

Points must be in random order, so that each layer can be a prefix of the layer below, with point 0
as the entry point. Searches are vectorized across queries, so points are inserted in batches that
are small relative to the graph built so far.
"""

import numpy as np

from cartlake.llm.batching import sizes_to_offsets

NO_NEIGHBOUR = -1
SEARCH_BATCH_SIZE = 512
INSERT_BATCH_RATIO = 0.25
MAX_COORDINATE = 1e15
# A beam entry is packed into one sortable uint64: distance bits, node id and an "expanded" flag.
EMPTY_ENTRY = ~np.uint64(0)


class HnswGraph:
    """HNSW graph with `degree` neighbour slots per node and layer, doubled in the base layer.

    Only `neighbours` needs to be persisted. If it is not provided, the graph is built from scratch.
    """

    def __init__(
        self,
        points: np.ndarray,
        degree: int,
        neighbours: np.ndarray | None = None,
        build_beam: int = 64,
    ) -> None:
        # Single precision is sufficient for graph traversal once the points are centred and scaled.
        self._centre = np.median(points, axis=0)
        self._scale = np.median(np.abs(points - self._centre).max(1)) or 1.0
        self._points = self._rescaled(points)
        self._degree = degree

        shapes = [(len(points), 2 * degree)]
        while shapes[-1][0] > degree:
            shapes.append((-(-shapes[-1][0] // degree), degree))
        offsets = sizes_to_offsets([n_nodes * n_slots for n_nodes, n_slots in shapes])
        is_new = neighbours is None
        self.neighbours = (
            np.full(offsets[-1], NO_NEIGHBOUR, np.int32) if is_new else neighbours
        )
        flat_layers = np.split(self.neighbours, offsets[1:-1])
        self._layers = [flat.reshape(shape) for flat, shape in zip(flat_layers, shapes)]

        inserted = 1
        while is_new and inserted < len(points):
            batch_size = min(int(inserted * INSERT_BATCH_RATIO) or 1, SEARCH_BATCH_SIZE)
            self._insert(
                np.arange(inserted, min(inserted + batch_size, len(points))), build_beam
            )
            inserted += batch_size

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` nearest nodes found per query, in order, padded with `NO_NEIGHBOUR`."""
        scaled_queries = self._rescaled(queries)
        nearest = np.zeros((len(scaled_queries), 1), np.intp)
        for layer in reversed(self._layers):
            beam_width = beam if layer is self._layers[0] else 1
            nearest = self._search_layer(layer, scaled_queries, nearest, beam_width)
        return nearest

    def _rescaled(self, points: np.ndarray) -> np.ndarray:
        scaled = (points - self._centre) / self._scale
        return scaled.clip(-MAX_COORDINATE, MAX_COORDINATE).astype(np.float32)

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        nearest = np.zeros((len(nodes), 1), np.intp)
        for layer in reversed(self._layers):
            layer_nodes = nodes[nodes < len(layer)]
            beam_width = beam if len(layer_nodes) else 1
            nearest = self._search_layer(
                layer, self._points[nodes], nearest, beam_width
            )
            if len(layer_nodes):
                selected = self._diverse(
                    layer_nodes, nearest[: len(layer_nodes)], self._degree
                )
                layer[layer_nodes, : selected.shape[1]] = selected
                self._link_back(layer, layer_nodes, selected)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Beam search one layer, expanding each query's nearest unexpanded node until none remain."""
        # The extra last column is indexed by `NO_NEIGHBOUR`; mark it visited to skip empty slots.
        unvisited = np.ones((len(queries), len(layer) + 1), bool)
        unvisited[:, NO_NEIGHBOUR] = False
        results = np.empty((len(queries), beam_width), np.uint64)
        beams = np.full_like(results, EMPTY_ENTRY)
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            rows, cols = np.nonzero(unvisited[active[:, None], candidates])
            query_ids = active[rows]
            nodes = candidates[rows, cols]
            unvisited[query_ids, nodes] = False
            distances = _squared_norms(
                self._points.take(nodes, 0) - queries.take(query_ids, 0)
            )
            new_entries = np.full(candidates.shape, EMPTY_ENTRY)
            distance_bits = distances.view(np.uint32).astype(np.uint64) << 32
            new_entries[rows, cols] = distance_bits | nodes.astype(np.uint64) << 1
            beams = np.sort(np.hstack([beams, new_entries]))[:, :beam_width]

            first_unexpanded = (beams.astype(np.uint8) & 1).argmin(1)
            rows = np.arange(len(active))
            best = beams[rows, first_unexpanded]
            beams[rows, first_unexpanded] = best | 1
            has_next = best & 1 == 0
            results[active[~has_next]] = beams[~has_next]
            active = active[has_next]
            beams = beams[has_next]
            candidates = layer[_unpack_node_ids(best[has_next])]
        return _unpack_node_ids(results)

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select `k` neighbours per node, preferring those not occluded by a nearer selected one."""
        is_empty = candidates == NO_NEIGHBOUR
        deltas = self._points[candidates] - self._points[nodes, None]
        deltas[is_empty] = 0
        distances = np.where(is_empty, np.inf, _squared_norms(deltas))
        # Candidate i occludes j if j is closer to i than to the node.
        occludes = 2 * (deltas @ deltas.swapaxes(1, 2)) > distances[:, :, None]
        rows = np.arange(len(nodes))
        occluded = is_empty.copy()
        pruned = is_empty.copy()
        for nearest in distances.argsort(1, kind="stable").T:
            pruned[rows, nearest] = is_pruned = occluded[rows, nearest]
            occluded |= occludes[rows, nearest] & ~is_pruned[:, None]
        return np.take_along_axis(candidates, np.lexsort((distances, pruned))[:, :k], 1)

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes, pruning any adjacency list that overflows."""
        rows, cols = np.nonzero(selected != NO_NEIGHBOUR)
        order = selected[rows, cols].argsort(kind="stable")
        sources = selected[rows, cols][order]
        targets = new_nodes[rows][order]
        n_slots = layer.shape[1]
        # Add at most `degree` edges per node in each round to keep the adjacency lists short.
        edge_ranks = np.arange(len(sources)) - np.searchsorted(sources, sources)
        rounds, slots = np.divmod(edge_ranks, self._degree)
        for round_index in range(rounds.max() + 1):
            in_round = rounds == round_index
            nodes, edge_rows = np.unique(sources[in_round], return_inverse=True)
            adjacency = np.hstack(
                [
                    layer[nodes],
                    np.full((len(nodes), slots[in_round].max() + 1), NO_NEIGHBOUR),
                ]
            )
            adjacency[edge_rows, n_slots + slots[in_round]] = targets[in_round]
            adjacency = np.sort(adjacency)[:, ::-1]
            overflow_rows = np.flatnonzero(adjacency[:, n_slots] != NO_NEIGHBOUR)
            for batch in np.array_split(
                overflow_rows, 1 + len(overflow_rows) // SEARCH_BATCH_SIZE
            ):
                adjacency[batch, :n_slots] = self._diverse(
                    nodes[batch], adjacency[batch], n_slots
                )
            layer[nodes] = adjacency[:, :n_slots]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.uint32).view(np.int32) >> 1
