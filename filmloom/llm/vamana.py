"""Robust-pruned proximity graphs over the unit vectors of one shard (Vamana; Subramanya et al., NeurIPS 2019).

The metric is cosine distance, which equals half the squared Euclidean distance. All functions are vectorized
over nodes or queries. A graph is a matrix with one row of neighbours per node, padded with ``NO_NODE``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from filmloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slice_by_budget,
    sorted_unique,
    nonzero_2d,
)

NO_NODE = -1
NODE_BATCH_SIZE = 256
PAIRS_AT_ONCE = 16_384
EDGE_BATCH_SIZE = 1 << 20
NODES_PER_MEDOID = 64
LLOYD_STEPS = 8


@dataclass(frozen=True)
class GraphSettings:
    """Maximum out-degree, search beam width and pruning factor. A higher ``alpha`` keeps more long-range edges."""

    degree: int = 16
    beam: int = 24
    alpha: float = 1.2

    def widened(self) -> "GraphSettings":
        return GraphSettings(2 * self.degree, 2 * self.beam, self.alpha)


def k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Run spherical k-means and return up to ``k`` unit-length centroids."""
    centroids = points[np.random.default_rng(0).permutation(len(points))[:k]]
    for _ in range(LLOYD_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _batches(count: int, batch_size: int = NODE_BATCH_SIZE) -> Iterator[np.ndarray]:
    return (
        np.arange(start, min(count, start + batch_size))
        for start in range(0, count, batch_size)
    )


def paired_cosine_similarity(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each given pair of rows, in the precision of the input vectors."""
    similarities = np.zeros(len(left_rows), left.dtype)
    for pairs in _batches(len(left_rows), PAIRS_AT_ONCE):
        similarities[pairs] = np.einsum(
            "pd,pd->p", left.take(left_rows[pairs], 0), right.take(right_rows[pairs], 0)
        )
    return similarities


def build_neighbour_lists(
    points: np.ndarray, source: np.ndarray, target: np.ndarray, max_degree: int
) -> np.ndarray:
    """Build a graph from an edge list, keeping each node's ``max_degree`` nearest targets, nearest first."""
    is_valid = (target != NO_NODE) & (source != NO_NODE) & (source != target)
    source, target = np.divmod(
        sorted_unique(source[is_valid] * len(points) + target[is_valid]), len(points)
    )
    order = np.argsort(
        4.0 * source - paired_cosine_similarity(points, source, points, target)
    )
    rank = np.arange(len(source)) - np.searchsorted(source, source)
    graph = np.full((len(points), max_degree), NO_NODE)
    graph[source[rank < max_degree], rank[rank < max_degree]] = target[order][
        rank < max_degree
    ]
    return graph


def _to_edge_list(graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    source, slot = np.nonzero(graph != NO_NODE)
    return source, graph[source, slot]


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run a greedy beam search and return a query-by-node mask of the expanded nodes.

    Each step expands the nearest unexpanded node among the ``beam_width`` best candidates. Points and queries
    must be float32.
    """
    # Each query has one flag per node, preceded by a sentinel flag for ``NO_NODE``.
    seen = np.zeros((len(queries), 1 + len(points)), bool)
    seen[:, 0] = True
    expanded = seen.copy()
    row_offsets = np.arange(len(queries))[:, None] * seen.shape[1] + 1
    beam = np.zeros((len(queries), 0), np.int64)
    candidates = entry_points
    while len(queries):
        candidates = np.where(seen.take(row_offsets + candidates), NO_NODE, candidates)
        seen.put(row_offsets + candidates, True)
        distances = np.abs(
            1 - (points.take(candidates, axis=0) @ queries[:, :, None])[..., 0]
        )
        distances[candidates == NO_NODE] = np.inf
        # Non-negative floats sort like their bit patterns, so pack the distance and node into one int64 sort key.
        beam = np.sort(
            np.hstack(
                [
                    beam,
                    distances.view(np.int32).astype(np.int64) << 32 | (candidates + 1),
                ]
            )
        )[:, :beam_width]
        nodes = (beam & 0xFFFFFFFF) - 1
        is_open = ~expanded.take(row_offsets + nodes)
        active = np.flatnonzero(is_open.any(axis=1))
        nearest = nodes[active, is_open.argmax(axis=1)[active]]
        queries = queries[active]
        row_offsets = row_offsets[active]
        beam = beam[active]
        expanded.put(row_offsets[:, 0] + nearest, True)
        candidates = graph.take(nearest, axis=0)
    return expanded[:, 1:]


def robust_prune(
    points: np.ndarray, candidates: np.ndarray, max_degree: int, alpha: float
) -> np.ndarray:
    """Repeatedly keep each node's nearest candidate and prune those ``alpha`` times closer to it than to the node."""
    graph = np.full((len(points), max_degree), NO_NODE)
    for nodes in _batches(len(points)):
        batch_candidates = candidates[nodes]
        rows = np.arange(len(nodes))
        vectors = points.take(batch_candidates, axis=0)
        is_eligible = batch_candidates != NO_NODE
        transposed = np.ascontiguousarray(vectors.mT)
        is_occluded = (
            vectors @ transposed
            >= 1 - (1 - points[nodes, None] @ transposed) / alpha**2
        )
        for slot in range(max_degree):
            nearest = is_eligible.argmax(axis=1)
            graph[nodes, slot] = np.where(
                is_eligible[rows, nearest], batch_candidates[rows, nearest], NO_NODE
            )
            is_eligible &= ~is_occluded[rows, nearest]
            is_eligible[rows, nearest] = False
    return graph


def build_entry_points(medoids: np.ndarray, seed_nodes: np.ndarray) -> np.ndarray:
    """Return the entry points for each query: all medoids plus the query's seed node."""
    return np.column_stack(
        [
            np.tile(medoids, (len(seed_nodes), 1)),
            np.where(np.isin(seed_nodes, medoids), NO_NODE, seed_nodes),
        ]
    )


def build_graph(
    points: np.ndarray, settings: GraphSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Build a Vamana graph and return it with its medoids, the nodes nearest to the centroids of small clusters.

    The graph is initialized with random edges. Each of two passes searches for every node, prunes the visited
    nodes to select its neighbours, then adds reverse edges and prunes again. A final edge links each node to
    its medoid to preserve reachability even where pruning has isolated a dense cluster.
    """
    points, num_nodes = points.astype(np.float32), len(points)
    medoids = np.unique(
        (k_means(points, -(-num_nodes // NODES_PER_MEDOID)) @ points.T).argmax(axis=1)
    )
    graph = np.random.default_rng(0).integers(
        num_nodes, size=(num_nodes, settings.degree)
    )
    max_candidates = 2 * settings.degree + settings.beam
    for alpha in (1.0, settings.alpha):
        edges = [_to_edge_list(graph)]
        for nodes in _batches(num_nodes):
            visited_mask = greedy_search(
                points,
                graph,
                points[nodes],
                build_entry_points(medoids, nodes),
                settings.beam,
            )
            query, visited = nonzero_2d(visited_mask)
            edges.append((nodes[query], visited))
        graph = robust_prune(
            points,
            build_neighbour_lists(points, *np.hstack(edges), max_candidates),
            settings.degree,
            alpha,
        )
        symmetric_edges = np.hstack([_to_edge_list(graph), _to_edge_list(graph)[::-1]])
        graph = robust_prune(
            points,
            build_neighbour_lists(points, *symmetric_edges, max_candidates),
            settings.degree,
            alpha,
        )
    return (
        np.column_stack([graph, medoids[(points @ points[medoids].T).argmax(axis=1)]]),
        medoids,
    )


class RangeSearch:
    """Find the graph nodes whose cosine similarity to a query, computed in float64, is at least ``min_cosine``."""

    def __init__(
        self,
        points: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        settings: GraphSettings,
        min_cosine: float,
    ):
        self._points = points
        self._rough = points.astype(np.float32)
        self._beam = settings.beam
        self._min_cosine = min_cosine
        self._graph = build_neighbour_lists(
            self._rough, source, target, 2 * settings.degree
        )
        symmetric_edges = sorted_unique(
            np.append(source, target) * len(points) + np.append(target, source)
        )
        edge_sources, self._adjacent = np.divmod(symmetric_edges, len(points))
        self._degrees = np.bincount(edge_sources, minlength=len(points))
        self._bounds = lengths_to_offsets(self._degrees)

    def _expand(self, queries: np.ndarray, visited: np.ndarray) -> np.ndarray:
        """Check the visited nodes against the threshold and expand breadth-first from all matches, with no limit."""
        in_range = np.zeros_like(visited)
        frontier = visited.copy()
        while frontier.any():
            query, node = nonzero_2d(frontier)
            is_match = (
                paired_cosine_similarity(queries, query, self._points, node)
                >= self._min_cosine
            )
            query, node = query[is_match], node[is_match]
            in_range[query, node] = True
            frontier[:] = False
            for batch in slice_by_budget(self._degrees[node], EDGE_BATCH_SIZE):
                degrees = self._degrees[node[batch]]
                frontier[
                    np.repeat(query[batch], degrees),
                    self._adjacent[concat_ranges(self._bounds[node[batch]], degrees)],
                ] = True
            frontier &= ~visited
            visited |= frontier
        return in_range

    def __call__(
        self, queries: np.ndarray, entry_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run greedy search, then range expansion, yielding each batch's query indices and mask of in-range nodes."""
        for batch in _batches(len(queries)):
            queries_f32 = queries[batch].astype(np.float32)
            visited = greedy_search(
                self._rough, self._graph, queries_f32, entry_points[batch], self._beam
            )
            yield batch, self._expand(queries[batch], visited)
