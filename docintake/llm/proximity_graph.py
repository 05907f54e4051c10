"""A flat proximity graph with robust pruning (Vamana) over one size-bounded block of unit vectors.

A graph is a matrix with one row of neighbour indices per point, using the number of points as the padding value.
All searches in a block run in lockstep, so that each hop is one vectorised operation.
"""

from __future__ import annotations

import numpy as np

from docintake.llm.arrays import concat_ranges

_SCRATCH_VALUES = 1 << 21
_K_MEANS_STEPS = 6
_N_MEDOIDS, _MEDOID_COSINE = 24, 0.9
_PLANES_PER_ORDER = 20
# Vamana's alpha: the first pass keeps only edges that no other edge shortcuts; the second also keeps some longer ones.
_PRUNING_FACTORS = (1.0, 1.2)


def _chunk_slices(n_rows: int, values_per_row: int) -> list[slice]:
    chunk_size = max(1, _SCRATCH_VALUES // max(1, values_per_row))
    return [
        slice(start, start + chunk_size)
        for start in range(0, max(n_rows, 1), chunk_size)
    ]


def pair_cosines(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of ``left[rows[i]]`` and ``right[columns[i]]`` for each ``i``."""
    if 4 * len(rows) > len(left) * len(right):
        return (left @ right.T)[rows, columns]
    chunks = _chunk_slices(len(rows), left.shape[1])
    return np.concatenate(
        [
            np.einsum("ij,ij->i", left[rows[chunk]], right[columns[chunk]])
            for chunk in chunks
        ]
    )


def compute_centroids(
    points: np.ndarray, n_clusters: int, max_cosine: float = 1.0
) -> np.ndarray:
    """Compute up to ``n_clusters`` spherical k-means centroids with pairwise similarity of at most ``max_cosine``."""
    centroids = points[np.random.default_rng(0).permutation(len(points))[:n_clusters]]
    for _ in range(_K_MEANS_STEPS):
        labels = (points @ centroids.T).argmax(axis=1)
        sums = (labels == np.arange(len(centroids))[:, None]).astype(
            points.dtype
        ) @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
        centroids = centroids[
            ~np.tril(centroids @ centroids.T > max_cosine, -1).any(axis=1)
        ]
    return centroids


def _find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the indices of the points nearest to a set of well-separated centroids."""
    return np.unique(
        (points @ compute_centroids(points, _N_MEDOIDS, _MEDOID_COSINE).T).argmax(
            axis=0
        )
    )


def _build_initial_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Link each point to its successor in each of ``degree`` orderings by random-hyperplane hash.

    With purely random edges, the searches that build the graph get stuck in dense clusters of near-duplicates.
    """
    graph = np.empty((len(points), degree), np.int64)
    bit_values = 1 << np.arange(_PLANES_PER_ORDER)
    for slot in range(degree):
        planes = np.random.default_rng(slot).standard_normal(
            (points.shape[1], _PLANES_PER_ORDER), np.float32
        )
        order = np.argsort((points @ planes > 0) @ bit_values, kind="stable")
        graph[order, slot] = np.roll(order, -1)
    graph.sort(axis=1)
    return np.where(np.diff(graph, axis=1, prepend=-1) > 0, graph, len(points))


def edges_to_graph(
    n_points: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Convert an edge list to a padded neighbour matrix. ``sources`` must be sorted in ascending order."""
    degrees = np.bincount(sources, minlength=n_points)
    graph = np.full((n_points, max(1, degrees.max())), n_points)
    graph[sources, concat_ranges(0 * degrees, degrees)] = targets
    return graph


def _beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search from the medoids, repeatedly expanding the nearest unexpanded point among each query's top ``beam``.

    Returns each query's cosine similarity to every visited point (``-inf`` for unvisited points) and a mask
    of the expanded points. Both arrays have an extra column for the padding index.
    """
    padding = len(points)
    cosines = np.full((len(queries), padding + 1), -np.inf, np.float32)
    expanded = np.zeros(cosines.shape, bool)
    expanded[:, padding] = True
    active = np.arange(len(queries))[:, None]
    best = np.full((len(queries), beam), padding)
    candidates = np.tile(_find_medoids(points), (len(queries), 1))
    while len(active):
        is_new = (candidates != padding) & np.isneginf(cosines[active, candidates])
        rows = np.broadcast_to(active, candidates.shape)[is_new]
        nodes = candidates[is_new]
        cosines[rows, nodes] = pair_cosines(queries, points, rows, nodes)
        pool = np.hstack([best, np.where(is_new, candidates, padding)])
        best = np.take_along_axis(
            pool,
            np.argsort(-cosines[active, pool], axis=1, kind="stable")[:, :beam],
            axis=1,
        )
        is_unexpanded = ~expanded[active, best]
        has_unexpanded = is_unexpanded.any(axis=1)
        active = active[has_unexpanded]
        best = best[has_unexpanded]
        nearest = best[
            np.arange(len(best)), is_unexpanded[has_unexpanded].argmax(axis=1)
        ]
        expanded[active[:, 0], nearest] = True
        candidates = graph[nearest]
    return cosines, expanded


def _robust_prune(
    points: np.ndarray, is_candidate: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Repeatedly link each point to its nearest candidate and prune those ``alpha`` times closer to that neighbour."""
    n_points = len(points)
    np.fill_diagonal(is_candidate, False)
    sources, targets = np.nonzero(is_candidate[:, :n_points])
    nearest_first = np.lexsort(
        (-pair_cosines(points, points, sources, targets), sources)
    )
    pools = edges_to_graph(n_points, sources, targets[nearest_first])[:, : 3 * degree]
    graph = np.full((n_points, degree), n_points)
    for chunk in _chunk_slices(
        n_points, pools.shape[1] * max(pools.shape[1], points.shape[1])
    ):
        pool = pools[chunk]
        rows = np.arange(len(pools[chunk]))
        vectors = points[pool % n_points]
        is_eligible = pool != n_points
        source_distances = 1 - np.einsum("ijk,ik->ij", vectors, points[chunk])
        pairwise_distances = 1 - vectors @ vectors.transpose(0, 2, 1)
        for slot in range(degree):
            selected = is_eligible.argmax(axis=1)
            graph[chunk, slot] = np.where(
                is_eligible[rows, selected], pool[rows, selected], n_points
            )
            is_eligible &= (
                alpha**2 * pairwise_distances[rows, selected] > source_distances
            )
            is_eligible[rows, selected] = False
    return graph


def _adjacency(graph: np.ndarray) -> np.ndarray:
    """Return the undirected boolean adjacency matrix of ``graph``."""
    has_edge = np.zeros((len(graph), len(graph) + 1), bool)
    has_edge[np.arange(len(graph))[:, None], graph] = True
    return has_edge[:, :-1] | has_edge[:, :-1].T


def build_graph(points: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Build a Vamana graph: initialise edges, search for each point, prune, add reverse edges and prune again."""
    graph = _build_initial_graph(points, degree)
    for alpha in _PRUNING_FACTORS:
        _, is_candidate = _beam_search(points, graph, points, beam)
        is_candidate[np.arange(len(points))[:, None], graph] = True
        graph = _robust_prune(
            points,
            _adjacency(_robust_prune(points, is_candidate, degree, alpha)),
            degree,
            alpha,
        )
    return graph


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    beam: int,
    min_cosine: float,
    outsiders: np.ndarray | None = None,
) -> np.ndarray:
    """Return a mask of the points found with a cosine similarity of at least ``min_cosine`` to each query.

    The queries are ``outsiders`` if given, otherwise ``points``. A beam search finds the initial neighbourhood.
    Every point in range is then expanded along edges in both directions until the frontier is empty, so the
    number of results is unbounded.
    """
    queries = points if outsiders is None else outsiders
    cosines = _beam_search(points, graph, queries, beam)[0][:, :-1]
    if outsiders is None:
        np.fill_diagonal(cosines, 1)
    adjacency = _adjacency(graph).astype(np.float32)
    frontier = cosines >= min_cosine
    while len(active := np.flatnonzero(frontier.any(axis=1))):
        is_neighbour = frontier[active].astype(np.float32) @ adjacency > 0
        rows, nodes = np.nonzero(is_neighbour & np.isneginf(cosines[active]))
        new_cosines = cosines[active[rows], nodes] = pair_cosines(
            queries[active], points, rows, nodes
        )
        frontier[:] = False
        frontier[active[rows], nodes] = new_cosines >= min_cosine
    return cosines >= min_cosine
