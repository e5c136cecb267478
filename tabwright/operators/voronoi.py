"""Voronoi partitioning and pruning for k-NN search within one bounded block of points.

Each point is assigned to the cell of its nearest centroid. Once a query's home cell has been searched, a nearer
donor can only lie in a cell whose border is closer than the farthest match so far. The margin between a cell's
donors and its border tightens this lower bound. In high dimensions the margins prune most cells.
"""

from collections.abc import Iterator

import numpy as np

from tabwright.functions.vectors import iter_row_slices, group_indices_by_key

DISTANCE_DECIMALS = 9
SAMPLE_ROWS_PER_CELL = 24
KMEANS_ITERATIONS = 4

# Target donors per cell within a block. Only blocks with over four times this many donors are subdivided.
BLOCK_CELL_ROWS = 1024

Matches = tuple[np.ndarray, np.ndarray]

# Parallel arrays of query indices, donor indices and distances.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def fit_centroids(sample: np.ndarray) -> np.ndarray:
    """Fit centroids with a few k-means iterations on a shuffled sample of ``SAMPLE_ROWS_PER_CELL`` rows per cell."""
    centroids = sample[: max(len(sample) // SAMPLE_ROWS_PER_CELL, 1)]
    for _ in range(KMEANS_ITERATIONS):
        centroids = np.array(
            [
                sample[members].mean(axis=0)
                for _, members in group_indices_by_key(assign_cells(sample, centroids))
            ]
        )
    return centroids


def assign_cells(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return _brute_force_knn(points, centroids, 1)[0][:, 0]


def partition_cells(
    centroids: np.ndarray, weights: np.ndarray, n_regions: int
) -> list[np.ndarray]:
    """Split cells into at most ``n_regions`` compact groups of similar weight by bisecting the principal axis."""
    if min(n_regions, len(centroids)) < 2:
        return [np.arange(len(centroids))]
    centred = centroids - centroids.mean(axis=0)
    order = np.argsort(
        centred @ np.linalg.svd(centred, full_matrices=False).Vh[0], kind="stable"
    )
    n_left = n_regions // 2
    midpoints = np.cumsum(weights[order]) - weights[order] / 2
    split_idx = np.clip(
        np.searchsorted(midpoints, weights.sum() * n_left / n_regions),
        1,
        len(order) - 1,
    )
    halves = ((order[:split_idx], n_left), (order[split_idx:], n_regions - n_left))
    return [
        half[region]
        for half, count in halves
        for region in partition_cells(centroids[half], weights[half], count)
    ]


def search_radius(distances: np.ndarray) -> np.ndarray:
    """Pad each distance with a rounding tolerance so that the search includes ties."""
    return distances * (1 + 1e-9) + 2e-9


def compute_border_margins(
    donors: np.ndarray, centroids: np.ndarray, home_cell: int
) -> np.ndarray:
    """Return a lower bound on the distance from the donors of ``home_cell`` to its border with each cell."""
    directions, lengths = _centroid_offsets(centroids, home_cell)
    chunks = iter_row_slices(len(donors), len(centroids))
    max_projection = (
        np.max(
            [
                ((donors[chunk] - centroids[home_cell]) @ directions.T).max(axis=0)
                for chunk in chunks
            ],
            axis=0,
        )
        / lengths
    )
    return np.maximum(
        lengths / 2 - max_projection - 1e-9 * (lengths + np.abs(max_projection)), 0
    )


def find_cells_to_probe(
    points: np.ndarray,
    radius: np.ndarray,
    centroids: np.ndarray,
    home_cell: int,
    margins: np.ndarray,
    approximate: bool,
) -> Matches:
    """Return (point, cell) index pairs for other cells that may have donors within the radius, sorted by point.

    All ``points`` belong to ``home_cell``. ``margins`` holds the distance from each cell's donors to its border with it.
    ``approximate`` limits each point to its nearest cells, about log2 of the total number of cells.
    """
    (directions, lengths), n_probes = (
        _centroid_offsets(centroids, home_cell),
        len(centroids).bit_length(),
    )
    pairs = [np.empty((0, 2), dtype=np.intp)]
    for chunk in iter_row_slices(len(points), len(centroids)):
        offsets = points[chunk] - centroids[home_cell]
        chunk_radius = radius[chunk, None]
        border_distance = lengths / 2 - offsets @ directions.T / lengths
        # Cell assignment rounds distances to nine decimals, so a donor may lie slightly across its cell's border.
        tolerance = (
            4e-9
            * (np.linalg.norm(offsets, axis=1)[:, None] + chunk_radius + lengths)
            / lengths
        )
        probe_mask = border_distance + margins <= chunk_radius + tolerance
        if approximate and n_probes < len(centroids):
            rank_key = border_distance * lengths
            probe_mask &= np.isinf(chunk_radius) | (
                rank_key <= np.partition(rank_key, n_probes, axis=1)[:, n_probes, None]
            )
        probe_mask[:, home_cell] = False
        pairs.append(np.argwhere(probe_mask) + (chunk.start, 0))
    return tuple(np.concatenate(pairs).T)


def knn_in_block(
    queries: np.ndarray, donors: np.ndarray, k: int, approximate: bool = False
) -> Matches:
    """Return the indices and distances of each query's ``k`` nearest donors, breaking ties by lower index."""
    if min(len(queries), len(donors)) <= 4 * BLOCK_CELL_ROWS:
        return _brute_force_knn(queries, donors, k)
    sample_size = len(donors) // BLOCK_CELL_ROWS * SAMPLE_ROWS_PER_CELL
    centroids = fit_centroids(np.random.default_rng(0).choice(donors, sample_size))
    donors_by_cell = dict(group_indices_by_key(assign_cells(donors, centroids)))
    margins = np.zeros((len(centroids), len(centroids)))
    for cell, members in donors_by_cell.items():
        margins[:, cell] = compute_border_margins(donors[members], centroids, cell)
    indices = np.zeros((len(queries), k), dtype=np.intp)
    distances = np.full((len(queries), k), np.inf)

    def search_cell(cell: int, query_idx: np.ndarray) -> None:
        if cell in donors_by_cell:
            candidates, dists = _brute_force_knn(
                queries[query_idx], donors[donors_by_cell[cell]], k
            )
            candidates, dists = np.hstack(
                [indices[query_idx], donors_by_cell[cell][candidates]]
            ), np.hstack([distances[query_idx], dists])
            top_k = np.lexsort((candidates, dists.round(DISTANCE_DECIMALS)))[:, :k]
            indices[query_idx], distances[query_idx] = (
                np.take_along_axis(arr, top_k, axis=1) for arr in (candidates, dists)
            )

    for home_cell, home_queries in group_indices_by_key(
        assign_cells(queries, centroids)
    ):
        search_cell(home_cell, home_queries)
        radius = search_radius(distances[home_queries, -1])
        probe_query_idx, cells = find_cells_to_probe(
            queries[home_queries],
            radius,
            centroids,
            home_cell,
            margins[home_cell],
            approximate,
        )
        for cell, probe_idx in group_indices_by_key(cells):
            search_cell(cell, home_queries[probe_query_idx[probe_idx]])
    return indices, distances


def knn_within_radius(
    queries: np.ndarray, radius: np.ndarray, donors: np.ndarray, k: int
) -> Iterator[Pairs]:
    """Yield each query's ``k`` nearest donors within its radius, breaking ties by lower index."""
    for query_idx, donor_idx, distance in _iter_candidate_pairs(
        queries, donors, k, radius
    ):
        top_k = top_k_pair_indices(query_idx, donor_idx, distance, k)
        top_k = top_k[distance[top_k] <= radius[query_idx[top_k]]]
        yield query_idx[top_k], donor_idx[top_k], distance[top_k]


def top_k_pair_indices(
    query_idx: np.ndarray, donor_keys: np.ndarray, distance: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` closest pairs, sorted by query, distance and donor."""
    order = np.lexsort((donor_keys, distance.round(DISTANCE_DECIMALS), query_idx))
    sorted_queries = query_idx[order]
    return order[
        sorted_queries != np.concatenate([np.full(k, -1), sorted_queries])[: len(order)]
    ]


def _centroid_offsets(
    centroids: np.ndarray, home_cell: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors from one centroid to all centroids and their norms, clamped to avoid division by zero."""
    offsets = centroids - centroids[home_cell]
    return offsets, np.maximum(np.linalg.norm(offsets, axis=1), 1e-100)


def _brute_force_knn(queries: np.ndarray, donors: np.ndarray, k: int) -> Matches:
    k = min(k, len(donors))
    indices = np.empty((len(queries), k), dtype=np.intp)
    distances = np.empty((len(queries), k))
    if not k:
        return indices, distances
    for query_idx, donor_idx, distance in _iter_candidate_pairs(
        queries, donors, k, np.full(len(queries), np.inf)
    ):
        top_k = top_k_pair_indices(query_idx, donor_idx, distance, k).reshape(-1, k)
        indices[query_idx[top_k[:, 0]]], distances[query_idx[top_k[:, 0]]] = (
            donor_idx[top_k],
            distance[top_k],
        )
    return indices, distances


def _iter_candidate_pairs(
    queries: np.ndarray, donors: np.ndarray, k: int, radius: np.ndarray
) -> Iterator[Pairs]:
    """Yield batches of candidate pairs that include each query's ``k`` nearest donors within its radius.

    The matrix product is only a prefilter, with a tolerance for rounding error. Exact distances are then computed
    for the remaining candidates.
    """
    k = min(k, len(donors))
    centre = np.median(donors[:: 1 + len(donors) // 100], axis=0)
    centred_donors = donors - centre
    centred_queries = queries - centre
    donor_factors = np.vstack(
        [-2 * centred_donors.T, np.einsum("ij,ij->i", centred_donors, centred_donors)]
    )
    query_sq_norms = np.einsum("ij,ij->i", centred_queries, centred_queries)
    padded_queries = np.column_stack([centred_queries, np.ones(len(centred_queries))])

    def compute_threshold(sq_radius: np.ndarray, sq_norms: np.ndarray) -> np.ndarray:
        return (
            search_radius(np.sqrt(sq_radius + 1e-12 * (sq_radius + sq_norms))) ** 2
            - sq_norms
        )[:, None]

    thresholds = compute_threshold(radius**2, query_sq_norms)
    pairs = []
    n_pairs = 0
    for chunk in iter_row_slices(len(queries), len(donors), max_cells=1 << 17):
        # Each score is the squared distance minus the query's squared norm.
        scores, sq_norms = padded_queries[chunk] @ donor_factors, query_sq_norms[chunk]
        candidates = (
            np.flatnonzero(scores <= thresholds[chunk])
            if np.isfinite(radius[chunk]).all()
            else None
        )
        if candidates is None or len(candidates) > 4 * k * len(sq_norms):
            kth_score = (
                scores.min(axis=1)
                if k == 1
                else np.partition(scores, k - 1, axis=1)[:, k - 1]
            )
            candidates = np.flatnonzero(
                scores
                <= np.minimum(
                    compute_threshold(np.maximum(kth_score + sq_norms, 0), sq_norms),
                    thresholds[chunk],
                )
            )
        pairs.append(candidates + chunk.start * len(donors))
        n_pairs += len(candidates)
        if n_pairs * len(donor_factors) >= 1 << 17 or chunk.stop >= len(queries):
            query_idx, donor_idx = np.divmod(np.concatenate(pairs), len(donors))
            yield query_idx, donor_idx, np.linalg.norm(
                queries[query_idx] - donors[donor_idx], axis=1
            )
            pairs, n_pairs = [], 0
