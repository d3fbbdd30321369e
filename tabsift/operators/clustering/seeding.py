"""Initial centres for k-means, computed on a bounded set of weighted grid cells.

Each initialisation is sampled with greedy k-means++ (Arthur and Vassilvitskii, 2007) and refined with Lloyd's
algorithm on the cells. This reduces the number of expensive passes needed over the full dataset.
"""

from collections.abc import Callable
from functools import partial

import numpy as np

MAX_ITERATIONS = 100
# Initialisations are refined in batches that each need roughly this many distances.
MAX_DISTANCES_PER_BATCH = 100_000
# Cap squared distances so that their weighted sums stay finite.
MAX_DISTANCE = 1e280
# Dot products identify the nearest centre reliably as long as all cells lie within this many typical distances.
MAX_SAFE_EXTENT = 1e5


def draw_starts(
    cells: np.ndarray,
    weights: np.ndarray,
    scales: np.ndarray,
    k: int,
    starts: int,
    seed: int,
) -> np.ndarray:
    """Return ``starts`` independent sets of ``k`` sorted centres, using all cells if there are at most ``k``."""
    if len(cells) <= k:
        return np.tile(_sort_centres(cells), (starts, 1, 1))
    fit_centres = partial(
        _fit_initial_centres,
        np.asfortranarray(cells),
        weights,
        scales,
        k,
        np.random.default_rng([seed, k]),
    )
    centres = fit_centres(starts)
    # Retry duplicate initialisations once, since they would only repeat an earlier run.
    duplicates = [
        i for i in range(starts) if (centres[:i] == centres[i]).all(axis=(1, 2)).any()
    ]
    if duplicates:
        centres[duplicates] = fit_centres(len(duplicates))
    return centres


def estimate_inertia(
    cells: np.ndarray, weights: np.ndarray, scales: np.ndarray, k: int
) -> float:
    """Return the inertia of ``k`` k-means++ centres on the cells, which is within a small factor of the optimum."""
    return (
        0.0
        if len(cells) <= k
        else _greedy_kmeans_plus_plus(
            cells, weights, scales, k, 1, np.random.default_rng(0)
        )[1][0]
    )


def _fit_initial_centres(
    cells: np.ndarray,
    weights: np.ndarray,
    scales: np.ndarray,
    k: int,
    random: np.random.Generator,
    starts: int,
) -> np.ndarray:
    centres, inertias = _greedy_kmeans_plus_plus(
        cells, weights, scales, k, starts, random
    )
    squared_extent = _squared_distances(cells, scales, cells[None, :1]).max()
    is_compact = squared_extent < MAX_SAFE_EXTENT**2 * inertias.min() / weights.sum()
    update = (
        _make_fast_update(cells, weights, scales)
        if is_compact
        else partial(_stable_update, cells, weights, scales)
    )
    for active_runs in np.array_split(
        np.arange(starts),
        min(starts, 1 + starts * k * len(cells) // MAX_DISTANCES_PER_BATCH),
    ):
        for _ in range(MAX_ITERATIONS):
            new_centres = update(centres[active_runs])
            has_moved = (new_centres != centres[active_runs]).any(axis=(1, 2))
            centres[active_runs] = new_centres
            active_runs = active_runs[has_moved]
            if not len(active_runs):
                break
    return np.array([_sort_centres(run_centres) for run_centres in centres])


def _sort_centres(centres: np.ndarray) -> np.ndarray:
    return centres[np.lexsort(centres.T[::-1])]


def _squared_distances(
    cells: np.ndarray, scales: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return squared distances capped at ``MAX_DISTANCE``, indexed by run, centre and cell."""
    with np.errstate(over="ignore"):
        squares = (
            ((centres[:, :, axis, None] - cells[:, axis]) * scale) ** 2
            for axis, scale in enumerate(scales)
        )
        return np.fmin(sum(squares), MAX_DISTANCE)


def _greedy_kmeans_plus_plus(
    cells: np.ndarray,
    weights: np.ndarray,
    scales: np.ndarray,
    k: int,
    starts: int,
    random: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Choose each centre by sampling cells by weighted squared distance and keeping the one that minimises inertia."""
    run_indices = np.arange(starts)
    min_distances = np.full((starts, len(cells)), np.inf)
    centres = []
    for _ in range(k):
        cumulative_weights = np.cumsum(
            weights * min_distances if centres else np.tile(weights, (starts, 1)),
            axis=1,
        )
        thresholds = (
            random.random((starts, 2 + int(np.log(k)) if centres else 1))
            * cumulative_weights[:, -1:]
        )
        candidates = cells[
            (cumulative_weights[:, None, :] < thresholds[:, :, None]).sum(axis=2)
        ]
        candidate_distances = np.minimum(
            min_distances[:, None, :], _squared_distances(cells, scales, candidates)
        )
        best = (candidate_distances @ weights).argmin(axis=1)
        min_distances = candidate_distances[run_indices, best]
        centres.append(candidates[run_indices, best])
    return np.stack(centres, axis=1), min_distances @ weights


def _make_fast_update(
    cells: np.ndarray, weights: np.ndarray, scales: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that performs the :func:`_stable_update` step using two matrix products."""
    origin = cells[0]
    augmented_cells = np.vstack([((cells - origin) * scales).T, np.ones(len(cells))])
    weighted_cells = np.ascontiguousarray((augmented_cells * weights).T)

    def update(centres: np.ndarray) -> np.ndarray:
        shifted = (centres - origin) * scales
        scores = (
            np.concatenate(
                [shifted, (shifted**2).sum(axis=2, keepdims=True) / -2], axis=2
            )
            @ augmented_cells
        )
        membership = np.equal(scores, scores.max(axis=1, keepdims=True), out=scores)
        sums, cluster_weights = np.split(membership @ weighted_cells, [-1], axis=2)
        return np.where(
            cluster_weights > 0,
            origin + sums / np.maximum(cluster_weights, 1) / scales,
            centres,
        )

    return update


def _stable_update(
    cells: np.ndarray, weights: np.ndarray, scales: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Move each centre to the weighted mean of its assigned cells, leaving centres with no cells unchanged."""
    starts, k, _ = centres.shape
    cluster_ids = (
        _squared_distances(cells, scales, centres).argmin(axis=1)
        + k * np.arange(starts)[:, None]
    ).ravel()
    cell_weights = np.tile(weights, starts)
    cluster_weights = np.bincount(cluster_ids, cell_weights, starts * k)
    means = centres.reshape(starts * k, -1).copy()
    for mean, coordinates in zip(means.T, np.tile(cells.T, starts)):
        # Sum offsets from one of the cluster's own cells so that the mean is exact when all its values are equal.
        mean[cluster_ids] = coordinates
        mean += np.bincount(
            cluster_ids,
            cell_weights * (coordinates - mean[cluster_ids]),
            len(cluster_weights),
        ) / np.maximum(cluster_weights, 1)
    return means.reshape(centres.shape)
