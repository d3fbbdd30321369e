"""Exact nearest-centre search with triangle inequality pruning (Orchard, 1991).

If a point is at distance d from a centre, no centre more than 2d from that centre can be closer. The search
checks the current best centre's neighbours in order of precomputed distance, restarts from any that is
closer, and stops at the first one beyond that bound.
"""

import math
import sys
from collections.abc import Sequence
from functools import cached_property

import numpy as np
from pyspark import cloudpickle

# Allow for rounding error so that equidistant centres are not pruned.
_PRUNING_FACTOR = 4 * (1 + 1e-9)
_MIN_PRUNING_BOUND = 1e-300

# Pickle this module by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class NearestCentreSearch:
    """Searches ``centres`` of shape (dimensions, centres). Pairwise distances are computed lazily in each task.

    The difference along each dimension is multiplied by the corresponding entry in ``scales``.
    """

    def __init__(self, centres: np.ndarray, scales: Sequence[float] | None = None):
        self._centres = centres
        self._scales = [1.0] * len(centres) if scales is None else scales

    def search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's nearest centre index, squared distance and number of distance evaluations.

        Points must be finite. Ties resolve to the lowest centre index.
        """
        num_centres = self._centres.shape[1]
        initial_indices = np.arange(0, num_centres, math.isqrt(num_centres))
        initial_dists = self._squared_distances(
            points[:, :, None], self._centres[:, initial_indices]
        )
        best = initial_indices[initial_dists.argmin(axis=1)]
        best_dist = initial_dists.min(axis=1)
        cursor = np.zeros_like(best)
        eval_counts = np.full_like(best, len(initial_indices))

        neighbours, centre_dists = self._table
        active = np.arange(len(best))
        while True:
            active = active[
                centre_dists[best[active], cursor[active]] / _PRUNING_FACTOR
                <= best_dist[active] + _MIN_PRUNING_BOUND
            ]
            if not len(active):
                return best, best_dist, eval_counts
            candidate = neighbours[best[active], cursor[active]]
            distance = self._squared_distances(
                points[:, active], self._centres[:, candidate]
            )
            is_better = (distance < best_dist[active]) | (
                (distance == best_dist[active]) & (candidate < best[active])
            )
            eval_counts[active] += 1
            cursor[active] = np.where(is_better, 0, cursor[active] + 1)
            best[active[is_better]], best_dist[active[is_better]] = (
                candidate[is_better],
                distance[is_better],
            )

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Each centre's neighbours and squared distances, nearest first. A trailing NaN sentinel stops the search."""
        distances = self._squared_distances(self._centres[:, :, None], self._centres)
        np.fill_diagonal(distances, np.nan)
        neighbours = distances.argsort(axis=1)
        # Clamp overflowed distances so that they do not end the search early.
        return neighbours, np.minimum(
            np.take_along_axis(distances, neighbours, axis=1), sys.float_info.max
        )

    def _squared_distances(self, points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return sum(
                ((x - centre) * scale) ** 2
                for x, centre, scale in zip(points, centres, self._scales)
            )
