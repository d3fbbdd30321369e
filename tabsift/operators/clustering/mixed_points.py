"""Points with scaled measures and sparse one-hot features, stored as one index per categorical column.

A row has at most one active indicator per categorical column, so its distance to a centre takes one lookup
per column, regardless of cardinality. Distances are computed without materialising the rows' one-hot vectors.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Approximate number of distances a task holds in memory at a time.
MAX_DISTANCES_PER_BATCH = 200_000
# Scaled measures are summed as two fixed-point digits of this many bits, so sums do not depend on row order.
DIGIT_BITS = 21

# Pickle this module by value so that the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Points(NamedTuple):
    """Scaled ``measures`` and active one-hot feature indices (``sets``, -1 for none), indexed by column and row."""

    measures: np.ndarray
    sets: np.ndarray


@dataclass(frozen=True)
class MixedSpace:
    """A feature space of min-max scaled measures followed by one indicator for each of the ``levels`` per column."""

    ranges: Mapping[str, Sequence[float]]
    levels: Mapping[str, Sequence[str]]

    @property
    def columns(self) -> list[str]:
        """The input column names: measures, then categorical columns."""
        return [*self.ranges, *self.levels]

    @cached_property
    def features(self) -> list[str]:
        """The feature names: measures, then indicators named ``<column>=<level>``."""
        return [
            *self.ranges,
            *(
                f"{name}={level}"
                for name, levels in self.levels.items()
                for level in levels
            ),
        ]

    def encode(self, batch: pa.RecordBatch) -> Points:
        """Encode a batch that starts with ``columns`` as doubles and strings. Null and unknown levels map to -1."""
        measures = np.empty((len(self.ranges), len(batch)))
        for scaled, values, (low, high) in zip(
            measures, batch.columns, self.ranges.values()
        ):
            # Halve the values so that the width of the range cannot overflow.
            scaled[:] = (values.to_numpy(zero_copy_only=False) / 2 - low / 2) / (
                (high / 2 - low / 2) or 0.5
            )
        feature_indices = np.empty((len(self.levels), len(batch)), np.intp)
        offsets = accumulate(map(len, self.levels.values()), initial=len(self.ranges))
        for indices, values, levels, offset in zip(
            feature_indices, batch.columns[len(measures) :], self._level_arrays, offsets
        ):
            indices[:] = pc.add(pc.index_in(values, levels), offset).fill_null(-1)
        return Points(measures, feature_indices)

    def spelled_out(self, points: Points) -> np.ndarray:
        """Convert a small number of points to dense feature vectors for use as centres."""
        dense = np.zeros((points.sets.shape[1], len(self.features) + 1))
        dense[:, : len(self.ranges)] = points.measures.T
        np.put_along_axis(dense, points.sets.T, 1, axis=1)
        return dense[:, :-1]

    @cached_property
    def _level_arrays(self) -> list[pa.Array]:
        return [pa.array(levels, pa.string()) for levels in self.levels.values()]


class Centres:
    """Dense centres with precomputed terms for calculating distances to many points."""

    def __init__(self, space: MixedSpace, centres: np.ndarray):
        self._measures = centres.T[: len(space.ranges)]
        # An active indicator changes its term from c^2 to (1 - c)^2. The trailing row of zeros handles index -1.
        self._with_none_set = (centres[:, len(space.ranges) :] ** 2).sum(axis=1)
        self._change_if_set = np.vstack(
            [1 - 2 * centres.T, np.zeros(len(centres))]
        ).copy(order="C")

    def squared_distances(self, points: Points) -> np.ndarray:
        """Return squared distances, indexed by point and centre."""
        distances = np.tile(self._with_none_set, (points.sets.shape[1], 1))
        for indices in points.sets:
            distances += self._change_if_set[indices]
        np.maximum(distances, 0, out=distances)
        for values, coordinates in zip(points.measures, self._measures):
            distances += (values[:, None] - coordinates) ** 2
        return distances


class ClusterSums:
    """Per-cluster integer sums, laid out as: features, low digits of the measures, row count, reassigned row count."""

    def __init__(self, space: MixedSpace, clusters: int):
        self._measures = len(space.ranges)
        self._features = len(space.features)
        self.totals = np.zeros(
            (clusters, self._features + self._measures + 2), np.int64
        )

    def add(
        self,
        points: Points,
        weights: np.ndarray,
        clusters: np.ndarray,
        is_reassigned: np.ndarray,
    ) -> None:
        """Add each weighted point to the clusters listed in its row of ``clusters``."""
        fixed_point = np.rint(points.measures * 2.0 ** (2 * DIGIT_BITS)).astype(
            np.int64
        )
        high_digits, low_digits = np.divmod(fixed_point, 2**DIGIT_BITS)
        width = self.totals.shape[1]
        terms = [
            *enumerate(high_digits[:, :, None]),
            *((indices.clip(0), indices >= 0) for indices in points.sets[:, :, None]),
            *enumerate(low_digits[:, :, None], self._features),
            (width - 2, 1),
            (width - 1, is_reassigned),
        ]
        for offset, value in terms:
            weighted = np.broadcast_to(value * weights[:, None], clusters.shape)
            np.add.at(
                self.totals.reshape(-1),
                (clusters * width + offset).ravel(),
                weighted.ravel(),
            )

    @property
    def sizes(self) -> np.ndarray:
        """The number of rows in each cluster."""
        return self.totals[:, -2]

    @property
    def changed(self) -> np.ndarray:
        """The number of rows reassigned to each cluster from another one."""
        return self.totals[:, -1]

    def means(self) -> np.ndarray:
        """Return each cluster's feature means, or zeros for an empty cluster."""
        sums = self.totals[:, : self._features].astype(float)
        low_digit_sums = self.totals[:, self._features : -2] / 2**DIGIT_BITS
        sums[:, : self._measures] = (
            sums[:, : self._measures] + low_digit_sums
        ) / 2**DIGIT_BITS
        return sums / np.maximum(self.sizes, 1)[:, None]


def slice_batches(
    batches: Iterable[pa.RecordBatch], centres: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to bound the size of the distance matrix for the given number of centres."""
    slice_size = max(1, MAX_DISTANCES_PER_BATCH // max(1, centres))
    return (
        batch.slice(start, slice_size)
        for batch in batches
        for start in range(0, len(batch), slice_size)
    )


def sum_by_cluster(
    batches: Iterable[pa.RecordBatch],
    space: MixedSpace,
    centres: np.ndarray,
    earlier: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero :class:`ClusterSums` entries of one partition's weighted rows, for several runs at once.

    ``centres`` and ``earlier`` are indexed by run, cluster and feature. Rows they assign differently count as changed.
    """
    num_runs, k, num_features = centres.shape
    centre_sets = np.stack([centres] if earlier is None else [centres, earlier])
    prepared_centres = Centres(
        space, centre_sets.reshape(len(centre_sets) * num_runs * k, num_features)
    )
    sums = ClusterSums(space, num_runs * k)
    for batch in slice_batches(batches, len(centre_sets) * num_runs * k):
        points = space.encode(batch)
        nearest = (
            prepared_centres.squared_distances(points)
            .reshape(len(batch), len(centre_sets), num_runs, k)
            .argmin(axis=3)
        )
        clusters = nearest[:, 0] + k * np.arange(num_runs)
        sums.add(
            points,
            batch.columns[-1].to_numpy(),
            clusters,
            nearest[:, 0] != nearest[:, -1],
        )
    flat_indices = np.flatnonzero(sums.totals)
    yield pa.record_batch(
        {"slot": flat_indices, "amount": sums.totals.reshape(-1)[flat_indices]}
    )


def nearest_centres(
    batch: pa.RecordBatch,
    space: MixedSpace,
    centres: np.ndarray,
    means: np.ndarray | None,
) -> pa.Array:
    """Return each row's nearest ``cluster`` and the squared ``distance`` to its centre, or to its mean if given."""
    targets = centres if means is None else np.vstack([centres, means])
    prepared_targets = Centres(space, targets)
    clusters = []
    distances = []
    for chunk in slice_batches([batch], len(targets)):
        distance_matrix = prepared_targets.squared_distances(space.encode(chunk))
        clusters.append(distance_matrix[:, : len(centres)].argmin(axis=1))
        distances.append(
            distance_matrix[np.arange(len(chunk)), clusters[-1] - len(centres)]
        )
    arrays = [
        pa.array(np.concatenate(clusters), pa.int32()),
        pa.array(np.concatenate(distances)),
    ]
    return pa.StructArray.from_arrays(arrays, ["cluster", "distance"])
