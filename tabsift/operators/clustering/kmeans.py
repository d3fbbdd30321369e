"""Lloyd's algorithm as Spark aggregations, with multiple fits sharing each pass over the data.

At scale, the number of passes dominates the cost of k-means, and MLlib needs dozens per initialization and k.
Here, initial centres are computed from a bounded grid summary of all points, and all fits then iterate together.
Each pass assigns every row under every fit and aggregates by fit and cluster, so only partial sums are
shuffled. A whole elbow curve typically takes a dozen passes. Results do not depend on partitioning.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import column, quoted, require_columns
from tabsift.functions.values import all_finite, typed_literal
from tabsift.operators.clustering.grid import summarize_on_grid
from tabsift.operators.clustering.model import ClusterFit, ClusterModel
from tabsift.operators.clustering.nearest import (
    CENTRES,
    DISTANCE,
    NEAREST,
    flatten,
    with_nearest,
)
from tabsift.operators.clustering.seeding import draw_starts
from tabsift.operators.copies import DUPLICATE_COUNT
from tabsift.runtime import cached, get_target_parallelism

NUM_STARTS = 10
MAX_ITERATIONS = 300
TOLERANCE = 0.015
# Convergence also requires each centre to be within this fraction of every feature's range of its cluster mean.
MAX_EXTENT_SHARE = 0.004
MOMENTUM = 0.7
DEFAULT_SEED = 42


@dataclass(frozen=True)
class KMeans:
    """K-means estimator that clusters the rows whose ``features`` are all finite.

    Attributes:
        features: The numeric columns to cluster on.
        scales: Per-feature multipliers applied to differences when computing distances; 1 by default.
        starts: Number of independent initializations for each k.
        seed: Random seed. The same rows and seed give the same clusters.
        max_updates: Maximum number of iterations over all rows. With 0, the initial centres are only evaluated.
        tolerance: A fit has converged when no centre would move by more than this fraction of the
            RMS point-to-centre distance.
        fold_equal_points: Deduplicate into weighted points before iterating. This costs a shuffle, and pays off
            for low-cardinality features, such as whole years, where far fewer points remain.

    A fit has fewer than k clusters only if the input has fewer than k distinct points. Counts added by
    :func:`deduplicate_with_counts` are used as weights. For categorical data or dozens of features, use
    :class:`tabsift.operators.clustering.mixed.MixedKMeans`.
    """

    features: Sequence[str]
    scales: Sequence[float] | None = None
    starts: int = NUM_STARTS
    seed: int = DEFAULT_SEED
    max_updates: int = MAX_ITERATIONS
    tolerance: float = TOLERANCE
    fold_equal_points: bool = False

    def fit(self, df: DataFrame, k: int) -> ClusterFit:
        """Fit ``k`` clusters and return the best fit across all initializations."""
        return self.sweep(df, [k])[k]

    def sweep(self, df: DataFrame, k_values: Iterable[int]) -> dict[int, ClusterFit]:
        """Return the fit with the lowest final inertia for each k in ``k_values``."""
        return {
            k: fits[best_fit_index(fits)]
            for k, fits in self._fit(df, list(k_values)).items()
        }

    def fit_every_start(self, df: DataFrame, k: int) -> list[ClusterFit]:
        """Return one fit of ``k`` clusters per start, to assess sensitivity to initialization."""
        return self._fit(df, [k])[k]

    def _fit(self, df: DataFrame, k_values: list[int]) -> dict[int, list[ClusterFit]]:
        if min(*k_values, self.starts) < 1:
            raise ValueError("k-means needs at least one cluster and one start")
        scales = (
            np.ones(len(self.features))
            if self.scales is None
            else np.array(self.scales, dtype=float)
        )
        with _cached_points(df, self.features, self.fold_equal_points) as points:
            cell_means, weights = summarize_on_grid(
                points, self.features, scales, max(k_values)
            )
            initial_centres = chain.from_iterable(
                draw_starts(cell_means, weights, scales, k, self.starts, self.seed)
                for k in k_values
            )
            models = [
                ClusterModel(list(self.features), scales.tolist(), centres.tolist())
                for centres in initial_centres
            ]
            if len(cell_means):
                max_shift = np.ptp(MAX_EXTENT_SHARE * cell_means, axis=0)
                fits = _iterate(
                    points, models, partial(self._advance, points, max_shift)
                )
            else:
                fits = [ClusterFit(model, [], [], []) for model in models]
        return dict(zip(k_values, map(list, batched(fits, self.starts)), strict=True))

    def _advance(
        self,
        points: DataFrame,
        max_shift: np.ndarray,
        fit: ClusterFit,
        previous_fit: ClusterFit,
        iteration: int,
    ) -> ClusterModel | None:
        if 0 in fit.sizes and iteration < self.max_updates + fit.model.k:
            return _reseed_empty_cluster(points, fit)
        radii = math.sqrt(fit.inertia / fit.rows) / np.array(fit.model.scales)
        converged = _has_converged(fit, np.minimum(self.tolerance * radii, max_shift))
        return (
            None
            if converged or iteration >= self.max_updates
            else _apply_momentum(fit, previous_fit)
        )


def best_fit_index(fits: Sequence[ClusterFit]) -> int:
    """Return the index of the first fit with the lowest inertia, ignoring floating-point error."""
    min_inertia = min(fit.inertia for fit in fits)
    return next(
        index
        for index, fit in enumerate(fits)
        if math.isclose(fit.inertia, min_inertia, rel_tol=1e-12)
    )


def refit(
    df: DataFrame,
    model: ClusterModel,
    max_updates: int = MAX_ITERATIONS,
    fold_equal_points: bool = False,
) -> ClusterFit:
    """Update the centres of ``model`` until assignments stop changing, preserving cluster IDs and names.

    The centres of empty clusters are left unchanged.
    """

    def update_model(
        fit: ClusterFit, _: ClusterFit, iteration: int
    ) -> ClusterModel | None:
        return (
            None
            if _has_converged(fit) or iteration + 1 >= max_updates
            else fit.recentred().model
        )

    with _cached_points(df, model.features, fold_equal_points) as points:
        return _iterate(points, [model], update_model)[0].recentred()


def measure(df: DataFrame, model: ClusterModel) -> ClusterFit:
    """Compute each cluster's size, mean and inertia on ``df`` in one pass, without updating the centres."""
    return _evaluate_models(weighted_points(df, model.features), [model], model.k)[0]


def weighted_points(
    df: DataFrame, features: Sequence[str], fold_equal_points: bool = False
) -> DataFrame:
    """Select the features as doubles with a ``DUPLICATE_COUNT`` weight, dropping rows with non-finite features."""
    feature_cols = require_columns(df, features)
    cast_exprs = [f"DOUBLE({name}) AS {name}" for name in map(quoted, feature_cols)]
    points = df.filter(all_finite(feature_cols)).selectExpr(
        *cast_exprs,
        DUPLICATE_COUNT if DUPLICATE_COUNT in df.columns else f"1 AS {DUPLICATE_COUNT}",
    )
    return (
        points.groupBy(*map(column, feature_cols)).agg(
            F.sum(DUPLICATE_COUNT).alias(DUPLICATE_COUNT)
        )
        if fold_equal_points
        else points
    )


def _cached_points(
    df: DataFrame, features: Sequence[str], deduplicate: bool
) -> AbstractContextManager[DataFrame]:
    points = weighted_points(df, features, deduplicate)
    if deduplicate or DUPLICATE_COUNT in df.columns:
        # Deduplicated data is small, but every fit processes every point, so repartition to use all cores.
        points = points.repartition(
            get_target_parallelism(df.sparkSession), *map(column, features)
        )
    return cached(points)


def _has_converged(fit: ClusterFit, tolerance: np.ndarray | float = 0.0) -> bool:
    """Return whether every centre equals its cluster mean, within ``tolerance`` plus summation-order error."""
    radii = np.sqrt(np.divide(fit.inertias, np.maximum(fit.sizes, 1)))[
        :, None
    ] / np.abs(fit.model.scales)
    rounding_error = 1e-13 * (np.abs(fit.model.centres) + radii)
    return not (
        np.abs(np.subtract(fit.means, fit.model.centres)) > tolerance + rounding_error
    ).any()


def _apply_momentum(fit: ClusterFit, previous_fit: ClusterFit) -> ClusterModel:
    """Move the centres to the cluster means, adding momentum while they keep moving in the same direction.

    This halves the number of passes for slowly converging fits.
    """
    velocity = np.subtract(fit.means, previous_fit.means)
    step = np.subtract(fit.means, fit.model.centres)
    use_momentum = (
        0 not in previous_fit.sizes
        and np.sum((velocity * fit.model.scales) * (step * fit.model.scales)) > 0
    )
    return replace(
        fit.model,
        centres=(
            (fit.means + MOMENTUM * velocity).tolist() if use_momentum else fit.means
        ),
    )


def _iterate(
    points: DataFrame, models: list[ClusterModel], update_model: Callable
) -> list[ClusterFit]:
    """Evaluate and update all models in shared passes, and return their final fits.

    Each model is replaced by ``update_model(fit, previous_fit, iteration)`` until that returns None.
    """
    fits = {}
    active_models = dict(enumerate(models))
    # Fixed across passes so that Spark can reuse the generated code.
    max_clusters = max(model.k for model in models)
    iteration = 0
    while active_models:
        current_fits = dict(
            zip(
                active_models,
                _evaluate_models(points, list(active_models.values()), max_clusters),
                strict=True,
            )
        )
        updated_models = {
            run_id: update_model(fit, fits.get(run_id, fit), iteration)
            for run_id, fit in current_fits.items()
        }
        active_models = {
            run_id: model
            for run_id, model in updated_models.items()
            if model is not None
        }
        fits.update(current_fits)
        iteration += 1
    return [fits[run_id] for run_id in range(len(models))]


def _evaluate_models(
    points: DataFrame, models: list[ClusterModel], max_clusters: int
) -> list[ClusterFit]:
    """Evaluate models that share features and scales in one pass. Duplicate models are evaluated once."""
    unique_models = {tuple(flatten(model.centres)): model for model in models}
    features = models[0].features
    scales = models[0].scales
    runs = F.posexplode(typed_literal(list(unique_models), "array<array<double>>"))
    assigned_df = with_nearest(
        points.select("*", runs.alias("_run", CENTRES)), features, scales, max_clusters
    )
    # Sum offsets from the centre rather than raw values, so the result stays exact when a very large value repeats.
    offsets = [
        f"({quoted(x)} - {CENTRES}[{NEAREST} * {len(features)} + {axis}])"
        for axis, x in enumerate(features)
    ]
    sum_exprs = [
        F.expr(f"sum({term} * {DUPLICATE_COUNT})") for term in ("1", DISTANCE, *offsets)
    ]
    totals = {
        row[:2]: row[2:]
        for row in assigned_df.groupBy("_run", NEAREST).agg(*sum_exprs).collect()
    }

    def build_fit(run_id: int, model: ClusterModel) -> ClusterFit:
        sizes = [0] * model.k
        means = [list(centre) for centre in model.centres]
        inertias = [0.0] * model.k
        for cluster_id, centre in enumerate(model.centres):
            if (run_id, cluster_id) in totals:
                sizes[cluster_id], inertias[cluster_id], *offset_sums = totals[
                    run_id, cluster_id
                ]
                means[cluster_id] = [
                    coord + offset_sum / sizes[cluster_id]
                    for coord, offset_sum in zip(centre, offset_sums)
                ]
        return ClusterFit(model, sizes, means, inertias)

    fits = {
        centres: build_fit(run_id, model)
        for run_id, (centres, model) in enumerate(unique_models.items())
    }
    return [fits[tuple(flatten(model.centres))] for model in models]


def _reseed_empty_cluster(points: DataFrame, fit: ClusterFit) -> ClusterModel:
    """Reseed the first empty cluster at the point farthest from its assigned centre."""
    distances_df = fit.model.assign(points, cluster=None, distance="_gap")
    _, *farthest_point = distances_df.agg(
        F.max(F.struct("_gap", *map(column, fit.model.features)))
    ).collect()[0][0]
    centres = list(fit.means)
    centres[fit.sizes.index(0)] = farthest_point
    return replace(fit.model, centres=centres)
