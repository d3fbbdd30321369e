"""k-means on numeric measures combined with hundreds or thousands of one-hot encoded features.

A grid cannot summarise that many dimensions, so centres are initialised from the rows with k-means|| (Bahmani
et al., 2012): a few passes each sample candidates in proportion to their squared distance from earlier ones, and
a final pass aggregates the rows nearest to each candidate. Every run is initialised on that bounded summary.
All runs then share their passes over the rows, which shuffle only per-cluster integer sums.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.draws import random_uniform
from tabsift.functions.names import (
    column,
    unique_column_name,
    require_columns,
    require_distinct_names,
)
from tabsift.functions.values import all_finite, is_floating, nan_to_null_sql
from tabsift.operators.clustering.kmeans import DEFAULT_SEED, MAX_ITERATIONS, NUM_STARTS
from tabsift.operators.clustering.mixed_points import (
    ClusterSums,
    MixedSpace,
    nearest_centres,
    sum_by_cluster,
)
from tabsift.operators.clustering.seeding import draw_starts
from tabsift.operators.copies import DUPLICATE_COUNT
from tabsift.operators.scaling import MinMaxScaler
from tabsift.runtime import (
    cached,
    collect_bounded,
    create_small_dataframe,
    get_target_parallelism,
)
from tabsift.sources import filesystem

SEEDING_PASSES = 3
# Number of candidates sampled per cluster in each seeding pass.
OVERSAMPLING = 10
# Limit cardinality because centres have one coordinate per level and are serialised with each task.
MAX_LEVELS = 50_000


@dataclass(frozen=True, eq=False)
class MixedClusters:
    """A model that assigns rows to the nearest of ``centres``. ``means`` and ``sizes`` describe the training rows."""

    space: MixedSpace
    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MixedClusters":
        """Load a model written by :meth:`save`."""
        space, *arrays = filesystem.read_json(spark, path).values()
        return cls(MixedSpace(**space), *map(np.array, arrays))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON."""
        arrays = {
            "centres": self.centres.tolist(),
            "means": self.means.tolist(),
            "sizes": self.sizes.tolist(),
        }
        filesystem.write_json(spark, path, {"space": asdict(self.space), **arrays})

    def assign(
        self,
        df: DataFrame,
        cluster: str = "cluster",
        distance: str = "squared_distance",
    ) -> DataFrame:
        """Add each row's cluster and squared distance to the cluster mean; null unless all its measures are finite.

        Ties go to the first centre. Levels not seen during fitting are encoded as all zeros.
        """
        if not len(self.centres):
            return df.withColumns(
                {cluster: F.lit(None).cast("int"), distance: F.lit(None).cast("double")}
            )
        temp_col = unique_column_name("_nearest", df)
        is_valid = _has_finite_measures(self.space.ranges)
        inputs = _cast_features(df, self.space.ranges, self.space.levels)
        scored_df = df.withColumn(
            temp_col, _nearest_centre_expr(self.space, self.centres, self.means, inputs)
        )
        outputs = {
            cluster: F.col(temp_col)["cluster"],
            distance: F.col(temp_col)["distance"],
        }
        return scored_df.withColumns(
            {name: F.when(is_valid, value) for name, value in outputs.items()}
        ).drop(temp_col)

    def centre_table(self, spark: SparkSession) -> DataFrame:
        """Return the ``mean`` per ``cluster`` and ``feature``: a scaled measure or a level's relative frequency."""
        cluster_means = (
            zip(self.space.features, means, strict=True)
            for means in self.means.tolist()
        )
        rows = [
            (cluster_id, *entry)
            for cluster_id, entries in enumerate(cluster_means)
            for entry in entries
        ]
        return create_small_dataframe(
            spark, rows, "cluster int, feature string, mean double"
        )

    def describe(self, assigned_df: DataFrame, cluster: str = "cluster") -> DataFrame:
        """Return each cluster's size, the unscaled mean of each measure and the mode of each categorical column.

        Ties for the mode go to the smallest value.
        """
        means = [
            F.avg(column(name)).alias(f"mean_{name}") for name in self.space.ranges
        ]
        modes = [
            F.mode(_normalize_nan_and_zero(assigned_df, name), True).alias(
                f"commonest_{name}"
            )
            for name in self.space.levels
        ]
        summary_df = assigned_df.groupBy(column(cluster)).agg(
            F.count("*").alias("cluster_size"), *means, *modes
        )
        return summary_df.filter(column(cluster).isNotNull())


@dataclass(frozen=True)
class MixedKMeans:
    """A k-means estimator for numeric and categorical columns, fitted on rows whose ``measures`` are all finite.

    Attributes:
        measures: Numeric columns, each min-max scaled to [0, 1]. Include existing indicator columns here.
        categories: Columns of any primitive type to one-hot encode. The smallest value and null encode as all zeros.
        starts: Number of independent initialisations.
        seed: Random seed. The same rows and seed give the same clusters, regardless of row order or partitioning.
        max_updates: Maximum number of passes that update the centres.
        tolerance: A fit has converged when at most this fraction of rows is nearer to another cluster's mean.
        max_levels: Maximum total number of levels across all categorical columns. Exceeding it raises an error.

    Fewer than k clusters are returned only if the table has fewer than k distinct points.
    """

    measures: Sequence[str]
    categories: Sequence[str]
    starts: int = NUM_STARTS
    seed: int = DEFAULT_SEED
    max_updates: int = MAX_ITERATIONS
    tolerance: float = 0.002
    max_levels: int = MAX_LEVELS

    def fit(self, df: DataFrame, k: int) -> MixedClusters:
        """Fit ``k`` clusters and return the run with the lowest final inertia."""
        return self.sweep(df, [k])[k]

    def sweep(self, df: DataFrame, k_values: Sequence[int]) -> dict[int, MixedClusters]:
        """Return the best fit for each k in ``k_values``, sharing the scans of ``df`` and the seeding passes."""
        if (
            not k_values
            or min(*k_values, self.starts, len(self.measures) + len(self.categories))
            < 1
        ):
            raise ValueError(
                "k-means needs at least one cluster, one start and one column"
            )
        require_distinct_names(require_columns(df, [*self.measures, *self.categories]))
        valid_df = df.filter(_has_finite_measures(self.measures))
        space = self._space_of(valid_df)
        features_df = valid_df.select(
            _cast_features(df, self.measures, self.categories)
        )
        deduplicated_df = features_df.groupBy(*map(column, space.columns)).agg(
            F.count("*").alias(DUPLICATE_COUNT)
        )
        # The deduplicated data is small, but every run processes each point, so repartition to use all cores.
        with cached(
            deduplicated_df.repartition(
                get_target_parallelism(df.sparkSession), *map(column, space.columns)
            )
        ) as points_df:
            candidates = np.empty((0, len(space.features)))
            for i in range(SEEDING_PASSES):
                samples = self._draw(
                    points_df,
                    space,
                    candidates,
                    OVERSAMPLING * max(k_values),
                    f"seeding-{i}",
                )
                candidates = np.unique(np.vstack([candidates, samples]), axis=0)
            if not len(candidates):
                return dict.fromkeys(
                    k_values,
                    MixedClusters(space, candidates, candidates, np.empty(0, int)),
                )
            summary = _compute_cluster_sums(points_df, space, candidates[None])
            return {
                k: _select_best_fit(
                    self._iterate(points_df, space, self._starts(summary, k))
                )
                for k in k_values
            }

    def _space_of(self, df: DataFrame) -> MixedSpace:
        ranges = MinMaxScaler.fit(df, self.measures).ranges if self.measures else {}
        levels = self._levels_of(df) if self.categories else {}
        return MixedSpace(
            {name: bounds or (0.0, 0.0) for name, bounds in ranges.items()}, levels
        )

    def _levels_of(self, df: DataFrame) -> dict[str, list[str]]:
        """Return each categorical column's levels as strings, sorted by original value, with the first dropped."""
        aliases = [f"category{i}" for i in range(len(self.categories))]
        categories_df = df.select(
            [_normalize_nan_and_zero(df, name) for name in self.categories]
        ).toDF(*aliases)
        counts_df = categories_df.groupingSets(
            [[name] for name in aliases], *aliases
        ).count()
        levels_df = counts_df.select(
            [
                F.struct(name, F.col(name).cast("string").alias("text"))
                for name in aliases
            ]
        )
        rows = collect_bounded(
            levels_df,
            self.max_levels + len(aliases),
            f"levels in {list(self.categories)}",
        )
        levels = {}
        for i, name in enumerate(self.categories):
            levels[name] = [
                text
                for _, text in sorted(row[i] for row in rows if row[i].text is not None)
            ][1:]
        return levels

    def _draw(
        self,
        points_df: DataFrame,
        space: MixedSpace,
        centres: np.ndarray,
        count: int,
        salt: str,
    ) -> np.ndarray:
        """Sample up to ``count`` points in proportion to weight times squared distance to the nearest centre.

        Each point gets an exponential random key with that rate. Taking the smallest keys avoids a normalising pass.
        """
        inputs = list(map(column, space.columns))
        squared_distance = (
            _nearest_centre_expr(space, centres, None, inputs)["distance"]
            if len(centres)
            else F.lit(1.0)
        )
        sort_key = F.try_divide(
            -F.log1p(-random_uniform(space.columns, self.seed, salt)),
            F.col(DUPLICATE_COUNT) * squared_distance,
        )
        keyed_df = points_df.select(
            sort_key.alias("wait"), F.struct(*inputs).alias("point")
        )
        samples = (
            keyed_df.orderBy(F.asc_nulls_last("wait"), "point")
            .limit(count)
            .toArrow()
            .drop_null()
        )
        return space.spelled_out(
            space.encode(
                pa.RecordBatch.from_struct_array(samples["point"].combine_chunks())
            )
        )

    def _starts(self, summary: ClusterSums, k: int) -> np.ndarray:
        """Return distinct initialisations by clustering the summary's means in the small subspace they span."""
        cells = summary.means()[summary.sizes > 0]
        weights = summary.sizes[summary.sizes > 0]
        if len(cells) <= k:
            return cells[None]
        basis, coordinates = np.linalg.qr(cells.T)
        starts = draw_starts(
            coordinates.T,
            weights.astype(float),
            np.ones(len(coordinates)),
            k,
            self.starts,
            self.seed,
        )
        return np.unique(starts, axis=0) @ basis.T

    def _iterate(
        self, points_df: DataFrame, space: MixedSpace, centres: np.ndarray
    ) -> list[MixedClusters]:
        """Apply Lloyd's algorithm to all runs at once. Each pass also checks whether the previous one converged."""
        converged_fits, active_fits = [], []
        for iteration in range(self.max_updates + 1):
            num_runs, k, _ = centres.shape
            sums = _compute_cluster_sums(
                points_df,
                space,
                centres,
                np.array([fit.centres for fit in active_fits]) if active_fits else None,
            )
            sizes, num_reassigned = sums.sizes.reshape(
                num_runs, k
            ), sums.changed.reshape(num_runs, k).sum(axis=1)
            fits = list(
                map(
                    partial(MixedClusters, space),
                    centres,
                    sums.means().reshape(centres.shape),
                    sizes,
                )
            )
            converged_runs = [
                run
                for run, fit in enumerate(active_fits)
                if num_reassigned[run]
                <= (self.tolerance * fit.sizes.sum() if fit.sizes.all() else 0)
            ]
            converged_fits += [active_fits[run] for run in converged_runs]
            active_fits = [
                fit for run, fit in enumerate(fits) if run not in converged_runs
            ]
            if not active_fits:
                break
            centres = np.array(
                [
                    self._next_centres(points_df, fit, f"refill-{iteration}")
                    for fit in active_fits
                ]
            )
        return converged_fits + active_fits

    def _next_centres(
        self, points_df: DataFrame, fit: MixedClusters, salt: str
    ) -> np.ndarray:
        """Return the cluster means as new centres, reseeding empty clusters by distance-weighted sampling."""
        centres = np.where(fit.sizes[:, None] > 0, fit.means, fit.centres)
        empty_ids = np.flatnonzero(fit.sizes == 0)
        if len(empty_ids):
            samples = self._draw(
                points_df, fit.space, fit.means[fit.sizes > 0], len(empty_ids), salt
            )
            centres[empty_ids[: len(samples)]] = samples
        return centres


def inertias(df: DataFrame, fits: Mapping[int, MixedClusters]) -> dict[int, float]:
    """Compute a sweep's elbow curve in one pass: each fit's inertia on ``df``, which may be held-out data."""
    temp_col = unique_column_name("_cluster", df)
    distance_cols = {k: unique_column_name(f"_distance_{k}_", df) for k in fits}
    for k, fit in fits.items():
        df = fit.assign(df, cluster=temp_col, distance=distance_cols[k])
    totals = df.agg(
        *(F.coalesce(F.sum(name), F.lit(0.0)) for name in distance_cols.values())
    ).first()
    return dict(zip(fits, totals, strict=True))


def _select_best_fit(fits: Sequence[MixedClusters]) -> MixedClusters:
    """Return the fit with the lowest inertia, dropping its empty clusters."""
    # Inertia equals a constant shared by all fits minus this sum, so maximising the sum minimises inertia.
    best = max(fits, key=lambda fit: (fit.sizes[:, None] * fit.means**2).sum())
    non_empty_ids = np.flatnonzero(best.sizes)
    return MixedClusters(
        best.space,
        best.centres[non_empty_ids],
        best.means[non_empty_ids],
        best.sizes[non_empty_ids],
    )


def _compute_cluster_sums(
    points_df: DataFrame,
    space: MixedSpace,
    centres: np.ndarray,
    earlier: np.ndarray | None = None,
) -> ClusterSums:
    """Aggregate per-cluster sums for all runs in ``centres`` in a single pass."""
    aggregate_partition = partial(
        sum_by_cluster, space=space, centres=centres, earlier=earlier
    )
    renamed_df = points_df.toDF(*(f"column{i}" for i in range(len(points_df.columns))))
    partial_sums_df = renamed_df.mapInArrow(
        aggregate_partition, "slot bigint, amount bigint"
    )
    flat_indices, totals = (
        partial_sums_df.groupBy("slot").sum("amount").toArrow().columns
    )
    sums = ClusterSums(space, centres.shape[0] * centres.shape[1])
    sums.totals.reshape(-1)[flat_indices.to_numpy()] = totals.to_numpy()
    return sums


def _nearest_centre_expr(
    space: MixedSpace,
    centres: np.ndarray,
    means: np.ndarray | None,
    inputs: Sequence[Column],
) -> Column:
    def score_batch(*arrays: pa.Array) -> pa.Array:
        return nearest_centres(
            pa.record_batch(list(arrays), names=space.columns), space, centres, means
        )

    return F.arrow_udf(score_batch, "cluster int, distance double")(*inputs)


def _has_finite_measures(measures: Sequence[str]) -> Column:
    return all_finite(measures) if measures else F.lit(True)


def _normalize_nan_and_zero(df: DataFrame, name: str) -> Column:
    """Replace NaN with null, and -0.0 with 0.0 so that both zeros cast to the same string."""
    value = F.expr(nan_to_null_sql(df.schema[name]))
    return value + 0.0 if is_floating(df.schema[name]) else value


def _cast_features(
    df: DataFrame, measures: Sequence[str], categories: Sequence[str]
) -> list[Column]:
    require_columns(df, [*measures, *categories])
    category_cols = (
        _normalize_nan_and_zero(df, name).cast("string").alias(name)
        for name in categories
    )
    return [
        *(column(name).cast("double").alias(name) for name in measures),
        *category_cols,
    ]
