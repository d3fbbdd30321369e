"""Cluster diagnostics: profiles, centroids, silhouette scores and selection of k."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.names import ColumnNames, as_list, column
from tabsift.functions.values import all_finite, typed_literal, finite_or_null
from tabsift.operators.clustering.kmeans import weighted_points
from tabsift.operators.clustering.model import ClusterFit, ClusterModel
from tabsift.operators.clustering.nearest import (
    CENTRES,
    DISTANCES,
    NEAREST,
    WORKING_COLUMNS,
    flatten,
    with_nearest,
)
from tabsift.operators.copies import DUPLICATE_COUNT
from tabsift.operators.joins import lookup_join
from tabsift.runtime import create_small_dataframe

# Values of k for the elbow curve and for side-by-side comparison.
ELBOW_COUNTS = range(2, 12)
COMPARED_COUNTS = range(2, 6)


def cluster_profile(
    df: DataFrame, model: ClusterModel, measures: ColumnNames
) -> DataFrame:
    """Return one row of summary statistics per cluster, including empty clusters.

    Columns: ``label``, ``row_count``, ``percent_rows`` (of all clustered rows), ``mean_<measure>`` and ``inertia``.
    """
    mean_exprs = {
        f"mean_{name}": F.avg(finite_or_null(name)).alias(f"mean_{name}")
        for name in as_list(measures)
    }
    # A placeholder row per cluster keeps empty clusters in the result without affecting the aggregates.
    placeholder_df = create_small_dataframe(
        df.sparkSession,
        [(cluster_id,) for cluster_id in range(model.k)],
        "_cluster int",
    )
    cluster_stats_df = (
        model.members(df, cluster="_cluster", distance="_gap")
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("_cluster")
        .agg(
            F.count("_gap").alias("row_count"),
            F.sum("_gap").alias("inertia"),
            *mean_exprs.values(),
        )
    )
    return (
        cluster_stats_df.agg(
            F.sort_array(F.collect_list(F.struct("*"))).alias("clusters"),
            F.sum("row_count").alias("total"),
        )
        .select(F.inline("clusters"), "total")
        .select(
            model.label_of(F.col("_cluster")).alias("label"),
            "row_count",
            F.try_divide(100.0 * F.col("row_count"), "total").alias("percent_rows"),
            *map(column, mean_exprs),
            F.coalesce("inertia", F.lit(0.0)).alias("inertia"),
        )
    )


def with_centroids(df: DataFrame, label_col: str, measures: ColumnNames) -> DataFrame:
    """Add ``centroid_<measure>``, the mean over all rows with the same label, to each labelled row."""
    mean_exprs = [
        F.avg(finite_or_null(name)).alias(f"centroid_{name}")
        for name in as_list(measures)
    ]
    return lookup_join(df, df.groupBy(column(label_col)).agg(*mean_exprs), label_col)


def assign_clusters_per_model(
    df: DataFrame, models: Mapping[int, ClusterModel]
) -> DataFrame:
    """Return one row per input row and model, with the model's key as ``k`` and the assigned ``cluster``.

    Rows with non-finite features are dropped. The models must share features and scales, as in a single sweep.
    """
    first_model = next(iter(models.values()))
    runs = [{"k": k, CENTRES: flatten(model.centres)} for k, model in models.items()]
    exploded_df = df.filter(all_finite(first_model.features)).select(
        "*",
        F.inline(
            typed_literal(runs, f"array<struct<k: int, {CENTRES}: array<double>>>")
        ),
    )
    assigned_df = with_nearest(
        exploded_df,
        first_model.features,
        first_model.scales,
        max(model.k for model in models.values()),
    )
    return assigned_df.withColumnRenamed(NEAREST, "cluster").drop(*WORKING_COLUMNS)


def cross_tabulate(df: DataFrame, model: ClusterModel, category_col: str) -> DataFrame:
    """Return ``row_count`` and ``category_total`` per non-null category and ``cluster``, including zero counts."""
    assigned_df = model.members(
        df.filter(column(category_col).isNotNull()), cluster="_cluster"
    )
    counts = F.array(
        *(F.count_if(F.col("_cluster") == cluster_id) for cluster_id in range(model.k))
    ).cast("array<bigint>")
    counts_df = assigned_df.groupBy(column(category_col)).agg(
        counts.alias("_counts"), F.count("*").alias("category_total")
    )
    exploded_counts = F.posexplode("_counts").alias("cluster", "row_count")
    return counts_df.select(column(category_col), exploded_counts, "category_total")


def silhouettes(
    df: DataFrame, fits: Sequence[ClusterFit], fold_equal_points: bool = False
) -> list[list[float | None]]:
    """Return the mean silhouette score per cluster (None if empty) for each fit evaluated on ``df``.

    Dissimilarity is the squared distance. A row's mean dissimilarity to a cluster is then its squared
    distance to the cluster's mean plus the cluster's variance, so one pass replaces all pairwise comparisons.
    A row in a singleton cluster, or in the only cluster, scores 0.
    """
    features = fits[0].model.features
    scales = fits[0].model.scales
    k = max(fit.model.k for fit in fits)
    runs = [
        {
            "_run": run_id,
            "_sizes": fit.sizes,
            CENTRES: flatten(fit.model.centres),
            "_spreads": _means_and_deviations(fit),
        }
        for run_id, fit in enumerate(fits)
    ]
    runs_schema = f"array<struct<_run: int, _sizes: array<long>, {CENTRES}: array<double>, _spreads: array<double>>>"
    points = weighted_points(df, features, fold_equal_points).select(
        "*", F.inline(typed_literal(runs, runs_schema))
    )
    points = (
        with_nearest(points, features, scales, k)
        .withColumnRenamed(NEAREST, "_own")
        .drop(*WORKING_COLUMNS)
    )
    other_distances_sql = (
        f"concat(slice({DISTANCES}, 1, _own), slice({DISTANCES}, _own + 2, {k}))"
    )
    scores_df = (
        with_nearest(
            points.withColumn("_zero", F.lit(0.0)),
            [*features, "_zero"],
            [*scales, 1.0],
            k,
            centres="_spreads",
        )
        .selectExpr(
            "_run",
            "_own",
            DUPLICATE_COUNT,
            f"{DISTANCES}[_own] * _sizes[_own] / nullif(_sizes[_own] - 1, 0) AS inside",
            f"array_min({other_distances_sql}) AS outside",
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(outside - inside, greatest(inside, outside)), 0) AS score",
        )
        .groupBy("_run", "_own")
        .agg(F.sum(F.col(DUPLICATE_COUNT) * F.col("score")) / F.sum(DUPLICATE_COUNT))
    )
    mean_scores = {
        (run_id, cluster_id): mean for run_id, cluster_id, mean in scores_df.collect()
    }
    return [
        [mean_scores.get((run_id, cluster_id)) for cluster_id in range(fit.model.k)]
        for run_id, fit in enumerate(fits)
    ]


def overall_silhouette(
    fit: ClusterFit, cluster_means: Sequence[float | None]
) -> float | None:
    """Return the mean silhouette score over all rows, weighting each cluster's mean by its size."""
    return (
        sum(size * mean for size, mean in zip(fit.sizes, cluster_means) if size)
        / fit.rows
        if fit.rows
        else None
    )


def elbow_scores(inertias: Mapping[int, float]) -> dict[int, float]:
    """Score each k by how far its inertia lies below the line between the curve's endpoints.

    Both axes are scaled to [0, 1].
    The highest score marks the elbow (Satopaa et al., "Finding a Kneedle in a Haystack", 2011).
    """
    if len(inertias) < 3:
        return dict.fromkeys(inertias, 0.0)
    min_k, max_k = min(inertias), max(inertias)
    inertia_drop = inertias[min_k] - inertias[max_k]
    if inertia_drop <= 0:
        return dict.fromkeys(inertias, 0.0)
    return {
        k: (max_k - k) / (max_k - min_k) - (inertia - inertias[max_k]) / inertia_drop
        for k, inertia in inertias.items()
    }


def elbow_table(spark: SparkSession, fits: Mapping[int, ClusterFit]) -> DataFrame:
    """Return ``k``, ``inertia`` and ``elbow_score`` for a sweep, excluding any k above the distinct point count."""
    inertias = {k: fit.inertia for k, fit in fits.items() if fit.model.k == k}
    rows = [(k, inertias[k], score) for k, score in elbow_scores(inertias).items()]
    return create_small_dataframe(
        spark, rows, "k int, inertia double, elbow_score double"
    )


def _means_and_deviations(fit: ClusterFit) -> list[float | None]:
    """Return a flat list of each cluster's mean followed by its standard deviation.

    Treating the deviation as an extra coordinate adds the cluster's variance to a squared distance.
    """
    cluster_stats = zip(fit.means, fit.recentred().inertias, fit.sizes, strict=True)
    return [
        x
        for mean, inertia, size in cluster_stats
        for x in (*mean, math.sqrt(inertia / size) if size else None)
    ]
