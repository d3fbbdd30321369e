"""Customer segmentation jobs: choose the number of clusters, fit centroids and label the segments."""

import json
from collections.abc import Mapping, Sequence
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.values import all_finite, typed_literal
from tabsift.operators.clustering import ClusterFit, ClusterModel, KMeans, refit
from tabsift.operators.clustering.diagnostics import (
    COMPARED_COUNTS,
    ELBOW_COUNTS,
    assign_clusters_per_model,
    elbow_scores,
    elbow_table,
    overall_silhouette,
    silhouettes,
)
from tabsift.operators.clustering.kmeans import best_fit_index
from tabsift.operators.columns import select_columns
from tabsift.operators.copies import deduplicate_with_counts
from tabsift.operators.recipes import find_segments
from tabsift.operators.scaling import SCALED, MinMaxScaler
from tabsift.operators.splitting import MODELLING_SPLIT, SPLIT, assign_splits, is_train
from tabsift.plans import catalog
from tabsift.plans.customer_preparation import KEY, SCALED_FEATURES, fetch_customers
from tabsift.plans.workspace import Workspace
from tabsift.runtime import run_in_parallel, create_small_dataframe, stage
from tabsift.sources.parquet import write_table, write_tables

FEATURES = ("age", "annual_income", "spending_score")
SEGMENTS = 4

# Labels for the two highest-spending and the two lowest-spending clusters, each ordered by descending income.
HIGH_SPENDER_NAMES = ("young_ballers", "young_spending_above")
LOW_SPENDER_NAMES = ("frugal", "old_poor")

FEATURE_PAIRS = {
    "age_income": ("age_scaled", "annual_income_scaled"),
    "male_income": ("male", "annual_income_scaled"),
    "male_age": ("male", "age_scaled"),
}
CLUSTERS_PER_PAIR = 3


def load_segment_model(
    spark: SparkSession, model_path: str | None = None
) -> ClusterModel:
    """Load the segmentation model from ``model_path``, defaulting to the model bundled with the package."""
    if model_path is not None:
        return ClusterModel.load(spark, model_path)
    return ClusterModel(
        **json.loads(
            resources.files(__package__).joinpath("customer_segments.json").read_text()
        )
    )


def name_segments(fit: ClusterFit) -> ClusterModel:
    """Label clusters by mean spending score and income, since cluster IDs are not stable across fits."""
    income_idx = FEATURES.index("annual_income")
    spending_idx = FEATURES.index("spending_score")
    by_spending = sorted(
        range(fit.model.k), key=lambda cluster: -fit.means[cluster][spending_idx]
    )
    names = {}
    for pair, pair_names in (
        (by_spending[:2], HIGH_SPENDER_NAMES),
        (by_spending[2:], LOW_SPENDER_NAMES),
    ):
        names.update(
            zip(
                sorted(pair, key=lambda cluster: -fit.means[cluster][income_idx]),
                pair_names,
            )
        )
    return fit.model.named([names[cluster] for cluster in range(fit.model.k)])


def segment_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the customers, fit a scaler and four clusters on the training split, and add segment labels and sizes.

    Writes ``model.json``, ``ranges.json``, the ``shapes`` of the splits and the unscaled
    ``train`` rows with their segment.
    """
    workspace = Workspace.of(spark, "segment_customers", out_dir)
    segmentation = find_segments(
        catalog.customers(spark, data_dir),
        KEY,
        FEATURES,
        SEGMENTS,
        fold_equal_points=True,
    )
    model = name_segments(segmentation.fit)
    _save_model_and_scaler(spark, workspace, model, segmentation.scaler)
    train_df = model.assign(
        segmentation.rows.filter(is_train()).drop(SPLIT), label="segment"
    )
    write_tables(
        {"train": train_df, "shapes": segmentation.split.shapes(segmentation.rows)},
        workspace.folder,
    )
    cluster = F.when(is_train(), F.col("cluster"))
    return segmentation.scaler.transform(
        model.assign(segmentation.rows), SCALED
    ).select(
        KEY,
        SPLIT,
        *FEATURES,
        *(name + SCALED for name in FEATURES),
        cluster.alias("cluster"),
        model.label_of(cluster).alias("segment"),
        segmentation.fit.size_of(cluster).alias("segment_size"),
    )


def customer_feature_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the training customers on three feature pairs: age and income, gender and income, gender and age.

    Writes the centroids of each fit to ``centres_<pair>``.
    """
    workspace = Workspace.of(spark, "customer_feature_clusters", out_dir)
    is_male = F.col("gender").eqNullSafe("Male").cast("int").alias("male")
    customers_df = stage(
        fetch_customers(spark, data_dir, workspace.root).select(
            KEY, is_male, *SCALED_FEATURES
        )
    )
    split_df = assign_splits(customers_df, KEY, MODELLING_SPLIT)
    scaler = MinMaxScaler.fit(split_df.filter(is_train()), SCALED_FEATURES)
    # Scaled features are null outside the training split, which excludes those rows from every fit.
    scaled_columns = [
        F.when(is_train(), scaler.scaled(name)).alias(name + SCALED)
        for name in SCALED_FEATURES
    ]
    features_df = split_df.select(
        KEY, is_train().alias("is_train"), "male", *scaled_columns
    )
    points_df = stage(
        deduplicate_with_counts(features_df.filter("is_train").drop(KEY, "is_train"))
    )

    def fit_pair(pair: str) -> ClusterModel:
        fit = KMeans(FEATURE_PAIRS[pair], fold_equal_points=True).fit(
            points_df, CLUSTERS_PER_PAIR
        )
        write_table(fit.table(spark), workspace.path(f"centres_{pair}"))
        return fit.model

    models = run_in_parallel(spark, [partial(fit_pair, pair) for pair in FEATURE_PAIRS])
    labelled_df = features_df
    for pair, model in zip(FEATURE_PAIRS, models, strict=True):
        labelled_df = model.assign(labelled_df, cluster=f"cluster_{pair}")
    return labelled_df


def kmeans_restarts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features: Sequence[str] = FEATURES,
    k: int = SEGMENTS,
) -> DataFrame:
    """Fit ``k`` customer clusters (default four) from ten initialisations and save the lowest-inertia model."""
    customers_df, scaler = _load_customers_and_fit_scaler(spark, data_dir, features)
    fits = _build_kmeans(scaler).fit_every_start(customers_df, k)
    best_idx = best_fit_index(fits)
    _save_model_and_scaler(
        spark,
        Workspace.of(spark, "kmeans_restarts", out_dir),
        fits[best_idx].model,
        scaler,
    )
    rows = [
        (i, _scale_centres(fit, scaler), fit.inertia, i == best_idx, fit.rows)
        for i, fit in enumerate(fits)
    ]
    schema = "start_no int, centres array<array<double>>, inertia double, is_best boolean, point_count bigint"
    return create_small_dataframe(spark, rows, schema)


def elbow_curve(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the inertia and scaled centroids of the best customer clustering for each k from 2 to 11."""
    customers_df, scaler = _load_customers_and_fit_scaler(spark, data_dir, features)
    rows = [
        (k, fit.inertia, _scale_centres(fit, scaler), fit.rows)
        for k, fit in _sweep_k(customers_df, scaler).items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        "k int, inertia double, centres array<array<double>>, point_count bigint",
    )


def customer_train_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features: Sequence[str] = FEATURES,
    shown: Sequence[str] = ("age_scaled", "annual_income_scaled"),
) -> DataFrame:
    """Split and scale the customers, and cluster the training rows for every k from 2 to 11.

    The ``clusters`` and ``inertias`` arrays are ordered by ascending k. Writes ``elbow_curve`` and ``side_by_side``,
    which holds the ``shown`` columns and the cluster assignments for k up to 5, fitted on all ``features``.
    """
    segmentation = find_segments(
        catalog.customers(spark, data_dir),
        KEY,
        features,
        ELBOW_COUNTS,
        fold_equal_points=True,
    )
    fits = _filter_feasible_fits(segmentation.fits)
    df = segmentation.scaler.transform(segmentation.rows, SCALED)
    comparison_df = assign_clusters_per_model(
        df.filter(is_train()), {k: segmentation.fits[k].model for k in COMPARED_COUNTS}
    )
    recentred_fits = {k: fit.recentred() for k, fit in fits.items()}
    tables = {
        "elbow_curve": elbow_table(spark, recentred_fits),
        "side_by_side": select_columns(
            comparison_df.filter(F.col("k").isin(*fits)), [KEY, "k", *shown, "cluster"]
        ),
    }
    write_tables(tables, Workspace.of(spark, "customer_train_sweep", out_dir).folder)
    for k, fit in fits.items():
        df = fit.model.assign(df, cluster=f"_cluster{k}")
    clusters = F.array(*(f"_cluster{k}" for k in fits)).cast("array<int>")
    return df.select(
        KEY,
        SPLIT,
        *features,
        *(name + SCALED for name in features),
        F.when(is_train() & all_finite(features), clusters).alias("clusters"),
        typed_literal(
            [fit.inertia for fit in recentred_fits.values()], "array<double>"
        ).alias("inertias"),
    )


def choose_cluster_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Choose the number of customer segments with the elbow method and return the metrics for each k.

    The metrics are inertia, percentage reduction in inertia from k - 1, elbow score, silhouette score
    and percentage of rows in the smallest cluster. Saves the chosen model to ``model.json`` and writes
    every customer's cluster assignment for the chosen and adjacent values of k to ``side_by_side``.
    """
    workspace = Workspace.of(spark, "choose_cluster_count", out_dir)
    customers_df, scaler = _load_customers_and_fit_scaler(spark, data_dir, features)
    schema = """k int, inertia double, inertia_saved_percent double, elbow_score double,
                silhouette double, smallest_cluster_percent double, is_chosen boolean"""
    if not (fits := _sweep_k(customers_df, scaler)):
        return create_small_dataframe(spark, [], schema)
    elbow_by_k = elbow_scores({k: fit.inertia for k, fit in fits.items()})
    cluster_silhouettes = silhouettes(
        customers_df, list(fits.values()), fold_equal_points=True
    )
    silhouette_by_k = {
        k: overall_silhouette(fits[k], means)
        for k, means in zip(fits, cluster_silhouettes, strict=True)
    }
    best_k = max(fits, key=lambda k: (elbow_by_k[k], silhouette_by_k[k]))
    _save_model_and_scaler(spark, workspace, fits[best_k].model, scaler)
    candidate_models = {k: fit.model for k, fit in fits.items() if abs(k - best_k) <= 1}
    write_table(
        assign_clusters_per_model(
            customers_df.select(KEY, *features), candidate_models
        ),
        workspace.path("side_by_side"),
    )
    rows = []
    for k, fit in fits.items():
        reduction_pct = (
            100 * (1 - fit.inertia / fits[k - 1].inertia) if k - 1 in fits else None
        )
        rows.append(
            (
                k,
                fit.inertia,
                reduction_pct,
                elbow_by_k[k],
                silhouette_by_k[k],
                100 * min(fit.sizes) / fit.rows,
                k == best_k,
            )
        )
    return create_small_dataframe(spark, rows, schema)


def kmeans_warm_start(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Refit the saved model on the current customers, warm-starting from its centroids to preserve segment labels."""
    fit = refit(
        catalog.customers(spark, data_dir),
        load_segment_model(spark, model_path),
        fold_equal_points=True,
    )
    fit.model.save(
        spark, Workspace.of(spark, "kmeans_warm_start", out_dir).path("model.json")
    )
    centroids_df = fit.table(spark, prefix="centre_").withColumn(
        "cluster", fit.model.label_of(F.col("cluster"))
    )
    return centroids_df.withColumnsRenamed(
        {"cluster": "segment", "cluster_size": "customer_count"}
    )


def _load_customers_and_fit_scaler(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> tuple[DataFrame, MinMaxScaler]:
    customers_df = catalog.customers(spark, data_dir).filter(all_finite(features))
    return customers_df, MinMaxScaler.fit(customers_df, features)


def _build_kmeans(scaler: MinMaxScaler) -> KMeans:
    # Ages, incomes and scores are integers, so even a large customer table deduplicates to few distinct points.
    return KMeans(list(scaler.ranges), scaler.factors, fold_equal_points=True)


def _sweep_k(customers_df: DataFrame, scaler: MinMaxScaler) -> dict[int, ClusterFit]:
    return _filter_feasible_fits(
        _build_kmeans(scaler).sweep(customers_df, ELBOW_COUNTS)
    )


def _filter_feasible_fits(fits: Mapping[int, ClusterFit]) -> dict[int, ClusterFit]:
    """Drop fits with fewer than k clusters, which only occur when k exceeds the number of distinct points."""
    return {k: fit for k, fit in fits.items() if fit.model.k == k}


def _scale_centres(fit: ClusterFit, scaler: MinMaxScaler) -> list[list[float]]:
    return [
        list(map(scaler.scale_value, fit.model.features, centroid))
        for centroid in fit.model.centres
    ]


def _save_model_and_scaler(
    spark: SparkSession, workspace: Workspace, model: ClusterModel, scaler: MinMaxScaler
) -> None:
    model.save(spark, workspace.path("model.json"))
    scaler.save(spark, workspace.path("ranges.json"))
