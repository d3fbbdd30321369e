"""Clustering jobs for flower measurements, with species labels as the ground truth for evaluation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.values import typed_literal
from tabsift.operators.clustering import ClusterModel, KMeans
from tabsift.operators.clustering.diagnostics import (
    COMPARED_COUNTS,
    ELBOW_COUNTS,
    assign_clusters_per_model,
    cross_tabulate,
    elbow_table,
)
from tabsift.operators.columns import split_features_and_target
from tabsift.operators.missing import nan_to_null
from tabsift.operators.profile import group_means
from tabsift.operators.scaling import SCALED, MinMaxScaler
from tabsift.operators.splitting import (
    DEFAULT_SEED,
    MODELLING_SPLIT,
    SPLIT,
    assign_splits,
    is_train,
    sample_rows,
)
from tabsift.plans import catalog
from tabsift.plans.workspace import Workspace
from tabsift.runtime import run_in_parallel
from tabsift.sources.parquet import write_table, write_tables

KEY = "flower_id"
MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
SEPAL = ("sepal_length", "sepal_width")
LENGTHS = ("petal_length", "sepal_length")
CLUSTERS = 3


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flower count and the mean of each measurement per species."""
    means = group_means(catalog.read_flowers(spark, data_dir), "species", MEASURES)
    return means.withColumnRenamed("row_count", "flower_count")


def sample_n(
    spark: SparkSession, data_dir: str, rows: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample exactly ``rows`` flowers without replacement."""
    return sample_rows(
        nan_to_null(catalog.read_flowers(spark, data_dir)), rows, KEY, seed
    )


def split_xy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the flowers for species classification and write the unscaled ``X`` and ``y`` for each split."""
    flowers = assign_splits(
        nan_to_null(catalog.read_flowers(spark, data_dir)), KEY, MODELLING_SPLIT
    )
    _write_features_and_target(flowers, Workspace.of(spark, "split_xy", out_dir))
    return flowers


def flower_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster flowers by petal and sepal length and return each flower with its cluster and centroid.

    Writes ``centres``, including cluster sizes and inertia, and ``species_means`` for comparison.
    """
    flowers = catalog.read_flowers(spark, data_dir)
    fit_result = _build_kmeans(LENGTHS).fit(flowers, CLUSTERS)
    tables = {
        "centres": fit_result.recentred().table(spark),
        "species_means": group_means(flowers, "species", MEASURES),
    }
    write_tables(tables, Workspace.of(spark, "flower_clusters", out_dir).folder)
    selected_df = nan_to_null(flowers.select(KEY, *LENGTHS, "species"))
    labelled_df = fit_result.model.assign(
        selected_df, cluster="number", label="cluster"
    )
    centroid = fit_result.mean_of(F.col("number"))
    return labelled_df.withColumns(
        {f"centre_{name}": centroid[axis] for axis, name in enumerate(LENGTHS)}
    ).drop("number")


def flower_scaled_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare cluster assignments from raw sepal features (all rows) and scaled ones (training set only).

    Writes ``raw_centres`` and ``scaled_centres``, plus a scaled ``X`` and a ``y`` for each split.
    """
    workspace = Workspace.of(spark, "flower_scaled_clusters", out_dir)
    flowers = assign_splits(catalog.read_flowers(spark, data_dir), KEY, MODELLING_SPLIT)
    scaler = MinMaxScaler.fit(flowers.filter(is_train()), MEASURES)
    features_df = scaler.transform(flowers, SCALED)
    scaled_sepal_cols = [name + SCALED for name in SEPAL]

    def fit_and_write_centroids(
        df: DataFrame, features: Sequence[str], table_name: str
    ) -> ClusterModel:
        fit_result = _build_kmeans(features).fit(df, CLUSTERS)
        write_table(fit_result.table(spark), workspace.path(table_name))
        return fit_result.model

    tasks = [
        partial(fit_and_write_centroids, features_df, SEPAL, "raw_centres"),
        partial(
            fit_and_write_centroids,
            features_df.filter(is_train()),
            scaled_sepal_cols,
            "scaled_centres",
        ),
        partial(_write_features_and_target, scaler.transform(flowers), workspace),
    ]
    raw_model, scaled_model, _ = run_in_parallel(spark, tasks)
    labelled_df = scaled_model.assign(
        raw_model.assign(features_df, cluster="raw_cluster")
    )
    scaled_cluster = F.when(is_train(), F.col("cluster")).alias("scaled_cluster")
    return labelled_df.select(
        KEY, "species", SPLIT, *scaled_sepal_cols, "raw_cluster", scaled_cluster
    )


def flower_elbow_curve(
    spark: SparkSession, data_dir: str, features: Sequence[str] = SEPAL
) -> DataFrame:
    """Return the best inertia and its elbow score for each k from 2 to 11, using sepal features by default."""
    return elbow_table(
        spark,
        _build_kmeans(features).sweep(
            catalog.read_flowers(spark, data_dir), ELBOW_COUNTS
        ),
    )


def multi_k_assign(
    spark: SparkSession, data_dir: str, features: Sequence[str] = SEPAL
) -> DataFrame:
    """Return cluster assignments for each k from 2 to 5 for comparison, using sepal features by default."""
    flowers = catalog.read_flowers(spark, data_dir).select(KEY, *features)
    models = {
        k: fit_result.model
        for k, fit_result in _build_kmeans(features)
        .sweep(flowers, COMPARED_COUNTS)
        .items()
    }
    return assign_clusters_per_model(flowers, models).select(
        KEY, "k", *features, "cluster"
    )


def clusters_against_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flowers on all four measurements and cross-tabulate the clusters against the species labels."""
    flowers = catalog.read_flowers(spark, data_dir)
    model = _build_kmeans(MEASURES).fit(flowers, CLUSTERS).model
    crosstab = cross_tabulate(flowers, model, "species").toDF(
        "species", "cluster", "flower_count", "species_total"
    )
    return crosstab.withColumn(
        "centre", typed_literal(model.centres, "array<array<double>>")[F.col("cluster")]
    )


def _write_features_and_target(flowers: DataFrame, workspace: Workspace) -> None:
    x, y = split_features_and_target(flowers, "species", [KEY, SPLIT], MEASURES)
    write_tables({"X": x, "y": y}, workspace.folder, SPLIT)


def _build_kmeans(features: Sequence[str]) -> KMeans:
    # Measurements have one decimal place, so even large inputs aggregate to few distinct points.
    return KMeans(features, fold_equal_points=True)
