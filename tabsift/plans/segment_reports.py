"""Reports on the saved customer segments. Every job accepts ``model_path`` to use a different segmentation model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.labels import prefix_label
from tabsift.operators import distributions, significance
from tabsift.operators.clustering import diagnostics, measure
from tabsift.plans import catalog
from tabsift.plans.customer_preparation import KEY
from tabsift.plans.segmentation import load_segment_model
from tabsift.plans.workspace import Workspace
from tabsift.runtime import create_small_dataframe
from tabsift.sources.parquet import write_table

FACET_BINS = 10


def segmented_customers(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the customers assigned to a segment, with the segment name in ``segment``."""
    return load_segment_model(spark, model_path).members(
        catalog.customers(spark, data_dir), cluster=None, label="segment"
    )


def kmeans_assign(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score each customer with the saved model, returning the nearest cluster, its name and the squared distance."""
    model = load_segment_model(spark, model_path)
    assignments = model.assign(
        catalog.customers(spark, data_dir), label="segment", distance="squared_distance"
    )
    return assignments.select(KEY, "cluster", "segment", "squared_distance")


def segment_profile(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each segment's customer count and percentage, feature means and inertia to help name it."""
    model = load_segment_model(spark, model_path)
    profile = diagnostics.cluster_profile(
        catalog.customers(spark, data_dir), model, [*model.features, "group_size"]
    )
    column_mapping = {
        "label": "segment",
        "row_count": "customer_count",
        "percent_rows": "percent_customers",
    }
    return profile.withColumnsRenamed(column_mapping)


def cluster_silhouette(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute per-segment and overall silhouette scores (-1 to 1), a separation metric that complements inertia."""
    customers = catalog.customers(spark, data_dir)
    fit = measure(customers, load_segment_model(spark, model_path))
    (mean_scores,) = diagnostics.silhouettes(customers, [fit])
    overall_score = diagnostics.overall_silhouette(fit, mean_scores)
    segments = zip(fit.model.labels, fit.sizes, mean_scores, strict=True)
    schema = "segment string, customer_count bigint, mean_silhouette double, overall_silhouette double"
    return create_small_dataframe(
        spark,
        [(name, size, mean, overall_score) for name, size, mean in segments if size],
        schema,
    )


def cluster_centroids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each segmented customer with their cluster's mean age and income, in unscaled units."""
    features = ["age", "annual_income"]
    customers = load_segment_model(spark, model_path).members(
        catalog.customers(spark, data_dir)
    )
    label = prefix_label(F.col("cluster"), "Cluster ").alias("cluster_label")
    with_centroids_df = diagnostics.with_centroids(customers, "cluster", features)
    return with_centroids_df.select(
        KEY, *features, label, *(f"centroid_{name}" for name in features)
    )


def cluster_facets(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute customer count and mean age per segment, income bin and spending score bin for a faceted scatter plot."""
    customers = segmented_customers(spark, data_dir, model_path)
    grid = distributions.facet_grid(
        customers, "segment", "annual_income", "spending_score", "age", FACET_BINS
    )
    return grid.toDF("segment", "income_bin", "score_bin", "customer_count", "mean_age")


def box_stats(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute box plot statistics of group size per segment: quartiles, whiskers and outliers."""
    stats, outliers = distributions.box_stats(
        segmented_customers(spark, data_dir, model_path), "segment", "group_size"
    )
    # Group sizes are small integers, so the collected list of outlier values stays short.
    outlier_lists = outliers.groupBy("segment").agg(
        F.sort_array(F.collect_list("value")).alias("outlier_values")
    )
    return stats.join(outlier_lists, "segment", "left").withColumn(
        "outlier_values", F.coalesce("outlier_values", F.array())
    )


def segment_hair_color_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Run a chi-square independence test on hair colour and segment, and write the observed and expected ``counts``."""
    counts = significance.contingency_table(
        segmented_customers(spark, data_dir, model_path), "segment", "hair_color"
    )
    written_df = write_table(
        counts, Workspace.of(spark, "segment_hair_color_test", out_dir).path("counts")
    )
    result = significance.chi_square_test(written_df)
    schema = "customer_count bigint, chi_square double, degrees_of_freedom bigint, p_value double"
    return create_small_dataframe(
        spark,
        [(result.rows, result.statistic, result.degrees_of_freedom, result.p_value)],
        schema,
    )


def segment_group_size_test(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Run a Kruskal-Wallis test on group size across segments and report each segment's mean rank."""
    customers = segmented_customers(spark, data_dir, model_path)
    result, mean_ranks = significance.kruskal_wallis_test(
        customers, "segment", "group_size"
    )
    schema = "segment string, customer_count bigint, mean_rank double, h_statistic double, p_value double"
    return create_small_dataframe(
        spark,
        [(*segment, result.statistic, result.p_value) for segment in mean_ranks],
        schema,
    )
