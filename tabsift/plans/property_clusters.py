"""Clustering jobs for the property records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.values import all_finite, finite_or_null
from tabsift.operators.clustering import KMeans
from tabsift.operators.clustering.grouped import cluster_within_groups
from tabsift.operators.clustering.many_centres import with_nearest_centre
from tabsift.operators.clustering.mixed import MAX_LEVELS, MixedKMeans
from tabsift.operators.joins import lookup_join
from tabsift.plans import catalog
from tabsift.plans.workspace import Workspace
from tabsift.sources.parquet import write_table, write_tables

CLUSTERS_PER_AREA = 3
QUICK_LOCATION_CLUSTERS = 8
COORDINATES = ("latitude", "longitude")

# Cluster count and features for clustering properties by home type.
HOME_CLUSTERS = 8
HOME_MEASURES = (
    "bathroomcnt",
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "yearbuilt",
)
HOME_CATEGORIES = (
    "fips",
    "regionidzip",
    "propertylandusetypeid",
    "heatingorsystemtypeid",
    "airconditioningtypeid",
    "buildingqualitytypeid",
)


def clusters_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-cluster model on living area and year built for each ZIP code, regardless of its row count."""
    properties = catalog.read_properties(spark, data_dir).selectExpr(
        "id", "regionidzip", "calculatedfinishedsquarefeet AS area", "yearbuilt AS year"
    )
    return cluster_within_groups(
        properties, "regionidzip", ["area", "year"], CLUSTERS_PER_AREA
    ).drop("area", "year")


def approx_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight location clusters on the grid summary only, then compute exact metrics over all properties."""
    estimator = KMeans(["latitude", "longitude"], max_updates=0)
    fit = estimator.fit(
        catalog.read_properties(spark, data_dir), QUICK_LOCATION_CLUSTERS
    )
    return fit.table(spark, prefix="centre_").withColumn(
        "total_points", F.lit(fit.rows).cast("bigint")
    )


def property_mixed_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = HOME_CLUSTERS,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Cluster properties on scaled numeric features and one-hot encoded county, ZIP and type codes.

    Writes the ``labelled`` records, the ``centres`` by feature name, a summary of the ``clusters`` and
    ``model.json``. Records with a missing or non-finite numeric feature are excluded from the fit and get no cluster.
    """
    workspace = Workspace.of(spark, "property_mixed_clusters", out_dir)
    properties = catalog.read_properties(spark, data_dir).select(
        "id", *HOME_MEASURES, *HOME_CATEGORIES
    )
    model = MixedKMeans(HOME_MEASURES, HOME_CATEGORIES, max_levels=max_levels).fit(
        properties, k
    )
    model.save(spark, workspace.path("model.json"))
    labelled_df = write_table(model.assign(properties), workspace.path("labelled"))
    write_tables(
        {"centres": model.centre_table(spark), "clusters": model.describe(labelled_df)},
        workspace.folder,
    )
    is_fitted = F.isnotnull("cluster")
    feature_count = F.lit(len(model.space.features))
    return labelled_df.select(
        "id",
        is_fitted.alias("is_fitted"),
        feature_count.alias("feature_count"),
        "cluster",
        "squared_distance",
    )


def nearest_zip_centre(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each property to the nearest ZIP code centroid, which can be used to impute missing ZIP codes.

    A centroid is the mean location of a ZIP code's records. Writes the centroids (``centres``), the assignments
    (``placed``) and the number of distances computed and pruned by the triangle inequality (``effort``).
    """
    workspace = Workspace.of(spark, "nearest_zip_centre", out_dir)
    properties = catalog.read_properties(spark, data_dir).select(
        "id", "regionidzip", *COORDINATES
    )
    by_zip = properties.filter(
        F.isnotnull("regionidzip") & all_finite(COORDINATES)
    ).groupBy("regionidzip")
    centres = write_table(
        by_zip.agg(*(F.avg(axis).alias(axis) for axis in COORDINATES)),
        workspace.path("centres"),
    )

    nearest_df = with_nearest_centre(properties, centres, COORDINATES, "regionidzip")
    own_zip_centres = centres.select("regionidzip", F.struct(*COORDINATES).alias("own"))
    deltas = [finite_or_null(axis) - F.col("own")[axis] for axis in COORDINATES]
    distances = lookup_join(nearest_df, own_zip_centres, "regionidzip", "left").select(
        "id",
        "regionidzip",
        F.col("nearest.label").alias("nearest_zip"),
        F.sqrt("nearest.squared_distance").alias("nearest_distance"),
        F.sqrt(sum(delta * delta for delta in deltas)).alias("own_distance"),
        "nearest.measured",
    )
    assignments = write_table(distances, workspace.path("placed"))
    metric_exprs = [
        "sum(measured) AS distances_measured",
        f"sum({centres.count()} - measured) AS distances_saved",
    ]
    write_table(assignments.selectExpr(*metric_exprs), workspace.path("effort"))
    return assignments.drop("measured")
