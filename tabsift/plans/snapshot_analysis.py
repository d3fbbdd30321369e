"""Jobs that prepare the property snapshot for exploratory analysis and modelling."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.names import quoted
from tabsift.functions.values import all_finite
from tabsift.operators import missing, profile
from tabsift.operators.cleaning_audit import CleaningThresholds
from tabsift.operators.clustering import KMeans
from tabsift.operators.clustering.diagnostics import with_centroids
from tabsift.operators.columns import numeric_columns
from tabsift.operators.distributions import bin_edges, fit_axes, pair_grid
from tabsift.operators.outliers import IQR_MULTIPLIER, with_upper_outlier_distances
from tabsift.operators.recipes import CleanedTable, clean_table
from tabsift.operators.scaling import MinMaxScaler
from tabsift.operators.sketches import estimate_distinct
from tabsift.operators.splitting import (
    EXPLORATION_SPLIT,
    SPLIT,
    assign_splits,
    is_train,
)
from tabsift.operators.summary import write_summary
from tabsift.plans import catalog
from tabsift.plans.snapshot import compute_snapshot, property_snapshot
from tabsift.plans.workspace import Workspace
from tabsift.runtime import cached, run_in_parallel, stage
from tabsift.sources.parquet import write_table, write_tables

# Identifiers and raw lookup codes, which carry no information about a home's value.
ID_COLUMNS = (
    "id",
    "parcelid",
    "buildingqualitytypeid",
    "heatingorsystemtypeid",
    "propertylandusetypeid",
)

LOCATION_FEATURES = ("latitude", "longitude", "yearbuilt")
NUM_LOCATION_CLUSTERS = 4


def clean_snapshot(
    snapshot_df: DataFrame, thresholds: CleaningThresholds = CleaningThresholds()
) -> CleanedTable:
    """Drop ``logerror`` outliers, then sparse columns, then sparse rows; label and encode the county; drop IDs."""
    return clean_table(
        snapshot_df, "logerror", {"fips": catalog.COUNTIES}, ID_COLUMNS, thresholds
    )


def property_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    multiplier: float = IQR_MULTIPLIER,
    column_share: float = missing.MIN_COLUMN_COMPLETENESS,
    row_share: float = missing.MIN_ROW_COMPLETENESS,
) -> DataFrame:
    """Clean the cached snapshot, building it first if needed, and write it to the ``cleaned`` table.

    Returns one row per retained row, with its property ID and the list of retained columns.
    """
    workspace = Workspace.of(spark, "property_clean", out_dir)
    # Stage the snapshot so the CSV is parsed once and later passes read only the columns they need.
    snapshot_df = stage(property_snapshot(spark, data_dir, workspace.root))
    cleaned = clean_snapshot(
        snapshot_df, CleaningThresholds(multiplier, column_share, row_share)
    )
    write_table(cleaned.table(), workspace.path("cleaned"))
    kept_columns_expr = _sorted_names_literal(cleaned.kept_columns).alias(
        "kept_columns"
    )
    return cleaned.rows.select(
        "id",
        "logerror",
        "transactiondate",
        "fips",
        *cleaned.indicators,
        kept_columns_expr,
    )


def property_explore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load, clean and split the snapshot, then classify columns and compute pairwise distributions on training rows.

    Writes ``splits``, partitioned by split, plus ``pair_grid`` and ``bin_edges`` for the training split.
    """
    workspace = Workspace.of(spark, "property_explore", out_dir)
    with cached(property_snapshot(spark, data_dir, workspace.root)) as snapshot_df:
        cleaned = clean_snapshot(snapshot_df)
        split_df = assign_splits(cleaned.table("id"), scheme=EXPLORATION_SPLIT)
    # Exclude property_type because it is constant across the snapshot.
    train_df = split_df.filter(is_train()).select(
        [name for name in cleaned.kept_columns if name != "property_type"]
    )

    def write_distributions() -> None:
        measures = [
            name
            for name in ("logerror", *catalog.MAIN_MEASURES)
            if name in train_df.columns
        ]
        axes = fit_axes(train_df, measures, catalog.PAIR_PLOT_BINS)
        write_tables(
            {
                "pair_grid": pair_grid(train_df, axes),
                "bin_edges": bin_edges(spark, axes),
            },
            workspace.folder,
        )

    estimate_cardinalities = partial(
        estimate_distinct, train_df.select(numeric_columns(train_df))
    )
    write_splits = partial(
        write_table, split_df.drop("id"), workspace.path("splits"), SPLIT
    )
    cardinalities, *_ = run_in_parallel(
        spark, [estimate_cardinalities, write_splits, write_distributions]
    )
    numeric_names = [
        name
        for name, count in cardinalities.items()
        if count >= profile.MIN_NUMERIC_DISTINCT
    ]
    return split_df.select(
        "id",
        "logerror",
        "transactiondate",
        SPLIT,
        _sorted_names_literal(
            [name for name in train_df.columns if name not in numeric_names]
        ).alias("categorical_columns"),
        _sorted_names_literal(numeric_names).alias("numeric_columns"),
    )


def property_wrangle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop sparse columns and rows, add upper outlier distances, filter more strictly and report remaining nulls.

    Writes the final table to ``wrangled``, along with data quality checks from before and after the first filter.
    """
    workspace = Workspace.of(spark, "property_wrangle", out_dir)
    with cached(property_snapshot(spark, data_dir, workspace.root)) as snapshot_df:
        filtered_df = missing.handle_missing(
            snapshot_df, column_share=0.6, row_share=0.75
        )
        quality_checks = {
            "nulls_before": missing.nulls_by_column(snapshot_df),
            "nulls_after": missing.nulls_by_column(filtered_df),
            "land_use_counts": profile.frequencies(
                filtered_df, "propertylandusetypeid"
            ),
            "zero_counts": profile.zero_counts(
                filtered_df,
                [
                    name
                    for name in catalog.NONZERO_COLUMNS
                    if name in filtered_df.columns
                ],
            ),
        }

        def write_wrangled() -> DataFrame:
            wide_df = missing.handle_missing(
                with_upper_outlier_distances(filtered_df),
                column_share=0.75,
                row_share=0.75,
            )
            return write_table(wide_df, workspace.path("wrangled"))

        wrangled_df, _ = run_in_parallel(
            spark,
            [write_wrangled, partial(write_tables, quality_checks, workspace.folder)],
        )
    numeric_names = numeric_columns(wrangled_df)
    max_values_df = wrangled_df.selectExpr(
        *(f"DOUBLE(max({name})) AS {name}" for name in map(quoted, numeric_names))
    )
    return (
        missing.count_missing_by_column(wrangled_df)
        .join(
            max_values_df.unpivot([], numeric_names, "column_name", "max_value"),
            "column_name",
            "left",
        )
        .select(
            "column_name",
            "num_rows_missing",
            "percent_rows_missing",
            "row_count",
            "max_value",
        )
    )


def property_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the snapshot: shape, summary statistics, missing values by column and row, and value counts.

    Also writes each report section, along with the first rows, the column types and the histograms.
    """
    workspace = Workspace.of(spark, "property_summary", out_dir)
    return write_summary(
        compute_snapshot(spark, data_dir), "id", workspace.folder
    ).report()


def property_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the snapshot by location and year built, and add each cluster's size and mean ``logerror``."""
    valid_df = compute_snapshot(spark, data_dir).filter(all_finite(LOCATION_FEATURES))
    features_df = stage(valid_df.select("id", *LOCATION_FEATURES, "logerror"))
    fit = KMeans(
        LOCATION_FEATURES, MinMaxScaler.fit(features_df, LOCATION_FEATURES).factors
    ).fit(features_df, NUM_LOCATION_CLUSTERS)
    labelled_df = fit.model.assign(features_df).withColumn(
        "cluster_size", fit.size_of(F.col("cluster"))
    )
    mean_error_df = with_centroids(labelled_df, "cluster", "logerror")
    return mean_error_df.withColumnRenamed("centroid_logerror", "cluster_mean_logerror")


def _sorted_names_literal(names: list[str]) -> Column:
    return F.lit(",".join(sorted(names)))
