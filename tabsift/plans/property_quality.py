"""Missing value handling, outlier detection and scaling for the property records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.values import count_non_missing
from tabsift.operators import missing, outliers
from tabsift.operators.columns import numeric_columns, select_columns
from tabsift.operators.scaling import MinMaxScaler
from tabsift.plans import catalog
from tabsift.plans.workspace import Workspace
from tabsift.runtime import create_small_dataframe
from tabsift.sources.parquet import write_table, write_tables

# Column completeness thresholds to compare, as the minimum percentage of non-missing values.
COLUMN_PERCENTS = (50, 60, 75)
RESCALED_COLUMNS = (
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "longitude",
    "poolcnt",
)


def nulls_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values per property column, ranked by most missing."""
    return missing.nulls_by_column(catalog.read_properties(spark, data_dir))


def nulls_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values per property record, ranked by most missing."""
    return missing.nulls_by_row(catalog.read_properties(spark, data_dir), "id")


def drop_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    column_share: float = missing.MIN_COLUMN_COMPLETENESS,
) -> DataFrame:
    """Write the properties without sparse columns (under 50% complete by default) and return a per-column report."""
    properties = catalog.read_properties(spark, data_dir)
    completeness = missing.Completeness.measure(properties)
    dense_columns = completeness.dense_columns(column_share)
    write_table(
        select_columns(properties, dense_columns),
        Workspace.of(spark, "drop_sparse_columns", out_dir).path("pruned"),
    )
    threshold = missing.min_non_null_count(column_share, completeness.rows)
    report_rows = [
        (
            name,
            count,
            threshold,
            name in dense_columns,
            dense_columns.index(name) if name in dense_columns else None,
        )
        for name, count in completeness.present.items()
    ]
    schema = "column_name string, non_null bigint, threshold bigint, kept boolean, new_ordinal int"
    return create_small_dataframe(spark, report_rows, schema)


def drop_sparse_rows(
    spark: SparkSession, data_dir: str, row_share: float = missing.MIN_ROW_COMPLETENESS
) -> DataFrame:
    """Return the property records that meet the row completeness threshold (75% by default)."""
    return missing.nan_to_null(
        missing.drop_sparse_rows(catalog.read_properties(spark, data_dir), row_share)
    )


def handle_missing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    row_share: float = missing.MIN_ROW_COMPLETENESS,
) -> DataFrame:
    """Drop sparse columns, then sparse rows, at three column thresholds and list the records retained at each.

    Non-null counts are computed once and reused for all thresholds. Each result is written to ``pruned_<percent>``.
    """
    properties = catalog.read_properties(spark, data_dir)
    completeness = missing.Completeness.measure(properties)
    tables = {}
    for percent in COLUMN_PERCENTS:
        dense_df = select_columns(properties, completeness.dense_columns(percent / 100))
        tables[f"pruned_{percent}"] = missing.drop_sparse_rows(dense_df, row_share)
    written_tables = write_tables(
        tables, Workspace.of(spark, "handle_missing", out_dir).folder
    )
    retained_dfs = [
        table.select(
            F.lit(percent).alias("column_percent"),
            "id",
            count_non_missing(table.schema).alias("values_present"),
            F.lit(len(table.columns)).alias("columns_kept"),
            F.lit(missing.min_non_null_count(row_share, len(table.columns))).alias(
                "row_threshold"
            ),
        )
        for percent, table in zip(COLUMN_PERCENTS, written_tables.values(), strict=True)
    ]
    return reduce(DataFrame.union, retained_dfs)


def iqr_bounds(
    spark: SparkSession, data_dir: str, multiplier: float = outliers.IQR_MULTIPLIER
) -> DataFrame:
    """Return the IQR bounds and outlier counts of each numeric property column."""
    properties = catalog.read_properties(spark, data_dir)
    return outliers.fence_report(
        properties, outliers.fit_fences(properties, multiplier=multiplier)
    )


def upper_outlier_columns(
    spark: SparkSession, data_dir: str, multiplier: float = outliers.IQR_MULTIPLIER
) -> DataFrame:
    """Return the amount by which each numeric property value exceeds its column's upper IQR bound."""
    properties = catalog.read_properties(spark, data_dir)
    distance_columns = [
        name + outliers.DISTANCE_SUFFIX for name in numeric_columns(properties)
    ]
    return select_columns(
        outliers.with_upper_outlier_distances(properties, multiplier=multiplier),
        ["id", *distance_columns],
    )


def minmax_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale living area, lot size, longitude and pool count to [0, 1], leaving other columns unchanged."""
    properties = catalog.read_properties(spark, data_dir).select(
        "id", "fips", "assessmentyear", *RESCALED_COLUMNS
    )
    return MinMaxScaler.fit(properties, RESCALED_COLUMNS).transform(properties)
