"""Profiling jobs for the source tables: types, statistics, frequencies and distributions."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.labels import recode
from tabsift.operators import distributions, ordering, profile, sketches
from tabsift.operators.columns import text_columns
from tabsift.operators.missing import nan_to_null
from tabsift.operators.outliers import fence_bounds
from tabsift.plans import catalog
from tabsift.plans.workspace import Workspace
from tabsift.runtime import run_in_parallel
from tabsift.sources.parquet import read_table, write_table

# Minimum relative frequency within a column for a value to be reported as frequent.
FREQUENT_VALUE_MIN_SHARE = 0.005
FREQUENT_VALUE_COLUMNS = {
    catalog.TRANSACTIONS: ["parcelid"],
    catalog.PROPERTIES: ["regionidzip", "propertyzoningdesc"],
}


def head_rows(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Preview the first property records, ordered by id."""
    return nan_to_null(
        ordering.head(catalog.read_properties(spark, data_dir), "id", rows)
    )


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's shape and each column's position, data type, type flags and non-null count."""
    tables = (catalog.PROPERTIES, catalog.TRANSACTIONS, catalog.CUSTOMERS)
    return _apply_per_table(spark, data_dir, tables, profile.column_info)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each numeric property column."""
    return profile.describe(catalog.read_properties(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and rank of each value in the string columns and the land use code column."""
    properties = catalog.read_properties(spark, data_dir)
    return profile.value_counts(
        properties, [*text_columns(properties), "propertylandusetypeid"]
    )


def column_roles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Count the distinct values of each property column and classify it as categorical or numeric.

    Writes the result to ``roles`` and the distinct values of the categorical columns to ``categories``.
    """
    workspace = Workspace.of(spark, "column_roles", out_dir)
    properties = catalog.read_properties(spark, data_dir)
    roles = write_table(
        profile.column_roles(properties, exclude), workspace.path("roles")
    )
    categorical_columns = [
        row.column_name for row in roles.filter("column_role = 'categorical'").collect()
    ]
    write_table(
        profile.distinct_values(properties, categorical_columns),
        workspace.path("categories"),
    )
    return roles


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct strings, including null, in the customer and flower tables to reveal inconsistent spellings."""
    tables = (catalog.CUSTOMERS, catalog.FLOWERS)
    return _apply_per_table(
        spark,
        data_dir,
        tables,
        lambda df: profile.distinct_values(df, text_columns(df)),
    )


def county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count property records per FIPS code and add the county name. Unmapped codes should be investigated."""
    counts = (
        catalog.read_properties(spark, data_dir)
        .groupBy("fips")
        .agg(F.count("*").alias("record_count"))
    )
    return counts.select(
        "fips", recode(F.col("fips"), catalog.COUNTIES).alias("county"), "record_count"
    )


def zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the properties with an invalid zero for living area, lot size, bedrooms or bathrooms."""
    return profile.zero_counts(
        catalog.read_properties(spark, data_dir), catalog.NONZERO_COLUMNS
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram of each numeric property column, deriving the bin count from the data."""
    return distributions.histogram(catalog.read_properties(spark, data_dir))


def pair_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a 2D histogram for each pair of the main numeric property columns and write their ``bin_edges``."""
    properties = catalog.read_properties(spark, data_dir)
    axes = distributions.fit_axes(
        properties, catalog.MAIN_MEASURES, catalog.PAIR_PLOT_BINS
    )
    write_table(
        distributions.bin_edges(spark, axes),
        Workspace.of(spark, "pair_grid", out_dir).path("bin_edges"),
    )
    return distributions.pair_grid(properties, axes)


def sort_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all properties sorted by descending assessed value and return each row's rank and sort position."""
    path = Workspace.of(spark, "sort_rows", out_dir).path("properties")
    return ordering.write_ranked(
        catalog.read_properties(spark, data_dir), "taxvaluedollarcnt", "id", path
    )


def approx_quartile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and IQR outlier bounds of each numeric property column in a single pass."""
    lower, upper = fence_bounds(F.col("q1"), F.col("q3"))
    quartiles = sketches.approx_quartiles(catalog.read_properties(spark, data_dir))
    return quartiles.withColumns({"lower_bound": lower, "upper_bound": upper})


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each property and transaction column. Column roles are still classified exactly."""
    return _apply_per_table(
        spark,
        data_dir,
        (catalog.PROPERTIES, catalog.TRANSACTIONS),
        sketches.approx_column_roles,
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent parcel ids, ZIP codes and zoning descriptions without counting every distinct value."""

    def find_frequent_values(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return sketches.frequent_values(
            df, FREQUENT_VALUE_COLUMNS[table], FREQUENT_VALUE_MIN_SHARE
        )

    results = run_in_parallel(
        spark,
        [partial(find_frequent_values, table) for table in FREQUENT_VALUE_COLUMNS],
    )
    return reduce(DataFrame.union, results).withColumnRenamed(
        "frequency", "frequency_estimate"
    )


def _apply_per_table(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def apply_operator(table: str) -> DataFrame:
        return operator(read_table(spark, data_dir, table)).select(
            F.lit(table).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(spark, [partial(apply_operator, table) for table in tables]),
    )
