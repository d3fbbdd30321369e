"""Select the latest rows for each key.

A window partitioned by the key would sort all rows of a hot key in one task. These operators instead
aggregate by key, which allows partial aggregation before the shuffle, and join the result back.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import ColumnNames, as_list, column, quoted
from tabsift.operators.joins import lookup_join
from tabsift.runtime import stage


def group_max(df: DataFrame, key: ColumnNames, value: str) -> DataFrame:
    """Return the maximum ``value`` per key, keeping the column name. Rows with a missing key or value are ignored."""
    key = as_list(key)
    non_null_df = df.select(*map(column, key), column(value)).dropna()
    return non_null_df.groupBy(*map(column, key)).agg(F.max(column(value)).alias(value))


def get_latest_rows(
    df: DataFrame, key: ColumnNames, order: str, not_after: object = None
) -> DataFrame:
    """Return the rows with the maximum ``order`` per key, keeping ties. Rows with a null key or order are dropped.

    The ``not_after`` cutoff applies after selecting the latest rows: a key with any later row is excluded entirely.
    """
    non_null_df = df.dropna(subset=[*map(quoted, as_list(key)), quoted(order)])
    grouped = non_null_df.groupBy(*map(column, as_list(key)))
    max_per_key = grouped.agg(
        F.max(column(order)).alias("_newest"), F.count("*").alias("_rows")
    )
    within_cutoff = (
        non_null_df
        if not_after is None
        else non_null_df.filter(column(order) <= F.lit(not_after))
    )
    joined = lookup_join(within_cutoff, max_per_key, key, rows_per_key="_rows")
    return joined.filter(column(order) == F.col("_newest")).drop("_newest", "_rows")


def get_latest_values(
    df: DataFrame, key: ColumnNames, order: str, values: ColumnNames
) -> DataFrame:
    """Return ``values``, including nulls, from the row with the maximum ``order`` per key. Assumes no ties."""
    latest_exprs = [
        F.max_by(column(name), column(order)).alias(name) for name in as_list(values)
    ]
    return df.groupBy(*map(column, as_list(key))).agg(*latest_exprs)


def mark_preferred(
    df: DataFrame, key: ColumnNames, tiebreakers: ColumnNames
) -> DataFrame:
    """Add ``tied_rows``, the row count per non-null key, and ``is_chosen``, which flags one row per key.

    The chosen row has the highest ``tiebreakers``, compared in order with nulls lowest. Exactly one
    row is chosen even among duplicates.
    """
    # Stage to materialize the row IDs, so they are consistent on both sides of the join.
    indexed_df = stage(df.withColumn("_row", F.monotonically_increasing_id()))
    preferred_df = indexed_df.groupBy(*map(column, as_list(key))).agg(
        F.count("*").alias("tied_rows"),
        F.max(F.struct(*map(column, as_list(tiebreakers)), "_row"))["_row"].alias(
            "_chosen_row"
        ),
    )
    joined = lookup_join(indexed_df, preferred_df, key)
    return joined.withColumn("is_chosen", F.col("_row") == F.col("_chosen_row")).drop(
        "_row", "_chosen_row"
    )
