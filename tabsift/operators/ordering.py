"""Global sorting, ranking and running totals without a single-partition window."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsift.functions.names import ColumnNames, as_list, column
from tabsift.functions.values import typed_literal, nan_to_null_sql
from tabsift.operators.joins import lookup_join
from tabsift.runtime import stage
from tabsift.sources.parquet import write_table


def head(df: DataFrame, key: ColumnNames, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows ordered by ``key``. Each task emits only its local top ``n`` rows."""
    return df.orderBy(*map(column, as_list(key))).limit(n)


def sort_descending(df: DataFrame, sort_col: str, key: ColumnNames) -> DataFrame:
    """Sort by ``sort_col`` in descending order, with missing values last.

    ``key`` breaks ties, which also lets a heavily skewed value span several partitions.
    """
    return df.orderBy(
        F.expr(nan_to_null_sql(df.schema[sort_col])).desc_nulls_last(),
        *map(column, as_list(key)),
    )


def write_ranked(
    df: DataFrame, sort_col: str, key: ColumnNames, path: str
) -> DataFrame:
    """Write ``df`` sorted by :func:`sort_descending` and return each row's rank and position.

    The result has ``key``, ``sort_col``, ``value_rank`` (1 plus the number of rows with a greater value)
    and ``sort_position`` (1-based, reading the output files in file name order).
    """
    written = write_table(sort_descending(df, sort_col, key), path).select(
        *map(column, as_list(key)),
        # Wrapping the value in a struct makes the join below null-safe, so missing values also get a rank.
        F.struct(F.expr(nan_to_null_sql(df.schema[sort_col])).alias("value")).alias(
            "_value"
        ),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    # Part numbers are only zero-padded to five digits, so sort by file name length first.
    file_counts = stage(written.groupBy("_file").count()).withColumn(
        "length", F.length("_file")
    )
    file_offsets = running_total(
        file_counts, ["length", "_file"], "count", "end"
    ).selectExpr("_file", "end - count + 1 AS _start")
    numbered = lookup_join(written, file_offsets, "_file")
    numbered = numbered.withColumn(
        "sort_position", F.col("_start") + F.col("_row")
    ).drop("_file", "_start", "_row")
    ranks = numbered.groupBy("_value").agg(F.min("sort_position").alias("value_rank"))
    return lookup_join(numbered, ranks, "_value").select(
        *map(column, as_list(key)),
        F.col("_value.value").alias(sort_col),
        "value_rank",
        "sort_position",
    )


def running_total(
    df: DataFrame, order: ColumnNames, input_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column ``input_col``, including the current row."""
    return running_totals(df, order, {input_col: output_col})


def running_totals(
    df: DataFrame, order: ColumnNames, output_cols: Mapping[str, str]
) -> DataFrame:
    """Compute :func:`running_total` for several columns; ``output_cols`` maps input names to output names.

    Rows are range-partitioned by ``order``. Each partition is summed in its own task and offset by the
    total of the preceding partitions.
    """
    order = [column(name) for name in as_list(order)]
    # Range boundaries are resampled on every evaluation, so materialize the rows to keep them stable.
    partitioned = stage(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    sums_expr = F.array(*(F.sum(column(input_col)) for input_col in output_cols))
    partition_sums = dict(partitioned.groupBy("_range").agg(sums_expr).collect())
    preceding_sums = [
        partition_sums.get(partition_id, [0] * len(output_cols))
        for partition_id in range(max(partition_sums, default=0))
    ]
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {}
    for i, (input_col, output_col) in enumerate(output_cols.items()):
        offsets = list(accumulate((sums[i] for sums in preceding_sums), initial=0))
        totals[output_col] = typed_literal(offsets, "array<bigint>")[
            F.col("_range")
        ] + F.sum(column(input_col)).over(window)
    return partitioned.withColumns(totals).drop("_range")
