"""Exact data profiling. Each profile shares its passes over the data across all columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType, StructField

from tabsift.functions.names import ColumnNames, column, quoted, require_columns
from tabsift.functions.values import (
    typed_literal,
    finite_or_null,
    is_floating,
    nan_to_null_sql,
)
from tabsift.operators.columns import (
    resolve_columns_or_numeric,
    remove_columns,
    text_columns,
)
from tabsift.operators.joins import lookup_join
from tabsift.operators.missing import count_missing_by_column
from tabsift.operators.quantiles import QUARTILES, NumberSummary, summarize_numbers
from tabsift.runtime import create_small_dataframe, stage

# Numeric columns with fewer distinct values than this (counting missing as one) are treated as categorical.
MIN_NUMERIC_DISTINCT = 4


def table_shape(df: DataFrame, group_col: str | None = None) -> DataFrame:
    """Return ``row_count`` and ``column_count`` for the table, or for each group if ``group_col`` is given."""
    grouped = df.groupBy() if group_col is None else df.groupBy(column(group_col))
    column_count = len(df.columns) - (group_col is not None)
    return grouped.agg(F.count("*").alias("row_count")).withColumn(
        "column_count", F.lit(column_count)
    )


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's ordinal, data type, type flags and non-missing count, along with the table shape."""
    type_info = [
        {
            "data_type": field.dataType.simpleString().removesuffix("_ntz"),
            "is_categorical": isinstance(field.dataType, StringType),
            "is_number": isinstance(field.dataType, NumericType),
        }
        for field in df.schema
    ]
    type_info_array = typed_literal(
        type_info,
        "array<struct<data_type: string, is_categorical: boolean, is_number: boolean>>",
    )
    return (
        count_missing_by_column(df)
        .withColumns(
            {
                "kind": type_info_array[F.col("ordinal")],
                "column_count": F.lit(len(type_info)),
            }
        )
        .select(
            "column_name", "ordinal", "kind.*", "non_null", "row_count", "column_count"
        )
    )


def describe(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles (all numeric columns by default)."""
    return description_table(df.sparkSession, summarize_numbers(df, columns, QUARTILES))


def description_table(
    spark: SparkSession, summaries: Mapping[str, NumberSummary]
) -> DataFrame:
    """Build the output of :func:`describe` from summaries that include the quartiles."""
    schema = """column_name string, value_count bigint, mean double, std double,
                min_value double, q1 double, median double, q3 double, max_value double"""
    rows = [
        (
            name,
            s.count,
            s.mean,
            s.std,
            s.minimum,
            *(s.quantiles[p] for p in QUARTILES),
            s.maximum,
        )
        for name, s in summaries.items()
    ]
    return create_small_dataframe(spark, rows, schema)


def unpivot_as_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per cell, with ``position`` (the index in ``columns``) and ``value_text`` (null if missing)."""
    casts_sql = ", ".join(
        f"STRING({_canonical_sql(df.schema[name])})" for name in columns
    )
    return df.selectExpr(
        f"posexplode(CAST(array({casts_sql}) AS array<string>)) AS (position, value_text)"
    )


def frequencies(
    df: DataFrame, columns: ColumnNames | None = None, keep_missing: bool = False
) -> DataFrame:
    """Return ``column_name``, ``value_text`` and ``frequency`` for each distinct value (string columns by default)."""
    names = text_columns(df) if columns is None else require_columns(df, columns)
    values = unpivot_as_strings(df, names)
    if not keep_missing:
        values = values.filter("value_text IS NOT NULL")
    counts = values.groupBy("position", "value_text").agg(
        F.count("*").alias("frequency")
    )
    return counts.select(name_at_position(names), "value_text", "frequency")


def value_counts(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Return :func:`frequencies` with ``frequency_rank``: 1 for a column's most frequent value. Ties share a rank."""
    counts = stage(frequencies(df, columns))
    # Rank only the distinct frequencies to keep the window small: n rows have at most sqrt(2n) of them.
    histogram = counts.groupBy("column_name", "frequency").count()
    window = Window.partitionBy("column_name").orderBy(F.desc("frequency"))
    rank = F.sum("count").over(window) - F.col("count") + 1
    ranks = histogram.select("column_name", "frequency", rank.alias("frequency_rank"))
    return lookup_join(counts, ranks, ["column_name", "frequency"])


def distinct_values(df: DataFrame, columns: ColumnNames) -> DataFrame:
    """Return ``column_name`` and ``value_text`` for each distinct value. Missing values appear once, as null."""
    return frequencies(df, columns, keep_missing=True).drop("frequency")


def column_roles(df: DataFrame, exclude: ColumnNames = ()) -> DataFrame:
    """Return each column's exact ``distinct_count``, ``has_missing`` flag and inferred ``column_role``.

    Missing counts as one distinct value. String and low-cardinality columns are 'categorical'; all
    others are 'numeric'.
    """
    df = remove_columns(df, exclude)
    structs_sql = ", ".join(
        _typed_slots_sql(position, field) for position, field in enumerate(df.schema)
    )
    values = df.selectExpr(f"inline(array({structs_sql}))").distinct()
    distinct_counts = values.groupBy("position").agg(
        F.expr(
            "bool_or(whole IS NULL AND real IS NULL AND text IS NULL) AS has_missing"
        ),
        F.expr("count(*) AS distinct_count"),
    )
    string_cols = set(text_columns(df))
    columns_df = create_small_dataframe(
        df.sparkSession,
        [
            (position, name, name in string_cols)
            for position, name in enumerate(df.columns)
        ],
        "position int, column_name string, is_text boolean",
    )
    return (
        columns_df.join(distinct_counts, "position", "left")
        .fillna({"has_missing": False, "distinct_count": 0})
        .select(
            "column_name",
            "has_missing",
            "distinct_count",
            column_role_expr(F.col("is_text"), F.col("distinct_count")),
        )
    )


def column_role_expr(is_text: Column, distinct_count: Column) -> Column:
    """Return an expression that infers ``column_role`` from a column's type and cardinality."""
    is_categorical = is_text | (distinct_count < MIN_NUMERIC_DISTINCT)
    return (
        F.when(is_categorical, "categorical").otherwise("numeric").alias("column_role")
    )


def zero_counts(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Return ``column_name``, ``zero_rows`` and the table's ``row_count`` (all numeric columns by default)."""
    names = resolve_columns_or_numeric(df, columns)
    counts_sql = ", ".join(f"count_if({quoted(name)} = 0)" for name in names)
    totals = df.selectExpr(
        f"CAST(array({counts_sql}) AS array<bigint>) AS zeros", "count(*) AS row_count"
    )
    per_column = totals.selectExpr(
        "posexplode(zeros) AS (position, zero_rows)", "row_count"
    )
    return per_column.select(name_at_position(names), "zero_rows", "row_count")


def group_means(
    df: DataFrame, group_col: str, columns: ColumnNames | None = None
) -> DataFrame:
    """Compute ``row_count`` and the mean of each column's finite values per non-null value of ``group_col``."""
    means = [
        F.avg(finite_or_null(name)).alias(name)
        for name in resolve_columns_or_numeric(df, columns)
        if name != group_col
    ]
    valid_df = df.filter(f"{nan_to_null_sql(df.schema[group_col])} IS NOT NULL")
    return valid_df.groupBy(column(group_col)).agg(
        F.count("*").alias("row_count"), *means
    )


def name_at_position(names: Sequence[str]) -> Column:
    """Return a ``column_name`` expression that looks up an unpivoted row's ``position`` in ``names``."""
    return typed_literal(list(names), "array<string>")[F.col("position")].alias(
        "column_name"
    )


def _canonical_sql(field: StructField) -> str:
    # Adding zero normalizes -0.0 to 0.0.
    return (
        f"{nan_to_null_sql(field)} + 0F" if is_floating(field) else quoted(field.name)
    )


def _typed_slots_sql(position: int, field: StructField) -> str:
    """Build SQL for a struct with the value in the field for its type, so numbers compare without a string cast."""
    target_slot = (
        "whole"
        if isinstance(field.dataType, IntegralType)
        else "real" if is_floating(field) else "text"
    )
    casts = {"whole": "BIGINT", "real": "DOUBLE", "text": "STRING"}
    slots = [
        f"{cast}({nan_to_null_sql(field) if slot == target_slot else 'NULL'}) AS {slot}"
        for slot, cast in casts.items()
    ]
    return f"struct({position} AS position, {', '.join(slots)})"
