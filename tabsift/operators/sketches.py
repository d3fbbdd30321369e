"""Approximate profiling with fixed-size sketches, for when exact profiling is too expensive.

Each task builds a sketch of its own partition. The sketches are merged in two stages, because a large
scan produces too many for a single task to merge.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tabsift.functions.names import ColumnNames, column, quoted, require_columns
from tabsift.functions.values import (
    all_finite,
    typed_literal,
    finite_sql,
    nan_to_null_sql,
)
from tabsift.operators.columns import (
    resolve_columns_or_numeric,
    select_columns,
    text_columns,
)
from tabsift.operators.outliers import IQR_MULTIPLIER, Fences
from tabsift.operators.profile import (
    MIN_NUMERIC_DISTINCT,
    column_roles,
    name_at_position,
    column_role_expr,
    unpivot_as_strings,
)
from tabsift.operators.quantiles import QUARTILES
from tabsift.runtime import create_small_dataframe

RANK_ERROR = 0.001
# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14
MERGE_GROUPS = 256
FREQUENCY_BUCKETS = 16_384


def approx_quartiles(
    df: DataFrame, columns: ColumnNames | None = None, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Compute approximate quartiles and the exact count, minimum and maximum of numeric columns in a single pass.

    The KLL sketch is randomised, so estimates can vary between runs. It is sized so that a rank error
    of ``rank_error`` times the value count corresponds to about seven standard deviations.
    """
    names = resolve_columns_or_numeric(df, columns)
    columns_df = create_small_dataframe(
        df.sparkSession, enumerate(names), "position int, column_name string"
    )
    quartiles_df = _sketch_quartiles(df, [], names, rank_error)
    return (
        columns_df.join(quartiles_df, "position", "left")
        .fillna(0, "value_count")
        .drop("position")
    )


def approx_quartiles_by(
    df: DataFrame, group_col: str, value_col: str, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Compute :func:`approx_quartiles` of one column per group. Only sketches are shuffled, so skew is harmless."""
    valid_df = df.filter(column(group_col).isNotNull() & all_finite([value_col]))
    return _sketch_quartiles(
        valid_df, [quoted(group_col)], [value_col], rank_error
    ).drop("position")


def approx_fences(
    df: DataFrame,
    name: str,
    multiplier: float = IQR_MULTIPLIER,
    rank_error: float = RANK_ERROR,
) -> Fences:
    """Compute IQR outlier fences from the approximate quartiles of one column."""
    estimates = approx_quartiles(df, name, rank_error).collect()[0]
    return Fences.around(estimates.q1, estimates.q3, multiplier)


def estimate_distinct(df: DataFrame) -> dict[str, int]:
    """Estimate each column's distinct count with HyperLogLog, counting missing as a value.

    Counts low enough to affect a column's role are recomputed exactly, which is cheap at low cardinality.
    """
    sketch_exprs = [
        f"hll_sketch_agg(xxhash64({nan_to_null_sql(field)}), {HLL_PRECISION})"
        for field in df.schema
    ]
    estimates_df = _partial_sketches(df, [], sketch_exprs).agg(
        F.hll_sketch_estimate(F.hll_union_agg("part"))
    )
    counts = dict.fromkeys(df.columns, 0) | {
        df.columns[position]: count for position, count in estimates_df.collect()
    }
    if low_cardinality_columns := [
        name for name, count in counts.items() if 0 < count <= MIN_NUMERIC_DISTINCT
    ]:
        exact_counts_df = column_roles(
            select_columns(df, low_cardinality_columns)
        ).select("column_name", "distinct_count")
        counts.update(map(tuple, exact_counts_df.collect()))
    return counts


def approx_column_roles(df: DataFrame) -> DataFrame:
    """Return each column's ``distinct_estimate`` and exact ``column_role``, without shuffling its values."""
    string_columns = set(text_columns(df))
    estimates_df = create_small_dataframe(
        df.sparkSession,
        [
            (name, count, name in string_columns)
            for name, count in estimate_distinct(df).items()
        ],
        "column_name string, distinct_estimate bigint, is_text boolean",
    )
    return estimates_df.select(
        "column_name",
        "distinct_estimate",
        column_role_expr(F.col("is_text"), F.col("distinct_estimate")),
    )


def frequent_values(
    df: DataFrame, columns: ColumnNames, min_support: float
) -> DataFrame:
    """Find values with a relative frequency of at least ``min_support`` per column, with ``frequency`` and ``value_count``.

    The first pass counts values per hash bucket. A frequent value must be in a frequent bucket, and a column
    has at most 1 / ``min_support`` of those. The second pass computes exact counts for values in those buckets only.
    """
    names = require_columns(df, columns)
    bucket = F.col("position") * FREQUENCY_BUCKETS + F.pmod(
        F.xxhash64("value_text"), F.lit(FREQUENCY_BUCKETS)
    )
    values_df = (
        unpivot_as_strings(df, names)
        .filter("value_text IS NOT NULL")
        .withColumn("bucket", bucket)
    )
    frequency = F.count("*").alias("frequency")
    is_frequent = F.col("frequency") >= min_support * F.col("value_count")
    frequent_buckets = (
        values_df.groupBy("position", "bucket")
        .agg(frequency)
        .withColumn(
            "value_count", F.sum("frequency").over(Window.partitionBy("position"))
        )
        .filter(is_frequent)
        .collect()
    )
    totals = {row.position: row.value_count for row in frequent_buckets}
    value_count = typed_literal(
        [totals.get(position) for position in range(len(names))], "array<bigint>"
    )[F.col("position")]
    return (
        values_df.filter(F.col("bucket").isin([row.bucket for row in frequent_buckets]))
        .groupBy("position", "value_text")
        .agg(frequency)
        .select(
            name_at_position(names),
            "value_text",
            "frequency",
            value_count.alias("value_count"),
        )
        .filter(is_frequent)
    )


def _partial_sketches(
    df: DataFrame, keys: Sequence[str], agg_exprs: Sequence[str]
) -> GroupedData:
    """Build the first merge stage: a few ``part`` rows per key and aggregate, grouped by key and ``position``."""
    merge_groups = df.withColumn(
        "_merge_group", F.spark_partition_id() % MERGE_GROUPS
    ).groupBy(*keys, "_merge_group")
    merged_df = merge_groups.agg(F.expr(f"array({', '.join(agg_exprs)}) AS parts"))
    return merged_df.selectExpr(*keys, "posexplode(parts) AS (position, part)").groupBy(
        *keys, "position"
    )


def _sketch_quartiles(
    df: DataFrame, keys: Sequence[str], names: Sequence[str], rank_error: float
) -> DataFrame:
    # The published 99% bound on KLL rank error is 2.296 / sketch_size^0.9723; target a third of rank_error.
    sketch_size = math.ceil((3 * 2.296 / rank_error) ** (1 / 0.9723))
    agg_exprs = [
        f"struct(count({v}) AS n, min({v}) AS low, max({v}) AS high, kll_sketch_agg_double({v}, {sketch_size}) AS sketch)"
        for v in map(finite_sql, names)
    ]
    merged_df = _partial_sketches(df, keys, agg_exprs).agg(
        F.sum("part.n").alias("value_count"),
        F.min("part.low").alias("min_value"),
        F.max("part.high").alias("max_value"),
        F.kll_merge_agg_double("part.sketch", sketch_size).alias("_sketch"),
    )

    def estimate_quantile(probability: float) -> Column:
        return F.when(
            F.col("value_count") > 0,
            F.kll_sketch_get_quantile_double("_sketch", F.lit(probability)),
        )

    return merged_df.withColumns(
        dict(zip(("q1", "median", "q3"), map(estimate_quantile, QUARTILES)))
    ).drop("_sketch")
