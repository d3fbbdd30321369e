"""Test whether the mean of a measure differs between each categorical level and the remaining rows.

Rows are aggregated once per column and level. All later steps use those aggregates and stay distributed,
so columns can have any cardinality.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsift.functions.names import ColumnNames, column, require_columns
from tabsift.functions.values import all_finite, nan_to_null_sql
from tabsift.operators.joins import lookup_join
from tabsift.operators.ordering import running_total
from tabsift.runtime import stage

# Hash buckets per column and p-value ranks per block. Windows run within each bucket or block, then across them.
LEVEL_PARTS = 1024
BLOCK_RANKS = 65_536

# The aggregate function that merges each partial statistic.
_MERGE_AGGREGATES = {
    "rows": F.sum,
    "total": F.sum,
    "squares": F.sum,
    "low": F.min,
    "high": F.max,
}


def contrast_levels(df: DataFrame, columns: ColumnNames, measure: str) -> DataFrame:
    """Run Welch's t-test for each level against all other rows, including those with a missing level.

    Returns one row per ``column_name`` and ``value_text`` with ``row_count``, ``mean``, ``rest_mean``,
    ``t_statistic``, the two-sided ``p_value``, and ``adjusted_p_value`` from :func:`with_false_discovery_rates`
    across all tests. The last three are null if either sample has fewer than two distinct measure values.
    Rows without a finite measure are excluded.
    """
    string_cols = [
        F.expr(nan_to_null_sql(df.schema[name])).cast("string").alias(name)
        for name in require_columns(df, columns)
    ]
    value = column(measure).cast("double").alias("_measure")
    unpivoted = df.filter(all_finite([measure])).unpivot(
        value, string_cols, "column_name", "value_text"
    )
    agg_templates = (
        "count(*) AS rows",
        "avg({}) AS mean",
        "var_pop({}) AS spread",
        "min({}) AS low",
        "max({}) AS high",
    )
    per_level = unpivoted.groupBy("column_name", "value_text")
    level_stats = stage(
        per_level.agg(
            *(F.expr(template.format("_measure")) for template in agg_templates)
        )
    )

    # Center the sums on the grand mean to avoid losing precision when the mean is large.
    grand_mean = (
        level_stats.selectExpr("sum(rows * mean) / sum(rows)").first()[0] or 0.0
    )
    row_count = F.col("rows")
    offset = F.col("mean") - grand_mean
    centered_stats = level_stats.withColumns(
        {
            "total": row_count * offset,
            "squares": row_count * (F.col("spread") + offset**2),
        }
    )
    with_complement = _with_complement_stats(centered_stats).filter(
        "value_text IS NOT NULL"
    )

    rest_offset = F.col("rest.total") / F.col("rest.rows")
    rest_variance = F.greatest(
        F.col("rest.squares") / F.col("rest.rows") - rest_offset**2, F.lit(0.0)
    )
    t_test = _welch_test(
        offset - rest_offset,
        row_count,
        F.col("spread"),
        F.col("rest.rows"),
        rest_variance,
    )
    results = with_complement.withColumn(
        "test", F.when(F.expr("low < high AND rest.low < rest.high"), t_test)
    ).select(
        "column_name",
        "value_text",
        row_count.alias("row_count"),
        "mean",
        (grand_mean + rest_offset).alias("rest_mean"),
        "test.t_statistic",
        student_t_p_value(
            F.col("test.t_statistic"), F.col("test.degrees_of_freedom")
        ).alias("p_value"),
    )
    return with_false_discovery_rates(stage(results), "p_value", "adjusted_p_value")


def student_t_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t-distribution, for any positive degrees of freedom."""

    def incomplete_beta(*args: Column) -> Column:
        # Commons Math ships with every Spark installation.
        method = F.lit("org.apache.commons.math3.special.Beta"), F.lit(
            "regularizedBeta"
        )
        return F.java_method(*method, *args).cast("double")

    ratio = t * t / degrees_of_freedom
    half = F.lit(0.5)
    # The first form is numerically stable near zero, even with billions of rows; the second is stable in the tails.
    central_p = 1 - incomplete_beta(ratio / (1 + ratio), half, degrees_of_freedom / 2)
    tail_p = incomplete_beta(1 / (1 + ratio), degrees_of_freedom / 2, half)
    return F.when(ratio.isNotNull(), F.when(F.abs(t) < 3, central_p).otherwise(tail_p))


def with_false_discovery_rates(
    df: DataFrame, p_value_col: str, output_col: str
) -> DataFrame:
    """Add Benjamini-Hochberg (1995) adjusted p-values. Null p-values are not counted as tests and stay null."""
    p_counts = df.select(column(p_value_col).alias("p")).dropna().groupBy("p").count()
    ranked = stage(running_total(p_counts, "p", "count", "rank"))
    test_count = ranked.agg(F.max("rank")).first()[0] or 0
    rates = ranked.selectExpr(
        "p", f"p * {test_count} / rank AS rate", f"rank div {BLOCK_RANKS} AS block"
    )

    later_blocks_window = Window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_mins = rates.groupBy("block").agg(F.min("rate").alias("rate"))
    with_caps = lookup_join(
        rates,
        block_mins.select(
            "block", F.min("rate").over(later_blocks_window).alias("cap")
        ),
        "block",
    )
    cumulative_min = F.least(
        F.min("rate").over(Window.partitionBy("block").orderBy(F.desc("p"))), "cap"
    )
    adjusted = with_caps.select(
        F.col("p").alias(p_value_col), cumulative_min.alias(output_col)
    )
    return lookup_join(df.drop(output_col), adjusted, p_value_col, "left")


def _welch_test(
    mean_diff: Column, n1: Column, variance1: Column, n2: Column, variance2: Column
) -> Column:
    """Compute Welch's t and degrees of freedom from the mean difference, sample sizes and population variances."""
    se1_squared = variance1 / (n1 - 1)
    se2_squared = variance2 / (n2 - 1)
    weight = F.try_divide(se1_squared, se1_squared + se2_squared)
    dof = 1 / (weight**2 / (n1 - 1) + (1 - weight) ** 2 / (n2 - 1))
    return F.struct(
        F.try_divide(mean_diff, F.sqrt(se1_squared + se2_squared)).alias("t_statistic"),
        dof.alias("degrees_of_freedom"),
    )


def _with_complement_stats(level_stats: DataFrame) -> DataFrame:
    """Add a ``rest`` struct with the merged statistics of the column's other levels.

    These are aggregated directly, because subtracting from a total loses precision when the complement is small.
    """
    level_stats = level_stats.withColumn(
        "part", F.pmod(F.xxhash64("value_text"), F.lit(LEVEL_PARTS))
    )
    bucket_stats = level_stats.groupBy("column_name", "part").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items())
    )
    other_buckets = bucket_stats.select(
        "column_name",
        "part",
        _preceding_and_following_stats(["column_name"], "part").alias("far"),
    )
    within_bucket = level_stats.withColumn(
        "near", _preceding_and_following_stats(["column_name", "part"], "value_text")
    )
    partial_stats = F.concat("near", "far")

    def sum_field(name: str) -> Column:
        return F.aggregate(
            F.array_compact(partial_stats[name]), F.lit(0.0), lambda acc, x: acc + x
        ).alias(name)

    complement = F.struct(
        F.nullif(sum_field("rows"), F.lit(0.0)).alias("rows"),
        sum_field("total"),
        sum_field("squares"),
        F.array_min(partial_stats["low"]).alias("low"),
        F.array_max(partial_stats["high"]).alias("high"),
    )
    return within_bucket.join(other_buckets, ["column_name", "part"]).withColumn(
        "rest", complement
    )


def _preceding_and_following_stats(partition_cols: list[str], order: str) -> Column:
    """Return an array of two structs: the merged statistics of the preceding rows and of the following rows."""

    def aggregate_preceding(direction: Callable[[str], Column]) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(direction(order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.struct(
            *(
                agg_fn(name).over(window).alias(name)
                for name, agg_fn in _MERGE_AGGREGATES.items()
            )
        )

    return F.array(aggregate_preceding(F.asc), aggregate_preceding(F.desc))
