"""Aggregations for histograms, pair plots, faceted scatter plots and box plots.

Billions of rows cannot be plotted directly, so each operator aggregates the data into bins or summary
statistics that any plotting library can render.
"""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.bins import bin_sql, bin_edge_sql
from tabsift.functions.names import ColumnNames, column, quoted
from tabsift.functions.values import (
    all_finite,
    typed_literal,
    double_literal_sql,
    finite_or_null,
)
from tabsift.operators.joins import lookup_join
from tabsift.operators.outliers import IQR_MULTIPLIER, fence_bounds
from tabsift.operators.profile import name_at_position
from tabsift.operators.quantiles import (
    QUARTILES,
    NumberSummary,
    rank_within_groups,
    ranked_quantile,
    unpivot_numeric,
    summarize_numbers,
)
from tabsift.operators.scaling import MinMaxScaler
from tabsift.runtime import create_small_dataframe


@dataclass(frozen=True)
class Axis:
    """The range from ``low`` to ``high``, divided into ``bins`` equal-width bins."""

    low: float
    high: float
    bins: int

    def bin_of(self, name: str) -> Column:
        """Return the bin index of a column's value, or null if it is out of range."""
        return F.expr(
            bin_sql(
                quoted(name),
                double_literal_sql(self.low),
                double_literal_sql(self.high),
                str(self.bins),
            )
        )


def fit_axes(df: DataFrame, columns: ColumnNames | None, bins: int) -> dict[str, Axis]:
    """Fit an axis to each column's finite values, skipping columns that have none."""
    return {
        name: Axis(*bounds, bins)
        for name, bounds in MinMaxScaler.fit(df, columns).ranges.items()
        if bounds
    }


def histogram_axes(
    summaries: Mapping[str, NumberSummary], bins: int | None = None
) -> dict[str, Axis]:
    """Build an axis for each non-empty column. If ``bins`` is omitted, the summaries must include quartiles."""
    axes = {}
    for name, summary in summaries.items():
        if summary.count and summary.minimum == summary.maximum:
            axes[name] = Axis(summary.minimum - 0.5, summary.maximum + 0.5, bins or 1)
        elif summary.count:
            axes[name] = Axis(
                summary.minimum, summary.maximum, bins or _auto_bin_count(summary)
            )
    return axes


def bin_edges(spark: SparkSession, axes: Mapping[str, Axis]) -> DataFrame:
    """Return ``column_name``, ``bin``, ``lower_edge`` and ``upper_edge`` for every bin of each axis."""
    rows = [(name, axis.low, axis.high, axis.bins) for name, axis in axes.items()]
    axes_df = create_small_dataframe(
        spark, rows, "column_name string, low double, high double, bins int"
    )
    axis = "low", "high", "bins"
    return axes_df.selectExpr("*", "explode(sequence(0, bins - 1)) AS bin").selectExpr(
        "column_name",
        "bin",
        f"{bin_edge_sql('bin', *axis)} AS lower_edge",
        f"{bin_edge_sql('bin + 1', *axis)} AS upper_edge",
    )


def histogram(
    df: DataFrame, columns: ColumnNames | None = None, bins: int | None = None
) -> DataFrame:
    """Compute histograms. By default, use all numeric columns and choose the bin count from the data."""
    return bin_counts(
        df,
        histogram_axes(
            summarize_numbers(df, columns, () if bins else (0.25, 0.75)), bins
        ),
    )


def bin_counts(df: DataFrame, axes: Mapping[str, Axis]) -> DataFrame:
    """Return :func:`bin_edges` with the ``frequency`` of each bin, including empty bins."""
    axes_array = typed_literal(
        list(map(asdict, axes.values())),
        "array<struct<low: double, high: double, bins: int>>",
    )
    counts = (
        unpivot_numeric(df, list(axes))
        .withColumn("axis", axes_array[F.col("position")])
        .groupBy(
            "position",
            F.expr(bin_sql("value", "axis.low", "axis.high", "axis.bins")).alias("bin"),
        )
        .agg(F.count("*").alias("frequency"))
        .select(name_at_position(list(axes)), "bin", "frequency")
    )
    return (
        bin_edges(df.sparkSession, axes)
        .join(counts, ["column_name", "bin"], "left")
        .fillna(0, "frequency")
    )


def pair_grid(df: DataFrame, axes: Mapping[str, Axis]) -> DataFrame:
    """Compute the non-empty bins of the 2D histogram for each pair of columns in ``axes``, in one pass.

    A column paired with itself gives its 1D histogram. A row counts toward each pair where both values are finite.
    """
    pairs = [
        {"x": x, "y": y} for x, y in combinations_with_replacement(range(len(axes)), 2)
    ]
    bins = F.array(*(axis.bin_of(name) for name, axis in axes.items())).cast(
        "array<int>"
    )
    counts = (
        df.select(bins.alias("bins"))
        .select("bins", F.inline(typed_literal(pairs, "array<struct<x: int, y: int>>")))
        .selectExpr("x", "y", "bins[x] AS bin_x", "bins[y] AS bin_y")
        .filter("bin_x IS NOT NULL AND bin_y IS NOT NULL")
        .groupBy("x", "y", "bin_x", "bin_y")
        .agg(F.count("*").alias("frequency"))
    )
    names = typed_literal(list(axes), "array<string>")
    return counts.select(
        names[F.col("x")].alias("column_x"), names[F.col("y")].alias("column_y"), "*"
    ).drop("x", "y")


def facet_grid(
    df: DataFrame, facet: str, x: str, y: str, shade: str, bins: int
) -> DataFrame:
    """Compute ``row_count`` and ``mean_shade`` for each non-empty (``x``, ``y``) bin, grouped by ``facet``.

    All facets share the same axes. Rows with a null facet or without finite ``x`` and ``y`` are excluded.
    """
    valid_df = df.filter(column(facet).isNotNull() & all_finite([x, y]))
    axes = fit_axes(valid_df, [x, y], bins)
    bin_x, bin_y = (
        axes.get(name, Axis(0.0, 0.0, bins)).bin_of(name) for name in (x, y)
    )
    return valid_df.groupBy(
        column(facet), bin_x.alias("bin_x"), bin_y.alias("bin_y")
    ).agg(
        F.count("*").alias("row_count"),
        F.avg(finite_or_null(shade)).alias("mean_shade"),
    )


def box_stats(
    df: DataFrame, group: str, value: str, multiplier: float = IQR_MULTIPLIER
) -> tuple[DataFrame, DataFrame]:
    """Return per-group box plot statistics for ``value``, and each outlier ``value`` with its ``count``.

    Quartiles are exact. The whiskers are the minimum and maximum values within the IQR fences (inclusive).
    """
    ranked = rank_within_groups(df, group, value)
    quartiles = ("q1", "median", "q3")
    quartiles_df = ranked.groupBy("group").agg(
        *(ranked_quantile(p).alias(name) for name, p in zip(quartiles, QUARTILES))
    )
    joined = lookup_join(ranked, quartiles_df, "group")
    group_col = F.col("group").alias(group)
    is_inlier = F.col("value").between(
        *fence_bounds(F.col("q1"), F.col("q3"), multiplier)
    )
    stats_df = joined.groupBy(group_col, "value_count", *quartiles).agg(
        F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
        F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
        F.sum(F.when(is_inlier, 0).otherwise(F.col("count"))).alias("outlier_count"),
    )
    return stats_df, joined.filter(~is_inlier).select(group_col, "value", "count")


def _auto_bin_count(summary: NumberSummary) -> int:
    """Return the Freedman-Diaconis bin count, clamped between Sturges' rule and twice the square-root rule."""
    iqr = summary.quantiles[0.75] - summary.quantiles[0.25]
    value_range = summary.maximum - summary.minimum
    freedman_diaconis = (
        value_range * math.cbrt(summary.count) / (2 * iqr) if iqr else math.inf
    )
    return math.ceil(
        max(
            math.log2(summary.count) + 1,
            min(freedman_diaconis, 2 * math.sqrt(summary.count)),
        )
    )
