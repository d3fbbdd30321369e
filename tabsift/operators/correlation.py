"""Pearson and exact Spearman correlations for all column pairs, using pairwise-complete rows."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import ColumnNames
from tabsift.functions.values import typed_literal, finite_or_null
from tabsift.operators.columns import resolve_columns_or_numeric
from tabsift.operators.joins import lookup_join
from tabsift.operators.ordering import running_totals
from tabsift.runtime import create_small_dataframe, stage


def correlations(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Return ``column_x``, ``column_y``, ``pair_count``, ``linear_correlation`` and ``rank_correlation`` per pair.

    Ranks are computed over pairwise-complete rows, and ties get their mean rank. Both correlations are null
    if either column is constant on those rows. All pairs share one sort of the distinct values and one join.
    """
    names = resolve_columns_or_numeric(df, columns)
    pairs = list(combinations(range(len(names)), 2))
    paired_df = _ranked_rows(df, names).select(
        F.inline(
            typed_literal(
                [{"x": x, "y": y} for x, y in pairs], "array<struct<x: int, y: int>>"
            )
        ),
        "cells",
    )
    paired_df = paired_df.selectExpr(
        *("x", "y", "cells[x].value AS value_x", "cells[y].value AS value_y"),
        *("cells[x].ranks[y] AS rank_x", "cells[y].ranks[x] AS rank_y"),
    )
    stats_df = (
        paired_df.dropna()
        .groupBy("x", "y")
        .agg(
            F.count("*").alias("pair_count"),
            _pearson("value_x", "value_y").alias("linear_correlation"),
            _pearson("rank_x", "rank_y").alias("rank_correlation"),
        )
    )
    pair_rows = [(x, y, names[x], names[y]) for x, y in pairs]
    all_pairs_df = create_small_dataframe(
        df.sparkSession, pair_rows, "x int, y int, column_x string, column_y string"
    )
    return (
        all_pairs_df.join(stats_df, ["x", "y"], "left")
        .fillna(0, "pair_count")
        .drop("x", "y")
    )


def _ranked_rows(df: DataFrame, names: list[str]) -> DataFrame:
    """Return each row as ``cells``, a map from column position to a finite ``value`` and its pairwise ``ranks``.

    Each column's ranks continue from the previous column's. This constant offset does not affect correlations.
    """
    # Adding zero turns -0.0 into 0.0.
    values = F.array(*(finite_or_null(name) + 0.0 for name in names)).cast(
        "array<double>"
    )
    indexed_df = stage(
        df.select(F.monotonically_increasing_id().alias("row"), values.alias("values"))
    )
    cells_df = indexed_df.select(
        "row", F.posexplode("values").alias("position", "value"), "values"
    ).dropna(subset="value")
    total_cols = {f"rows{i}": f"through{i}" for i in range(len(names))}
    counts = [
        F.count(F.col("values")[i]).alias(name) for i, name in enumerate(total_cols)
    ]
    totals_df = running_totals(
        stage(cells_df.groupBy("position", "value").agg(*counts)),
        ["position", "value"],
        total_cols,
    )
    mean_ranks = F.array(
        *(
            F.col(total_col) - F.col(count_col) / 2
            for count_col, total_col in total_cols.items()
        )
    )
    ranks_df = totals_df.select("position", "value", mean_ranks.alias("ranks"))
    ranked_cells_df = lookup_join(
        cells_df.drop("values"), ranks_df, ["position", "value"]
    )
    entries = F.collect_list(F.struct("position", F.struct("value", "ranks")))
    return (
        ranked_cells_df.repartition("row")
        .groupBy("row")
        .agg(F.map_from_entries(entries).alias("cells"))
    )


def _pearson(x: str, y: str) -> Column:
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        both_vary,
        F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation),
    )
