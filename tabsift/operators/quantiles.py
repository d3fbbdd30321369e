"""Exact, linearly interpolated quantiles at any scale.

Spark's ``percentile`` collects all distinct values of a group in one task. This module computes
whole-column quantiles with a multi-pass selection algorithm instead. The first pass builds a histogram
on the values' leading bits, which is enough to resolve columns of small integer codes and counts. Each
later pass splits the interval containing a target rank into buckets and keeps the bucket containing that
rank. Only bucket counts are shuffled, all columns share each pass, and a trillion values take about
four passes.
"""

import math
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsift.functions.names import ColumnNames, column, quoted
from tabsift.functions.values import (
    all_finite,
    typed_literal,
    double_literal_sql,
    finite_sql,
)
from tabsift.operators.columns import resolve_columns_or_numeric
from tabsift.operators.joins import lookup_join
from tabsift.operators.ordering import running_total

QUARTILES = (0.25, 0.5, 0.75)
LEADING_BITS = 8
BUCKETS_PER_PASS = 65_536


@dataclass(frozen=True)
class NumberSummary:
    """Summary statistics of a column's finite values. Undefined statistics are None."""

    count: int = 0
    mean: float | None = None
    std: float | None = None
    minimum: float | None = None
    maximum: float | None = None
    quantiles: Mapping[float, float | None] = field(default_factory=dict)


class _RankInterval(NamedTuple):
    """A column's value range from ``low`` to ``high``, covering ranks ``first`` to ``last`` inclusive."""

    name: str
    low: float
    high: float
    first: int
    last: int

    def value_at(self, rank: int) -> float | None:
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.last else None


def unpivot_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per finite value, with ``position`` (the index in ``columns``) and ``value``."""
    values_sql = f"CAST(array({', '.join(map(finite_sql, columns))}) AS array<double>)"
    return df.selectExpr(f"posexplode_outer({values_sql}) AS (position, value)").filter(
        "value IS NOT NULL"
    )


class OrderStatistics:
    """Looks up the finite values of columns by rank. Construction runs one pass, which also computes ``summaries``."""

    def __init__(
        self, df: DataFrame, columns: Sequence[str], buckets: int = BUCKETS_PER_PASS
    ):
        self._df = df
        self._buckets = buckets
        bucket_summaries = _summarize_parts(df, columns, _round_to_leading_bits())
        self.summaries = {
            name: _merge_summaries(bucket_summaries[name]) for name in columns
        }
        self._intervals = {}
        for name in columns:
            cumulative_counts = accumulate(
                summary.count for summary in bucket_summaries[name]
            )
            self._intervals[name] = [
                _RankInterval(
                    name, summary.minimum, summary.maximum, end - summary.count, end - 1
                )
                for summary, end in zip(
                    bucket_summaries[name], cumulative_counts, strict=True
                )
            ]

    def values_at(
        self, targets: Iterable[tuple[str, int]]
    ) -> dict[tuple[str, int], float]:
        """Return the value for each (column, rank) pair in ``targets``. Ranks are 0-based."""
        pending = []
        for name, rank in sorted(set(targets)):
            intervals = self._intervals[name]
            pending.append(
                (
                    intervals[
                        bisect_left(intervals, rank, key=lambda interval: interval.last)
                    ],
                    rank,
                )
            )
        resolved = {}
        while pending:
            unresolved = defaultdict(list)
            for interval, rank in pending:
                if (value := interval.value_at(rank)) is None:
                    unresolved[interval].append(rank)
                else:
                    resolved[interval.name, rank] = value
            pending = (
                _refine_intervals(
                    self._rows_in(list(unresolved)), unresolved, self._buckets
                )
                if unresolved
                else []
            )
        return resolved

    def _rows_in(self, intervals: list[_RankInterval]) -> DataFrame:
        """Return a superset of the rows with a value in any interval. Filtering only pays off if it drops most rows."""
        selectivity = sum(
            (interval.last - interval.first + 1) / self.summaries[interval.name].count
            for interval in intervals
        )
        return (
            self._df.filter(_interval_filter_sql(intervals))
            if selectivity < 0.5
            else self._df
        )


def summarize_numbers(
    df: DataFrame,
    columns: ColumnNames | None = None,
    probabilities: Sequence[float] = (),
) -> dict[str, NumberSummary]:
    """Compute count, mean, sample standard deviation, min, max and exact quantiles (all numeric columns by default).

    The quantile for p is the value at the 0-based index p * (n - 1) of the sorted finite values,
    interpolated between adjacent values. Without ``probabilities`` this takes a single pass.
    """
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(f"Probabilities must lie in [0, 1], not {list(probabilities)}")
    names = resolve_columns_or_numeric(df, columns)
    if not probabilities:
        return {
            name: _merge_summaries(summaries)
            for name, summaries in _summarize_parts(df, names).items()
        }
    order_stats = OrderStatistics(df, names)
    counts = {
        name: summary.count
        for name, summary in order_stats.summaries.items()
        if summary.count
    }
    indices = {
        (name, p): p * (count - 1)
        for name, count in counts.items()
        for p in probabilities
    }
    adjacent_ranks = [
        (name, round_fn(index))
        for (name, _), index in indices.items()
        for round_fn in (math.floor, math.ceil)
    ]
    values = order_stats.values_at(adjacent_ranks)

    def compute_quantile(name: str, p: float) -> float | None:
        if (index := indices.get((name, p))) is None:
            return None
        return _interpolate(
            values[name, math.floor(index)], values[name, math.ceil(index)], index % 1
        )

    return {
        name: replace(
            summary, quantiles={p: compute_quantile(name, p) for p in probabilities}
        )
        for name, summary in order_stats.summaries.items()
    }


def count_group_values(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return ``group``, ``value`` and ``count`` for each observed pair of non-null group and finite value."""
    valid_df = df.filter(column(group_col).isNotNull() & all_finite([value_col]))
    return valid_df.groupBy(
        column(group_col).alias("group"),
        column(value_col).cast("double").alias("value"),
    ).count()


def rank_within_groups(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return the distinct finite values of each non-null group with their cumulative counts.

    Columns: ``group``, ``value``, ``count``, ``through`` (the number of values in the group less than or
    equal to this one) and ``value_count`` (the group total). Large groups are distributed across many tasks.
    """
    cumulative = running_total(
        count_group_values(df, group_col, value_col),
        ["group", "value"],
        "count",
        "through",
    )
    group_offsets = cumulative.groupBy("group").agg(
        F.min(F.col("through") - F.col("count")).alias("before"),
        F.sum("count").alias("value_count"),
    )
    return (
        lookup_join(cumulative, group_offsets, "group")
        .withColumn("through", F.col("through") - F.col("before"))
        .drop("before")
    )


def ranked_quantile(probability: float) -> Column:
    """Return an aggregate expression for the exact quantile of a group from :func:`rank_within_groups`."""
    index = probability * (F.col("value_count") - 1)
    lower = F.min(F.when(F.col("through") > F.floor(index), F.col("value")))
    upper = F.min(F.when(F.col("through") > F.ceil(index), F.col("value")))
    return lower + (upper - lower) * F.min(index - F.floor(index))


def _round_to_leading_bits() -> Column:
    """Round ``value`` to ``LEADING_BITS`` significant bits using Veltkamp splitting, which preserves order."""
    clamped = "greatest(least(value, 1e290), -1e290)"
    scaled = f"{clamped} * {2 ** (sys.float_info.mant_dig - LEADING_BITS) + 1}D"
    return F.expr(f"{scaled} - ({scaled} - {clamped})")


def _summarize_parts(
    df: DataFrame, columns: Sequence[str], *bucket_exprs: Column
) -> dict[str, list[NumberSummary]]:
    """Summarize each column's values grouped by ``bucket_exprs``, in ascending value order."""
    agg_exprs = [
        F.expr(f"{agg_name}(value)")
        for agg_name in ("count", "avg", "stddev_samp", "min", "max")
    ]
    rows = (
        unpivot_numeric(df, columns)
        .groupBy("position", *bucket_exprs)
        .agg(*agg_exprs)
        .collect()
        if columns
        else []
    )
    summaries = {name: [] for name in columns}
    for row in sorted(rows, key=lambda row: row[-1]):
        summaries[columns[row[0]]].append(NumberSummary(*row[-len(agg_exprs) :]))
    return summaries


def _merge_summaries(summaries: Sequence[NumberSummary]) -> NumberSummary:
    if len(summaries) <= 1:
        return summaries[0] if summaries else NumberSummary()
    count = sum(summary.count for summary in summaries)
    mean = sum(summary.count * summary.mean for summary in summaries) / count
    within_group = (
        math.sqrt(summary.count - 1) * (summary.std or 0.0) for summary in summaries
    )
    between_group = (
        math.sqrt(summary.count) * (summary.mean - mean) for summary in summaries
    )
    std = math.hypot(*within_group, *between_group) / math.sqrt(count - 1)
    return NumberSummary(count, mean, std, summaries[0].minimum, summaries[-1].maximum)


def _interpolate(lower: float, upper: float, fraction: float) -> float:
    if math.isinf(upper - lower):
        return lower * (1 - fraction) + upper * fraction
    return lower + (upper - lower) * fraction


def _interval_filter_sql(intervals: Sequence[_RankInterval]) -> str:
    """Build a SQL predicate for rows with a value in any interval, as a balanced OR tree to limit nesting depth."""
    if middle := len(intervals) // 2:
        return f"({_interval_filter_sql(intervals[:middle])}) OR ({_interval_filter_sql(intervals[middle:])})"
    name, low, high, *_ = intervals[0]
    return f"DOUBLE({quoted(name)}) >= {double_literal_sql(low)} AND DOUBLE({quoted(name)}) <= {double_literal_sql(high)}"


def _unpivot_by_interval(
    df: DataFrame, sorted_intervals: Sequence[_RankInterval]
) -> DataFrame:
    """Unpivot to one row per finite ``value``, with the ``position`` of the only interval that could contain it."""
    lower_bounds = {
        name: [interval.low for interval in group]
        for name, group in groupby(sorted_intervals, lambda interval: interval.name)
    }
    column_offset = typed_literal(
        list(accumulate(map(len, lower_bounds.values()), initial=0)), "array<int>"
    )[F.col("position")]
    column_bounds = typed_literal(list(lower_bounds.values()), "array<array<double>>")[
        F.col("position")
    ]
    indices = range(1, max(map(len, lower_bounds.values())))
    candidates = [
        F.when(F.get(column_bounds, i) <= F.col("value"), i) for i in reversed(indices)
    ]
    return unpivot_numeric(df, list(lower_bounds)).withColumn(
        "position", column_offset + F.coalesce(*candidates, F.lit(0))
    )


def _refine_intervals(
    df: DataFrame, unresolved: Mapping[_RankInterval, list[int]], buckets: int
) -> list[tuple[_RankInterval, int]]:
    """Run one pass that narrows each unresolved rank's interval to the bucket containing that rank."""
    unresolved = dict(sorted(unresolved.items()))
    intervals = list(unresolved)
    search_specs = [
        # Halve the values if the interval width would otherwise overflow.
        {
            **interval._asdict(),
            "ranks": ranks,
            "scale": 0.5 if math.isinf(interval.high - interval.low) else 1.0,
        }
        for interval, ranks in unresolved.items()
    ]
    search_spec = typed_literal(
        search_specs,
        "array<struct<low: double, high: double, scale: double, first: long, last: long, ranks: array<long>>>",
    )[F.col("position")]
    # Intervals with few values get one bucket per distinct value, which completes their search.
    bucket = F.expr(
        f"""IF(s.last - s.first < {buckets}, value,
               floor((value * s.scale - s.low * s.scale) / (s.high * s.scale - s.low * s.scale) * {buckets}))"""
    )
    window = Window.partitionBy("position").orderBy("low")
    matches = (
        _unpivot_by_interval(df, intervals)
        .withColumn("s", search_spec)
        .filter("value >= s.low AND value <= s.high")
        .groupBy("position", bucket)
        .agg(
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("count(*) AS size"),
        )
        .withColumns({"s": search_spec, "through": F.sum("size").over(window)})
        .selectExpr(
            "*", "s.first + through - size AS first", "s.first + through - 1 AS last"
        )
        .selectExpr(
            "position", "low", "high", "first", "last", "explode(s.ranks) AS rank"
        )
        .filter("rank >= first AND rank <= last")
        .collect()
    )
    if len(matches) != sum(map(len, unresolved.values())):
        raise RuntimeError(
            "The table changed between two passes; store a table that is not deterministic first"
        )
    return [
        (_RankInterval(intervals[position].name, *bounds), rank)
        for position, *bounds, rank in sorted(matches)
    ]
