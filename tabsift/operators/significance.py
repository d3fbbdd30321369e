"""Significance tests for whether a column's distribution differs between groups, such as clusters."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsift.functions.names import column
from tabsift.operators.ordering import running_total
from tabsift.operators.quantiles import count_group_values
from tabsift.runtime import collect_bounded, stage

# The grouping column must have low cardinality; the compared column may have any cardinality.
MAX_GROUPS = 1000


@dataclass(frozen=True)
class SignificanceResult:
    """The result of a test with sample size ``rows``. The statistics are None when the test is undefined."""

    rows: int
    statistic: float | None = None
    degrees_of_freedom: int | None = None

    @property
    def p_value(self) -> float | None:
        """The probability of a statistic at least this large under the null hypothesis of no group difference."""
        return (
            None
            if self.statistic is None
            else chi_square_p_value(self.statistic, self.degrees_of_freedom)
        )


def chi_square_p_value(statistic: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square upper-tail probability using the finite series for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half_statistic = statistic / 2
    is_odd = degrees_of_freedom % 2
    exponents = (i + is_odd / 2 for i in range(degrees_of_freedom // 2))
    series = math.fsum(
        math.exp(
            exponent * math.log(half_statistic)
            - half_statistic
            - math.lgamma(exponent + 1)
        )
        for exponent in exponents
    )
    return min(1.0, series + (math.erfc(math.sqrt(half_statistic)) if is_odd else 0.0))


def contingency_table(
    df: DataFrame, group_col: str, category_col: str, max_groups: int = MAX_GROUPS
) -> DataFrame:
    """Compute ``observed`` and ``expected`` counts for every group and category present, including empty cells.

    Rows with a null in either column are excluded. The output has one row per category and group, so
    exceeding ``max_groups`` raises an error.
    """
    non_null_df = df.filter(
        column(group_col).isNotNull() & column(category_col).isNotNull()
    )
    counts_df = stage(
        non_null_df.groupBy(
            column(group_col).alias("group"), column(category_col).alias("category")
        ).count()
    )
    group_totals = collect_bounded(
        counts_df.groupBy("group").agg(F.sum("count")),
        max_groups,
        f"groups in {group_col!r}",
    )
    row_count = sum(total for _, total in group_totals)
    group_shares = F.create_map(
        *(
            F.lit(item)
            for group, total in group_totals
            for item in (group, total / row_count)
        )
    )
    group_shares = group_shares.cast(
        f"map<{counts_df.schema['group'].dataType.simpleString()}, double>"
    )
    category_counts_df = counts_df.groupBy("category").agg(
        F.map_from_entries(F.collect_list(F.struct("group", "count"))).alias("counts"),
        F.sum("count").alias("total"),
    )
    return category_counts_df.select(
        "*", F.explode(group_shares).alias("group", "share")
    ).select(
        F.col("group").alias(group_col),
        F.col("category").alias(category_col),
        F.coalesce(F.try_element_at("counts", "group"), F.lit(0)).alias("observed"),
        (F.col("total") * F.col("share")).alias("expected"),
    )


def chi_square_test(contingency_df: DataFrame) -> SignificanceResult:
    """Run Pearson's test of independence on a :func:`contingency_table`, without continuity correction."""
    cell_term = (F.col("observed") - F.col("expected")) ** 2 / F.col("expected")
    group_stats = (
        contingency_df.groupBy(column(contingency_df.columns[0]))
        .agg(F.sum("observed"), F.sum(cell_term), F.count("*"))
        .collect()
    )
    row_count = sum(observed for _, observed, _, _ in group_stats)
    category_count = group_stats[0][-1] if group_stats else 0
    if min(len(group_stats), category_count) < 2:
        return SignificanceResult(row_count)
    return SignificanceResult(
        row_count,
        math.fsum(term for _, _, term, _ in group_stats),
        (len(group_stats) - 1) * (category_count - 1),
    )


def kruskal_wallis_test(
    df: DataFrame, group_col: str, value_col: str, max_groups: int = MAX_GROUPS
) -> tuple[SignificanceResult, list[tuple]]:
    """Run the tie-corrected Kruskal-Wallis test of whether ``value_col`` has the same distribution in all groups.

    Also returns (group, row count, mean rank) for each group, so exceeding ``max_groups`` raises an error.
    Rows with a missing group or value are excluded.
    """
    cumulative_df = running_total(
        count_group_values(df, group_col, value_col),
        ["value", "group"],
        "count",
        "through",
    )
    value_window = Window.partitionBy("value")
    ranked_df = cumulative_df.withColumn(
        "ties", F.sum("count").over(value_window)
    ).withColumn("rank", F.max("through").over(value_window) - (F.col("ties") - 1) / 2)
    group_stats_df = ranked_df.groupBy("group").agg(
        F.sum("count").alias("rows"),
        (F.sum(F.col("count") * F.col("rank")) / F.sum("count")).alias("mean_rank"),
        # Summed over rows, t^2 - 1 gives the usual sum of t^3 - t over tied values.
        F.sum(F.col("count") * (F.pow("ties", 2) - 1)).alias("tie_term"),
        F.max("ties").alias("largest_tie"),
    )
    groups = sorted(
        collect_bounded(group_stats_df, max_groups, f"groups in {group_col!r}")
    )
    mean_ranks = [(g.group, g.rows, g.mean_rank) for g in groups]
    row_count = sum(g.rows for g in groups)
    if len(groups) < 2 or groups[0].largest_tie == row_count:
        return SignificanceResult(row_count), mean_ranks
    h_statistic = (
        12
        / (row_count * (row_count + 1))
        * math.fsum(g.rows * (g.mean_rank - (row_count + 1) / 2) ** 2 for g in groups)
    )
    tie_correction = 1 - math.fsum(g.tie_term for g in groups) / (
        row_count**3 - row_count
    )
    return (
        SignificanceResult(row_count, h_statistic / tie_correction, len(groups) - 1),
        mean_ranks,
    )
