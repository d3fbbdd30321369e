"""Stratified random splits that scale to any number of strata of any size.

Quotas come from rounding cumulative counts across strata, so each stratum's rounding error is under one row and
the totals are exact. Within a stratum, the rows with the lowest random sort key (``ticket``) go to the test set.
To find the sort key at a split boundary, a stratum of s rows is counted in sqrt(s) buckets, and only the bucket
containing the boundary is sorted.
"""

from dataclasses import astuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsift.functions.draws import seeded_hash, random_uniform
from tabsift.functions.names import (
    ColumnNames,
    column,
    unique_column_name,
    require_columns,
)
from tabsift.functions.values import nan_to_null_sql
from tabsift.operators.copies import DUPLICATE_INDEX, with_duplicate_index
from tabsift.operators.joins import lookup_join
from tabsift.operators.ordering import running_total
from tabsift.operators.splitting import (
    DEFAULT_SEED,
    EXPLORATION_SPLIT,
    SPLIT,
    TEST,
    TRAIN,
    VALIDATE,
    HoldOutScheme,
    RetainScheme,
)
from tabsift.runtime import stage

STRATUM_SIZE = "stratum_size"


def assign_stratified_splits(
    df: DataFrame,
    by: ColumnNames,
    key: ColumnNames | None = None,
    scheme: HoldOutScheme | RetainScheme = EXPLORATION_SPLIT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``stratum_size`` and ``split`` columns, with overall split sizes that match ``scheme`` exactly.

    Each distinct combination of the ``by`` columns, including missing values, is a stratum. Test rows are allocated
    proportionally to each stratum, rounded down or up, and validation rows likewise from the remainder.
    ``key`` must be unique. If omitted, all columns plus a duplicate index form the key, which costs one shuffle.
    """
    if not all(0 <= fraction <= 1 for fraction in astuple(scheme)):
        raise ValueError(f"The shares of {scheme} must lie in [0, 1]")
    if key is None:
        indexed_df = with_duplicate_index(df)
        return assign_stratified_splits(
            indexed_df, by, indexed_df.columns, scheme, seed
        ).drop(DUPLICATE_INDEX)

    # Null struct fields compare equal, which makes the struct a null-safe join key.
    stratum = F.struct(
        *(
            F.expr(nan_to_null_sql(df.schema[name])).alias(name)
            for name in require_columns(df, by)
        )
    )
    key = require_columns(df, key)
    sort_key = F.struct(
        random_uniform(key, seed, "stratified").alias("draw"),
        F.struct(*map(column, key)).alias("key"),
    )
    sort_keys = df.select(stratum.alias("stratum"), sort_key.alias("ticket"))
    thresholds = stage(
        _find_stratum_thresholds(
            sort_keys, _compute_stratum_quotas(sort_keys, scheme, seed)
        )
    )
    if not thresholds.filter("parts_equals").isEmpty():
        raise ValueError(
            f"The key {key} is not unique; leave it out to split by whole rows"
        )

    stratum_col = unique_column_name("_stratum", df)
    rule_col = unique_column_name("_rule", df)
    rules = thresholds.select(
        F.col("stratum").alias(stratum_col),
        F.struct("size", TEST, VALIDATE).alias(rule_col),
    )
    split = (
        F.when(sort_key <= F.col(rule_col)[TEST], TEST)
        .when(sort_key <= F.col(rule_col)[VALIDATE], VALIDATE)
        .otherwise(TRAIN)
    )
    joined_df = lookup_join(df.withColumn(stratum_col, stratum), rules, stratum_col)
    return joined_df.withColumns(
        {STRATUM_SIZE: F.col(rule_col)["size"], SPLIT: split}
    ).drop(stratum_col, rule_col)


def _compute_stratum_quotas(
    sort_keys: DataFrame, scheme: HoldOutScheme | RetainScheme, seed: int
) -> DataFrame:
    """Return the ``size`` of each ``stratum`` and the ranks at which its test and validation splits end."""
    sizes = stage(sort_keys.groupBy("stratum").agg(F.count("*").alias("size")))
    total_rows = sizes.agg(F.sum("size")).first()[0] or 0
    test_size, validation_size = scheme.sizes(total_rows)

    def compute_holdout_counts(count: Column) -> tuple[Column, Column]:
        test_count = _mul_div_floor(count, test_size, total_rows)
        return test_count, test_count + _mul_div_floor(
            count - test_count, validation_size, total_rows - test_size
        )

    # Order the strata by a seeded hash to randomize which quotas round up.
    hashed_sizes = sizes.withColumn("order", seeded_hash("stratum", seed, "strata"))
    offsets = running_total(hashed_sizes, ["order", "stratum"], "size", "end")
    bounds = zip(
        (TEST, VALIDATE),
        compute_holdout_counts(F.col("end")),
        compute_holdout_counts(F.col("end") - F.col("size")),
        strict=True,
    )
    return stage(
        offsets.select(
            "stratum",
            "size",
            *((end - start).alias(name) for name, end, start in bounds),
        )
    )


def _mul_div_floor(count: Column, numerator: int, denominator: int) -> Column:
    """Compute ``floor(count * numerator / denominator)``, using decimals to avoid 64-bit overflow."""
    return F.call_function(
        "div",
        count.cast("decimal(19, 0)") * numerator,
        F.lit(max(denominator, 1)).cast("decimal(19, 0)"),
    )


def _find_stratum_thresholds(sort_keys: DataFrame, quotas: DataFrame) -> DataFrame:
    """Replace each cutoff rank in ``quotas`` with the sort key at that rank, or null for rank 0.

    ``parts_equals`` flags strata where a split boundary falls between duplicate sort keys.
    """
    bucketed_df = lookup_join(sort_keys, quotas, "stratum").withColumn(
        "range", F.expr("floor(ticket.draw * sqrt(size))")
    )
    bucket_counts = bucketed_df.groupBy("stratum", "range", TEST, VALIDATE).count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("range")
    ) - F.col("count")
    contains_cutoff = " OR ".join(
        f"{rank} - before BETWEEN 1 AND count" for rank in (TEST, VALIDATE)
    )
    cutoff_buckets = (
        bucket_counts.withColumn("before", bucket_offset)
        .filter(contains_cutoff)
        .select("stratum", "range", "before")
    )

    bucket_window = Window.partitionBy("stratum", "range").orderBy("ticket")
    ranked_df = lookup_join(
        bucketed_df, cutoff_buckets, ["stratum", "range"]
    ).withColumns(
        {
            "rank": F.col("before") + F.row_number().over(bucket_window),
            "next": F.lead("ticket").over(bucket_window),
        }
    )
    cutoffs_by_stratum = ranked_df.filter(f"rank IN ({TEST}, {VALIDATE})").groupBy(
        "stratum"
    )
    thresholds = cutoffs_by_stratum.agg(
        *(
            F.max(F.when(F.col("rank") == F.col(name), F.col("ticket"))).alias(name)
            for name in (TEST, VALIDATE)
        ),
        F.bool_or(F.col("ticket") == F.col("next")).alias("parts_equals"),
    )
    return quotas.select("stratum", "size").join(thresholds, "stratum", "left")
