"""Weighted categorical sampling from a table of any size, using Walker's alias method.

Each category is assigned one of n equally likely slots. A low-weight category fills only part of its slot, and
a high-weight category, its alias, fills the rest. Sampling is therefore a single equi-join on a uniformly
distributed key, which avoids skew even when one category has most of the weight.

The table is built with prefix sums instead of a loop (Hübschle-Schneider and Sanders, 2019). Cumulative
deficits (``gap``) of low-weight categories are aligned with cumulative surpluses of high-weight ones. Each deficit
is assigned to the surplus interval in which it starts. If it exceeds that surplus, the next covers the shortfall.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.draws import random_integer, random_uniform
from tabsift.functions.names import (
    ColumnNames,
    column,
    unique_column_name,
    require_columns,
)
from tabsift.operators.joins import lookup_join
from tabsift.operators.ordering import running_totals
from tabsift.runtime import stage
from tabsift.sources.parquet import write_table

# Weights are scaled to integers that sum to roughly this value, so that running totals are exact.
UNITS = 2**61


@dataclass(frozen=True)
class AliasTable:
    """Alias table with one row per ``slot`` from 1 to ``size``: its ``own`` category, ``own_share`` and ``alias``."""

    slots: DataFrame
    size: int

    @classmethod
    def fit(cls, weights: DataFrame, category: str, weight: str) -> "AliasTable":
        """Build a table that samples ``category`` in proportion to ``weight``, independent of input row order.

        Weights are additive per category, null is a valid category, and missing or zero weights are never sampled.
        """
        require_columns(weights, [category, weight])
        weight_expr = F.nanvl(column(weight).cast("double"), F.lit(0.0))
        nonzero = weights.select(
            column(category).alias("own"), weight_expr.alias("weight")
        ).filter("weight != 0")
        entries = stage(nonzero.groupBy("own", "weight").count())
        size, min_weight, max_weight = entries.agg(
            F.count("*"), F.min("weight"), F.max("weight")
        ).first()
        if not size or min_weight < 0 or max_weight == float("inf"):
            raise ValueError(
                "Weights must be finite and not negative, and at least one must be positive"
            )

        relative_weight = F.col("weight") / max_weight * F.col("count")
        # Sum as decimal because a sum of doubles depends on row order.
        total = float(
            entries.agg(F.sum(relative_weight.cast("decimal(38, 18)"))).first()[0]
        )
        units = F.greatest(F.floor(relative_weight / total * float(UNITS)), F.lit(1))
        capacity = UNITS // size
        amounts = {
            "gap": F.greatest(capacity - units, F.lit(0)),
            "surplus": F.greatest(units - capacity, F.lit(0)),
        }
        prefix_sums = running_totals(
            entries.withColumns({"one": F.lit(1), **amounts}),
            ["own", "weight"],
            {"one": "slot", "gap": "gap_end", "surplus": "surplus_end"},
        )
        return cls(stage(_assign_aliases(prefix_sums, capacity)), size)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AliasTable":
        """Load a table written by :meth:`save`."""
        slots = spark.read.parquet(path)
        return cls(slots, slots.count())

    def save(self, path: str) -> None:
        """Save the table as Parquet."""
        write_table(self.slots, path)

    def draw(
        self, df: DataFrame, key: ColumnNames, output: str, *, seed: int
    ) -> DataFrame:
        """Add a sampled category as ``output``. It depends only on the row's ``key``, ``seed`` and ``output``."""
        key = require_columns(df, key)
        slot = unique_column_name("_slot", df)
        entry = unique_column_name("_entry", df)
        with_slot = df.withColumn(
            slot,
            random_integer(key, 1, self.size + 1, seed=seed, purpose=f"{output}:slot"),
        )
        entries = self.slots.select(
            F.col("slot").alias(slot),
            F.struct("own", "own_share", "alias").alias(entry),
        )
        use_own_category = (
            random_uniform(key, seed, f"{output}:share") < F.col(entry)["own_share"]
        )
        category = F.when(use_own_category, F.col(entry)["own"]).otherwise(
            F.col(entry)["alias"]
        )
        return (
            lookup_join(with_slot, entries, slot)
            .withColumn(output, category)
            .drop(slot, entry)
        )

    def probabilities(self) -> DataFrame:
        """Return the sampling ``probability`` of each ``category``."""
        shares = self.slots.selectExpr(
            "stack(2, own, own_share, alias, 1 - own_share) AS (category, share)"
        )
        return (
            shares.filter("share > 0")
            .groupBy("category")
            .agg((F.sum("share") / self.size).alias("probability"))
        )


def _assign_aliases(prefix_sums: DataFrame, capacity: int) -> DataFrame:
    """Assign aliases by scanning deficit starts and surplus ends in order, counting exhausted surpluses."""
    boundary_sql = "IF(surplus > 0, surplus_end, gap_end - gap) AS mark"
    boundaries = prefix_sums.selectExpr(
        "*", boundary_sql, "surplus = 0 AS is_light", "INT(surplus > 0) AS ends"
    )
    cumulative = stage(
        running_totals(
            boundaries,
            ["mark", "is_light", "slot"],
            {"ends": "used_up", "gap": "filled"},
        )
    )
    donors = cumulative.filter("NOT is_light").selectExpr(
        "used_up - 1 AS used_up", "own AS alias", "true AS has_donor"
    )
    # Rounding can leave the last few units without a donor; they stay with their slot's own category.
    alias_units_sql = (
        "IF(has_donor, IF(is_light, gap, greatest(filled - surplus_end, 0)), 0)"
    )
    joined = lookup_join(cumulative, donors, "used_up", "left")
    return joined.selectExpr(
        "slot",
        "own",
        f"({capacity} - {alias_units_sql}) / {capacity} AS own_share",
        "alias",
    )
