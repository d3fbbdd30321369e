"""Min-max scaling: (value - minimum) / (maximum - minimum).

Ranges are computed from finite values only, and a zero-width range uses a divisor of 1. Results are
not clipped, and non-finite values become null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.names import ColumnNames, column, require_columns
from tabsift.functions.values import finite_or_null
from tabsift.operators.columns import resolve_columns_or_numeric
from tabsift.operators.joins import lookup_join
from tabsift.sources import filesystem

SCALED = "_scaled"


@dataclass(frozen=True)
class MinMaxScaler:
    """A scaler holding each fitted column's minimum and maximum, or None if the column had no finite values."""

    ranges: Mapping[str, Sequence[float] | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: ColumnNames | None = None) -> "MinMaxScaler":
        """Fit a scaler on ``columns``, defaulting to all numeric columns."""
        names = resolve_columns_or_numeric(df, columns)
        return cls._between(names, *df.agg(*_extremes(names)).first())

    @classmethod
    def fit_per_group(
        cls, df: DataFrame, group_col: str, groups: Sequence, columns: ColumnNames
    ) -> list["MinMaxScaler"]:
        """Fit a scaler for each of a few known ``groups`` in one pass. For many groups, see :func:`scale_within_groups`."""
        names = require_columns(df, columns)
        rows = (
            df.filter(column(group_col).isin(*groups))
            .groupBy(column(group_col))
            .agg(*_extremes(names))
            .collect()
        )
        scalers = {group: cls._between(names, mins, maxs) for group, mins, maxs in rows}
        return [scalers.get(group, cls(dict.fromkeys(names))) for group in groups]

    @classmethod
    def _between(
        cls, names: Sequence[str], mins: Sequence, maxs: Sequence
    ) -> "MinMaxScaler":
        return cls(
            {
                name: None if low is None else [low, high]
                for name, low, high in zip(names, mins, maxs)
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MinMaxScaler":
        """Load a scaler written by :meth:`save`."""
        return cls(filesystem.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the ranges as JSON."""
        filesystem.write_json(spark, path, self.ranges)

    @property
    def factors(self) -> list[float]:
        """Per-column scale factors. Passing them as k-means ``scales`` is equivalent to scaling the data."""
        return [1 / self.divisor(name) for name in self.ranges]

    def divisor(self, name: str) -> float:
        """Return the width of a column's range, or 1 if the width is zero or undefined."""
        low, high = self.ranges[name] or (0.0, 0.0)
        return (high - low) or 1.0

    def scale_value(self, name: str, value):
        """Scale a number or expression using the fitted range of the column ``name``."""
        return (value - self.ranges[name][0]) / self.divisor(name)

    def scaled(self, name: str) -> Column:
        """Return the scaling expression for a fitted column."""
        return (
            F.lit(None).cast("double")
            if self.ranges[name] is None
            else self.scale_value(name, finite_or_null(name))
        )

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace the fitted columns with scaled values, or add new columns if ``suffix`` is given."""
        return df.withColumns(
            {name + suffix: self.scaled(name) for name in self.ranges}
        )


def scale_within_groups(
    df: DataFrame, group_col: str, columns: ColumnNames | None = None, suffix: str = ""
) -> DataFrame:
    """Min-max scale columns within each group, for any number of groups.

    Scaled values replace the originals, or go in new columns if ``suffix`` is given. A null group key yields null.
    """
    names = [
        name for name in resolve_columns_or_numeric(df, columns) if name != group_col
    ]
    with_ranges_df = lookup_join(
        df, df.groupBy(column(group_col)).agg(*_extremes(names)), group_col, "left"
    )
    scaled_exprs = {}
    for idx, name in enumerate(names):
        low = F.col("_lows")[idx]
        high = F.col("_highs")[idx]
        scaled_exprs[name + suffix] = (finite_or_null(name) - low) / F.when(
            high > low, high - low
        ).otherwise(1.0)
    return with_ranges_df.withColumns(scaled_exprs).drop("_lows", "_highs")


def _extremes(names: Sequence[str]) -> list[Column]:
    mins, maxs = (
        F.array(*(agg_func(finite_or_null(name)) for name in names))
        for agg_func in (F.min, F.max)
    )
    return [mins.alias("_lows"), maxs.alias("_highs")]
