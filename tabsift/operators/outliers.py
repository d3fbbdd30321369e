"""Outlier detection using interquartile range (IQR) fences."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import ColumnNames, quoted, require_distinct_names
from tabsift.functions.values import typed_literal, double_literal_sql
from tabsift.operators.quantiles import unpivot_numeric, summarize_numbers
from tabsift.runtime import create_small_dataframe

IQR_MULTIPLIER = 1.5
DISTANCE_SUFFIX = "_outliers"


def fence_bounds(q1, q3, multiplier: float = IQR_MULTIPLIER) -> tuple:
    """Return the lower and upper fences. The quartiles may be numbers or columns."""
    margin = multiplier * (q3 - q1)
    return q1 - margin, q3 + margin


@dataclass(frozen=True)
class Fences:
    """A column's quartiles and outlier fences. All fields are None if it had no finite values."""

    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(
        cls, q1: float | None, q3: float | None, multiplier: float = IQR_MULTIPLIER
    ) -> "Fences":
        """Create fences ``multiplier`` times the IQR below ``q1`` and above ``q3``."""
        return cls() if q1 is None else cls(q1, q3, *fence_bounds(q1, q3, multiplier))

    def contain(self, name: str) -> Column:
        """Check whether each value is strictly between the fences; null if it is null or the fences are undefined."""
        return F.expr(
            f"{quoted(name)} > {double_literal_sql(self.lower)} AND {quoted(name)} < {double_literal_sql(self.upper)}"
        )

    def distance_above(self, name: str) -> Column:
        """Return each value's distance above the upper fence, or 0 if not above it. Missing values give null."""
        value = f"DOUBLE({quoted(name)})"
        upper = double_literal_sql(self.upper)
        return F.expr(f"IF({value} <= {upper}, 0D, nanvl({value} - {upper}, NULL))")

    def verdict(self, name: str) -> Column:
        """Label each value 'kept' (strictly inside the fences), 'low', 'high', 'missing' or 'unscreened' (no fences)."""
        value = F.expr(f"nanvl(DOUBLE({quoted(name)}), NULL)")
        when_missing = F.when(value.isNull(), "missing")
        if self.upper is None:
            return when_missing.otherwise("unscreened")
        return (
            when_missing.when(value <= self.lower, "low")
            .when(value >= self.upper, "high")
            .otherwise("kept")
        )


def fit_fences(
    df: DataFrame,
    columns: ColumnNames | None = None,
    multiplier: float = IQR_MULTIPLIER,
) -> dict[str, Fences]:
    """Compute fences from the exact quartiles of ``columns`` (all numeric columns by default)."""
    summaries = summarize_numbers(df, columns, (0.25, 0.75))
    return {
        name: Fences.around(s.quantiles[0.25], s.quantiles[0.75], multiplier)
        for name, s in summaries.items()
    }


def fence_report(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Return one row per column in ``fences`` with the count of finite values strictly outside each fence."""
    bounds = typed_literal(
        [[f.lower, f.upper] for f in fences.values()], "array<array<double>>"
    )[F.col("position")]
    outlier_counts = (
        unpivot_numeric(df, list(fences))
        .groupBy("position")
        .agg(
            F.count_if(F.col("value") > bounds[1]).alias("rows_above"),
            F.count_if(F.col("value") < bounds[0]).alias("rows_below"),
        )
    )
    fences_df = create_small_dataframe(
        df.sparkSession,
        [
            (position, name, f.q1, f.q3, f.upper, f.lower)
            for position, (name, f) in enumerate(fences.items())
        ],
        "position int, column_name string, q1 double, q3 double, upper_bound double, lower_bound double",
    )
    return (
        fences_df.join(outlier_counts, "position", "left")
        .fillna(0, ["rows_above", "rows_below"])
        .drop("position")
    )


def drop_outliers(
    df: DataFrame, name: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Keep the rows strictly inside a column's fences. Missing values are dropped, and a zero IQR drops all rows."""
    return df.filter(fit_fences(df, name, multiplier)[name].contain(name))


def with_upper_outlier_distances(
    df: DataFrame,
    columns: ColumnNames | None = None,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Append ``<name>_outliers``, the distance above the upper fence, by default for every numeric column."""
    fences = fit_fences(df, columns, multiplier)
    distances = {
        name + DISTANCE_SUFFIX: fence.distance_above(name)
        for name, fence in fences.items()
    }
    require_distinct_names([*df.columns, *distances])
    return df.withColumns(distances)
