"""Linear least squares. Covariances are computed in one pass and reused to fit any number of models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import (
    ColumnNames,
    as_list,
    column,
    quoted,
    require_columns,
)
from tabsift.functions.values import all_finite, finite_or_null

# A linear combination of standardised features is treated as constant below this fraction of the largest variance.
RANK_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearModel:
    """A linear model: ``baseline`` (the target mean) plus each slope times its mean-centred feature."""

    baseline: float | None
    means: Mapping[str, float]
    slopes: Mapping[str, float]

    def prediction(self) -> Column:
        """Return the prediction expression, which is null if a feature is not finite or there were no training rows."""
        terms = (
            slope * (finite_or_null(name) - self.means[name])
            for name, slope in self.slopes.items()
        )
        return sum(terms, F.lit(self.baseline).cast("double"))


@dataclass(frozen=True, eq=False)
class Moments:
    """Sufficient statistics for least squares. Adding two instances gives the moments of their combined rows."""

    names: Sequence[str]
    rows: int
    means: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    covariances: np.ndarray

    @staticmethod
    def measures(names: Sequence[str]) -> list[Column]:
        """Build the aggregate expressions whose results are passed to :meth:`of`."""
        values = [f"DOUBLE({quoted(name)})" for name in names]
        agg_exprs = [
            [f"{agg_func}({value})" for value in values]
            for agg_func in ("avg", "min", "max")
        ]
        agg_exprs.append(
            [
                f"covar_pop({x}, {y})"
                for x, y in combinations_with_replacement(values, 2)
            ]
        )
        return [
            F.count("*"),
            *(F.expr(f"array({', '.join(exprs)})") for exprs in agg_exprs),
        ]

    @classmethod
    def of(cls, names: Sequence[str], stats: Sequence) -> "Moments":
        """Build moments from the aggregated statistics of at least one row."""
        row_count, means, mins, maxs, pair_covariances = stats
        upper_indices = np.triu_indices(len(names))
        covariances = np.zeros((len(names), len(names)))
        covariances[upper_indices] = covariances[upper_indices[::-1]] = pair_covariances
        return cls(
            names,
            row_count,
            np.array(means),
            np.array(mins),
            np.array(maxs),
            covariances,
        )

    def __add__(self, other: "Moments") -> "Moments":
        row_count = self.rows + other.rows
        delta = other.means - self.means
        self_weight = self.rows / row_count
        other_weight = other.rows / row_count
        covariances = (
            self_weight * self.covariances
            + other_weight * other.covariances
            + self_weight * other_weight * np.outer(delta, delta)
        )
        mins = np.minimum(self.lows, other.lows)
        maxs = np.maximum(self.highs, other.highs)
        return Moments(
            self.names,
            row_count,
            self.means + other_weight * delta,
            mins,
            maxs,
            covariances,
        )

    def fit(self, target: str, features: Sequence[str]) -> LinearModel:
        """Fit a model with an intercept. Constant features are dropped, and collinear features share their weight."""
        target_idx = self.names.index(target)
        feature_indices = [
            idx
            for idx in map(self.names.index, features)
            if self.lows[idx] < self.highs[idx]
        ]
        stddevs = np.sqrt(self.covariances[feature_indices, feature_indices])
        correlations = self.covariances[
            np.ix_(feature_indices, feature_indices)
        ] / np.outer(stddevs, stddevs)
        slopes = (
            np.linalg.pinv(correlations, RANK_TOLERANCE)
            @ (self.covariances[target_idx, feature_indices] / stddevs)
            / stddevs
        )
        feature_names = [self.names[idx] for idx in feature_indices]
        means = dict(zip(feature_names, self.means[feature_indices].tolist()))
        return LinearModel(
            float(self.means[target_idx]),
            means,
            dict(zip(feature_names, slopes.tolist())),
        )


def fit_linear_models(
    df: DataFrame, target: str, feature_sets: Sequence[Sequence[str]]
) -> list[LinearModel]:
    """Fit one model per feature set on rows where the target and every set's features are finite; see :meth:`Moments.fit`."""
    names = require_columns(
        df,
        dict.fromkeys(
            [target, *(name for features in feature_sets for name in features)]
        ),
    )
    stats = df.filter(all_finite(names)).agg(*Moments.measures(names)).first()
    if not stats[0]:
        return [LinearModel(None, {}, {})] * len(feature_sets)
    moments = Moments.of(names, stats)
    return [moments.fit(target, features) for features in feature_sets]


def root_mean_squared_errors(
    df: DataFrame, target: str, predictions: ColumnNames, group_by: ColumnNames
) -> DataFrame:
    """Compute ``row_count`` and each prediction's RMSE, as ``<prediction>_rmse``, grouped by ``group_by``."""
    squared_errors = {
        name: (column(name) - column(target)) ** 2 for name in as_list(predictions)
    }
    rmse_exprs = [
        F.sqrt(F.avg(squared_error)).alias(f"{name}_rmse")
        for name, squared_error in squared_errors.items()
    ]
    return df.groupBy(*map(column, as_list(group_by))).agg(
        F.count("*").alias("row_count"), *rmse_exprs
    )
