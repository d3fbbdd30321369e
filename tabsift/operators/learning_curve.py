"""Cross-validated learning curves for a linear model, in two passes for any number of folds and training sizes.

Folds and training sets consist of contiguous row ranges, so their boundaries split the table into a few segments.
The first pass computes the moments of each segment, and each model is fitted from the pooled moments of its
training segments. The second pass sums the squared residuals of all models, which stays numerically accurate
even for a perfect fit.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import add
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import ColumnNames, as_list, column, require_columns
from tabsift.functions.values import all_finite, typed_literal
from tabsift.operators.copies import DUPLICATE_INDEX, with_duplicate_index
from tabsift.operators.ordering import running_total
from tabsift.operators.regression import LinearModel, Moments
from tabsift.runtime import create_small_dataframe, stage

FOLDS = 5
# Five training sizes, evenly spaced from 10% to 100% of the available rows.
TRAIN_PERMILLES = (100, 325, 550, 775, 1000)
ERRORS = ("train_rmse", "holdout_rmse", "baseline_rmse")

_SCHEMA = ", ".join(
    [
        "fold int, train_permille int, train_rows bigint, holdout_rows bigint",
        *(f"{name} double" for name in ERRORS),
    ]
)


class _FoldSpec(NamedTuple):
    """The split for one model: its holdout row indices and the number of remaining rows used for training."""

    fold: int
    permille: int
    train_rows: int
    holdout: range

    @property
    def train_end(self) -> int:
        return self.train_rows + (
            len(self.holdout) if self.train_rows > self.holdout.start else 0
        )

    def trains_on(self, row_index: int) -> bool:
        return row_index < self.train_end and row_index not in self.holdout


def learning_curve(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    order: ColumnNames,
    folds: int = FOLDS,
    train_permilles: Sequence[int] = TRAIN_PERMILLES,
) -> DataFrame:
    """Compute row counts and the training, holdout and baseline RMSE for each fold and training size.

    Rows with a finite target and features, including duplicates, are sorted by ``order`` and split into contiguous
    folds, with any remainder going to the first folds. Each least-squares model is trained on the first
    ``train_permille`` thousandths (rounded up) of the rows outside its fold. The baseline predicts the training
    mean. The result is empty if there are fewer rows than folds.
    """
    if folds < 2 or not all(0 < permille <= 1000 for permille in train_permilles):
        raise ValueError(
            "Give at least two folds, and training sizes from 1 to 1000 thousandths"
        )
    names = require_columns(df, [target, *features])
    value_cols = [f"value{i}" for i in range(len(names))]
    double_cols = (
        column(name).cast("double").alias(alias)
        for name, alias in zip(names, value_cols, strict=True)
    )
    valid_df = df.filter(all_finite(names)).select(
        F.struct(*map(column, as_list(order))).alias("order"), *double_cols
    )
    indexed_df = with_duplicate_index(valid_df).withColumn("one", F.lit(1))
    ranked_df = stage(
        running_total(
            indexed_df, ["order", *value_cols, DUPLICATE_INDEX], "one", "rank"
        ).select("rank", *value_cols)
    )
    if not (specs := _build_fold_specs(ranked_df.count(), folds, train_permilles)):
        return create_small_dataframe(df.sparkSession, [], _SCHEMA)

    # Each segment is identified by the index of its first row.
    starts = sorted(
        {bound for spec in specs for bound in (spec.holdout.start, spec.train_end)}
    )
    segment = F.coalesce(
        *(F.when(F.col("rank") > start, start) for start in reversed(starts))
    )
    ranked_df = ranked_df.withColumn("segment", segment)
    segment_stats = sorted(
        ranked_df.groupBy("segment").agg(*Moments.measures(value_cols)).collect()
    )
    moments = {start: Moments.of(value_cols, stats) for start, *stats in segment_stats}
    pooled_moments = (
        reduce(add, (moments[start] for start in filter(spec.trains_on, moments)))
        for spec in specs
    )
    sse = _sum_squared_residuals(
        ranked_df,
        value_cols,
        [pooled.fit(value_cols[0], value_cols[1:]) for pooled in pooled_moments],
    )

    def build_result_row(model_index: int, spec: _FoldSpec) -> tuple:
        train_sse = [
            sse[model_index, start].model for start in filter(spec.trains_on, moments)
        ]
        holdout_sse = [
            sse[model_index, start] for start in moments if start in spec.holdout
        ]
        mse_values = [math.fsum(train_sse) / spec.train_rows]
        mse_values += [
            math.fsum(row[field] for row in holdout_sse) / len(spec.holdout)
            for field in ("model", "baseline")
        ]
        return (
            spec.fold,
            spec.permille,
            spec.train_rows,
            len(spec.holdout),
            *map(math.sqrt, mse_values),
        )

    return create_small_dataframe(
        df.sparkSession,
        [build_result_row(*indexed_spec) for indexed_spec in enumerate(specs)],
        _SCHEMA,
    )


def mean_over_folds(curve: DataFrame) -> DataFrame:
    """Average the training row count and each RMSE of a :func:`learning_curve` across folds, per training size."""
    return curve.groupBy("train_permille").agg(
        *(F.avg(name).alias(name) for name in ("train_rows", *ERRORS))
    )


def _build_fold_specs(
    num_rows: int, folds: int, train_permilles: Sequence[int]
) -> list[_FoldSpec]:
    fold_size, remainder = divmod(num_rows, folds)
    bounds = (
        pairwise(fold * fold_size + min(fold, remainder) for fold in range(folds + 1))
        if fold_size
        else ()
    )
    return [
        _FoldSpec(
            fold,
            permille,
            ((num_rows - (end - start)) * permille + 999) // 1000,
            range(start, end),
        )
        for fold, (start, end) in enumerate(bounds, 1)
        for permille in train_permilles
    ]


def _sum_squared_residuals(
    df: DataFrame, value_cols: Sequence[str], models: Sequence[LinearModel]
) -> dict:
    """Return the sum of squared errors (SSE) of each ``model`` and its ``baseline``, keyed by (model index, segment)."""
    target, *features = value_cols
    model_params = [
        [
            model.baseline,
            *(
                params.get(name, 0.0)
                for name in features
                for params in (model.slopes, model.means)
            ),
        ]
        for model in models
    ]
    exploded_df = df.select(
        "*",
        F.posexplode(typed_literal(model_params, "array<array<double>>")).alias(
            "number", "figures"
        ),
    )
    feature_terms = (
        f"figures[{2 * i + 1}] * ({name} - figures[{2 * i + 2}])"
        for i, name in enumerate(features)
    )
    baseline_residual = f"{target} - figures[0]"
    sse_df = exploded_df.groupBy("number", "segment").agg(
        F.expr(
            f"sum(pow({' - '.join([baseline_residual, *feature_terms])}, 2)) AS model"
        ),
        F.expr(f"sum(pow({baseline_residual}, 2)) AS baseline"),
    )
    return {(row.number, row.segment): row for row in sse_df.collect()}
