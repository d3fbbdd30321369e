"""Common operator pipelines for any table: cleaning, model preprocessing and segmentation."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.labels import recode
from tabsift.functions.names import (
    ColumnNames,
    as_list,
    column,
    require_columns,
    require_distinct_names,
)
from tabsift.operators.cleaning_audit import CleaningThresholds
from tabsift.operators.clustering import ClusterFit, KMeans
from tabsift.operators.columns import select_columns, split_features_and_target
from tabsift.operators.copies import deduplicate_with_counts
from tabsift.operators.encoding import MAX_LEVELS, OneHotEncoder
from tabsift.operators.missing import Completeness, drop_sparse_rows
from tabsift.operators.outliers import drop_outliers
from tabsift.operators.scaling import SCALED, MinMaxScaler
from tabsift.operators.splitting import (
    DEFAULT_SEED,
    MODELLING_SPLIT,
    SMALL_HOLDOUT_SPLIT,
    SPLIT,
    Split,
    is_train,
)
from tabsift.runtime import run_in_parallel, stage


@dataclass(frozen=True)
class CleanedTable:
    """The filtered ``rows`` with all their columns, plus the names of the columns to include in the output."""

    rows: DataFrame
    kept_columns: Sequence[str]
    indicators: Sequence[str]

    def table(self, *extra_columns: str) -> DataFrame:
        """Return the cleaned table with any ``extra_columns`` prepended."""
        return select_columns(
            self.rows, [*extra_columns, *self.kept_columns, *self.indicators]
        )


def clean_table(
    df: DataFrame,
    outlier_col: str,
    code_labels: Mapping[str, Mapping] | None = None,
    unwanted: ColumnNames = (),
    thresholds: CleaningThresholds = CleaningThresholds(),
) -> CleanedTable:
    """Drop outliers in ``outlier_col``, then sparse columns, then sparse rows. Nothing is imputed.

    Args:
        code_labels: A code-to-label mapping per coded column. Labels replace the codes, and every label
            but the first in sorted order gets a lowercase indicator column ``<column>_<label>``.
        unwanted: Columns that take part in the sparsity checks but are excluded from the output.
        thresholds: Thresholds for outliers, sparse columns and sparse rows.
    """
    unwanted = require_columns(df, unwanted)
    code_labels = code_labels or {}
    inliers_df = drop_outliers(df, outlier_col, thresholds.multiplier)
    dense_columns = Completeness.measure(inliers_df).dense_columns(
        thresholds.column_share
    )
    encoder = OneHotEncoder(
        {name: sorted(set(labels.values())) for name, labels in code_labels.items()}
    )
    indicators = [f"{name}_{level}".lower() for name, level in encoder.indicators]
    require_distinct_names([*df.columns, *indicators])
    cleaned_df = (
        drop_sparse_rows(inliers_df, thresholds.row_share, dense_columns)
        .withColumns(
            {name: recode(column(name), labels) for name, labels in code_labels.items()}
        )
        .withColumns(dict(zip(indicators, encoder.indicator_values(), strict=True)))
    )
    return CleanedTable(
        cleaned_df, [name for name in dense_columns if name not in unwanted], indicators
    )


class Scaling(Enum):
    """Strategy for fitting and applying the scaler. Only ``ON_TRAIN`` keeps the three splits comparable."""

    ON_TRAIN = "train's ranges scale all splits"
    PER_SPLIT = "each split is scaled by its own ranges"
    TRAIN_ONLY = "train is scaled and the other splits keep their values"


@dataclass(frozen=True)
class ModellingTable:
    """The ``encoded`` rows, with indicator and ``split`` columns, plus scaling expressions for selected columns."""

    encoded: DataFrame
    key: Sequence[str]
    scaled_values: Mapping[str, Column]
    encoder: OneHotEncoder
    split: Split

    @property
    def rows(self) -> DataFrame:
        """The table with ``<name>_scaled`` columns alongside the originals."""
        return self.encoded.withColumns(
            {name + SCALED: value for name, value in self.scaled_values.items()}
        )

    def unscaled(self) -> DataFrame:
        """Return the encoded and split table in its original units."""
        return self.encoded

    def scaled(self) -> DataFrame:
        """Return the table with scaled values replacing the originals."""
        return self.encoded.withColumns(dict(self.scaled_values))

    def shapes(self) -> DataFrame:
        """Return the row and column counts of each split."""
        return self.split.shapes(self.encoded)

    def features_and_target(self, target: str) -> tuple[DataFrame, DataFrame]:
        """Return the scaled features X and the unscaled target y, both with the key and ``split`` columns."""
        x, _ = split_features_and_target(self.scaled(), target, [*self.key, SPLIT])
        _, y = split_features_and_target(self.unscaled(), target, [*self.key, SPLIT])
        return x, y


def prepare_for_modelling(
    df: DataFrame,
    key: ColumnNames,
    scale_columns: ColumnNames,
    scaling: Scaling = Scaling.ON_TRAIN,
    seed: int = DEFAULT_SEED,
    max_levels: int = MAX_LEVELS,
) -> ModellingTable:
    """One-hot encode string columns, split into train/validate/test, and min-max scale ``scale_columns``.

    The encoder is fitted on all rows so that every split has the same schema. Each level becomes a
    column, so exceeding ``max_levels`` raises an error.
    """
    key, scale_columns = as_list(key), require_columns(df, scale_columns)
    fit_encoder = partial(OneHotEncoder.fit, df.drop(*key), max_levels=max_levels)
    encoder, split = run_in_parallel(
        df.sparkSession,
        [fit_encoder, partial(Split.fit, df, key, MODELLING_SPLIT, seed)],
    )
    split_df = split.assign(df)
    if scaling is Scaling.PER_SPLIT:
        scalers = dict(
            zip(
                split.sizes,
                MinMaxScaler.fit_per_group(
                    split_df, SPLIT, list(split.sizes), scale_columns
                ),
            )
        )
        scaled_exprs = {
            name: recode(
                F.col(SPLIT),
                {
                    split_name: scalers[split_name].scaled(name)
                    for split_name in scalers
                },
            )
            for name in scale_columns
        }
    else:
        scaler = MinMaxScaler.fit(split_df.filter(is_train()), scale_columns)
        should_scale = is_train() | F.lit(scaling is Scaling.ON_TRAIN)
        scaled_exprs = {
            name: F.when(should_scale, scaler.scaled(name)).otherwise(column(name))
            for name in scale_columns
        }
    return ModellingTable(
        encoder.append(split_df, reserved=[name + SCALED for name in scale_columns]),
        key,
        scaled_exprs,
        encoder,
        split,
    )


@dataclass(frozen=True)
class Segmentation:
    """The ``rows`` with their ``split``, plus the scaler and the clustering for each k, fitted on the training set."""

    rows: DataFrame
    split: Split
    scaler: MinMaxScaler
    fits: Mapping[int, ClusterFit]

    @property
    def fit(self) -> ClusterFit:
        """The clustering result for the first or only k."""
        return next(iter(self.fits.values()))


def find_segments(
    df: DataFrame,
    key: ColumnNames,
    features: Sequence[str],
    k: int | Iterable[int],
    seed: int = DEFAULT_SEED,
    fold_equal_points: bool = False,
) -> Segmentation:
    """Hold out small validation and test sets, then fit k-means on the min-max scaled training set.

    ``k`` may be one or more cluster counts, and ``seed`` controls the split. For ``fold_equal_points``, see :class:`KMeans`.
    """
    split = Split.fit(df, key, SMALL_HOLDOUT_SPLIT, seed)
    split_df = split.assign(df)
    train_df = select_columns(split_df.filter(is_train()), features)
    if fold_equal_points:
        train_df = stage(deduplicate_with_counts(train_df))
    scaler = MinMaxScaler.fit(train_df, features)
    fits = KMeans(features, scaler.factors).sweep(
        train_df, [k] if isinstance(k, int) else k
    )
    return Segmentation(split_df, split, scaler, fits)
