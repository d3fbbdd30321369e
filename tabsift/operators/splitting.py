"""Reproducible random splits and samples with exact sizes.

Each row gets a pseudorandom score from its key and the seed. The lowest scores form the test set and
the next lowest the validation set. The two thresholds are found with a selection algorithm, after which
the split is a column expression that needs no sort or shuffle and is independent of partitioning.
"""

import math
from dataclasses import astuple, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.draws import seeded_hash, random_uniform
from tabsift.functions.names import ColumnNames, require_columns
from tabsift.operators.copies import DUPLICATE_INDEX, with_duplicate_index
from tabsift.operators.quantiles import OrderStatistics
from tabsift.runtime import create_small_dataframe

SPLIT = "split"
TRAIN = "train"
VALIDATE = "validate"
TEST = "test"
DEFAULT_SEED = 123

# With a trillion rows, scores collide at a threshold about once in 5,000 splits; all rows are then rescored.
MAX_DRAWS = 3


@dataclass(frozen=True)
class HoldOutScheme:
    """Hold out a fraction for testing, then a fraction of the rest for validation; both sizes are rounded up."""

    test: float
    validate: float

    def sizes(self, row_count: int) -> tuple[int, int]:
        """Return the test and validation row counts."""
        test_size = math.ceil(self.test * row_count)
        return test_size, math.ceil(self.validate * (row_count - test_size))


@dataclass(frozen=True)
class RetainScheme:
    """Retain a fraction for training and validation, then a fraction of that for training; both sizes are rounded down."""

    untested: float
    train: float

    def sizes(self, row_count: int) -> tuple[int, int]:
        """Return the test and validation row counts."""
        retained_size = math.floor(self.untested * row_count)
        return row_count - retained_size, retained_size - math.floor(
            self.train * retained_size
        )


# For 200 rows, the train / validate / test sizes are 120 / 40 / 40, 112 / 48 / 40 and 180 / 10 / 10 respectively.
EXPLORATION_SPLIT = HoldOutScheme(test=0.2, validate=0.25)
MODELLING_SPLIT = RetainScheme(untested=0.8, train=0.7)
SMALL_HOLDOUT_SPLIT = HoldOutScheme(test=0.05, validate=0.05)


@dataclass(frozen=True)
class Split:
    """An expression that assigns each row to a split by key, plus the row count of each split."""

    rule: Column
    sizes: dict[str, int]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: ColumnNames,
        scheme: HoldOutScheme | RetainScheme,
        seed: int = DEFAULT_SEED,
    ) -> "Split":
        """Find the thresholds that produce the exact sizes specified by ``scheme``. ``key`` must be unique."""
        if not all(0 <= fraction <= 1 for fraction in astuple(scheme)):
            raise ValueError(f"The shares of {scheme} must lie in [0, 1]")
        key = require_columns(df, key)
        for attempt in range(MAX_DRAWS):
            score = random_uniform(key, seed, f"split-{attempt}")
            row_count, thresholds = _find_split_thresholds(
                df.select(score.alias("ticket")), scheme
            )
            if thresholds:
                test_size, validation_size = scheme.sizes(row_count)
                rule = (
                    F.when(score < thresholds[0], TEST)
                    .when(score < thresholds[1], VALIDATE)
                    .otherwise(TRAIN)
                )
                return cls(
                    rule,
                    {
                        TRAIN: row_count - test_size - validation_size,
                        VALIDATE: validation_size,
                        TEST: test_size,
                    },
                )
        raise ValueError(
            f"The key {key} is not unique; leave it out to split by whole rows"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``split`` column."""
        return df.withColumn(SPLIT, self.rule)

    def shapes(self, split_df: DataFrame) -> DataFrame:
        """Return ``row_count`` and ``column_count`` for each non-empty split, without scanning ``split_df``."""
        shapes = [
            (name, size, len(split_df.columns) - 1)
            for name, size in self.sizes.items()
            if size
        ]
        return create_small_dataframe(
            split_df.sparkSession,
            shapes,
            f"{SPLIT} string, row_count bigint, column_count int",
        )


def assign_splits(
    df: DataFrame,
    key: ColumnNames | None = None,
    scheme: HoldOutScheme | RetainScheme = EXPLORATION_SPLIT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column ('train', 'validate' or 'test') with the exact sizes specified by ``scheme``.

    ``key`` must be unique. If it is omitted, all columns form the key and duplicate rows are indexed so
    that they can be assigned to different splits, at the cost of one shuffle.
    """
    if key is not None:
        return Split.fit(df, key, scheme, seed).assign(df)
    indexed_df = with_duplicate_index(df)
    return (
        Split.fit(indexed_df, indexed_df.columns, scheme, seed)
        .assign(indexed_df)
        .drop(DUPLICATE_INDEX)
    )


def is_train() -> Column:
    """Return a predicate that matches training rows by their ``split`` column."""
    return F.col(SPLIT) == TRAIN


def split_tables(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the train, validation and test DataFrames, without the ``split`` column."""
    return tuple(
        df.filter(F.col(SPLIT) == name).drop(SPLIT) for name in (TRAIN, VALIDATE, TEST)
    )


def sample_rows(
    df: DataFrame, sample_size: int, key: ColumnNames, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``sample_size`` rows without replacement, or all rows if there are fewer, numbered by ``draw_no``.

    Intended for inspecting data. For samples too large for a single task, use :func:`assign_splits`.
    """
    score = seeded_hash(require_columns(df, key), seed, "sample")
    sampled_df = (
        df.select(score.alias("ticket"), F.struct("*").alias("row"))
        .orderBy("ticket")
        .limit(sample_size)
    )
    sorted_df = sampled_df.selectExpr(
        "sort_array(collect_list(struct(ticket, row))) AS draws"
    )
    return sorted_df.selectExpr("posexplode(draws)").selectExpr(
        "pos + 1 AS draw_no", "col.row.*"
    )


def _find_split_thresholds(
    scores_df: DataFrame, scheme: HoldOutScheme | RetainScheme
) -> tuple[int, list[float] | None]:
    """Return the row count and the exclusive test and validation thresholds (None if scores tie across a boundary)."""
    # Scores are uniform, so each threshold is close to its cumulative row fraction, and selection has its finest
    # resolution near zero. Subtracting that fraction is exact and finds the threshold in two passes at any data size.
    cumulative_fractions = [size / 2**40 for size in accumulate(scheme.sizes(2**40))]
    offsets = [
        (F.col("ticket") - fraction).alias(name)
        for name, fraction in zip((TEST, VALIDATE), cumulative_fractions)
    ]
    order_stats = OrderStatistics(scores_df.select(offsets), [TEST, VALIDATE])
    row_count = order_stats.summaries[TEST].count
    cutoff_ranks = dict(zip((TEST, VALIDATE), accumulate(scheme.sizes(row_count))))
    boundary_values = order_stats.values_at(
        (name, rank)
        for name, cutoff in cutoff_ranks.items()
        for rank in (cutoff - 1, cutoff)
        if 0 <= rank < row_count
    )
    last_included = [
        boundary_values.get((name, cutoff - 1), -math.inf)
        for name, cutoff in cutoff_ranks.items()
    ]
    first_excluded = [
        boundary_values.get((name, cutoff), math.inf)
        for name, cutoff in cutoff_ranks.items()
    ]
    if any(last == first for last, first in zip(last_included, first_excluded)):
        return row_count, None
    return row_count, [
        offset + fraction
        for offset, fraction in zip(first_excluded, cumulative_fractions)
    ]
