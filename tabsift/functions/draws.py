"""Deterministic pseudo-random values derived from a row's key and a seed.

Unlike ``rand()``, the values are stable across repartitioning and task retries.
Different ``purpose`` strings produce independent random streams.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabsift.functions.names import ColumnNames, as_list, quoted

DOUBLE_BITS = 53


def seeded_hash(key: ColumnNames, seed: int, purpose: str) -> Column:
    """Compute a seeded 64-bit hash of the key columns."""
    key_cols = [quoted(name) for name in as_list(key)]
    # xxhash64 skips nulls, so (null, 1) and (1, null) would collide without the null flags.
    hash_inputs = [*key_cols, *(f"{name} IS NULL" for name in key_cols)]
    return F.xxhash64(
        F.lit(f"{purpose}:{seed}"), F.expr(f"struct({', '.join(hash_inputs)})")
    )


def random_uniform(key: ColumnNames, seed: int, purpose: str) -> Column:
    """Sample a double uniformly from [0, 1)."""
    return F.shiftrightunsigned(
        seeded_hash(key, seed, purpose), 64 - DOUBLE_BITS
    ) / float(2**DOUBLE_BITS)


def random_integer(
    key: ColumnNames, low: int, high: int, *, seed: int, purpose: str
) -> Column:
    """Sample an integer uniformly from ``low`` (inclusive) to ``high`` (exclusive)."""
    if high <= low:
        raise ValueError(f"There is no integer in [{low}, {high})")
    return F.pmod(seeded_hash(key, seed, purpose), F.lit(high - low)) + low


def random_category(
    key: ColumnNames,
    categories: Sequence,
    weights: Sequence[float] | None = None,
    *,
    seed: int,
    purpose: str,
) -> Column:
    """Sample one of ``categories`` in proportion to ``weights`` (uniform by default).

    For more than a few dozen categories, use :class:`tabsift.operators.alias_table.AliasTable`.
    """
    weights = [1.0] * len(categories) if weights is None else list(weights)
    if len(weights) != len(categories) or sum(weights) <= 0 or min(weights) < 0:
        raise ValueError(
            "Give every category a non-negative weight, and at least one a positive weight"
        )
    *thresholds, total_weight = accumulate(weights)
    sample = random_uniform(key, seed, purpose) * total_weight
    index = sum(
        ((sample >= threshold).cast("int") for threshold in thresholds), F.lit(0)
    )
    return F.lit(list(categories))[index]
