"""Equi-joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tabsift.functions.names import (
    ColumnNames,
    as_list,
    column,
    unique_column_name,
    quoted,
)
from tabsift.functions.values import typed_literal
from tabsift.operators.bloom import MAX_FILTER_BYTES, BloomFilter
from tabsift.runtime import size_in_bytes, stage

# Lookups up to this size, such as code tables, are broadcast even when auto-broadcast is disabled.
TINY_LOOKUP_BYTES = 16 * 1024
# Keys are counted in this many hash buckets, so hot key detection needs only a minimal shuffle.
KEY_BUCKETS = 4096
# A bucket is salted when it exceeds both this multiple of the mean bucket size and this row count.
HOT_KEY_FACTOR = 4
MIN_HOT_KEY_ROWS = 1000
# Only the leading columns are hashed into the salt, so Spark can still prune the others.
NUM_SALT_COLUMNS = 3


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    rows_per_key: str | None = None,
) -> DataFrame:
    """Join a large, possibly skewed table to a lookup of unknown size with at most one row per key.

    Spark broadcasts a lookup within its broadcast threshold, which avoids shuffling ``rows``. It greatly
    overestimates the size of aggregates, so a lookup that appears too large is first staged to get its actual
    size. If it still exceeds the threshold, the join is salted. The column order of ``rows`` is preserved.

    If the lookup was aggregated from ``rows``, pass its count column as ``rows_per_key`` to avoid scanning
    ``rows`` for hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    if not fits_broadcast(lookup):
        lookup = stage(lookup)
        if not fits_broadcast(lookup):
            return _salted_join(
                rows, lookup, as_list(on), how, rows_per_key=rows_per_key
            )
    if size_in_bytes(lookup) <= TINY_LOOKUP_BYTES:
        lookup = F.broadcast(lookup)
    return _left_columns_first(rows.join(lookup, as_list(on), how), rows)


def shuffled_lookup_join(
    rows: DataFrame, lookup: DataFrame, on: ColumnNames, how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup_join` but never broadcast, for lookups much larger in memory than on disk."""
    return _salted_join(rows, lookup.hint("merge"), as_list(on), how)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: ColumnNames, is_selective: bool = False
) -> DataFrame:
    """Inner join two tables, either of which may be skewed. Pass the narrower or more expensive one as ``right``.

    If ``is_selective`` is set and ``right`` is too large to broadcast, this behaves like :func:`bloom_join`.
    """
    if fits_broadcast(right):
        return _left_columns_first(left.join(right, as_list(on)), left)
    staged_df = stage(right)
    if is_selective and not fits_broadcast(staged_df):
        left = _build_bloom_filter(left, staged_df, on).possible(left)
    return _join_stored(left, staged_df, on)


def bloom_join(
    large: DataFrame,
    selective: DataFrame,
    on: ColumnNames,
    max_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Inner join ``large`` to a ``selective`` table that matches few of its rows but is not itself small.

    A Bloom filter of at most ``max_bytes``, built on the keys of ``selective``, drops nearly all unmatched
    rows before the shuffle. Either side may have hot keys.
    """
    staged_df = stage(selective)
    return _join_stored(
        _build_bloom_filter(large, staged_df, on, max_bytes).possible(large),
        staged_df,
        on,
    )


def split_by_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: ColumnNames,
    max_bytes: int = MAX_FILTER_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return the inner :func:`lookup_join` result and the unmatched rows, for a lookup that matches few rows.

    If the lookup is too large to broadcast, rows rejected by a Bloom filter still bypass the shuffle.
    """
    lookup = stage(lookup)
    if fits_broadcast(lookup):
        return lookup_join(rows, lookup, on), lookup_join(rows, lookup, on, "left_anti")
    bloom = _build_bloom_filter(rows, lookup, on, max_bytes)
    candidates = stage(bloom.possible(rows))
    matched, false_positives = (
        _salted_join(candidates, lookup, as_list(on), how)
        for how in ("inner", "left_anti")
    )
    return matched, bloom.ruled_out(rows).union(false_positives)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, on: ColumnNames) -> DataFrame:
    """Return a superset of the rows in ``df`` whose key appears in ``keys_df``.

    If ``df`` is large, unmatched rows are dropped during the scan: all of them if the keys can be broadcast,
    otherwise nearly all, using a Bloom filter. This lets a batch be joined to a large stored table without
    shuffling the entire table.
    """
    if fits_broadcast(df):
        return df
    keys = stage(keys_df.select(_comparable_keys(df, keys_df, on)).distinct())
    return (
        lookup_join(df, keys, on, "left_semi")
        if fits_broadcast(keys)
        else BloomFilter.of(keys).possible(df)
    )


def join_one_to_one(
    left: DataFrame,
    right: DataFrame,
    key: ColumnNames,
    how: str = "full",
    sides: tuple[str, str] | None = None,
) -> DataFrame:
    """Join two tables that each have one row per key; ``how`` is 'full', 'left' or 'inner'.

    If ``sides`` provides labels for the two tables, add a ``found_in`` column with the label of the table
    that contains the key, or 'both'.
    """
    key = as_list(key)
    if sides is None:
        return left.join(right, key, how)
    joined = left.withColumn("_in_left", F.lit(True)).join(
        right.withColumn("_in_right", F.lit(True)), key, how
    )
    found_in = (
        F.when(F.isnull("_in_right"), sides[0])
        .when(F.isnull("_in_left"), sides[1])
        .otherwise("both")
    )
    non_key_cols = [name for name in left.columns + right.columns if name not in key]
    return joined.select(
        *map(column, key), found_in.alias("found_in"), *map(column, non_key_cols)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return size_in_bytes(df) <= max(threshold, TINY_LOOKUP_BYTES)


def _build_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    on: ColumnNames,
    max_bytes: int = MAX_FILTER_BYTES,
) -> BloomFilter:
    return BloomFilter.of(
        build_df.select(_comparable_keys(probe_df, build_df, on)), max_bytes
    )


def _join_stored(left: DataFrame, staged_df: DataFrame, on: ColumnNames) -> DataFrame:
    # Include the row index from the staged file so duplicate rows can get different salts.
    row_index_col = unique_column_name("_row", left, staged_df)
    indexed_df = staged_df.select(
        staged_df.metadataColumn("_metadata")["row_index"].alias(row_index_col), "*"
    )
    return _salted_join(
        left, indexed_df, as_list(on), "inner", right_can_be_hot=True
    ).drop(row_index_col)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str,
    right_can_be_hot: bool = False,
    rows_per_key: str | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute them across tasks.

    One extra pass detects the hot keys. For each, the side with more rows is split across a number of salts
    proportional to its row count, and the other side's rows are replicated for each salt. This limits each
    salt to about 0.1% of the rows, which adaptive query execution can split further.
    """
    bucket = _key_bucket_expr(left, right, on)
    left_sizes = (
        _count_bucket_rows(left, bucket)
        if rows_per_key is None
        else _count_bucket_rows(right, bucket, rows_per_key)
    )
    right_sizes = (
        _count_bucket_rows(right, bucket) if right_can_be_hot else [0] * KEY_BUCKETS
    )
    left_salts = _salt_counts(
        left_sizes,
        [size >= other_size for size, other_size in zip(left_sizes, right_sizes)],
    )
    right_salts = _salt_counts(
        right_sizes,
        [size > other_size for size, other_size in zip(right_sizes, left_sizes)],
    )
    if max(left_salts + right_salts) == 1:
        return _left_columns_first(left.join(right, on, how), left)
    salt_col = unique_column_name("_salt", left, right)
    salted_left = _with_salt(left, salt_col, bucket, own=left_salts, other=right_salts)
    salted_right = _with_salt(
        right, salt_col, bucket, own=right_salts, other=left_salts
    )
    if max(right_salts) > 1:
        # Replicated rows compress so well that Spark might broadcast them, leaving one task to join them all.
        salted_right = salted_right.hint("merge")
    return _left_columns_first(
        salted_left.join(salted_right, [*on, salt_col], how).drop(salt_col), left
    )


def _left_columns_first(joined: DataFrame, left: DataFrame) -> DataFrame:
    return joined.selectExpr(*map(quoted, dict.fromkeys(left.columns + joined.columns)))


def _comparable_keys(
    left: DataFrame, right: DataFrame, on: ColumnNames
) -> list[Column]:
    """Cast the join keys to their common types, since equal values of different types hash differently."""
    keys = [column(name) for name in as_list(on)]
    common_schema = left.select(keys).union(right.select(keys)).schema
    return [
        column(field.name).cast(field.dataType).alias(field.name)
        for field in common_schema
    ]


def _key_bucket_expr(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Column:
    return F.pmod(
        F.xxhash64(*_comparable_keys(left, right, on)), F.lit(KEY_BUCKETS)
    ).cast("int")


def _count_bucket_rows(
    df: DataFrame, bucket: Column, weight_col: str | None = None
) -> list[int]:
    sizes = dict(
        df.groupBy(bucket)
        .agg(F.count("*") if weight_col is None else F.sum(column(weight_col)))
        .collect()
    )
    return [sizes.get(bucket_id, 0) for bucket_id in range(KEY_BUCKETS)]


def _salt_counts(sizes: Sequence[int], can_salt: Sequence[bool]) -> list[int]:
    rows_per_salt = max(MIN_HOT_KEY_ROWS, HOT_KEY_FACTOR * sum(sizes) / KEY_BUCKETS)
    return [
        max(1, math.ceil(size / rows_per_salt)) if eligible else 1
        for size, eligible in zip(sizes, can_salt)
    ]


def _with_salt(
    df: DataFrame, salt_col: str, bucket: Column, own: list[int], other: list[int]
) -> DataFrame:
    # Salts do not depend on row order, so they are stable across task retries. The partition ID spreads duplicate rows.
    atomic_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    row_hash = F.expr(
        f"xxhash64({', '.join(['spark_partition_id()', *atomic_cols[:NUM_SALT_COLUMNS]])})"
    )
    salted_df = df.withColumn(
        salt_col, F.pmod(row_hash, typed_literal(own, "array<int>")[bucket])
    )
    # At most one side splits a bucket: its rows keep a single salt, and the other side's are replicated for every salt.
    salts = F.sequence(
        F.col(salt_col),
        F.col(salt_col) + typed_literal(other, "array<int>")[bucket] - 1,
    )
    return salted_df.withColumn(salt_col, F.explode(salts))
