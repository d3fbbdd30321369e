from functools import partial

import pytest

from tabsift.operators.bloom import BloomFilter
from tabsift.operators.joins import (
    bloom_join,
    many_to_many_join,
    prefilter_by_keys,
    split_by_lookup,
)
from tabsift.runtime import create_small_dataframe
from tests.checks import NAN, assert_same_rows, get_executed_plan, rows_of
from tests.event_log import logged_work


@pytest.fixture
def large(spark):
    """Return a skewed DataFrame in which a third of the rows have join key 1."""
    return spark.range(150_000).selectExpr(
        "IF(id % 3 = 0, 1, id) AS k", "sha2(STRING(id), 256) AS _page"
    )


@pytest.fixture
def selective(spark):
    return spark.range(0, 150_000, 50).selectExpr("INT(id) AS k", "-id AS _words")


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(400_000)
    bloom = BloomFilter.of(spark.range(0, 400_000, 4))
    assert bloom.possible(df).filter("id % 4 = 0").count() == 100_000
    assert 0 < bloom.possible(df).filter("id % 4 != 0").count() < 0.01 * 300_000
    assert bloom.possible(df).count() + bloom.ruled_out(df).count() == 400_000
    assert not any(
        node in get_executed_plan(bloom.possible(df))
        for node in ("hashpartitioning", "NestedLoop", "Python")
    )


@pytest.mark.parametrize("max_bytes", [8, 20_000])
def test_saturated_filter_respects_size_limit_without_false_negatives(spark, max_bytes):
    bloom = BloomFilter.of(spark.range(100_000), max_bytes)
    assert (
        bloom.size_in_bytes == max_bytes
        and bloom.ruled_out(spark.range(100_000)).isEmpty()
    )


@pytest.mark.parametrize(
    "join", [bloom_join, partial(many_to_many_join, is_selective=True)]
)
def test_bloom_join_returns_same_rows_with_fewer_shuffle_bytes(
    spark, large, selective, no_broadcast, join
):
    with logged_work(spark) as baseline_metrics:
        expected = rows_of(many_to_many_join(large, selective, "k"))
    with logged_work(spark) as bloom_metrics:
        assert rows_of(join(large, selective, "k")) == expected
    assert (
        len(expected) == 2000
        and bloom_metrics.shuffled_bytes < baseline_metrics.shuffled_bytes / 10
    )


def test_join_key_semantics_match_regular_join(spark, no_broadcast):
    keys = [(1, 0.0), (1, -0.0), (2, NAN), (None, 1.0), (3, None), (4, 4.0), (4, 4.0)]
    left_df = create_small_dataframe(
        spark, [*keys, (2**40, 0.0)], "`a.b` bigint, x double"
    )
    right_df = create_small_dataframe(
        spark, [(*key, "found") for key in keys[1:]], "`a.b` int, x float, note string"
    )
    assert_same_rows(
        bloom_join(left_df, right_df, ["a.b", "x"]),
        left_df.join(right_df, ["a.b", "x"]).collect(),
    )
    assert bloom_join(left_df, right_df.limit(0), ["a.b", "x"]).collect() == []


def test_prefilter_reduces_rows_when_keys_cannot_be_broadcast(
    large, selective, no_broadcast
):
    filtered_df = prefilter_by_keys(large, selective, "k")
    assert (
        filtered_df.filter("k % 50 = 0").count() == 2000 and filtered_df.count() < 3000
    )
    assert "hashpartitioning" not in get_executed_plan(filtered_df)


@pytest.mark.parametrize("max_bytes", [8, 2**20])
def test_split_by_lookup_is_exact_regardless_of_filter_size(
    spark, large, selective, no_broadcast, max_bytes
):
    with logged_work(spark) as metrics:
        matched, unmatched = map(
            rows_of, split_by_lookup(large, selective, "k", max_bytes)
        )
    assert matched == rows_of(large.join(selective, "k")) and unmatched == rows_of(
        large.join(selective, "k", "left_anti")
    )
    assert (metrics.shuffled_bytes < 1_000_000) == (max_bytes > 8)
