from datetime import date

import pytest
from pyspark.sql import functions as F

from tabsift.operators.joins import (
    join_one_to_one,
    lookup_join,
    many_to_many_join,
    prefilter_by_keys,
)
from tabsift.operators.latest import (
    group_max,
    get_latest_rows,
    get_latest_values,
    mark_preferred,
)
from tabsift.runtime import create_small_dataframe
from tests.checks import largest_partition_fraction, get_executed_plan, rows_of

JAN, FEB, MAR = (date(2017, month, 1) for month in (1, 2, 3))


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have join key 7 and a third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "INT(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END) AS k"
    )


@pytest.fixture
def names(spark):
    return spark.range(20_000).selectExpr("id DIV 2 AS k", "STRING(id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(skewed, names, no_broadcast, how):
    lookup_df = names.filter("name % 2 = 0")
    salted_df = lookup_join(skewed, lookup_df, "k", how)
    assert (
        "_salt" in get_executed_plan(salted_df)
        and salted_df.columns[:2] == skewed.columns
    )
    assert rows_of(salted_df) == rows_of(
        skewed.join(lookup_df, "k", how).select(salted_df.columns)
    )


def test_hot_key_on_either_side_is_spread_across_partitions(
    skewed, names, no_broadcast, uncoalesced
):
    assert largest_partition_fraction(skewed.join(names, "k")) > 0.7
    for joined_df in (
        many_to_many_join(skewed, names, "k"),
        many_to_many_join(names, skewed, "k"),
    ):
        assert largest_partition_fraction(joined_df) < 0.35
        assert joined_df.count() == skewed.join(names, "k").count()


def test_highly_compressible_duplicates_are_spread_across_partitions(
    spark, names, uncoalesced
):
    duplicates_df = spark.range(1_500_000).selectExpr("IF(id >= 0, 7L, id) AS k")
    assert (
        largest_partition_fraction(many_to_many_join(names, duplicates_df, "k")) < 0.25
    )


def test_lookup_is_broadcast_only_if_measured_size_is_small(spark, skewed):
    overestimated_df = (
        spark.range(5_000_000).groupBy((F.col("id") % 10).alias("k")).count()
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(skewed, overestimated_df, "k")
    )
    large_df = spark.range(1_500_000).selectExpr("id AS k", "xxhash64(id) AS noise")
    assert "Broadcast" not in get_executed_plan(
        lookup_join(skewed, large_df, "k", "left")
    )


def test_prefilter_by_small_key_set_avoids_shuffle(spark):
    filtered_df = prefilter_by_keys(
        spark.range(5_000_000), spark.range(6).selectExpr("id % 2 AS id"), "id"
    )
    assert rows_of(filtered_df) == [(0,), (1,)]
    assert "hashpartitioning" not in get_executed_plan(filtered_df)


def test_one_to_one_join_indicates_source_of_each_key(spark):
    left_df = create_small_dataframe(spark, [(1, None), (2, "b")], "k int, a string")
    right_df = create_small_dataframe(spark, [(2, 20), (3, None)], "k int, b int")
    joined_df = join_one_to_one(left_df, right_df, "k", sides=("l", "r"))
    assert rows_of(joined_df) == [
        (1, "l", None, None),
        (2, "both", "b", 20),
        (3, "r", None, None),
    ]
    assert rows_of(join_one_to_one(left_df, right_df, "k", "inner")) == [(2, "b", 20)]


def test_latest_rows_keep_ties_and_apply_cutoff_after_selection(spark):
    rows = [(1, JAN), (1, FEB), (1, FEB), (2, None), (None, FEB), (3, JAN), (3, MAR)]
    sales_df = create_small_dataframe(spark, rows, "k int, day date")
    assert rows_of(group_max(sales_df, "k", "day")) == [(1, FEB), (3, MAR)]
    assert rows_of(get_latest_rows(sales_df, "k", "day")) == [
        (1, FEB),
        (1, FEB),
        (3, MAR),
    ]
    assert rows_of(get_latest_rows(sales_df, "k", "day", not_after=FEB)) == [
        (1, FEB),
        (1, FEB),
    ]
    assert "Window" not in get_executed_plan(get_latest_rows(sales_df, "k", "day"))


def test_returns_latest_value_even_if_null(spark):
    df = create_small_dataframe(
        spark, [(1, 1, "old"), (1, 2, None), (2, 3, "only")], "k int, id int, v string"
    )
    assert rows_of(get_latest_values(df, "k", "id", "v")) == [(1, None), (2, "only")]


def test_mark_preferred_flags_exactly_one_duplicate(spark):
    df = create_small_dataframe(
        spark, [(1, 5), (1, 5), (1, None), (2, None)], "k int, v int"
    )
    expected = [
        (1, 5, 3, False),
        (1, 5, 3, True),
        (1, None, 3, False),
        (2, None, 1, True),
    ]
    assert rows_of(mark_preferred(df, "k", "v")) == expected


@pytest.mark.parametrize("join", [lookup_join, many_to_many_join])
def test_salted_join_preserves_columns_that_collide_with_internal_names(
    spark, no_broadcast, join
):
    left_df = spark.range(6000).selectExpr(
        "IF(id < 3000, 0, id % 10) AS key", "id AS _salt", "'left' AS _row"
    )
    right_df = spark.range(10).selectExpr(
        "id AS key", "-id AS _salt_", "'right' AS _metadata"
    )
    joined_df = join(left_df, right_df, "key")
    expected_df = left_df.join(right_df, "key")
    assert joined_df.columns == expected_df.columns and sorted(
        joined_df.collect()
    ) == sorted(expected_df.collect())
