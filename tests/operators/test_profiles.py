"""Tests for exact and sketch-based profiling, and for chart data aggregations."""

import numpy as np
import pytest

from tabsift.operators import distributions, profile, sketches
from tabsift.operators.summary import summarize
from tabsift.runtime import create_small_dataframe
from tests.checks import NAN, assert_same_rows, get_executed_plan, rows_of


def test_distinct_counts_normalize_missing_values_and_signed_zero(spark):
    rows = [(1, 1, 0.0, "a"), (2, 2, -0.0, "A"), (3, 3, NAN, "a "), (3, None, None, "")]
    df = create_small_dataframe(
        spark, rows, "three int, four int, two double, text string"
    )
    expected = [
        ("four", True, 4, "numeric"),
        ("text", False, 4, "categorical"),
        ("three", False, 3, "categorical"),
        ("two", True, 2, "categorical"),
    ]
    assert rows_of(profile.column_roles(df)) == expected
    assert rows_of(profile.column_roles(df, exclude=["four"])) == expected[1:]
    assert rows_of(sketches.approx_column_roles(df)) == [
        (name, count, role) for name, _, count, role in expected
    ]
    assert rows_of(profile.distinct_values(df, "two")) == [
        ("two", "0.0"),
        ("two", None),
    ]


def test_large_integers_stay_distinct(spark):
    df = create_small_dataframe(spark, zip(range(2**62, 2**62 + 5)), "id bigint")
    assert profile.column_roles(df).first().distinct_count == 5


def test_equally_frequent_values_share_a_rank(spark):
    df = create_small_dataframe(spark, zip(["a", "a", "b", "b", "", None]), "t string")
    assert rows_of(profile.value_counts(df)) == [
        ("t", "", 1, 3),
        ("t", "a", 2, 1),
        ("t", "b", 2, 1),
    ]


def test_table_shape_overall_and_by_group(spark):
    df = spark.range(5).selectExpr("id", "id < 2 AS part")
    assert rows_of(profile.table_shape(df)) == [(5, 2)]
    assert rows_of(profile.table_shape(df, "part")) == [(False, 3, 1), (True, 2, 1)]


def test_sketches_merge_across_partitions_within_error_bounds(spark):
    df = spark.range(0, 1_000_000, numPartitions=300)
    (row,) = sketches.approx_quartiles(df).collect()
    assert (row.value_count, row.min_value, row.max_value) == (1_000_000, 0, 999_999)
    assert (row.q1, row.median, row.q3) == pytest.approx(
        (250_000, 500_000, 750_000), abs=1000
    )
    assert sketches.estimate_distinct(df) == {"id": pytest.approx(1_000_000, rel=0.03)}


def test_sketching_one_column_reads_only_that_column(spark, tmp_path):
    spark.range(5).selectExpr("id", "id AS other").write.parquet(str(tmp_path / "t"))
    plan = get_executed_plan(
        sketches.approx_quartiles(spark.read.parquet(str(tmp_path / "t")), "other")
    )
    assert "ReadSchema: struct<other:bigint>" in plan


def test_frequent_values_are_found_among_many_rare_ones(spark):
    df = spark.range(0, 40_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 2 = 1 THEN NULL WHEN id % 200 = 0 THEN -1 WHEN id % 202 = 2 THEN -2 ELSE id END AS v"
    )
    assert rows_of(sketches.frequent_values(df, "v", 0.01)) == [
        ("v", "-1", 200, 20_000)
    ]


@pytest.mark.parametrize("schema", ["t string", "t int"])
def test_summarize_handles_single_all_null_column(spark, schema):
    summary = summarize(create_small_dataframe(spark, [(None,)], schema), "t")
    assert ("nulls", "t", "percent", 100.0) in rows_of(summary.report())
    assert summary.histograms.count() == 0


@pytest.mark.parametrize("draw", ["normal", "lognormal", "standard_cauchy"])
def test_auto_binned_histograms_match_numpy(spark, draw):
    values = getattr(np.random.default_rng(3), draw)(size=2000)
    counts, edges = np.histogram(values, "auto")
    expected = zip(
        range(len(counts)), edges[:-1].tolist(), edges[1:].tolist(), counts.tolist()
    )
    assert_same_rows(
        distributions.histogram(
            create_small_dataframe(spark, zip(values), "v double")
        ).drop("column_name"),
        expected,
    )


def test_last_bin_includes_maximum_and_constant_column_gets_one_bin(spark):
    df = spark.range(5).selectExpr("id", "3 AS same")
    assert rows_of(distributions.histogram(df, "id", bins=2)) == [
        ("id", 0, 0.0, 2.0, 2),
        ("id", 1, 2.0, 4.0, 3),
    ]
    assert rows_of(distributions.histogram(df, "same")) == [("same", 0, 2.5, 3.5, 5)]


def test_pair_grid_counts_pairwise_complete_rows(spark):
    df = create_small_dataframe(spark, [(0, 5), (10, 5), (10, None)], "a int, b int")
    grid = distributions.pair_grid(df, distributions.fit_axes(df, None, bins=4))
    expected = [
        ("a", "a", 0, 0, 1),
        ("a", "a", 3, 3, 2),
        ("a", "b", 0, 0, 1),
        ("a", "b", 3, 0, 1),
        ("b", "b", 0, 0, 2),
    ]
    assert rows_of(grid) == expected


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    rows = (
        [("on", v) for v in (1, 2, 3, 4, 7)]
        + [("off", v) for v in (1, 2, 3, 4, 8)]
        + [("none", None), (None, 1)]
    )
    boxes, outliers = distributions.box_stats(
        create_small_dataframe(spark, rows, "g string, v int"), "g", "v"
    )
    assert rows_of(boxes) == [("off", 5, 2, 3, 4, 1, 4, 1), ("on", 5, 2, 3, 4, 1, 7, 0)]
    assert rows_of(outliers) == [("off", 8, 1)]
    assert "collect_list" not in get_executed_plan(boxes) + get_executed_plan(outliers)
