"""Tests for missing value and outlier handling."""

import pytest

from tabsift.operators import missing, outliers
from tabsift.runtime import create_small_dataframe
from tests.checks import INF, NAN, get_executed_plan, rows_of


def make_single_column_df(spark, values):
    return create_small_dataframe(spark, zip(values), "v double")


@pytest.fixture
def gappy(spark):
    rows = [
        (1, 1.0, "", None),
        (2, NAN, "NA", None),
        (3, None, None, None),
        (4, 0.0, None, 1),
        (5, None, "x", None),
    ]
    return create_small_dataframe(
        spark, rows, "id int, `a.b` double, text string, rare int"
    )


def test_ranks_columns_by_null_and_nan_count(gappy):
    expected = [
        ("rare", 4, 80.0, 1),
        ("a.b", 3, 60.0, 2),
        ("text", 2, 40.0, 3),
        ("id", 0, 0.0, 4),
    ]
    assert list(map(tuple, missing.nulls_by_column(gappy).collect())) == expected


def test_ranks_rows_without_shuffle(gappy):
    ranked_df = missing.nulls_by_row(gappy, "id")
    assert rows_of(ranked_df) == [
        (1, 1, 25.0, 4),
        (2, 2, 50.0, 2),
        (3, 3, 75.0, 1),
        (4, 1, 25.0, 4),
        (5, 2, 50.0, 2),
    ]
    assert "Exchange" not in get_executed_plan(ranked_df)


def test_thresholds_are_rounded_half_to_even():
    assert [missing.min_non_null_count(0.5, total) for total in (0, 5, 7)] == [0, 2, 4]
    with pytest.raises(ValueError, match="share"):
        missing.min_non_null_count(50, 10)


def test_row_threshold_applies_after_dropping_sparse_columns(gappy):
    pruned_df = missing.handle_missing(gappy)
    assert pruned_df.columns == ["id", "a.b", "text"]
    assert [row[0] for row in rows_of(pruned_df)] == [1, 2, 4, 5]
    assert [row[0] for row in rows_of(missing.drop_sparse_rows(gappy))] == [1, 4]


@pytest.mark.parametrize(
    ("values", "kept"),
    [
        ([1, 2, 3, 4, 7], [1, 2, 3, 4]),
        ([5, 5, 5, 5], []),
        ([1, 2, NAN, None, INF], [1, 2]),
        ([None], []),
    ],
)
def test_drop_outliers_keeps_only_values_strictly_inside_fences(spark, values, kept):
    assert [
        value
        for (value,) in rows_of(
            outliers.drop_outliers(make_single_column_df(spark, values), "v")
        )
    ] == kept


def test_fence_predicates_are_pushed_down_to_file_scan(spark, tmp_path):
    make_single_column_df(spark, [1, 2, 3, 4, 7]).write.parquet(str(tmp_path / "t"))
    plan = get_executed_plan(
        outliers.drop_outliers(spark.read.parquet(str(tmp_path / "t")), "v")
    )
    assert "GreaterThan(v,-1.0), LessThan(v,7.0)" in plan


def test_upper_outlier_distance_is_null_for_missing_values(spark):
    distances_df = outliers.with_upper_outlier_distances(
        make_single_column_df(spark, [1, 2, 3, 4, 10, None, NAN])
    )
    assert [row.v_outliers for row in distances_df.collect()] == [
        0,
        0,
        0,
        0,
        3,
        None,
        None,
    ]


def test_fit_fences_applies_iqr_multiplier(spark):
    assert outliers.fit_fences(
        make_single_column_df(spark, [1, 2, 3, 4, 5]), multiplier=3
    ) == {"v": outliers.Fences(2, 4, -4, 10)}


def test_verdict_classifies_values_against_fences(spark):
    df = make_single_column_df(spark, [NAN, -1, 0, 7, INF])
    verdicts = df.select(
        outliers.Fences.around(2, 4).verdict("v"), outliers.Fences().verdict("v")
    ).collect()
    assert [row[0] for row in verdicts] == ["missing", "low", "kept", "high", "high"]
    assert [row[1] for row in verdicts] == ["missing", *["unscreened"] * 4]
