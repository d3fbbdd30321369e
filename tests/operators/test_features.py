"""Tests for feature encoding, scaling and persistence of fitted state."""

import pytest

from tabsift.operators.encoding import OneHotEncoder
from tabsift.operators.preparation import Preparation
from tabsift.operators.scaling import MinMaxScaler, scale_within_groups
from tabsift.runtime import create_small_dataframe
from tests.checks import INF, NAN, rows_of


def test_first_category_and_null_encode_as_all_zeros(spark):
    df = create_small_dataframe(spark, zip(["Male", "Female", None]), "gender string")
    encoded_df = OneHotEncoder.fit(df).append(df)
    assert (encoded_df.columns, rows_of(encoded_df)) == (
        ["gender", "Male"],
        [("Female", 0), ("Male", 1), (None, 0)],
    )


def test_encoder_resolves_indicator_name_collisions(spark):
    df = create_small_dataframe(
        spark, [("X", "x"), ("x", "a"), ("", "d.e`f")], "a string, b string"
    )
    encoder = OneHotEncoder.fit(df, drop_first=False)
    assert encoder.append(df).columns == [
        "a",
        "b",
        "a_",
        "X",
        "a_x",
        "b_a",
        "d.e`f",
        "b_x",
    ]
    assert encoder.replace(df).columns == [
        "a_",
        "a_X",
        "a_x_2",
        "b_a",
        "b_d.e`f",
        "b_x",
    ]
    assert rows_of(encoder.replace(df)) == [
        (0, 0, 1, 1, 0, 0),
        (0, 1, 0, 0, 0, 1),
        (1, 0, 0, 0, 1, 0),
    ]


def test_encoder_avoids_reserved_and_internal_column_names(spark):
    df = create_small_dataframe(spark, zip(["_lows", "later"]), "t string")
    encoded_df = OneHotEncoder.fit(df, drop_first=False).append(df, reserved=["LATER"])
    assert encoded_df.columns == ["t", "t__lows", "t_later"]


def test_encoder_rejects_cardinality_above_max_levels(spark):
    with pytest.raises(ValueError, match="more than 5 levels"):
        OneHotEncoder.fit(spark.range(6), "id", max_levels=5)


@pytest.mark.parametrize(
    ("train", "test", "scaled"),
    [
        ([10, 20, INF], [5, 30, NAN], [-0.5, 2.0, None]),
        ([7, 7], [7, 9], [0.0, 2.0]),
        ([None], [1], [None]),
    ],
)
def test_scaler_applies_training_range_to_new_data_without_clipping(
    spark, tmp_path, train, test, scaled
):
    path = str(tmp_path / "ranges.json")
    MinMaxScaler.fit(create_small_dataframe(spark, zip(train), "v double")).save(
        spark, path
    )
    result_df = MinMaxScaler.load(spark, path).transform(
        create_small_dataframe(spark, zip(test), "v double")
    )
    assert [row.v for row in result_df.collect()] == scaled


def test_each_group_is_scaled_by_its_own_range(spark):
    df = create_small_dataframe(
        spark, [("a", 1), ("a", 3), ("b", 9), ("b", None), (None, 5)], "g string, v int"
    )
    expected = [
        ("a", 1, 0.0),
        ("a", 3, 1.0),
        ("b", 9, 0.0),
        ("b", None, None),
        (None, 5, None),
    ]
    assert rows_of(scale_within_groups(df, "g", suffix="_scaled")) == expected


def test_preparation_round_trips_and_transforms_new_rows(spark, tmp_path):
    schema = "v int, t string"
    path = str(tmp_path / "preparation.json")
    preparation = Preparation.fit(
        create_small_dataframe(spark, zip(range(5), "aabbé"), schema), "v", "v", "t"
    )
    preparation.save(spark, path)
    assert Preparation.load(spark, path) == preparation
    prepared_df = preparation.transform(
        create_small_dataframe(spark, [(2, "é"), (8, "new")], schema)
    )
    assert prepared_df.columns == ["v", "t", "v_outlier", "v_scaled", "t_b", "t_é"]
    assert rows_of(prepared_df) == [
        (2, "é", False, 0.5, 0, 1),
        (8, "new", True, 2.0, 0, 0),
    ]
