import numpy as np
import pytest

from tabsift.operators.recipes import (
    Scaling,
    clean_table,
    find_segments,
    prepare_for_modelling,
)
from tabsift.runtime import create_small_dataframe
from tests.checks import min_max_scaled, rows_of, split_sizes


def test_cleaning_prunes_after_outlier_removal_and_tolerates_dropped_columns(spark):
    rows = [
        (1, 1.0, 10, None),
        (2, 2.0, 20, None),
        (3, 3.0, 99, None),
        (None, 4.0, None, 7),
        (5, 90.0, 10, 7),
    ]
    df = create_small_dataframe(
        spark, rows, "id int, error double, region int, rare int"
    )
    cleaned_df = clean_table(
        df, "error", {"region": {10: "North", 20: "South"}}, unwanted=["id", "rare"]
    ).table()
    assert cleaned_df.columns == ["error", "region", "region_south"]
    assert rows_of(cleaned_df) == [(1.0, "North", 0), (2.0, "South", 1), (3.0, None, 0)]
    assert clean_table(df, "error").kept_columns == ["id", "error", "region"]


@pytest.mark.parametrize("scaling", Scaling)
def test_only_the_features_are_scaled(spark, scaling):
    df = spark.range(200).selectExpr(
        "STRING(id) AS name", "IF(id % 2 = 0, 'a', 'b') AS kind", "id AS v", "-id AS y"
    )
    x, y = prepare_for_modelling(df, "name", ["v", "y"], scaling).features_and_target(
        "y"
    )
    assert (x.columns, y.columns) == (
        ["name", "split", "kind", "v", "b"],
        ["name", "split", "y"],
    )
    pdf = x.toPandas().merge(y.toPandas())
    original = pdf.name.astype(float)
    in_train = pdf.split == "train"
    expected = {
        Scaling.ON_TRAIN: min_max_scaled(original, in_train),
        Scaling.PER_SPLIT: original.groupby(pdf.split).transform(min_max_scaled),
        Scaling.TRAIN_ONLY: original.mask(in_train, min_max_scaled(original, in_train)),
    }
    np.testing.assert_allclose(pdf.v, expected[scaling])
    assert (pdf.y == -original).all() and split_sizes(pdf) == (112, 48, 40)


def test_find_segments_scales_features_by_range(spark):
    df = spark.range(200).selectExpr("id", "id % 2 AS small", "1000 * id AS large")
    fit = find_segments(df, "id", ["small", "large"], k=2).fit
    assert fit.rows == 180 and [
        centre[0] for centre in fit.model.centres
    ] == pytest.approx([0, 1])
