import math

import numpy as np
import pandas as pd
import pytest

from tabsift.operators.learning_curve import TRAIN_PERMILLES, learning_curve
from tabsift.plans.snapshot_analysis import LOCATION_FEATURES
from tabsift.plans.snapshot_analysis_sql import PROPERTY_CLEAN
from tabsift.plans.snapshot_models import HOME_FEATURES, property_learning_curve


def reference_learning_curve(x, y, num_folds=5):
    """Yield the expected curve rows using a separate least-squares fit for each fold and training size."""
    for fold, test_idx in enumerate(np.array_split(np.arange(len(y)), num_folds), 1):
        full_train_idx = np.delete(np.arange(len(y)), test_idx)
        for permille in TRAIN_PERMILLES:
            train_idx = full_train_idx[
                : math.ceil(len(full_train_idx) * permille / 1000)
            ]
            x_scaled = (x - x[train_idx].mean(axis=0)) / np.where(
                np.ptp(x[train_idx], axis=0) > 0, x[train_idx].std(axis=0), np.inf
            )
            y_centred = y - y[train_idx].mean()
            residuals = (
                y_centred
                - x_scaled
                @ np.linalg.lstsq(
                    x_scaled[train_idx], y_centred[train_idx], rcond=1e-7
                )[0]
            )
            rmses = (
                np.sqrt(np.mean(errors**2))
                for errors in (
                    residuals[train_idx],
                    residuals[test_idx],
                    y_centred[test_idx],
                )
            )
            yield fold, permille, len(train_idx), len(test_idx), *rmses


def assert_same_curve(actual_df, expected):
    assert np.array(sorted(actual_df.collect())) == pytest.approx(
        np.array(list(expected)), rel=1e-7, abs=1e-9
    )


@pytest.mark.parametrize(
    ("rows", "folds", "noise"), [(503, 5, 1.0), (200, 3, 0.0), (7, 5, 1.0)]
)
def test_learning_curve_matches_independent_least_squares_fits(
    spark, rows, folds, noise
):
    rng = np.random.default_rng(rows)
    pdf = pd.DataFrame(
        {"id": range(rows), "far": 3e7 + rng.normal(0, 1e4, rows), "rank": 1.0}
    )
    pdf["late"] = np.where(pdf.id > rows / 2, rng.normal(size=rows), 0)
    pdf["y"] = (pdf.far - 3e7) / 1e4 + 2 * pdf.late + noise * rng.normal(size=rows)
    pdf = pd.concat([pdf, *[pdf[3:4]] * (rows // 3)]).sort_values("id")
    input_df = spark.createDataFrame(pd.concat([pdf, pdf[:2].assign(far=np.inf)])[::-1])
    features = ["far", "rank", "late"]
    expected = reference_learning_curve(
        pdf[features].to_numpy(), pdf.y.to_numpy(), folds
    )
    assert_same_curve(learning_curve(input_df, "y", features, "id", folds), expected)


def test_learning_curve_is_empty_with_fewer_rows_than_folds(spark):
    assert (
        learning_curve(
            spark.range(4).selectExpr("id", "id AS y"), "y", ["id"], "id"
        ).collect()
        == []
    )


def test_property_learning_curve_matches_reference(spark, awkward, tmp_path):
    features = [*HOME_FEATURES, *LOCATION_FEATURES]
    query = f"SELECT logerror, {', '.join(features)} FROM ({PROPERTY_CLEAN}) JOIN properties_2017 USING (id)"
    pdf = awkward.frame(f"{query} ORDER BY id, logerror")
    pdf = pdf[np.isfinite(pdf).all(axis=1)]
    actual_df = property_learning_curve(spark, awkward.folder, str(tmp_path))
    assert_same_curve(
        actual_df,
        reference_learning_curve(pdf[features].to_numpy(), pdf.logerror.to_numpy()),
    )
    curve_pdf = (
        pd.read_parquet(tmp_path / "property_learning_curve" / "curve")
        .set_index("train_permille")
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        curve_pdf,
        actual_df.toPandas().groupby("train_permille")[curve_pdf.columns].mean(),
    )
