"""Tests for correlations and linear models."""

import numpy as np
import pandas as pd
import pytest

from tabsift.operators.correlation import correlations
from tabsift.operators.regression import fit_linear_models
from tabsift.runtime import create_small_dataframe
from tests.checks import INF, NAN, assert_same_rows


def test_spearman_ranks_use_pairwise_complete_rows(spark):
    rows = [
        (1.0, 10.0, 7.0),
        (2.0, None, 7.0),
        (3.0, 0.0, NAN),
        (3.0, -0.0, INF),
        (9.0, 20.0, None),
    ]
    actual = correlations(
        create_small_dataframe(spark, rows, "a double, `b.c` double, d double")
    )
    # The ranks of the first pair are 1, 2.5, 2.5, 4 against 3, 1.5, 1.5, 4.
    expected = [
        ("a", "b.c", 4, 70 / (36 * 275) ** 0.5, 1 / 3),
        ("a", "d", 2, None, None),
        ("b.c", "d", 1, None, None),
    ]
    assert_same_rows(actual, expected)


def test_correlations_match_pandas_on_skewed_data(spark, no_broadcast, uncoalesced):
    df = spark.range(9000).selectExpr(
        "greatest(sin(id), 0) AS a", "nullif(id % 7, 0) + sin(id) AS b", "id % 3 AS c"
    )
    pdf = df.toPandas()
    for x, y, count, pearson, spearman in correlations(df).collect():
        pair = pdf[[x, y]].dropna()
        expected = len(pair), pair.corr()[x][y], pair.rank().corr()[x][y]
        assert (count, pearson, spearman) == pytest.approx(expected, abs=1e-12)


def test_least_squares_handles_offset_constant_and_collinear_features(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"far": 3e9 + rng.normal(size=500), "tiny": 1e-6 * rng.random(500), "flat": 0.1}
    )
    pdf = pdf.assign(
        twice=2 * pdf.tiny, y=pdf.far - 3e9 + 4e6 * pdf.tiny + rng.normal(size=500)
    )
    df = spark.createDataFrame(pdf)
    intercept_model, full_model = fit_linear_models(
        df, "y", [[], ["far", "tiny", "flat", "twice"]]
    )
    design = np.column_stack([np.ones(500), pdf.far - 3e9, 1e6 * pdf.tiny])
    predicted = [row[0] for row in df.select(full_model.prediction()).collect()]
    assert predicted == pytest.approx(
        design @ np.linalg.lstsq(design, pdf.y)[0], abs=1e-5
    )
    assert (
        intercept_model.baseline == pytest.approx(pdf.y.mean())
        and "flat" not in full_model.slopes
    )
