"""Check that the operators match pandas on data that fits on a single machine."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabsift.operators import missing, outliers, profile
from tabsift.operators.encoding import OneHotEncoder
from tests.checks import assert_same_rows

NUMERIC_COLUMNS = ["id", "error", "area", "rooms", "pools"]


@pytest.fixture(scope="module", params=[10, 203])
def frame(request):
    num_rows = request.param
    rng = np.random.default_rng(num_rows)

    def inject_nulls(values, null_fraction):
        return pd.Series(values).mask(rng.random(num_rows) < null_fraction, None)

    return pd.DataFrame(
        {
            "id": range(num_rows),
            "error": inject_nulls(rng.standard_t(2, num_rows), 0.1),
            "area": inject_nulls(rng.lognormal(7, 1, num_rows).round(), 0.3),
            "rooms": inject_nulls(rng.integers(0, 5, num_rows).astype(float), 0.45),
            "pools": inject_nulls(np.ones(num_rows), 0.6),
            "county": inject_nulls(
                rng.choice(["north", "South", "east"], num_rows), 0.2
            ),
        }
    )


@pytest.fixture(scope="module")
def table(spark, frame):
    """Convert the pandas fixture to a Spark DataFrame, preserving NaN values."""
    columns = {
        name: pa.array(values.to_numpy(), from_pandas=False)
        for name, values in frame.items()
    }
    return spark.createDataFrame(pa.table(columns))


def assert_same_frame(df, expected):
    actual = df.toPandas().sort_values("id", ignore_index=True)
    pd.testing.assert_frame_equal(
        actual, expected.reset_index(drop=True), check_dtype=False
    )


def test_describe(table, frame):
    np.testing.assert_allclose(
        profile.describe(table).toPandas().set_index("column_name"), frame.describe().T
    )


def test_null_counts(table, frame):
    by_column_df = missing.nulls_by_column(table).select(
        "column_name", "percent_rows_missing"
    )
    assert_same_rows(by_column_df, (100 * frame.isna().mean()).items())
    by_row_df = missing.nulls_by_row(table, "id").select("id", "percent_cols_missing")
    assert_same_rows(by_row_df, (100 * frame.isna().mean(axis=1)).items())


def test_value_counts_and_group_means(table, frame):
    assert_same_rows(
        profile.value_counts(table).select("value_text", "frequency"),
        frame.county.value_counts().items(),
    )
    means = (
        profile.group_means(table, "county").toPandas().set_index("county").sort_index()
    )
    np.testing.assert_allclose(means[NUMERIC_COLUMNS], frame.groupby("county").mean())


@pytest.mark.parametrize("column_share", [0.5, 0.6, 0.75])
def test_drops_sparse_columns_and_rows(table, frame, column_share):
    dense_pdf = frame.loc[:, frame.count() >= round(column_share * len(frame))]
    expected = dense_pdf[dense_pdf.count(axis=1) >= round(0.75 * dense_pdf.shape[1])]
    assert_same_frame(missing.handle_missing(table, column_share), expected)


def test_outliers(table, frame):
    q1 = frame[NUMERIC_COLUMNS].quantile(0.25)
    q3 = frame[NUMERIC_COLUMNS].quantile(0.75)
    lower = q1 - 1.5 * (q3 - q1)
    upper = q3 + 1.5 * (q3 - q1)
    is_inlier = frame.error.between(lower.error, upper.error, inclusive="neither")
    assert_same_frame(outliers.drop_outliers(table, "error"), frame[is_inlier])
    distances = (frame[NUMERIC_COLUMNS] - upper).clip(lower=0).add_suffix("_outliers")
    assert_same_frame(
        outliers.with_upper_outlier_distances(table), frame.join(distances)
    )


@pytest.mark.parametrize("drop_first", [False, True])
def test_one_hot_encoding(table, frame, drop_first):
    encoded_df = OneHotEncoder.fit(table, drop_first=drop_first).replace(table)
    assert_same_frame(
        encoded_df, pd.get_dummies(frame, drop_first=drop_first, dtype=int)
    )
