"""Shared test assertions and brute-force reference implementations."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.datasets import Dataset

NAN, INF = float("nan"), float("inf")


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _is_close(
            row, expected_row
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, dataset: Dataset, sql: str) -> None:
    cursor = dataset.execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    assert_same_rows(df, cursor.fetchall())


def squared_distances(points: np.ndarray, centres) -> np.ndarray:
    return ((points[:, None, :] - np.asarray(centres, dtype=float)[None]) ** 2).sum(
        axis=2
    )


def run_lloyd_kmeans(points: np.ndarray, centres) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm from ``centres`` until no assignment changes. Return the centres and labels."""
    centres = np.array(centres, dtype=float)
    labels = None
    while not np.array_equal(
        labels, labels := squared_distances(points, centres).argmin(axis=1)
    ):
        for cluster in np.unique(labels):
            centres[cluster] = points[labels == cluster].mean(axis=0)
    return centres, labels


def best_inertia(points: np.ndarray, k: int, fits: int = 10) -> float:
    """Return the lowest inertia across ``fits`` runs of the reference k-means++ implementation."""
    rng = np.random.default_rng(0)
    inertias = []
    for _ in range(fits):
        centres = [rng.choice(points)]
        while (
            len(centres) < k
            and (sq_dists := squared_distances(points, centres).min(axis=1)).any()
        ):
            centres.append(rng.choice(points, p=sq_dists / sq_dists.sum()))
        inertias.append(
            squared_distances(points, run_lloyd_kmeans(points, centres)[0])
            .min(axis=1)
            .sum()
        )
    return min(inertias)


def clustering_quality(points: np.ndarray, labels: np.ndarray) -> tuple[int, float]:
    """Return the number of points assigned to their nearest cluster mean, and the inertia around those means."""
    clusters, cluster_indices = np.unique(labels, return_inverse=True)
    sq_dists = squared_distances(
        points, [points[labels == cluster].mean(axis=0) for cluster in clusters]
    )
    assigned_sq_dists = sq_dists[np.arange(len(points)), cluster_indices]
    return (
        int((assigned_sq_dists <= sq_dists.min(axis=1)).sum()),
        assigned_sq_dists.sum(),
    )


def assert_good_clustering(
    pdf: pd.DataFrame, features: list[str], label_col: str, k: int, fitted=True
) -> None:
    """Assert that exactly the ``fitted`` rows with finite features are labelled and form a good k-means fit."""
    is_valid = np.isfinite(pdf[features].astype(float)).all(axis=1) & fitted
    assert (pdf[label_col].notna() == is_valid).all()
    points = pdf.loc[is_valid, features].to_numpy(float)
    labels = pdf.loc[is_valid, label_col].to_numpy()
    nearest_count, inertia = clustering_quality(points, labels)
    assert len(set(labels)) == k
    assert nearest_count >= 0.99 * len(points)
    assert inertia <= 1.02 * best_inertia(points, k)


def min_max_scaled(values: pd.Series, fitted_on=slice(None)) -> pd.Series:
    values = values.astype(float).where(np.isfinite)
    low = values[fitted_on].min()
    high = values[fitted_on].max()
    return (values - low) / ((high - low) or 1)


def split_sizes(pdf: pd.DataFrame) -> tuple[int, int, int]:
    return tuple(
        int((pdf["split"] == name).sum()) for name in ("train", "validate", "test")
    )


def expected_holdout_sizes(
    row_count: int, test_fraction: float, validation_fraction: float
) -> tuple[int, int, int]:
    test_size = math.ceil(test_fraction * row_count)
    validation_size = math.ceil(validation_fraction * (row_count - test_size))
    return row_count - test_size - validation_size, validation_size, test_size


def expected_modelling_sizes(row_count: int) -> tuple[int, int, int]:
    train_validation_size = math.floor(0.8 * row_count)
    train_size = math.floor(0.7 * train_validation_size)
    return (
        train_size,
        train_validation_size - train_size,
        row_count - train_validation_size,
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (value != value, 0.0 if value != value else value)
        for value in row
        if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(wanted, (tuple, list)) and isinstance(got, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            got != got and wanted != wanted
        )
    return got == wanted
