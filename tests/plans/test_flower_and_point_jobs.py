"""Test randomized and model-based flower and point jobs against brute-force reference results."""

import numpy as np
import pandas as pd

from tabsift.plans import flowers, points
from tabsift.plans.points_sql import CSV_SCAN
from tests.checks import (
    assert_good_clustering,
    assert_matches_sql,
    best_inertia,
    expected_holdout_sizes,
    min_max_scaled,
    expected_modelling_sizes,
    split_sizes,
    squared_distances,
)

SEPAL_COLUMNS = ["sepal_length", "sepal_width"]


def load_flowers(dataset):
    return dataset.frame("FROM flowers ORDER BY flower_id").set_index("flower_id")


def collect_by_flower(df):
    return df.toPandas().set_index("flower_id").sort_index()


def test_flower_rows_include_cluster_centres(spark, awkward):
    features = ["petal_length", "sepal_length"]
    rows = collect_by_flower(flowers.flower_clusters(spark, awkward.folder))
    pd.testing.assert_frame_equal(
        rows[[*features, "species"]], load_flowers(awkward)[[*features, "species"]]
    )
    assert set(rows.cluster) == {"cluster_0", "cluster_1", "cluster_2", None}
    assert_good_clustering(rows, features, "cluster", 3)
    means = rows.groupby("cluster")[features].transform("mean")
    np.testing.assert_allclose(
        rows[["centre_petal_length", "centre_sepal_length"]], means
    )


def test_raw_clusters_use_all_rows_and_scaled_clusters_use_train_only(spark, awkward):
    source = load_flowers(awkward)
    rows = collect_by_flower(
        flowers.flower_scaled_clusters(spark, awkward.folder)
    ).join(source[SEPAL_COLUMNS])
    train_mask = rows.split == "train"
    scaled_columns = [f"{name}_scaled" for name in SEPAL_COLUMNS]
    assert split_sizes(rows) == expected_modelling_sizes(len(source))
    np.testing.assert_allclose(
        rows[scaled_columns],
        source[SEPAL_COLUMNS].apply(min_max_scaled, fitted_on=train_mask),
    )
    assert_good_clustering(rows, SEPAL_COLUMNS, "raw_cluster", 3)
    assert_good_clustering(rows, scaled_columns, "scaled_cluster", 3, fitted=train_mask)


def test_multi_k_assign_returns_one_clustering_per_k(spark, awkward):
    rows = flowers.multi_k_assign(spark, awkward.folder).toPandas()
    finite_count = np.isfinite(load_flowers(awkward)[SEPAL_COLUMNS]).all(axis=1).sum()
    assert rows.groupby("k").flower_id.nunique().to_dict() == dict.fromkeys(
        range(2, 6), finite_count
    )
    for k, clustering in rows.groupby("k"):
        assert_good_clustering(clustering, SEPAL_COLUMNS, "cluster", k)


def test_cluster_species_counts_match_crosstab(spark, awkward):
    result = flowers.clusters_against_species(spark, awkward.folder).toPandas()
    source = awkward.frame(
        "FROM flowers WHERE isfinite(sepal_length + sepal_width + petal_length + petal_width)"
    )
    measurements = source[list(flowers.MEASURES)].to_numpy()
    sq_dists = squared_distances(
        measurements, list(result.groupby("cluster").centre.first())
    )
    counts = result.pivot(index="species", columns="cluster", values="flower_count")
    np.testing.assert_array_equal(
        counts, pd.crosstab(source.species, sq_dists.argmin(axis=1))
    )
    assert (
        result.species_total == result.groupby("species").flower_count.transform("sum")
    ).all()
    assert sq_dists.min(axis=1).sum() <= 1.01 * best_inertia(measurements, 3)


def test_features_and_labels_are_partitioned_by_split(spark, awkward, tmp_path):
    rows = collect_by_flower(flowers.split_xy(spark, awkward.folder, str(tmp_path)))
    assert split_sizes(rows) == expected_modelling_sizes(len(load_flowers(awkward)))
    x, y = (
        pd.read_parquet(tmp_path / "split_xy" / name / "split=test")
        for name in ("X", "y")
    )
    rejoined = x.merge(y).set_index("flower_id").sort_index()
    pd.testing.assert_frame_equal(rejoined, load_flowers(awkward)[rows.split == "test"])


def test_flower_elbow_curve_matches_independent_fits(spark, awkward):
    curve = flowers.flower_elbow_curve(spark, awkward.folder).collect()
    sepals = awkward.frame(
        "SELECT sepal_length, sepal_width FROM flowers WHERE isfinite(sepal_length + sepal_width)"
    )
    assert [row.k for row in curve] == list(range(2, 12))
    assert all(
        0.9 <= row.inertia / best_inertia(sepals.to_numpy(), row.k) <= 1.03
        for row in curve
    )


def test_point_elbow_curve_matches_independent_fits_on_train(spark, small):
    curve = points.point_elbow_curve(spark, small.folder).collect()
    train = (
        points.point_clusters(spark, small.folder)
        .where("split = 'train'")
        .toPandas()[["x", "y"]]
        .to_numpy()
    )
    assert [row.k for row in curve] == list(range(2, 12))
    assert all(0.9 <= row.inertia / best_inertia(train, row.k) <= 1.05 for row in curve)


def test_sample_returns_ten_distinct_source_rows(spark, awkward):
    rows = collect_by_flower(flowers.sample_n(spark, awkward.folder))
    assert sorted(rows.pop("draw_no")) == list(range(1, 11)) and rows.index.is_unique
    pd.testing.assert_frame_equal(rows, load_flowers(awkward).loc[rows.index])


def test_training_points_are_clustered_and_invalid_lines_quarantined(
    spark, awkward, tmp_path
):
    result = points.point_clusters(spark, awkward.folder, str(tmp_path))
    valid_sql = f"SELECT line_id, x, y FROM ({CSV_SCAN}) WHERE status = 'ok'"
    assert_matches_sql(result.select("line_id", "x", "y"), awkward, valid_sql)
    rows = result.toPandas()
    assert split_sizes(rows) == expected_holdout_sizes(len(rows), 0.2, 0.25)
    assert_good_clustering(rows, ["x", "y"], "cluster", 4, fitted=rows.split == "train")
    np.testing.assert_allclose(
        rows[["centre_x", "centre_y"]],
        rows.groupby("cluster")[["x", "y"]].transform("mean"),
    )
    invalid_sql = f"""SELECT file_name, line_no, line_text, status
                    FROM ({CSV_SCAN}) JOIN point_lines USING (line_id, file_name) WHERE status <> 'ok'"""
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "point_clusters/quarantine")),
        awkward,
        invalid_sql,
    )


def test_all_points_form_eight_converged_clusters(spark, awkward):
    result = points.point_clusters_whole(spark, awkward.folder).toPandas()
    xy = awkward.frame(f"SELECT x, y FROM ({CSV_SCAN}) WHERE status = 'ok'")
    centres = result[["centre_x", "centre_y"]].to_numpy()
    sq_dists = squared_distances(xy.to_numpy(), centres)
    assert list(result.cluster) == list(range(8)) and set(result.total_points) == {
        len(xy)
    }
    assert list(result.cluster_size) == list(np.bincount(sq_dists.argmin(axis=1)))
    assert (
        abs(xy.groupby(sq_dists.argmin(axis=1)).mean() - centres)
        <= 0.004 * np.ptp(xy, axis=0)
    ).all(axis=None)
    assert result.inertia.sum() <= 1.05 * best_inertia(xy.to_numpy(), 8)
