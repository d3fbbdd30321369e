import numpy as np
import pandas as pd
import pytest

from tabsift.operators.clustering.mixed import MixedClusters, MixedKMeans, inertias
from tabsift.plans.property_clusters import (
    HOME_CATEGORIES,
    HOME_MEASURES,
    property_mixed_clusters,
)
from tabsift.runtime import create_small_dataframe
from tests.checks import (
    INF,
    NAN,
    best_inertia,
    clustering_quality,
    min_max_scaled,
    rows_of,
)


def spelled_out(pdf, numeric_columns, categorical_columns):
    """Build the dense feature matrix in pandas, using min-max scaling and one-hot encoding (first level dropped)."""
    indicators = pd.get_dummies(
        pdf[list(categorical_columns)],
        columns=list(categorical_columns),
        drop_first=True,
    )
    return pd.concat(
        [pdf[list(numeric_columns)].apply(min_max_scaled), indicators], axis=1
    ).to_numpy(float)


def assert_good_fit(assignments, points, k):
    labels = assignments.cluster.to_numpy(int)
    means = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(k)]
    )
    assert assignments.squared_distance.to_numpy() == pytest.approx(
        ((points - means[labels]) ** 2).sum(axis=1), abs=1e-10
    )
    nearest_count, inertia = clustering_quality(points, labels)
    assert set(labels) == set(range(k)) and nearest_count >= 0.995 * len(points)
    assert inertia <= 1.03 * best_inertia(points, k) + 1e-12


@pytest.fixture(scope="module")
def shops(spark):
    """Generate six latent clusters, each with its own dominant level in each of ten categorical columns."""
    rng = np.random.default_rng(1)
    labels = rng.integers(6, size=1500)
    columns = {
        f"c.{n}": np.where(
            rng.random(1500) < 0.6,
            rng.permutation(15)[labels],
            rng.integers(15, size=1500),
        )
        for n in range(10)
    }
    return spark.createDataFrame(
        pd.DataFrame({"kind": labels, "size": rng.normal(labels), **columns})
    )


def test_high_dimensional_fit_matches_reference_kmeans_quality(shops):
    categorical_columns = shops.columns[2:]
    model = MixedKMeans(["size"], categorical_columns).fit(shops, 6)
    assignments = model.assign(shops).toPandas()
    assert len(model.space.features) == 141
    assert_good_fit(
        assignments, spelled_out(assignments, ["size"], categorical_columns), 6
    )
    assert pd.crosstab(assignments.kind, assignments.cluster).max(
        axis=1
    ).sum() > 0.97 * len(assignments)


def test_sweep_has_elbow_at_true_cluster_count(shops):
    categorical_columns = shops.columns[2:]
    curve = inertias(
        shops, MixedKMeans(["size"], categorical_columns).sweep(shops, [1, 5, 6, 7])
    )
    points = spelled_out(shops.toPandas(), ["size"], categorical_columns)
    assert curve[1] == pytest.approx(((points - points.mean(axis=0)) ** 2).sum())
    assert [curve[k] for k in (5, 6, 7)] == pytest.approx(
        [best_inertia(points, k) for k in (5, 6, 7)], rel=0.03
    )
    assert curve[5] - curve[6] > 5 * (curve[6] - curve[7]) > 0


def test_sweep_of_empty_table_has_zero_inertia(shops):
    empty_df = shops.limit(0)
    assert inertias(
        empty_df, MixedKMeans(["size"], ["kind"]).sweep(empty_df, [2, 3])
    ) == {2: 0, 3: 0}


def test_fits_pre_encoded_indicator_columns(spark, shops):
    points = spelled_out(shops.toPandas(), ["size"], shops.columns[2:])
    df = spark.createDataFrame(pd.DataFrame(points).add_prefix("is_"))
    assert_good_fit(
        MixedKMeans(df.columns, []).fit(df, 6).assign(df).toPandas(), points, 6
    )


def test_fit_is_bitwise_identical_across_partitionings(shops):
    estimator = MixedKMeans(["size"], shops.columns[2:5], starts=3)
    expected, actual = (
        estimator.fit(df, 9)
        for df in (shops.coalesce(1), shops.orderBy("size").repartition(7))
    )
    assert np.array_equal(expected.centres, actual.centres) and np.array_equal(
        expected.means, actual.means
    )


def test_reloaded_model_handles_null_non_finite_and_unseen_values(spark, tmp_path):
    rows = [(1.0, 9, 0.0)] * 500 + [
        (1.0, None, -0.0),
        (1.0, 10, NAN),
        (1.0, 11, 2.5),
        (NAN, 12, 7.0),
        (INF, 13, 7.0),
    ]
    df = create_small_dataframe(spark, rows, "x double, code int, grade double")
    MixedKMeans(["x"], ["code", "grade"]).fit(df, 8).save(
        spark, f"{tmp_path}/model.json"
    )
    model = MixedClusters.load(spark, f"{tmp_path}/model.json")
    assert model.space.features == ["x", "code=10", "code=11", "grade=2.5"] and sorted(
        model.sizes
    ) == [1, 1, 501]
    assert [row.squared_distance for row in model.assign(df).tail(6)] == [
        0,
        0,
        0,
        0,
        None,
        None,
    ]
    unseen = model.assign(
        create_small_dataframe(
            spark, [(3.0, 99, None)], "x double, code int, grade double"
        )
    ).first()
    assert (model.sizes[unseen.cluster], unseen.squared_distance) == (501, 4)


def test_rare_levels_get_their_own_clusters_in_skewed_data(spark):
    df = spark.range(100_000).selectExpr("IF(id < 4, STRING(id), 'common') AS name")
    assert sorted(MixedKMeans([], ["name"]).fit(df, 5).sizes) == [1, 1, 1, 1, 99_996]


def test_initially_empty_clusters_are_reseeded(spark, monkeypatch):
    monkeypatch.setattr(
        MixedKMeans,
        "_starts",
        lambda *_: np.array([[[0.5, 0.5], [9.0, 9.0], [8.0, 8.0]]]),
    )
    df = spark.range(40).selectExpr("id AS x", "id % 2 AS side")
    assert len(MixedKMeans(["x"], ["side"]).fit(df, 3).sizes) == 3


def test_rejects_too_many_levels(spark):
    with pytest.raises(ValueError, match="levels"):
        MixedKMeans([], ["id"], max_levels=50).fit(spark.range(100), 2)


def test_property_mixed_clusters_fits_and_writes_summaries(spark, small, tmp_path):
    result_df = property_mixed_clusters(spark, small.folder, str(tmp_path))
    pdf = small.frame("FROM properties_2017").merge(
        result_df.toPandas(), on="id", validate="1:1"
    )
    assert (
        pdf.is_fitted == np.isfinite(pdf[list(HOME_MEASURES)]).all(axis=1)
    ).all() and len(pdf) == result_df.count()
    fitted = pdf[pdf.is_fitted]
    points = spelled_out(fitted, HOME_MEASURES, HOME_CATEGORIES)
    assert set(pdf.feature_count) == {points.shape[1]} and points.shape[1] > 100
    assert_good_fit(fitted, points, 8)

    out_dir = f"{tmp_path}/property_mixed_clusters"
    centres = (
        pd.read_parquet(f"{out_dir}/centres")
        .query("feature == 'fips=6059'")
        .sort_values("cluster")
    )
    assert centres["mean"].tolist() == pytest.approx(
        (fitted.fips == 6059).groupby(fitted.cluster).mean().tolist()
    )
    summary_df = spark.read.parquet(f"{out_dir}/clusters")[
        "cluster", "cluster_size", "mean_yearbuilt", "commonest_fips"
    ]
    assert rows_of(summary_df) == [
        (
            cluster_id,
            len(members),
            pytest.approx(members.yearbuilt.mean()),
            members.fips.mode().min(),
        )
        for cluster_id, members in fitted.groupby("cluster")
    ]
