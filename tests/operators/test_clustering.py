import numpy as np
import pytest

from tabsift.operators.clustering import (
    ClusterModel,
    KMeans,
    grid,
    kmeans,
    measure,
    refit,
)
from tabsift.operators.clustering.diagnostics import (
    cluster_profile,
    elbow_scores,
    silhouettes,
)
from tabsift.operators.clustering.grouped import cluster_within_groups
from tabsift.operators.clustering.training_tables import write_cluster_tables
from tabsift.runtime import create_small_dataframe
from tests.checks import (
    INF,
    NAN,
    assert_good_clustering,
    best_inertia,
    get_executed_plan,
    rows_of,
    squared_distances,
)

XY = ["x", "y"]


def make_points_df(spark, points):
    return create_small_dataframe(
        spark, np.asarray(points, dtype=float).tolist(), "x double, y double"
    )


def make_blobs(num_rows=3000):
    rng = np.random.default_rng(5)
    return rng.normal(size=(num_rows, 2)) + rng.choice(
        [[0, 0], [6, 1], [2, 7]], num_rows
    )


@pytest.mark.parametrize("fold", [False, True])
def test_clusters_two_pairs_and_ignores_non_finite_points(spark, fold):
    df = make_points_df(spark, [(0, 0), (0, 2), (10, 0), (10, 2), (NAN, 1), (1, INF)])
    fit = KMeans(XY, fold_equal_points=fold).fit(df, 2)
    assert rows_of(fit.table(spark)) == [(0, 0, 1, 2, 2), (1, 10, 1, 2, 2)]


def test_cluster_count_is_capped_by_distinct_points(spark):
    fit = KMeans(XY, scales=[0.3, 0.7]).fit(
        make_points_df(spark, [(0.1, 0.1)] * 7 + [(2, 2)]), 5
    )
    assert (fit.sizes, fit.inertia) == ([7, 1], pytest.approx(0))


def test_fit_is_independent_of_partitioning(spark):
    df = make_points_df(spark, make_blobs())
    coalesced_fit, repartitioned_fit = (
        KMeans(XY).fit(input_df, 5) for input_df in (df.coalesce(1), df.repartition(7))
    )
    assert coalesced_fit.sizes == repartitioned_fit.sizes
    np.testing.assert_allclose(
        coalesced_fit.model.centres, repartitioned_fit.model.centres, rtol=1e-12
    )


def test_grid_cells_for_rounded_values_are_independent_of_partitioning(spark):
    values = np.random.default_rng(8).normal(5, 1, (20_000, 4)).round(1)
    df = create_small_dataframe(
        spark, values.tolist(), "a double, b double, c double, d double"
    )
    coalesced_cells, repartitioned_cells = (
        grid.summarize_on_grid(
            kmeans.weighted_points(input_df, df.columns), df.columns, np.ones(4), 3
        )[0]
        for input_df in (df.coalesce(1), df.repartition(7))
    )
    np.testing.assert_array_equal(coalesced_cells, repartitioned_cells)


def test_extreme_outlier_does_not_mask_other_clusters(spark):
    points = np.vstack([make_blobs(), [[1e9, -1e9]]])
    fit = KMeans(XY).fit(make_points_df(spark, points), 4)
    assert fit.inertia <= 1.001 * best_inertia(make_blobs(), 3)


@pytest.mark.parametrize(
    "strays",
    [
        [[1e20, 1e20]],
        [[3.4e38, -3.4e38]] * 3,
        [
            [1e6, 1e6],
            [1e12, 1e12],
            [-1e25, 1e25],
            [1e25, 1e25],
            [1.000001e25, 1e25],
            [1e140, 1e140],
        ],
        [[1.7e308, 0.0], [-1.7e308, 0.0]],
    ],
)
@pytest.mark.parametrize("max_updates", [0, 300])
def test_outliers_of_any_magnitude_get_their_own_clusters(spark, strays, max_updates):
    k = 3 + len(np.unique(strays, axis=0))
    fit = KMeans(XY, max_updates=max_updates).fit(
        make_points_df(spark, np.vstack([make_blobs(), strays])), k
    )
    assert len(fit.sizes) == k and min(fit.sizes) > 0
    assert fit.inertia <= 1.001 * best_inertia(make_blobs(), 3)


def test_sweep_selects_initialization_with_lowest_exact_inertia(spark):
    df = make_points_df(spark, np.random.default_rng(1).random((20_000, 2)))
    for k, fit in KMeans(XY).sweep(df, [6, 11]).items():
        inertias = [
            candidate.inertia for candidate in KMeans(XY).fit_every_start(df, k)
        ]
        assert fit.inertia == pytest.approx(min(inertias), rel=1e-11) and max(
            inertias
        ) > min(inertias)


def test_grouped_clustering_is_robust_to_sentinel_value(spark):
    df = make_points_df(spark, np.vstack([make_blobs(), [[1e20, 1e20]]])).selectExpr(
        "*", "1 AS area"
    )
    clustered_pdf = cluster_within_groups(df, "area", XY, 4).toPandas()
    assert_good_clustering(clustered_pdf, ["x_scaled", "y_scaled"], "cluster", 4)


def test_clusters_high_dimensional_data(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(1500, 20)) + rng.choice(
        3 * rng.normal(size=(4, 20)), 1500
    )
    df = create_small_dataframe(
        spark, points.tolist(), ", ".join(f"f{axis} double" for axis in range(20))
    )
    assert KMeans(df.columns).fit(df, 4).inertia <= 1.001 * best_inertia(points, 4)


def test_grid_summary_is_bounded_and_counts_every_point(spark):
    df = spark.range(400_000).selectExpr("sin(id) AS x", "cos(id * 1.7) AS y")
    cells, weights = grid.summarize_on_grid(
        kmeans.weighted_points(df, XY), XY, np.ones(2), 3
    )
    assert len(cells) <= grid.MAX_GRID_CELLS and weights.sum() == 400_000


def test_recovers_from_initialization_with_empty_cluster(spark, monkeypatch):
    initial_centres = np.array([[[0.0, 0.0], [100.0, 100.0]]] * kmeans.NUM_STARTS)
    monkeypatch.setattr(kmeans, "draw_starts", lambda *_: initial_centres)
    assert KMeans(XY, max_updates=0).fit(
        make_points_df(spark, [(0, 0), (0, 1), (9, 0)]), 2
    ).sizes == [2, 1]


def test_assign_picks_first_centre_on_ties_and_avoids_shuffle(spark):
    model = ClusterModel(XY, [2, 1], [[0, 0], [2, 0]], ["near", "far"])
    scored_df = model.assign(
        make_points_df(spark, [(1, 3), (2, 0), (NAN, 0)]), label="name", distance="gap"
    ).drop(*XY)
    assert list(map(tuple, scored_df.collect())) == [
        (0, "near", 13),
        (1, "far", 0),
        (None, None, None),
    ]
    assert "Exchange" not in get_executed_plan(scored_df)


def test_null_check_does_not_recompute_distances(spark):
    df = spark.range(5).selectExpr("id AS x", "id AS y")
    members_df = ClusterModel(XY, [1, 1], [[0, 0], [2, 0]]).members(df, label="name")
    assert get_executed_plan(members_df.where("name IS NOT NULL")).count(
        "pow("
    ) == get_executed_plan(members_df).count("pow(")


def test_model_rejects_missing_features_and_duplicate_names(spark):
    with pytest.raises(ValueError, match="lacks"):
        ClusterModel(["x", "z"], [1, 1], [[0, 0]]).assign(
            make_points_df(spark, [(0, 0)])
        )
    with pytest.raises(ValueError, match="different names"):
        ClusterModel(XY, [1, 1], [[0, 0], [1, 1]], ["same", "same"])


def test_refit_preserves_names_and_centres_of_empty_clusters(spark):
    model = ClusterModel(XY, [1, 1], [[9, 0], [50, 50], [1, 0]], ["a", "unused", "b"])
    df = make_points_df(spark, [(0, 0), (4, 0), (5.5, 0), (20, 0)])
    fit = refit(df, model)
    assert (fit.model.names, fit.sizes) == (model.names, [1, 0, 3])
    np.testing.assert_allclose(fit.model.centres, [[20, 0], [50, 50], [9.5 / 3, 0]])
    assert ("unused", 0, 0.0, None, 0.0) in rows_of(cluster_profile(df, model, "x"))


def test_silhouettes_match_pairwise_definition(spark):
    points = np.vstack([make_blobs(300).round(), [[40, 40]]])
    model = ClusterModel(XY, [1, 1], [[0, 0], [6, 1], [2, 7], [40, 40], [-90, 0]])
    labels = squared_distances(points, model.centres).argmin(axis=1)
    pairwise_distances = squared_distances(points, points)
    expected = []
    for cluster in range(3):
        distances = pairwise_distances[labels == cluster]
        intra_dist = distances[:, labels == cluster].sum(axis=1) / (len(distances) - 1)
        inter_dist = np.min(
            [
                distances[:, labels == other].mean(axis=1)
                for other in range(4)
                if other != cluster
            ],
            axis=0,
        )
        expected.append(
            ((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)).mean()
        )
    df = make_points_df(spark, points)
    assert silhouettes(df, [measure(df, model)]) == [
        pytest.approx([*expected, 0, None])
    ]


def test_elbow_score_peaks_where_curve_flattens():
    scores = elbow_scores({2: 100, 3: 60, 4: 20, 5: 17, 6: 15, 7: 14})
    assert max(scores, key=scores.get) == 4
    assert elbow_scores({2: 5.0}) == {2: 0.0}


def test_groups_of_any_size_have_no_empty_clusters(spark, no_broadcast):
    groups = {
        "large": make_blobs(20_000),
        "single": [(1, 1)],
        "twins": [(0.1, 1), (0.1, 1), (0.1, 1), (3, 1)],
        "squeezed": [(0, 0), (1, 0), (2, 0), (3, 0), (1e7, 0)],
        None: [(5, 5)],
    }
    rows = [
        (name, float(x), float(y)) for name, points in groups.items() for x, y in points
    ]
    result = cluster_within_groups(
        create_small_dataframe(spark, rows, "g string, x double, y double"), "g", XY, 3
    ).toPandas()
    group_stats = {
        name: (set(group.k), sorted(group.cluster.value_counts()))
        for name, group in result.groupby("g")
    }
    assert group_stats.pop("large") == ({3}, pytest.approx([6667] * 3, rel=0.05))
    assert group_stats == {
        "single": ({1}, [1]),
        "twins": ({2}, [1, 3]),
        "squeezed": ({3}, [1, 2, 2]),
    }
    assert len(result) == len(rows) - 1


def test_write_cluster_tables_overwrites_all_partitions(spark, tmp_path):
    model = ClusterModel(XY, [1, 1], [[0, 0], [9, 9]], ["low", "high"])
    path = tmp_path / "clusters"
    df = make_points_df(spark, [(0, 1), (9, 8)]).selectExpr("*", "x + y AS total")
    write_cluster_tables(df, model, str(path))
    assert rows_of(spark.read.parquet(str(path / "cluster=high"))) == [(17,)]
    assert rows_of(write_cluster_tables(df.where("x = 0"), model, str(path))) == [
        (1, "low")
    ]
