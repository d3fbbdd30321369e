import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsift.operators.clustering import ClusterModel
from tabsift.operators.clustering.centre_walk import NearestCentreSearch
from tabsift.operators.clustering.many_centres import with_nearest_centre
from tabsift.plans.property_clusters import nearest_zip_centre
from tabsift.runtime import create_small_dataframe
from tests.checks import INF, NAN, get_executed_plan, squared_distances

COORDINATE = st.integers(-3, 3).map(float) | st.floats(
    allow_nan=False, allow_infinity=False
)
POINTS = st.lists(st.tuples(COORDINATE, COORDINATE), min_size=1, max_size=30).map(
    np.array
)


@settings(max_examples=500)
@given(POINTS, POINTS)
def test_search_matches_brute_force_at_any_magnitude(points, centres):
    labels, min_distances, _ = NearestCentreSearch(centres.T).search(points.T)
    with np.errstate(over="ignore"):
        distances = squared_distances(points, centres)
    assert (
        labels.tolist() == distances.argmin(axis=1).tolist()
        and min_distances.tolist() == distances.min(axis=1).tolist()
    )


@pytest.mark.parametrize(("block_centres", "most_measured"), [(2048, 50), (180, 100)])
def test_five_hundred_centres_with_ties(spark, block_centres, most_measured):
    rng = np.random.default_rng(0)
    centres = 2.0 * rng.integers(30, size=(500, 2))
    points = rng.integers(-5, 65, size=(5000, 2))
    centres_df = spark.createDataFrame(
        pd.DataFrame(centres, columns=["x", "y"]).reset_index()[::-1]
    )
    points_df = spark.createDataFrame(
        pd.DataFrame(points, columns=["x", "y"]).reset_index()
    )
    result_df = with_nearest_centre(
        points_df, centres_df, ["x", "y"], "index", block_centres=block_centres
    )
    actual = result_df.select("index", "nearest.*").toPandas().sort_values("index")

    distances = squared_distances(points, centres)
    assert (
        (distances == distances.min(axis=1, keepdims=True)).sum(axis=1) > 1
    ).sum() > 1000
    assert actual.label.tolist() == distances.argmin(axis=1).tolist()
    assert actual.squared_distance.tolist() == distances.min(axis=1).tolist()
    assert actual.measured.mean() < most_measured
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("over_rows(") == 1
    )


def test_centre_pruning_does_not_change_assignments(spark, monkeypatch):
    centres = (2.0 * np.random.default_rng(0).integers(6, size=(30, 2))).tolist()
    model = ClusterModel(["x", "y"], [0.1, 0.3], centres)
    df = spark.range(300).selectExpr("nullif(id % 17, 16) AS x", "id div 17 AS y")
    expected = model.assign(df, label="label", distance="distance").collect()
    monkeypatch.setattr("tabsift.operators.clustering.model.MAX_SPELLED_OUT", 8)
    monkeypatch.setattr("tabsift.operators.clustering.many_centres.BLOCK_CENTRES", 16)
    pruned_df = model.assign(df, label="label", distance="distance")
    assert (
        pruned_df.collect() == expected
        and get_executed_plan(pruned_df).count("over_rows(") == 2
    )


def test_model_with_five_hundred_centres_matches_brute_force(spark):
    centres = np.random.default_rng(0).integers(20, size=(500, 3)).astype(float)
    df = spark.range(4000).selectExpr("id % 19 AS x", "id % 23 AS y", "id % 17 AS z")
    actual = (
        ClusterModel(df.columns, [1, 1, 1], centres.tolist()).members(df).toPandas()
    )
    assert (
        actual.cluster.tolist()
        == squared_distances(actual[df.columns].to_numpy(), centres)
        .argmin(axis=1)
        .tolist()
    )


def test_handles_null_and_non_finite_points_and_centres(spark):
    points_df = create_small_dataframe(
        spark,
        [(value, "kept") for value in (1.0, None, NAN, INF)],
        "`a.x` double, _best string",
    )
    centres = [("far", 5.0), (None, 1.0), ("lost", NAN), ("also far", -3.0)]
    centres_df = create_small_dataframe(spark, centres, "name string, `a.x` double")
    result_df = with_nearest_centre(points_df, centres_df, ["a.x"], "name")
    assert [row.nearest and row.nearest[:2] for row in result_df.collect()] == [
        (16, "also far"),
        None,
        None,
        None,
    ]
    assert result_df.columns == [*points_df.columns, "nearest"]
    assert {
        row.nearest
        for row in with_nearest_centre(
            points_df, centres_df.limit(0), ["a.x"], "name"
        ).collect()
    } == {None}


def test_job_reports_skipped_distance_computations(spark, medium, tmp_path):
    nearest_zip_centre(spark, medium.folder, str(tmp_path))
    computed, skipped = spark.read.parquet(
        f"{tmp_path}/nearest_zip_centre/effort"
    ).first()
    geocoded_sql = (
        "FROM properties_2017 WHERE isfinite(latitude) AND isfinite(longitude)"
    )
    assert (computed + skipped,) == medium.execute(
        f"SELECT count(*) * count(DISTINCT regionidzip) {geocoded_sql}"
    ).fetchone()
    assert skipped > 8 * computed
