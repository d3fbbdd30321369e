"""Test jobs on tables with sentinel values, long-tailed distributions and modified historical data."""

import re

import pytest

from tabsift.plans import (
    customer_preparation,
    flowers,
    points,
    property_clusters,
    segment_models,
    segmentation,
)
from tabsift.plans.snapshot_analysis import property_clean
from tabsift.plans.transactions import profile_merge
from tests.checks import assert_good_clustering, get_executed_plan
from tests.datasets import write_tables_with_overrides

MAX_BIGINT = 2**63 - 1


@pytest.fixture(scope="module")
def sentinels(small, tmp_path_factory):
    sentinel_rows = {
        "point_lines": "-1 line_id, min(file_name) file_name, 999999 line_no, '1e20,1e20' line_text "
        "FROM point_lines WHERE line_no = 1 AND line_text = 'x,y'",
        "properties_2017": "-1 id, -1 parcelid, 3.4e38 latitude, 3.4e38 longitude",
        "flowers": "-1 flower_id, 1e20 sepal_length, 1e20 sepal_width, 1e20 petal_length, 1e20 petal_width",
        "mall_customers": f"-1 customer_id, {MAX_BIGINT} age, {MAX_BIGINT} annual_income, {MAX_BIGINT} spending_score",
    }
    queries = {
        table: f"FROM {table} UNION ALL BY NAME SELECT {row}"
        for table, row in sentinel_rows.items()
    }
    return write_tables_with_overrides(
        small, tmp_path_factory.mktemp("sentinels"), **queries
    ).folder


@pytest.mark.parametrize(
    "job", [points.point_clusters_whole, property_clusters.approx_kmeans]
)
def test_sentinel_forms_singleton_cluster(spark, sentinels, job):
    clusters = sorted(
        (row.cluster_size, row.inertia) for row in job(spark, sentinels).collect()
    )
    assert len(clusters) == 8 and clusters[0] == (1, 0)


@pytest.mark.parametrize("job", [flowers.flower_elbow_curve, segmentation.elbow_curve])
def test_elbow_curve_is_complete_and_decreasing_with_sentinel(spark, sentinels, job):
    k_values, inertias = zip(
        *sorted((row.k, row.inertia) for row in job(spark, sentinels).collect())
    )
    assert k_values == tuple(range(2, 12)) and list(inertias) == sorted(
        set(inertias), reverse=True
    )


def test_sentinel_does_not_degrade_clustering_quality(spark, sentinels):
    for k, rows in flowers.multi_k_assign(spark, sentinels).toPandas().groupby("k"):
        assert_good_clustering(rows, list(flowers.SEPAL), "cluster", k)
    rows = segmentation.segment_customers(spark, sentinels).toPandas()
    scaled_columns = [f"{name}_scaled" for name in segmentation.FEATURES]
    assert_good_clustering(rows, scaled_columns, "cluster", 4, rows.split == "train")
    assert rows.segment_size.min() == 1


def test_classifiers_reach_baseline_accuracy_on_long_tailed_labels(
    spark, medium, tmp_path
):
    label = "CASE WHEN customer_id % 10 < 3 THEN 'bus' ELSE 'route' || customer_id % 2000 END"
    query = f"SELECT * REPLACE (if(group_size >= 4, {label}, transportation) AS transportation) FROM mall_customers"
    tables = write_tables_with_overrides(medium, tmp_path, mall_customers=query)
    group_sizes = tables.frame("SELECT customer_id, group_size FROM mall_customers")
    for job in (
        segment_models.transportation_classifier,
        segment_models.per_segment_models,
    ):
        rows = job(spark, tables.folder).toPandas().merge(group_sizes)
        baseline = rows.groupby("group_size", dropna=False).transportation.transform(
            lambda labels: labels.mode()[0]
        )
        for name in rows.filter(like="predicted"):
            assert (rows[name] == rows.transportation).mean() >= (
                baseline == rows.transportation
            ).mean() - 0.005


def test_saved_preparation_supports_high_cardinality_columns(spark, empty, tmp_path):
    query = """FROM mall_customers UNION ALL BY NAME
        SELECT range AS customer_id, 'tint' || range % 20001 AS hair_color,
               if(range < 20000, TIMESTAMP '2017-01-01', TIMESTAMP '2017-12-01') AS loaded_at FROM range(20003)"""
    data_dir = write_tables_with_overrides(empty, tmp_path, mall_customers=query).folder
    prepared = sorted(
        customer_preparation.saved_preparation_apply(spark, data_dir).collect()
    )
    assert [row[-2:] for row in prepared] == [
        ("", "hair_color=tint20000"),
        ("", ""),
        ("hair_color=tint1", ""),
    ]
    with pytest.raises(ValueError, match="more than 15000 levels"):
        customer_preparation.one_hot_append(spark, data_dir, max_levels=15_000)


def test_closed_month_is_reloaded_on_request(spark, small, tmp_path):
    def get_march_profile(tables, **options):
        profile = profile_merge(spark, tables.folder, f"{tmp_path}/out", **options)
        return profile.where("load_month = '2017-03-01'").first()

    query = "FROM predictions_2017 UNION ALL FROM predictions_2017 WHERE loaded_at < '2017-04-01'"
    duplicated = write_tables_with_overrides(small, tmp_path, predictions_2017=query)
    before = get_march_profile(small)
    assert get_march_profile(duplicated) == before
    after = get_march_profile(duplicated, reload_months=["2017-03"])
    assert (after.month_rows, after.total_rows) == (
        2 * before.month_rows,
        before.total_rows + before.month_rows,
    )


@pytest.mark.parametrize(
    "job",
    [
        property_clean,
        customer_preparation.encode_split_scale,
        segmentation.customer_feature_clusters,
    ],
)
def test_result_does_not_rescan_csv_cache(spark, small, job):
    assert not re.search(
        "scan csv", get_executed_plan(job(spark, small.folder)), re.IGNORECASE
    )
