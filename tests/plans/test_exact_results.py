"""Test that every job with a reference SQL query returns the same result as that query."""

import pytest

from tabsift.plans import (
    customer_preparation,
    customer_preparation_sql,
    exchange,
    exchange_sql,
    flowers,
    flowers_sql,
    points,
    points_sql,
    property_clusters,
    property_clusters_sql,
    property_profile,
    property_profile_sql,
    property_quality,
    property_quality_sql,
    segment_models,
    segment_models_sql,
    segment_reports,
    segment_reports_sql,
    snapshot,
    snapshot_analysis,
    snapshot_analysis_sql,
    snapshot_sql,
    streams,
    streams_sql,
    transactions,
    transactions_sql,
)
from tests.checks import assert_matches_sql, get_executed_plan

JOB_SQL_PAIRS = (
    (snapshot.property_snapshot, snapshot_sql.PROPERTY_SNAPSHOT),
    (snapshot.snapshot_funnel, snapshot_sql.SNAPSHOT_FUNNEL),
    (snapshot.lookup_enrich, snapshot_sql.LOOKUP_ENRICH),
    (snapshot.lookup_coverage, snapshot_sql.LOOKUP_COVERAGE),
    (snapshot.snapshot_merge, snapshot_sql.SNAPSHOT_MERGE),
    (snapshot_analysis.property_clean, snapshot_analysis_sql.PROPERTY_CLEAN),
    (snapshot_analysis.property_wrangle, snapshot_analysis_sql.PROPERTY_WRANGLE),
    (snapshot_analysis.property_summary, snapshot_analysis_sql.PROPERTY_SUMMARY),
    (property_profile.head_rows, property_profile_sql.HEAD_ROWS),
    (property_profile.column_info, property_profile_sql.COLUMN_INFO),
    (property_profile.describe_numeric, property_profile_sql.DESCRIBE_NUMERIC),
    (property_profile.value_counts, property_profile_sql.VALUE_COUNTS),
    (property_profile.column_roles, property_profile_sql.COLUMN_ROLES),
    (property_profile.distinct_values, property_profile_sql.DISTINCT_VALUES),
    (property_profile.county_counts, property_profile_sql.COUNTY_COUNTS),
    (property_profile.zero_counts, property_profile_sql.ZERO_COUNTS),
    (property_profile.histogram, property_profile_sql.HISTOGRAM),
    (property_profile.pair_grid, property_profile_sql.PAIR_GRID),
    (property_profile.sort_rows, property_profile_sql.SORT_ROWS),
    (
        property_profile.approx_frequent_values,
        property_profile_sql.APPROX_FREQUENT_VALUES,
    ),
    (property_quality.nulls_by_column, property_quality_sql.NULLS_BY_COLUMN),
    (property_quality.nulls_by_row, property_quality_sql.NULLS_BY_ROW),
    (property_quality.drop_sparse_columns, property_quality_sql.DROP_SPARSE_COLUMNS),
    (property_quality.drop_sparse_rows, property_quality_sql.DROP_SPARSE_ROWS),
    (property_quality.handle_missing, property_quality_sql.HANDLE_MISSING),
    (property_quality.iqr_bounds, property_quality_sql.IQR_BOUNDS),
    (
        property_quality.upper_outlier_columns,
        property_quality_sql.UPPER_OUTLIER_COLUMNS,
    ),
    (property_quality.minmax_columns, property_quality_sql.MINMAX_COLUMNS),
    (transactions.exact_quantiles, transactions_sql.EXACT_QUANTILES),
    (transactions.iqr_filter, transactions_sql.IQR_FILTER),
    (transactions.upper_outlier_distance, transactions_sql.UPPER_OUTLIER_DISTANCE),
    (transactions.latest_dates, transactions_sql.LATEST_DATES),
    (transactions.latest_per_key, transactions_sql.LATEST_PER_KEY),
    (transactions.attach_by_key, transactions_sql.ATTACH_BY_KEY),
    (transactions.profile_merge, transactions_sql.PROFILE_MERGE),
    (transactions.parcel_feature_store, transactions_sql.PARCEL_FEATURE_STORE),
    (transactions.delinquent_sales, transactions_sql.DELINQUENT_SALES),
    (transactions.running_distinct_counts, transactions_sql.RUNNING_DISTINCT_COUNTS),
    (property_clusters.nearest_zip_centre, property_clusters_sql.NEAREST_ZIP_CENTRE),
    (
        customer_preparation.customer_cached_extract,
        customer_preparation_sql.CUSTOMER_CACHED_EXTRACT,
    ),
    (customer_preparation.customer_summary, customer_preparation_sql.CUSTOMER_SUMMARY),
    (customer_preparation.one_hot_append, customer_preparation_sql.ONE_HOT_APPEND),
    (customer_preparation.one_hot_replace, customer_preparation_sql.ONE_HOT_REPLACE),
    (customer_preparation.minmax_train_fit, customer_preparation_sql.MINMAX_TRAIN_FIT),
    (
        customer_preparation.saved_preparation_apply,
        customer_preparation_sql.SAVED_PREPARATION_APPLY,
    ),
    (segment_reports.kmeans_assign, segment_reports_sql.KMEANS_ASSIGN),
    (segment_reports.segment_profile, segment_reports_sql.SEGMENT_PROFILE),
    (segment_reports.cluster_silhouette, segment_reports_sql.CLUSTER_SILHOUETTE),
    (segment_reports.cluster_centroids, segment_reports_sql.CLUSTER_CENTROIDS),
    (segment_reports.cluster_facets, segment_reports_sql.CLUSTER_FACETS),
    (segment_reports.box_stats, segment_reports_sql.BOX_STATS),
    (segment_models.cluster_as_feature, segment_models_sql.CLUSTER_AS_FEATURE),
    (segment_models.cluster_as_target, segment_models_sql.CLUSTER_AS_TARGET),
    (segment_models.cluster_segments, segment_models_sql.CLUSTER_SEGMENTS),
    (flowers.group_mean, flowers_sql.GROUP_MEAN),
    (points.csv_scan, points_sql.CSV_SCAN),
    (points.csv_infer_types, points_sql.CSV_INFER_TYPES),
    (exchange.csv_sink, exchange_sql.CSV_SINK),
    (exchange.csv_copy_audit, exchange_sql.CSV_COPY_AUDIT),
    (streams.stream_property_snapshot, streams_sql.STREAM_PROPERTY_SNAPSHOT),
    (streams.stream_null_monitor, streams_sql.STREAM_NULL_MONITOR),
    (streams.stream_outlier_screen, streams_sql.STREAM_OUTLIER_SCREEN),
    (streams.stream_county_errors, streams_sql.STREAM_COUNTY_ERRORS),
    (streams.stream_point_files, streams_sql.STREAM_POINT_FILES),
    (streams.stream_segment_assign, streams_sql.STREAM_SEGMENT_ASSIGN),
)
JOB_SQL_BY_NAME = {job.__name__: (job, sql) for job, sql in JOB_SQL_PAIRS}
JOBS_WITH_JOINS = (
    "property_snapshot",
    "snapshot_merge",
    "latest_per_key",
    "value_counts",
    "sort_rows",
    "cluster_centroids",
    "csv_scan",
)


@pytest.fixture(scope="module")
def outcomes(spark, awkward, run_selected):
    return run_selected(lambda name: JOB_SQL_BY_NAME[name][0](spark, awkward.folder))


@pytest.mark.parametrize("name", JOB_SQL_BY_NAME)
def test_job_matches_reference_sql(outcomes, awkward, name):
    result = outcomes[name].result()
    sql = JOB_SQL_BY_NAME[name][1]
    assert_matches_sql(result, awkward, sql)
    assert not any(
        node in get_executed_plan(result)
        for node in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
    )


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, awkward, no_broadcast, name
):
    job, sql = JOB_SQL_BY_NAME[name]
    result = job(spark, awkward.folder)
    assert_matches_sql(result, awkward, sql)
    assert "Broadcast" not in get_executed_plan(result)
