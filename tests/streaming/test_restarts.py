"""Test that no rows are lost or duplicated when a job fails after writing a batch but before Spark commits it."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tabsift.operators.clustering import ClusterModel
from tabsift.plans import streams, streams_sql
from tabsift.runtime import create_small_dataframe
from tabsift.streaming.clusters import MonthlyKMeans, SegmentRouter
from tabsift.streaming.landing import read_landing
from tabsift.streaming.latest import LatestRowsJob
from tabsift.streaming.monitors import MonthlyErrors, NullMonitor
from tabsift.streaming.screening import CsvFileLoader, OutlierScreen
from tests.checks import assert_matches_sql, rows_of


def run_with_restart(monkeypatch, job_class, run_job):
    original_store = job_class.store

    def store_then_fail(job, batch_df, batch_id):
        original_store(job, batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(job_class, "store", store_then_fail)
        run_job()
    return run_job()


@pytest.mark.parametrize(
    ("job", "job_class", "sql"),
    [
        (
            streams.stream_property_snapshot,
            LatestRowsJob,
            streams_sql.STREAM_PROPERTY_SNAPSHOT,
        ),
        (streams.stream_null_monitor, NullMonitor, streams_sql.STREAM_NULL_MONITOR),
        (
            streams.stream_outlier_screen,
            OutlierScreen,
            streams_sql.STREAM_OUTLIER_SCREEN,
        ),
        (streams.stream_county_errors, MonthlyErrors, streams_sql.STREAM_COUNTY_ERRORS),
        (streams.stream_point_files, CsvFileLoader, streams_sql.STREAM_POINT_FILES),
        (
            streams.stream_segment_assign,
            SegmentRouter,
            streams_sql.STREAM_SEGMENT_ASSIGN,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restarted_job_matches_batch_result(
    spark, small, tmp_path, monkeypatch, job, job_class, sql
):
    result_df = run_with_restart(
        monkeypatch, job_class, lambda: job(spark, small.folder, str(tmp_path))
    )
    assert_matches_sql(result_df, small, sql)


def test_ingests_files_arriving_after_backfill(spark, small, tmp_path):
    initial_count = (
        streams.stream_null_monitor(spark, small.folder, str(tmp_path))
        .toPandas()
        .row_count.sum()
    )
    small.execute(
        f"COPY (FROM predictions_2017) TO '{tmp_path}/stream_null_monitor/landing/again.parquet'"
    )
    assert (
        streams.stream_null_monitor(spark, small.folder, str(tmp_path))
        .toPandas()
        .row_count.sum()
        == 2 * initial_count
    )


def test_monthly_centroids_are_independent_of_batch_boundaries(
    spark, tmp_path, monkeypatch
):
    schema = "x double, loaded_at timestamp_ntz"
    landing_dir = str(tmp_path / "landing")
    # x = 6 is assigned using the pre-January centroids, even though x = 4 arrived in an earlier batch.
    for batch in ([(4, 1)], [(6, 1), (None, 2), (4.5, 3), (5.1, 4)], [(10, 4)]):
        rows = [(x, datetime(2017, month, 15)) for x, month in batch]
        create_small_dataframe(spark, rows, schema).coalesce(1).write.mode(
            "append"
        ).parquet(landing_dir)
    job = MonthlyKMeans(
        spark, str(tmp_path / "job"), ClusterModel(["x"], [1], [[0], [10]], ["a", "b"])
    )
    run_with_restart(
        monkeypatch,
        MonthlyKMeans,
        lambda: job.catch_up(read_landing(spark, landing_dir, schema, 1)),
    )
    assert rows_of(job.history()) == [
        (date(2017, 1, 1), "a", 1, 1, 4),
        (date(2017, 1, 1), "b", 1, 1, 6),
        (date(2017, 3, 1), "a", 1, 2, 4.25),
        (date(2017, 3, 1), "b", 0, 1, 6),
        (date(2017, 4, 1), "a", 1, 3, 13.6 / 3),
        (date(2017, 4, 1), "b", 1, 2, 8),
    ]
    assert job.model().centres == [[13.6 / 3], [8]]
