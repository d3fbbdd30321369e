import json
from datetime import date, datetime
from pathlib import Path

from tabsift.operators.clustering import ClusterModel
from tabsift.operators.latest_store import LatestRowStore
from tabsift.runtime import (
    run_in_parallel,
    new_scratch_path,
    scratch_group,
    create_small_dataframe,
)
from tabsift.streaming.clusters import MonthlyKMeans
from tabsift.streaming.job import StreamJob
from tests.checks import rows_of

POINT_SCHEMA = "x int, loaded_at timestamp_ntz"


def ingest_batch(spark, job, landing_dir, points):
    rows = [(x, datetime(2017, month, 5)) for x, month in points]
    create_small_dataframe(spark, rows, POINT_SCHEMA).write.mode("append").parquet(
        landing_dir
    )
    job.catch_up(spark.readStream.schema(POINT_SCHEMA).parquet(landing_dir))


def test_late_row_for_closed_month_is_quarantined(spark, tmp_path):
    job = MonthlyKMeans(
        spark, f"{tmp_path}/state", ClusterModel(["x"], [1], [[0]], ["all"])
    )
    ingest_batch(spark, job, f"{tmp_path}/in", [(1, 1), (3, 3)])
    ingest_batch(spark, job, f"{tmp_path}/in", [(100, 1), (5, 3)])
    assert rows_of(job.history()) == [
        (date(2017, 1, 1), "all", 1, 1, 1),
        (date(2017, 3, 1), "all", 2, 3, 3),
    ]
    assert rows_of(job.late_rows.read()) == [(100, date(2017, 1, 1))]


def test_manifest_does_not_accumulate_batch_ids(spark, tmp_path):
    store = LatestRowStore(spark, str(tmp_path), "k", "day")
    for batch_id in (0, 1, 2, 0, 1, 2):
        store.merge(
            create_small_dataframe(spark, [(1, 5)], "k int, day int"),
            f"batch/{batch_id}",
        )
    manifest = json.loads(max((tmp_path / "manifests").glob("*.json")).read_text())
    assert store.read().count() == 3 and str(manifest).count("batch/") == 1


def test_scratch_tables_are_grouped_by_job_and_batch(spark, tmp_path):
    scratch_paths = []

    class Recorder(StreamJob):
        def store(self, batch_df, batch_id):
            scratch_paths.extend(
                run_in_parallel(spark, [lambda: Path(new_scratch_path(spark, "stage"))])
            )

    for month in (1, 2):
        ingest_batch(
            spark, Recorder(spark, f"{tmp_path}/state"), f"{tmp_path}/in", [(1, month)]
        )
    assert [path.parent.name for path in scratch_paths] == ["batch-0", "batch-1"]
    assert all(path.parents[1].name.startswith("Recorder-") for path in scratch_paths)
    with scratch_group("nightly"):
        assert Path(new_scratch_path(spark, "stage")).parts[-3:-1] == (
            spark.sparkContext.applicationId,
            "nightly",
        )
