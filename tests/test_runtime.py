from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from tabsift.runtime import (
    cached,
    collect_bounded,
    run_in_parallel,
    get_scratch_root,
    create_small_dataframe,
    stage,
    stage_summary,
)
from tests.checks import get_executed_plan, rows_of


def test_stage_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_scratch_root(spark) == checkpoint_dir
    assert all(checkpoint_dir in path for path in stage(spark.range(3)).inputFiles())
    assert rows_of(stage(spark.range(2))) == [(0,), (1,)]


@pytest.mark.parametrize(
    ("rows", "is_shuffled"), [(0, False), (1000, False), (300_000, True)]
)
def test_only_small_summaries_are_aggregated_without_shuffle(spark, rows, is_shuffled):
    counts_df = (
        stage_summary(spark.range(rows).selectExpr("id % 2 AS k", "xxhash64(id) AS v"))
        .groupBy("k")
        .count()
    )
    assert ("Exchange" in get_executed_plan(counts_df)) == is_shuffled
    assert sum(count for _, count in counts_df.collect()) == rows


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_cached_persists_inside_context_and_unpersists_on_exit(spark):
    df = spark.range(11)
    df.collect()
    with cached(df) as cached_df:
        assert "InMemoryTableScan" in get_executed_plan(cached_df)
    assert df.storageLevel == StorageLevel.NONE


def test_cached_does_not_unpersist_already_persisted_dataframe(spark):
    df = spark.range(12).persist()
    with cached(df):
        pass
    assert df.storageLevel != StorageLevel.NONE
    df.unpersist()


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [lambda: 1 / 0])


def test_collect_bounded_raises_instead_of_truncating(spark):
    df = create_small_dataframe(spark, [(1,), (2,), (3,)], "n int")
    assert len(collect_bounded(df, 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_bounded(df, 2, "rows")
