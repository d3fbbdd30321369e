"""Scratch storage, caching and concurrent actions for multi-pass jobs."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
# Adaptive query execution would coalesce the shuffle of a table this small into one partition anyway.
ONE_TASK_BYTES = 1024 * 1024

_scratch_groups: ContextVar[tuple[str, ...]] = ContextVar("scratch_groups", default=())


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory for intermediate tables, shared by all executors.

    It is configured by ``spark.checkpoint.dir``. Only a local-mode session may leave that unset; it
    then uses a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    root = tempfile.mkdtemp(prefix="tabsift-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


@contextmanager
def scratch_group(*names: str) -> Iterator[None]:
    """Group the scratch tables created in this context under a subdirectory, e.g. per job or batch."""
    token = _scratch_groups.set((*_scratch_groups.get(), *names))
    try:
        yield
    finally:
        _scratch_groups.reset(token)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path ``<root>/<application>/<groups>/<prefix>-<id>``, so retention rules can identify its owner."""
    parent_dirs = [
        get_scratch_root(spark),
        spark.sparkContext.applicationId,
        *_scratch_groups.get(),
    ]
    return "/".join([*parent_dirs, f"{prefix}-{uuid.uuid4().hex}"])


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in shared storage, where it survives executor loss.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_summary(df: DataFrame) -> DataFrame:
    """Materialize distinct rows with :func:`stage` for repeated aggregation.

    A result of at most ``ONE_TASK_BYTES`` is coalesced to one partition, which avoids a shuffle in
    downstream aggregations and windows. This changes the plan, never the result.
    """
    staged_df = stage(df)
    return (
        staged_df.coalesce(1)
        if size_in_bytes(staged_df) <= ONE_TASK_BYTES
        else staged_df
    )


def size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size statistic: the file size for a stored table, otherwise an estimate."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the context. If the caller already cached it, it stays cached."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    # Use a new DataFrame, because one that has already been planned never picks up a later cache.
    cached_df = df.select("*").persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, for work that is compute-heavy relative to its input size."""
    return min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * spark.sparkContext.defaultParallelism,
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted statistics, via Arrow so that reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` rather than truncating if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return rows
