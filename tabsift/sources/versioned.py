"""Versioned storage with atomic commits.

Data is always written to new directories. A commit takes effect when a small versioned manifest referencing
those directories is published, so an interruption leaves either the old state or the new one. Each
directory has one writer at a time. Cleanup of superseded data is left to the platform's retention policy.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabsift.functions.names import ColumnNames, as_list, column
from tabsift.runtime import create_small_dataframe
from tabsift.sources import filesystem


class ManifestLog:
    """A directory's log of versioned manifests. The latest manifest describes the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/manifests"

    def latest(self) -> dict | None:
        """Return the latest manifest, or None before the first commit."""
        # Versions are contiguous, so exponential search finds the latest without an unbounded directory listing.
        upper_bound = 1
        while not self._is_unused(upper_bound):
            upper_bound *= 2
        num_versions = bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=self._is_unused
        )
        return self.version(num_versions - 1) if num_versions else None

    def version(self, number: int) -> dict:
        """Return the manifest with the given 0-based version number."""
        return filesystem.read_json(self._spark, self._path(number))

    def publish(self, manifest: dict, previous: dict | None) -> None:
        """Commit ``manifest`` as the version after ``previous``, raising if another writer already committed it."""
        version = 0 if previous is None else previous["version"] + 1
        filesystem.write_json_atomic(
            self._spark, self._path(version), {**manifest, "version": version}
        )

    def _is_unused(self, version: int) -> bool:
        return not filesystem.exists(self._spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"


class ReportTable:
    """A keyed table of aggregates that is fully rewritten on every update."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: ColumnNames):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._key = as_list(key)
        self._figures = [
            name for name in StructType.fromDDL(schema).names if name not in self._key
        ]
        self._log = ManifestLog(spark, folder)

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._rows(self._log.latest())

    def upsert(self, df: DataFrame) -> None:
        """Insert ``df``, replacing existing rows with the same key. This operation is idempotent."""
        self._merge(df, None, lambda metric: F.max_by(metric, "_is_new"))

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Insert ``df``, adding its metrics to existing rows with the same key. Committed batches are skipped."""
        self._merge(df, batch_id, F.sum)

    def _merge(
        self, df: DataFrame, batch_id: int | None, agg_func: Callable[[Column], Column]
    ) -> None:
        previous = self._log.latest()
        last_batch_id = -1 if previous is None else previous["batch_id"]
        if batch_id is not None and batch_id <= last_batch_id:
            return
        existing_df = self._rows(previous).withColumn("_is_new", F.lit(False))
        combined_df = existing_df.unionByName(df.withColumn("_is_new", F.lit(True)))
        agg_exprs = [agg_func(column(name)).alias(name) for name in self._figures]
        snapshot_id = uuid.uuid4().hex
        combined_df.groupBy(*map(column, self._key)).agg(*agg_exprs).write.parquet(
            f"{self._folder}/data/{snapshot_id}"
        )
        self._log.publish(
            {
                "part": snapshot_id,
                "batch_id": last_batch_id if batch_id is None else batch_id,
            },
            previous,
        )

    def _rows(self, manifest: dict | None) -> DataFrame:
        if manifest is None:
            return create_small_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            f"{self._folder}/data/{manifest['part']}"
        )
