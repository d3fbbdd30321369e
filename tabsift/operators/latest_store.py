"""A merge-on-read table of the latest rows per key that ingests new deliveries without a full rewrite."""

import hashlib
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabsift.functions.names import column
from tabsift.operators.joins import lookup_join, prefilter_by_keys
from tabsift.operators.latest import group_max
from tabsift.runtime import run_in_parallel
from tabsift.sources import filesystem
from tabsift.sources.parquet import write_table
from tabsift.sources.versioned import ManifestLog

_SUPERSEDED = "_superseded"


class LatestRowStore:
    """Stores the result of ``build`` on each key's latest rows, updated incrementally by :meth:`merge`.

    Each merge writes one new part, proportional in size to the delivery. It contains the new rows and, for each
    affected key, the latest date and the date it supersedes. Dates only advance, so a superseded (key, date)
    is a permanent tombstone whose rows are filtered out on read. :meth:`compact` rewrites all parts as one.

    Args:
        key: The column that identifies an entity.
        date: The column whose maximum value identifies the latest rows; ties are kept.
        build: Transforms the latest rows before they are stored, for example by joining other tables. It must
            preserve ``key`` and ``date`` and process each row independently.
        max_parts: The table is compacted when a merge leaves more than this many parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        date: str,
        build: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_parts: int = 16,
    ):
        self._spark = spark
        self._folder = folder
        self._key = key
        self._date = date
        self._build = build
        self._max_parts = max_parts
        self._log = ManifestLog(spark, folder)

    def merge(self, delivery: DataFrame, delivery_id: str) -> None:
        """Merge a delivery atomically. Idempotent: an already merged ``delivery_id`` is a no-op.

        A newer date replaces a key's rows, the same date appends to them, and an older date is ignored.
        """
        previous = self._log.latest()
        if previous is not None:
            if self._version_after(delivery_id, previous) is not None:
                return
            # To bound its size, a manifest records only the last delivery. Earlier ones each get a receipt file.
            receipt_path = self._receipt_path(previous["delivery"]["id"])
            if not filesystem.exists(self._spark, receipt_path):
                filesystem.write_json_atomic(
                    self._spark, receipt_path, previous["delivery"]
                )
        part_id = uuid.uuid4().hex
        dates_df = write_table(
            self._advanced_dates(delivery, previous), self._path("dates", part_id)
        )
        latest_df = lookup_join(
            delivery, dates_df.drop(_SUPERSEDED), [self._key, self._date], "left_semi"
        )
        rows_df = write_table(self._build(latest_df), self._path("rows", part_id))
        base_manifest = previous or {"parts": [], "version": -1}
        manifest = {
            "delivery": {"id": delivery_id, "version": base_manifest["version"] + 1},
            "parts": [*base_manifest["parts"], part_id],
            "schemas": {
                "rows": rows_df.schema.jsonValue(),
                "dates": dates_df.schema.jsonValue(),
            },
        }
        self._log.publish(manifest, previous)
        if len(manifest["parts"]) > self._max_parts:
            self.compact()

    def last_delivery(self) -> str | None:
        """Return the ID of the most recently merged delivery, or None if nothing has been merged."""
        manifest = self._log.latest()
        return None if manifest is None else manifest["delivery"]["id"]

    def read(self, after_delivery: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of ``after_delivery``. Later merges do not affect it."""
        manifest = self._current()
        if after_delivery is not None:
            if (version := self._version_after(after_delivery, manifest)) is None:
                raise LookupError(
                    f"The delivery {after_delivery!r} has not been merged into {self._folder}"
                )
            manifest = self._log.version(version)
        rows_df = self._read("rows", manifest)
        if len(manifest["parts"]) == 1:
            return rows_df
        tombstones = (
            self._read("dates", manifest)
            .select(column(self._key), F.col(_SUPERSEDED).alias(self._date))
            .dropna()
        )
        return lookup_join(rows_df, tombstones, [self._key, self._date], "left_anti")

    def compact(self) -> None:
        """Rewrite the table as a single part without superseded rows, so reads need only a plain scan."""
        previous = self._current()
        dates_df = self._read("dates", previous)
        null_date = F.lit(None).cast(dates_df.schema[self._date].dataType)
        latest_dates = group_max(dates_df, self._key, self._date).withColumn(
            _SUPERSEDED, null_date
        )
        tables = {"rows": self.read(), "dates": latest_dates}
        part_id = uuid.uuid4().hex
        run_in_parallel(
            self._spark,
            [
                partial(write_table, df, self._path(dataset, part_id))
                for dataset, df in tables.items()
            ],
        )
        self._log.publish({**previous, "parts": [part_id]}, previous)

    def _advanced_dates(self, delivery: DataFrame, previous: dict | None) -> DataFrame:
        """Return the latest and superseded dates for keys that are new or dated on or after their stored date."""
        key, date = column(self._key), column(self._date)
        dates_df = (
            delivery.select(key, date).dropna().withColumn("_is_new", F.lit(True))
        )
        if previous is not None:
            existing_df = prefilter_by_keys(
                self._read("dates", previous).select(key, date), delivery, self._key
            )
            dates_df = dates_df.union(existing_df.withColumn("_is_new", F.lit(False)))
        stored_date = F.col("_stored")
        return (
            dates_df.groupBy(key)
            .agg(
                F.max(F.when(F.col("_is_new"), date)).alias(self._date),
                F.max(F.when(~F.col("_is_new"), date)).alias("_stored"),
            )
            .filter(stored_date.isNull() | (date >= stored_date))
            .select(
                key, date, F.when(date > stored_date, stored_date).alias(_SUPERSEDED)
            )
        )

    def _version_after(self, delivery_id: str, manifest: dict) -> int | None:
        """Return the version committed by a delivery, or None if it has not been merged."""
        if manifest["delivery"]["id"] == delivery_id:
            return manifest["delivery"]["version"]
        if not filesystem.exists(
            self._spark, receipt_path := self._receipt_path(delivery_id)
        ):
            return None
        return filesystem.read_json(self._spark, receipt_path)["version"]

    def _receipt_path(self, delivery_id: str) -> str:
        return self._path(
            "receipts", f"{hashlib.sha256(delivery_id.encode()).hexdigest()}.json"
        )

    def _current(self) -> dict:
        if (manifest := self._log.latest()) is None:
            raise LookupError(f"Nothing has been merged into {self._folder} yet")
        return manifest

    def _read(self, dataset: str, manifest: dict) -> DataFrame:
        reader = self._spark.read.schema(
            StructType.fromJson(manifest["schemas"][dataset])
        )
        return reader.parquet(
            *(self._path(dataset, part_id) for part_id in manifest["parts"])
        )

    def _path(self, dataset: str, name: str) -> str:
        return f"{self._folder}/{dataset}/{name}"
