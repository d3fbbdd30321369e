"""Tables bucketed and sorted by a common join key, so that they can be joined without a shuffle.

Writing a table shuffles it once. After that, bucket i of every table holds the same keys in the same order,
so a join only merges sorted files, however often it runs and whichever table is rebuilt.

Plain bucketing would put a hot key into one file and one task. To avoid this skew, its rows are spread over
several salts, and its single row in each attachment (lookup table) is replicated for every salt.

Appended batches become new parts with the same bucketing. Parts of similar size are compacted, as in the
logarithmic method of Bentley and Saxe (1980), so n rows span O(log n) parts and each is rewritten O(log n) times.
"""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, FractionalType, StructType

from tabsift.functions.names import (
    ColumnNames,
    as_list,
    column,
    quoted,
    require_columns,
    require_distinct_names,
)
from tabsift.functions.values import typed_literal
from tabsift.runtime import stage
from tabsift.sources import filesystem
from tabsift.sources.versioned import ManifestLog

SALT = "_bucket_salt"
# Target rows per salt: this fraction of the average bucket size, but at least MIN_SALT_ROWS.
SALT_FRACTION = 1 / 4
MIN_SALT_ROWS = 1000
# A batch may exceed that target by this factor before the key gets more salts, which rewrites the attachments.
SALT_SLACK = 2
# Each part has more than this many times the row count of the next part.
PART_RATIO = 2


@dataclass(frozen=True)
class _Layout:
    """Bucketing spec. ``salts`` maps hot keys, as strings, to salt counts; a fit finds at most four keys per bucket."""

    key: str
    key_type: str
    buckets: int
    salts: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, key: str, buckets: int, total_rows: int) -> "_Layout":
        key_type = df.schema[require_columns(df, key)[0]].dataType
        if not isinstance(key_type, AtomicType) or isinstance(key_type, FractionalType):
            raise TypeError(
                f"Use a key such as an integer, a text or a date, not {key_type.simpleString()}"
            )
        rows_per_salt = max(
            MIN_SALT_ROWS, math.ceil(SALT_FRACTION * total_rows / buckets)
        )
        key_counts = df.select(column(key).alias("key")).dropna().groupBy("key").count()
        hot_keys = key_counts.filter(F.col("count") > rows_per_salt).selectExpr(
            "STRING(key)", f"ceil(count / {rows_per_salt})"
        )
        return cls(key, key_type.simpleString(), buckets, dict(hot_keys.collect()))

    def widened_for(self, df: DataFrame, total_rows: int) -> "_Layout":
        """Return a layout with enough salts for ``df``. Salt counts never decrease, so stored rows need not move."""
        required = self.fit(df, self.key, self.buckets, total_rows).salts
        increased = {
            key: count
            for key, count in required.items()
            if count > SALT_SLACK * self.salts.get(key, 1)
        }
        return replace(self, salts={**self.salts, **increased})

    def is_hot(self) -> Column:
        return (
            column(self.key)
            .isin([F.lit(hot_key).cast(self.key_type) for hot_key in self.salts])
            .eqNullSafe(True)
        )

    def salt_count(self) -> Column:
        hot_key_salts = typed_literal(self.salts, "map<string, int>")[
            column(self.key).cast("string")
        ]
        return F.when(self.is_hot(), hot_key_salts).otherwise(1)


class BucketedTables:
    """A store with one base table, in which keys may repeat, and attachments: lookup tables with unique keys.

    Every change is committed atomically, and earlier versions stay readable.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._log = ManifestLog(spark, folder)

    def has_rows(self) -> bool:
        """Return whether :meth:`store_rows` has committed a base table to this store."""
        return self._log.latest() is not None

    def attachments(self) -> list[str]:
        """Return the names of the stored attachments."""
        return list(self._current()[0]["attachments"])

    def store_rows(self, df: DataFrame, key: str, buckets: int | None = None) -> None:
        """Replace the base table with ``df`` and clear the attachments. Defaults to one bucket per shuffle partition."""
        row_count = df.count()
        buckets = buckets or int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        layout = _Layout.fit(df, key, buckets, row_count)
        state = {
            "layout": asdict(layout),
            "rows": [self._write_rows(df, row_count, layout)],
        }
        self._log.publish(
            {**state, "attachments": {}, "deliveries": []}, self._log.latest()
        )

    def append_rows(self, batch_id: str, df: DataFrame) -> None:
        """Append ``df`` to the base table idempotently: an already committed ``batch_id`` is skipped.

        ``df`` must have the stored columns and types, in any order. Only parts of similar or smaller size are
        compacted with it. Attachments are rewritten only if a hot key needs more salts.
        """
        manifest, layout = self._current()
        if batch_id in manifest["deliveries"]:
            return
        parts, attachments = list(manifest["rows"]), manifest["attachments"]
        existing_df = self._open(parts[0], layout).drop(SALT)
        if sorted(df.dtypes) != sorted(existing_df.dtypes):
            raise ValueError(
                f"The delivery {batch_id} has the columns {df.dtypes}, not {existing_df.dtypes}"
            )
        merged_df = stage(df.select(*map(column, existing_df.columns)))
        if row_count := merged_df.count():
            total_rows = row_count + sum(part["count"] for part in parts)
            while parts and parts[-1]["count"] <= PART_RATIO * row_count:
                row_count += parts[-1]["count"]
                merged_df = merged_df.unionByName(
                    self._open(parts.pop(), layout).drop(SALT)
                )
            old_layout, layout = layout, layout.widened_for(merged_df, total_rows)
            if layout != old_layout:
                lookups = {
                    name: self._open(table, old_layout).filter(f"{SALT} = 0")
                    for name, table in attachments.items()
                }
                attachments = {
                    name: self._write_per_key(table.drop(SALT), layout)
                    for name, table in lookups.items()
                }
            parts.append(self._write_rows(merged_df, row_count, layout))
        state = {"layout": asdict(layout), "rows": parts, "attachments": attachments}
        self._log.publish(
            {**state, "deliveries": [*manifest["deliveries"], batch_id]}, manifest
        )

    def store_attachment(self, name: str, lookup_df: DataFrame) -> None:
        """Add or replace an attachment, casting its join key to the base table's key type and dropping null keys.

        A duplicate key would fan out the join, so it raises ``ValueError`` and nothing is committed.
        """
        manifest, layout = self._current()
        key = column(require_columns(lookup_df, layout.key)[0])
        valid_df = lookup_df.withColumn(layout.key, key.cast(layout.key_type)).filter(
            key.isNotNull()
        )
        table = self._write_per_key(valid_df, layout)
        key_counts = (
            self._open(table, layout)
            .groupBy(key, SALT)
            .count()
            .toDF("key", "salt", "uses")
        )
        if duplicate := key_counts.filter("uses > 1").first():
            raise ValueError(
                f"The attachment {name} has {duplicate.uses} rows with the key {duplicate.key!r}"
            )
        self._log.publish(
            {**manifest, "attachments": {**manifest["attachments"], name: table}},
            manifest,
        )

    def attach(self, names: ColumnNames, how: str = "left") -> DataFrame:
        """Join the base table to the named attachments; ``how`` is 'left', 'inner' or 'full'.

        Only a full join with several attachments needs a shuffle, for the keys missing from the base table.
        """
        if how not in ("left", "inner", "full"):
            raise ValueError(f"Tables cannot be attached by a {how} join")
        manifest, layout = self._current()
        parts = [self._open(part, layout).hint("merge") for part in manifest["rows"]]
        on = [layout.key, SALT]
        lookups = [
            self._open(manifest["attachments"][name], layout).hint("merge")
            for name in as_list(names)
        ]
        require_distinct_names(
            [
                *parts[0].columns,
                *(name for df in lookups for name in df.columns if name not in on),
            ]
        )

        def join_all(dfs: Iterable[DataFrame], join_type: str) -> DataFrame:
            return reduce(lambda left, right: left.join(right, on, join_type), dfs)

        joined_parts = (
            join_all([part, *lookups], "inner" if how == "inner" else "left")
            for part in parts
        )
        joined_df = reduce(lambda acc, df: acc.unionByName(df), joined_parts)
        if how == "full" and lookups:
            # Exclude hot keys: they always exist in the base table, even if one of their salts received no rows.
            unmatched_dfs = (
                join_all([df.filter(~layout.is_hot()), *parts], "left_anti")
                for df in lookups
            )
            joined_df = joined_df.unionByName(
                join_all(unmatched_dfs, "full"), allowMissingColumns=True
            )
        return joined_df.drop(SALT)

    def _current(self) -> tuple[dict, _Layout]:
        if (manifest := self._log.latest()) is None:
            raise FileNotFoundError(f"No rows have been stored in {self._folder}")
        return manifest, _Layout(**manifest["layout"])

    def _write_rows(self, df: DataFrame, row_count: int, layout: _Layout) -> dict:
        # The hash ignores row order, so task retries assign the same salts. The partition ID spreads duplicate rows.
        hash_columns = [
            column(field.name)
            for field in df.schema
            if isinstance(field.dataType, AtomicType)
        ]
        row_hash = F.hash(F.spark_partition_id(), *hash_columns)
        # Null keys never match in a join, so they can go to any bucket.
        salt = F.when(column(layout.key).isNull(), row_hash).otherwise(
            F.pmod(row_hash, layout.salt_count())
        )
        return {**self._write(df, salt, layout), "count": row_count}

    def _write_per_key(self, lookup_df: DataFrame, layout: _Layout) -> dict:
        return self._write(
            lookup_df, F.explode(F.sequence(F.lit(0), layout.salt_count() - 1)), layout
        )

    def _write(self, df: DataFrame, salt: Column, layout: _Layout) -> dict:
        require_distinct_names([*df.columns, SALT])
        part_id = uuid.uuid4().hex
        salted_df = df.withColumn(SALT, salt)
        # Partitions and buckets use the same hash, so every bucket becomes one sorted file.
        writer = salted_df.repartition(
            layout.buckets, column(layout.key), SALT
        ).write.format("parquet")
        with self._passing_table_name() as table_name:
            bucketed_writer = writer.bucketBy(layout.buckets, layout.key, SALT).sortBy(
                layout.key, SALT
            )
            bucketed_writer.saveAsTable(table_name, path=self._path(part_id))
        return {"part": part_id, "schema": salted_df.schema.jsonValue()}

    def _open(self, table: dict, layout: _Layout) -> DataFrame:
        schema_ddl = StructType.fromJson(table["schema"]).toNullable().toDDL()
        keys = f"{quoted(layout.key)}, {SALT}"
        location = self._path(table["part"]).replace("\\", "\\\\").replace("'", "\\'")
        with self._passing_table_name() as table_name:
            self._spark.sql(
                f"""CREATE TABLE {table_name} ({schema_ddl}) USING parquet
                    CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {layout.buckets} BUCKETS LOCATION '{location}'"""
            )
            return self._spark.table(table_name)

    def _path(self, part_id: str) -> str:
        # The catalog would resolve a relative path against the warehouse directory.
        return filesystem.qualify_path(self._spark, f"{self._folder}/data/{part_id}")

    @contextmanager
    def _passing_table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. The table is external, so dropping it keeps its files.
        """
        table_name = f"tabsift_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
