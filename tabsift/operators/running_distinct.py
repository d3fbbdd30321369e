"""Exact distinct counts across monthly batches, computed from stored bitmaps without rereading the source data.

A value's high bits select a page and its low bits select a bit in that page. Bitmaps of the same page merge
with OR, which is order-independent and idempotent, and different pages are independent. A task therefore only
needs one page's bitmaps at a time, one per month, regardless of row count or cardinality.

Dense IDs and dates take about one bit each in 4 KB pages. Sparse values, such as hashes, would each
occupy a whole page, so a store whose first batch is sparse uses 8-byte pages instead.
Strings and fractional numbers have no integer encoding, so each gets its own page. Counts are always exact.
"""

import uuid
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DateType,
    IntegralType,
    StructField,
    TimestampType,
)

from tabsift.functions.names import ColumnNames, column, require_columns
from tabsift.functions.values import is_floating, truncate_to_month, nan_to_null_sql
from tabsift.runtime import create_small_dataframe
from tabsift.sources import filesystem
from tabsift.sources.versioned import ManifestLog

# Minimum average number of distinct values per page for large pages to be worthwhile.
MIN_PAGE_VALUES = 16

_MONTH_FOLDER = "month"


class _BitmapPageFormat(NamedTuple):
    """The SQL type and the construct, merge and count functions for pages of ``2 ** bits`` bits."""

    bits: int
    sql_type: str
    construct: Callable[[Column], Column]
    merge: Callable[[str], Column]
    count_bits: Callable[[Column | str], Column]


def _bitmask_agg(places: Column) -> Column:
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), places.cast("int"))
    )


_PAGE_FORMATS = {
    "large": _BitmapPageFormat(
        15, "binary", F.bitmap_construct_agg, F.bitmap_or_agg, F.bitmap_count
    ),
    "small": _BitmapPageFormat(6, "bigint", _bitmask_agg, F.bit_or, F.bit_count),
}


class RunningDistinct:
    """Incremental distinct counts for atomic-type columns, stored as monthly bitmaps. Null and NaN count as one value."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._log = ManifestLog(spark, folder)

    def last_month(self) -> date | None:
        """Return the first day of the latest loaded month, or None."""
        return max(map(date.fromisoformat, self._manifest()["parts"]), default=None)

    def load(
        self, batch_df: DataFrame, timestamp_col: str, columns: ColumnNames
    ) -> None:
        """Store bitmaps for one or more complete months, in any order. Reloading a month replaces its bitmaps.

        Only the new bitmaps are written, and the commit is atomic: an interrupted load publishes all or none of them.
        Rows with a null timestamp are skipped.
        """
        values = [
            _encode_value(batch_df.schema[name]).alias(name)
            for name in require_columns(batch_df, columns)
        ]
        dated_df = batch_df.filter(column(timestamp_col).isNotNull())
        unpivoted_df = dated_df.unpivot(
            truncate_to_month(timestamp_col).alias("load_month"),
            values,
            "column_name",
            "entry",
        )
        values_df = unpivoted_df.select("load_month", "column_name", "entry.*")
        previous_manifest = self._log.latest()
        part_id = uuid.uuid4().hex
        existing_parts = previous_manifest["parts"] if previous_manifest else {}
        page_size = (
            previous_manifest["pages"]
            if existing_parts
            else _choose_page_size(values_df)
        )
        page_format = _PAGE_FORMATS[page_size]

        # Null is stored as bit 0 of a dedicated page with a null key.
        bit_position = F.coalesce(
            F.col("value").bitwiseAND(2**page_format.bits - 1), F.lit(0)
        )
        by_page = values_df.groupBy(
            "load_month",
            "column_name",
            "text",
            F.shiftright("value", page_format.bits).alias("page"),
        )
        bitmaps_df = by_page.agg(
            page_format.construct(bit_position).alias("bitmap")
        ).withColumn(_MONTH_FOLDER, F.col("load_month"))
        bitmaps_df.write.parquet(
            f"{self._folder}/data/{part_id}", partitionBy=_MONTH_FOLDER
        )
        partition_dirs = filesystem.list_names(
            self._spark, f"{self._folder}/data/{part_id}"
        )
        new_parts = {
            name.removeprefix(f"{_MONTH_FOLDER}="): part_id for name in partition_dirs
        }
        self._log.publish(
            {"pages": page_size, "parts": existing_parts | new_parts}, previous_manifest
        )

    def read(self) -> DataFrame:
        """Return the monthly, first-seen and cumulative distinct counts per month and column."""
        bitmaps_df, page_format = self._bitmaps()
        page_window = Window.partitionBy("column_name", "text", "page").orderBy(
            "load_month"
        )
        cumulative_count = page_format.count_bits(
            page_format.merge("bitmap").over(page_window)
        )
        counts_df = bitmaps_df.withColumns(
            {"own": page_format.count_bits("bitmap"), "seen": cumulative_count}
        )
        increments_df = counts_df.withColumn(
            "new", F.col("seen") - F.lag("seen", 1, 0).over(page_window)
        )
        monthly_df = increments_df.groupBy("load_month", "column_name").agg(
            F.sum("own").alias("month_distinct"), F.sum("new").alias("new_distinct")
        )
        cumulative_window = Window.partitionBy("column_name").orderBy("load_month")
        return monthly_df.withColumn(
            "total_distinct", F.sum("new_distinct").over(cumulative_window)
        )

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Count ``distinct_values`` per ``column_name`` over the months that start within the inclusive date range."""
        bitmaps_df, page_format = self._bitmaps(start_date, end_date)
        pages_df = bitmaps_df.groupBy("column_name", "text", "page").agg(
            page_format.merge("bitmap").alias("merged")
        )
        return pages_df.groupBy("column_name").agg(
            F.sum(page_format.count_bits("merged")).alias("distinct_values")
        )

    def _bitmaps(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> tuple[DataFrame, _BitmapPageFormat]:
        manifest = self._manifest()
        paths = [
            f"{self._folder}/data/{part_id}/{_MONTH_FOLDER}={month}"
            for month, part_id in manifest["parts"].items()
            if start_date <= date.fromisoformat(month) <= end_date
        ]
        page_format = _PAGE_FORMATS[manifest["pages"]]
        schema = f"load_month date, column_name string, text string, page bigint, bitmap {page_format.sql_type}"
        bitmaps_df = (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self._spark, [], schema)
        )
        return bitmaps_df, page_format

    def _manifest(self) -> dict:
        """Return the latest manifest: the page size (``pages``) and the part ID for each month (``parts``)."""
        return self._log.latest() or {"pages": "small", "parts": {}}


def _choose_page_size(values_df: DataFrame) -> str:
    page_count = F.approx_count_distinct(
        F.shiftright("value", _PAGE_FORMATS["large"].bits)
    ) + F.approx_count_distinct("text")
    is_dense = values_df.agg(
        F.approx_count_distinct("value") >= MIN_PAGE_VALUES * page_count
    ).first()[0]
    return "large" if is_dense else "small"


def _encode_value(field: StructField) -> Column:
    """Encode a field as an integer ``value`` or a string ``text``. Encodings match if and only if the inputs are equal."""
    source = F.expr(nan_to_null_sql(field))
    value = F.lit(None)
    text = F.lit(None)
    if isinstance(field.dataType, DateType):
        value = F.unix_date(source)
    elif isinstance(field.dataType, TimestampType):
        value = F.unix_micros(source)
    elif isinstance(field.dataType, (IntegralType, BooleanType)):
        value = source
    elif isinstance(field.dataType, AtomicType):
        # Adding zero normalises -0.0 to 0.0 so that both cast to the same string.
        text = source + 0.0 if is_floating(field) else source
    else:
        raise TypeError(
            f"Only plain values can be counted, but {field.name} is {field.dataType.simpleString()}"
        )
    return F.struct(
        value.cast("bigint").alias("value"), text.cast("string").alias("text")
    )
