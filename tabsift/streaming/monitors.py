"""Monitoring reports updated incrementally from a stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.names import column
from tabsift.functions.values import finite_or_null, truncate_to_month, nan_to_null_sql
from tabsift.operators.joins import prefilter_by_keys
from tabsift.operators.profile import name_at_position
from tabsift.sources.versioned import ReportTable
from tabsift.streaming.job import StreamJob


class NullMonitor(StreamJob):
    """Counts missing values in ``columns`` per ingestion date. The streaming state holds one row per day."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str],
        loaded_at: str = "loaded_at",
    ):
        super().__init__(spark, folder)
        self._columns = list(columns)
        self._loaded_at = loaded_at
        schema = "load_date date, column_name string, row_count bigint, num_rows_missing bigint"
        self._report = ReportTable(
            spark, f"{folder}/report", schema, ["load_date", "column_name"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        null_counts_sql = ", ".join(
            f"count_if({nan_to_null_sql(stream.schema[name])} IS NULL)"
            for name in self._columns
        )
        grouped_by_date = stream.groupBy(
            column(self._loaded_at).cast("date").alias("load_date")
        )
        return grouped_by_date.agg(
            F.count("*").alias("row_count"),
            F.expr(f"array({null_counts_sql}) AS missing"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        exploded_df = batch.selectExpr(
            "*", "posexplode(missing) AS (position, num_rows_missing)"
        )
        updates_df = exploded_df.select(
            "load_date",
            name_at_position(self._columns),
            "row_count",
            "num_rows_missing",
        )
        # Do not skip retried batches: Spark only commits the aggregation state when the batch is evaluated.
        self._report.upsert(updates_df)

    def report(self) -> DataFrame:
        """Return the row count and the count and percentage of missing values per day and column."""
        return self._report.read().selectExpr(
            "*", "100D * num_rows_missing / row_count AS percent_rows_missing"
        )


class MonthlyErrors(StreamJob):
    """Aggregates error metrics by area and event month. Late rows update the month of their event date.

    Args:
        areas: Lookup table with the ``key`` and ``area`` columns and one row per key. Unmatched keys get
            the area 'unknown'.
        grace_days: A row counts as late if it arrives more than this many days after its event date.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        areas: DataFrame,
        key: str,
        date_col: str,
        error: str,
        loaded_at: str = "loaded_at",
        grace_days: int = 7,
    ):
        super().__init__(spark, folder)
        self._areas = areas
        self._key = key
        self._date = date_col
        self._error = finite_or_null(error)
        self._is_late = (
            F.datediff(column(loaded_at).cast("date"), column(date_col)) > grace_days
        )
        schema = """area string, month date, row_count bigint, late_count bigint,
                    error_count bigint, error_sum double, absolute_sum double"""
        self._sums = ReportTable(spark, f"{folder}/report", schema, ["area", "month"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate before the join to avoid skew: even a hot key is reduced to one row per month.
        per_key_df = (
            batch.filter(column(self._date).isNotNull())
            .groupBy(column(self._key), truncate_to_month(self._date).alias("month"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(self._is_late).alias("late_count"),
                F.count(self._error).alias("error_count"),
                F.sum(self._error).alias("error_sum"),
                F.sum(F.abs(self._error)).alias("absolute_sum"),
            )
        )
        areas = prefilter_by_keys(self._areas, batch, self._key)
        enriched_df = per_key_df.join(areas, self._key, "left").fillna(
            "unknown", "area"
        )
        self._sums.add(enriched_df.drop(self._key), batch_id)

    def report(self) -> DataFrame:
        """Return ``row_count``, ``late_count``, ``mean_error`` and ``mean_abs_error`` per area and month."""
        return self._sums.read().selectExpr(
            "area",
            "month",
            "row_count",
            "late_count",
            "try_divide(error_sum, error_count) AS mean_error",
            "try_divide(absolute_sum, error_count) AS mean_abs_error",
        )
