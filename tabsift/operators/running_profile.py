"""Incremental column profiling from stored monthly summaries, without rereading historical rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsift.functions.names import ColumnNames, column, require_columns
from tabsift.functions.values import finite_or_null, truncate_to_month
from tabsift.sources.versioned import ReportTable

_SUMMARY_SCHEMA = """
    column_name string, load_month date, rows bigint, missing bigint,
    finite bigint, mean double, squared_deviations double, minimum double, maximum double
"""


class RunningProfile:
    """An incremental profile backed by one stored summary per month and numeric column."""

    def __init__(self, spark: SparkSession, folder: str):
        self._summaries = ReportTable(
            spark, folder, _SUMMARY_SCHEMA, ["column_name", "load_month"]
        )

    def last_month(self):
        """Return the first day of the latest loaded month, or None."""
        return self._summaries.read().agg(F.max("load_month")).collect()[0][0]

    def load(
        self, batch_df: DataFrame, timestamp_col: str, columns: ColumnNames
    ) -> None:
        """Upsert summaries for one or more complete months. Reloading a month replaces its summary."""
        values = [
            column(name).cast("double").alias(name)
            for name in require_columns(batch_df, columns)
        ]
        unpivoted_df = batch_df.unpivot(
            truncate_to_month(timestamp_col).alias("load_month"),
            values,
            "column_name",
            "value",
        )
        finite_value = finite_or_null("value")
        summaries_df = unpivoted_df.groupBy("column_name", "load_month").agg(
            F.count("*").alias("rows"),
            F.count_if(F.isnull("value") | F.isnan("value")).alias("missing"),
            F.count(finite_value).alias("finite"),
            F.avg(finite_value).alias("mean"),
            (F.var_pop(finite_value) * F.count(finite_value)).alias(
                "squared_deviations"
            ),
            F.min(finite_value).alias("minimum"),
            F.max(finite_value).alias("maximum"),
        )
        self._summaries.upsert(summaries_df)

    def read(self) -> DataFrame:
        """Return each column's cumulative profile up to and including each month."""
        cumulative_window = Window.partitionBy("column_name").orderBy("load_month")
        prior_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
        count, mean = F.col("finite"), F.col("mean")

        def pooled_mean(window) -> Column:
            return F.try_divide(
                F.sum(count * mean).over(window), F.sum(count).over(window)
            )

        # Chan's parallel variance algorithm: merging two samples adds a correction for the difference in means.
        # Unlike the naive sum-of-squares formula, it is numerically stable when the mean is large relative to the spread.
        prior_count = F.sum(count).over(prior_window)
        correction = F.try_divide(
            (mean - pooled_mean(prior_window)) ** 2 * count * prior_count,
            count + prior_count,
        )
        increments_df = self._summaries.read().withColumn(
            "added", F.col("squared_deviations") + F.coalesce(correction, F.lit(0.0))
        )
        cumulative_count = F.sum(count).over(cumulative_window)
        return increments_df.select(
            "column_name",
            "load_month",
            F.col("rows").alias("month_rows"),
            F.sum("rows").over(cumulative_window).alias("total_rows"),
            F.sum("missing").over(cumulative_window).alias("missing"),
            pooled_mean(cumulative_window).alias("mean"),
            F.when(
                cumulative_count > 1,
                F.sqrt(F.sum("added").over(cumulative_window) / (cumulative_count - 1)),
            ).alias("std"),
            F.min("minimum").over(cumulative_window).alias("minimum"),
            F.max("maximum").over(cumulative_window).alias("maximum"),
        )
