"""Build a full data profile of a table, sharing scans between statistics."""

from dataclasses import dataclass, fields
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import ColumnNames
from tabsift.operators.distributions import bin_counts, histogram_axes
from tabsift.operators.missing import nulls_by_column, nulls_by_row
from tabsift.operators.ordering import head, sort_descending
from tabsift.operators.profile import column_info, description_table, frequencies
from tabsift.operators.quantiles import QUARTILES, summarize_numbers
from tabsift.runtime import cached, run_in_parallel
from tabsift.sources.parquet import write_tables

HEAD_ROWS = 3

# Maps each report item to its source column.
_DESCRIBE_ITEMS = {
    "count": "value_count",
    "mean": "mean",
    "std": "std",
    "min": "min_value",
    "25%": "q1",
    "50%": "median",
    "75%": "q3",
    "max": "max_value",
}


@dataclass(frozen=True)
class TableSummary:
    """Profiling results for a table, with one DataFrame per component."""

    head: DataFrame
    columns: DataFrame
    description: DataFrame
    nulls_by_column: DataFrame
    nulls_by_row: DataFrame
    value_counts: DataFrame
    histograms: DataFrame

    def report(self) -> DataFrame:
        """Return the metrics in long format, with columns ``section``, ``column_name``, ``item`` and ``figure``."""
        blank_column_name = F.lit("").alias("column_name")
        shape = self.columns.filter("ordinal = 0").select(
            blank_column_name, "row_count", "column_count"
        )
        row_nulls = (
            self.nulls_by_row.groupBy("num_cols_missing")
            .count()
            .select(blank_column_name, "*")
        )
        sections = [
            _figures(shape, "shape", {"rows": "row_count", "columns": "column_count"}),
            _figures(self.columns, "nulls", {"present": "non_null"}),
            _figures(
                self.nulls_by_column,
                "nulls",
                {"missing": "num_rows_missing", "percent": "percent_rows_missing"},
            ),
            _figures(self.description, "describe", _DESCRIBE_ITEMS),
            _format_section(
                row_nulls, "row_nulls", F.col("num_cols_missing"), F.col("count")
            ),
            _format_section(
                self.value_counts,
                "value_counts",
                F.col("value_text"),
                F.col("frequency"),
            ),
        ]
        return reduce(DataFrame.union, sections)


def summarize(df: DataFrame, key: ColumnNames) -> TableSummary:
    """Profile every column and row. ``key`` identifies rows and sets the sort order for ``head``."""
    spark = df.sparkSession
    numeric_stats, row_nulls = run_in_parallel(
        spark,
        [
            partial(summarize_numbers, df, probabilities=QUARTILES),
            partial(nulls_by_row, df, key),
        ],
    )
    return TableSummary(
        head=head(df, key, HEAD_ROWS),
        columns=column_info(df),
        description=description_table(spark, numeric_stats),
        nulls_by_column=nulls_by_column(df),
        nulls_by_row=sort_descending(row_nulls, "num_cols_missing", key),
        value_counts=frequencies(df),
        histograms=bin_counts(df, histogram_axes(numeric_stats)),
    )


def write_summary(df: DataFrame, key: ColumnNames, output_dir: str) -> TableSummary:
    """Write the summary tables to ``output_dir`` and return the written tables, computing ``df`` only once."""
    with cached(df) as cached_df:
        summary = summarize(cached_df, key)
        tables = {field.name: getattr(summary, field.name) for field in fields(summary)}
        return TableSummary(**write_tables(tables, output_dir))


def _format_section(
    df: DataFrame, section: str, item: Column, value: Column
) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        "column_name",
        item.cast("string").alias("item"),
        value.cast("double").alias("figure"),
    )


def _figures(df: DataFrame, section: str, item_columns: dict[str, str]) -> DataFrame:
    values = [
        F.col(source).cast("double").alias(item)
        for item, source in item_columns.items()
    ]
    return _format_section(
        df.unpivot("column_name", values, "item", "figure"),
        section,
        F.col("item"),
        F.col("figure"),
    )
