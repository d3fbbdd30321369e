"""Report missing values (null or NaN) and drop sparse rows and columns. No values are imputed."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import ColumnNames, column, quoted, require_columns
from tabsift.functions.values import (
    typed_literal,
    nan_to_null_sql,
    count_non_missing,
    nan_to_null_select_list,
)
from tabsift.operators.columns import select_columns

MIN_COLUMN_COMPLETENESS = 0.5
MIN_ROW_COMPLETENESS = 0.75


@dataclass(frozen=True)
class Completeness:
    """A table's row count and the non-missing count of each column."""

    rows: int
    present: Mapping[str, int]

    @classmethod
    def measure(cls, df: DataFrame) -> "Completeness":
        """Count the rows and each column's non-missing values in a single pass."""
        row_count, non_missing_counts = _count_non_missing(df).collect()[0]
        return cls(row_count, dict(zip(df.columns, non_missing_counts, strict=True)))

    def dense_columns(self, min_share: float = MIN_COLUMN_COMPLETENESS) -> list[str]:
        """Return the columns that are populated in at least ``min_share`` of the rows, in schema order."""
        min_count = min_non_null_count(min_share, self.rows)
        return [name for name, count in self.present.items() if count >= min_count]


def min_non_null_count(share: float, total: int) -> int:
    """Return ``share * total``, rounded half to even: half of 5 is 2, and half of 7 is 4."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie in [0, 1], not {share}")
    return round(share * total)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column, so that missing values have a single representation."""
    return df.selectExpr(*nan_to_null_select_list(df.schema))


def count_missing_by_column(df: DataFrame) -> DataFrame:
    """Return one row per column with its non-missing and missing counts, in a single partition.

    The column with the most missing values has ``missing_rank`` 1, and ties share a rank.
    """
    per_column = _count_non_missing(df).selectExpr(
        "*", "posexplode(present) AS (ordinal, non_null)"
    )
    return per_column.select(
        typed_literal(df.columns, "array<string>")[F.col("ordinal")].alias(
            "column_name"
        ),
        "ordinal",
        "non_null",
        "row_count",
        F.expr("row_count - non_null AS num_rows_missing"),
        F.expr(
            "try_divide(100D * (row_count - non_null), row_count) AS percent_rows_missing"
        ),
        F.expr("1 + size(filter(present, other -> other < non_null)) AS missing_rank"),
    )


def nulls_by_column(df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values per column, sorted by descending count."""
    sorted_counts = count_missing_by_column(df).sortWithinPartitions(
        "missing_rank", "ordinal"
    )
    return sorted_counts.select(
        "column_name", "num_rows_missing", "percent_rows_missing", "missing_rank"
    )


def count_missing_in_row(df: DataFrame) -> Column:
    """Return an expression that counts the missing values in each row of ``df``."""
    return len(df.columns) - count_non_missing(df.schema)


def nulls_by_row(df: DataFrame, key: ColumnNames) -> DataFrame:
    """Return each row's ``key`` with its missing value count, percentage and rank.

    The percentage covers all columns, including ``key``. Rows with the most missing values have
    ``missing_rank`` 1. Ranks come from a histogram of the missing counts, which avoids shuffling the rows.
    """
    column_count = len(df.columns)
    per_row = df.select(
        *map(column, require_columns(df, key)),
        count_missing_in_row(df).alias("num_cols_missing"),
    )
    histogram = dict(per_row.groupBy("num_cols_missing").count().collect())
    ranks = [
        1
        + sum(
            row_count for num_missing, row_count in histogram.items() if num_missing > n
        )
        for n in range(column_count + 1)
    ]
    missing_count = F.col("num_cols_missing")
    return per_row.withColumns(
        {
            "percent_cols_missing": 100.0 * missing_count / column_count,
            "missing_rank": typed_literal(ranks, "array<bigint>")[missing_count],
        }
    )


def drop_sparse_columns(
    df: DataFrame, min_share: float = MIN_COLUMN_COMPLETENESS
) -> DataFrame:
    """Keep the columns that are populated in at least ``min_share`` of the rows."""
    return select_columns(df, Completeness.measure(df).dense_columns(min_share))


def drop_sparse_rows(
    df: DataFrame,
    min_share: float = MIN_ROW_COMPLETENESS,
    columns: ColumnNames | None = None,
) -> DataFrame:
    """Keep the rows in which at least ``min_share`` of ``columns`` (all by default) are populated."""
    names = df.columns if columns is None else require_columns(df, columns)
    return df.dropna(
        thresh=min_non_null_count(min_share, len(names)),
        subset=[quoted(name) for name in names],
    )


def handle_missing(
    df: DataFrame,
    column_share: float = MIN_COLUMN_COMPLETENESS,
    row_share: float = MIN_ROW_COMPLETENESS,
) -> DataFrame:
    """Drop sparse columns, then the rows that are sparse in the remaining columns."""
    return drop_sparse_rows(drop_sparse_columns(df, column_share), row_share)


def _count_non_missing(df: DataFrame) -> DataFrame:
    counts_sql = ", ".join(f"count({nan_to_null_sql(field)})" for field in df.schema)
    return df.selectExpr("count(*) AS row_count", f"array({counts_sql}) AS present")
