"""Import and export jobs for exchanging tables with external tools."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabsift.operators.columns import normalize_names, remove_columns, rename_leading
from tabsift.operators.missing import nan_to_null
from tabsift.plans import catalog
from tabsift.plans.workspace import Workspace
from tabsift.runtime import run_in_parallel, create_small_dataframe
from tabsift.sources.csv import ExportFacts, read_through_cache, read_csv, write_csv
from tabsift.sources.csv_import import import_csv
from tabsift.sources.parquet import read_table

COPIED_TABLES = (
    catalog.PROPERTIES,
    catalog.TRANSACTIONS,
    catalog.CUSTOMERS,
    catalog.FLOWERS,
)


def csv_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the properties table to CSV, overwrite it with a second export, and read it back.

    The result matches the source table with NaN converted to null, which shows that overwriting an export
    neither drops nor duplicates rows.
    """
    path = Workspace.of(spark, "csv_sink", out_dir).path("properties.csv")
    properties = catalog.read_properties(spark, data_dir)
    write_csv(properties, path)
    write_csv(properties, path)
    return read_csv(spark, path)


def csv_foreign_import(
    spark: SparkSession,
    data_dir: str,
    types: str | None = None,
    delimiter: str = ",",
    rejects: str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Import an external CSV file or directory, located at ``data_dir``, without a predefined schema.

    The schema is inferred from a full scan, and any exported index column is dropped. Multiline records and
    unescaped quotes are supported. ``types`` overrides the types of selected columns, e.g. 'zip string, sold date'.
    Malformed records raise an error unless ``rejects`` names a new directory to quarantine them in. Set
    ``encoding`` (e.g. cp1252) for files that are not UTF-8.
    """
    return import_csv(
        spark, data_dir, types, delimiter=delimiter, encoding=encoding, rejects=rejects
    )


def csv_copy_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = COPIED_TABLES,
) -> DataFrame:
    """Cache each source table as CSV and validate the copy against the metrics recorded at write time.

    The cache never expires, so a rerun detects deleted, truncated or modified files. Copies written by external
    tools have no recorded metrics, so only ``rows_read`` is reported.
    """
    folder = Workspace.of(spark, "csv_copy_audit", out_dir).folder

    def audit_table(name: str) -> tuple:
        actual = ExportFacts.measure(
            read_through_cache(
                spark, partial(read_table, spark, data_dir, name), folder, name
            )
        )
        if (expected := ExportFacts.recorded(spark, f"{folder}/{name}")) is None:
            return name, None, None, None, actual.rows, None
        return (
            name,
            expected.rows,
            expected.irregular_rows,
            expected.is_splittable,
            actual.rows,
            actual == expected,
        )

    schema = """table_name string, rows_written bigint, multi_line_rows bigint, is_splittable boolean,
                rows_read bigint, is_intact boolean"""
    return create_small_dataframe(
        spark,
        run_in_parallel(spark, [partial(audit_table, name) for name in tables]),
        schema,
    )


def normalize_table(
    df: DataFrame, leading_names: Sequence[str] = (), unwanted: Sequence[str] = ()
) -> DataFrame:
    """Clean an imported table: normalize column names, drop ``unwanted`` columns and convert NaN to null."""
    return nan_to_null(
        remove_columns(rename_leading(normalize_names(df), leading_names), unwanted)
    )
