"""Tests for the metrics recorded during a CSV export and how later reads use them."""

import pytest
from pyspark.sql import functions as F

from tabsift.plans.exchange import csv_copy_audit
from tabsift.runtime import create_small_dataframe
from tabsift.sources.csv import (
    SCHEMA_FILE,
    ExportFacts,
    read_through_cache,
    read_csv,
    write_csv,
)
from tests.checks import rows_of
from tests.event_log import logged_work

# Synthetic strings without CR or LF, chosen to exercise CSV edge cases.
SINGLE_LINE_VALUES = [
    None,
    "",
    " ",
    "a",
    "NA",
    '""',
    '"',
    '\\"',
    ",",
    "#x",
    "\0",
    "\ufeff",
    "\u2028",
    "\x85",
    "x" * 100_000,
]


def count_nonempty_partitions(df):
    return df.select(F.spark_partition_id()).distinct().count()


def rewrite(path, transform):
    path.write_text(transform(path.read_text()))
    path.with_name(f".{path.name}.crc").unlink()


def test_export_without_line_breaks_is_splittable_without_extra_scan(
    spark, tmp_path, split_size
):
    split_size("16k")
    source_df = spark.range(0, 20_000, numPartitions=1).selectExpr(
        "id", """concat('say "', id, '", twice') AS note"""
    )
    with logged_work(spark) as metrics:
        loaded_df = read_through_cache(spark, lambda: source_df, str(tmp_path), "copy")
    assert metrics.records_read == 20_000
    assert (
        len(loaded_df.inputFiles()) == 1
        and count_nonempty_partitions(loaded_df) > 20
        and rows_of(loaded_df) == rows_of(source_df)
    )


@pytest.mark.parametrize("line_break", ["\\n", "\\r"])
def test_embedded_line_break_disables_file_splitting(
    spark, tmp_path, split_size, line_break
):
    split_size("4k")
    source_df = spark.range(0, 5000, numPartitions=2).selectExpr(
        "id", f"IF(id = 4321, 'a{line_break}b', 'a') AS note"
    )
    write_csv(source_df, str(tmp_path))
    export_metrics = ExportFacts.recorded(spark, str(tmp_path))
    loaded_df = read_csv(spark, str(tmp_path))
    assert (export_metrics.rows, export_metrics.irregular_rows) == (5000, 1)
    assert count_nonempty_partitions(loaded_df) == 2 and rows_of(loaded_df) == rows_of(
        source_df
    )


@pytest.mark.parametrize("names", [["a", "b"], ["a"], ["two\nlines", "b"]])
def test_split_reads_preserve_adversarial_strings(spark, tmp_path, split_size, names):
    split_size("32k")
    df = create_small_dataframe(spark, zip(SINGLE_LINE_VALUES), "text string").select(
        [F.col("text").alias(name) for name in names]
    )
    write_csv(df, str(tmp_path))
    loaded_df = read_csv(spark, str(tmp_path))
    assert rows_of(loaded_df) == rows_of(df) and ExportFacts.measure(
        loaded_df
    ) == ExportFacts.recorded(spark, str(tmp_path))


def test_export_without_recorded_metrics_is_readable(spark, tmp_path):
    df = create_small_dataframe(spark, [(1, "a\nb")], "id int, note string")
    write_csv(df, str(tmp_path))
    rewrite(tmp_path / SCHEMA_FILE, lambda text: text.replace('"facts"', '"unknown"'))
    assert ExportFacts.recorded(spark, str(tmp_path)) is None
    assert rows_of(read_csv(spark, str(tmp_path))) == rows_of(df)


def test_audit_detects_modified_export(spark, small, tmp_path):
    def get_integrity_by_table():
        report_df = csv_copy_audit(
            spark, small.folder, str(tmp_path), ["flowers", "mall_customers"]
        )
        return {row.table_name: row.is_intact for row in report_df.collect()}

    assert get_integrity_by_table() == {"flowers": True, "mall_customers": True}
    rewrite(
        next(tmp_path.glob("*/flowers/part-*")),
        lambda text: text.replace(".1,", ".2,", 1),
    )
    assert get_integrity_by_table() == {"flowers": False, "mall_customers": True}
