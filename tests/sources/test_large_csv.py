"""Tests for parallel reads of a single large CSV file written by another tool."""

import csv

import pytest
from pyspark.sql import functions as F

from tabsift.sources.csv import read_through_cache, read_csv

SCHEMA = "id bigint, note string"
SINGLE_LINE_NOTES = ["plain", "a, b", 'say "hi"']
ALL_NOTES = [*SINGLE_LINE_NOTES, "two\nlines", 'a\n\n"quoted"\n7,not a row\n', "\n"]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    ("notes", "line_end"),
    [(SINGLE_LINE_NOTES, "\r\n"), (ALL_NOTES, "\n"), (ALL_NOTES, "\r\n")],
)
def test_legacy_cache_is_read_in_splits(spark, small_splits, tmp_path, notes, line_end):
    rows = [(row_id, notes[row_id % len(notes)]) for row_id in range(3000)]
    with open(tmp_path / "copy", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("", "id", "note"), *((row[0], *row) for row in rows)]
        )
    loaded_df = read_through_cache(
        spark, lambda: pytest.fail("the copy exists"), str(tmp_path), "copy", SCHEMA
    )
    assert sorted(loaded_df.collect()) == rows
    assert loaded_df.select(F.spark_partition_id()).distinct().count() > 2


def test_quote_in_unquoted_field_does_not_start_multiline_value(
    spark, small_splits, tmp_path
):
    lines = [
        f'{row_id},5" disk' if row_id % 2 else f'{row_id},"two\nlines"'
        for row_id in range(2000)
    ]
    (tmp_path / "file").write_text("\n".join(["id,note", *lines]))
    expected = [
        (row_id, '5" disk' if row_id % 2 else "two\nlines") for row_id in range(2000)
    ]
    assert sorted(read_csv(spark, str(tmp_path / "file")).collect()) == expected
