from datetime import date, datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tabsift.operators.csv_lines import parse_numbers
from tabsift.runtime import create_small_dataframe
from tabsift.sources.csv import SCHEMA_FILE, read_through_cache, read_csv, write_csv
from tabsift.sources.lines import read_lines
from tests.checks import NAN, rows_of

# Synthetic strings chosen to exercise CSV edge cases.
ADVERSARIAL_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "null",
    '""',
    '"',
    "\\",
    '\\"',
    "a\r\nb",
    "\r",
    "\n",
    "#x",
    "0070",
    "é",
    "\0",
    "﻿",
]


@given(
    st.lists(
        st.tuples(*[st.none() | st.text('a ,"\\\r\n\t#é', max_size=6)] * 2),
        min_size=20,
        max_size=60,
    )
)
@example([(text, text) for text in [*ADVERSARIAL_STRINGS, "x" * 100_000]])
def test_round_trip_preserves_arbitrary_strings(spark, tmp_path, rows):
    df = create_small_dataframe(spark, rows, "a string, b string")
    write_csv(df, str(tmp_path / "export"))
    assert rows_of(read_csv(spark, str(tmp_path / "export"))) == rows_of(df)


def test_round_trip_preserves_types_and_precision(spark, tmp_path):
    high_precision_row = (
        2**63 - 1,
        0.1 + 0.2,
        date(1, 1, 1),
        datetime(2017, 3, 26, 2, 30, 0, 123456),
        True,
    )
    rows = [
        high_precision_row,
        (None, NAN, None, None, None),
        (0, float("-inf"), None, None, False),
    ]
    df = create_small_dataframe(
        spark, rows, "n bigint, `x.y` double, day date, at timestamp_ntz, ok boolean"
    )
    write_csv(df, str(tmp_path / "export"))
    loaded_df = read_csv(spark, str(tmp_path / "export"))
    assert loaded_df.schema == df.schema
    assert rows_of(loaded_df) == [rows[2], high_precision_row, (None,) * 5]


def test_single_column_round_trip_preserves_nulls(spark, tmp_path):
    df = create_small_dataframe(spark, zip(["a", None, "", " "]), "only string")
    write_csv(df, str(tmp_path / "export"))
    assert rows_of(read_csv(spark, str(tmp_path / "export"))) == rows_of(df)


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_reuses_complete_cache_and_rebuilds_incomplete_cache(spark, tmp_path):
    def read_cached_rows(load_source):
        return rows_of(read_through_cache(spark, load_source, str(tmp_path), "copy"))

    assert (
        read_cached_rows(lambda: spark.range(1))
        == read_cached_rows(lambda: pytest.fail("the source was read"))
        == [(0,)]
    )
    (tmp_path / "copy" / SCHEMA_FILE).unlink()
    assert read_cached_rows(lambda: spark.range(5, 6)) == [(5,)]


def test_drops_index_column_from_legacy_cache(spark, tmp_path):
    (tmp_path / "old").write_text(
        ",id,age,at\n0,1,19.0,2017-01-02 03:04:05.000006\n1,2,,\n"
    )
    typed_df = read_through_cache(
        spark,
        pytest.fail,
        str(tmp_path),
        "old",
        "id bigint, age bigint, at timestamp_ntz",
    )
    assert rows_of(typed_df) == [
        (1, 19, datetime(2017, 1, 2, 3, 4, 5, 6)),
        (2, None, None),
    ]
    assert read_csv(spark, str(tmp_path / "old")).dtypes == [
        ("id", "bigint"),
        ("age", "double"),
        ("at", "string"),
    ]


def test_read_lines_numbers_lines_across_input_splits(spark, tmp_path):
    (tmp_path / "long").write_text(
        "y,x\n" + "".join(f"0,{line_no}\n" for line_no in range(2, 3000))
    )
    (tmp_path / "short.csv").write_text(",X,Y\r\n\r\n0,3,0\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines_df = read_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    points = parse_numbers(lines_df, ["x", "y"]).collect()
    assert len(points) == 2999 and all(
        (row.status, row.x, row.y) == ("ok", row.line_no, 0) for row in points
    )
