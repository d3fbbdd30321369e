"""Tests for importing CSV files from other tools. The inputs are synthetic, and many are deliberately malformed."""

import csv
import io
import random

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from tabsift.sources.csv import read_csv
from tabsift.sources.csv_import import import_csv
from tabsift.sources.csv_records import read_records
from tests.checks import rows_of
from tests.event_log import logged_work


def parse_with_stdlib_csv(text, delimiter=","):
    return [
        record
        for record in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        if record
    ]


def generate_fuzzed_csv(seed, length=4000):
    """Generate text with randomly ordered quotes, commas and line breaks. The suffix closes any open quote."""
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ',"',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é ",
        "\\",
        "\u2028",
    ]
    return "".join(random.Random(seed).choices(tokens, k=length)) + 'x"x'


def write(path, text):
    path.write_bytes(text.encode())
    return str(path)


@pytest.mark.parametrize(
    ("size", "range_lines", "split_at"),
    [("128m", 2**18, "\n"), ("1k", 50, "\n"), ("151", 3, "\n"), ("700", 1, "\r")],
)
def test_records_match_stdlib_csv_across_split_sizes(
    spark, tmp_path, split_size, monkeypatch, size, range_lines, split_at
):
    monkeypatch.setattr("tabsift.sources.quote_scan.RANGE_LINES", range_lines)
    split_size(size)
    file_contents = {f"file{seed}": generate_fuzzed_csv(seed) for seed in range(3)} | {
        "empty": "",
        "long": '"' + "line\n" * 500 + '",x',
    }
    for name, text in file_contents.items():
        write(tmp_path / name, text)
    records = sorted(read_records(spark, str(tmp_path), split_at).collect())
    for name, text in file_contents.items():
        assert [
            row.fields for row in records if row.file_name.endswith(name)
        ] == parse_with_stdlib_csv(text)


def test_records_match_stdlib_csv_with_broadcast_disabled(
    spark, tmp_path, split_size, no_broadcast
):
    split_size("2k")
    records = sorted(
        read_records(
            spark, write(tmp_path / "file", generate_fuzzed_csv(7, 20_000))
        ).collect()
    )
    assert [row.fields for row in records] == parse_with_stdlib_csv(
        generate_fuzzed_csv(7, 20_000)
    )


def test_reads_single_line_records_without_shuffle(spark, tmp_path, split_size):
    split_size("64")
    text = 'a,5" disk,"x, ""y"""z"\r\n\n"one\rvalue",\rnext\n' * 20
    with logged_work(spark) as metrics:
        records = sorted(read_records(spark, write(tmp_path / "file", text)).collect())
    assert [row.fields for row in records] == parse_with_stdlib_csv(
        text
    ) and metrics.shuffled_bytes == 0


def test_reads_file_with_unescaped_quotes_in_parallel_with_minimal_shuffle(
    spark, tmp_path, split_size
):
    split_size("256k")
    rng = random.Random(0)
    notes = [
        rng.randbytes(500).hex() + ("\r\nmore" if row_id % 100 == 0 else "")
        for row_id in range(3000)
    ]
    text = "id,size,note\r\n" + "".join(
        f'{row_id},5","{note}"\r\n' for row_id, note in enumerate(notes)
    )
    with logged_work(spark) as metrics:
        df = import_csv(spark, write(tmp_path / "file", text))
    assert sorted(df.collect()) == [
        (row_id, '5"', note) for row_id, note in enumerate(notes)
    ]
    assert (
        df.select(F.spark_partition_id()).distinct().count() > 8
        and metrics.shuffled_bytes < len(text) / 10
    )


def test_rows_and_types_are_independent_of_split_size(spark, tmp_path, split_size):
    path = write(
        tmp_path / "copy",
        "\r\n,id,note\r\n" + "".join(f'{n},{n},"a\r\nb"\r\n' for n in range(300)),
    )
    for size in ("128m", "1k"):
        split_size(size)
        df = read_csv(spark, path)
        assert df.dtypes == [("id", "bigint"), ("note", "string")]
        assert sorted(df.collect()) == [(row_id, "a\r\nb") for row_id in range(300)]


def test_infers_schema_from_all_rows(spark, tmp_path):
    lines = [
        "whole,late,huge,text,none",
        *["1,2,3,4,"] * 5000,
        " -7 ,2.5,9223372036854775808, NA ,NaN",
        "NA,,,inf,NA",
    ]
    df = import_csv(spark, write(tmp_path / "file", "\n".join(lines)))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "double",
    ]
    expected = [
        (-7, 2.5, 2.0**63, " NA ", None),
        (1, 2.0, 3.0, "4", None),
        (None, None, None, "inf", None),
    ]
    assert rows_of(df.distinct()) == expected


def test_declared_string_columns_preserve_raw_values(spark, tmp_path):
    df = import_csv(
        spark,
        write(tmp_path / "file", "zip,n\n007,1\nNA,2\n,3"),
        "zip string, absent date",
    )
    assert rows_of(df) == [("007", 1), ("NA", 2), (None, 3)]


def test_aligns_columns_using_per_file_headers(spark, tmp_path):
    write(tmp_path / "a", "\ufeff,x,y\n0,1,2\n1,3\n")
    write(tmp_path / "b.csv", 'Y,"two\nlines",x,x,\n4,y,5,6,7,,\n')
    write(tmp_path / "c", "x,y\n")
    df = import_csv(spark, str(tmp_path))
    assert df.columns == ["x", "y", "two\nlines", "x.1", "Unnamed: 4"]
    assert rows_of(df) == [
        (1, 2, None, None, None),
        (3, None, None, None, None),
        (5, 4, "y", 6, 7),
    ]
    with pytest.raises(ValueError, match="more than 2 different headers"):
        import_csv(spark, str(tmp_path), max_headers=2)


def test_keeps_data_rows_identical_to_header(spark, tmp_path):
    assert rows_of(import_csv(spark, write(tmp_path / "file", "x\nx\nx"))) == [
        ("x",),
        ("x",),
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('a\n"1\n"\n"2\n3\n', "line 4 of .*broken is never"),
        ("a\n1\n2,3", "broken has more"),
    ],
)
def test_rejects_malformed_file_that_would_lose_data(spark, tmp_path, text, complaint):
    write(tmp_path / "broken", text)
    write(tmp_path / "sound", 'a\n"1\n2"\n')
    with pytest.raises(ValueError, match=complaint):
        import_csv(spark, str(tmp_path))


@pytest.mark.parametrize("delimiter", ["\t", "|", "^"])
def test_records_match_stdlib_csv_with_custom_delimiters(
    spark, tmp_path, split_size, delimiter
):
    split_size("700")
    text = generate_fuzzed_csv(3).replace(",", delimiter).replace("a", ",")
    records = sorted(
        read_records(
            spark, write(tmp_path / "file", text), delimiter=delimiter
        ).collect()
    )
    assert [row.fields for row in records] == parse_with_stdlib_csv(text, delimiter)


@pytest.mark.parametrize("delimiter", ["", ";;", '"', "\n", "t"])
def test_rejects_invalid_delimiters(spark, tmp_path, delimiter):
    with pytest.raises(ValueError, match="delimiter"):
        import_csv(spark, write(tmp_path / "file", "a\n1\n"), delimiter=delimiter)


def test_bad_records_are_quarantined_and_excluded_from_schema_inference(
    spark, tmp_path
):
    valid_records = [
        '1;2017-03-01;"two\r\nlines; ""quoted"""',
        "2;;1,5",
        "3",
        "4;2017-03-02;x;;",
    ]
    bad_records = ["five;2017-03-03;x;surplus", "six;soon;y", "six;soon;y"]
    path = write(
        tmp_path / "file", "\r\n".join(["id;sold;note", *bad_records, *valid_records])
    )
    rejects_path = f"{tmp_path}/rejects"
    df = import_csv(spark, path, "sold date", delimiter=";", rejects=rejects_path)
    assert df.dtypes == [("id", "bigint"), ("sold", "date"), ("note", "string")]
    assert sorted(df.selectExpr("id", "day(sold)", "note").collect()) == [
        (1, 1, 'two\r\nlines; "quoted"'),
        (2, None, "1,5"),
        (3, None, None),
        (4, 2, "x"),
    ]
    assert df.filter("id > 1 AND sold IS NOT NULL").count() == 1
    assert sorted(
        (";".join(row.fields), row.reason)
        for row in spark.read.parquet(rejects_path).collect()
    ) == list(
        zip(
            bad_records,
            ["more values than headings", "sold is no date", "sold is no date"],
        )
    )
    with pytest.raises(AnalysisException, match="already exists"):
        import_csv(spark, path, delimiter=";", rejects=rejects_path)


def test_filter_on_declared_column_is_not_evaluated_on_header_row(spark, tmp_path):
    df = import_csv(
        spark,
        write(tmp_path / "file", "id,sold\n1,2017-03-01\n2,2018-01-05\n"),
        "id int, sold date",
    )
    assert [row.id for row in df.filter("sold > '2018-01-01'").collect()] == [2]
    assert df.filter("id < 2").count() == 1


@pytest.mark.parametrize(
    ("encoding", "letters"),
    [
        ("latin-1", "é\x85ÿ"),
        ("cp1252", "é€“”"),
        ("koi8-r", "дом"),
        ("utf-8-sig", "é€😀"),
    ],
)
def test_records_match_stdlib_csv_across_encodings(
    spark, tmp_path, split_size, encoding, letters
):
    split_size("700")
    text = generate_fuzzed_csv(4).replace("é", letters).replace("\u2028", "b")
    (tmp_path / "file").write_bytes(text.encode(encoding))
    records = sorted(read_records(spark, str(tmp_path), encoding=encoding).collect())
    assert [row.fields for row in records] == parse_with_stdlib_csv(text)


@pytest.mark.parametrize(
    ("encoding", "content"),
    [("utf-8", b"caf\xe9"), ("cp1252", b"\x81"), ("ascii", b"\xc3\xa9")],
)
def test_rejects_undecodable_bytes_instead_of_replacing_them(
    spark, tmp_path, encoding, content
):
    (tmp_path / "foreign").write_bytes(b"name\nplain\n" + content)
    with pytest.raises(SparkRuntimeException, match=f"foreign is not {encoding} text"):
        import_csv(spark, str(tmp_path), encoding=encoding)


@pytest.mark.parametrize("encoding", ["utf-16", "shift-jis", "cp037"])
def test_rejects_non_splittable_encodings(spark, tmp_path, encoding):
    with pytest.raises(ValueError, match="one byte per character"):
        import_csv(spark, write(tmp_path / "file", "a\n1\n"), encoding=encoding)


@pytest.mark.parametrize("between", ["\n" * 1000, ("x" * 400 + "\n") * 3])
def test_rejects_multiline_record_exceeding_max_record_bytes(spark, tmp_path, between):
    record = f'"opened\n{between}closed"'
    path = write(tmp_path / "file", f'note\n"short\nvalue"\n{record}\nlast\n')
    with pytest.raises(
        ValueError, match=f"line 4 of .*file has more than {len(record) - 1} bytes"
    ):
        import_csv(spark, path, max_record_bytes=len(record) - 1)
    assert import_csv(spark, path, max_record_bytes=len(record)).count() == 3
    with pytest.raises(ValueError, match="line 4 of .*file has more than 100 bytes"):
        import_csv(spark, path, max_record_bytes=100)
