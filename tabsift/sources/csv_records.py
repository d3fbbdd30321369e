"""Parallel CSV record reader that supports embedded quotes and line breaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.csv_grammar import (
    ends_inside_quotes,
    record_fields,
    split_records,
)
from tabsift.functions.decoding import try_decode
from tabsift.operators.joins import split_by_lookup
from tabsift.runtime import stage
from tabsift.sources.lines import read_lines, scan_lines
from tabsift.sources.quote_scan import find_multiline_records

MAX_RECORD_BYTES = 16 * 1024 * 1024


def read_records(
    spark: SparkSession,
    path: str,
    split_at: str = "\n",
    delimiter: str = ",",
    encoding: str = "utf-8",
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Return ``file_name``, ``position`` (a sort key within the file) and ``fields`` for each non-empty record.

    Files are split across tasks at the ``split_at`` character; use CR for files that contain no LF. Neither
    this setting nor the split size affects the parsed records. ``encoding`` must be UTF-8 or an
    ASCII-compatible code page such as latin-1 or cp1252. Invalid bytes raise an error.

    An error is also raised if a file ends inside quotes or a multiline record exceeds ``max_record_bytes`` in
    UTF-8. The limit exists because two stray quotes can enclose most of a file, and each record must be
    assembled in a single task.
    """
    if split_at not in ("\n", "\r"):
        raise ValueError("Files can be split only at LF or at CR")
    lines = _decode_lines(scan_lines(spark, path, split_at), encoding)
    if lines.filter(
        F.col("line_text").contains('"')
        & ends_inside_quotes(F.col("line_text"), delimiter)
    ).isEmpty():
        chunks = lines.selectExpr("file_name", "block", "serial", "line_text AS text")
    else:
        numbered_lines = _decode_lines(read_lines(spark, path, split_at), encoding)
        chunks = _merge_multiline_records(
            numbered_lines, split_at, delimiter, max_record_bytes
        )
    records = chunks.select(
        "file_name",
        "block",
        "serial",
        F.posexplode_outer(split_records(F.col("text"), delimiter)),
    )
    position = F.struct("block", "serial", "pos")
    fields = record_fields(F.col("col"), delimiter)
    return stage(
        records.filter("col != ''").select(
            "file_name", position.alias("position"), fields.alias("fields")
        )
    )


def _decode_lines(lines: DataFrame, encoding: str) -> DataFrame:
    error_msg = F.concat("file_name", F.lit(f" is not {encoding} text"))
    return lines.withColumn(
        "line_text",
        F.coalesce(try_decode(F.col("line_text"), encoding), F.raise_error(error_msg)),
    )


def _merge_multiline_records(
    lines: DataFrame, line_sep: str, delimiter: str, max_bytes: int
) -> DataFrame:
    """Merge lines into chunks that start and end outside quotes. Only lines of multiline records are grouped."""
    spans = stage(find_multiline_records(lines, delimiter))
    if unclosed := spans.filter("last IS NULL").first():
        raise ValueError(
            f"A quote in the record from line {unclosed['first']} of {unclosed.file_name} is never closed"
        )
    # Fail before exploding the line range if a record's line separators alone exceed the size limit.
    _validate_record_size(spans.withColumn("bytes", F.expr("last - first")), max_bytes)
    span_lines = spans.selectExpr(
        "file_name", "explode(sequence(first, last)) AS line_no", "first"
    )
    multiline_df, single_line_df = split_by_lookup(
        lines, span_lines, ["file_name", "line_no"]
    )
    records = stage(multiline_df).groupBy("file_name", "first")
    _validate_record_size(
        records.agg(F.expr("sum(octet_length(line_text) + 1L) - 1 AS bytes")), max_bytes
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    merged_df = records.agg(F.array_join(sorted_lines, line_sep))
    return single_line_df.union(merged_df).selectExpr(
        "file_name", "0L AS block", "line_no AS serial", "line_text AS text"
    )


def _validate_record_size(records: DataFrame, max_bytes: int) -> None:
    if oversized := records.filter(F.col("bytes") > max_bytes).first():
        raise ValueError(
            f"The record from line {oversized['first']} of {oversized.file_name} has more than {max_bytes} bytes. "
            "Look for a stray quote there, or raise max_record_bytes."
        )
