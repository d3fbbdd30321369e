"""Parse typed values from CSV files with different schemas.

Spark's CSV reader applies one header to all files and does not report the line numbers of bad records.
These operators take a DataFrame of lines instead (``file_name``, 1-based ``line_no``, ``line_text``), where
line 1 is the file's header. A file's lines can span partitions, so a large file is not a bottleneck.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.functions.csv_text import (
    field_value,
    is_missing_marker,
    parse_decimal,
    parse_integer,
    split_fields,
)
from tabsift.operators.joins import lookup_join

OK = "ok"
MISSING = "missing"
INVALID = "invalid"
MALFORMED = "malformed"
STATUSES = (OK, MISSING, INVALID, MALFORMED)


def parse_numbers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``columns`` as doubles and add a ``status`` column, skipping headers and empty lines.

    Each column is read from the first field with a matching header name (case-insensitive). The status is
    'malformed' if the header is absent, lacks a requested column or has a different field count; 'invalid'
    if a value is not a finite decimal number; 'missing' if a value is empty, NA or NaN; and 'ok' otherwise.
    The parsed columns are null unless the status is 'ok'.
    """
    lowercase_headers = F.transform("headings", lambda header: F.lower(header))
    layouts = _parse_headers(lines).select(
        "file_name",
        F.size("headings").alias("_width"),
        F.array(
            *(
                F.array_position(lowercase_headers, name.lower()).cast("int") - 1
                for name in columns
            )
        ).alias("_places"),
    )
    data_lines = lookup_join(_filter_data_lines(lines), layouts, "file_name", "left")
    split_df = data_lines.withColumn("_fields", split_fields(F.col("line_text")))
    matches_header = (F.size("_fields") == F.col("_width")) & (
        F.array_min("_places") >= 0
    )
    indices = range(len(columns))
    text_cols = {
        f"_text{i}": F.when(
            matches_header, field_value(F.get("_fields", F.col("_places")[i]))
        )
        for i in indices
    }
    number_cols = {f"_number{i}": parse_decimal(F.col(f"_text{i}")) for i in indices}
    invalid_flags = [
        F.isnull(number) & ~is_missing_marker(F.col(text))
        for text, number in zip(text_cols, number_cols)
    ]
    all_parsed = reduce(and_, map(F.isnotnull, number_cols))
    status = (
        F.when(F.isnull("_text0"), MALFORMED)
        .when(reduce(or_, invalid_flags), INVALID)
        .when(all_parsed, OK)
    )
    return (
        split_df.withColumns(text_cols)
        .withColumns(number_cols)
        .select(
            *lines.columns,
            status.otherwise(MISSING).alias("status"),
            *(
                F.when(all_parsed, F.col(number)).alias(name)
                for name, number in zip(columns, number_cols)
            ),
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column's values, returning one row per file and column.

    The type is 'bigint', 'double' or 'string'; a column with no values defaults to 'double'. Lines whose
    field count differs from the header's are skipped. A blank column name becomes 'Unnamed: <ordinal>'.
    """
    value = F.col("value")
    is_present = ~is_missing_marker(value)
    # Group by field count so the lines can be aggregated before the join with their headers.
    type_counts = (
        _filter_data_lines(lines)
        .select("file_name", split_fields(F.col("line_text")).alias("fields"))
        .withColumn("width", F.size("fields"))
        .select(
            "file_name", "width", F.posexplode_outer("fields").alias("ordinal", "field")
        )
        .withColumn("value", field_value(F.col("field")))
        .groupBy("file_name", "width", "ordinal")
        .agg(
            F.count_if(is_present).alias("present_values"),
            F.count_if(~is_present).alias("missing_values"),
            F.count(parse_integer(value)).alias("integers"),
            F.count(parse_decimal(value)).alias("decimals"),
        )
    )
    header_fields = _parse_headers(lines).select(
        "file_name",
        F.size("headings").alias("width"),
        F.posexplode("headings").alias("ordinal", "heading"),
    )
    name = F.when(
        F.col("heading") == "", F.format_string("Unnamed: %d", "ordinal")
    ).otherwise(F.col("heading"))
    inferred_type = (
        F.when(
            (F.col("integers") == F.col("present_values")) & (F.col("integers") > 0),
            "bigint",
        )
        .when(F.col("decimals") == F.col("present_values"), "double")
        .otherwise("string")
    )
    return (
        header_fields.join(type_counts, ["file_name", "width", "ordinal"], "left")
        .fillna(0, ["present_values", "missing_values", "integers", "decimals"])
        .withColumns({"column_name": name, "inferred_type": inferred_type})
        .select(
            "file_name",
            "ordinal",
            "column_name",
            "inferred_type",
            "present_values",
            "missing_values",
        )
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    header_lines = (
        lines.filter("line_no = 1")
        .groupBy("file_name")
        .agg(F.min("line_text").alias("line_text"))
    )
    return header_lines.select(
        "file_name",
        F.transform(split_fields(F.col("line_text")), field_value).alias("headings"),
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no != 1 AND line_text != ''")
