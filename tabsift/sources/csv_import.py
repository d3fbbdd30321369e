"""Import external CSV files with headers as a typed DataFrame using schema inference."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from tabsift.functions.csv_text import is_missing_marker, parse_decimal, parse_integer
from tabsift.functions.values import typed_literal
from tabsift.operators.joins import lookup_join
from tabsift.runtime import collect_bounded, stage
from tabsift.sources.csv_records import MAX_RECORD_BYTES, read_records

# Default names that Spark and pandas give an unnamed first column, which holds a saved row index.
SAVED_INDEX_NAMES = ("_c0", "Unnamed: 0")
# Ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")
MAX_HEADERS = 1000

_HAS_EXTRA_FIELDS = "size(fields) > width AND array_join(slice(fields, width + 1, size(fields)), '') != ''"


def import_csv(
    spark: SparkSession,
    path: str,
    types: str | None = None,
    *,
    delimiter: str = ",",
    encoding: str = "utf-8",
    rejects: str | None = None,
    split_at: str = "\n",
    max_headers: int = MAX_HEADERS,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read a CSV file or a directory of CSV files. The result is independent of file size and input splits.

    The first non-empty record of each file is its header. Files are aligned by column name, and columns missing
    from a file or a short record are null. Blank column names become 'Unnamed: <index>', duplicates are suffixed
    with '.1', '.2' and so on, and a leading saved index is dropped. Values beyond the header's last column raise
    an error, as do more than ``max_headers`` distinct headers. For quoting, ``encoding``, ``split_at`` and
    ``max_record_bytes``, see :func:`read_records`.

    Each column is inferred as the narrowest of bigint, double and string that fits all its values, or double if
    all are missing. In inferred columns, empty fields, NA and NaN become null and other strings are preserved.
    ``types`` (DDL, matched by name) overrides inference; in those columns, only empty fields become null.

    If ``rejects`` is set to a path that does not exist yet, invalid records are quarantined instead of failing
    the import. Records with extra values, or values that cannot be cast to their declared type, are written
    there as Parquet with ``file_name``, ``fields`` and ``reason``, and are excluded from type inference.
    All other records are returned.
    """
    records = read_records(spark, path, split_at, delimiter, encoding, max_record_bytes)
    header_positions = records.groupBy("file_name").agg(
        F.min("position").alias("position")
    )
    headers = stage(
        lookup_join(records, header_positions, ["file_name", "position"]).toDF(
            "file_name", "first", "headings"
        )
    )
    distinct_headers = (
        headers.groupBy("headings")
        .agg(F.min("file_name").alias("file_name"))
        .select("file_name", "headings")
    )
    layouts = [
        row.headings
        for row in sorted(
            collect_bounded(
                distinct_headers, max_headers, f"different headers in {path}"
            )
        )
    ]
    names, field_indices = _align_columns(layouts)

    layout_index = (
        F.array_position(
            typed_literal(layouts, "array<array<string>>"), F.col("headings")
        ).cast("int")
        - 1
    )
    headers = headers.select(
        "file_name",
        "first",
        F.size("headings").alias("width"),
        layout_index.alias("layout"),
    )
    data_df = lookup_join(records, headers, "file_name").where("position != first")
    record_field_indices = typed_literal(field_indices, "array<array<int>>")[
        F.col("layout")
    ]
    raw_cols = {
        name: F.get("fields", record_field_indices[index])
        for index, name in enumerate(names)
    }

    declared_types = (
        {field.name: field.dataType for field in StructType.fromDDL(types)}
        if types
        else {}
    )
    if rejects is not None:
        reason = _first_validation_error(raw_cols, declared_types)
        data_df.select("file_name", "fields", reason.alias("reason")).dropna(
            subset="reason"
        ).write.parquet(rejects)
        data_df = data_df.where(reason.isNull())
    inferred_types = _validate_and_infer_types(
        data_df,
        {name: col for name, col in raw_cols.items() if name not in declared_types},
    )
    typed_cols = (
        (
            _cast_to_declared_type(col, declared_types[name], rejects is None)
            if name in declared_types
            else _cast_to_inferred_type(col, inferred_types[name])
        )
        for name, col in raw_cols.items()
    )
    return data_df.select(
        [col.alias(name) for name, col in zip(names, typed_cols, strict=True)]
    )


def _align_columns(
    layouts: Sequence[Sequence[str]],
) -> tuple[list[str], list[list[int | None]]]:
    """Return all column names in first-seen order and, for each layout, the field index of each column."""
    index_maps = [_index_columns_by_name(header) for header in layouts]
    canonical_names = {}
    for indices in index_maps:
        for name in indices:
            canonical_names.setdefault(name.lower(), name)
    lowercase_maps = [
        {name.lower(): index for name, index in indices.items()}
        for indices in index_maps
    ]
    return list(canonical_names.values()), [
        [indices.get(name) for name in canonical_names] for indices in lowercase_maps
    ]


def _index_columns_by_name(header: Sequence[str]) -> dict[str, int]:
    """Map column names to field indices, suffixing duplicates. Names are compared case-insensitively, as in Spark."""
    indices, seen = {}, set()
    for index, raw_name in enumerate(header):
        name, suffix = raw_name or f"Unnamed: {index}", 0
        while (unique_name := f"{name}.{suffix}" if suffix else name).lower() in seen:
            suffix += 1
        seen.add(unique_name.lower())
        if index or unique_name not in SAVED_INDEX_NAMES:
            indices[unique_name] = index
    return indices


def _first_validation_error(
    raw_cols: Mapping[str, Column], declared_types: Mapping[str, DataType]
) -> Column:
    """Return a record's first validation error, or null if the record is valid."""
    reason = F.when(F.expr(_HAS_EXTRA_FIELDS), "more values than headings")
    for name, col in raw_cols.items():
        if name in declared_types:
            cast_failed = (col != "") & _cast_to_declared_type(
                col, declared_types[name], strict=False
            ).isNull()
            reason = reason.when(
                cast_failed, f"{name} is no {declared_types[name].simpleString()}"
            )
    return reason


def _validate_and_infer_types(
    df: DataFrame, raw_cols: Mapping[str, Column]
) -> dict[str, str]:
    """Infer the types of ``raw_cols`` in a single pass, raising if a record has more values than its header."""
    value = F.trim("text")
    type_rank = (
        F.when(F.isnull("text") | is_missing_marker(value), None)
        .when(parse_integer(value).isNotNull(), 0)
        .when(parse_decimal(value).isNotNull(), 1)
        .otherwise(2)
    )
    has_extra_fields = F.expr(_HAS_EXTRA_FIELDS)
    cells = F.posexplode_outer(
        F.array(*raw_cols.values(), F.when(has_extra_fields, "surplus"))
    ).alias("number", "text")
    max_ranks = dict(
        df.select(cells)
        .groupBy("number")
        .agg(F.max(type_rank).alias("type"))
        .dropna()
        .collect()
    )
    if len(raw_cols) in max_ranks:
        raise ValueError(
            f"A record in {df.where(has_extra_fields).first().file_name} has more values than its header"
        )
    return {
        name: INFERRED_TYPES[max_ranks.get(index, 1)]
        for index, name in enumerate(raw_cols)
    }


def _cast_to_inferred_type(col: Column, type_name: str) -> Column:
    value = col if type_name == "string" else F.trim(col)
    # Use try_cast: a caller's predicate may be pushed below the filter that drops headers and rejected records.
    return F.when(~is_missing_marker(value), value).try_cast(type_name)


def _cast_to_declared_type(col: Column, data_type: DataType, strict: bool) -> Column:
    col = F.nullif(col, F.lit(""))
    if isinstance(data_type, IntegralType):
        # Tools without nullable integers write 7 as 7.0 in columns with missing values.
        col = F.regexp_replace(col, r"\.0*$", "")
    return col.cast(data_type) if strict else col.try_cast(data_type)
