"""CSV with a header row: lossless round-trip exports and a read-through cache."""

import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tabsift.functions.names import quoted
from tabsift.functions.values import nan_to_null_select_list
from tabsift.sources import filesystem
from tabsift.sources.csv_import import import_csv
from tabsift.sources.parquet import require_replaceable

# Written after the data, so it also serves as the export's success marker.
SCHEMA_FILE = "_schema.json"

_EXPORT_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Files with quoted line breaks are not splittable, so their size determines read parallelism.
ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class ExportFacts:
    """Integrity metrics of an export: row count, count of multiline or blank rows, and a checksum of all values."""

    rows: int
    irregular_rows: int
    checksum: str

    @classmethod
    def recorded(cls, spark: SparkSession, path: str) -> "ExportFacts | None":
        """Load the metrics recorded when the export at ``path`` was written, if any, without scanning the data."""
        is_export = filesystem.exists(spark, f"{path}/{SCHEMA_FILE}")
        metrics = (
            filesystem.read_json(spark, f"{path}/{SCHEMA_FILE}").get("facts")
            if is_export
            else None
        )
        return None if metrics is None else cls(**metrics)

    @classmethod
    def measure(cls, df: DataFrame) -> "ExportFacts":
        """Compute the metrics of a reloaded export. They equal the recorded ones unless the files have changed."""
        return cls(*df.agg(*_integrity_metrics(df)).first())

    @property
    def is_splittable(self) -> bool:
        """Whether a task can start reading at any line."""
        return self.irregular_rows == 0


def write_csv(df: DataFrame, path: str) -> None:
    """Export ``df`` as a directory of CSV files with headers, overwriting any previous export.

    Null and NaN are written as an empty field and an empty string as ``""``. No index is added. Single-column
    tables use a null marker instead, because an empty field would be an empty line, which readers skip.

    The :class:`ExportFacts` are observed during the write, so ``df`` is computed only once.
    """
    spark = df.sparkSession
    require_replaceable(spark, path)
    null_marker = f"null-{uuid.uuid4().hex}"
    observation = Observation()
    observed_df = df.selectExpr(*nan_to_null_select_list(df.schema)).observe(
        observation, *_integrity_metrics(df)
    )
    writer = observed_df.write.mode("overwrite").options(**_EXPORT_DIALECT)
    writer.options(
        maxRecordsPerFile=ROWS_PER_FILE,
        nullValue=null_marker if len(df.columns) == 1 else "",
    ).csv(path)
    metrics = ExportFacts(**observation.get)
    metadata = {
        "schema": df.schema.jsonValue(),
        "null_marker": null_marker,
        "facts": asdict(metrics),
    }
    filesystem.write_json_atomic(spark, f"{path}/{SCHEMA_FILE}", metadata)


def read_csv(spark: SparkSession, path: str, types: str | None = None) -> DataFrame:
    """Read a CSV file or directory with headers. No file extension is required.

    An export from :func:`write_csv` is read with its stored schema, and its files are splittable across tasks
    unless a value contains a line break. For any other CSV, and for ``types``, see :func:`import_csv`.
    """
    if filesystem.exists(spark, f"{path}/{SCHEMA_FILE}"):
        return _read_export(spark, path)
    return import_csv(spark, path, types)


def has_cached_csv(spark: SparkSession, directory: str, name: str) -> bool:
    """Return whether a cached copy exists: a complete export, or a single file written by another tool."""
    path = f"{directory}/{name}"
    return filesystem.is_file(spark, path) or filesystem.exists(
        spark, f"{path}/{SCHEMA_FILE}"
    )


def read_through_cache(
    spark: SparkSession,
    load_source: Callable[[], DataFrame],
    directory: str,
    name: str,
    types: str | None = None,
) -> DataFrame:
    """Read a table from the CSV cache, populating it from ``load_source`` on a cache miss.

    Entries never expire, and ``load_source`` is not called on a cache hit. An interrupted export counts
    as a miss. ``types`` applies to a cached file written by another tool; see :func:`read_csv`.
    """
    path = f"{directory}/{name}"
    if not has_cached_csv(spark, directory, name):
        write_csv(load_source(), path)
    return read_csv(spark, path, types)


def _read_export(spark: SparkSession, path: str) -> DataFrame:
    metadata = filesystem.read_json(spark, f"{path}/{SCHEMA_FILE}")
    schema = StructType.fromJson(metadata["schema"])
    has_plain_header = all(name.strip() and name.isprintable() for name in schema.names)
    is_splittable = (
        has_plain_header
        and "facts" in metadata
        and ExportFacts(**metadata["facts"]).is_splittable
    )
    # An unquoted empty field is always null. A null marker that matches no real value keeps "" an empty string.
    options = {
        **_EXPORT_DIALECT,
        "multiLine": not is_splittable,
        "mode": "FAILFAST",
        "nullValue": metadata["null_marker"],
    }
    return spark.read.schema(schema).options(**options).csv(path)


def _integrity_metrics(df: DataFrame) -> list[Column]:
    columns = [quoted(name) for name in df.columns]
    string_columns = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    ]
    irregular_checks = [
        f"contains({name}, '{line_break}')"
        for name in string_columns
        for line_break in (r"\n", r"\r")
    ]
    if len(columns) == 1:
        # Reading line by line would skip a whitespace-only row.
        irregular_checks += [
            rf"{name} RLIKE r'^[\x00-\x20]+$'" for name in string_columns
        ]
    # xxhash64 skips nulls, so without the null flags a value could shift to an adjacent column undetected.
    row_hash = f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"
    is_irregular = (
        f"array_contains(array({', '.join(['false', *irregular_checks])}), true)"
    )
    return [
        F.expr("count(*) AS rows"),
        F.expr(f"count(IF({is_irregular}, 1, NULL)) AS irregular_rows"),
        F.expr(
            f"STRING(coalesce(sum(CAST({row_hash} AS decimal(28, 0))), 0)) AS checksum"
        ),
    ]
