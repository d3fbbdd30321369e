"""Read and write Parquet tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabsift.runtime import run_in_parallel
from tabsift.sources import filesystem


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``. Passing ``schema`` avoids reading a footer to infer it."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder}/{name}.parquet")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is unused or holds a Spark-written table, to avoid overwriting unrelated data."""
    if filesystem.exists(spark, f"{path}/_SUCCESS"):
        return
    names = filesystem.list_names(spark, path)
    if unexpected_names := [
        name for name in names if not name.startswith("part-") and "=" not in name
    ]:
        raise FileExistsError(
            f"{path} is not an earlier export: it holds {unexpected_names[0]}"
        )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any existing table, and return the written table.

    With ``partition_by``, each value of that column gets a partition directory that can be read independently.
    """
    require_replaceable(df.sparkSession, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, partition_by: str | None = None
) -> dict[str, DataFrame]:
    """Write tables in parallel, each to ``<folder>/<name>``, and return the written tables."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{folder}/{name}", partition_by)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_in_parallel(spark, writes), strict=True))
