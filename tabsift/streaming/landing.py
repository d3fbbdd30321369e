"""Stream Parquet files from a landing directory, and replay existing tables through it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.names import column
from tabsift.functions.values import truncate_to_month
from tabsift.sources import filesystem
from tabsift.sources.parquet import write_table
from tabsift.streaming.job import StreamJob


def read_landing(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` with an explicit schema, processing each file once."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def by_arrival(loaded_at: str, num_batches: int) -> Callable[[DataFrame], Column]:
    """Return a partitioner for :func:`replay` that splits a table into roughly equal batches by ingestion time."""

    def assign_batch(df: DataFrame) -> Column:
        seconds = F.unix_seconds(column(loaded_at).cast("timestamp"))
        probabilities = [i / num_batches for i in range(1, num_batches)]
        boundaries = df.select(seconds.alias("seconds")).approxQuantile(
            "seconds", probabilities, 0.01
        )
        batch_index = sum(
            ((seconds > boundary).cast("int") for boundary in boundaries), F.lit(0)
        )
        return F.format_string("%06d", batch_index)

    return assign_batch


def by_month(loaded_at: str) -> Callable[[DataFrame], Column]:
    """Return a partitioner for :func:`replay` that creates one batch per calendar month."""
    return lambda df: truncate_to_month(loaded_at)


def by_key(key: str, num_batches: int) -> Callable[[DataFrame], Column]:
    """Return a hash partitioner for :func:`replay` that keeps all rows for a key in the same batch."""
    return lambda df: F.pmod(F.xxhash64(column(key)), F.lit(num_batches))


def replay(
    df: DataFrame,
    schema: str,
    partitioner: Callable[[DataFrame], Column],
    job: StreamJob,
) -> None:
    """Backfill ``job`` from an existing table, with one batch per ``partitioner`` value in lexicographic order.

    The table is partitioned in a single pass. Each partition is moved into ``<job folder>/landing`` while the
    job is stopped, so all of its files arrive together. An interrupted replay resumes where it stopped.
    Afterwards, the job can continue with files that other producers write to the landing directory.
    """
    spark = df.sparkSession
    staging_dir = f"{job.folder}/waiting"
    landing_dir = f"{job.folder}/landing"
    if not filesystem.exists(spark, landing_dir):
        write_table(
            df.withColumn("delivery", partitioner(df)),
            staging_dir,
            partition_by="delivery",
        )
        if not filesystem.list_names(spark, staging_dir):
            # Replay an empty table too, so that the job initializes its output tables.
            write_table(df, f"{staging_dir}/delivery=empty")
        filesystem.make_folder(spark, landing_dir)
    stream = read_landing(spark, landing_dir, schema)
    pending_partitions = filesystem.list_names(spark, staging_dir)
    for name in pending_partitions:
        filesystem.move(spark, f"{staging_dir}/{name}", f"{landing_dir}/{name}")
        job.catch_up(stream)
    if not pending_partitions:
        job.catch_up(stream)
