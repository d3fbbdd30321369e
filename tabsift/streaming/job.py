"""Base class and Parquet sink shared by the streaming jobs."""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabsift.runtime import scratch_group
from tabsift.sources import filesystem


class StreamJob(ABC):
    """Writes a stream to tables under ``folder``, which also holds the checkpoint.

    On restart, Spark retries the unfinished micro-batch with the same batch ID. Every job writes batches
    idempotently, which gives exactly-once results. No watermarks are used, so late rows are never dropped.
    A batch's scratch tables share a directory that is no longer needed once the next batch starts.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stream-level transformations before ``foreachBatch``."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of the prepared stream."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        run_id = f"{type(self).__name__}-{uuid.uuid4().hex}"

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_group(run_id, f"batch-{batch_id}"):
                self.store(batch, batch_id)

        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()


class AppendTable:
    """A plain Parquet table with one ``batch=<id>`` partition per micro-batch.

    With ``partition_by``, each value of that column gets a top-level partition that can be read as its own table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._partitions = (
            ["batch"] if partition_by is None else [partition_by, "batch"]
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting the output of any previous attempt with the same batch ID."""
        writer = (
            df.to(self._schema)
            .withColumn("batch", F.lit(batch_id))
            .write.partitionBy(*self._partitions)
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._path
        )

    def read(self) -> DataFrame:
        """Read all rows written so far."""
        filesystem.make_folder(self._spark, self._path)
        return (
            self._spark.read.schema(self._schema).parquet(self._path).to(self._schema)
        )
