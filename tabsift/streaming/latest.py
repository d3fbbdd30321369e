"""Maintain a table of the latest rows per key from a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabsift.operators.latest_store import LatestRowStore
from tabsift.streaming.job import StreamJob


class LatestRowsJob(StreamJob):
    """Merges each micro-batch into a :class:`LatestRowStore`, exposed as ``table``.

    State is kept in that table rather than a per-key state store, so a key may have any number of tied rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        date_col: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, folder)
        self.table = LatestRowStore(spark, f"{folder}/table", key, date_col, transform)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(batch, f"batch-{batch_id}")
