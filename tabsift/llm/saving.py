"""Save and load fitted models so that later batches of a corpus are scored consistently."""

from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from tabsift.sources import filesystem


class JsonSerializable:
    """JSON persistence mixin for dataclasses that hold only numbers, strings, lists and dictionaries."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(**filesystem.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON."""
        filesystem.write_json(spark, path, asdict(self))
