"""Streaming clustering: assign incoming rows to fixed centroids, or update the centroids incrementally."""

from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.names import column, quoted
from tabsift.functions.values import (
    all_finite,
    typed_literal,
    finite_or_null,
    truncate_to_month,
)
from tabsift.operators.clustering import ClusterModel
from tabsift.operators.clustering.nearest import CENTRES, NEAREST, flatten, with_nearest
from tabsift.runtime import create_small_dataframe
from tabsift.sources.versioned import ManifestLog
from tabsift.streaming.job import AppendTable, StreamJob

UNASSIGNED = "unassigned"


class SegmentRouter(StreamJob):
    """Scores rows with a fixed model and appends them, with ``squared_distance``, to their ``segment`` partition."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, model: ClusterModel
    ):
        super().__init__(spark, folder)
        self._model = model
        output_schema = f"{schema}, squared_distance double, segment string"
        self.segments = AppendTable(
            spark, f"{folder}/segments", output_schema, partition_by="segment"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        assigned_df = self._model.assign(
            stream, cluster=None, label="segment", distance="squared_distance"
        )
        return assigned_df.fillna(UNASSIGNED, "segment")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.segments.append(batch, batch_id)


@dataclass
class _Month:
    """Per-cluster state for one month: starting centroid, monthly row count, and cumulative count and feature sums."""

    first_day: str
    opening_centres: list[list[float]]
    counts: list[int]
    totals: list[int]
    sums: list[list[float]]

    @classmethod
    def before_all(cls, model: ClusterModel) -> "_Month":
        zero_sums = [[0.0] * len(model.features)] * model.k
        return cls(
            date.min.isoformat(),
            list(model.centres),
            [0] * model.k,
            [0] * model.k,
            zero_sums,
        )

    @property
    def centres(self) -> list[list[float]]:
        clusters = zip(self.sums, self.totals, self.opening_centres, strict=True)
        return [
            [x / total for x in sums] if total else list(opening_centre)
            for sums, total, opening_centre in clusters
        ]

    def followed_by(self, first_day: str) -> "_Month":
        return _Month(
            first_day,
            self.centres,
            [0] * len(self.counts),
            list(self.totals),
            list(self.sums),
        )

    def add(self, cluster: int, count: int, sums: list[float]) -> None:
        self.counts[cluster] += count
        self.totals[cluster] += count
        self.sums[cluster] = [
            old + new for old, new in zip(self.sums[cluster], sums, strict=True)
        ]


class MonthlyKMeans(StreamJob):
    """Sequential k-means: each centroid is the running mean of all rows assigned to it.

    Rows are assigned to the nearest centroid as of the start of their month and are never reassigned, so
    the state is only a count and a sum per month and cluster. Months must arrive in order, but a batch may
    contain several months or part of one. Late rows from a closed month do not update the centroids; they
    are written to the ``late_rows`` table with their original month.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: ClusterModel,
        loaded_at: str = "loaded_at",
    ):
        super().__init__(spark, folder)
        self._start = model
        self._loaded_at = loaded_at
        self._log = ManifestLog(spark, f"{folder}/centres")
        features_ddl = ", ".join(f"{quoted(name)} double" for name in model.features)
        self.late_rows = AppendTable(
            spark, f"{folder}/late_rows", f"{features_ddl}, load_month date"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        points = stream.filter(
            all_finite(self._start.features) & column(self._loaded_at).isNotNull()
        )
        return points.select(
            *map(column, self._start.features),
            truncate_to_month(self._loaded_at).alias("_month"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        previous = self._log.latest()
        if previous is not None and batch_id <= previous["batch_id"]:
            return
        months = self._months(previous)
        cluster_stats, current_month = (
            self._assign(batch, months[-1]),
            months[-1].first_day,
        )
        if any(row.month < current_month for row in cluster_stats):
            late_df = batch.filter(F.col("_month") < current_month)
            self.late_rows.append(
                late_df.withColumnRenamed("_month", "load_month"), batch_id
            )
            cluster_stats = [row for row in cluster_stats if row.month >= current_month]
        # Each pass processes the earliest remaining month; a typical single-month batch needs only one pass.
        while cluster_stats:
            earliest_month = min(row.month for row in cluster_stats)
            if earliest_month != months[-1].first_day:
                months.append(months[-1].followed_by(earliest_month))
            for month, cluster, count, *sums in cluster_stats:
                if month == earliest_month:
                    months[-1].add(cluster, count, sums)
            if all(row.month == earliest_month for row in cluster_stats):
                break
            cluster_stats = self._assign(
                batch.filter(F.col("_month") > earliest_month), months[-1]
            )
        self._log.publish(
            {"batch_id": batch_id, "months": list(map(asdict, months))}, previous
        )

    def model(self) -> ClusterModel:
        """Return the model with its current centroids."""
        return replace(
            self._start, centres=self._months(self._log.latest())[-1].centres
        )

    def history(self) -> DataFrame:
        """Return monthly and cumulative row counts and the updated ``centre_<feature>`` per month and cluster."""
        rows = [
            (date.fromisoformat(month.first_day), label, count, total, *centre)
            for month in self._months(self._log.latest())
            if any(month.counts)
            for label, count, total, centre in zip(
                self._start.labels, month.counts, month.totals, month.centres
            )
        ]
        centres_ddl = ", ".join(
            f"{quoted('centre_' + name)} double" for name in self._start.features
        )
        schema = f"load_month date, segment string, month_count bigint, total_count bigint, {centres_ddl}"
        return create_small_dataframe(self.spark, rows, schema)

    def _assign(self, points: DataFrame, state: _Month) -> list[Row]:
        """Return counts and sums per month and cluster. Months after ``state`` use its updated centroids."""
        opening_centres, closing_centres = (
            typed_literal(flatten(c), "array<double>")
            for c in (state.opening_centres, state.centres)
        )
        current_month = F.lit(state.first_day).cast("date")
        points_with_centres = points.withColumn(
            CENTRES,
            F.when(F.col("_month") > current_month, closing_centres).otherwise(
                opening_centres
            ),
        )
        return (
            with_nearest(
                points_with_centres,
                self._start.features,
                self._start.scales,
                self._start.k,
            )
            .groupBy(F.col("_month").alias("month"), NEAREST)
            .agg(
                F.count("*"),
                *(F.sum(finite_or_null(name)) for name in self._start.features),
            )
            .withColumn("month", F.col("month").cast("string"))
            .collect()
        )

    def _months(self, manifest: dict | None) -> list[_Month]:
        if manifest is None:
            return [_Month.before_all(self._start)]
        return [_Month(**month) for month in manifest["months"]]
