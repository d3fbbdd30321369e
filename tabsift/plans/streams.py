"""Streaming jobs, backfilled from the stored tables.

Each job replays its source table as a stream of micro-batches and returns its final stored output.
When rerun with the same ``out_dir``, it resumes where it stopped and then ingests any new Parquet
files in ``<out_dir>/<job name>/landing``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.labels import recode
from tabsift.functions.values import truncate_to_month
from tabsift.operators.latest import get_latest_values
from tabsift.plans import catalog
from tabsift.plans.points import AXES
from tabsift.plans.segmentation import load_segment_model
from tabsift.plans.snapshot import make_snapshot_builder
from tabsift.plans.workspace import Workspace
from tabsift.runtime import stage
from tabsift.streaming.clusters import MonthlyKMeans, SegmentRouter
from tabsift.streaming.landing import by_arrival, by_key, by_month, replay
from tabsift.streaming.latest import LatestRowsJob
from tabsift.streaming.monitors import MonthlyErrors, NullMonitor
from tabsift.streaming.screening import CsvFileLoader, OutlierScreen

NUM_BATCHES = 3
ARRIVAL_BATCH_RULE = by_arrival("loaded_at", NUM_BATCHES)


def stream_property_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update all columns of the single-family property snapshot from the transaction stream."""
    job_dir = Workspace.of(spark, "stream_property_snapshot", out_dir).folder
    job = LatestRowsJob(
        spark,
        job_dir,
        "parcelid",
        "transactiondate",
        make_snapshot_builder(spark, data_dir),
    )
    replay(
        catalog.read_transactions(spark, data_dir),
        catalog.TRANSACTION_SCHEMA,
        ARRIVAL_BATCH_RULE,
        job,
    )
    return job.table.read().select(
        "id", "parcelid", "fips", "logerror", "transactiondate", "heating", "ac_type"
    )


def stream_null_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor missing values in incoming transactions per day and column."""
    job_dir = Workspace.of(spark, "stream_null_monitor", out_dir).folder
    job = NullMonitor(spark, job_dir, ["parcelid", "logerror", "transactiondate"])
    replay(
        catalog.read_transactions(spark, data_dir),
        catalog.TRANSACTION_SCHEMA,
        ARRIVAL_BATCH_RULE,
        job,
    )
    return job.report()


def stream_outlier_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    arrived_since: date = date(2017, 7, 1),
) -> DataFrame:
    """Check incoming transactions against outlier fences fitted on history, and count rows per day and verdict."""
    job_dir = Workspace.of(spark, "stream_outlier_screen", out_dir).folder
    transactions = catalog.read_transactions(spark, data_dir)
    is_new = F.col("loaded_at") >= arrived_since
    job = OutlierScreen(
        spark,
        job_dir,
        catalog.TRANSACTION_SCHEMA,
        "logerror",
        history=transactions.filter(~is_new),
    )
    replay(
        transactions.filter(is_new), catalog.TRANSACTION_SCHEMA, ARRIVAL_BATCH_RULE, job
    )
    daily_groups = job.screened().groupBy(
        F.col("loaded_at").cast("date").alias("load_date"), "verdict"
    )
    return daily_groups.agg(F.count("*").alias("row_count"))


def stream_county_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain monthly error metrics per county from the transaction stream; late rows update earlier months."""
    job_dir = Workspace.of(spark, "stream_county_errors", out_dir).folder
    latest_fips = get_latest_values(
        catalog.read_properties(spark, data_dir), "parcelid", "id", "fips"
    )
    counties = stage(
        latest_fips.select(
            "parcelid", recode(F.col("fips"), catalog.COUNTIES).alias("area")
        )
    )
    job = MonthlyErrors(
        spark, job_dir, counties, "parcelid", "transactiondate", "logerror"
    )
    replay(
        catalog.read_transactions(spark, data_dir),
        catalog.TRANSACTION_SCHEMA,
        ARRIVAL_BATCH_RULE,
        job,
    )
    columns = (
        "county",
        "transaction_month",
        "transaction_count",
        "late_count",
        "mean_logerror",
        "mean_abs_logerror",
    )
    return job.report().toDF(*columns)


def stream_point_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest point files as they arrive, quarantine bad lines and maintain a load report per file."""
    job = CsvFileLoader(
        spark, Workspace.of(spark, "stream_point_files", out_dir).folder, AXES
    )
    replay(
        catalog.point_lines(spark, data_dir),
        catalog.POINT_LINE_SCHEMA,
        by_key("file_name", NUM_BATCHES),
        job,
    )
    return job.report.read()


def stream_segment_assign(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Store incoming customers by segment, and report their monthly mean squared distance to the saved centroids."""
    job_dir = Workspace.of(spark, "stream_segment_assign", out_dir).folder
    job = SegmentRouter(
        spark, job_dir, catalog.CUSTOMER_SCHEMA, load_segment_model(spark, model_path)
    )
    replay(
        catalog.customers(spark, data_dir),
        catalog.CUSTOMER_SCHEMA,
        ARRIVAL_BATCH_RULE,
        job,
    )
    monthly = job.segments.read().groupBy(
        truncate_to_month("loaded_at").alias("load_month"), "segment"
    )
    return monthly.agg(
        F.count("*").alias("customer_count"),
        F.avg("squared_distance").alias("mean_squared_distance"),
    )


def stream_kmeans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Incrementally update the segment centroids from each month's new customers, without reprocessing earlier ones."""
    job = MonthlyKMeans(
        spark,
        Workspace.of(spark, "stream_kmeans", out_dir).folder,
        load_segment_model(spark, model_path),
    )
    replay(
        catalog.customers(spark, data_dir),
        catalog.CUSTOMER_SCHEMA,
        by_month("loaded_at"),
        job,
    )
    return job.history()
