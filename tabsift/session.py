"""SparkSession factory with the default configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skip whole-stage codegen when wide tables produce methods that are too large for the JIT compiler.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Concurrent writers avoid a sort when the output is partitioned by split or segment.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
    # Reuse the stored sort order of buckets instead of re-sorting for every sort-merge join.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Recording the Python call site of every column doubles the time spent building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs add no custom classes, so generated code does not need a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark renders the plan for its listeners after every stage; this is the cheapest explain mode.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tabsift").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
