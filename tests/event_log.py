"""Collect Spark task metrics for a block of code from an event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    records_read: int = 0
    shuffled_bytes: int = 0


@contextmanager
def logged_work(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Capture task metrics for the enclosed block. The yielded metrics are populated when the block exits."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir),
            conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for line in (Path(log_dir) / "work").read_bytes().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                metrics.records_read += task_metrics["Input Metrics"]["Records Read"]
                metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
