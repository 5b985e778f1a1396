"""Measure the rows read, shuffled and written by a block of code, using the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics for the Spark jobs run in the block. They are populated when it exits."""
    job_metrics = JobMetrics()
    with TemporaryDirectory() as log_dir:
        with _capture_event_log(spark, Path(log_dir)):
            yield job_metrics
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    for task_metrics in filter(None, (event.get("Task Metrics") for event in events)):
        job_metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
        job_metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        job_metrics.rows_written += task_metrics["Output Metrics"]["Records Written"]
    assert job_metrics.rows_read, "the block ran no task"


@contextmanager
def _capture_event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
