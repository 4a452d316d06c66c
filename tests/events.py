"""Capture Spark's event log for a block of test code to inspect its executed plans and tasks."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession


@contextmanager
def logged_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated with the block's Spark events when the context exits."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    events = []
    folder.mkdir()
    conf = (
        context.getConf()
        .set("spark.eventLog.rolling.enabled", "false")
        .set("spark.eventLog.compress", "true")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "block",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with pa.input_stream(str(folder / "block.zstd"), compression="zstd") as log:
        events += map(json.loads, log.read().splitlines())


def get_executed_plans(events: list[dict]) -> list[str]:
    return [
        event["physicalPlanDescription"]
        for event in events
        if "physicalPlanDescription" in event
    ]


def sum_shuffle_bytes(events: list[dict]) -> int:
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )
