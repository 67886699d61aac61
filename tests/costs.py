"""Collect Spark task metrics from an event log recorded during a ``with`` block."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class Cost:
    rows_read: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_rows_received: int = 0


@contextmanager
def costs(spark: SparkSession, folder: Path) -> Iterator[Cost]:
    """Yield a :class:`Cost` that is populated with input and shuffle metrics when the context exits."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    cost = Cost()
    try:
        yield cost
        context.listenerBus().waitUntilEmpty(120_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as event_log:
        for line in event_log:
            if line.startswith('{"Event":"SparkListenerTaskEnd"') and (
                metrics := json.loads(line).get("Task Metrics")
            ):
                shuffle_write, shuffle_read = (
                    metrics["Shuffle Write Metrics"],
                    metrics["Shuffle Read Metrics"],
                )
                cost.rows_read += metrics["Input Metrics"]["Records Read"]
                cost.shuffled_rows += shuffle_write["Shuffle Records Written"]
                cost.shuffled_bytes += shuffle_write["Shuffle Bytes Written"]
                cost.most_rows_received = max(
                    cost.most_rows_received, shuffle_read["Total Records Read"]
                )
