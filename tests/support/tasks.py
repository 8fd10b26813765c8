"""Per-task input, shuffle and memory metrics from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Task:
    """Metrics for a single Spark task.

    ``operator_bytes`` is the portion of ``peak_bytes`` used by sorts and aggregations.
    Only ``heap_bytes`` includes an implicit sort performed by the file writer.
    """

    shuffled_rows: int
    peak_bytes: int
    operator_bytes: int
    heap_bytes: int
    read_rows: int


@contextmanager
def recorded_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Record metrics for the tasks that run inside the block.

    The yielded list is populated on exit. The event log is written to ``folder``, which must
    not already exist.
    """
    folder.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    attempt_id = jvm.scala.Option.empty()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", attempt_id, log_dir_uri, conf, context.hadoopConfiguration()
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    tasks: list[Task] = []
    try:
        yield tasks
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "tasks").read_bytes().splitlines())
    tasks.extend(
        _parse_task_event(event)
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    )


def _parse_task_event(event: dict) -> Task:
    metrics = event["Task Metrics"]
    accumulators = event["Task Info"]["Accumulables"]
    return Task(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
        metrics["Peak Execution Memory"],
        sum(int(acc["Update"]) for acc in accumulators if acc["Name"] == "peak memory"),
        metrics["Peak On Heap Execution Memory"],
        metrics["Input Metrics"]["Records Read"],
    )
