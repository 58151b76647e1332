"""Collect job counts and input and shuffle record counts from the Spark event log."""

import json
import tempfile
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class TaskMetrics(NamedTuple):
    read: int
    shuffled: int
    jobs: int
    most_read_by_a_task: int


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> TaskMetrics:
    """Run ``action`` and aggregate its task metrics. Events are logged only while it runs."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf = log_conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            sc.applicationAttemptId(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = list(map(json.loads, Path(log_dir, "work").read_text().splitlines()))
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    records_read = [task["Input Metrics"]["Records Read"] for task in tasks]
    return TaskMetrics(
        read=sum(records_read),
        shuffled=sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        ),
        jobs=sum(event["Event"] == "SparkListenerJobStart" for event in events),
        most_read_by_a_task=max(records_read, default=0),
    )
