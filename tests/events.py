"""Capture Spark execution metrics for a block of code from a dedicated event log."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path


class JobMetrics:
    """Shuffle metrics and per-task output row counts for every plan node of the recorded jobs."""

    def __init__(self):
        self.shuffled_rows = self.shuffled_bytes = 0
        # Shuffle records read by each task.
        self.received_rows = []
        # Run ids of streaming queries to include, since each query runs in its own job group.
        self.streams = set()
        self._nodes, self._updates = {}, defaultdict(list)

    def _note(self, plan_node):
        for metric in plan_node["metrics"]:
            if metric["name"] == "number of output rows":
                self._nodes[metric["accumulatorId"]] = plan_node["simpleString"]
        for child in plan_node["children"]:
            self._note(child)

    def read(self, events, job_group):
        stage_ids = set()
        groups = {job_group, *self.streams}
        for event in events:
            if "sparkPlanInfo" in event:
                self._note(event["sparkPlanInfo"])
            elif (
                event["Event"] == "SparkListenerJobStart"
                and event["Properties"].get("spark.jobGroup.id") in groups
            ):
                stage_ids.update(event["Stage IDs"])
            elif (
                event["Event"] == "SparkListenerTaskEnd"
                and event["Stage ID"] in stage_ids
                and "Task Metrics" in event
            ):
                self.shuffled_rows += event["Task Metrics"]["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                self.shuffled_bytes += event["Task Metrics"]["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                self.received_rows.append(
                    event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
                )
                for accumulator in event["Task Info"]["Accumulables"]:
                    self._updates[accumulator["ID"]].append(accumulator.get("Update"))

    def rows_per_task(self, *keywords: str) -> list[int]:
        """Return per-task output row counts for the plan nodes whose description contains all the keywords."""
        accumulator_ids = [
            acc_id
            for acc_id, desc in self._nodes.items()
            if all(word in desc for word in keywords)
        ]
        return [
            int(row_count)
            for acc_id in accumulator_ids
            for row_count in self._updates[acc_id]
        ]


@contextmanager
def recorded(spark, folder: Path):
    """Yield a ``JobMetrics`` that is populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = JobMetrics()
    scala_sc, jvm = sc._jsc.sc(), sc._jvm
    conf = (
        scala_sc.getConf()
        .set("spark.eventLog.rolling.enabled", "false")
        .set("spark.eventLog.compress", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        job_group,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        scala_sc.hadoopConfiguration(),
    )
    listener.start()
    scala_sc.addSparkListener(listener)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        scala_sc.listenerBus().waitUntilEmpty(120_000)
        scala_sc.removeSparkListener(listener)
        listener.stop()
    with (folder / job_group).open() as event_log:
        metrics.read(map(json.loads, event_log), job_group)
