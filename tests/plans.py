"""Helpers for inspecting physical plans and task metrics."""

import io
import json
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final adaptive plan, excluding the subplans of cached inputs."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    plan_lines, max_depth = [], math.inf
    for line in explain_output.getvalue().splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if depth <= max_depth:
            skip_children = "InMemoryRelation" in line or "== Initial Plan ==" in line
            max_depth = depth if skip_children else math.inf
            plan_lines.append(line)
    return "\n".join(plan_lines)


@contextmanager
def rows_moved(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count the rows `read`, `written` and `shuffled`, using an event log written to `folder`.

    `busiest` is the maximum number of shuffle records read by a single task. `at_once` is the
    maximum number of shuffle bytes written by a single action, all of which stay on disk until
    that action finishes.
    """
    jvm = spark._jvm
    sc = spark._jsc.sc()
    stats = Counter()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    folder.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield stats
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for file in folder.rglob("events_*"):
        shuffle_bytes = 0
        for event in map(json.loads, file.read_text().splitlines()):
            if event["Event"].endswith("SQLExecutionEnd"):
                shuffle_bytes = 0
            if metrics := event.get("Task Metrics"):
                stats["read"] += metrics["Input Metrics"]["Records Read"]
                stats["written"] += metrics["Output Metrics"]["Records Written"]
                stats["shuffled"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                shuffle_records_read = metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                stats["busiest"] = max(stats["busiest"], shuffle_records_read)
                shuffle_bytes += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                stats["at_once"] = max(stats["at_once"], shuffle_bytes)
