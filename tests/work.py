"""Read executed plans and task metrics from the Spark event log, including those of streams and writes."""

import json
from pathlib import Path

from pyspark.sql import SparkSession

CROSS_JOINS = "CartesianProduct|NestedLoopJoin"
SLOW_OPERATORS = f"{CROSS_JOINS}|EvalPython|InPandas|InArrow"


def event_log_settings(log_dir: Path) -> dict[str, str]:
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
        "spark.sql.ui.explainMode": "simple",
    }


class ExecutionMetrics:
    """Query plans and task metrics for everything a session runs after this object is created."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        (self._log,) = Path(self._context.getConf().get("spark.eventLog.dir")).glob(
            "local-*"
        )
        self._wait_for_log()
        self._start = self._log.stat().st_size

    def plans(self) -> str:
        start_events = self._events("SparkListenerSQLExecutionStart")
        assert start_events
        return "\n".join(event["physicalPlanDescription"] for event in start_events)

    def rows_read(self) -> int:
        return sum(task["Input Metrics"]["Records Read"] for task in self._tasks())

    def rows_shuffled(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in self._tasks()
        )

    def _tasks(self) -> list[dict]:
        return [
            event["Task Metrics"]
            for event in self._events("SparkListenerTaskEnd")
            if "Task Metrics" in event
        ]

    def _events(self, event_type: str) -> list[dict]:
        self._wait_for_log()
        with self._log.open("rb") as log_file:
            log_file.seek(self._start)
            return [
                json.loads(line)
                for line in log_file
                if event_type.encode() in line[:100] and line.endswith(b"\n")
            ]

    def _wait_for_log(self) -> None:
        self._context._jsc.sc().listenerBus().waitUntilEmpty(60_000)
