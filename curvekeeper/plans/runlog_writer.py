"""Writing the run log: update states, rows written per flow and rule counts.

Events use the same schema the run-log analytics read, so a refresh's own log can be
summarised by the same jobs. A run produces a handful of events (one per flow and
state change), which are buffered on the driver and appended as one small file.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from curvekeeper.sources.sinks import append_table

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("event_type", T.StringType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("level", T.StringType(), False),
        T.StructField(
            "origin",
            T.StructType(
                [
                    T.StructField("pipeline_name", T.StringType()),
                    T.StructField("update_id", T.StringType()),
                    T.StructField("flow_name", T.StringType()),
                ]
            ),
            False,
        ),
        T.StructField("details", T.StringType(), False),
    ]
)


class RunLog:
    """Events of one update, appended to the run-log table at ``path`` on :meth:`flush`."""

    def __init__(self, spark: SparkSession, path: str, pipeline_name: str = "curves_main"):
        self.spark = spark
        self.path = path
        self.pipeline_name = pipeline_name
        self.update_id = str(uuid.uuid4())
        self._events: list[tuple] = []

    def _add(self, event_type: str, details: dict, flow_name: str | None = None, level: str = "INFO"):
        self._events.append(
            (
                str(uuid.uuid4()),
                event_type,
                datetime.now(timezone.utc),
                level,
                (self.pipeline_name, self.update_id, flow_name),
                json.dumps(details),
            )
        )

    def start(self) -> str:
        self._add("create_update", {"create_update": {"cause": "refresh"}})
        self.state("RUNNING")
        return self.update_id

    def state(self, state: str) -> None:
        level = "ERROR" if state == "FAILED" else "INFO"
        self._add("update_progress", {"update_progress": {"state": state}}, level=level)

    def flow(
        self,
        flow_name: str,
        rows: int | None = None,
        expectations: list[dict] | None = None,
        status: str = "COMPLETED",
        extra: dict | None = None,
    ) -> None:
        progress: dict = {"status": status}
        if rows is not None:
            progress["metrics"] = {"num_output_rows": int(rows)}
        if expectations:
            progress["data_quality"] = {
                "expectations": [
                    {
                        "name": e["name"],
                        "dataset": e["dataset"],
                        "passed_records": int(e["passed_records"]),
                        "failed_records": int(e["failed_records"]),
                    }
                    for e in expectations
                ]
            }
        if extra:
            progress.update(extra)
        self._add("flow_progress", {"flow_progress": progress}, flow_name=flow_name)

    def flush(self) -> None:
        """Append the buffered events; earlier log files are never rewritten."""
        flush_together([self])


def flush_together(logs: list[RunLog]) -> None:
    """Append the buffered events of updates that share a run log as one file."""
    events = [event for log in logs for event in log._events]
    if events:
        append_table(logs[0].spark.createDataFrame(events, EVENT_SCHEMA).coalesce(1), logs[0].path)
    for log in logs:
        log._events = []


def log_check(spark: SparkSession, path: str, flow_name: str, outcomes: list[dict], passed: bool = True) -> None:
    """Log the rule counts of a check that runs by itself as an update of its own."""
    log = RunLog(spark, path, "curves_checks")
    log.start()
    log.flow(flow_name, expectations=outcomes, status="COMPLETED" if passed else "FAILED")
    log.state("COMPLETED" if passed else "FAILED")
    log.flush()
