"""Run-log jobs over the ``run_events`` table of a folder; each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvekeeper.operators import curves, runlog
from curvekeeper.plans.runlog_writer import EVENT_SCHEMA
from curvekeeper.sources.tables import read_if_exists, read_table, stored, table_exists, table_path


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_events")


def latest_update(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.latest_update(_events(spark, folder))


def latest_update_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.latest_update_by_origin(_events(spark, folder))


def flow_events(spark: SparkSession, folder: str, update_id: str | None = None) -> DataFrame:
    return runlog.flow_event_rows(_events(spark, folder), update_id)


def expectation_results(spark: SparkSession, folder: str, update_id: str | None = None) -> DataFrame:
    return runlog.expectation_results(_events(spark, folder), update_id)


def expectation_verdicts(spark: SparkSession, folder: str, update_id: str | None = None) -> DataFrame:
    return runlog.expectation_verdicts(_events(spark, folder), update_id)


def rows_written(spark: SparkSession, folder: str, update_id: str | None = None) -> DataFrame:
    return runlog.rows_written(_events(spark, folder), update_id)


def violation_total(spark: SparkSession, folder: str, update_id: str | None = None) -> DataFrame:
    return runlog.violation_total(_events(spark, folder), update_id)


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.run_status(_events(spark, folder))


def update_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.update_timeline(_events(spark, folder))


def rule_failure_trend(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.rule_failure_trend(_events(spark, folder))


def failed_update_causes(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.failed_update_causes(_events(spark, folder))


def malformed_event_details(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.malformed_event_details(_events(spark, folder))


def table_scan_if_exists(
    spark: SparkSession, folder: str, names: tuple[str, ...] = ("run_events", "gold_missing")
) -> DataFrame:
    """Per table name: whether it can be read and its row count (0 when missing).

    A missing table is detected from the file listing, never by catching a failed scan,
    so a report over a half-built refresh never fails.
    """
    parts = []
    for name in names:
        path = table_path(folder, name)
        if table_exists(spark, path):
            counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
            parts.append(counted.select(F.lit(name).alias("table_name"), F.lit(True).alias("exists"), "rows"))
        else:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"), F.lit(False).alias("exists"), F.lit(0).cast("bigint").alias("rows")
                )
            )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store each part of :func:`report_parts` as a table and return the status row."""
    report = {name: stored(part, f"report-{name}") for name, part in report_parts(spark, folder).items()}
    return report["status"]


def report_parts(spark: SparkSession, folder: str, current_path: str | None = None) -> dict[str, DataFrame]:
    """Everything a run report shows, as DataFrames.

    ``status`` (one row), ``rules`` (per-rule sums with PASS or FAIL), ``rows_written``
    (per flow) and ``curves`` (the newest curve of each series beside the one at least
    30 days older). A current table that does not exist yields empty curves, and a missing run
    log the state UNKNOWN, so the report also runs after a failed or before a first refresh.
    """
    events = read_if_exists(spark, table_path(folder, "run_events"), EVENT_SCHEMA)
    current_schema = (
        "series string, curve_date date, maturity_months double, yield_pct double"
    )
    current = read_if_exists(
        spark, current_path or table_path(folder, "current"), spark.createDataFrame([], current_schema).schema
    )
    return {
        "status": runlog.run_summary(events),
        "rules": runlog.expectation_verdicts(events),
        "rows_written": runlog.rows_written(events),
        "curves": curves.curve_comparison(current),
    }


def repeated_failures(spark: SparkSession, folder: str, pattern: str = "F[^C]*F") -> DataFrame:
    """Updates that failed, were retried and failed again with no success between.

    Any other ``pattern`` over the outcomes C, F, X (cancelled) and O (other) can be given.
    """
    return runlog.outcome_sequences(_events(spark, folder), pattern)
