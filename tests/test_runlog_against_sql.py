"""Each run-log job gives the same rows as its reference SQL."""

from __future__ import annotations

import os

import pytest

from curvekeeper.plans import runlog_jobs as jobs
from curvekeeper.plans import runlog_sql as sql
from tests.oracle import assert_same_rows, duckdb_rows, spark_rows

CASES = {
    "latest_update": (jobs.latest_update, sql.LATEST_UPDATE_SQL),
    "latest_update_by_origin": (jobs.latest_update_by_origin, sql.LATEST_UPDATE_BY_ORIGIN_SQL),
    "flow_events": (jobs.flow_events, sql.FLOW_EVENTS_SQL),
    "expectation_results": (jobs.expectation_results, sql.EXPECTATION_RESULTS_SQL),
    "expectation_verdicts": (jobs.expectation_verdicts, sql.EXPECTATION_VERDICTS_SQL),
    "rows_written": (jobs.rows_written, sql.ROWS_WRITTEN_SQL),
    "violation_total": (jobs.violation_total, sql.VIOLATION_TOTAL_SQL),
    "run_status": (jobs.run_status, sql.RUN_STATUS_SQL),
    "update_timeline": (jobs.update_timeline, sql.UPDATE_TIMELINE_SQL),
    "rule_failure_trend": (jobs.rule_failure_trend, sql.RULE_FAILURE_TREND_SQL),
    "malformed_event_details": (jobs.malformed_event_details, sql.MALFORMED_EVENT_DETAILS_SQL),
    "failed_update_causes": (jobs.failed_update_causes, sql.FAILED_UPDATE_CAUSES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_runlog_job_matches_sql(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    job, statement = CASES[name]
    assert_same_rows(spark_rows(job(spark, folder)), duckdb_rows(folder, statement))
