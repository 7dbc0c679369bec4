"""Refresh and rebuild runs over one store: what a passing, a stale and a broken run leave behind."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import date, datetime

import pytest
from curvekeeper.operators.quality import RuleViolation
from curvekeeper.plans import runlog_jobs

WIDE = "date string, series string, t_3_mo string, t_2_yr string, t_10_yr string, _source_file string, _file_modified_at timestamp"
VERSION = ["series", "curve_date", "maturity_months", "yield_pct", "__START_AT", "__END_AT"]


def delivery(spark, day: int, *rows):
    """Made-up bronze rows of one file that was delivered on a day of May 2025."""
    stamp = datetime(2025, 5, day, 6)
    return spark.createDataFrame([(*row, f"/drop/{day}.csv", stamp) for row in rows], WIDE)


def sorted_rows(df, columns):
    return sorted((tuple(r) for r in df.select(columns).collect()), key=str)


def test_a_report_without_a_run_log_has_one_row(spark):
    empty_folder = tempfile.mkdtemp(prefix="report-test-")
    status = runlog_jobs.run_report(spark, empty_folder).collect()
    assert [tuple(r) for r in status] == [(None, "UNKNOWN", 0, None, "ATTENTION NEEDED")]
