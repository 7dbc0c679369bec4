"""Incremental runs end to end: landed files -> bronze -> history, with restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest

from curvekeeper.operators import history
from curvekeeper.operators.quality import RuleViolation
from curvekeeper.streaming import ingest

# Made-up landed files for the test: two header sets, a revision, a late file,
# an error page and an empty file.
FILES = [
    ("run=1/a_2025.csv", datetime(2021, 5, 7, 6, 0), "Date,Series,2 Yr,10 Yr\n05/14/2021,S,1.10,1.61\n05/13/2021,S,1.12,1.64\n"),
    ("run=2/a_2025.csv", datetime(2021, 5, 9, 6, 0), "﻿Date,Series,\"1.5 Month\",2 Yr,10 Yr\r\n05/14/2021,S,1.9,1.10,1.72\r\n"),
    ("run=2/error.csv", datetime(2021, 5, 9, 6, 1), "<!DOCTYPE html><html>busy</html>"),
    ("run=2/empty.csv", datetime(2021, 5, 9, 6, 2), ""),
    ("run=3/late_2025.csv", datetime(2021, 5, 8, 6, 0), "Date,Series,10 Yr\n05/14/2021,S,1.66\n"),
]


def _land(root, items):
    for name, stamp, text in items:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
        seconds = stamp.replace(tzinfo=timezone.utc).timestamp()
        os.utime(path, (seconds, seconds))


def test_a_run_without_new_files_needs_no_tasks_to_list_many_folders(spark, tmp_path):
    landing, bronze, checkpoint = (str(tmp_path / name) for name in ("landing", "bronze", "checkpoint"))
    # Made-up deliveries, each in a folder of its own.
    _land(landing, [(f"run={i}/a.csv", datetime(2021, 5, 7, 6, i), f"Date,Series,2 Yr\n05/14/2021,S{i},1.1\n") for i in range(40)])
    ingest.ingest_available(spark, landing, bronze, checkpoint)
    jobs = spark.sparkContext.statusTracker()
    before = set(jobs.getJobIdsForGroup(None))
    ingest.ingest_available(spark, landing, bronze, checkpoint)
    assert set(jobs.getJobIdsForGroup(None)) == before
    assert ingest.read_bronze_map(spark, bronze).count() == 40
