"""Delivered files against bronze: reconciliation, backfill and load times by a plain-Python reading."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from curvekeeper.operators.reconciliation import reconcile


def named(columns, cells):
    found = {}
    for name, cell in zip(columns, cells):
        found[name] = found.get(name) or cell or None
    return found


def filled(cells):
    return frozenset((k, v.strip(" ")) for k, v in cells.items() if v and v.strip(" ") and not k.startswith("_"))


def data_files(root):
    """The data files of all tables of a store but the run log, with the times they were written."""
    tables = [os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.startswith("part-")]
    return {path: os.stat(path).st_mtime_ns for path in tables if "run_log" not in path and "_checkpoints" not in path}


def number(cell):
    try:
        return float(cell)
    except ValueError:
        return None


def test_reconciliation_of_repeated_headers_and_padding(spark):
    # Made-up file whose header repeats a name; bronze holds its first filled cell, unpadded.
    text = b"Date,Series,2 Yr,2-Yr\n05/05/2025,S, ,3.9 \n05/02/2025,S,4.4,\n"
    day = datetime(2025, 5, 6)
    files = spark.createDataFrame(
        [("a.csv", day, len(text), text)], "path string, modification_time timestamp, length bigint, content binary"
    )
    bronze = spark.createDataFrame(
        [("05/05/2025", "S", "3.9", "a.csv", day), ("05/01/2025", "S", "4.4", "a.csv", day)],
        "date string, series string, t_2_yr string, _source_file string, _file_modified_at timestamp",
    )
    assert [tuple(r) for r in reconcile(files, bronze).collect()] == [("a.csv", True, True, 2, 2, 1, 1, 0, False)]
