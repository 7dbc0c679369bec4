"""Sequences of update outcomes against a plain search of every start and length."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict

import pytest

from curvekeeper.plans import runlog_jobs
from tests.bronze_rows import table
from tests.oracle import assert_same_rows, spark_rows


def state_of(details):
    try:
        return json.loads(details)["update_progress"]["state"]
    except (ValueError, KeyError, TypeError):
        return None


def sequences(events, pattern):
    updates = defaultdict(list)
    for event in {event["id"]: event for event in events}.values():
        if event["origin"]["update_id"] is not None:
            updates[event["origin"]["update_id"]].append(event)
    pipelines = defaultdict(list)
    for update_id, logged in updates.items():
        names = [e["origin"]["pipeline_name"] for e in logged if e["origin"]["pipeline_name"] is not None]
        states = [(e["timestamp"], state_of(e["details"])) for e in logged if e["event_type"] == "update_progress"]
        last = max((s for s in states if s[1] is not None), default=(None, None))[1]
        letter = {"COMPLETED": "C", "FAILED": "F", "CANCELED": "X"}.get(last, "O")
        pipelines[min(names, default=None)].append((min(e["timestamp"] for e in logged), update_id, letter))
    for name, runs in pipelines.items():
        runs.sort()
        text, start = "".join(letter for *_, letter in runs), 0
        while start < len(text):
            ends = [end for end in range(start + 1, len(text) + 1) if re.fullmatch(pattern, text[start:end])]
            if ends:
                first, last = runs[start], runs[max(ends) - 1]
                yield name, first[1], last[1], first[0], last[0], text[start : max(ends)], max(ends) - start
            start = max(ends, default=start + 1)


@pytest.mark.parametrize("pattern", ["F[^C]*F", "F|FC+|CX"])
@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_outcome_sequences(spark, data_root, name, pattern):
    folder = os.path.join(data_root, name)
    expected = list(sequences(table(folder, "run_events"), pattern))
    assert expected
    assert_same_rows(spark_rows(runlog_jobs.repeated_failures(spark, folder, pattern)), expected)
