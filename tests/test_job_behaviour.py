"""Jobs whose result is a law rather than fixed rows: quantile ranks, layout, gates."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from curvekeeper.operators import history
from curvekeeper.operators.quality import RuleViolation
from curvekeeper.plans import curve_jobs
from curvekeeper.plans import curve_sql as sql
from tests.oracle import duckdb_rows, spark_rows

TEN_YEAR_CHANGES_SQL = sql.with_base("""
SELECT series, abs(y - lag(y) OVER (PARTITION BY series ORDER BY curve_date)) AS change
FROM (SELECT series, curve_date, yield_pct AS y FROM current WHERE maturity_months = 120)
""")


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_change_quantiles_are_within_one_percent_of_rank(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    changes = defaultdict(list)
    for series, change in duckdb_rows(folder, TEN_YEAR_CHANGES_SQL):
        if change is not None:
            changes[series].append(change)
    got = {r[0]: r for r in spark_rows(curve_jobs.approx_change_quantiles(spark, folder))}
    assert set(got) == {s for s, v in changes.items() if v}
    for series, values in changes.items():
        values.sort()
        n = len(values)
        _, count, p50, p90, p99 = got[series]
        assert count == n
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n)


def test_gates_raise(spark, data_root):
    with pytest.raises(RuleViolation):
        curve_jobs.expect_fail(spark, os.path.join(data_root, "odd"))
    with pytest.raises(RuleViolation):
        curve_jobs.health_gate(spark, os.path.join(data_root, "sf0.01"), today=date(2027, 1, 10))
    passed = curve_jobs.health_gate(spark, os.path.join(data_root, "sf0.01"), today=date(2026, 12, 30))
    assert {r["name"]: r["passed"] for r in passed.collect()} == {"not_empty": True, "unique_keys": True, "fresh_data": True}


def test_run_report_parts_survive_a_missing_table(spark, data_root):
    from curvekeeper.plans import runlog_jobs

    folder = os.path.join(data_root, "sf0.001")
    parts = runlog_jobs.report_parts(spark, folder, current_path=os.path.join(folder, "no_such_table.parquet"))
    status = parts["status"].collect()
    assert len(status) == 1 and status[0]["overall_status"] in ("HEALTHY", "ATTENTION NEEDED")
    assert parts["curves"].count() == 0
    assert set(parts["rules"].columns) == {"dataset", "name", "failed_records", "verdict"}
    assert parts["rows_written"].count() >= 0
