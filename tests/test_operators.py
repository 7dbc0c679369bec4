"""Operator tests on small rows built here, including odd rows (blanks, NULLs, ties)."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from curvekeeper.operators import  history, quality, reshape
from curvekeeper.operators.ordered import overtaken
from curvekeeper.sources import landed

# Made-up quotes: a Friday, the Monday after it without a 10-year yield, and the Tuesday.
QUOTES = [
    ("01/10/2020", "7.5", "1.5", "2", " 2.25 ", "", "3.125"),
    ("01/13/2020", "7.5", "1.75", "1.5", None, "n/a", "3"),
    ("01/14/2020", None, "0.5", "2.5", "2.5625", "2.75", ""),
]
QUOTE_COLUMNS = ["date", "t_6_wk", "t_3_mo", "t_2_yr", "t_10_yr", "t_20_yr", "t_30_yr"]


def quotes(spark):
    lineage = ("/l/q.csv", datetime(2020, 1, 15, 6), datetime(2020, 1, 15, 7))
    schema = ", ".join(f"{name} string" for name in QUOTE_COLUMNS)
    schema += ", _source_file string, _file_modified_at timestamp, _ingested_at timestamp"
    return spark.createDataFrame([(*row, *lineage) for row in QUOTES], schema)


# ---------------------------------------------------------------- maturity names


# ---------------------------------------------------------------- long rows and gold


def test_no_maturity_columns_is_an_error(spark):
    with pytest.raises(reshape.NoMaturityColumns):
        reshape.typed_long(spark.createDataFrame([("03/06/2025",)], "date string"))


def test_values_and_rules(spark):
    # Made-up cells covering the range rule's edges and unparseable text.
    cells = ["-2", "25", "25.01", "N/A", "NaN", " ", "1e1", "4.5.1"]
    rows = [("03/06/2025", "S", c, "f", datetime(2025, 3, 7), datetime(2025, 3, 7)) for c in cells]
    rows.append(("02/30/2025", "S", "4.0", "f", datetime(2025, 3, 7), datetime(2025, 3, 7)))
    bronze = spark.createDataFrame(rows, "date string, series string, t_10_yr string, _source_file string, _file_modified_at timestamp, _ingested_at timestamp")
    long_rows = reshape.typed_long(bronze)
    assert long_rows.count() == 8
    metrics = {m["name"]: m for m in quality.collect_metrics(quality.rule_metrics(long_rows, quality.LONG_RULES, "quotes_long"))}
    assert metrics["valid_curve_date"]["failed_records"] == 1
    assert metrics["yield_in_range"]["passed_records"] == 4
    assert metrics["yield_in_range"]["failed_records"] == 4
    with pytest.raises(quality.RuleViolation):
        quality.check_fail_rules(list(metrics.values()))


# ---------------------------------------------------------------- history

def _obs(spark, rows):
    """Made-up observations of one curve point: (yield, day in August 2031, file)."""
    return spark.createDataFrame(
        [("S", date(2031, 7, 30), 84.0, y, datetime(2031, 8, t), f) for y, t, f in rows],
        "series string, curve_date date, maturity_months double, yield_pct double, _file_modified_at timestamp, _source_file string",
    )


@pytest.mark.parametrize("segment", ["day", "month"])
def test_history_a_b_a_and_late_file(spark, segment):
    one_shot = _obs(spark, [(4.2, 1, "a"), (4.2, 3, "c"), (4.3, 2, "b")])
    versions = history.scd2_history(one_shot, segment=segment).orderBy("__START_AT").collect()
    assert [(v["yield_pct"], v["__START_AT"].day, v["__END_AT"] and v["__END_AT"].day) for v in versions] == [
        (4.2, 1, 2), (4.3, 2, 3), (4.2, 3, None)
    ]


def test_history_ignores_repeats_and_breaks_ties_by_file(spark):
    rows = [(4.2, 1, "a"), (4.2, 1, "a"), (4.2, 2, "b"), (4.4, 3, "c"), (4.5, 3, "d")]
    versions = history.scd2_history(_obs(spark, rows)).orderBy("__START_AT").collect()
    assert [(v["yield_pct"], v["__START_AT"].day) for v in versions] == [(4.2, 1), (4.5, 3)]
    current = history.current_values(_obs(spark, rows)).collect()
    assert current[0]["yield_pct"] == 4.5 and current[0]["_source_file"] == "d"


def test_as_of_is_half_open(spark):
    versions = history.scd2_history(_obs(spark, [(1.75, 11, "a"), (0.5, 19, "b")]))

    def known(*time):
        return [r["yield_pct"] for r in history.as_of(versions, datetime(2031, 8, *time)).collect()]

    assert [known(10, 23, 59), known(11), known(18, 23, 59), known(19), known(30)] == [[], [1.75], [1.75], [0.5], [0.5]]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([4.1, 4.2, 4.3]), st.integers(1, 6), st.sampled_from("abc")), min_size=1, max_size=12),
    st.sampled_from(["day", "week", "month"]),
)
def test_history_laws(spark, rows, segment):
    h = history.scd2_history(_obs(spark, rows), segment=segment).orderBy("__START_AT").collect()
    assert sum(1 for v in h if v["__END_AT"] is None) == 1
    for older, newer in zip(h, h[1:]):
        assert older["__END_AT"] == newer["__START_AT"]
        assert older["yield_pct"] != newer["yield_pct"]
    reversed_rows = list(reversed(rows))
    again = history.scd2_history(_obs(spark, reversed_rows + reversed_rows)).orderBy("__START_AT").collect()
    assert again == h
    whole = history.scd2_history(_obs(spark, rows), segment="year").orderBy("__START_AT").collect()
    assert whole == h


# ---------------------------------------------------------------- health


# ---------------------------------------------------------------- landed files

def _files(spark, items):
    return spark.createDataFrame(
        [(p, datetime(2025, 1, i + 1), len(c), c) for i, (p, c) in enumerate(items)],
        "path string, modification_time timestamp, length bigint, content binary",
    )


def test_header_gate_and_header_binding(spark):
    # Made-up landed files: two header sets, a surplus cell, a BOM, an error page, an empty file.
    files = _files(spark, [
        ("/l/a.csv", b"Date,Series,1 Mo,2 Mo\r\n03/06/2025,S,4.1,4.2\r\n"),
        ("/l/b.csv", "﻿Date,Series,\"1 Mo\",\"1.5 Month\",2 Mo\n03/07/2025,S,4.1,4.15,4.2,9.9\n".encode()),
        ("/l/c.html", b"<!DOCTYPE html><html></html>"),
        ("/l/d.csv", b""),
    ])
    verdicts = {r["path"]: (r["accepted"], r["reason"]) for r in landed.header_verdicts(files).collect()}
    assert verdicts == {"/l/a.csv": (True, None), "/l/b.csv": (True, None),
                        "/l/c.html": (False, "bad_header"), "/l/d.csv": (False, "empty")}
    lines = landed.data_lines(files)
    rows = {r["_source_file"]: r for r in landed.bronze_rows(lines).collect()}
    assert rows["/l/a.csv"]["cells"] == {"t_1_mo": "4.1", "t_2_mo": "4.2"}
    assert rows["/l/b.csv"]["cells"] == {"t_1_mo": "4.1", "t_1_5_month": "4.15", "t_2_mo": "4.2"}
    assert rows["/l/b.csv"]["has_rescued"] and not rows["/l/a.csv"]["has_rescued"]


def test_places_of_values_are_found_once_for_each_header(spark):
    # Made-up files: a date and series between the values, and a header that repeats a name.
    files = _files(spark, [
        ("/l/mixed.csv", b"Date,1 Mo,Series,2 Mo\n03/06/2025,4.1,S,\n"),
        ("/l/twice.csv", b"Date,1 Mo,1-mo\n03/06/2025,,4.3\n"),
    ])
    lines = landed.data_lines(files)
    facts = {r["path"]: (r["repeated"], r["value_names"], r["value_places"]) for r in lines.collect()}
    assert facts["/l/mixed.csv"] == (False, ["t_1_mo", "t_2_mo"], [1, 3])
    assert facts["/l/twice.csv"][0]
    rows = {r["_source_file"]: (r["date"], r["series"], r["cells"]) for r in landed.bronze_rows(lines).collect()}
    assert rows == {
        "/l/mixed.csv": ("03/06/2025", "S", {"t_1_mo": "4.1", "t_2_mo": None}),
        "/l/twice.csv": ("03/06/2025", None, {"t_1_mo": "4.3"}),
    }


def test_damaged_files_load_with_all_their_cells(spark):
    # Made-up files: bytes that are not UTF-8, two headers with one name, a short and a long line.
    files = _files(spark, [
        ("/l/bytes.csv", b"Date,Series,1 Yr\n03/06/2025,S\xff,4.5\n"),
        ("/l/twice.csv", b"Date,Series,1 Yr,1-yr,2 Yr\n03/06/2025,S,1,2,3,4\n03/07/2025,S,5\n"),
    ])
    rows = {(r["series"], r["date"]): r for r in landed.bronze_rows(landed.data_lines(files)).collect()}
    assert rows["S\ufffd", "03/06/2025"]["cells"] == {"t_1_yr": "4.5"}
    long_line, short_line = rows["S", "03/06/2025"], rows["S", "03/07/2025"]
    assert (long_line["cells"], long_line["rescued_cells"]) == ({"t_1_yr": "1", "t_2_yr": "3"}, ["2", "4"])
    assert (short_line["cells"], short_line["rescued_cells"]) == ({"t_1_yr": "5", "t_2_yr": None}, [])


# ---------------------------------------------------------------- run log

def progress(state):
    return json.dumps({"update_progress": {"state": state}})


def flow(rows=None, **failed):
    rules = [{"name": n, "dataset": "d", "passed_records": 100, "failed_records": f} for n, f in failed.items()]
    quality = {"data_quality": {"expectations": rules}} if rules else {}
    return json.dumps({"flow_progress": {"status": "RUNNING", "metrics": {"num_output_rows": rows}, **quality}})


# ---------------------------------------------------------------- ordered comparisons

def overtaken_by_hand(rows):
    found = {}
    for i, (o, v) in enumerate(rows):
        newer = [w for p, w in rows if p < o and w > v]
        if newer:
            found[i] = (len(newer), max(newer))
    return found


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 20)), min_size=1, max_size=60), st.sampled_from([3, 10, 100]))
def test_overtaken_matches_brute_force(spark, rows, range_rows):
    df = spark.createDataFrame([(i, o, v) for i, (o, v) in enumerate(rows)], "id int, o long, v long")
    got = {r["id"]: (r["newer_before"], r["max_before"]) for r in overtaken(df, "id", "o", "v", range_rows).collect()}
    assert got == overtaken_by_hand(rows)


def test_overtaken_keeps_every_row_of_a_large_input(spark):
    # Rows in order, a third of them tied; the value of every 1000th row from 51,000 on is 250 too
    # small, so the 249 rows just before it overtake it.
    df = spark.range(120_000).selectExpr(
        "id", "greatest(id, 40000) as o", "if(id > 50000 and id % 1000 = 0, id - 250, greatest(id, 40000)) as v"
    )
    got = {r["id"]: (r["newer_before"], r["max_before"]) for r in overtaken(df, "id", "o", "v", 5_000).collect()}
    assert got == {i: (249, i - 1) for i in range(51_000, 120_000, 1000)}
