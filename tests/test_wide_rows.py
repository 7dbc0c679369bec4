"""Bronze rows stay wide until they are together: same yields, and no sorting of whole input files."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from curvekeeper.operators import history

WIDE = "date string, series string, t_3_mo string, t_1_yr string, t_12_mo string, t_10_yr string, _source_file string, _file_modified_at timestamp"
EARLY, LATE = datetime(2025, 5, 6, 6), datetime(2025, 5, 7, 6)


@pytest.fixture
def bronze(spark):
    """Made-up rows: a repeat, two files of one time, two columns of one maturity, a bad cell, no series."""
    rows = [
        ("05/05/2025", "S", "4.4", "4.0", "4.1", "4.35", "/a", EARLY),
        ("05/05/2025", "S", "4.4", "4.0", "4.1", "4.35", "/a", EARLY),
        ("05/05/2025", "S", "4.5", None, None, "435", "/b", EARLY),
        ("05/05/2025", "S", None, "4.2", " ", "4.35", "/a", LATE),
        ("05/05/2025", None, None, None, None, " 4.1 ", "/a", EARLY),
        (None, None, None, None, None, None, "/a", EARLY),
    ]
    return spark.createDataFrame(rows, WIDE)


DAY = date(2025, 5, 5)


def test_latest_observation_counts_cells_and_files(bronze):
    assert {tuple(r) for r in history.latest_observation(bronze).collect()} == {
        ("S", DAY, 3.0, 4.5, "/b", EARLY, 3, 2),
        ("S", DAY, 12.0, 4.2, "/a", LATE, 5, 1),
        ("S", DAY, 120.0, 4.35, "/a", LATE, 3, 1),
        (None, DAY, 120.0, 4.1, "/a", EARLY, 1, 1),
    }


def test_revised_points(bronze):
    assert {tuple(r) for r in history.revised_key_counts(bronze).collect()} == {("S", 3, 1), (None, 1, 0)}


@pytest.mark.parametrize("of", [history.bronze_current, history.latest_observation, history.revised_key_counts])
def test_nothing_is_sorted_or_multiplied_before_rows_are_together(bronze, of):
    plan = of(bronze)._jdf.queryExecution().executedPlan().toString()
    before_the_first_exchange = plan.split("Exchange")[-1]
    assert "hashpartitioning(series" in before_the_first_exchange
    assert "Sort" not in before_the_first_exchange and "Generate" not in before_the_first_exchange


def test_repeated_deliveries_are_left_out_unless_files_share_a_time(spark):
    times = [datetime(2025, 5, day, 6) for day in (6, 7, 8, 9, 10)]
    # Made-up deliveries: at the fourth time two files differ, and the last repeats only one of them.
    cells = [("4.0", "/a", 0), ("4.0", "/b", 1), ("4.0", "/c", 2), ("4.0", "/d", 3), ("4.2", "/e", 3), ("4.2", "/f", 4)]
    rows = history.curve_rows(spark.createDataFrame([("05/05/2025", "S", None, ten, None, None, file, times[i]) for ten, file, i in cells], WIDE))
    assert sorted(r[0] for r in history.without_repeats(rows).select("_source_file").collect()) == ["/a", "/d", "/e", "/f"]
    versions = history.curve_rows_history(rows).select("yield_pct", "__START_AT", "__END_AT")
    assert sorted(map(tuple, versions.collect())) == [(4.0, times[0], times[3]), (4.2, times[3], None)]
