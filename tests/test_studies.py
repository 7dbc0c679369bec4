"""Studies of the curves against plain loops over the same rows."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest

from curvekeeper.operators import trends
from tests import bronze_rows


@pytest.fixture(scope="module", params=["small_folder", "odd_folder"])
def case(request):
    folder = request.getfixturevalue(request.param)
    return folder, bronze_rows.table(folder, "bronze_quotes")


def close(found, expected):
    """Rows agree by their first three values and within rounding errors in the others."""
    mine, theirs = ({tuple(row[:3]): row[3:] for row in rows} for rows in (found, expected))
    assert len(mine) == len(found) and len(theirs) == len(expected)
    assert mine.keys() == theirs.keys()
    for key, values in theirs.items():
        for a, b in zip(mine[key], values, strict=True):
            assert a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)), (key, mine[key], values)


def least_cost(values, min_days, penalty):
    """Least cost of a division, from all places of its last cut."""
    best = [0.0] + [math.inf] * len(values)
    for end in range(min_days, len(values) + 1):
        for start in range(end - min_days + 1):
            part = values[start:end]
            best[end] = min(best[end], best[start] + penalty + float(((part - part.mean()) ** 2).sum()))
    return best[-1]


def test_divisions_have_the_least_cost():
    rng = np.random.default_rng(5)
    for n in (2, 3, 5, 9, 40, 150):
        for min_days, penalty in ((1, 0.1), (2, 0.5), (7, 2.0)):
            if n < min_days:
                continue
            values = np.repeat(rng.normal(0, 2, n), rng.integers(1, 9))[:n] + rng.normal(0, 0.3, n)
            cuts = [*trends.best_stretches(values, min_days, penalty), n]
            parts = [values[a:b] for a, b in zip(cuts, cuts[1:])]
            assert all(len(part) >= min_days for part in parts)
            cost = sum(penalty + ((part - part.mean()) ** 2).sum() for part in parts)
            assert cost == pytest.approx(least_cost(values, min_days, penalty))
