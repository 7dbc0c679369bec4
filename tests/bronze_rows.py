"""Bronze read by plain Python: the winning yield of every curve point."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq


def table(folder, name, columns=None):
    return pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=columns).to_pylist()


def curve_day(text):
    try:
        return datetime.strptime(text, "%m/%d/%Y").date() if text and len(text) == 10 else None
    except ValueError:
        return None


def yield_in_range(cell):
    try:
        value = float((cell or "").strip(" "))
    except ValueError:
        return None
    return value if -2 <= value <= 25 else None


def by_series(current, months=120.0):
    """Per series, its dates in order with the yield of one maturity."""
    days = defaultdict(list)
    for (series, day, found), value in sorted(current.items(), key=lambda item: item[0][1]):
        if found == months:
            days[series].append((day, value))
    return days
