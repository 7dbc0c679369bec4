"""Renamed columns against a plain reading of the files and all possible pairings."""

from __future__ import annotations

import csv
import os
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from curvekeeper.operators import renames
from curvekeeper.plans import study_jobs
from tests.bronze_rows import table


def most_agreement(agreement):
    """The greatest sum over every way to pair rows with columns; entries of 0 are no pairs."""
    if agreement.shape[0] > agreement.shape[1]:
        agreement = agreement.T
    return max(sum(agreement[i, c] for i, c in enumerate(p)) for p in permutations(range(agreement.shape[1]), agreement.shape[0]))


def test_pairs_have_the_greatest_sum():
    rng = np.random.default_rng(7)
    for _ in range(300):
        agreement = np.round(rng.uniform(0.8, 1.0, rng.integers(1, 6, 2)), 2) * (rng.random() < rng.random(1))
        agreement = agreement * (rng.random(agreement.shape) < 0.6)
        pairs = renames.matched(agreement)
        assert len({i for i, _ in pairs}) == len({c for _, c in pairs}) == len(pairs)
        assert sum(agreement[pair] for pair in pairs) == pytest.approx(most_agreement(agreement))


def read_feeds(folder):
    """Per feed, its files in order: path, column names and cells by date."""
    feeds = defaultdict(list)
    for file in sorted(table(folder, "desk_files"), key=lambda f: (f["modification_time"], f["path"])):
        text = file["content"].decode("utf-8", "replace").lstrip("﻿")
        if text.startswith("Date"):
            names, *lines = [row for row in csv.reader(text.splitlines()) if row]
            cells = {}
            for line in lines:
                cells.setdefault(line[0], [cell.strip(" ") for cell in line])
            feeds[file["path"].rpartition("/")[0]].append((file["path"], [name.strip(" ") for name in names], cells))
    return feeds


@pytest.mark.parametrize("name", ["small_folder", "odd_folder"])
def test_renamed_columns(spark, request, name):
    folder = request.getfixturevalue(name)
    found = defaultdict(dict)
    for row in study_jobs.renamed_columns(spark, folder).collect():
        assert row["old_name"] not in found[row["path"]]
        found[row["path"]][row["old_name"]] = row
    files = 0
    for feed in read_feeds(folder).values():
        for (_, before, old_cells), (path, after, new_cells) in zip(feed, feed[1:]):
            gone, new = sorted(set(before) - set(after)), sorted(set(after) - set(before))
            alike = {}
            for a in gone:
                for b in new:
                    pairs = [(old_cells[d][before.index(a)], new_cells[d][after.index(b)]) for d in old_cells.keys() & new_cells.keys()]
                    pairs = [pair for pair in pairs if any(pair)]
                    share = sum(x == y for x, y in pairs) / len(pairs) if pairs else 0
                    if share >= 0.8:
                        alike[a, b] = (len(pairs), share)
            mine = {(old, row["new_name"]): (row["overlap"], row["agreement"]) for old, row in found.pop(path, {}).items()}
            assert len({b for _, b in mine}) == len(mine)
            assert {pair: alike.get(pair) for pair in mine} == {pair: (n, pytest.approx(share)) for pair, (n, share) in mine.items()}
            # As many pairs as the best pairing of these files has, found by the tested solver on the plain table.
            agreement = np.array([[alike.get((a, b), (0, 0.0))[1] for b in new] for a in gone]).reshape(len(gone), len(new))
            best = sum(agreement[pair] for pair in renames.matched(agreement)) if agreement.size else 0
            assert sum(share for _, share in mine.values()) == pytest.approx(best)
            files += bool(mine)
    assert files and not found
