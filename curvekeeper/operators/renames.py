"""Columns that a feed renamed between two deliveries, recognised by what they hold.

A delivery repeats most dates of the one before it. So a column that disappeared and one that is new
are the same if their cells agree on the dates that both files have.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvekeeper.functions.parsing import csv_cells, text_lines
from curvekeeper.sources.landed import headers

CHOSEN = "path string, old_name string, new_name string, overlap bigint, agreement double"


def changed_names(heads: DataFrame) -> DataFrame:
    """Per file, its column names that the file before it in the feed lacks (``added``), and those
    that the ``next_path`` lacks (``dropped``). Only headers are put in order."""
    in_feed = Window.partitionBy(F.regexp_replace("path", "/[^/]*$", "")).orderBy("modification_time", "path")
    beside = heads.select(
        "path", "names", F.lag("names").over(in_feed).alias("before"), F.lead(F.struct("path", "names")).over(in_feed).alias("next")
    )
    return beside.select(
        F.col("path").alias("of_path"),
        F.array_except("names", "before").alias("added"),
        F.col("next.path").alias("next_path"),
        F.array_except("names", "next.names").alias("dropped"),
    )


def compared_cells(files: DataFrame) -> DataFrame:
    """One row per file, date and pair of a column that is gone and one that is new, with their cells."""
    heads = headers(files).select("path", "modification_time", "_text", F.transform("raw_headers", lambda name: F.trim(name)).alias("names"))
    changes = changed_names(heads.drop("_text"))
    lines = heads.join(changes, F.col("path") == F.col("of_path")).select(
        "path", "names", "added", "next_path", "dropped", F.posexplode(text_lines(F.col("_text"))).alias("line_no", "line")
    )
    dated = lines.where((F.col("line_no") > 0) & (F.col("line") != "")).withColumn("cells", csv_cells(F.col("line")))

    def named(wanted: str) -> Column:
        """The line's cells in the ``wanted`` columns; of a repeated name the first counts."""

        def cell(name: Column) -> Column:
            place = F.array_position("names", name).cast("int") - 1
            return F.struct(name.alias("name"), F.coalesce(F.trim(F.get("cells", place)), F.lit("")).alias("cell"))

        return F.struct("line_no", F.transform(wanted, cell).alias("cells"))

    # A line speaks for the new columns of its own file and for the old ones of the next.
    sides = F.array(
        F.struct(F.col("path").alias("path"), named("added").alias("new"), F.lit(None).alias("old")),
        F.struct(F.col("next_path").alias("path"), F.lit(None).alias("new"), named("dropped").alias("old")),
    )
    by_date = dated.select(F.get("cells", F.lit(0)).alias("date"), F.inline(sides)).where(F.col("path").isNotNull())
    # Of lines with the same date the first counts.
    both = by_date.groupBy("path", "date").agg(F.min("old").alias("old"), F.min("new").alias("new"))
    pairs = both.select("path", "new", F.inline("old.cells").alias("old_name", "old_cell"))
    return pairs.select("path", "old_name", "old_cell", F.inline("new.cells").alias("new_name", "new_cell"))


def matched(agreement: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of a row and a column, each used once at most, with the greatest sum of ``agreement``.

    Rows are added one by one; each time the best chain of exchanges is followed. An entry of 0 is no
    pair. The method is the shortest-augmenting-path form of the assignment problem.
    """
    rows, columns = agreement.shape
    # A row may also stay alone: it then takes a column of its own that is worth nothing.
    cost = np.hstack([-agreement, np.zeros((rows, rows))])
    row_price, column_price = np.zeros(rows), np.zeros(columns + rows)
    owner = np.full(columns + rows, -1)
    for row in range(rows):
        distance, came_from = np.full(columns + rows, np.inf), np.full(columns + rows, -1)
        done, current, last, reached = np.zeros(columns + rows, bool), row, -1, 0.0
        while True:
            through = reached + cost[current] - row_price[current] - column_price
            better = ~done & (through < distance)
            distance[better], came_from[better] = through[better], last
            last = int(np.where(done, np.inf, distance).argmin())
            reached = distance[last]
            if owner[last] < 0:
                break
            done[last], current = True, owner[last]
        row_price[row] += reached
        for column in np.flatnonzero(done):
            row_price[owner[column]] += reached - distance[column]
            column_price[column] -= reached - distance[column]
        while last >= 0:
            before = came_from[last]
            owner[last] = row if before < 0 else owner[before]
            last = before
    return [(int(owner[c]), c) for c in range(columns) if owner[c] >= 0 and agreement[owner[c], c] > 0]


def choose_pairs(candidates: pd.DataFrame) -> pd.DataFrame:
    """Of the candidate pairs of one file, those that together agree most."""
    table = candidates.pivot(index="old_name", columns="new_name", values="agreement").fillna(0.0)
    chosen = [(table.index[row], table.columns[column]) for row, column in matched(table.to_numpy())]
    return candidates.set_index(["old_name", "new_name"]).loc[chosen].reset_index()[["path", "old_name", "new_name", "overlap", "agreement"]]


def renamed_columns(files: DataFrame, least_agreement: float = 0.8) -> DataFrame:
    """Pairs of an old and a new column name with equal cells, for each file and the one before it.

    ``agreement`` is the share of equal cells among the ``overlap``: dates in both files on which one
    of the two columns has text. A column is in one pair at most.
    """
    filled = compared_cells(files).where((F.col("old_cell") != "") | (F.col("new_cell") != ""))
    pairs = filled.groupBy("path", "old_name", "new_name").agg(
        F.count("*").alias("overlap"), F.avg((F.col("old_cell") == F.col("new_cell")).cast("double")).alias("agreement")
    )
    alike = pairs.where(F.col("agreement") >= least_agreement)
    return alike.groupBy("path").applyInPandas(choose_pairs, CHOSEN)
