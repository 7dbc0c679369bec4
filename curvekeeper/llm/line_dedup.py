"""Remove lines that many documents share, such as menus, notices and page footers.

The index of known lines is a set of sorted runs of line hashes with the number of
documents that hold each line, arranged in levels. A new batch of documents is merged
against the run of lines already known to be common, and adds the counts of all its other
lines as one more run. When a level is full its runs are compacted into one run of the next
level, and lines that have reached the limit move to the common run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvekeeper.llm.text import WHITE_SPACE, ascii_lower, document_key, keep_positions, stored


def line_hashes(text: Column) -> Column:
    """One hash per line of ``text``: of the line without outer white space and with A-Z
    lower-cased; NULL for lines that are blank."""
    lines = F.split(ascii_lower(F.coalesce(text, F.lit(""))), "\n", -1)
    bare = F.transform(lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    return F.transform(bare, lambda line: F.when(line != "", F.xxhash64(line)))


class LineRuns:
    """Levelled sorted runs of line hashes, each with the number of documents holding it."""

    def __init__(self, min_documents: int, runs_per_level: int = 2):
        self.min_documents = min_documents
        self.runs_per_level = runs_per_level
        self.common: list[DataFrame] = []
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch: ``line``, once for each document of the batch that holds it."""
        counts = lines.groupBy("line").agg(F.count("*").alias("documents"))
        for run in self.common:
            counts = counts.join(run, "line", "left_anti")
        self._place(self._run(counts), 0)

    def common_lines(self) -> DataFrame:
        """Compact whatever is left and return the hashes of all common lines."""
        runs = [run for level in self.levels for run in level]
        if runs:
            self.levels = []
            self.common.append(self._run(self._merged(runs).where(self._is_common()).select("line")))
        return reduce(DataFrame.unionByName, self.common)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.runs_per_level:
            merged = self._run(self._merged(self.levels[level]))
            self.levels[level] = []
            self.common.append(self._run(merged.where(self._is_common()).select("line")))
            self._place(merged.where(~self._is_common()), level + 1)

    def _is_common(self) -> Column:
        return F.col("documents") >= self.min_documents

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("documents").alias("documents"))

    @staticmethod
    def _run(lines: DataFrame) -> DataFrame:
        return stored(lines.sortWithinPartitions("line"), "line-run")


def drop_common_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = 10,
    batches: int = 4,
) -> DataFrame:
    """Drop every line that at least ``min_documents`` documents hold, in all of them.

    Lines are compared without outer white space and without regard to the case of A-Z;
    blank lines always stay. Returns one row per input row: ``row`` (the whole input row as
    a struct, so that its column names never clash), ``n_lines``, ``n_dropped`` and
    ``kept_text``. A NULL or empty text is one blank line; its ``kept_text`` is empty. Each
    input row counts as a document, repeated rows too. An empty input gives no rows.

    Lines are told apart by 64-bit hashes: a line is dropped by mistake with a chance of the
    number of common lines in 2^64.
    """
    key = document_key(docs[id_col], docs[text_col])
    marks = stored(
        docs.select(
            key.alias("key"),
            F.pmod(F.xxhash64(docs[text_col]), F.lit(batches)).alias("batch"),
            line_hashes(docs[text_col]).alias("lines"),
        ),
        "line-marks",
    )
    runs = LineRuns(min_documents)
    for batch in range(batches):
        distinct = F.explode(F.array_distinct("lines")).alias("line")
        runs.add(marks.where(F.col("batch") == batch).select(distinct).where("line is not null"))
    common = stored(runs.common_lines().distinct(), "common-lines")
    dropped = (
        marks.select("key", F.posexplode("lines").alias("position", "line"))
        .join(common, "line", "left_semi")
        .groupBy("key")
        .agg(F.collect_set("position").alias("dropped"))
    )
    split = docs.select(
        F.struct(*[docs[name] for name in docs.columns]).alias("row"),
        key.alias("key"),
        F.split(F.coalesce(docs[text_col], F.lit("")), "\n", -1).alias("lines"),
    )
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(keep_positions(F.col("lines"), F.col("dropped")))
    return split.join(dropped, "key", "left").select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(kept, "\n").alias("kept_text"),
    )
