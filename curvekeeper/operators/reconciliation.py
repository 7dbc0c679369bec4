"""Comparing the landing folder with bronze, file by file and line by line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvekeeper.sources import landed


def _filled(named_cells: Column) -> Column:
    """A digest of the named cells that are not blank, in the order of their names: equal for equal lines only."""
    filled = F.array_sort(F.filter(named_cells, lambda cell: F.coalesce(cell["value"] != "", F.lit(False))))
    return F.unhex(F.sha2(F.to_json(filled), 256))


def landed_lines(files: DataFrame) -> DataFrame:
    """``path`` and ``line`` (a digest of its filled, trimmed cells by name) of every data line."""
    trimmed = landed.data_lines(files).withColumn("cells", F.transform("cells", lambda cell: F.trim(cell)))
    return trimmed.select("path", _filled(F.map_entries(landed.bound_cells(trimmed))).alias("line"))


def bronze_lines(bronze: DataFrame) -> DataFrame:
    """The same of every bronze row, from all columns but those whose names start with ``_``."""
    names = [name for name in bronze.columns if not name.startswith("_")]
    cells = F.array(*[F.struct(F.lit(n).alias("key"), F.trim(n).alias("value")) for n in names])
    return bronze.select(F.col("_source_file").alias("path"), "_file_modified_at", _filled(cells).alias("line"))


def reconcile(files: DataFrame, bronze: DataFrame) -> DataFrame:
    """One row per file that is listed or in bronze, with the lines that only one of them has.

    Lines of both sides are counted together by file and content, so that no side is joined with
    the other and repeats collapse before they are shuffled. Only digests of the lines travel.
    """
    in_file = landed_lines(files).select("path", "line", F.lit(1).alias("landed"), F.lit(0).alias("loaded"))
    in_bronze = bronze_lines(bronze).select("path", "line", F.lit(0).alias("landed"), F.lit(1).alias("loaded"))
    lines = in_file.unionByName(in_bronze).groupBy("path", "line").agg(
        F.sum("landed").alias("landed"), F.sum("loaded").alias("loaded")
    )
    counts = lines.groupBy("path").agg(
        F.sum("landed").alias("data_lines"),
        F.sum("loaded").alias("bronze_rows"),
        F.count_if(F.col("loaded") == 0).alias("missing_lines"),
        F.count_if(F.col("landed") == 0).alias("extra_rows"),
        F.sum(F.greatest(F.col("loaded") - 1, F.lit(0))).alias("repeated_rows"),
    )
    listed = landed.header_verdicts(files.select("path", "content")).select("path", "accepted")
    listed = listed.join(files.select("path", "modification_time"), "path")
    loaded = bronze.groupBy(F.col("_source_file").alias("path")).agg(F.max("_file_modified_at").alias("loaded_version"))
    known = listed.join(loaded, "path", "full").join(counts, "path", "left")
    none = F.lit(0).cast("bigint")
    return known.select(
        "path",
        F.col("accepted").isNotNull().alias("listed"),
        "accepted",
        *[
            F.coalesce(name, none).alias(name)
            for name in ("data_lines", "bronze_rows", "missing_lines", "extra_rows", "repeated_rows")
        ],
        (F.col("modification_time") > F.col("loaded_version")).alias("changed_after_load"),
    )
