"""Column expressions and helpers that the document operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvekeeper.config import new_workspace

# Runs of anything but ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def document_key(doc_id: Column, text: Column) -> Column:
    """Identity of a document for joins; rows equal in id and text share one key.

    A struct compares equal on NULL fields, so documents without an id or text join too.
    """
    return F.struct(doc_id.cast("string").alias("id"), F.xxhash64(text).alias("text_hash"))


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def keep_positions(items: Column, dropped: Column) -> Column:
    """The elements of array ``items`` whose 0-based positions are not in ``dropped``.

    ``items`` must be a stored column, as every element looks into it again.
    """
    kept = F.array_except(F.sequence(F.lit(0), F.size(items) - 1), dropped)
    return F.transform(kept, lambda position: F.get(items, position))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    The stored copy cuts the lineage, outlives lost executors and tells the planner its
    size, so that joins with it are broadcast only when it is small.
    """
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
