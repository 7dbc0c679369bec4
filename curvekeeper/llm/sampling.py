"""Bounded, repeatable training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_per_class(rows: DataFrame, class_col: str, key: Column, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class, chosen by a hash of ``key``.

    Classes are counted first (one row per class reaches the driver); then each row is kept or
    not on its own, so no task ever gathers a class, and reruns choose the same rows. Rows
    without a class are left out.
    """
    labelled = rows.where(F.col(class_col).isNotNull())
    shares = {row[class_col]: per_class / row["count"] for row in labelled.groupBy(class_col).count().collect()}
    place = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 11) / float(1 << 53)
    kept = F.lit(False)
    for name, share in shares.items():
        kept = kept | ((F.col(class_col) == F.lit(name)) & (place < share))
    return labelled.where(kept)
