"""Writing tables: full replacement, clustered layout and exactly-once appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clustered(df: DataFrame, cluster_by: list[str]) -> DataFrame:
    """Range-partition and sort by ``cluster_by``, so each output file covers one key range.

    Reads that filter on a range of the leading columns then touch few files, and
    Parquet min/max statistics let the scan skip row groups. The range bounds come
    from a sample, so the partitions stay even when a few keys are very common.
    """
    return df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)


def balanced(df: DataFrame, parts: list[str], order: list[str]) -> DataFrame:
    """Gather rows by ``parts`` and sort them by ``order``, for a table with a folder for each part.

    Small parts share a task and large ones are split. Unlike :func:`clustered` this takes no sample,
    so what ``df`` is made from is worked out once.
    """
    return df.hint("rebalance", *[F.col(name) for name in parts]).sortWithinPartitions(*order)


def replace_table(df: DataFrame, path: str, cluster_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing whatever the table held before."""
    out = clustered(df, cluster_by) if cluster_by else df
    out.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the table at ``path``; earlier files are never rewritten."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
