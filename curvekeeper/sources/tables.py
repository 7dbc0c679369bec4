"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from curvekeeper.config import new_workspace


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    The stored copy cuts the lineage, outlives lost executors and tells the planner its
    size, so that joins with it are broadcast only when it is small.
    """
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bronze_quotes")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True if a Parquet table can be read at ``path`` (a listing, no data scan)."""
    try:
        spark.read.parquet(path).schema
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return False
        raise
    return True


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty frame with ``schema`` when there is none."""
    if table_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)
