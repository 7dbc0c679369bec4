"""Incremental loading of landed files into an append-only bronze table.

The file stream (Spark's ``binaryFile`` source) lists the landing folder, nested run
folders included, and its checkpoint remembers every file it handed out, so each file
is loaded once over any number of runs; ``availableNow`` processes what has landed and
stops. Each micro-batch:

* applies the header gate and logs rejected files per reason,
* binds every line of the accepted files to its own file's header (map form, so a new
  header never changes the bronze schema),
* writes its rows under its own batch id, replacing only that batch's folder: a batch
  replayed after a crash rewrites the same rows, so nothing is loaded twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvekeeper.plans.runlog_writer import RunLog
from curvekeeper.sources import landed
from curvekeeper.sources.tables import stored, table_exists

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# A backlog is loaded in batches of this many files, so that no batch grows with it.
FILES_PER_BATCH = 10_000
# Files never expire from the stream's memory, so a backdated file still loads.
MAX_FILE_AGE = "36500d"
# A table that lists landed files with their bytes holds many of them in each data file.
LISTINGS_PER_BATCH = 100
# From this many folders on, Spark has tasks list them.
LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"
ALWAYS_DIRECT = 2**31 - 1


@contextmanager
def direct_listing(spark: SparkSession) -> Iterator[None]:
    """Within it, new reads and streams of ``spark`` list their files without tasks.

    A file stream lists its folder several times a run, and each batch once more. If tasks do that, each
    time they send the driver the name and state of every file, which it can read itself.
    """
    before = spark.conf.get(LISTING_SETTING)
    spark.conf.set(LISTING_SETTING, ALWAYS_DIRECT)
    try:
        yield
    finally:
        spark.conf.set(LISTING_SETTING, before)


def landing_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A stream of landed files with the landed-file columns."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .load(landing_dir)
    )
    return files.select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def listing_stream(spark: SparkSession, listing: str) -> DataFrame:
    """A stream of landed files from a Parquet table that lists them with their bytes."""
    schema = spark.read.parquet(listing).schema
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
        .option("maxFilesPerTrigger", LISTINGS_PER_BATCH)
        .parquet(listing)
    )


def not_loaded(files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Files of which bronze has no row, or none since they were last modified.

    Only the names and times of bronze's files are compared, one row for each.
    """
    loaded = bronze.select(
        F.col("_source_file").alias("path"), F.col("_file_modified_at").alias("modification_time")
    ).distinct()
    return files.join(loaded, ["path", "modification_time"], "left_anti")


def load_missing(spark: SparkSession, files: DataFrame, bronze_path: str, run_log: str | None = None) -> DataFrame:
    """Append to bronze what it lacks of ``files``, in batches of limited size; return the new rows.

    Files without data lines leave no row and are looked at again each time. If nothing is missing,
    nothing is written.
    """
    first = 0
    if table_exists(spark, bronze_path):
        loaded = spark.read.parquet(bronze_path)
        files = not_loaded(files, loaded)
        first = loaded.agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]
    # The list is fixed before the table that it was compared with grows.
    missing = stored(landed.accepted_files(files).select("path", "modification_time"), "missing-files")
    count = missing.count()
    listed = files.join(missing, ["path", "modification_time"], "left_semi")
    batches = -(-count // FILES_PER_BATCH)
    for number in range(batches):
        part = listed.where(F.pmod(F.xxhash64("path"), F.lit(batches)) == number)
        load_batch(spark, part, first + number, bronze_path, run_log)
    if not batches:
        return bronze_batch(files.where("false"))
    return spark.read.parquet(bronze_path).where(F.col("batch") >= first).drop("batch")


def bronze_batch(files: DataFrame) -> DataFrame:
    """Bronze rows (map form) of a batch of landed files, stamped with the load time."""
    rows = landed.bronze_rows(landed.data_lines(files))
    return rows.withColumn("_ingested_at", F.current_timestamp())


def file_manifest(files: DataFrame) -> DataFrame:
    """One row per accepted file of a batch: path, modification time and data lines."""
    lines = landed.data_lines(files).groupBy("path").agg(F.count(F.lit(1)).alias("data_lines"))
    accepted = landed.accepted_files(files).select("path", "modification_time")
    return accepted.join(lines, "path", "left").select(
        "path", "modification_time", F.coalesce("data_lines", F.lit(0)).alias("data_lines")
    )


def manifest_path(bronze_path: str) -> str:
    """Where the list of loaded files is kept, beside the bronze table."""
    return bronze_path.rstrip("/") + "_files"


def load_batch(spark: SparkSession, files: DataFrame, batch_id: int, bronze_path: str, run_log: str | None) -> None:
    """Gate, bind and write one batch of files; idempotent for a given batch id."""
    files = files.persist()
    try:
        bronze_batch(files).write.mode("overwrite").parquet(os.path.join(bronze_path, f"batch={batch_id}"))
        file_manifest(files).write.mode("overwrite").parquet(
            os.path.join(manifest_path(bronze_path), f"batch={batch_id}")
        )
        if run_log is not None:
            verdicts = landed.header_verdicts(files).groupBy("accepted", "reason").count().collect()
            log = RunLog(spark, run_log, "curves_ingest")
            log.start()
            rejected = {r["reason"]: r["count"] for r in verdicts if not r["accepted"]}
            accepted = sum(r["count"] for r in verdicts if r["accepted"])
            log.flow(
                "landed_files",
                rows=accepted,
                expectations=[
                    {"name": "csv_header", "dataset": "landed_files", "passed_records": accepted,
                     "failed_records": sum(rejected.values())}
                ],
                extra={"batch_id": batch_id, "rejected": rejected},
            )
            log.state("COMPLETED")
            log.flush()
    finally:
        files.unpersist()


def ingest_available(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    checkpoint: str,
    run_log: str | None = None,
) -> None:
    """Load every landed file not loaded before, then stop."""
    with direct_listing(spark):
        load_available(spark, landing_stream(spark, landing_dir), bronze_path, checkpoint, run_log)


def load_available(
    spark: SparkSession, files: DataFrame, bronze_path: str, checkpoint: str, run_log: str | None = None
) -> None:
    """Load what a stream of landed files has to offer beyond its checkpoint, then stop."""
    query = (
        files.writeStream.foreachBatch(
            lambda batch, batch_id: load_batch(spark, batch, batch_id, bronze_path, run_log)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_bronze_map(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze table in map form, without the batch folder column."""
    return spark.read.parquet(bronze_path).drop("batch")
