"""Landed responses to per-crawl snapshots and an error table, continuously.

Every micro-batch is reduced to its own first sightings per (crawl, place),
keeping the sighting position, and written under its batch id; failed attempts
are written the same way. Because "first sighting" is a minimum, the snapshot
is the minimum over all batch results, whatever order rows arrived in: a late
row holding an earlier sighting simply wins. A retried batch overwrites its own
output and the stream checkpoint records progress, so a restart at any point
gives the same tables.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerank import schemas
from dinerank.config import LISTING_COLUMNS
from dinerank.operators import ingest
from dinerank.plans.store import token


def _candidates_path(out: str) -> str:
    return os.path.join(out, "candidates")


def _errors_path(out: str) -> str:
    return os.path.join(out, "batch_errors")


def write_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Write one micro-batch's first sightings and failed attempts under its batch id."""
    parsed = ingest.parse_responses(batch).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sightings = ingest.first_sightings(ingest.listing_from_parsed(parsed), keep_order=True)
        # Each attempt of a batch writes new folders; a retried batch repeats
        # rows, which the final minimum and the error de-duplication absorb.
        sightings.write.parquet(os.path.join(_candidates_path(out), f"batch={batch_id}-{token()}"))
        failed = ingest.failed_from_parsed(parsed)
        failed.write.parquet(os.path.join(_errors_path(out), f"batch={batch_id}-{token()}"))
    finally:
        parsed.unpersist()


def start_ingest_stream(
    spark: SparkSession, landing: str, out: str, max_files_per_trigger: int | None = None, available_now: bool = True
):
    """Start the stream from ``landing`` into ``out``; returns the running query."""
    reader = spark.readStream.schema(schemas.SEARCH_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(landing)
        .writeStream.foreachBatch(lambda df, batch_id: write_batch(df, batch_id, out))
        .option("checkpointLocation", os.path.join(out, "_checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merged_snapshots(spark: SparkSession, out: str) -> DataFrame:
    """The snapshot of every crawl seen so far: the batch results reduced once more."""
    candidates = spark.read.parquet(_candidates_path(out)).drop("batch")
    return ingest.first_sightings(candidates).select("crawl_id", *LISTING_COLUMNS)


def merged_errors(spark: SparkSession, out: str) -> DataFrame:
    """The error table: every failed attempt seen so far, once."""
    return spark.read.parquet(_errors_path(out)).drop("batch").dropDuplicates(["response_id"])


def ingest_responses_stream(
    spark: SparkSession, landing: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the stream over everything landed, then publish the snapshot and error tables."""
    query = start_ingest_stream(spark, landing, out, max_files_per_trigger)
    query.awaitTermination()
    stamp = token()
    snapshots_path = os.path.join(out, f"snapshots-{stamp}")
    merged_snapshots(spark, out).write.partitionBy("crawl_id").parquet(snapshots_path)
    merged_errors(spark, out).write.parquet(os.path.join(out, f"errors-{stamp}"))
    snapshots = spark.read.parquet(snapshots_path)
    return snapshots.select(F.col("crawl_id").cast("int").alias("crawl_id"), *LISTING_COLUMNS)
