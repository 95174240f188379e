"""Keep the store current from a stream of landed responses.

Each micro-batch is first recorded under its batch id in the store's landed
table. Crawls are then applied in crawl order with the weekly run. A batch that
brings new rows for a crawl the store already applied (a late crawl, or rows
landing days late) corrects the history of the places in that crawl, so the
final store is the same as a catch-up over all rows. Exact re-deliveries of already landed attempts change nothing.

Store state lives in tables and every step is idempotent per batch id, so the
stream checkpoint plus the store's commit records make restarts safe.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dinerank import schemas
from dinerank.plans import refresh
from dinerank.plans.store import Store


def landed(store: Store, except_batch: int | None = None) -> DataFrame | None:
    """Every response recorded so far (optionally leaving out one batch id), or None."""
    try:
        rows = store.spark.read.parquet(store.path("landed"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if except_batch is not None:
        rows = rows.filter(F.split(F.col("batch").cast("string"), "-").getItem(0) != F.lit(str(except_batch)))
    return rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in schemas.SEARCH_RESPONSES.fields])


def apply_batch(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Record one micro-batch and bring the store up to date with everything landed."""
    # Partitioned by crawl so that re-reading one crawl's rows prunes to its
    # files; a retry writes a second copy of the same rows, which every reader ignores.
    recorded = store.write_new(f"landed/batch={batch_id}", batch, partition_by="crawl_id")
    # Rows of other batches: a retried batch compares against everything but
    # its own earlier attempt, so it still re-applies what that attempt missed.
    # Only the ids are read; reading the batch again would read its bodies, too.
    before = landed(store, except_batch=batch_id).select("response_id").hint("merge")
    fresh = store.spark.read.parquet(recorded).join(before, "response_id", "left_anti")
    touched = {int(r[0]) for r in fresh.select("crawl_id").distinct().collect()}
    # Crawls that an earlier attempt at this batch recorded but did not apply are due, too.
    responses, head = landed(store), store.head()
    due = [c for c in refresh.landed_crawls(responses) if c in touched or c not in head.crawls]
    refresh.apply_landed(store, responses, due)


def start_refresh_stream(spark: SparkSession, landing: str, store: Store, max_files_per_trigger: int | None = None):
    """Start the stream over ``landing``; its checkpoint lives beside the store."""
    reader = spark.readStream.schema(schemas.SEARCH_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(landing)
        .writeStream.foreachBatch(lambda df, batch_id: apply_batch(store, df, batch_id))
        .option("checkpointLocation", os.path.join(store.root, "_stream_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def refresh_backlog_stream(
    spark: SparkSession, landing: str, store: Store, as_of: dt.datetime, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume everything landed, then publish the mart over the final store."""
    start_refresh_stream(spark, landing, store, max_files_per_trigger).awaitTermination()
    return refresh.publish(store, store.head(), as_of)
