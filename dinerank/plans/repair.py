"""Repairing a store whose change capture failed without stopping the run.

Such a run updates the current-state table but neither the change state nor the log, so later runs
compare with values from before it. The places it touched show in the two tables themselves: they are
unknown to the change state, or were loaded after it last saw them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.config import TRACKED_FIELDS
from dinerank.functions.tracked import fingerprint
from dinerank.operators import cdc
from dinerank.operators.upsert import keyed_upsert
from dinerank.plans.store import Store

REPAIR_COLUMNS = tuple(c for c in cdc.EVENT_COLUMNS if c != "crawl_id")


def missed_places(current: DataFrame, state: DataFrame) -> DataFrame:
    """Current-state rows that change capture missed, with their stored tracked values as old_* columns."""
    known = state.select("place_id", *(F.col(f).alias(f"old_{f}") for f in TRACKED_FIELDS), "last_seen", F.lit(True).alias("_known"))
    rows = current.select("place_id", *TRACKED_FIELDS, "ingested_at").join(known, "place_id", "left")
    return rows.filter(F.col("last_seen").isNull() | (F.col("ingested_at") > F.col("last_seen"))).drop("last_seen")


def missed_events(missed: DataFrame) -> DataFrame:
    """The events that capture would have logged for missed places; a place that didn't change has none.

    An event's id follows from its place and load time, so finding it again gives the same id.
    """
    rows = missed.withColumnsRenamed({"ingested_at": "run_ts"}).withColumn("crawl_id", F.lit(None).cast("int"))
    stable = F.md5(F.to_json(F.struct("place_id", F.col("detected_at").cast("string").alias("at"))))
    return cdc.change_events(rows).withColumn("event_id", stable).select(*REPAIR_COLUMNS)


def repair_missed_capture(store: Store) -> DataFrame:
    """Log the missed events and bring the change state up to date, in one commit; returns the events.

    Every missed place's state takes its current values, changed or not, so a second run finds
    nothing. The log's existing rows stay as they are. A run that stops before its commit changes
    nothing, and a store without missed places gets no new commit.
    """
    head = store.head()
    state = store.table("change_state", head)
    missed = store.read_back("missed", missed_places(store.table("restaurant_current", head), state))
    if missed.isEmpty():
        return missed_events(missed)
    # A repair belongs to no crawl; its part of the log is kept under a number below zero.
    number = -(head.gen + 2)
    log = store.write_new(os.path.join("change_log", f"repair={-number}", "attempt"), missed_events(missed))
    seen = missed.select("place_id", fingerprint().alias("hash"), *TRACKED_FIELDS, F.col("ingested_at").alias("last_seen"))
    table = store.write_new(os.path.join("change_state", f"repair={-number}"), keyed_upsert(state.select(*cdc.STATE_COLUMNS), seen))
    store.commit_step(head, {"change_state": table}, {number: log})
    return store.spark.read.parquet(log)
