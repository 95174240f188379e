"""Correcting the store after responses arrive late.

A late response changes what its crawl found about the places it holds, and so each of those places'
events in later crawls. All other places keep their history. So only the crawls with late responses
are parsed again, and only the touched places are replayed, from the state before the first crawl on.
"""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerank.config import LISTING_COLUMNS
from dinerank.operators import cdc
from dinerank.operators.upsert import keyed_upsert
from dinerank.plans.ingested import ingest_crawls, parts_of, photo_rows
from dinerank.plans.store import Head, Store, token
from dinerank.schemas import CHANGE_LOG

CORRECTION_COLUMNS = ("crawl_id", "place_id", "action", "change_type", "old_rating", "new_rating", "old_review_count", "new_review_count")
_COMPARED = ("change_type", "old_value", "new_value")


def with_lateness(responses: DataFrame) -> DataFrame:
    """The responses with a flag ``late``: they landed after a newer crawl had begun to."""
    began = responses.groupBy("crawl_id").agg(F.min("landed_at").alias("began"))
    # One row per crawl: the window runs over weeks, not over responses.
    newer = Window.orderBy(F.desc("crawl_id")).rowsBetween(Window.unboundedPreceding, -1)
    earliest = began.select("crawl_id", F.min("began").over(newer).alias("newer_began"))
    late = F.coalesce(F.col("landed_at") > F.col("newer_began"), F.lit(False))
    return responses.join(F.broadcast(earliest), "crawl_id").select(*responses.columns, late.alias("late"))


def _logged(store: Store, head: Head) -> DataFrame:
    """The events that applied crawls logged, with their crawl; it stands in each folder's path."""
    schema = T.StructType([*CHANGE_LOG.fields, T.StructField("crawl_id", T.IntegerType())])
    events, roots = store.spark.createDataFrame([], schema), defaultdict(list)
    for crawl, folder in head.logs.items():
        if crawl in head.crawls:
            roots[folder.split("/crawl_id=")[0]].append(folder)
    for root, folders in roots.items():
        events = events.unionByName(store.spark.read.schema(schema).option("basePath", root).parquet(*folders))
    return events


def _moved_crawls(before: DataFrame, after: DataFrame) -> list[int]:
    """Crawls that are new or whose run time has changed (one row per crawl)."""
    old = {r["crawl_id"]: r["run_ts"] for r in before.collect()}
    return [r["crawl_id"] for r in after.collect() if old.get(r["crawl_id"]) != r["run_ts"]]


def _touched_places(before: DataFrame, after: DataFrame, moved: list[int]) -> DataFrame:
    """Places whose row in some snapshot has changed, and all places of moved crawls."""
    side = lambda snapshots, name: snapshots.select("crawl_id", "place_id", F.struct(*LISTING_COLUMNS).alias(name))
    both = side(before, "old").join(side(after, "new"), ["crawl_id", "place_id"], "full_outer")
    return both.filter(~F.col("old").eqNullSafe(F.col("new")) | F.col("crawl_id").isin(*moved)).select("place_id").distinct()


def by_place(rows: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Rows whose place is among the given ones (left_semi), or all others (left_anti).

    A correction does this for every table and log. So the places are shuffled: as a broadcast, all of
    them would go through the driver each time.
    """
    return rows.join(places.hint("merge"), "place_id", how)


def _corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Events, by crawl and place, that only one log has or that differ in type or tracked values."""
    old = before.select("crawl_id", "place_id", F.struct(*_COMPARED).alias("old"))
    new = after.select("crawl_id", "place_id", F.struct(*_COMPARED).alias("new"), *CORRECTION_COLUMNS[3:])
    action = F.when(F.col("old").isNull(), "add").when(F.col("new").isNull(), "remove").otherwise("replace")
    both = old.join(new, ["crawl_id", "place_id"], "full_outer").filter(~F.col("old").eqNullSafe(F.col("new")))
    return both.withColumn("action", action).select(*CORRECTION_COLUMNS)


def correct_crawls(store: Store, responses: DataFrame, crawls: list[int]) -> DataFrame:
    """Bring the store to where applying every crawl in full would have led; returns the corrected events.

    ``crawls`` are older than the last applied one and have responses that the store has not seen, or
    were never applied. The corrected log and tables become current in one commit. If nothing has
    changed, there is none, so a second run corrects nothing.
    """
    head = store.head()
    done = ingest_crawls(store, responses, crawls)
    seen = {c: head.inputs[c] for c in crawls if c in head.inputs}
    inputs = {**head.inputs, **dict.fromkeys(crawls, done.folder)}
    moved = _moved_crawls(parts_of(store, seen, "run_times"), parts_of(store, dict.fromkeys(crawls, done.folder), "run_times"))
    touched = _touched_places(parts_of(store, seen, "snapshots"), parts_of(store, dict.fromkeys(crawls, done.folder), "snapshots"), moved)
    places = store.read_back("corrections/places", touched)
    of_places = lambda rows: by_place(rows, places, "left_semi")

    # What the tables held before any crawl was applied on top of them.
    start = ([Head(), *(h for h in store.commits() if not h.crawls)])[-1]
    state = of_places(store.table("change_state", start))
    snapshots = store.read_back("corrections/snapshots", of_places(parts_of(store, inputs, "snapshots")))
    run_times = parts_of(store, inputs, "run_times")
    events = store.read_back("corrections/events", cdc.replay_changes(snapshots, state, run_times))
    logged = _logged(store, head)
    found = store.read_back("corrections/found", _corrections(of_places(logged), events))
    changed = sorted({r[0] for r in found.select("crawl_id").distinct().collect()} | set(moved))
    if not changed and places.isEmpty():
        return found

    log = by_place(logged, places, "left_anti").unionByName(events.select(*cdc.LOG_COLUMNS, "crawl_id"))
    root = store.path("change_log", f"corrected-{token()}")
    log.filter(F.col("crawl_id").isin(*changed)).write.partitionBy("crawl_id").parquet(root)
    schema = T.StructType([*CHANGE_LOG.fields, T.StructField("crawl_id", T.IntegerType())])
    written = {r[0] for r in store.read(root, schema).select("crawl_id").distinct().collect()}
    logs = {c: folder for c, folder in head.logs.items() if c not in changed} | {c: os.path.join(root, f"crawl_id={c}") for c in written}

    latest = lambda rows: cdc.latest_snapshot_rows(rows).select(*LISTING_COLUMNS)
    with_photo = snapshots.filter(F.col("photo_url") != "")
    replayed = {
        "change_state": cdc.upsert_change_state(state, snapshots, run_times),
        "restaurant_current": keyed_upsert(of_places(store.table("restaurant_current", start)), latest(snapshots)),
        "place_photos": keyed_upsert(of_places(store.table("place_photos", start)), photo_rows(latest(with_photo))),
    }
    tables = {}
    for name, rows in replayed.items():
        kept = by_place(store.table(name, head), places, "left_anti")
        tables[name] = store.write_new(os.path.join(name, f"corrected={head.gen + 1}"), kept.unionByName(rows.select(*kept.columns)))
    store.replace(head, sorted({*head.crawls, *crawls}), logs, tables, inputs)
    return found


def correct_late_crawls(store: Store, responses: DataFrame) -> DataFrame:
    """Correct every applied crawl that has late responses, and those that landed late as a whole."""
    late = [int(r[0]) for r in with_lateness(responses).filter("late").select("crawl_id").distinct().collect()]
    return correct_crawls(store, responses, sorted(late))
