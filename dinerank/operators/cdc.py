"""Change capture over the nine tracked fields.

A crawl's snapshot is compared with the stored change state: an unknown place
is an INSERT, a place whose tracked values differ is an UPDATE, anything else
(including places absent from the crawl) produces nothing. Every event carries
JSON images of the tracked fields before and after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerank.config import TRACKED_FIELDS
from dinerank.functions.exact import thousandths
from dinerank.functions.tracked import differing_fields, fingerprint, image_json, tracked_equal
from dinerank.operators.staging import stage_change_events
from dinerank.operators.upsert import keyed_upsert

EVENT_COLUMNS = (
    "event_id",
    "crawl_id",
    "place_id",
    "change_type",
    "old_value",
    "new_value",
    "detected_at",
    "old_rating",
    "new_rating",
    "old_review_count",
    "new_review_count",
)
LOG_COLUMNS = ("event_id", "place_id", "change_type", "old_value", "new_value", "detected_at")
STATE_COLUMNS = ("place_id", "hash", *TRACKED_FIELDS, "last_seen")


def event_id(place_id: Column, crawl_id: Column) -> Column:
    """Stable id of the event of one place in one crawl: a rerun gives the same id."""
    return F.md5(F.to_json(F.struct(place_id.alias("p"), crawl_id.alias("c"))))


def fingerprint_places(snapshots: DataFrame) -> DataFrame:
    """(crawl_id, place_id, fingerprint) for every snapshot row."""
    return snapshots.select("crawl_id", "place_id", fingerprint().alias("fingerprint"))


def _previous(state: DataFrame) -> DataFrame:
    return state.select("place_id", *[F.col(f).alias(f"old_{f}") for f in TRACKED_FIELDS], F.lit(True).alias("_known"))


def change_events(rows: DataFrame) -> DataFrame:
    """Shape compared rows (current fields plus old_* fields, _known, run_ts) into events."""
    change = (
        F.when(~F.coalesce(F.col("_known"), F.lit(False)), F.lit("INSERT"))
        .when(~tracked_equal("", "old_"), F.lit("UPDATE"))
    )
    typed = rows.withColumn("change_type", change).filter(F.col("change_type").isNotNull())
    return typed.select(
        event_id(F.col("place_id"), F.col("crawl_id")).alias("event_id"),
        "crawl_id",
        "place_id",
        "change_type",
        F.when(F.col("change_type") == "UPDATE", image_json("old_")).alias("old_value"),
        image_json("").alias("new_value"),
        F.col("run_ts").alias("detected_at"),
        F.col("old_rating"),
        F.col("rating").alias("new_rating"),
        F.col("old_review_count"),
        F.col("review_count").alias("new_review_count"),
    )


def detect_changes(snapshot: DataFrame, state: DataFrame, run_times: DataFrame) -> DataFrame:
    """INSERT and UPDATE events of one crawl's snapshot against the stored state.

    ``run_times`` has (crawl_id, run_ts), one row per crawl; it is tiny and is
    broadcast. The stored state holds wide rows that take many times their size
    on disk, so it is shuffled on place_id even where Spark's size check would
    send it through the driver to be broadcast.
    """
    rows = snapshot.join(_previous(state).hint("merge"), "place_id", "left").join(F.broadcast(run_times), "crawl_id")
    return change_events(rows)


def replay_changes(snapshots: DataFrame, state: DataFrame, run_times: DataFrame) -> DataFrame:
    """The events that applying every crawl in ascending order would log, in one pass.

    Each place's stored state and its snapshot rows form one short sequence
    (one row per crawl it appeared in); every snapshot row is compared with the
    row before it. One shuffle on place_id, no per-crawl loop.
    """
    fields = [F.col(f) for f in TRACKED_FIELDS]
    seq = snapshots.select("place_id", "crawl_id", *fields, F.lit(1).alias("_o")).unionByName(
        state.select("place_id", F.lit(None).cast("int").alias("crawl_id"), *fields, F.lit(0).alias("_o"))
    )
    w = Window.partitionBy("place_id").orderBy("_o", "crawl_id")
    compared = seq.select(
        "place_id",
        "crawl_id",
        "_o",
        *fields,
        *[F.lag(f).over(w).alias(f"old_{f}") for f in TRACKED_FIELDS],
        F.lag("_o").over(w).isNotNull().alias("_known"),
    ).filter(F.col("_o") == 1)
    return change_events(compared.join(F.broadcast(run_times), "crawl_id"))


def state_rows(snapshot: DataFrame, run_times: DataFrame) -> DataFrame:
    """Change-state rows for the places of one snapshot (one row per place)."""
    return snapshot.join(F.broadcast(run_times), "crawl_id").select(
        "place_id", fingerprint().alias("hash"), *TRACKED_FIELDS, F.col("run_ts").alias("last_seen")
    )


def latest_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Each place's snapshot row from its largest crawl (a map-side-combined max-by)."""
    cols = [c for c in snapshots.columns if c not in ("place_id",)]
    return (
        snapshots.groupBy("place_id")
        .agg(F.max_by(F.struct(*cols), F.col("crawl_id")).alias("_v"))
        .select("place_id", *[F.col(f"_v.{c}").alias(c) for c in cols])
    )


def upsert_change_state(state: DataFrame, snapshots: DataFrame, run_times: DataFrame) -> DataFrame:
    """The state after applying every crawl: each seen place takes its latest values and run time."""
    latest = latest_snapshot_rows(snapshots)
    return keyed_upsert(state.select(*STATE_COLUMNS), state_rows(latest, run_times).select(*STATE_COLUMNS))


# ---------------------------------------------------------------- reports over the log

# Each image's tracked values, with the arrays kept as text so that both an
# array and JSON text of an array can be decoded the same way.
_IMAGE_FIELDS = (
    "name STRING, rating DOUBLE, review_count DOUBLE, price_level STRING, website STRING, "
    "address STRING, types STRING, hours STRING, photo_url STRING"
)


def decoded_image(image: Column, prefix: str) -> list[Column]:
    """The tracked fields of a JSON image as typed columns, each with a prefix to its name."""
    parsed = F.from_json(image, _IMAGE_FIELDS)
    out = []
    for f in TRACKED_FIELDS:
        value = parsed.getField(f)
        if f in ("types", "hours"):
            value = F.from_json(value, "array<string>")
        out.append(value.alias(f"{prefix}{f}"))
    return out


def change_field_diffs(log: DataFrame) -> DataFrame:
    """One row per (UPDATE event, tracked field) whose before and after values differ."""
    updates = log.filter(F.col("change_type") == "UPDATE").select(
        "event_id", "place_id", "detected_at", *decoded_image(F.col("old_value"), "o_"), *decoded_image(F.col("new_value"), "n_")
    )
    return updates.select(
        "event_id", "place_id", "detected_at", F.explode(differing_fields("o_", "n_")).alias("field")
    )


def state_consistency_check(state: DataFrame, current: DataFrame) -> DataFrame:
    """Places missing from one of the two tables, or whose tracked fields disagree."""
    s = state.select("place_id", *[F.col(f).alias(f"s_{f}") for f in TRACKED_FIELDS], F.lit(True).alias("_in_s"))
    c = current.select("place_id", *[F.col(f).alias(f"c_{f}") for f in TRACKED_FIELDS], F.lit(True).alias("_in_c"))
    both = s.join(c, "place_id", "full_outer")
    diff = differing_fields("s_", "c_")
    issue = (
        F.when(F.col("_in_s").isNull(), F.lit("missing_in_state"))
        .when(F.col("_in_c").isNull(), F.lit("missing_in_current"))
        .when(F.size(diff) > 0, F.lit("values_differ"))
    )
    return (
        both.select(
            "place_id",
            issue.alias("issue"),
            F.when(F.col("_in_s").isNull() | F.col("_in_c").isNull(), F.array().cast("array<string>"))
            .otherwise(diff)
            .alias("fields"),
        )
        .filter(F.col("issue").isNotNull())
    )


def duplicate_change_events(log: DataFrame) -> DataFrame:
    """Events logged more than once under different ids."""
    return (
        log.groupBy("place_id", "change_type", "old_value", "new_value", "detected_at")
        .agg(F.min("event_id").alias("first_event_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("first_event_id", "place_id", "change_type", "detected_at", "copies")
    )


def rating_history(log: DataFrame) -> DataFrame:
    """Per place, its recorded ratings in time order with the change from the previous one."""
    staged = stage_change_events(log)
    per_instant = (
        staged.groupBy("place_id", "detected_at")
        .agg(F.min_by(F.struct("new_rating", "new_review_count"), F.col("event_id")).alias("_v"))
        .select("place_id", "detected_at", F.col("_v.new_rating").alias("rating"), F.col("_v.new_review_count").alias("review_count"))
    )
    w = Window.partitionBy("place_id").orderBy("detected_at")
    prev_milli = F.lag(thousandths(F.col("rating"))).over(w)
    return per_instant.select(
        "place_id",
        "detected_at",
        F.row_number().over(w).cast("int").alias("event_seq"),
        "rating",
        "review_count",
        ((thousandths(F.col("rating")) - prev_milli) / F.lit(1000.0)).alias("rating_change"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

DUPLICATE_CHANGE_EVENTS_SQL = """
SELECT min(event_id) AS first_event_id, place_id, change_type, detected_at, count(*) AS copies
FROM change_log GROUP BY place_id, change_type, old_value, new_value, detected_at HAVING count(*) >= 2
"""

_FIELDS = ("name", "rating", "review_count", "price_level", "website", "address", "types", "hours", "photo_url")

STATE_CONSISTENCY_CHECK_SQL = (
    """
SELECT coalesce(s.place_id, c.place_id) AS place_id,
       CASE WHEN s.place_id IS NULL THEN 'missing_in_state' WHEN c.place_id IS NULL THEN 'missing_in_current'
            ELSE 'values_differ' END AS issue,
       CASE WHEN s.place_id IS NULL OR c.place_id IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_sort(list_filter(["""
    + ", ".join(f"CASE WHEN s.{f} IS DISTINCT FROM c.{f} THEN '{f}' END" for f in _FIELDS)
    + """], lambda x: x IS NOT NULL)) END AS fields
FROM change_state s FULL OUTER JOIN restaurant_current c ON s.place_id = c.place_id
WHERE s.place_id IS NULL OR c.place_id IS NULL OR """
    + " OR ".join(f"s.{f} IS DISTINCT FROM c.{f}" for f in _FIELDS)
)

RATING_HISTORY_SQL = """
WITH staged AS (
  SELECT event_id, place_id, detected_at, TRY_CAST(new_value->>'$.rating' AS DOUBLE) AS rating,
         TRY_CAST(new_value->>'$.review_count' AS BIGINT) AS review_count
  FROM change_log WHERE change_type IN ('INSERT', 'UPDATE')),
firsts AS (
  SELECT place_id, detected_at, arg_min(rating, event_id) AS rating, arg_min(review_count, event_id) AS review_count
  FROM staged GROUP BY place_id, detected_at)
SELECT place_id, detected_at,
       CAST(row_number() OVER (PARTITION BY place_id ORDER BY detected_at) AS INTEGER) AS event_seq,
       rating, review_count,
       CAST(CAST(round(rating * 1000) AS BIGINT)
            - lag(CAST(round(rating * 1000) AS BIGINT)) OVER (PARTITION BY place_id ORDER BY detected_at) AS DOUBLE)
         / 1000 AS rating_change
FROM firsts
"""


def _decoded(image: str, field: str) -> str:
    """One tracked field of a JSON image as a comparable DuckDB value."""
    if field in ("rating", "review_count"):
        return f"TRY_CAST({image}->>'$.{field}' AS DOUBLE)"
    if field in ("types", "hours"):
        return (
            f"json_extract_string(CASE WHEN json_type({image}, '$.{field}') = 'VARCHAR' "
            f"THEN CAST({image}->>'$.{field}' AS JSON) ELSE {image}->'$.{field}' END, '$[*]')"
        )
    return f"{image}->>'$.{field}'"


CHANGE_FIELD_DIFFS_SQL = "\nUNION ALL\n".join(
    f"SELECT event_id, place_id, detected_at, '{f}' AS field FROM change_log "
    f"WHERE change_type = 'UPDATE' AND {_decoded('old_value', f)} IS DISTINCT FROM {_decoded('new_value', f)}"
    for f in _FIELDS
)
