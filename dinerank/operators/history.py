"""Scores and boards as they would have stood after each landed crawl, in one pass.

Rather than rebuilding the store and the mart once per week, every input row is
tagged with the versions (crawl indexes) it belongs to and the mart is built
once, grouped by version:

* a place's listing row is valid from the crawl that wrote it until the crawl
  before its next snapshot (the stored current row comes first);
* a change event is available from the crawl that logged it (stored events
  from the start);
* an UPDATE counts towards velocity only in the versions whose 30-day window
  contains it, which is a short range of weeks found with an equi-join on the
  reporting date.

The expansion is bounded by the output (one row per place and week) and by a
few weeks per event, and every join is on keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerank.config import CATEGORIES, DEFAULT_SCORES, LISTING_COLUMNS, ScoreConfig
from dinerank.functions.exact import thousandths
from dinerank.operators import cdc, scoring, serving, staging
from dinerank.operators.upsert import keyed_upsert

SCORE_COLUMNS = (
    "rating_score",
    "popularity_score",
    "velocity_score",
    "hidden_gem_score",
    "newcomer_score",
    "is_best_overall",
    "is_hot_right_now",
    "is_hidden_gem",
    "is_new_spot",
)


def versions(run_times: DataFrame, days_after: int = 2, hour: int = 12) -> DataFrame:
    """One row per landed crawl: its 0-based index and the mart's reporting instant.

    The reporting instant is ``hour`` o'clock, ``days_after`` days after the
    crawl's run date. One row per week, so the ordering window is tiny.
    """
    as_of = (F.date_add(F.to_date("run_ts"), days_after).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hour)))
    return run_times.select(
        "crawl_id",
        (F.row_number().over(Window.orderBy("crawl_id")) - 1).alias("v_idx"),
        as_of.alias("as_of"),
    )


def _last_index(versions_df: DataFrame) -> int:
    """Index of the newest version (one scalar, from one row per week)."""
    return int(versions_df.agg(F.max("v_idx")).first()[0])


def listing_versions(current: DataFrame, snapshots: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Each place's listing row per version, as repeated upserts would have left it."""
    last = _last_index(versions_df)
    cols = list(LISTING_COLUMNS)
    snaps = snapshots.join(F.broadcast(versions_df.select("crawl_id", "v_idx")), "crawl_id").select(
        *cols, F.col("v_idx").alias("_from"), F.lit(1).alias("_prio")
    )
    base = current.select(*cols, F.lit(0).alias("_from"), F.lit(0).alias("_prio"))
    w = Window.partitionBy("place_id").orderBy("_from", "_prio")
    spans = snaps.unionByName(base).withColumn("_to", F.coalesce(F.lead("_from").over(w) - 1, F.lit(last)))
    expanded = spans.filter(F.col("_to") >= F.col("_from")).select(
        *cols, F.explode(F.sequence("_from", "_to")).alias("v_idx")
    )
    return expanded.join(F.broadcast(versions_df), "v_idx")


def _available_events(
    stored_log: DataFrame, replayed: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Staged events with the first version index in which each is logged."""
    stored = staging.stage_change_events(stored_log).select(
        "place_id", "change_type", "detected_at", "old_rating", "new_rating", F.lit(0).alias("_avail")
    )
    added = replayed.join(F.broadcast(versions_df.select("crawl_id", "v_idx")), "crawl_id").select(
        "place_id", "change_type", "detected_at", "old_rating", "new_rating", F.col("v_idx").alias("_avail")
    )
    return stored.unionByName(added)


def versioned_features(
    events: DataFrame, versions_df: DataFrame, config: ScoreConfig = DEFAULT_SCORES
) -> DataFrame:
    """(crawl_id, place_id, velocity_milli, first_seen_at) for every version."""
    last = _last_index(versions_df)
    v_small = F.broadcast(versions_df)
    inserts = (
        events.filter(F.col("change_type") == "INSERT")
        .select("place_id", "detected_at", F.explode(F.sequence("_avail", F.lit(last))).alias("v_idx"))
        .join(v_small, "v_idx")
        .groupBy("crawl_id", "place_id")
        .agg(F.min("detected_at").alias("first_seen_at"))
    )
    counted = events.filter(
        (F.col("change_type") == "UPDATE") & F.col("old_rating").isNotNull() & F.col("new_rating").isNotNull()
    )
    # The versions whose window holds an event report between its date and
    # ``velocity_days`` days later.
    day = F.to_date("detected_at")
    by_day = counted.select(
        "place_id",
        "_avail",
        (thousandths(F.col("new_rating")) - thousandths(F.col("old_rating"))).alias("_delta"),
        F.explode(F.sequence(day, F.date_add(day, config.velocity_days))).alias("_as_of_date"),
    )
    velocity = (
        by_day.join(v_small.withColumn("_as_of_date", F.to_date("as_of")), "_as_of_date")
        .filter(F.col("v_idx") >= F.col("_avail"))
        .groupBy("crawl_id", "place_id")
        .agg(F.sum("_delta").alias("velocity_milli"))
    )
    return inserts.join(velocity, ["crawl_id", "place_id"], "full_outer")


def weekly_scores(
    current: DataFrame,
    stored_log: DataFrame,
    state: DataFrame,
    snapshots: DataFrame,
    run_times: DataFrame,
    config: ScoreConfig = DEFAULT_SCORES,
    days_after: int = 2,
) -> DataFrame:
    """The full mart per landed crawl, with ``crawl_id`` as the version key."""
    vs = versions(run_times, days_after)
    listings = listing_versions(current, snapshots, vs)
    staged = _stage_versions(listings)
    replayed = cdc.replay_changes(snapshots, state, run_times)
    features = versioned_features(_available_events(stored_log, replayed, vs), vs, config)
    return scoring.score_places(staged, features, F.col("as_of"), config, keys=["crawl_id"])


def _stage_versions(listings: DataFrame) -> DataFrame:
    """Stage every versioned listing row, keeping its version key and reporting instant."""
    return staging.stage_restaurants(listings, keep=["crawl_id", "as_of"])


def weekly_board_history(weekly_mart: DataFrame, k: int = 5) -> DataFrame:
    """The four category boards per version."""
    return serving.category_boards(weekly_mart, k, keys=["crawl_id"]).select(
        "crawl_id", "category", "rank", "place_id", "score"
    )


def caught_up_tables(
    current: DataFrame, stored_log: DataFrame, state: DataFrame, snapshots: DataFrame, run_times: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Current-state table and change log after applying every landed crawl, in one pass."""
    latest = cdc.latest_snapshot_rows(snapshots).select(*LISTING_COLUMNS)
    final_current = keyed_upsert(current, latest)
    events = cdc.replay_changes(snapshots, state, run_times).select(*cdc.LOG_COLUMNS)
    return final_current, stored_log.unionByName(events)


def _flags(mart: DataFrame, side: str) -> DataFrame:
    return mart.select("place_id", *[F.col(flag).alias(f"{side}_{name}") for name, (flag, _) in CATEGORIES.items()])


def badge_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(place_id, badge, gained) for every badge whose flag differs; an absent place has no badge."""
    both = _flags(before, "b").join(_flags(after, "a"), "place_id", "full_outer")
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("badge"),
                F.coalesce(F.col(f"b_{name}"), F.lit(False)).alias("was"),
                F.coalesce(F.col(f"a_{name}"), F.lit(False)).alias("now"),
            )
            for name in CATEGORIES
        ]
    )
    return (
        both.select("place_id", F.explode(rows).alias("_b"))
        .filter(F.col("_b.was") != F.col("_b.now"))
        .select("place_id", F.col("_b.badge").alias("badge"), F.col("_b.now").alias("gained"))
    )
