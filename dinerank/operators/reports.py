"""Reports: what a weekly run counts, how retries fare, how places gain reviews and which price tiers they sit at."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerank.operators.ingest import parse_responses
from dinerank.operators.scoring import as_of_literal, day_start
from dinerank.operators.staging import STAGED_EVENTS_SQL, STAGED_RESTAURANTS_SQL


def run_summary(responses: DataFrame, snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """Per landed crawl: requests, failed requests, hits, places, photos, inserts, updates, state rows.

    Every input is reduced to one row per crawl before the joins, so the joins
    are over weeks, not over rows.
    """
    def valid_id(p):
        return p["id"].isNotNull() & (p["id"] != "")

    attempts = (
        parse_responses(responses)
        .select(
            "crawl_id",
            "query_rank",
            "response_id",
            "usable",
            F.when(F.col("usable"), F.size(F.filter(F.coalesce("_places", F.array()), valid_id))).otherwise(0).alias("_hits"),
        )
        .dropDuplicates(["response_id"])
    )
    # Request outcomes and hits come from one aggregate, so the bodies are parsed once.
    per_request = attempts.groupBy("crawl_id", "query_rank").agg(
        F.max(F.col("usable").cast("int")).alias("_ok"), F.sum("_hits").alias("_hits")
    )
    requests = per_request.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("_ok") == 0).alias("failed_requests"),
        F.sum("_hits").cast("long").alias("hits"),
    )
    places = snapshots.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("places"),
        F.count_if(F.col("photo_url").isNotNull() & (F.col("photo_url") != "")).alias("photo_places"),
    )
    changes = events.groupBy("crawl_id").agg(
        F.count_if(F.col("change_type") == "INSERT").alias("inserts"),
        F.count_if(F.col("change_type") == "UPDATE").alias("updates"),
    )
    zero = F.lit(0).cast("long")
    return (
        requests.join(places, "crawl_id", "left")
        .join(changes, "crawl_id", "left")
        .select(
            "crawl_id",
            "requests",
            "failed_requests",
            F.coalesce("hits", zero).alias("hits"),
            F.coalesce("places", zero).alias("places"),
            F.coalesce("photo_places", zero).alias("photo_places"),
            F.coalesce("inserts", zero).alias("inserts"),
            F.coalesce("updates", zero).alias("updates"),
            F.coalesce("places", zero).alias("state_rows"),
        )
    )


def review_growth(staged_events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per place, its latest logged review count and what it gained since midnight 28 and 84 days ago.

    The count before a cut-off is the last one logged by then, or else what the place's first event
    found. An event logged twice counts once.
    """
    counted = F.struct(F.col("new_review_count").alias("new"), F.col("old_review_count").alias("old"))
    events = staged_events.groupBy("place_id", "detected_at").agg(F.min_by(counted, "event_id").alias("count"))
    new, at = F.col("count.new"), F.col("detected_at")
    latest = lambda known: F.max_by(new, F.when(new.isNotNull() & known, at))
    before = {f"growth_{weeks}w": latest(at < day_start(as_of_literal(as_of), 7 * weeks)).alias(f"growth_{weeks}w") for weeks in (4, 12)}
    places = events.groupBy("place_id").agg(latest(F.lit(True)).alias("review_count"), F.min_by("count.old", at).alias("first"), *before.values())
    growth = (F.col("review_count") - F.coalesce(c, "first") for c in before)
    return places.filter("review_count is not null").select("place_id", "review_count", *(g.alias(c) for g, c in zip(growth, before, strict=True)))


def retry_latency(responses: DataFrame) -> DataFrame:
    """Per crawl: requests whose first attempt failed, and how late and after how many attempts a usable one landed."""
    parsed = parse_responses(responses).select("crawl_id", "query_rank", "response_id", "crawled_at", "landed_at", "usable")
    order = Window.partitionBy("crawl_id", "query_rank").orderBy("crawled_at", "response_id")
    attempts = parsed.dropDuplicates(["response_id"]).withColumn("attempt", F.row_number().over(order))
    requests = attempts.groupBy("crawl_id", "query_rank").agg(
        F.min("crawled_at").alias("began"),
        F.min(F.when(F.col("usable"), F.struct("attempt", "landed_at"))).alias("retry"),
    )
    failed = F.coalesce(F.col("retry.attempt") > 1, F.lit(True))
    delay = F.when(failed, (F.col("retry.landed_at") - F.col("began")).cast("interval second").cast("decimal(18,6)").cast("double"))
    tries = F.when(failed, F.col("retry.attempt"))
    return requests.groupBy("crawl_id").agg(
        F.count_if(failed).alias("first_failed"),
        F.count(tries).alias("recovered"),
        F.median(delay).alias("median_delay_s"),
        F.max(delay).alias("max_delay_s"),
        F.avg(tries).alias("mean_attempts"),
        F.max(tries).cast("long").alias("max_attempts"),
    )


def price_tier_mix(staged: DataFrame) -> DataFrame:
    """Per neighborhood: scored places, those at each price tier and those without one."""
    tiers = (F.count_if(F.col("price_level") == t).alias(f"tier_{t}") for t in range(1, 5))
    return staged.groupBy("neighborhood").agg(F.count("*").alias("places"), *tiers, F.count_if(F.col("price_level").isNull()).alias("no_tier"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PRICE_TIER_MIX_SQL = "WITH" + STAGED_RESTAURANTS_SQL + """
SELECT neighborhood, count(*) AS places, count(*) FILTER (price_level = 1) AS tier_1, count(*) FILTER (price_level = 2) AS tier_2,
       count(*) FILTER (price_level = 3) AS tier_3, count(*) FILTER (price_level = 4) AS tier_4,
       count(*) FILTER (price_level IS NULL) AS no_tier
FROM staged GROUP BY neighborhood
"""
REVIEW_GROWTH_SQL = "WITH" + STAGED_EVENTS_SQL + """,
events AS (
  SELECT * FROM staged_events QUALIFY row_number() OVER (PARTITION BY place_id, detected_at ORDER BY event_id) = 1),
known AS (SELECT place_id, detected_at AS t, new_review_count AS n FROM events WHERE new_review_count IS NOT NULL),
earliest AS (SELECT place_id, old_review_count AS o FROM events QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY detected_at) = 1)
SELECT place_id, arg_max(n, t) AS review_count,
       arg_max(n, t) - coalesce(arg_max(n, t) FILTER (t < TIMESTAMP '{as_of}'::DATE - 28), any_value(o)) AS growth_4w,
       arg_max(n, t) - coalesce(arg_max(n, t) FILTER (t < TIMESTAMP '{as_of}'::DATE - 84), any_value(o)) AS growth_12w
FROM known JOIN earliest USING (place_id) GROUP BY place_id
"""
