"""What searches contribute, and how photos come and go between crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerank.config import MAX_RESULTS
from dinerank.operators.ingest import FLATTENED_PLACES_SQL, RESPONSE_ELEMENTS_SQL, SNAPSHOTS_SQL
from dinerank.session import shared_folder

_SEARCH = ("area_id", "included_type")


def search_yield(parsed: DataFrame) -> DataFrame:
    """Per area and place type: requests, those that hit the result cap, places found, and found by no other search.

    Takes attempts with their `usable` flag, `elements` (size of the places array) and `place_ids`.
    A place counts once per crawl. Whether a search alone found it shows in one aggregate per crawl
    and place: its least and greatest search are the same. A chain place that most searches return is
    combined in each task first, so no task receives all of its sightings.
    """
    shared_folder(parsed.sparkSession)
    # Written once: both counts below read it, and bodies are parsed only for it.
    attempts = parsed.select("crawl_id", "query_rank", *_SEARCH, (F.col("usable") & (F.col("elements") >= MAX_RESULTS)).alias("capped"), "place_ids").checkpoint(eager=True)
    per_request = attempts.groupBy(*_SEARCH, "crawl_id", "query_rank").agg(F.max("capped").alias("capped"))
    requests = per_request.groupBy(*_SEARCH).agg(F.count("*").alias("requests"), F.count_if("capped").alias("capped_requests"))

    search = F.struct(*_SEARCH)
    finds = attempts.select("crawl_id", F.explode("place_ids").alias("place_id"), search.alias("search"))
    found = finds.distinct().groupBy("search").agg(F.count("*").alias("finds"))
    owners = finds.groupBy("crawl_id", "place_id").agg(F.min("search").alias("search"), F.max("search").alias("last"))
    sole = owners.filter(F.col("search") == F.col("last")).groupBy("search").agg(F.count("*").alias("sole_finds"))
    counts = found.join(sole, "search", "left").select("search.*", "finds", "sole_finds")
    zero = F.lit(0).cast("long")
    return requests.join(counts, list(_SEARCH), "left").select(
        *_SEARCH, "requests", "capped_requests", F.coalesce("finds", zero).alias("finds"), F.coalesce("sole_finds", zero).alias("sole_finds")
    )


def photo_turnover(snapshots: DataFrame, photos: DataFrame) -> DataFrame:
    """Per place whose first photo changed or went: how often, and how often the photo table stayed outdated.

    The photo table keeps a place's row when its photo is lost. So it is outdated at each snapshot
    without a photo that follows any with one, or a stored row. A place has one row per crawl; its
    stored row, if any, stands before them.
    """
    stored = photos.select("place_id", F.lit(None).cast("int").alias("crawl_id"), F.lit(None).cast("string").alias("photo"), F.lit(True).alias("held")).distinct()
    seen = snapshots.select("place_id", "crawl_id", F.coalesce("photo_url", F.lit("")).alias("photo"), (F.coalesce("photo_url", F.lit("")) != "").alias("held"))
    in_order = Window.partitionBy("place_id").orderBy(F.col("crawl_id").asc_nulls_first())
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = seen.unionByName(stored).select(
        "place_id", "crawl_id", "photo", F.lag("photo").over(in_order).alias("before"), F.coalesce(F.max("held").over(earlier), F.lit(False)).alias("in_table")
    )
    had = F.coalesce(F.col("before") != "", F.lit(False))
    counts = rows.filter("crawl_id is not null").groupBy("place_id").agg(
        F.count_if(had & (F.col("photo") != "") & (F.col("photo") != F.col("before"))).alias("changed"),
        F.count_if(had & (F.col("photo") == "")).alias("lost"),
        F.count_if((F.col("photo") == "") & F.col("in_table")).alias("outdated"),
    )
    return counts.filter("changed + lost > 0")


# ---------------------------------------------------------------- reference SQL (DuckDB)

SEARCH_YIELD_SQL = (
    "WITH"
    + RESPONSE_ELEMENTS_SQL
    + ","
    + FLATTENED_PLACES_SQL
    + """,
requests AS (
  SELECT area_id, included_type, crawl_id, query_rank,
         max(coalesce(response_id IN (SELECT response_id FROM elements GROUP BY response_id HAVING count(*) >= 20), false)) AS capped
  FROM search_responses GROUP BY ALL),
finds AS (SELECT DISTINCT area_id, included_type, f.crawl_id, place_id FROM flat f JOIN attempts USING (response_id)),
owned AS (SELECT *, count(*) OVER (PARTITION BY crawl_id, place_id) AS owners FROM finds),
found AS (SELECT area_id, included_type, count(*) AS finds, count(*) FILTER (owners = 1) AS sole_finds FROM owned GROUP BY ALL)
SELECT area_id, included_type, count(*) AS requests, count(*) FILTER (capped) AS capped_requests,
       coalesce(any_value(finds), 0) AS finds, coalesce(any_value(sole_finds), 0) AS sole_finds
FROM requests LEFT JOIN found USING (area_id, included_type) GROUP BY ALL
"""
)

PHOTO_TURNOVER_SQL = (
    "WITH"
    + RESPONSE_ELEMENTS_SQL
    + ","
    + FLATTENED_PLACES_SQL
    + ","
    + SNAPSHOTS_SQL
    + """,
photos AS (
  SELECT s.place_id, photo_url, lag(photo_url) OVER (PARTITION BY s.place_id ORDER BY crawl_id) AS before,
         s.place_id IN (SELECT place_id FROM place_photos)
         OR EXISTS (SELECT 1 FROM snap e WHERE e.place_id = s.place_id AND e.crawl_id < s.crawl_id AND e.photo_url <> '') AS in_table
  FROM snap s)
SELECT place_id, count(*) FILTER (before <> '' AND photo_url <> '' AND photo_url <> before) AS changed,
       count(*) FILTER (before <> '' AND photo_url = '') AS lost, count(*) FILTER (photo_url = '' AND in_table) AS outdated
FROM photos GROUP BY place_id HAVING changed + lost > 0
"""
)
