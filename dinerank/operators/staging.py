"""Staged models: rated restaurants with a price tier, and change events with their ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerank.config import CHANGE_TYPES, PRICE_TIERS
from dinerank.functions.json_text import one_json_value

# Only these two keys of a change image are needed downstream.
_IMAGE_NUMBERS = "image STRUCT<rating: DOUBLE, review_count: DOUBLE>"

STAGED_COLUMNS = (
    "place_id",
    "name",
    "rating",
    "review_count",
    "address",
    "lat",
    "lng",
    "neighborhood",
    "website",
    "photo_url",
    "ingested_at",
    "price_level",
    "all_types",
    "hours",
)


def price_tier(price_level: Column) -> Column:
    """1-4 for the four priced levels, NULL for anything else (free, unspecified, unknown)."""
    expr = None
    for level, tier in PRICE_TIERS.items():
        expr = (F.when if expr is None else expr.when)(price_level == F.lit(level), F.lit(tier))
    return expr.otherwise(F.lit(None)).cast("int")


def stage_restaurants(current: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rated places only; price level as a tier; ``types`` renamed ``all_types``.

    ``keep`` names extra columns (such as a version key) carried through unchanged.
    """
    return current.filter(F.col("rating").isNotNull()).select(
        *(keep or []),
        "place_id",
        "name",
        "rating",
        "review_count",
        "address",
        "lat",
        "lng",
        "neighborhood",
        "website",
        "photo_url",
        "ingested_at",
        price_tier(F.col("price_level")).alias("price_level"),
        F.col("types").alias("all_types"),
        "hours",
    )


def image_numbers(image: Column) -> Column:
    """Rating and review count read out of one JSON change image; malformed JSON fails the job.

    An empty image and text after an image's end fail, too.
    """
    whole = F.concat(F.lit('{"image":'), image, F.lit("}"))
    parsed = F.from_json(whole, _IMAGE_NUMBERS, {"mode": "FAILFAST", "allowSingleQuotes": "false"})["image"]
    invalid = F.raise_error(F.concat(F.lit("a change image is not valid JSON: "), F.substring(image, 1, 200)))
    return F.when(image.isNotNull(), F.when(one_json_value(image), parsed).otherwise(invalid))


def stage_change_events(log: DataFrame) -> DataFrame:
    """INSERT and UPDATE events with old and new rating and review count.

    Each image is parsed once into a struct. A NULL image, a missing key or a
    JSON null gives NULL; 4 and 4.0 read the same; an image that is not JSON
    fails the job instead of silently giving NULLs.
    """
    parsed = log.filter(F.col("change_type").isin(*CHANGE_TYPES)).select(
        "event_id",
        "place_id",
        "change_type",
        "detected_at",
        image_numbers(F.col("new_value")).alias("_new"),
        image_numbers(F.col("old_value")).alias("_old"),
    )
    return parsed.select(
        "event_id",
        "place_id",
        "change_type",
        "detected_at",
        F.col("_new.rating").alias("new_rating"),
        F.col("_old.rating").alias("old_rating"),
        F.col("_new.review_count").cast("long").alias("new_review_count"),
        F.col("_old.review_count").cast("long").alias("old_review_count"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

STAGED_RESTAURANTS_SQL = """
staged AS (
  SELECT place_id, name, rating, review_count, address, lat, lng, neighborhood, website, photo_url,
         ingested_at,
         CAST(CASE price_level WHEN 'PRICE_LEVEL_INEXPENSIVE' THEN 1 WHEN 'PRICE_LEVEL_MODERATE' THEN 2
                               WHEN 'PRICE_LEVEL_EXPENSIVE' THEN 3 WHEN 'PRICE_LEVEL_VERY_EXPENSIVE' THEN 4
              END AS INTEGER) AS price_level,
         types AS all_types, hours
  FROM restaurant_current WHERE rating IS NOT NULL)
"""

STAGED_EVENTS_SQL = """
staged_events AS (
  SELECT event_id, place_id, change_type, detected_at,
         TRY_CAST(new_value->>'$.rating' AS DOUBLE) AS new_rating,
         TRY_CAST(old_value->>'$.rating' AS DOUBLE) AS old_rating,
         TRY_CAST(new_value->>'$.review_count' AS BIGINT) AS new_review_count,
         TRY_CAST(old_value->>'$.review_count' AS BIGINT) AS old_review_count
  FROM change_log WHERE change_type IN ('INSERT', 'UPDATE'))
"""

STAGE_RESTAURANTS_SQL = "WITH" + STAGED_RESTAURANTS_SQL + "SELECT * FROM staged"
STAGE_CHANGE_EVENTS_SQL = "WITH" + STAGED_EVENTS_SQL + "SELECT * FROM staged_events"
