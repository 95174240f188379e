"""The scored restaurant mart: neighborhood baselines, rating velocity, first sighting,
five scores and four category flags per rated place.

Every function takes ``keys``: extra grouping columns that identify a version
of the inputs (for example a crawl id when scoring every week at once). With
no keys the result is the single current mart.

Comparisons against neighborhood means are exact: ratings are whole
thousandths and ``x >= mean`` is tested as ``x * count >= sum`` on integers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerank.config import DEFAULT_SCORES, ScoreConfig
from dinerank.functions.exact import round_half_away, thousandths
from dinerank.operators.staging import (
    STAGED_COLUMNS,
    STAGED_EVENTS_SQL,
    STAGED_RESTAURANTS_SQL,
    stage_change_events,
    stage_restaurants,
)

MART_COLUMNS = (
    "place_id",
    "name",
    "rating",
    "review_count",
    "price_level",
    "neighborhood",
    "website",
    "photo_url",
    "address",
    "all_types",
    "hours",
    "lat",
    "lng",
    "ingested_at",
    "rating_score",
    "popularity_score",
    "velocity_score",
    "hidden_gem_score",
    "newcomer_score",
    "is_best_overall",
    "is_hot_right_now",
    "is_hidden_gem",
    "is_new_spot",
    "first_seen_at",
)


def as_of_literal(as_of: dt.datetime | Column) -> Column:
    """A timestamp-without-zone column for ``as_of``, the same whatever zone the host or session is in."""
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(ts: Column, days_back: int) -> Column:
    """Midnight ``days_back`` days before the date of ``ts``."""
    return F.date_sub(F.to_date(ts), days_back).cast("timestamp_ntz")


def _baseline_sums(staged: DataFrame, keys: list[str]) -> DataFrame:
    return staged.groupBy(*keys, "neighborhood").agg(
        F.count(F.lit(1)).alias("places"),
        F.count("review_count").alias("rated_with_count"),
        F.sum("review_count").alias("_sum_reviews"),
        F.sum(thousandths(F.col("rating"))).alias("_sum_rating_milli"),
    )


def neighborhood_baselines(staged: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per neighborhood: places, places with a count, mean review count and mean rating.

    Sums are integers, so each mean is one correctly rounded division.
    """
    keys = keys or []
    sums = _baseline_sums(staged, keys)
    return sums.select(
        *keys,
        "neighborhood",
        "places",
        "rated_with_count",
        F.when(F.col("rated_with_count") > 0, F.col("_sum_reviews") / F.col("rated_with_count")).alias(
            "avg_review_count"
        ),
        (F.col("_sum_rating_milli") / (F.col("places") * F.lit(1000))).alias("avg_rating"),
    )


def velocity_window_start(as_of: Column, config: ScoreConfig = DEFAULT_SCORES) -> Column:
    return day_start(as_of, config.velocity_days)


def rating_velocity(
    staged_events: DataFrame,
    as_of: dt.datetime | Column,
    config: ScoreConfig = DEFAULT_SCORES,
) -> DataFrame:
    """Per place: net rating change over UPDATE events since midnight ``velocity_days`` ago.

    The sum is exact (thousandths). Every logged row counts, duplicates included.
    """
    cutoff = velocity_window_start(as_of_literal(as_of), config)
    counted = staged_events.filter(
        (F.col("change_type") == "UPDATE")
        & (F.col("detected_at") >= cutoff)
        & F.col("old_rating").isNotNull()
        & F.col("new_rating").isNotNull()
    )
    return (
        counted.groupBy("place_id")
        .agg(
            F.sum(thousandths(F.col("new_rating")) - thousandths(F.col("old_rating"))).alias("_milli"),
            F.count(F.lit(1)).alias("events"),
        )
        .select("place_id", (F.col("_milli") / F.lit(1000.0)).alias("velocity"), "events")
    )


def first_seen(log: DataFrame) -> DataFrame:
    """Per place, the earliest INSERT time in the change log."""
    return (
        log.filter(F.col("change_type") == "INSERT")
        .groupBy("place_id")
        .agg(F.min("detected_at").alias("first_seen_at"))
    )


def log_features(
    staged_events: DataFrame,
    as_of: dt.datetime | Column,
    config: ScoreConfig = DEFAULT_SCORES,
) -> DataFrame:
    """Velocity (thousandths) and first sighting per place from one pass over the staged log.

    One aggregate instead of two keeps the log to a single shuffle and the mart
    to a single per-place join.
    """
    cutoff = velocity_window_start(as_of_literal(as_of), config)
    counts = (
        (F.col("change_type") == "UPDATE")
        & (F.col("detected_at") >= cutoff)
        & F.col("old_rating").isNotNull()
        & F.col("new_rating").isNotNull()
    )
    delta = thousandths(F.col("new_rating")) - thousandths(F.col("old_rating"))
    return staged_events.groupBy("place_id").agg(
        F.sum(F.when(counts, delta)).alias("velocity_milli"),
        F.min(F.when(F.col("change_type") == "INSERT", F.col("detected_at"))).alias("first_seen_at"),
    )


def score_places(
    staged: DataFrame,
    features: DataFrame,
    as_of: dt.datetime | Column,
    config: ScoreConfig = DEFAULT_SCORES,
    keys: list[str] | None = None,
) -> DataFrame:
    """Join staged places with their neighborhood sums and log features and compute the mart.

    ``features`` has (keys..., place_id, velocity_milli, first_seen_at). The
    neighborhood table is small (one row per label) and adaptive execution
    broadcasts it when its measured size allows; the per-place join shuffles on
    place_id.
    """
    keys = keys or []
    as_of_col = as_of_literal(as_of)
    sums = _baseline_sums(staged, keys).select(
        *keys,
        "neighborhood",
        F.col("places").alias("_n_places"),
        F.col("rated_with_count").alias("_n_counted"),
        "_sum_reviews",
        "_sum_rating_milli",
    )
    joined = staged.join(sums, [*keys, "neighborhood"], "left").join(features, [*keys, "place_id"], "left")

    r, n = F.col("rating"), F.col("review_count")
    r_milli = thousandths(r)
    v_milli = F.coalesce(F.col("velocity_milli"), F.lit(0))
    fs = F.col("first_seen_at")
    # r >= mean rating and n >= mean count, exactly, on integers.
    at_least_mean_rating = (r_milli * F.col("_n_places")) >= F.col("_sum_rating_milli")
    at_least_mean_count = (n * F.col("_n_counted")) >= F.col("_sum_reviews")
    gem_ratio = F.try_divide(r, F.log10(n + F.lit(1)))
    popularity_raw = round_half_away(
        n * F.col("_n_counted") * F.lit(config.popularity_scale), F.col("_sum_reviews")
    )
    false = F.lit(False)

    scored = joined.select(
        *keys,
        *[F.col(c) for c in STAGED_COLUMNS],
        F.round(r * F.lit(2), 2).alias("rating_score"),
        F.when(
            n.isNotNull() & (F.col("_n_counted") > 0) & (F.col("_sum_reviews") != 0),
            F.least(popularity_raw, F.lit(float(config.popularity_cap))),
        ).alias("popularity_score"),
        round_half_away(v_milli * F.lit(2), F.lit(1000)).alias("velocity_score"),
        F.when((n > 0), F.round(gem_ratio, 2)).alias("hidden_gem_score"),
        F.when(
            fs.isNotNull() & (fs >= day_start(as_of_col, config.newcomer_days)) & at_least_mean_rating,
            F.lit(1),
        )
        .otherwise(F.lit(0))
        .alias("newcomer_score"),
        F.coalesce((r >= F.lit(config.best_min_rating)) & at_least_mean_count, false).alias("is_best_overall"),
        (v_milli > 0).alias("is_hot_right_now"),
        F.coalesce(
            (n > 0) & (gem_ratio >= F.lit(config.gem_min_ratio)) & (n >= F.lit(config.gem_min_reviews)), false
        ).alias("is_hidden_gem"),
        F.coalesce(
            (fs >= as_of_col - F.expr(f"INTERVAL {config.newcomer_days} DAYS")) & at_least_mean_rating, false
        ).alias("is_new_spot"),
        fs.alias("first_seen_at"),
    )
    return scored.select(*keys, *MART_COLUMNS)


def build_restaurant_scores(
    current: DataFrame,
    log: DataFrame,
    as_of: dt.datetime | Column,
    config: ScoreConfig = DEFAULT_SCORES,
) -> DataFrame:
    """The 24-column mart, one row per rated place of the current-state table."""
    staged = stage_restaurants(current)
    # Only updates inside the velocity window need their images parsed.
    cutoff = velocity_window_start(as_of_literal(as_of), config)
    recent = (F.col("change_type") == "UPDATE") & (F.col("detected_at") >= cutoff)
    images = {c: F.when(recent, F.col(c)) for c in ("old_value", "new_value")}
    features = log_features(stage_change_events(log.withColumns(images)), as_of, config)
    return score_places(staged, features, as_of, config)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# ``{as_of}`` is a timestamp literal such as '2026-01-02 12:00:00'. Means are
# compared exactly through integer sums of thousandths of a star.

BASELINE_SUMS_SQL = """
sums AS (
  SELECT neighborhood, count(*) AS n_places, count(review_count) AS n_counted,
         CAST(sum(review_count) AS BIGINT) AS sum_n,
         CAST(sum(CAST(round(rating * 1000) AS BIGINT)) AS BIGINT) AS sum_r
  FROM staged GROUP BY neighborhood)
"""

VELOCITY_SQL = """
velocity AS (
  SELECT place_id,
         sum(CAST(round(new_rating * 1000) AS BIGINT) - CAST(round(old_rating * 1000) AS BIGINT)) AS v_milli,
         count(*) AS events
  FROM staged_events
  WHERE change_type = 'UPDATE'
    AND detected_at >= CAST(CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 30 DAY AS TIMESTAMP)
    AND old_rating IS NOT NULL AND new_rating IS NOT NULL
  GROUP BY place_id)
"""

FIRST_SEEN_SQL_PART = """
first_seen AS (
  SELECT place_id, min(detected_at) AS first_seen_at FROM change_log
  WHERE change_type = 'INSERT' GROUP BY place_id)
"""

SCORED_PLACES_SQL = (
    STAGED_RESTAURANTS_SQL
    + ","
    + STAGED_EVENTS_SQL
    + ","
    + BASELINE_SUMS_SQL
    + ","
    + VELOCITY_SQL
    + ","
    + FIRST_SEEN_SQL_PART
    + """,
mart AS (
  SELECT s.place_id, s.name, s.rating, s.review_count, s.price_level, s.neighborhood, s.website,
         s.photo_url, s.address, s.all_types, s.hours, s.lat, s.lng, s.ingested_at,
         round(s.rating * 2, 2) AS rating_score,
         CASE WHEN s.review_count IS NULL OR b.n_counted = 0 OR b.sum_n = 0 OR b.sum_n IS NULL THEN NULL
              ELSE CAST(least((1000 * s.review_count * b.n_counted + b.sum_n) // (2 * b.sum_n), 1000) AS DOUBLE) / 100
         END AS popularity_score,
         CAST(sign(coalesce(v.v_milli, 0)) * ((2 * abs(coalesce(v.v_milli, 0)) + 5) // 10) AS DOUBLE) / 100 AS velocity_score,
         CASE WHEN s.review_count > 0 THEN round(s.rating / log10(s.review_count + 1), 2) END AS hidden_gem_score,
         CASE WHEN f.first_seen_at >= CAST(CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 180 DAY AS TIMESTAMP)
                   AND CAST(round(s.rating * 1000) AS BIGINT) * b.n_places >= b.sum_r THEN 1 ELSE 0
         END AS newcomer_score,
         coalesce(s.rating >= 4 AND s.review_count * b.n_counted >= b.sum_n, false) AS is_best_overall,
         coalesce(v.v_milli, 0) > 0 AS is_hot_right_now,
         coalesce(s.review_count > 0 AND s.rating / log10(s.review_count + 1) >= 1.8
                  AND s.review_count >= 30, false) AS is_hidden_gem,
         coalesce(f.first_seen_at >= TIMESTAMP '{as_of}' - INTERVAL 180 DAY
                  AND CAST(round(s.rating * 1000) AS BIGINT) * b.n_places >= b.sum_r, false) AS is_new_spot,
         f.first_seen_at
  FROM staged s
  LEFT JOIN sums b ON s.neighborhood = b.neighborhood
  LEFT JOIN velocity v ON s.place_id = v.place_id
  LEFT JOIN first_seen f ON s.place_id = f.place_id)
"""
)

NEIGHBORHOOD_BASELINES_SQL = (
    "WITH"
    + STAGED_RESTAURANTS_SQL
    + ","
    + BASELINE_SUMS_SQL
    + """
SELECT neighborhood, n_places AS places, n_counted AS rated_with_count,
       CASE WHEN n_counted > 0 THEN CAST(sum_n AS DOUBLE) / n_counted END AS avg_review_count,
       CAST(sum_r AS DOUBLE) / (1000 * n_places) AS avg_rating
FROM sums
"""
)

FIRST_SEEN_SQL = "WITH" + FIRST_SEEN_SQL_PART + "SELECT * FROM first_seen"


def scored_places_sql(as_of: str) -> str:
    """The mart's CTE chain (ending in ``mart``) for one reporting instant."""
    return SCORED_PLACES_SQL.replace("{as_of}", as_of)


def rating_velocity_sql(as_of: str) -> str:
    return (
        "WITH" + STAGED_EVENTS_SQL + "," + VELOCITY_SQL.replace("{as_of}", as_of)
        + "SELECT place_id, CAST(v_milli AS DOUBLE) / 1000 AS velocity, events FROM velocity"
    )
