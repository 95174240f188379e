"""Questions asked of the scored mart: filtered top-k lists, category boards,
per-group leaders, filter lists, display cards and exports.

Top-k lists sort only the candidates each partition keeps (TakeOrderedAndProject);
per-group leaders use a ranked window whose limit Spark applies before the
shuffle, so a large neighborhood never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerank.config import CATEGORIES
from dinerank.functions.hours import split_hours_line
from dinerank.functions.ranking import with_global_position

# Columns returned by recommendation queries: the mart without coordinates and load time.
RECOMMENDATION_COLUMNS = (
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

PRICE_LABELS = {1: "$", 2: "$$", 3: "$$$", 4: "$$$$"}


def filter_category(mart: DataFrame, category: str | None) -> DataFrame:
    """Rows of one category; an unknown or empty category applies no filter."""
    if category in CATEGORIES:
        return mart.filter(F.col(CATEGORIES[category][0]))
    return mart


def ranking_score(category: str | None) -> str:
    """The score a category is ordered by; rating for everything but hot and gem."""
    return CATEGORIES[category][1] if category in CATEGORIES else "rating_score"


def filter_neighborhood(mart: DataFrame, neighborhood: str | None) -> DataFrame:
    """Whole-label match ignoring case (Unicode lower-casing); skipped when empty."""
    if not neighborhood:
        return mart
    return mart.filter(F.lower(F.col("neighborhood")) == F.lower(F.lit(neighborhood)))


def filter_cuisine(mart: DataFrame, cuisine: str | None) -> DataFrame:
    """Places with a type containing the text, ignoring case; skipped when empty."""
    if not cuisine:
        return mart
    needle = F.lower(F.lit(cuisine))
    return mart.filter(F.exists("all_types", lambda t: F.contains(F.lower(t), needle)))


def filter_price(mart: DataFrame, tier: int | None) -> DataFrame:
    """Places at one price tier; NULL tiers never match; skipped when None."""
    if tier is None:
        return mart
    if isinstance(tier, bool) or not isinstance(tier, int):
        raise ValueError(f"price tier must be an integer, got {tier!r}")
    return mart.filter(F.col("price_level") == F.lit(tier))


def top_k(df: DataFrame, score: str, k: int) -> DataFrame:
    """The first ``k`` rows by ``score`` descending, ties by place_id, with a 1-based rank."""
    if k < 0:
        raise ValueError("limit must not be negative")
    order = [F.col(score).desc(), F.col("place_id").asc()]
    best = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recommendations(
    mart: DataFrame,
    category: str | None = None,
    neighborhood: str | None = None,
    cuisine: str | None = None,
    price: int | None = None,
    limit: int = 20,
) -> DataFrame:
    """Filtered top-k places: category, neighborhood, cuisine and price filters ANDed."""
    rows = filter_price(filter_cuisine(filter_neighborhood(filter_category(mart, category), neighborhood), cuisine), price)
    ranked = top_k(rows.select(*RECOMMENDATION_COLUMNS), ranking_score(category), limit)
    return ranked.select("rank", *RECOMMENDATION_COLUMNS)


def category_rows(mart: DataFrame, extra: list[str]) -> DataFrame:
    """One row per (place, category) whose flag is set, with the category's ranking score."""
    entries = F.array(
        *[
            F.when(F.col(flag), F.struct(F.lit(name).alias("category"), F.col(score).alias("score")))
            for name, (flag, score) in CATEGORIES.items()
        ]
    )
    return mart.select(*extra, "place_id", F.explode(F.array_compact(entries)).alias("_c")).select(
        *extra, "place_id", "_c.category", "_c.score"
    )


def top_per_group(df: DataFrame, groups: list[str], score: str, k: int) -> DataFrame:
    """The first ``k`` rows per group by ``score`` descending, ties by place_id, with rank."""
    w = Window.partitionBy(*groups).orderBy(F.col(score).desc(), F.col("place_id").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def category_boards(mart: DataFrame, k: int = 5, keys: list[str] | None = None) -> DataFrame:
    """Top ``k`` of each of the four categories from one scan of the mart."""
    keys = keys or []
    rows = category_rows(mart, [*keys, "name"])
    ranked = top_per_group(rows, [*keys, "category"], "score", k)
    return ranked.select(*keys, "category", "rank", "place_id", "name", "score")


def neighborhood_top_places(mart: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest rating scores in every neighborhood (exact label)."""
    ranked = top_per_group(mart.select("neighborhood", "place_id", "rating_score"), ["neighborhood"], "rating_score", k)
    return ranked.select("neighborhood", "rank", "place_id", "rating_score")


def cuisine_top_places(mart: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest rating scores for every place type; a place counts once per type."""
    per_type = mart.select(F.explode(F.array_distinct("all_types")).alias("cuisine"), "place_id", "rating_score")
    ranked = top_per_group(per_type, ["cuisine"], "rating_score", k)
    return ranked.select("cuisine", "rank", "place_id", "rating_score")


def list_neighborhoods(mart: DataFrame) -> DataFrame:
    """Distinct non-NULL labels with their 1-based position in code-point order."""
    labels = mart.select("neighborhood").filter(F.col("neighborhood").isNotNull()).distinct()
    ranked = with_global_position(labels, [F.col("neighborhood")], "_pos")
    return ranked.select("neighborhood", (F.col("_pos") + 1).cast("int").alias("position"))


def list_cuisines(mart: DataFrame) -> DataFrame:
    """Distinct place types with the number of places carrying each."""
    return (
        mart.select(F.explode(F.array_distinct("all_types")).alias("cuisine"))
        .groupBy("cuisine")
        .agg(F.count(F.lit(1)).alias("places"))
    )


def _bar(score: str) -> Column:
    return F.least(F.coalesce(F.col(score), F.lit(0.0)) / F.lit(10.0), F.lit(1.0))


def restaurant_cards(mart: DataFrame, media_base: str) -> DataFrame:
    """Display fields of each place's card. The media base URL is a parameter and
    carries no key; a place without a photo gets no link."""
    price_label = F.coalesce(
        F.element_at(F.create_map(*[x for t, lbl in PRICE_LABELS.items() for x in (F.lit(t), F.lit(lbl))]), F.col("price_level")),
        F.lit("N/A"),
    )
    badges = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(name)) for name, (flag, _) in CATEGORIES.items()]))
    photo = F.when(
        F.col("photo_url").isNotNull() & (F.col("photo_url") != ""),
        F.concat(F.lit(media_base.rstrip("/") + "/"), F.col("photo_url"), F.lit("/media?maxHeightPx=400")),
    )
    sep = F.lit(" · ")
    summary = F.concat(
        F.format_string("%.1f", F.col("rating")),
        sep,
        F.coalesce(F.col("review_count").cast("string"), F.lit("N/A")),
        F.lit(" reviews"),
        sep,
        price_label,
    )
    return mart.select(
        "place_id",
        price_label.alias("price_label"),
        badges.alias("badges"),
        photo.alias("photo_media_url"),
        _bar("rating_score").alias("rating_bar"),
        _bar("popularity_score").alias("popularity_bar"),
        _bar("hidden_gem_score").alias("gem_bar"),
        summary.alias("summary_line"),
        F.concat(F.col("neighborhood"), sep, F.col("address")).alias("location_line"),
    )


def opening_hours(mart: DataFrame) -> DataFrame:
    """One row per opening-hours line of each place: position, day name, time text."""
    lines = mart.select("place_id", F.posexplode("hours").alias("position", "line"))
    day, time_text = split_hours_line(F.col("line"))
    return lines.select(
        "place_id", F.col("position").cast("int").alias("position"), day.alias("day_name"), time_text.alias("time_text")
    )


def to_json_records(rows: DataFrame, key: str = "rank") -> DataFrame:
    """(key, json): every other column as one JSON object, lower-case keys, NULLs kept."""
    others = [F.col(c).alias(c.lower()) for c in rows.columns if c != key]
    return rows.select(
        key,
        F.to_json(F.struct(*others), {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias(
            "json"
        ),
    )


def neighborhood_summary(mart: DataFrame) -> DataFrame:
    """Per neighborhood: places, badge counts, mean rating score and total reviews.

    The mean is one division of an exact sum of hundredths.
    """
    return mart.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("places"),
        F.count_if("is_best_overall").alias("best_overall"),
        F.count_if("is_hot_right_now").alias("hot_right_now"),
        F.count_if("is_hidden_gem").alias("hidden_gems"),
        F.count_if("is_new_spot").alias("new_spots"),
        (F.sum(F.round(F.col("rating_score") * 100).cast("long")) / (F.count("rating_score") * F.lit(100.0))).alias(
            "avg_rating_score"
        ),
        F.coalesce(F.sum("review_count"), F.lit(0)).cast("long").alias("total_reviews"),
    )


def new_openings_by_week(first_seen: DataFrame, current: DataFrame) -> DataFrame:
    """Places first recorded per week (Monday start) and current neighborhood."""
    located = first_seen.join(current.select("place_id", "neighborhood"), "place_id", "left")
    return located.groupBy(
        F.to_date(F.date_trunc("week", F.col("first_seen_at"))).alias("week_start"), "neighborhood"
    ).agg(F.count(F.lit(1)).alias("new_places"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement reads the ``mart`` CTE of ``scoring.scored_places_sql``.

_REC_COLS = ", ".join(RECOMMENDATION_COLUMNS)

RANKED_LIST_SQL = (
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY {score} DESC, place_id) AS INTEGER) AS rank, "
    + _REC_COLS
    + " FROM mart WHERE {where}) WHERE rank <= {limit}"
)

CATEGORY_BOARDS_SQL = """
SELECT category, CAST(rank AS INTEGER) AS rank, place_id, name, score FROM (
  SELECT category, place_id, name, score,
         row_number() OVER (PARTITION BY category ORDER BY score DESC, place_id) AS rank
  FROM (SELECT 'best_overall' AS category, place_id, name, rating_score AS score FROM mart WHERE is_best_overall
        UNION ALL SELECT 'hot_right_now', place_id, name, velocity_score FROM mart WHERE is_hot_right_now
        UNION ALL SELECT 'hidden_gem', place_id, name, hidden_gem_score FROM mart WHERE is_hidden_gem
        UNION ALL SELECT 'new_spot', place_id, name, rating_score FROM mart WHERE is_new_spot))
WHERE rank <= {k}
"""

NEIGHBORHOOD_TOP_PLACES_SQL = """
SELECT neighborhood, CAST(rank AS INTEGER) AS rank, place_id, rating_score FROM (
  SELECT neighborhood, place_id, rating_score,
         row_number() OVER (PARTITION BY neighborhood ORDER BY rating_score DESC, place_id) AS rank
  FROM mart)
WHERE rank <= {k}
"""

CUISINE_TOP_PLACES_SQL = """
SELECT cuisine, CAST(rank AS INTEGER) AS rank, place_id, rating_score FROM (
  SELECT cuisine, place_id, rating_score,
         row_number() OVER (PARTITION BY cuisine ORDER BY rating_score DESC, place_id) AS rank
  FROM (SELECT DISTINCT unnest(all_types) AS cuisine, place_id, rating_score FROM mart))
WHERE rank <= {k}
"""

LIST_NEIGHBORHOODS_SQL = """
SELECT neighborhood, CAST(row_number() OVER (ORDER BY neighborhood) AS INTEGER) AS position
FROM (SELECT DISTINCT neighborhood FROM mart WHERE neighborhood IS NOT NULL)
"""

LIST_CUISINES_SQL = """
SELECT cuisine, count(*) AS places
FROM (SELECT DISTINCT place_id, unnest(all_types) AS cuisine FROM mart) GROUP BY cuisine
"""

NEIGHBORHOOD_SUMMARY_SQL = """
SELECT neighborhood, count(*) AS places,
       count(*) FILTER (WHERE is_best_overall) AS best_overall,
       count(*) FILTER (WHERE is_hot_right_now) AS hot_right_now,
       count(*) FILTER (WHERE is_hidden_gem) AS hidden_gems,
       count(*) FILTER (WHERE is_new_spot) AS new_spots,
       CAST(sum(CAST(round(rating_score * 100) AS BIGINT)) AS DOUBLE) / (100 * count(rating_score)) AS avg_rating_score,
       CAST(coalesce(sum(review_count), 0) AS BIGINT) AS total_reviews
FROM mart GROUP BY neighborhood
"""

RESTAURANT_CARDS_SQL = """
SELECT place_id,
       coalesce(CASE price_level WHEN 1 THEN '$' WHEN 2 THEN '$$' WHEN 3 THEN '$$$' WHEN 4 THEN '$$$$' END, 'N/A') AS price_label,
       list_filter([CASE WHEN is_best_overall THEN 'best_overall' END, CASE WHEN is_hot_right_now THEN 'hot_right_now' END,
                    CASE WHEN is_hidden_gem THEN 'hidden_gem' END, CASE WHEN is_new_spot THEN 'new_spot' END],
                   lambda x: x IS NOT NULL) AS badges,
       CASE WHEN photo_url IS NOT NULL AND photo_url <> ''
            THEN '{base}/' || photo_url || '/media?maxHeightPx=400' END AS photo_media_url,
       least(coalesce(rating_score, 0) / 10, 1.0) AS rating_bar,
       least(coalesce(popularity_score, 0) / 10, 1.0) AS popularity_bar,
       least(coalesce(hidden_gem_score, 0) / 10, 1.0) AS gem_bar,
       printf('%.1f', rating) || ' · ' || coalesce(CAST(review_count AS VARCHAR), 'N/A') || ' reviews · '
         || coalesce(CASE price_level WHEN 1 THEN '$' WHEN 2 THEN '$$' WHEN 3 THEN '$$$' WHEN 4 THEN '$$$$' END, 'N/A')
         AS summary_line,
       neighborhood || ' · ' || address AS location_line
FROM mart
"""

# White space as Unicode defines it: separators plus the C0 controls and NEL.
_WS = r"[\t\n\x0B\f\r\x{85}\pZ]"

OPENING_HOURS_SQL = (
    """
SELECT place_id, CAST(position AS INTEGER) AS position,
       CASE WHEN regexp_matches(stripped, '(?s)^(.*?)(:WS+|WS{2,})(.*)$')
            THEN regexp_extract(stripped, '(?s)^(.*?)(:WS+|WS{2,})(.*)$', 1) ELSE line END AS day_name,
       CASE WHEN regexp_matches(stripped, '(?s)^(.*?)(:WS+|WS{2,})(.*)$')
            THEN regexp_extract(stripped, '(?s)^(.*?)(:WS+|WS{2,})(.*)$', 3) ELSE '' END AS time_text
FROM (SELECT place_id, position, line, regexp_replace(line, '^WS+|WS+$', '', 'g') AS stripped
      FROM (SELECT place_id, unnest(hours) AS line, unnest(range(len(hours))) AS position FROM mart))
""".replace("WS", _WS)
)
