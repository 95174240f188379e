"""From landed search responses to per-crawl snapshots.

A crawl sends one text search per (neighborhood, place type). Each landed
attempt is one row with its raw JSON body. Attempts can fail, land twice, land
late or arrive cut off; a place shows up in many responses of one crawl. The
snapshot of a crawl keeps one row per place, taken from its first sighting in
search order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerank import schemas
from dinerank.config import LISTING_COLUMNS, MAX_RESULTS, TRACKED_FIELDS
from dinerank.functions.json_text import one_json_value
from dinerank.functions.ranking import with_global_position

_BODY_OPTIONS = {"columnNameOfCorruptRecord": schemas.CORRUPT_COLUMN, "allowSingleQuotes": "false"}

# Order of sightings inside a crawl: search order, then position in the result.
SIGHTING_ORDER = ("query_rank", "result_rank", "response_id")


def search_plan(areas: DataFrame, types: DataFrame, max_results: int = MAX_RESULTS) -> DataFrame:
    """Every (neighborhood, place type) search of one crawl, numbered in search order.

    The plan is by definition every area paired with every type, so its size is
    the product of the two lists. No broadcast is forced: Spark broadcasts the
    type list when its measured size is under the broadcast threshold (a dozen
    rows in practice) and plans a partitioned product otherwise. The numbering
    avoids a single-task global sort.
    """
    pairs = areas.select(
        "area_id", "neighborhood", F.col("position").alias("_area_pos")
    ).crossJoin(types.select("type_id", "included_type", F.col("position").alias("_type_pos")))
    ranked = with_global_position(
        pairs,
        [F.col("_area_pos"), F.col("_type_pos"), F.col("area_id"), F.col("type_id")],
        "plan_rank",
    )
    return ranked.select(
        "area_id",
        "type_id",
        "neighborhood",
        "included_type",
        F.concat(F.lit("food in "), F.col("neighborhood")).alias("text_query"),
        F.lit(max_results).cast("int").alias("max_results"),
        F.col("plan_rank").cast("long").alias("plan_rank"),
    )


def _decoded(texts: Column) -> Column:
    """A place from the JSON texts of its fields; one of another type than expected is NULL."""
    values = (F.from_json(texts[f], schemas.NESTED_FIELDS[f]) if f in schemas.NESTED_FIELDS else texts[f] for f in schemas.PLACE_FIELDS)
    return F.struct(*(v.alias(f) for v, f in zip(values, schemas.PLACE_FIELDS, strict=True)))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Attach the parsed body and a usable flag to every landed attempt.

    A usable attempt has status 200 and a body that is a JSON object; '{}' is
    usable and simply has no places. The body is parsed once, with all types
    known. Only if something in it has another type, it is parsed again, bit by
    bit, so that a mistyped place or field costs only itself.
    """
    whole = F.concat(F.lit('{"body":'), "body", F.lit("}"))
    read = lambda schema: F.from_json(whole, schema, _BODY_OPTIONS)
    sound = lambda doc: F.col(f"{doc}.body").isNotNull() & F.col(f"{doc}.{schemas.CORRUPT_COLUMN}").isNull()
    parsed = responses.withColumn("_doc", read(schemas.RESPONSE_BODY)).withColumn("_texts", F.when(~sound("_doc"), read(schemas.BODY_TEXTS)))
    elements = F.transform(F.from_json("_texts.body.places", "array<string>"), lambda e: F.from_json(e, schemas.PLACE_TEXTS, _BODY_OPTIONS))
    places = F.when(sound("_doc"), F.col("_doc.body.places")).otherwise(F.transform(elements, _decoded))
    usable = (F.col("status") == 200) & (sound("_doc") | sound("_texts")) & one_json_value(F.col("body"))
    return parsed.select(*responses.columns, places.alias("_places"), F.coalesce(usable, F.lit(False)).alias("usable"))


def failed_from_parsed(parsed: DataFrame) -> DataFrame:
    """Error-table rows from attempts already passed through :func:`parse_responses`."""
    failed = parsed.filter(~F.col("usable"))
    return failed.select(
        "response_id",
        "crawl_id",
        "query_rank",
        "neighborhood",
        "status",
        "landed_at",
        F.when(F.col("status") != 200, F.lit("http")).otherwise(F.lit("parse")).alias("reason"),
    ).dropDuplicates(["response_id"])


def failed_responses(responses: DataFrame) -> DataFrame:
    """Attempts that failed (non-200) or whose body is missing or not a JSON object.

    Exact re-deliveries count once. A failure stays listed even when a retry of
    the same request later succeeded.
    """
    return failed_from_parsed(parse_responses(responses))


def exploded_from_parsed(parsed: DataFrame) -> DataFrame:
    """One row per element of every usable body's places array (copies not yet removed).

    Unusable bodies are left out after the explode: a filter before it would
    move below the parsing and parse every body again.
    """
    attempt = ("response_id", "crawl_id", "query_rank", "neighborhood", "crawled_at")
    places = F.posexplode_outer(F.when(F.col("usable"), F.col("_places"))).alias("result_rank", "p")
    return parsed.select(*attempt, places).filter("result_rank is not null")


def _exploded(responses: DataFrame) -> DataFrame:
    return exploded_from_parsed(parse_responses(responses))


def scan_responses(responses: DataFrame) -> DataFrame:
    """One row per returned place of every usable response, with its result position."""
    hits = _exploded(responses)
    return hits.select(
        "response_id",
        "crawl_id",
        "query_rank",
        "neighborhood",
        F.col("result_rank").cast("int").alias("result_rank"),
        F.col("p.id").alias("place_id"),
        F.col("p.rating").try_cast("double").alias("rating"),
        F.col("p.userRatingCount").try_cast("long").alias("review_count"),
    ).dropDuplicates(["response_id", "result_rank"])


def _listing(hits: DataFrame) -> DataFrame:
    """Project exploded places into the listing columns with their defaults."""
    p = F.col("p")
    return hits.filter(p.id.isNotNull() & (p.id != "")).select(
        "response_id",
        "query_rank",
        F.col("result_rank").cast("int").alias("result_rank"),
        "crawl_id",
        p.id.alias("place_id"),
        F.coalesce(p.displayName.text, F.lit("")).alias("name"),
        p.rating.try_cast("double").alias("rating"),
        p.userRatingCount.try_cast("long").alias("review_count"),
        p.priceLevel.alias("price_level"),
        F.coalesce(p.websiteUri, F.lit("")).alias("website"),
        F.coalesce(F.get(p.photos, 0).getField("name"), F.lit("")).alias("photo_url"),
        F.coalesce(p.formattedAddress, F.lit("")).alias("address"),
        F.coalesce(p.types, F.array().cast("array<string>")).alias("types"),
        F.coalesce(p.regularOpeningHours.weekdayDescriptions, F.array().cast("array<string>")).alias("hours"),
        p.location.latitude.try_cast("double").alias("lat"),
        p.location.longitude.try_cast("double").alias("lng"),
        "neighborhood",
        F.col("crawled_at").alias("ingested_at"),
    )


def flatten_places(responses: DataFrame) -> DataFrame:
    """Every usable returned place with an id, as the 14 listing columns plus its position.

    Exact re-deliveries of an attempt count once.
    """
    return _listing(_exploded(responses)).dropDuplicates(["response_id", "result_rank"])


def first_sightings(listing: DataFrame, keep_order: bool = False) -> DataFrame:
    """Reduce listing rows to the first sighting per (crawl_id, place_id).

    A min-by aggregate rather than a window: it combines map-side, so a chain
    place seen in most responses of a crawl never piles up in one task, and
    exact copies of an attempt collapse for free. With ``keep_order`` the
    sighting position is kept as ``sighting`` so partial results (for example
    one per stream batch) can be reduced again with the same rule.
    """
    values = [c for c in LISTING_COLUMNS if c != "place_id"]
    order = F.col("sighting") if "sighting" in listing.columns else F.struct(*SIGHTING_ORDER)
    best = F.min_by(F.struct(order.alias("sighting"), *values), order).alias("_v")
    out = listing.groupBy("crawl_id", "place_id").agg(best)
    keep = ["sighting"] if keep_order else []
    return out.select("crawl_id", "place_id", *[F.col(f"_v.{c}").alias(c) for c in [*values, *keep]])


def listing_from_parsed(parsed: DataFrame) -> DataFrame:
    """Listing rows of every usable returned place of parsed attempts (copies not removed)."""
    return _listing(exploded_from_parsed(parsed))


def listing_rows(responses: DataFrame) -> DataFrame:
    """Listing rows of every usable returned place (exact copies not removed)."""
    return _listing(_exploded(responses))


def crawl_snapshots(responses: DataFrame) -> DataFrame:
    """The snapshot of every landed crawl: one row per (crawl, place), first sighting wins."""
    return first_sightings(_listing(_exploded(responses)))


def crawl_run_times(responses: DataFrame) -> DataFrame:
    """Each crawl's run time: its earliest crawled_at over all attempts."""
    return responses.groupBy("crawl_id").agg(F.min("crawled_at").alias("run_ts"))


def redelivered_responses(responses: DataFrame) -> DataFrame:
    """Attempts that landed more than once, with their number of copies."""
    return (
        responses.groupBy("response_id")
        .agg(F.first("crawl_id").alias("crawl_id"), F.first("query_rank").alias("query_rank"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def late_landed_crawls(responses: DataFrame) -> DataFrame:
    """Per crawl: attempts, landing span, and whether a newer crawl began landing first."""
    per_crawl = responses.groupBy("crawl_id").agg(
        F.count_distinct("response_id").alias("attempts"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    # One row per crawl: the window runs over weeks, not over responses.
    later = Window.orderBy(F.col("crawl_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return per_crawl.withColumn(
        "is_late",
        F.coalesce(F.min("first_landed_at").over(later) < F.col("last_landed_at"), F.lit(False)),
    ).select("crawl_id", "attempts", "first_landed_at", "last_landed_at", "is_late")


def conflicting_hits(responses: DataFrame) -> DataFrame:
    """(crawl, place) groups whose sightings disagree on the tracked values."""
    listing = flatten_places(responses)
    version = F.struct(*[F.col(f) for f in TRACKED_FIELDS])
    return (
        listing.groupBy("crawl_id", "place_id")
        .agg(F.count(F.lit(1)).alias("sightings"), F.count_distinct(version).alias("versions"))
        .filter(F.col("versions") >= 2)
    )


def neighborhood_label_changes(snapshots: DataFrame, current: DataFrame) -> DataFrame:
    """Snapshot rows whose first-found label differs from the place's previous row.

    The stored current-state row, when present, counts as the earliest row.
    """
    base = current.select("place_id", F.lit(None).cast("int").alias("crawl_id"), "neighborhood", F.lit(0).alias("_o"))
    seq = snapshots.select("place_id", "crawl_id", "neighborhood", F.lit(1).alias("_o")).unionByName(base)
    w = Window.partitionBy("place_id").orderBy("_o", "crawl_id")
    return (
        seq.withColumn("previous_neighborhood", F.lag("neighborhood").over(w))
        .withColumn("_has_prev", F.lag("_o").over(w).isNotNull())
        .filter(
            (F.col("_o") == 1)
            & F.col("_has_prev")
            & ~F.col("neighborhood").eqNullSafe(F.col("previous_neighborhood"))
        )
        .select("crawl_id", "place_id", "previous_neighborhood", "neighborhood")
    )


def stale_places(current: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Current-state places that no landed crawl returned.

    A place appears once per crawl it was returned in; its ids are combined
    map-side first, and that shuffle already partitions them for the anti join.
    """
    seen = snapshots.select("place_id").distinct()
    return current.join(seen, "place_id", "left_anti").select("place_id", "name", "neighborhood", "ingested_at")


def place_appearances(responses: DataFrame) -> DataFrame:
    """Per (crawl, place): how many returned results, responses and labels it appeared under.

    Chain places show up in most responses of a crawl under many labels; this
    makes visible where first-wins de-duplication picks the label. Partial
    aggregation combines each place's sightings before the shuffle.
    """
    listing = flatten_places(responses)
    return listing.groupBy("crawl_id", "place_id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("response_id").alias("responses"),
        F.count_distinct("neighborhood").alias("labels"),
    )


def search_outcomes(responses: DataFrame) -> DataFrame:
    """Per (crawl, area, place type): requests, failed attempts, requests with a usable
    attempt, and places returned with an id. Exact re-deliveries count once."""
    def valid_id(p):
        return p["id"].isNotNull() & (p["id"] != "")

    attempts = (
        parse_responses(responses)
        .select(
            "crawl_id",
            "area_id",
            "included_type",
            "query_rank",
            "response_id",
            "usable",
            F.when(F.col("usable"), F.size(F.filter(F.coalesce("_places", F.array()), valid_id)))
            .otherwise(0)
            .alias("_hits"),
        )
        .dropDuplicates(["response_id"])
    )
    per_request = attempts.groupBy("crawl_id", "area_id", "included_type", "query_rank").agg(
        F.count_if(~F.col("usable")).alias("_failed"),
        F.max(F.col("usable").cast("int")).alias("_ok"),
        F.sum("_hits").alias("_hits"),
    )
    return per_request.groupBy("crawl_id", "area_id", "included_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("_failed").cast("long").alias("failed_attempts"),
        F.sum("_ok").cast("long").alias("usable_requests"),
        F.sum("_hits").cast("long").alias("hits"),
    )


def attempt_finds(responses: DataFrame) -> DataFrame:
    """Per attempt: its search, whether it is usable, the size of its places array and the distinct ids there."""
    ids = F.filter(F.transform("_places", lambda p: p["id"]), lambda i: i.isNotNull() & (i != ""))
    places = F.when(F.col("usable"), F.col("_places"))
    parsed = parse_responses(responses).withColumn("elements", F.coalesce(F.size(places), F.lit(0)))
    return parsed.select(
        "crawl_id", "query_rank", "area_id", "included_type", "usable", "elements", F.when(F.col("usable"), F.array_distinct(ids)).alias("place_ids")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the ingest queries return, over the tables
# registered as views under their own names; tests compare them with the
# DataFrame results.

RESPONSE_ELEMENTS_SQL = """
attempts AS (SELECT DISTINCT * FROM search_responses),
usable AS (
  SELECT * FROM attempts
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
elements AS (
  SELECT response_id, crawl_id, query_rank, neighborhood, crawled_at,
         unnest(json_extract(body, '$.places[*]')) AS p,
         unnest(range(len(json_extract(body, '$.places[*]')))) AS result_rank
  FROM usable)
"""

FLATTENED_PLACES_SQL = """
flat AS (
  SELECT response_id, query_rank, CAST(result_rank AS INTEGER) AS result_rank, crawl_id,
         p->>'$.id' AS place_id,
         coalesce(p->>'$.displayName.text', '') AS name,
         TRY_CAST(p->>'$.rating' AS DOUBLE) AS rating,
         TRY_CAST(p->>'$.userRatingCount' AS BIGINT) AS review_count,
         p->>'$.priceLevel' AS price_level,
         coalesce(p->>'$.websiteUri', '') AS website,
         coalesce(p->>'$.photos[0].name', '') AS photo_url,
         coalesce(p->>'$.formattedAddress', '') AS address,
         coalesce(json_extract_string(p, '$.types[*]'), CAST([] AS VARCHAR[])) AS types,
         coalesce(json_extract_string(p, '$.regularOpeningHours.weekdayDescriptions[*]'), CAST([] AS VARCHAR[])) AS hours,
         TRY_CAST(p->>'$.location.latitude' AS DOUBLE) AS lat,
         TRY_CAST(p->>'$.location.longitude' AS DOUBLE) AS lng,
         neighborhood, crawled_at AS ingested_at
  FROM elements
  WHERE p->>'$.id' IS NOT NULL AND p->>'$.id' <> '')
"""

SNAPSHOTS_SQL = """
snap AS (
  SELECT crawl_id, place_id, name, rating, review_count, price_level, website, photo_url, address,
         types, hours, lat, lng, neighborhood, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, place_id
                                     ORDER BY query_rank, result_rank, response_id) AS rn FROM flat)
  WHERE rn = 1)
"""

SEARCH_PLAN_SQL = """
SELECT a.area_id, t.type_id, a.neighborhood, t.included_type,
       'food in ' || a.neighborhood AS text_query, CAST(20 AS INTEGER) AS max_results,
       CAST(row_number() OVER (ORDER BY a.position, t.position, a.area_id, t.type_id) - 1 AS BIGINT) AS plan_rank
FROM search_areas a CROSS JOIN search_types t
"""

SCAN_RESPONSES_SQL = (
    "WITH"
    + RESPONSE_ELEMENTS_SQL
    + """
SELECT response_id, crawl_id, query_rank, neighborhood, CAST(result_rank AS INTEGER) AS result_rank,
       p->>'$.id' AS place_id, TRY_CAST(p->>'$.rating' AS DOUBLE) AS rating,
       TRY_CAST(p->>'$.userRatingCount' AS BIGINT) AS review_count
FROM elements
"""
)

FAILED_RESPONSES_SQL = """
SELECT DISTINCT response_id, crawl_id, query_rank, neighborhood, status, landed_at,
       CASE WHEN status <> 200 THEN 'http' ELSE 'parse' END AS reason
FROM search_responses
WHERE status <> 200 OR body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
"""

FLATTEN_PLACES_SQL = "WITH" + RESPONSE_ELEMENTS_SQL + "," + FLATTENED_PLACES_SQL + "SELECT * FROM flat"

CRAWL_SNAPSHOTS_SQL = (
    "WITH" + RESPONSE_ELEMENTS_SQL + "," + FLATTENED_PLACES_SQL + "," + SNAPSHOTS_SQL + "SELECT * FROM snap"
)

REDELIVERED_RESPONSES_SQL = """
SELECT response_id, any_value(crawl_id) AS crawl_id, any_value(query_rank) AS query_rank, count(*) AS copies
FROM search_responses GROUP BY response_id HAVING count(*) >= 2
"""

LATE_LANDED_CRAWLS_SQL = """
WITH c AS (
  SELECT crawl_id, count(DISTINCT response_id) AS attempts,
         min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM search_responses GROUP BY crawl_id)
SELECT c.crawl_id, c.attempts, c.first_landed_at, c.last_landed_at,
       EXISTS (SELECT 1 FROM c AS n WHERE n.crawl_id > c.crawl_id
               AND n.first_landed_at < c.last_landed_at) AS is_late
FROM c
"""

CONFLICTING_HITS_SQL = (
    "WITH"
    + RESPONSE_ELEMENTS_SQL
    + ","
    + FLATTENED_PLACES_SQL
    + """
SELECT crawl_id, place_id, count(*) AS sightings,
       count(DISTINCT {'n': name, 'r': rating, 'c': review_count, 'p': price_level, 'w': website,
                       'a': address, 't': types, 'h': hours, 'u': photo_url}) AS versions
FROM flat GROUP BY crawl_id, place_id
HAVING count(DISTINCT {'n': name, 'r': rating, 'c': review_count, 'p': price_level, 'w': website,
                       'a': address, 't': types, 'h': hours, 'u': photo_url}) >= 2
"""
)

NEIGHBORHOOD_LABEL_CHANGES_SQL = (
    "WITH"
    + RESPONSE_ELEMENTS_SQL
    + ","
    + FLATTENED_PLACES_SQL
    + ","
    + SNAPSHOTS_SQL
    + """,
seq AS (
  SELECT place_id, NULL::INTEGER AS crawl_id, neighborhood, 0 AS o FROM restaurant_current
  UNION ALL SELECT place_id, crawl_id, neighborhood, 1 AS o FROM snap),
lagged AS (
  SELECT *, lag(neighborhood) OVER w AS previous_neighborhood, lag(o) OVER w AS prev_o
  FROM seq WINDOW w AS (PARTITION BY place_id ORDER BY o, crawl_id))
SELECT crawl_id, place_id, previous_neighborhood, neighborhood FROM lagged
WHERE o = 1 AND prev_o IS NOT NULL AND neighborhood IS DISTINCT FROM previous_neighborhood
"""
)

STALE_PLACES_SQL = (
    "WITH"
    + RESPONSE_ELEMENTS_SQL
    + ","
    + FLATTENED_PLACES_SQL
    + """
SELECT place_id, name, neighborhood, ingested_at FROM restaurant_current
WHERE place_id NOT IN (SELECT place_id FROM flat)
"""
)

PLACE_APPEARANCES_SQL = (
    "WITH"
    + RESPONSE_ELEMENTS_SQL
    + ","
    + FLATTENED_PLACES_SQL
    + """
SELECT crawl_id, place_id, count(*) AS sightings, count(DISTINCT response_id) AS responses,
       count(DISTINCT neighborhood) AS labels
FROM flat GROUP BY crawl_id, place_id
"""
)

SEARCH_OUTCOMES_SQL = """
WITH attempts AS (
  SELECT DISTINCT response_id, crawl_id, area_id, included_type, query_rank,
         coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS usable,
         body
  FROM search_responses),
scored AS (
  SELECT *, coalesce(len(list_filter(json_extract_string(CASE WHEN usable THEN body END, '$.places[*].id'),
                                     lambda i: i IS NOT NULL AND i <> '')), 0) AS hits
  FROM attempts),
per_request AS (
  SELECT crawl_id, area_id, included_type, query_rank, count(*) FILTER (WHERE NOT usable) AS failed,
         max(CAST(usable AS INTEGER)) AS ok, sum(hits) AS hits
  FROM scored GROUP BY ALL)
SELECT crawl_id, area_id, included_type, count(*) AS requests, CAST(sum(failed) AS BIGINT) AS failed_attempts,
       CAST(sum(ok) AS BIGINT) AS usable_requests, CAST(sum(hits) AS BIGINT) AS hits
FROM per_request GROUP BY ALL
"""
