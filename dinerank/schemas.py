"""Explicit schemas for every stored table and for the search response body.

Tables are always read with these schemas so that a missing or retyped column
fails fast instead of being inferred differently on each run.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()
STRINGS = T.ArrayType(S)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SEARCH_AREAS = _struct(
    ("area_id", L), ("neighborhood", S), ("city", S), ("center_lat", D), ("center_lng", D), ("position", I)
)
SEARCH_TYPES = _struct(("type_id", I), ("included_type", S), ("position", I))
SEARCH_RESPONSES = _struct(
    ("response_id", L),
    ("crawl_id", I),
    ("crawled_at", TS),
    ("query_rank", L),
    ("area_id", L),
    ("neighborhood", S),
    ("included_type", S),
    ("text_query", S),
    ("landed_at", TS),
    ("status", I),
    ("body", S),
)
RESTAURANT_CURRENT = _struct(
    ("place_id", S),
    ("name", S),
    ("rating", D),
    ("review_count", L),
    ("price_level", S),
    ("website", S),
    ("photo_url", S),
    ("address", S),
    ("types", STRINGS),
    ("hours", STRINGS),
    ("lat", D),
    ("lng", D),
    ("neighborhood", S),
    ("ingested_at", TS),
)
CHANGE_STATE = _struct(
    ("place_id", S),
    ("hash", S),
    ("name", S),
    ("rating", D),
    ("review_count", L),
    ("price_level", S),
    ("website", S),
    ("address", S),
    ("types", STRINGS),
    ("hours", STRINGS),
    ("photo_url", S),
    ("last_seen", TS),
)
CHANGE_LOG = _struct(
    ("event_id", S), ("place_id", S), ("change_type", S), ("old_value", S), ("new_value", S), ("detected_at", TS)
)
PLACE_PHOTOS = _struct(("place_id", S), ("photo_resource_name", S), ("ingested_at", TS))

TABLES = {
    "search_areas": SEARCH_AREAS,
    "search_types": SEARCH_TYPES,
    "search_responses": SEARCH_RESPONSES,
    "restaurant_current": RESTAURANT_CURRENT,
    "change_state": CHANGE_STATE,
    "change_log": CHANGE_LOG,
    "place_photos": PLACE_PHOTOS,
}

# Body of one search response, as the value of one key. Scalar leaves are read as
# text and cast later, so a number written as a string, or a string where a number
# was expected, is no error. The corrupt-record column is set when anything in the
# body has another type than here.
CORRUPT_COLUMN = "_corrupt_body"
NESTED_FIELDS = {
    "displayName": _struct(("text", S)),
    "types": STRINGS,
    "location": _struct(("latitude", S), ("longitude", S)),
    "regularOpeningHours": _struct(("weekdayDescriptions", STRINGS)),
    "photos": T.ArrayType(_struct(("name", S))),
}
PLACE_FIELDS = (
    "id",
    "displayName",
    "rating",
    "userRatingCount",
    "priceLevel",
    "formattedAddress",
    "types",
    "location",
    "regularOpeningHours",
    "photos",
    "websiteUri",
)
PLACE = _struct(*((f, NESTED_FIELDS.get(f, S)) for f in PLACE_FIELDS))
RESPONSE_BODY = _struct(("body", _struct(("places", T.ArrayType(PLACE)))), (CORRUPT_COLUMN, S))
# The same with everything below the body's keys as JSON text, to be decoded bit by bit.
PLACE_TEXTS = _struct(*((f, S) for f in PLACE_FIELDS))
BODY_TEXTS = _struct(("body", _struct(("places", S))), (CORRUPT_COLUMN, S))

# The nine tracked fields as typed values, in their table order.
TRACKED_TYPES = {
    "name": S,
    "rating": D,
    "review_count": L,
    "price_level": S,
    "website": S,
    "address": S,
    "types": STRINGS,
    "hours": STRINGS,
    "photo_url": S,
}
