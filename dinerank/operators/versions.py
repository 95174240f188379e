"""Dated versions of every place, read out of the change log.

Each logged INSERT or UPDATE begins a version of the place's listing, which holds until the place's
next event. A DELETE only ends one. So at most one version of a place holds at any moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerank.config import TRACKED_FIELDS
from dinerank.operators.cdc import decoded_image

_VERSION_TYPES = ("INSERT", "UPDATE", "DELETE")


def place_versions(log: DataFrame) -> DataFrame:
    """Per place and event that began one, the version's span and its nine tracked fields.

    Events logged twice count once: of a place's events at one instant, the smallest id counts. The
    newest version has no end, unless the place was deleted. A NULL image, missing key or JSON null
    gives NULL.

    A place's events meet in one task, one per run that changed it. Images are decoded after that, so
    doubled ones are not, and only the counting row's image is kept while events are reduced.
    """
    counted = log.filter(F.col("change_type").isin(*_VERSION_TYPES))
    events = counted.groupBy("place_id", "detected_at").agg(F.min_by(F.struct("change_type", "new_value"), "event_id").alias("event"))
    following = Window.partitionBy("place_id").orderBy("detected_at")
    spans = events.withColumn("valid_to", F.lead("detected_at").over(following)).filter("event.change_type != 'DELETE'")
    values = [F.col(f"value.{f}").alias(f) for f in TRACKED_FIELDS]
    decoded = spans.select("place_id", F.col("detected_at").alias("valid_from"), "valid_to", F.struct(*decoded_image(F.col("event.new_value"), "")).alias("value"))
    return decoded.select("place_id", "valid_from", "valid_to", *values).withColumn("review_count", F.col("review_count").cast("long"))


def holds_at(moment: Column) -> Column:
    """Whether a version holds at a moment: from its first instant up to, not including, its end."""
    return (F.col("valid_from") <= moment) & F.coalesce(moment < F.col("valid_to"), F.lit(True))


def listings_at(versions: DataFrame, moments: DataFrame) -> DataFrame:
    """Rows of (place_id, moment), each with the listing as it stood then; NULLs where no version held.

    An as-of join: moments and versions of a place form one sequence in time, and each moment takes
    the last version before it. So a place with many of both never pairs them.
    """
    fields = ["valid_from", "valid_to", *TRACKED_FIELDS]
    asked = moments.select("place_id", F.col("moment").alias("at"), F.lit(1).alias("asked"), F.lit(None).cast(versions.select(F.struct(*fields).alias("v")).schema["v"].dataType).alias("version"))
    known = versions.select("place_id", F.col("valid_from").alias("at"), F.lit(0).alias("asked"), F.struct(*fields).alias("version"))
    before = Window.partitionBy("place_id").orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = asked.unionByName(known).withColumn("last", F.last("version", ignorenulls=True).over(before)).filter("asked = 1")
    held = F.coalesce(F.col("at") < F.col("last.valid_to"), F.col("last").isNotNull())
    return found.select("place_id", F.col("at").alias("moment"), *(F.when(held, F.col(f"last.{f}")).alias(f) for f in fields))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _text(field: str) -> str:
    return f"new_value->>'$.{field}' AS {field}"


def _list(field: str) -> str:
    return (
        f"json_extract_string(CASE WHEN json_type(new_value, '$.{field}') = 'VARCHAR' "
        f"THEN CAST(new_value->>'$.{field}' AS JSON) ELSE new_value->'$.{field}' END, '$[*]') AS {field}"
    )


PLACE_VERSIONS_SQL = f"""
WITH events AS (
  SELECT * FROM change_log WHERE change_type IN ('INSERT', 'UPDATE', 'DELETE')
  QUALIFY row_number() OVER (PARTITION BY place_id, detected_at ORDER BY event_id) = 1),
spans AS (SELECT *, lead(detected_at) OVER (PARTITION BY place_id ORDER BY detected_at) AS valid_to FROM events)
SELECT place_id, detected_at AS valid_from, valid_to, {_text("name")},
       TRY_CAST(new_value->>'$.rating' AS DOUBLE) AS rating,
       CAST(TRY_CAST(new_value->>'$.review_count' AS DOUBLE) AS BIGINT) AS review_count,
       {_text("price_level")}, {_text("website")}, {_text("address")}, {_list("types")}, {_list("hours")}, {_text("photo_url")}
FROM spans WHERE change_type <> 'DELETE'
"""
