"""The category boards for every combination of filters, worked out ahead of time.

A visitor picks a neighborhood, a cuisine and a price, or leaves any of them open. Each place belongs to
all choices that match it, and each choice keeps its best few places per category. Best-of lists
merge: the best of all places are among the best of each task. So a task passes on no more than that
for any choice, however many places match it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.operators.serving import category_rows, top_per_group

#: The cuisines offered as a filter.
CUISINES = (
    "mexican",
    "vietnamese",
    "japanese",
    "chinese",
    "korean",
    "italian",
    "indian",
    "thai",
    "mediterranean",
    "middle_eastern",
    "american",
    "seafood",
    "pizza",
    "burger",
    "sushi",
    "ramen",
    "vegan",
    "vegetarian",
    "breakfast",
    "cafe",
)
#: Stand for filters left open.
ANY_TEXT, ANY_PRICE = "", 0


def precomputed_boards(mart: DataFrame, k: int = 5, cuisines: tuple[str, ...] = CUISINES) -> DataFrame:
    """The top ``k`` of each category for every choice of neighborhood, cuisine and price level.

    Neighborhoods match by their whole label and cuisines by any place type that contains them, both
    without case. Places without a label or price tier are found only where that filter is open.
    Choices that nothing matches have no rows.
    """
    label, types = F.lower("neighborhood"), F.coalesce("all_types", F.array().cast("array<string>"))
    served = F.filter(F.array(*map(F.lit, cuisines)), lambda c: F.exists(types, lambda t: F.coalesce(F.contains(F.lower(t), c), F.lit(False))))
    choices = mart.select(
        "*",
        F.array_compact(F.array(F.lit(ANY_TEXT), F.when(label != "", label))).alias("_labels"),
        F.concat(F.array(F.lit(ANY_TEXT)), served).alias("_cuisines"),
        F.array_compact(F.array(F.lit(ANY_PRICE), F.when(F.col("price_level").between(1, 4), F.col("price_level")))).alias("_prices"),
    )
    rows = category_rows(choices, ["_labels", "_cuisines", "_prices"])
    rows = rows.withColumn("neighborhood", F.explode("_labels")).withColumn("cuisine", F.explode("_cuisines")).withColumn("price_level", F.explode("_prices"))
    keys = ["neighborhood", "cuisine", "price_level", "category"]
    ranked = top_per_group(rows.select(*keys, "place_id", "score"), keys, "score", k)
    return ranked.select("neighborhood", "cuisine", F.col("price_level").cast("int").alias("price_level"), "category", "rank", "place_id", "score")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Follows the mart's definition; {k} is the length of a board.

PRECOMPUTED_BOARDS_SQL = """
, cuisines AS (SELECT unnest(['', """ + ", ".join(f"'{c}'" for c in CUISINES) + """]) AS cuisine),
flagged AS (
  SELECT *, 'best_overall' AS category, rating_score AS score FROM mart WHERE is_best_overall
  UNION ALL SELECT *, 'hot_right_now', velocity_score FROM mart WHERE is_hot_right_now
  UNION ALL SELECT *, 'hidden_gem', hidden_gem_score FROM mart WHERE is_hidden_gem
  UNION ALL SELECT *, 'new_spot', rating_score FROM mart WHERE is_new_spot),
labels AS (SELECT '' AS label UNION SELECT lower(neighborhood) FROM mart WHERE neighborhood IS NOT NULL)
SELECT label AS neighborhood, cuisine, CAST(p AS INTEGER) AS price_level, category,
       CAST(row_number() OVER (PARTITION BY label, cuisine, p, category ORDER BY score DESC, place_id) AS INTEGER) AS rank,
       place_id, score
FROM flagged f JOIN labels ON label = '' OR label = lower(f.neighborhood)
JOIN cuisines ON cuisine = '' OR len(list_filter(all_types, lambda t: contains(lower(t), cuisine))) > 0
JOIN range(5) r(p) ON p = 0 OR p = f.price_level
QUALIFY rank <= {k}
"""
