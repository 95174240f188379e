"""Data-quality assertions: not-null, unique and accepted-values checks.

Each check is a single aggregate over its table, so a table is scanned once
per check family, not once per column.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.config import CHANGE_TYPES, PRICE_TIERS

REPORT_COLUMNS = ("model", "column_name", "test", "failures", "passed")


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, null_rows, passed) for each column, from one aggregate."""
    columns = columns or df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])).alias("_s")
    ).select("_s.column_name", "_s.null_rows")
    return stacked.withColumn("passed", F.col("null_rows") == 0)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """(repeated_values, rows_involved): distinct non-NULL values on two or more rows."""
    per_value = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.filter(F.col("_n") >= 2).agg(
        F.count(F.lit(1)).alias("repeated_values"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_involved")
    )


def unique_check(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table for its first (key) column."""
    rows = [
        repeated_values(df, df.columns[0]).select(
            F.lit(name).alias("table_name"), F.lit(df.columns[0]).alias("column_name"), "repeated_values", "rows_involved"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, rows).withColumn("passed", F.col("repeated_values") == 0)


def values_outside(df: DataFrame, column: str, allowed: list[str]) -> DataFrame:
    """(value, rows) for each distinct non-NULL value not in ``allowed`` (exact match)."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def accepted_values_check(log: DataFrame, current: DataFrame) -> DataFrame:
    """Values outside the change-type and raw price-level sets."""
    checks = [
        ("change_log", "change_type", log, list(CHANGE_TYPES)),
        ("restaurant_current", "price_level", current, list(PRICE_TIERS)),
    ]
    return reduce(
        DataFrame.unionByName,
        [
            values_outside(df, col, allowed).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "rows"
            )
            for table, col, df, allowed in checks
        ],
    )


@dataclass(frozen=True)
class ModelChecks:
    """What must hold for one model: columns without NULLs, a key without repeats, and a column's accepted values."""

    not_null: tuple[str, ...]
    key: str
    accepted: tuple[str, tuple[str, ...]] | None = None


MODEL_CHECKS = {
    "staged_restaurants": ModelChecks(("place_id", "name", "rating", "review_count", "neighborhood"), "place_id"),
    "staged_change_events": ModelChecks(("event_id", "place_id", "change_type", "detected_at"), "event_id", ("change_type", CHANGE_TYPES)),
    "restaurant_scores": ModelChecks(
        ("place_id", "rating_score", "popularity_score", "velocity_score", "hidden_gem_score", "newcomer_score"), "place_id"
    ),
}


class ChecksFailed(RuntimeError):
    """Records violate a check, and the run was told to fail then."""


def _counted(model: str, df: DataFrame, checks: ModelChecks) -> DataFrame:
    """Failures per check of one model, from one aggregate over it plus one for its key."""
    row = lambda column, test, failures: (F.lit(model).alias("model"), column.alias("column_name"), F.lit(test).alias("test"), failures.alias("failures"))
    parts = [
        null_counts(df, list(checks.not_null)).select(*row(F.col("column_name"), "not_null", F.col("null_rows"))),
        repeated_values(df, checks.key).select(*row(F.lit(checks.key), "unique", F.col("repeated_values"))),
    ]
    if checks.accepted:
        column, allowed = checks.accepted
        parts.append(values_outside(df, column, list(allowed)).agg(F.count("*").alias("n")).select(*row(F.lit(column), "accepted_values", F.col("n"))))
    return reduce(DataFrame.unionByName, parts)


def quality_report(**models: DataFrame) -> DataFrame:
    """The 19 assertions over the staged models and the mart, one row per check."""
    report = reduce(DataFrame.unionByName, [_counted(name, models[name], checks) for name, checks in MODEL_CHECKS.items()])
    return report.withColumn("failures", F.col("failures").cast("long")).withColumn("passed", F.col("failures") == 0)


def _violating(model: str, df: DataFrame, checks: ModelChecks) -> DataFrame:
    """The records, or values, of one model that violate a check."""
    key = F.col(checks.key).cast("string")
    row = lambda column, test, record: F.struct(F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test"), record.cast("string").alias("record_key"))
    missing = [F.when(F.col(c).isNull(), row(c, "not_null", key)) for c in checks.not_null]
    repeated = df.filter(F.col(checks.key).isNotNull()).groupBy(checks.key).count().filter("count > 1")
    parts = [df.select(F.explode(F.array_compact(F.array(*missing))).alias("v")), repeated.select(row(checks.key, "unique", key).alias("v"))]
    if checks.accepted:
        column, allowed = checks.accepted
        parts.append(values_outside(df, column, list(allowed)).select(row(column, "accepted_values", F.col("value")).alias("v")))
    return reduce(DataFrame.unionByName, parts).select("v.*")


def violations(**models: DataFrame) -> DataFrame:
    """One row per record with a NULL where none may be, and per repeated or unaccepted value.

    Per check, these are as many rows as its failures in :func:`quality_report`.
    """
    return reduce(DataFrame.unionByName, [_violating(name, models[name], checks) for name, checks in MODEL_CHECKS.items()])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CURRENT_COLUMNS = (
    "place_id", "name", "rating", "review_count", "price_level", "website", "photo_url", "address",
    "types", "hours", "lat", "lng", "neighborhood", "ingested_at",
)

NOT_NULL_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM restaurant_current"
    for c in _CURRENT_COLUMNS
)

_KEYS = (
    ("search_areas", "area_id"),
    ("search_types", "type_id"),
    ("search_responses", "response_id"),
    ("restaurant_current", "place_id"),
    ("change_state", "place_id"),
    ("change_log", "event_id"),
    ("place_photos", "place_id"),
)

UNIQUE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS repeated_values, "
    f"CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_involved, count(*) = 0 AS passed "
    f"FROM (SELECT {c}, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) >= 2)"
    for t, c in _KEYS
)

ACCEPTED_VALUES_CHECK_SQL = """
SELECT 'change_log' AS table_name, 'change_type' AS column_name, change_type AS value, count(*) AS rows
FROM change_log WHERE change_type IS NOT NULL AND change_type NOT IN ('INSERT', 'UPDATE') GROUP BY change_type
UNION ALL
SELECT 'restaurant_current', 'price_level', price_level, count(*) FROM restaurant_current
WHERE price_level IS NOT NULL AND price_level NOT IN
  ('PRICE_LEVEL_INEXPENSIVE', 'PRICE_LEVEL_MODERATE', 'PRICE_LEVEL_EXPENSIVE', 'PRICE_LEVEL_VERY_EXPENSIVE')
GROUP BY price_level
"""


def _report_rows(model: str, relation: str, not_null: list[str], unique: str) -> list[str]:
    rows = [
        f"SELECT '{model}' AS model, '{c}' AS column_name, 'not_null' AS test, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {relation}"
        for c in not_null
    ]
    rows.append(
        f"SELECT '{model}', '{unique}', 'unique', count(*) FROM "
        f"(SELECT {unique} FROM {relation} WHERE {unique} IS NOT NULL GROUP BY {unique} HAVING count(*) >= 2)"
    )
    return rows




def _violating_rows(model: str, relation: str, not_null: list[str], key: str) -> str:
    missing = [f"SELECT '{model}' AS model, '{c}' AS column_name, 'not_null' AS test, {key} AS record_key FROM {relation} WHERE {c} IS NULL" for c in not_null]
    return "\nUNION ALL ".join([*missing, f"SELECT '{model}', '{key}', 'unique', {key} FROM {relation} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"])


VIOLATIONS_SELECT_SQL = "\nUNION ALL ".join(
    [
        _violating_rows("staged_restaurants", "staged", ["place_id", "name", "rating", "review_count", "neighborhood"], "place_id"),
        _violating_rows("staged_change_events", "staged_events", ["event_id", "place_id", "change_type", "detected_at"], "event_id"),
        _violating_rows(
            "restaurant_scores", "mart", ["place_id", "rating_score", "popularity_score", "velocity_score", "hidden_gem_score", "newcomer_score"], "place_id"
        ),
    ]
)

QUALITY_REPORT_SELECT_SQL = (
    "SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (\n"
    + "\nUNION ALL\n".join(
        _report_rows("staged_restaurants", "staged", ["place_id", "name", "rating", "review_count", "neighborhood"], "place_id")
        + _report_rows("staged_change_events", "staged_events", ["event_id", "place_id", "change_type", "detected_at"], "event_id")
        + [
            "SELECT 'staged_change_events', 'change_type', 'accepted_values', count(DISTINCT change_type) "
            "FROM staged_events WHERE change_type IS NOT NULL AND change_type NOT IN ('INSERT', 'UPDATE')"
        ]
        + _report_rows(
            "restaurant_scores",
            "mart",
            ["place_id", "rating_score", "popularity_score", "velocity_score", "hidden_gem_score", "newcomer_score"],
            "place_id",
        )
    )
    + ")"
)
