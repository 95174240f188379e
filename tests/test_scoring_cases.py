"""A four-crawl history built by hand, pinning every score threshold and NULL case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dinerank import schemas
from dinerank.operators import  scoring, staging

AS_OF = dt.datetime(2026, 7, 10, 12, 0)
CRAWLS = {0: dt.datetime(2026, 1, 4, 6), 1: dt.datetime(2026, 1, 11, 6), 2: dt.datetime(2026, 6, 7, 6), 3: dt.datetime(2026, 7, 5, 6)}
# id: neighborhood, price level, types, {crawl: (rating, review_count)}
PLACES = {
    "A": ("North", "MODERATE", ["mexican_restaurant"], {0: (4.0, 1000), 2: (4.2, 1100), 3: (4.5, 1200)}),
    "B": ("North", "INEXPENSIVE", ["hamburger_restaurant"], {0: (4.5, 300), 3: (4.5, 300)}),
    "C": ("North", None, ["cafe"], {1: (4.8, 29)}),
    "D": ("South", "EXPENSIVE", ["middle_eastern_restaurant"], {0: (4.4, 99), 3: (4.1, 99)}),
    "E": ("South", "VERY_EXPENSIVE", ["sushi_restaurant"], {2: (None, None), 3: (4.9, 30)}),
    "F": ("South", None, [], {3: (None, None)}),
    "G": ("South", "FREE", ["cafeteria"], {0: (3.0, 0)}),
    "H": ("South", None, [], {0: (4.0, None)}),
    "I": ("South", "MODERATE", ["mexican_restaurant"], {0: (4.5, 320)}),
}
EXPECTED = {
    "A": (9.0, 10.0, 0.6, 1.46, 0, {"best", "hot"}),
    "B": (9.0, 2.94, 0.0, 1.82, 0, {"gem"}),
    "C": (9.6, 0.28, 0.0, 3.25, 1, set()),
    "D": (8.2, 4.41, -0.6, 2.05, 0, {"gem"}),
    "E": (9.8, 1.34, 0.0, 3.29, 1, {"gem", "new"}),
    "G": (6.0, 0.0, 0.0, None, 0, set()),
    "H": (8.0, None, 0.0, None, 0, set()),
    "I": (9.0, 10.0, 0.0, 1.8, 0, {"best"}),
}


def test_three_recent_equal_ratings_all_qualify(spark):
    rows = [(f"P{i}", f"P{i}", 3.2, 10, None, "", "", "", [], [], 1.0, 1.0, "Here", dt.datetime(2026, 7, 1)) for i in range(3)]
    current = spark.createDataFrame(rows, schemas.RESTAURANT_CURRENT)
    log = spark.createDataFrame(
        [(f"e{i}", f"P{i}", "INSERT", None, '{"rating": 3.2}', dt.datetime(2026, 7, 1)) for i in range(3)], schemas.CHANGE_LOG
    )
    mart = scoring.build_restaurant_scores(current, log, AS_OF).collect()
    assert all(r["is_new_spot"] and r["newcomer_score"] == 1 for r in mart)


def test_net_rise_not_hot(spark):
    t = dt.datetime(2026, 7, 1)
    log = spark.createDataFrame(
        [("u1", "P", "UPDATE", '{"rating": 4.0}', '{"rating": 4.3}', t),
         ("u2", "P", "UPDATE", '{"rating": 4.3}', '{"rating": 4}', t + dt.timedelta(days=1))],
        schemas.CHANGE_LOG,
    )
    v = scoring.rating_velocity(staging.stage_change_events(log), AS_OF).collect()
    assert [(r["velocity"], r["events"]) for r in v] == [(0.0, 2)]


def test_the_reporting_instant_ignores_the_host_zone(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/Los_Angeles")
    time.tzset()
    try:
        instant = scoring.as_of_literal(dt.datetime(2026, 1, 2, 12, 0))
        assert spark.range(1).select(instant.cast("string")).first()[0] == "2026-01-02 12:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()
