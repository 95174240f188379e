"""Change capture: single cases, the fingerprint law, and one-pass replay against crawl-by-crawl runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dinerank import schemas
from dinerank.config import LISTING_COLUMNS, TRACKED_FIELDS
from dinerank.operators import cdc, ingest
from dinerank.sources.tables import empty_table, read_table

RUN = dt.datetime(2026, 2, 1, 6)
BASE = ("P", "Name", 4.0, 10, "PRICE_LEVEL_MODERATE", "", "", "1 Main St", ["a", "b"], ["Monday: Closed"], 1.0, 2.0, "Here", RUN)


def _snapshot(spark, **changes):
    row = dict(zip(LISTING_COLUMNS, BASE))
    row.update(changes)
    df = spark.createDataFrame([tuple(row[c] for c in LISTING_COLUMNS)], schemas.RESTAURANT_CURRENT)
    return df.withColumn("crawl_id", F.lit(1))


def _events(spark, **changes):
    run_times = spark.createDataFrame([(1, RUN)], "crawl_id int, run_ts timestamp_ntz")
    state = cdc.state_rows(_snapshot(spark), run_times)
    return cdc.detect_changes(_snapshot(spark, **changes), state, run_times).collect()


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({}, []),
        ({"lat": 9.0, "lng": 9.0, "neighborhood": "Elsewhere"}, []),
        ({"types": ["b", "a"]}, ["UPDATE"]),
        ({"website": "https://example.invalid/"}, ["UPDATE"]),
        ({"rating": None}, ["UPDATE"]),
        ({"name": None}, ["UPDATE"]),
    ],
)
def test_single_changes(spark, changes, expected):
    events = _events(spark, **changes)
    assert [e["change_type"] for e in events] == expected
    for e in events:
        assert e["old_value"] is not None and e["new_value"] is not None


def test_website_change_keeps_rating(spark):
    (e,) = _events(spark, website="https://example.invalid/")
    assert (e["old_rating"], e["new_rating"]) == (4.0, 4.0)


def test_unknown_place_is_insert_with_no_old_image(spark):
    run_times = spark.createDataFrame([(1, RUN)], "crawl_id int, run_ts timestamp_ntz")
    (e,) = cdc.detect_changes(_snapshot(spark), empty_table(spark, "change_state"), run_times).collect()
    assert e["change_type"] == "INSERT" and e["old_value"] is None and e["detected_at"] == RUN


@pytest.mark.parametrize(
    "changes",
    [{"website": None}, {"types": ["b", "a"]}, {"rating": 4.1}, {"review_count": None}, {"hours": []}, {"name": "Name "}],
)
def test_fingerprint_changes_with_any_tracked_field(spark, changes):
    base = cdc.fingerprint_places(_snapshot(spark)).first()["fingerprint"]
    changed = cdc.fingerprint_places(_snapshot(spark, **changes)).first()["fingerprint"]
    assert base != changed and len(changed) == 32


def test_fingerprint_ignores_untracked_fields(spark):
    base = cdc.fingerprint_places(_snapshot(spark)).first()["fingerprint"]
    moved = cdc.fingerprint_places(_snapshot(spark, lat=0.0, neighborhood="X", ingested_at=RUN + dt.timedelta(days=1)))
    assert moved.first()["fingerprint"] == base


def test_state_after_all_crawls(spark, small):
    responses = read_table(spark, small, "search_responses")
    snapshots = ingest.crawl_snapshots(responses)
    state = cdc.upsert_change_state(read_table(spark, small, "change_state"), snapshots, ingest.crawl_run_times(responses))
    rows = state.collect()
    assert len({r["place_id"] for r in rows}) == len(rows)
    seen = {r["place_id"] for r in snapshots.select("place_id").collect()}
    old = {r["place_id"]: r for r in read_table(spark, small, "change_state").collect()}
    for r in rows:
        if r["place_id"] not in seen:
            assert r == old[r["place_id"]]
        else:
            assert len(r["hash"]) == 32
    assert set(TRACKED_FIELDS) <= set(state.columns)
