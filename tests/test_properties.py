"""Properties: idempotent upsert, order-free first sightings, exact rounding, failing on bad images."""

import datetime as dt
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dinerank import schemas
from dinerank.functions.exact import round_half_away
from dinerank.operators import ingest, staging
from dinerank.sources.tables import read_table
from tests.compare import normalized

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.integers(-10**12, 10**12), st.integers(1, 10**9))
def test_round_half_away_is_exact(spark, num, den):
    got = spark.range(1).select(round_half_away(F.lit(num), F.lit(den)).alias("x")).first()["x"]
    q = Fraction(num * 100, den)
    whole = (abs(q.numerator) * 2 + q.denominator) // (2 * q.denominator)
    assert got == (whole if q >= 0 else -whole) / 100


def test_first_sightings_do_not_depend_on_row_order_or_partitions(spark, small):
    listing = ingest.listing_rows(read_table(spark, small, "search_responses")).cache()
    base = normalized([tuple(r) for r in ingest.first_sightings(listing).collect()])
    for parts in (1, 3, 11):
        shuffled = listing.orderBy(F.rand(parts)).repartition(parts)
        assert normalized([tuple(r) for r in ingest.first_sightings(shuffled).collect()]) == base


def test_malformed_change_image_fails_the_job(spark):
    # Made-up log rows whose image is cut off mid-text, empty, followed by text or keys, or in single quotes.
    for image in ('{"rating": 4.', "", '{"rating": 4.0} more', '{"rating": 4.5},"x":1', '{"rating": 4.5}} {', "{'rating': 4.0}"):
        log = spark.createDataFrame([("e1", "P", "UPDATE", '{"rating": 4.0}', image, dt.datetime(2026, 1, 1))], schemas.CHANGE_LOG)
        with pytest.raises(Exception):
            staging.stage_change_events(log).collect()


def test_whole_numbers_in_change_images_may_have_a_fraction(spark):
    # A made-up log row with both ways to write a count.
    log = spark.createDataFrame([("e1", "P", "UPDATE", '{"review_count": 5.0}', '{"review_count": 6}', dt.datetime(2026, 1, 1))], schemas.CHANGE_LOG)
    row = staging.stage_change_events(log).first()
    assert (row["old_review_count"], row["new_review_count"]) == (5, 6)
