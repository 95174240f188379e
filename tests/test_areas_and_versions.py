"""Nearest areas and dated versions against brute force."""

import datetime as dt
import json
import math
import random

from dinerank import schemas
from dinerank.operators.areas import EARTH_KM, nearest_areas
from dinerank.operators.versions import holds_at, listings_at, place_versions


def km(a, b):
    """Distance by unit vectors."""
    point = lambda lat, lng: (math.cos(math.radians(lat)) * math.cos(math.radians(lng)), math.cos(math.radians(lat)) * math.sin(math.radians(lng)), math.sin(math.radians(lat)))
    return 2 * EARTH_KM * math.asin(min(1, math.dist(point(*a), point(*b)) / 2))


def test_nearest_areas_anywhere(spark):
    rng = random.Random(1)
    spot = lambda: (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
    near = lambda lat, lng, d: (max(-90, min(90, lat + rng.gauss(0, d))), (lng + rng.gauss(0, d) + 180) % 360 - 180)
    centres = [(90.0, 0.0), (-89.9, 10.0), (0.0, 180.0), (0.0, -179.9), (37.77, -122.42), (37.77, -122.42)]
    centres += [spot() for _ in range(15)] + [near(37.77, -122.42, 0.05) for _ in range(40)]
    places = [(90.0, 77.0), (-90.0, 0.0), (0.0, -180.0), (0.0, 179.99), (37.77, -122.42)]
    places += [spot() for _ in range(150)] + [near(37.77, -122.42, d) for d in (0.001, 0.05, 1, 10) for _ in range(40)]
    strange = [(None, 1.0), (1.0, None), (float("nan"), 1.0), (91.0, 0.0), (0.0, -180.5)]
    areas = [(k, f" Área {k}", "c", *c, 100 - k) for k, c in enumerate(centres)] + [(900 + k, "odd", "c", *c, 0) for k, c in enumerate(strange[2:])]
    rows = [{"place_id": str(k), "neighborhood": f"ÁREA {k % 9}\t", "lat": lat, "lng": lng} for k, (lat, lng) in enumerate(places + strange)]
    frame = spark.createDataFrame([tuple(r.get(c) for c in schemas.RESTAURANT_CURRENT.fieldNames()) for r in rows], schemas.RESTAURANT_CURRENT)
    found = {r["place_id"]: r for r in nearest_areas(frame, spark.createDataFrame(areas, schemas.SEARCH_AREAS)).collect()}
    for k, place in enumerate(places):
        r, distances = found[str(k)], [km(place, c) for c in centres]
        assert abs(r["distance_km"] - min(distances)) < 1e-4
        assert distances[r["nearest_area_id"]] < min(distances) + 1e-4
        assert r["label_agrees"] == (r["nearest_area_id"] == k % 9)
    assert found["4"]["nearest_area_id"] == 5  # of two areas with one centre, the one searched first
    assert all(tuple(found[str(len(places) + k)])[2:] == (None,) * 4 for k in range(len(strange)))


def test_versions_and_listings(spark):
    rng = random.Random(2)
    at = lambda day: dt.datetime(2026, 1, 1) + dt.timedelta(days=day)
    log = []
    for n in range(300):
        image = {"name": f"n{n}", "rating": rng.choice([4, 4.5, None]), "types": rng.choice([["a"], '["b","c"]', "[]"])}
        kind = rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE", "update"])
        log.append((f"e{rng.randrange(10**9)}", f"p{rng.randrange(12)}", kind, None, None if kind == "DELETE" else json.dumps(image), at(rng.randrange(30))))
    frame = spark.createDataFrame(log, schemas.CHANGE_LOG)
    versions = place_versions(frame).cache()
    moments = [(f"p{p}", at(day)) for p in range(14) for day in range(-1, 32)]
    listed = {(r["place_id"], r["moment"]): r for r in listings_at(versions, spark.createDataFrame(moments, "place_id string, moment timestamp_ntz")).collect()}
    spans = versions.collect()
    for place, moment in moments:
        events = {}
        for event, p, kind, _, image, when in sorted(log, reverse=True):
            if p == place and when <= moment and kind != "update":
                events[when] = (kind, image)  # the smallest id comes last
        kind, image = events[max(events)] if events else ("DELETE", None)
        want = None if kind == "DELETE" else json.loads(image)["name"]
        assert listed[place, moment]["name"] == want
        holding = [s for s in spans if s["place_id"] == place and s["valid_from"] <= moment and (s["valid_to"] is None or moment < s["valid_to"])]
        assert [s["name"] for s in holding] == [want] * (want is not None)
    assert {tuple(s["types"]) for s in spans} == {("a",), ("b", "c"), ()}
    assert versions.filter(holds_at(versions["valid_from"])).count() == len(spans)
