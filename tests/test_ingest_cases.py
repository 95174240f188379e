"""Hand-built landed responses: failures, empty and cut-off bodies, missing fields, first-wins."""

import datetime as dt

import pytest

from dinerank import schemas
from dinerank.operators import ingest, reports
from dinerank.plans.refresh import photo_rows

T0 = dt.datetime(2026, 1, 4, 6, 0)

# Made-up search responses for the test: two good bodies, a server error, an
# empty result and a body cut off mid-text.
BODIES = [
    (0, "North", 200, '{"places":[{"id":"a","displayName":{"text":"Café A"},"rating":4,'
     '"photos":[{"name":"p1"},{"name":"p2"}]},{"rating":5},{"id":""}]}'),
    (1, "South", 200, '{"places":[{"id":"a","rating":1.0},{"id":"b","photos":[]},{"id":"c"}]}'),
    (2, "East", 500, None),
    (3, "West", 200, "{}"),
    (4, "Bay", 200, '{"places": ['),
]


@pytest.fixture(scope="module")
def responses(spark):
    rows = [
        (rank, 7, T0 + dt.timedelta(seconds=rank), rank, 1, hood, "restaurant", f"food in {hood}",
         T0 + dt.timedelta(hours=1), status, body)
        for rank, hood, status, body in BODIES
    ]
    # One exact re-delivery of the first attempt.
    rows.append(rows[0])
    return spark.createDataFrame(rows, schemas.SEARCH_RESPONSES)


def test_snapshot_first_sighting_and_defaults(responses):
    snap = {r["place_id"]: r for r in ingest.crawl_snapshots(responses).collect()}
    assert sorted(snap) == ["a", "b", "c"]
    a = snap["a"]
    assert (a["neighborhood"], a["rating"], a["photo_url"], a["name"]) == ("North", 4.0, "p1", "Café A")
    for pid in ("b", "c"):
        r = snap[pid]
        assert r["neighborhood"] == "South"
        assert (r["name"], r["website"], r["photo_url"], r["address"]) == ("", "", "", "")
        assert (r["types"], r["hours"]) == ([], [])
        assert r["rating"] is None and r["review_count"] is None and r["price_level"] is None


def test_error_table_and_photos(responses):
    failed = {r["query_rank"]: r["reason"] for r in ingest.failed_responses(responses).collect()}
    assert failed == {2: "http", 4: "parse"}
    photos = photo_rows(ingest.crawl_snapshots(responses)).collect()
    assert [(p["place_id"], p["photo_resource_name"]) for p in photos] == [("a", "p1")]


def test_scan_keeps_positions_and_counts_copies_once(responses):
    scanned = ingest.scan_responses(responses).collect()
    assert len(scanned) == 6
    assert {(r["query_rank"], r["result_rank"], r["place_id"]) for r in scanned if r["query_rank"] == 0} == {
        (0, 0, "a"), (0, 1, None), (0, 2, "")
    }
    assert ingest.flatten_places(responses).count() == 4
    assert [r["copies"] for r in ingest.redelivered_responses(responses).collect()] == [2]


def test_a_mistyped_field_costs_only_itself(spark):
    # Made-up bodies: types as text, a name as a number, a body in single quotes, text after a body, and no objects.
    bodies = ['{"places":[{"id":"a","types":"bar","rating":4},{"id":"b","displayName":7,"types":["bar"]}]}', "{'places':[{'id':'c'}]}", '{"places":[{"id":"d"}]} more', "", "[]", "7", "null"]
    rows = [(k, 7, T0, k, 1, "North", "restaurant", "food", T0, 200, body) for k, body in enumerate(bodies)]
    landed = spark.createDataFrame(rows, schemas.SEARCH_RESPONSES)
    found = {r["place_id"]: (r["name"], r["types"], r["rating"]) for r in ingest.crawl_snapshots(landed).collect()}
    assert found == {"a": ("", [], 4.0), "b": ("", ["bar"], None)}
    assert {r["query_rank"]: r["reason"] for r in ingest.failed_responses(landed).collect()} == dict.fromkeys(range(1, 7), "parse")


def test_snapshots_parse_each_body_once(responses):
    plan = ingest.crawl_snapshots(responses)._jdf.queryExecution().optimizedPlan().toString()
    body = "from_json(StructField(body,StructType(StructField(places,"
    # Once with types; once as texts, behind the condition that the first parse found another type.
    assert (plan.count(body), plan.count(body + "ArrayType"), plan.count(body + "StringType")) == (2, 1, 1)
    assert plan.index("CASE WHEN") < plan.index(body + "StringType")


def test_a_body_is_usable_exactly_if_it_is_one_object(spark):
    # Made-up bodies: places that are no objects, then text after an object that only fits some wrappings.
    usable = ['{"places":[{"id":"a"},"junk",{"id":"b"},null,5]}', '{"places":"x"}', ' {"places":null} ', '{"other":1}']
    unusable = ['{"places":[{"id":"c"}]},"k":1', '{"places":[{"id":"d"}]}} x', '{"places":[{"id":"e"}]}],[1', '{"places":[{"id":"f"}]}{}', '"x"', '{"places":[{"id":"g"}}']
    rows = [(k, 7, T0, k, 1, "North", "restaurant", "food", T0, 200, body) for k, body in enumerate(usable + unusable)]
    landed = spark.createDataFrame(rows, schemas.SEARCH_RESPONSES)
    found = {(r["response_id"], r["result_rank"], r["place_id"]) for r in ingest.scan_responses(landed).collect()}
    assert found == {(0, 0, "a"), (0, 1, None), (0, 2, "b"), (0, 3, None), (0, 4, None)}
    assert {r["response_id"] for r in ingest.failed_responses(landed).collect()} == set(range(len(usable), len(rows)))


def test_retry_latency(spark):
    # Made-up attempts (request, second sent, second landed, status): two recovered requests, one lost and one fine.
    attempts = [(0, 0, 1, 503), (0, 10, 12, 200), (1, 1, 2, 429), (1, 5, 6, 500), (1, 20, 21, 200), (2, 3, 4, 403), (3, 4, 5, 200)]
    at = lambda s: T0 + dt.timedelta(seconds=s)
    rows = [(k, 7, at(sent), rank, 1, "North", "restaurant", "food", at(landed), status, "{}") for k, (rank, sent, landed, status) in enumerate(attempts)]
    rows += [rows[1], (9, 8, at(0), 0, 1, "North", "restaurant", "food", at(1), 200, "{}")]
    found = {tuple(r) for r in reports.retry_latency(spark.createDataFrame(rows, schemas.SEARCH_RESPONSES)).collect()}
    assert found == {(7, 3, 2, 16.0, 20.0, 2.5, 3), (8, 0, 0, None, None, None, None)}
