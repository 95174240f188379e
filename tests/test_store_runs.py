"""Weekly runs on the versioned store: idempotent reruns, stop-and-retry, and catch-up
equal to the one-pass computation."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from dinerank.operators import cdc, history, ingest, scoring
from dinerank.plans import refresh
from dinerank.plans.store import Head, Ingested, Store
from dinerank.session import shared_folder
from dinerank.sources.tables import read_table
from tests.compare import normalized

AS_OF = dt.datetime(2026, 3, 25, 12, 0)


def _store(spark, folder):
    return Store(spark, folder, os.path.join(shared_folder(spark), f"test-store-{uuid.uuid4().hex[:8]}"))


def _rows(df, cols=None):
    return normalized([tuple(r) for r in (df.select(*cols) if cols else df).collect()])


@pytest.fixture(scope="module")
def caught_up(spark, small):
    store = _store(spark, small)
    responses = read_table(spark, small, "search_responses")
    mart = refresh.catch_up(store, responses, AS_OF)
    return store, responses, mart


def test_catch_up_equals_one_pass(spark, small, caught_up):
    store, responses, mart = caught_up
    head = store.head()
    assert head.crawls == refresh.landed_crawls(responses)
    snapshots = ingest.crawl_snapshots(responses)
    run_times = ingest.crawl_run_times(responses)
    base_state = read_table(spark, small, "change_state")
    current, log = history.caught_up_tables(
        read_table(spark, small, "restaurant_current"), read_table(spark, small, "change_log"), base_state, snapshots, run_times
    )
    assert _rows(store.change_log(head)) == _rows(log)
    assert _rows(store.table("change_state", head)) == _rows(cdc.upsert_change_state(base_state, snapshots, run_times))
    assert _rows(store.table("restaurant_current", head)) == _rows(current)
    assert _rows(mart) == _rows(scoring.build_restaurant_scores(current, log, AS_OF))


def test_rerun_adds_nothing(spark, caught_up):
    store, responses, _ = caught_up
    head = store.head()
    log_before = store.change_log(head).count()
    again = refresh.apply_crawl(store, responses, head.crawls[0])
    assert again.gen == head.gen
    assert refresh.catch_up(store, responses, AS_OF).count() > 0
    assert store.head().gen == head.gen and store.change_log().count() == log_before


def test_stop_before_commit_then_retry(spark, small):
    store = _store(spark, small)
    responses = read_table(spark, small, "search_responses")
    crawl = refresh.landed_crawls(responses)[0]
    head = store.head()
    # A run that wrote its tables but stopped before the commit record.
    snapshot, run_times = refresh.crawl_inputs(store, refresh.ingest_crawls(store, responses, [crawl]), crawl)
    listing = refresh.listing_tables(store, head, snapshot)
    events, state = refresh.change_tables(store, head, snapshot, run_times)
    for name, df in listing.items():
        store.write_version(name, crawl, df)
    store.write_version("change_state", crawl, state)
    store.write_events(crawl, events)
    assert store.head().crawls == []
    assert _rows(store.change_log()) == _rows(read_table(spark, small, "change_log"))
    # The retry overwrites the unlisted output and commits once.
    head = refresh.apply_crawl(store, responses, crawl)
    assert head.crawls == [crawl]
    expected = cdc.detect_changes(
        ingest.crawl_snapshots(responses).filter(F.col("crawl_id") == crawl),
        read_table(spark, small, "change_state"),
        ingest.crawl_run_times(responses),
    ).select(*cdc.LOG_COLUMNS)
    added = store.change_log(head).subtract(read_table(spark, small, "change_log"))
    assert _rows(added) == _rows(expected)


def test_reapply_from_an_applied_crawl_gives_the_same_store(spark, caught_up):
    store, responses, _ = caught_up
    before = store.head()
    log = _rows(store.change_log(before))
    state = _rows(store.table("change_state", before))
    after = refresh.reapply_from(store, responses, before.crawls[-2])
    assert after.crawls == before.crawls and after.gen > before.gen
    assert _rows(store.change_log(after)) == log
    assert _rows(store.table("change_state", after)) == state


def test_older_crawl_is_refused(spark, caught_up):
    store, responses, _ = caught_up
    head = store.head()
    with pytest.raises(ValueError):
        refresh.apply_crawl(store, responses, head.crawls[0] - 1, head)


def test_crawl_with_only_failed_attempts(spark, small):
    store = _store(spark, small)
    responses = read_table(spark, small, "search_responses")
    first = refresh.landed_crawls(responses)[0]
    # Made-up attempts of a later crawl that all failed.
    failed = (
        responses.filter(F.col("crawl_id") == first)
        .withColumn("crawl_id", F.lit(first + 100))
        .withColumn("response_id", F.col("response_id") + 10**9)
        .withColumn("status", F.lit(503))
        .withColumn("body", F.lit(None).cast("string"))
    )
    both = responses.filter(F.col("crawl_id") == first).unionByName(failed)
    refresh.catch_up(store, both, AS_OF)
    head = store.head()
    assert head.crawls == [first, first + 100]
    added = store.change_log(head).subtract(read_table(spark, small, "change_log"))
    one = store.change_log(Head(head.gen, [first], {first: head.logs[first]})).subtract(read_table(spark, small, "change_log"))
    assert _rows(added) == _rows(one)
    errors = refresh.crawl_errors(store, Ingested(head.inputs[first + 100]), first + 100).count()
    assert errors == failed.count()


def test_reapply_reuses_unchanged_parses(spark, caught_up):
    store, responses, _ = caught_up
    before = store.head()
    changed = {before.crawls[-3]}
    after = refresh.reapply_from(store, responses, before.crawls[-3], changed=changed)
    assert after.crawls == before.crawls
    assert after.inputs[before.crawls[-1]] == before.inputs[before.crawls[-1]]
    assert after.inputs[before.crawls[-3]] != before.inputs[before.crawls[-3]]
    assert _rows(store.change_log(after)) == _rows(store.change_log(before))


def test_a_crawl_that_lands_late_is_applied_in_its_place(spark, small, caught_up):
    _, responses, _ = caught_up
    first, late, last = refresh.landed_crawls(responses)[:3]
    some = responses.filter(responses.crawl_id <= last)
    store, in_order = _store(spark, small), _store(spark, small)
    refresh.catch_up(store, some.filter(some.crawl_id != late), AS_OF)
    refresh.catch_up(store, some, AS_OF)
    refresh.catch_up(in_order, some, AS_OF)
    assert store.head().crawls == [first, late, last]
    assert _rows(store.change_log().drop("event_id")) == _rows(in_order.change_log().drop("event_id"))
    assert _rows(store.table("restaurant_current")) == _rows(in_order.table("restaurant_current"))
