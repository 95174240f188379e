"""The single-step store jobs against plain-Python versions of the same step.

Each job applies one crawl to the tables of a folder; the expectation is
computed here row by row from the collected inputs, on both the small tables
and the odd ones (nulls, repeated rows, repeated keys).
"""

import pytest
from pyspark.sql import functions as F

from dinerank import jobs
from dinerank.config import CATEGORIES, LISTING_COLUMNS, TRACKED_FIELDS
from dinerank.plans import refresh
from dinerank.sources.tables import read_table
from tests.compare import normalized


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _oldest(spark, folder):
    return jobs.oldest_landed_crawl(read_table(spark, folder, "search_responses"))


def _snapshot_rows(spark, folder, crawl):
    snap = jobs.crawl_snapshots(spark, folder).filter(F.col("crawl_id") == crawl)
    return {r["place_id"]: r for r in snap.collect()}


def _run_ts(spark, folder, crawl):
    responses = read_table(spark, folder, "search_responses").filter(F.col("crawl_id") == crawl)
    return responses.agg(F.min("crawled_at")).first()[0]


def _set(df, cols):
    return normalized([tuple(r) for r in df.select(*cols).collect()])


def test_ingest_latest_crawl_is_the_newest_snapshot(spark, folder):
    newest = jobs.newest_landed_crawl(read_table(spark, folder, "search_responses"))
    expected = jobs.crawl_snapshots(spark, folder).filter(F.col("crawl_id") == newest)
    cols = ["crawl_id", *LISTING_COLUMNS]
    assert _set(jobs.ingest_latest_crawl(spark, folder), cols) == _set(expected, cols)


def test_upsert_current_restaurants_replaces_and_adds_by_place(spark, folder):
    crawl = _oldest(spark, folder)
    table = {r["place_id"]: tuple(r[c] for c in LISTING_COLUMNS) for r in read_table(spark, folder, "restaurant_current").collect()}
    for pid, r in _snapshot_rows(spark, folder, crawl).items():
        table[pid] = tuple(r[c] for c in LISTING_COLUMNS)
    assert _set(jobs.upsert_current_restaurants(spark, folder), LISTING_COLUMNS) == normalized(list(table.values()))


def test_upsert_place_photos_keeps_a_lost_photo(spark, folder):
    crawl = _oldest(spark, folder)
    cols = ["place_id", "photo_resource_name", "ingested_at"]
    table = {r["place_id"]: tuple(r[c] for c in cols) for r in read_table(spark, folder, "place_photos").collect()}
    for pid, r in _snapshot_rows(spark, folder, crawl).items():
        if r["photo_url"]:
            table[pid] = (pid, r["photo_url"], r["ingested_at"])
    assert _set(jobs.upsert_place_photos(spark, folder), cols) == normalized(list(table.values()))


def _expected_changes(spark, folder, crawl):
    """(place_id, change_type) of the crawl: an unknown place is an INSERT, a known
    one whose tracked values differ from the stored ones (NULL equal to NULL) an UPDATE."""
    stored = {r["place_id"]: tuple(r[f] for f in TRACKED_FIELDS) for r in read_table(spark, folder, "change_state").collect()}
    out = []
    for pid, r in _snapshot_rows(spark, folder, crawl).items():
        if pid not in stored:
            out.append((pid, "INSERT"))
        elif stored[pid] != tuple(r[f] for f in TRACKED_FIELDS):
            out.append((pid, "UPDATE"))
    digests = jobs.fingerprint_places(spark, folder).filter(F.col("crawl_id") == crawl).collect()
    return normalized(out), {r["place_id"]: r["fingerprint"] for r in digests}


def test_append_change_events_adds_exactly_the_crawls_events(spark, folder):
    crawl = _oldest(spark, folder)
    expected, _ = _expected_changes(spark, folder, crawl)
    base = read_table(spark, folder, "change_log")
    log = jobs.append_change_events(spark, folder)
    assert log.count() == base.count() + len(expected)
    assert _set(log.join(base.select("event_id"), "event_id", "left_anti"), ["place_id", "change_type"]) == expected
    assert _set(log.join(base.select("event_id"), "event_id", "left_semi"), base.columns) == _set(base, base.columns)
    new_times = log.join(base.select("event_id"), "event_id", "left_anti").select("detected_at").distinct().collect()
    assert [r[0] for r in new_times] in ([], [_run_ts(spark, folder, crawl)])


def test_apply_change_capture_advances_every_seen_place(spark, folder):
    crawl = _oldest(spark, folder)
    _, digests = _expected_changes(spark, folder, crawl)
    run_ts = _run_ts(spark, folder, crawl)
    state = {r["place_id"]: (r["hash"], r["last_seen"]) for r in read_table(spark, folder, "change_state").collect()}
    for pid, digest in digests.items():
        state[pid] = (digest, run_ts)
    got = jobs.apply_change_capture(spark, folder)
    assert _set(got, ["place_id", "hash", "last_seen"]) == normalized([(p, h, t) for p, (h, t) in state.items()])


def test_badge_changes_lists_every_flag_that_flipped(spark, folder):
    flags = {name: flag for name, (flag, _) in CATEGORIES.items()}

    def badges(mart):
        return {r["place_id"]: {n for n, f in flags.items() if r[f]} for r in mart.collect()}

    before = badges(jobs.published_mart(spark, folder))
    after = badges(jobs.caught_up_mart(spark, folder))
    expected = []
    for pid in set(before) | set(after):
        was, now = before.get(pid, set()), after.get(pid, set())
        expected += [(pid, n, True) for n in now - was] + [(pid, n, False) for n in was - now]
    assert _set(jobs.badge_changes(spark, folder), ["place_id", "badge", "gained"]) == normalized(expected)


def test_detect_changes_is_the_same_without_broadcasts(spark, folder):
    """The state narrowing falls back to shuffled joins above the size check; the events must not change."""
    cols = ["event_id", "place_id", "change_type", "old_value", "new_value", "detected_at"]
    broadcast = _set(jobs.detect_changes(spark, folder), cols)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        shuffled = _set(jobs.detect_changes(spark, folder), cols)
    finally:
        spark.conf.set(key, before)
    assert shuffled == broadcast


def test_jobs_build_on_a_lasting_store(spark, small):
    root = jobs.new_run_folder(spark, "lasting")
    crawls = refresh.landed_crawls(read_table(spark, small, "search_responses"))
    log = jobs.append_change_events(spark, small, store=root).count()
    assert jobs.append_change_events(spark, small, store=root).count() == log
    jobs.upsert_current_restaurants(spark, small, store=root)
    store = jobs.open_store(spark, small, "lasting", root)
    assert "restaurant_current" in store.head().tables and store.head().crawls == []
    mart = jobs.refresh_crawl(spark, small, store=root)
    assert store.head().crawls == crawls[:1] and store.change_log().count() == log
    assert _set(store.output("mart"), mart.columns) == _set(mart, mart.columns)
    assert store.output("quality_report").count() == 19
    gen = store.head().gen
    refresh.refresh_crawl(store, read_table(spark, small, "search_responses"), crawls[0], jobs.REFRESH_AS_OF)
    assert store.head().gen == gen
    assert jobs.recommendations(spark, small, category=None, price=2, limit=3, store=root).count() <= 3
    stale = store.head()
    jobs.refresh_crawl(spark, small, store=root)
    assert store.head().crawls == crawls[:2]
    with pytest.raises(RuntimeError):
        store.commit_step(stale, {})
