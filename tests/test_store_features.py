"""First loads, repairs, enforced checks and boards: stores before and after, on the small tables."""

import datetime as dt

import pytest

from dinerank import jobs
from dinerank.operators import cdc, quality
from dinerank.plans import refresh
from dinerank.plans.store import Head, Store
from dinerank.schemas import SEARCH_RESPONSES
from dinerank.sources.tables import read_table
from dinerank.streaming.refresh_stream import apply_batch
from tests.compare import normalized


def rows(df):
    return normalized([tuple(r) for r in df.select(*sorted(df.columns)).collect()])


def test_first_load_equals_a_replay_from_nothing(spark, small, tmp_path):
    root = str(tmp_path)
    mart = jobs.first_load(spark, small, store=root)
    store = Store(spark, None, root)
    responses, snapshots, run_times = jobs._landed(spark, small)
    nothing = read_table(spark, small, "change_state").limit(0)
    want = cdc.replay_changes(snapshots, nothing, run_times).select(*cdc.LOG_COLUMNS)
    assert rows(store.change_log().drop("event_id")) == rows(want.drop("event_id"))
    assert rows(store.table("restaurant_current")) == rows(cdc.latest_snapshot_rows(snapshots).drop("crawl_id"))
    assert mart.count() > 0 and mart.filter("first_seen_at is null").count() == 0
    before = store.head()
    assert rows(jobs.first_load(spark, small, store=root)) == rows(mart)
    assert store.head() == before
    assert before.crawls == refresh.landed_crawls(responses)


def test_first_load_without_responses(spark, tmp_path):
    store = Store(spark, None, str(tmp_path))
    assert refresh.catch_up(store, spark.createDataFrame([], SEARCH_RESPONSES), jobs.CATCH_UP_AS_OF).count() == 0
    assert store.table("restaurant_current").count() == store.change_log().count() == 0
    assert store.output("quality_report").count() == 19


def test_repair_logs_what_a_failed_capture_missed(spark, small, tmp_path):
    root = str(tmp_path)
    current = {r["place_id"]: r.asDict() for r in read_table(spark, small, "restaurant_current").collect()}
    state = {r["place_id"]: r.asDict() for r in read_table(spark, small, "change_state").collect()}
    log = rows(read_table(spark, small, "change_log"))
    want = {}
    for place, row in current.items():
        old = state.get(place)
        if old is None:
            want[place] = ("INSERT", None, row["rating"], row["ingested_at"])
        elif row["ingested_at"] > old["last_seen"] and any(row[f] != old[f] for f in cdc.TRACKED_FIELDS):
            want[place] = ("UPDATE", old["rating"], row["rating"], row["ingested_at"])
    found = jobs.repair_missed_capture(spark, small, store=root)
    assert want and {r["place_id"]: (r["change_type"], r["old_rating"], r["new_rating"], r["detected_at"]) for r in found.collect()} == want

    store = Store(spark, small, root)
    after = rows(store.change_log())
    assert len(after) == len(log) + len(want) and set(log) < set(after)
    repaired = {r["place_id"]: r for r in store.table("change_state").collect()}
    assert repaired.keys() == current.keys() | state.keys()
    for place, row in current.items():
        assert place in state and row["ingested_at"] <= state[place]["last_seen"] or all(repaired[place][f] == row[f] for f in cdc.TRACKED_FIELDS)
    gen = store.head().gen
    assert jobs.repair_missed_capture(spark, small, store=root).count() == 0 and store.head().gen == gen
    # A weekly run goes on from the repaired state, and a roll-back keeps the repair.
    jobs.apply_change_capture(spark, small, store=root)
    assert set(after) < set(rows(store.change_log()))
    store.rollback(store.head(), min(store.head().crawls))
    assert rows(store.change_log()) == after


def test_violations_are_kept_and_can_fail_the_run(spark, odd, small, tmp_path):
    root = str(tmp_path)
    found = jobs.enforce_quality_checks(spark, odd, store=root)
    counts = {(r["model"], r["column_name"], r["test"]): r["count"] for r in found.groupBy("model", "column_name", "test").count().collect()}
    report = jobs.quality_report(spark, odd, store=root).collect()
    assert counts and counts == {(r["model"], r["column_name"], r["test"]): r["failures"] for r in report if r["failures"]}
    fresh = str(tmp_path / "fresh")
    with pytest.raises(quality.ChecksFailed, match="not_null"):
        jobs.enforce_quality_checks(spark, odd, store=fresh, fail=True)
    assert rows(Store(spark, odd, fresh).output("violations")) == rows(found)


def test_a_failing_report_leaves_the_mart_published(spark, small, tmp_path, monkeypatch):
    def broken(**models):
        raise ValueError("no report")

    monkeypatch.setattr(quality, "quality_report", broken)
    with pytest.raises(ValueError, match="no report"):
        jobs.quality_report(spark, small, store=str(tmp_path))
    assert jobs.recommendations(spark, small, store=str(tmp_path)).count() > 0


def test_boards_agree_with_filtered_lists(spark, small, tmp_path):
    root = str(tmp_path)
    boards = jobs.precompute_boards(spark, small, store=root)
    of = lambda hood, cuisine, price: normalized([tuple(r) for r in boards.filter((boards.neighborhood == hood) & (boards.cuisine == cuisine) & (boards.price_level == price)).select("category", "rank", "place_id", "score").collect()])
    assert of("", "", 0) == normalized([tuple(r) for r in jobs.category_boards(spark, small).select("category", "rank", "place_id", "score").collect()])
    for hood, cuisine, price in [("", "sushi", 0), ("", "", 2), (boards.filter("neighborhood != ''").first()["neighborhood"], "", 0)]:
        best = jobs.recommendations(spark, small, "best_overall", hood, cuisine, price or None, limit=5, store=root)
        want = [("best_overall", r["rank"], r["place_id"], r["rating_score"]) for r in best.collect()]
        assert [b for b in of(hood, cuisine, price) if b[0] == "best_overall"] == normalized(want)


def test_only_one_of_two_runs_commits(spark, small, tmp_path):
    store = Store(spark, small, str(tmp_path))
    head = store.commit_step(Head(), {})
    store.commit_step(head, {"a": "x"})
    store.head = lambda: head  # the second run looked before the first one wrote
    with pytest.raises(Exception, match="exists"):
        store.commit_step(head, {"a": "y"})


def test_a_landed_batch_is_read_once(spark, tmp_path):
    """Bodies are most of a batch; recording it and finding its new attempts must not read them twice."""
    count = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            count.add(batch.num_rows)
            yield batch

    at = dt.datetime(2026, 1, 4, 7)
    # Made-up attempts with empty results.
    attempts = [(i, 52, at, i, 1, "Here", "cafe", "food in Here", at, 200, "{}") for i in range(3)]
    batch = spark.createDataFrame(attempts, SEARCH_RESPONSES).mapInArrow(counted, SEARCH_RESPONSES)
    store = Store(spark, None, str(tmp_path))
    apply_batch(store, batch, 0)
    assert store.head().crawls == [52] and count.value == 3
