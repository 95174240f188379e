"""Late responses: the corrected store equals one that applied every crawl in full."""

from pyspark.sql import functions as F

from dinerank import jobs
from dinerank.operators import cdc, ingest
from dinerank.plans import corrections, refresh
from dinerank.plans.store import Store
from dinerank.sources.tables import read_table
from tests.compare import normalized

TABLES = ("restaurant_current", "place_photos", "change_state")


def rows(df):
    return normalized([tuple(r) for r in df.select(*sorted(df.columns)).collect()])


def expected_corrections(responses, state):
    """Both logs replayed in full and compared event by event."""
    run_times = ingest.crawl_run_times(responses)
    logs = []
    for some in (corrections.with_lateness(responses).filter("not late"), responses):
        events = cdc.replay_changes(ingest.crawl_snapshots(some), state, run_times).collect()
        logs.append({(r["crawl_id"], r["place_id"]): r for r in events})
    before, after = logs
    out = set()
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        if old and new and all(old[c] == new[c] for c in ("change_type", "old_value", "new_value")):
            continue
        action = "replace" if old and new else "add" if new else "remove"
        out.add((*key, action, *(new[c] if new else None for c in corrections.CORRECTION_COLUMNS[3:])))
    return out


def test_correcting_late_crawls(spark, odd, tmp_path):
    landed = read_table(spark, odd, "search_responses")
    # The crawls around one that landed late as a whole.
    late = corrections.with_lateness(landed).filter("late").first()["crawl_id"]
    responses = landed.filter(F.col("crawl_id").between(late - 1, late + 2))
    flagged = corrections.with_lateness(responses)
    on_time = flagged.filter("not late").select(*responses.columns)
    store = Store(spark, odd, str(tmp_path / "late"))
    refresh.apply_in_order(store, on_time, refresh.landed_crawls(on_time), store.head())
    untouched = store.change_log()

    found = corrections.correct_late_crawls(store, responses)
    want = expected_corrections(responses, read_table(spark, odd, "change_state"))
    assert want and {tuple(r) for r in found.collect()} == want

    full = Store(spark, odd, str(tmp_path / "full"))
    refresh.catch_up(full, responses, jobs.CATCH_UP_AS_OF)
    for name in TABLES:
        assert rows(store.table(name)) == rows(full.table(name)), name
    assert rows(store.change_log()) == rows(full.change_log())
    assert store.head().crawls == full.head().crawls

    late_places = ingest.crawl_snapshots(flagged.filter("late").select(*responses.columns)).select("place_id")
    others = lambda log: rows(log.join(late_places, "place_id", "left_anti"))
    assert others(store.change_log()) == others(untouched)
    gen = store.head().gen
    assert corrections.correct_late_crawls(store, responses).count() == 0 and store.head().gen == gen


def test_late_responses_can_take_a_place_away_from_a_label(spark, small, tmp_path):
    # Made-up landing order: the first requests of the oldest crawl land after everything else.
    responses = read_table(spark, small, "search_responses")
    first = refresh.landed_crawls(responses)[0]
    some = responses.filter(F.col("crawl_id") <= first + 2)
    early = (F.col("crawl_id") == first) & (F.col("query_rank") < 5)
    store, full = Store(spark, small, str(tmp_path / "late")), Store(spark, small, str(tmp_path / "full"))
    refresh.catch_up(store, some.filter(~early), jobs.CATCH_UP_AS_OF)
    corrections.correct_crawls(store, some, [first])
    refresh.catch_up(full, some, jobs.CATCH_UP_AS_OF)
    for name in TABLES:
        assert rows(store.table(name)) == rows(full.table(name)), name
    assert rows(store.change_log()) == rows(full.change_log())
