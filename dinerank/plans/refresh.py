"""The weekly run: ingest one crawl, upsert the store, capture changes, rebuild the
mart and check it. Catch-up repeats the run crawl by crawl.

Each step writes its tables before the next one reads them, so every run cuts
its lineage at the store and a lost executor only re-runs the current step.
"""

from __future__ import annotations

import datetime as dt
import os
import zlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.config import DEFAULT_SCORES, LISTING_COLUMNS, ScoreConfig
from dinerank.operators import boards, cdc, quality, scoring, staging
from dinerank.operators.upsert import keyed_upsert
from dinerank.plans.corrections import correct_crawls
from dinerank.plans.ingested import crawl_errors, crawl_inputs, ingest_crawls, landed_crawls, photo_rows
from dinerank.plans.store import Head, Ingested, Store


def ingest_crawl(store: Store, responses: DataFrame, crawl_id: int) -> DataFrame:
    """Ingest one crawl and return its snapshot read back."""
    return crawl_inputs(store, ingest_crawls(store, responses, [crawl_id]), crawl_id)[0]


def listing_tables(store: Store, head: Head, snapshot: DataFrame) -> dict[str, DataFrame]:
    """The current-state and photo tables as they stand after this crawl."""
    return {
        "restaurant_current": keyed_upsert(store.table("restaurant_current", head), snapshot.select(*LISTING_COLUMNS)),
        "place_photos": keyed_upsert(store.table("place_photos", head), photo_rows(snapshot)),
    }


def change_tables(store: Store, head: Head, snapshot: DataFrame, run_times: DataFrame) -> tuple[DataFrame, DataFrame]:
    """This crawl's change events and the change state advanced by it."""
    state_before = store.table("change_state", head)
    events = cdc.detect_changes(snapshot, state_before, run_times).select(*cdc.LOG_COLUMNS)
    state = keyed_upsert(state_before, cdc.state_rows(snapshot, run_times))
    return events, state


def run_together(writes: dict[str, Callable[[], str]]) -> dict[str, str]:
    """Run independent writes as concurrent Spark jobs; returns each write's folder.

    The first error is raised, after every write has ended.
    """
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = {name: pool.submit(w) for name, w in writes.items()}
        return {name: f.result() for name, f in futures.items()}


def apply_crawl(
    store: Store, responses: DataFrame, crawl_id: int, head: Head | None = None, done: Ingested | None = None
) -> Head:
    """Apply one crawl on top of ``head`` and commit it; a crawl already listed is skipped.

    Crawls are applied in ascending order: a crawl older than the last applied
    one must go through :func:`apply_landed`. ``done`` is an ingest pass that
    already covers the crawl.
    """
    head = head or store.head()
    if crawl_id in head.crawls:
        return head
    if head.last is not None and crawl_id < head.last:
        raise ValueError(f"crawl {crawl_id} is older than the last applied crawl {head.last}")
    done = done or ingest_crawls(store, responses, [crawl_id])
    snapshot, run_times = crawl_inputs(store, done, crawl_id)
    listing = listing_tables(store, head, snapshot)
    events, state = change_tables(store, head, snapshot, run_times)
    # The four writes depend only on the previous commit and this crawl's
    # snapshot, so they run as concurrent jobs.
    written = run_together(
        {
            "restaurant_current": lambda: store.write_version("restaurant_current", crawl_id, listing["restaurant_current"]),
            "place_photos": lambda: store.write_version("place_photos", crawl_id, listing["place_photos"]),
            "change_state": lambda: store.write_version("change_state", crawl_id, state),
            "change_log": lambda: store.write_events(crawl_id, events),
        }
    )
    log_dir = written.pop("change_log")
    # Events and state become visible together, with this one small write.
    return store.commit(head, crawl_id, log_dir, written, done.folder)


def apply_in_order(
    store: Store, responses: DataFrame, crawls: list[int], head: Head, reuse: dict[int, str] | None = None
) -> Head:
    """Ingest the crawls in one pass, then apply them one by one in ascending order.

    ``reuse`` maps crawls whose landed rows are unchanged to the ingest pass
    that already parsed them; only the other crawls are parsed again.
    """
    if not crawls:
        return head
    reuse = reuse or {}
    fresh = [c for c in crawls if c not in reuse]
    done = ingest_crawls(store, responses, fresh) if fresh else None
    for c in sorted(crawls):
        head = apply_crawl(store, responses, c, head, Ingested(reuse[c]) if c in reuse else done)
    return head


def apply_landed(store: Store, responses: DataFrame, crawls: list[int]) -> Head:
    """Apply crawls that have new responses: newer ones in order, older ones as corrections of their places' history."""
    last = store.head().last
    older = [c for c in crawls if last is not None and c <= last]
    if older:
        correct_crawls(store, responses, older)
    return apply_in_order(store, responses, [c for c in crawls if c not in older], store.head())


def reapply_from(store: Store, responses: DataFrame, crawl_id: int, changed: set[int] | None = None) -> Head:
    """Roll the store back to before ``crawl_id`` and apply every landed crawl from it on.

    A full replay, for a store whose later crawls are in doubt. With ``changed``
    (the crawls that received new rows) the others reuse their earlier parse.
    """
    before = store.head()
    head = store.rollback(before, crawl_id)
    crawls = landed_crawls(responses.filter(F.col("crawl_id") >= F.lit(crawl_id)))
    reuse = {} if changed is None else {c: before.inputs[c] for c in crawls if c not in changed and c in before.inputs}
    return apply_in_order(store, responses, crawls, head, reuse)


def _label(head: Head, as_of: dt.datetime, config: ScoreConfig) -> str:
    """Names what an output was made from: the tables' folders, the reporting instant and the thresholds."""
    inputs = repr([head.tables.get("restaurant_current"), sorted(head.logs.items()), config])
    return f"as-of={as_of:%Y%m%dT%H%M%S}-from={zlib.crc32(inputs.encode()):08x}"


def _published(store: Store, head: Head, name: str, label: str, make: Callable[[], DataFrame]) -> Head:
    """Write an output and make it current, unless the current one was made from the same."""
    if os.path.basename(head.tables.get(name, "")).startswith(f"{label}-"):
        return head
    return store.commit_step(head, {name: store.write_new(os.path.join(name, label), make())})


def publish_mart(store: Store, head: Head, as_of: dt.datetime, config: ScoreConfig = DEFAULT_SCORES) -> Head:
    """Rebuild the mart over the committed tables and make it the current one."""
    build = lambda: scoring.build_restaurant_scores(store.table("restaurant_current", head), store.change_log(head), as_of, config)
    return _published(store, head, "mart", _label(head, as_of, config), build)


def checked_models(store: Store, head: Head) -> dict[str, DataFrame]:
    """The staged models and the published mart, by the names that checks use."""
    return {
        "staged_restaurants": staging.stage_restaurants(store.table("restaurant_current", head)),
        "staged_change_events": staging.stage_change_events(store.change_log(head)),
        "restaurant_scores": store.output("mart", head),
    }


def publish(
    store: Store, head: Head, as_of: dt.datetime, config: ScoreConfig = DEFAULT_SCORES, report: bool = True
) -> DataFrame:
    """Publish the mart, then check the published one and publish the report.

    The mart is committed by itself, so a report that fails doesn't hold it back. Outputs that
    were made from the same tables are kept.
    """
    head = publish_mart(store, head, as_of, config)
    if report:
        head = _published(store, head, "quality_report", _label(head, as_of, config), lambda: quality.quality_report(**checked_models(store, head)))
    return store.output("mart", head)


def enforce_checks(store: Store, head: Head, as_of: dt.datetime, fail: bool = False, config: ScoreConfig = DEFAULT_SCORES) -> DataFrame:
    """Publish the mart, then write the records that violate a check; with ``fail``, any of them fails the run.

    The records are committed first, so a failed run leaves them to be looked at.
    """
    head = publish_mart(store, head, as_of, config)
    head = _published(store, head, "violations", _label(head, as_of, config), lambda: quality.violations(**checked_models(store, head)))
    found = store.output("violations", head)
    if fail:
        counts = found.groupBy("model", "column_name", "test").count().orderBy("model", "column_name", "test").collect()
        if counts:
            raise quality.ChecksFailed("; ".join(f"{r['model']}.{r['column_name']} {r['test']}: {r['count']}" for r in counts))
    return found


def publish_boards(store: Store, head: Head, as_of: dt.datetime, k: int, config: ScoreConfig = DEFAULT_SCORES) -> DataFrame:
    """Publish the mart and the boards for every choice of filters, taken from the published mart."""
    head = publish_mart(store, head, as_of, config)
    make = lambda: boards.precomputed_boards(store.output("mart", head), k)
    return store.output("boards", _published(store, head, "boards", f"{_label(head, as_of, config)}-top={k}", make))


def refresh_crawl(store: Store, responses: DataFrame, crawl_id: int, as_of: dt.datetime) -> DataFrame:
    """One weekly run end to end for one crawl; rerunning it changes nothing."""
    head = apply_crawl(store, responses, crawl_id)
    return publish(store, head, as_of)


def catch_up(store: Store, responses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Apply every landed crawl not yet committed, oldest first, then publish the mart.

    After a stop, the next call resumes at the first crawl the newest commit
    does not list. A crawl that lands after a newer one was applied takes its
    place in the history of the places that it found.
    """
    head = store.head()
    pending = sorted(set(landed_crawls(responses)) - set(head.crawls))
    head = apply_landed(store, responses, pending)
    return publish(store, head, as_of)
