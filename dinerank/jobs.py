"""Runnable jobs. Each takes a session and the folder that holds the tables and
returns a DataFrame; writers put their tables in the store named by ``store``,
which later runs build on, or else in a new one under the session's shared
checkpoint folder.

The parameters below are the reporting instants of the marts (the published
one, after one weekly run, after catching up) and the media base of the
display cards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerank.config import LISTING_COLUMNS
from dinerank.operators import areas, boards, cdc, coverage, history, ingest, quality, reports, scoring, serving, staging, versions
from dinerank.plans import corrections, refresh, repair
from dinerank.plans.store import Store
from dinerank.session import new_run_folder, shared_folder
from dinerank.sources.tables import read_table

# Reporting instant of the published mart (after the last applied crawl).
PUBLISHED_AS_OF = dt.datetime(2026, 1, 2, 12, 0)
# Reporting instants of the marts published by the weekly run of the oldest
# landed crawl and by the catch-up over every landed crawl.
REFRESH_AS_OF = dt.datetime(2026, 1, 5, 12, 0)
CATCH_UP_AS_OF = dt.datetime(2026, 3, 25, 12, 0)
# Media service base for photo links; never carries a key.
MEDIA_BASE = "https://media.invalid/v1"
# Example filter values of the ranked lists.
EXAMPLE_NEIGHBORHOOD = "old mill center"
EXAMPLE_CUISINE = "SUSHI"
EXAMPLE_PRICE_TIER = 2
TOP_K = 20
BOARD_K = 5


# ---------------------------------------------------------------- ingest


def search_plan(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.search_plan(read_table(spark, folder, "search_areas"), read_table(spark, folder, "search_types"))


def scan_responses(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.scan_responses(read_table(spark, folder, "search_responses"))


def failed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.failed_responses(read_table(spark, folder, "search_responses"))


def flatten_places(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.flatten_places(read_table(spark, folder, "search_responses"))


def crawl_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.crawl_snapshots(read_table(spark, folder, "search_responses"))


def redelivered_responses(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.redelivered_responses(read_table(spark, folder, "search_responses"))


def late_landed_crawls(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.late_landed_crawls(read_table(spark, folder, "search_responses"))


def conflicting_hits(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.conflicting_hits(read_table(spark, folder, "search_responses"))


def place_appearances(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.place_appearances(read_table(spark, folder, "search_responses"))


def search_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.search_outcomes(read_table(spark, folder, "search_responses"))


def neighborhood_label_changes(spark: SparkSession, folder: str) -> DataFrame:
    snapshots = ingest.crawl_snapshots(read_table(spark, folder, "search_responses"))
    return ingest.neighborhood_label_changes(snapshots, read_table(spark, folder, "restaurant_current"))


def stale_places(spark: SparkSession, folder: str) -> DataFrame:
    snapshots = ingest.crawl_snapshots(read_table(spark, folder, "search_responses"))
    return ingest.stale_places(read_table(spark, folder, "restaurant_current"), snapshots)


def search_yield(spark: SparkSession, folder: str) -> DataFrame:
    """What each search finds, and what only it finds."""
    return coverage.search_yield(ingest.attempt_finds(read_table(spark, folder, "search_responses")))


def photo_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """How often places' first photos changed or went, and the photo table kept an old one."""
    snapshots = ingest.crawl_snapshots(read_table(spark, folder, "search_responses"))
    return coverage.photo_turnover(snapshots, read_table(spark, folder, "place_photos"))


def nearest_areas(spark: SparkSession, folder: str) -> DataFrame:
    """The search area that each place really lies nearest to."""
    return areas.nearest_areas(read_table(spark, folder, "restaurant_current"), read_table(spark, folder, "search_areas"))


# ---------------------------------------------------------------- staging and scoring


def stage_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_restaurants(read_table(spark, folder, "restaurant_current"))


def stage_change_events(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_change_events(read_table(spark, folder, "change_log"))


def neighborhood_baselines(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.neighborhood_baselines(staging.stage_restaurants(read_table(spark, folder, "restaurant_current")))


def rating_velocity(spark: SparkSession, folder: str, as_of: dt.datetime = PUBLISHED_AS_OF) -> DataFrame:
    return scoring.rating_velocity(staging.stage_change_events(read_table(spark, folder, "change_log")), as_of)


def first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.first_seen(read_table(spark, folder, "change_log"))


def published_mart(spark: SparkSession, folder: str, as_of: dt.datetime = PUBLISHED_AS_OF, store: str | None = None) -> DataFrame:
    """The mart last published in ``store``, or else that over the folder's current-state table and change log."""
    if store:
        return open_store(spark, folder, "mart", store).output("mart")
    return scoring.build_restaurant_scores(
        read_table(spark, folder, "restaurant_current"), read_table(spark, folder, "change_log"), as_of
    )


def build_restaurant_scores(spark: SparkSession, folder: str, as_of: dt.datetime = PUBLISHED_AS_OF, store: str | None = None) -> DataFrame:
    """Rebuild the mart, make it the current one and return it as written."""
    target = open_store(spark, folder, "mart", store)
    return refresh.publish(target, target.head(), as_of, report=False)


# ---------------------------------------------------------------- serving


def recommendations(
    spark: SparkSession,
    folder: str,
    category: str | None = "best_overall",
    neighborhood: str | None = None,
    cuisine: str | None = None,
    price: int | None = None,
    limit: int = TOP_K,
    store: str | None = None,
) -> DataFrame:
    """The best places that pass every given filter, from the mart published in ``store`` if one is named."""
    mart = published_mart(spark, folder, store=store)
    return serving.recommendations(mart, category=category, neighborhood=neighborhood, cuisine=cuisine, price=price, limit=limit)


def recommendations_hot_right_now(spark: SparkSession, folder: str) -> DataFrame:
    return serving.recommendations(published_mart(spark, folder), category="hot_right_now", limit=TOP_K)


def recommendations_hidden_gem(spark: SparkSession, folder: str) -> DataFrame:
    return serving.recommendations(published_mart(spark, folder), category="hidden_gem", limit=TOP_K)


def recommendations_new_spot(spark: SparkSession, folder: str) -> DataFrame:
    return serving.recommendations(published_mart(spark, folder), category="new_spot", limit=TOP_K)


def recommendations_by_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    return serving.recommendations(published_mart(spark, folder), neighborhood=EXAMPLE_NEIGHBORHOOD, limit=TOP_K)


def recommendations_by_cuisine(spark: SparkSession, folder: str) -> DataFrame:
    return serving.recommendations(published_mart(spark, folder), cuisine=EXAMPLE_CUISINE, limit=TOP_K)


def recommendations_by_price(spark: SparkSession, folder: str) -> DataFrame:
    return serving.recommendations(published_mart(spark, folder), price=EXAMPLE_PRICE_TIER, limit=TOP_K)


def category_boards(spark: SparkSession, folder: str) -> DataFrame:
    return serving.category_boards(published_mart(spark, folder), BOARD_K)


def precompute_boards(spark: SparkSession, folder: str, as_of: dt.datetime = PUBLISHED_AS_OF, store: str | None = None) -> DataFrame:
    """Publish the category boards for every choice of filters; they replace the previous ones."""
    target = open_store(spark, folder, "boards", store)
    return refresh.publish_boards(target, target.head(), as_of, BOARD_K)


def neighborhood_top_places(spark: SparkSession, folder: str) -> DataFrame:
    return serving.neighborhood_top_places(published_mart(spark, folder), BOARD_K)


def cuisine_top_places(spark: SparkSession, folder: str) -> DataFrame:
    return serving.cuisine_top_places(published_mart(spark, folder), BOARD_K)


def list_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    return serving.list_neighborhoods(published_mart(spark, folder))


def list_cuisines(spark: SparkSession, folder: str) -> DataFrame:
    return serving.list_cuisines(published_mart(spark, folder))


def restaurant_cards(spark: SparkSession, folder: str) -> DataFrame:
    return serving.restaurant_cards(published_mart(spark, folder), MEDIA_BASE)


def opening_hours(spark: SparkSession, folder: str) -> DataFrame:
    return serving.opening_hours(published_mart(spark, folder))


def neighborhood_summary(spark: SparkSession, folder: str) -> DataFrame:
    return serving.neighborhood_summary(published_mart(spark, folder))


def new_openings_by_week(spark: SparkSession, folder: str) -> DataFrame:
    first = scoring.first_seen(read_table(spark, folder, "change_log"))
    return serving.new_openings_by_week(first, read_table(spark, folder, "restaurant_current"))


# ---------------------------------------------------------------- change capture and reports over the log


def fingerprint_places(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.fingerprint_places(ingest.crawl_snapshots(read_table(spark, folder, "search_responses")))


def _landed(spark: SparkSession, folder: str, reused: bool = False):
    """The landed responses, their per-crawl snapshots and run times.

    With ``reused`` the snapshots and run times are checkpointed to the shared
    folder first: a plan that reads them in several branches would otherwise
    parse every response body (and rescan the responses) once per branch.
    Snapshots hold one row per place and crawl and no bodies, run times one row
    per crawl, so writing them costs far less than a second parse.
    """
    responses = read_table(spark, folder, "search_responses")
    snapshots = ingest.crawl_snapshots(responses)
    run_times = ingest.crawl_run_times(responses)
    if reused:
        shared_folder(spark)
        snapshots = snapshots.checkpoint(eager=True)
        run_times = run_times.checkpoint(eager=True)
    return responses, snapshots, run_times


def oldest_landed_crawl(responses: DataFrame) -> int:
    """The smallest landed crawl id: the first crawl the store has not applied."""
    return int(responses.agg(F.min("crawl_id")).first()[0])


def newest_landed_crawl(responses: DataFrame) -> int:
    return int(responses.agg(F.max("crawl_id")).first()[0])


def detect_changes(spark: SparkSession, folder: str) -> DataFrame:
    responses = read_table(spark, folder, "search_responses")
    crawl = oldest_landed_crawl(responses)
    # Only this crawl's responses are parsed; the snapshot is read twice (its
    # keys narrow the state), so it is checkpointed once.
    shared_folder(spark)
    landed = responses.filter(F.col("crawl_id") == crawl)
    snapshot = ingest.crawl_snapshots(landed).checkpoint(eager=True)
    run_times = ingest.crawl_run_times(landed)
    return cdc.detect_changes(snapshot, read_table(spark, folder, "change_state"), run_times).select(*cdc.EVENT_COLUMNS)


def replay_changes(spark: SparkSession, folder: str) -> DataFrame:
    _, snapshots, run_times = _landed(spark, folder)
    return cdc.replay_changes(snapshots, read_table(spark, folder, "change_state"), run_times).select(*cdc.EVENT_COLUMNS)


def upsert_change_state(spark: SparkSession, folder: str) -> DataFrame:
    _, snapshots, run_times = _landed(spark, folder)
    return cdc.upsert_change_state(read_table(spark, folder, "change_state"), snapshots, run_times)


def change_field_diffs(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.change_field_diffs(read_table(spark, folder, "change_log"))


def state_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.state_consistency_check(read_table(spark, folder, "change_state"), read_table(spark, folder, "restaurant_current"))


def duplicate_change_events(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.duplicate_change_events(read_table(spark, folder, "change_log"))


def place_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every place's listing through time."""
    return versions.place_versions(read_table(spark, folder, "change_log"))


def rating_history(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.rating_history(read_table(spark, folder, "change_log"))


# ---------------------------------------------------------------- checks


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_counts(read_table(spark, folder, "restaurant_current"))


def unique_check(spark: SparkSession, folder: str) -> DataFrame:
    names = ["search_areas", "search_types", "search_responses", "restaurant_current", "change_state", "change_log", "place_photos"]
    return quality.unique_check({n: read_table(spark, folder, n) for n in names})


def accepted_values_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.accepted_values_check(read_table(spark, folder, "change_log"), read_table(spark, folder, "restaurant_current"))


def quality_report(spark: SparkSession, folder: str, as_of: dt.datetime = PUBLISHED_AS_OF, store: str | None = None) -> DataFrame:
    """Publish the mart, check the written one and return the report as written."""
    target = open_store(spark, folder, "checks", store)
    refresh.publish(target, target.head(), as_of)
    return target.output("quality_report")


def enforce_quality_checks(
    spark: SparkSession, folder: str, as_of: dt.datetime = PUBLISHED_AS_OF, store: str | None = None, fail: bool = False
) -> DataFrame:
    """Publish the mart and write the records that violate a check; with ``fail``, the run then fails if there are any."""
    target = open_store(spark, folder, "checks", store)
    return refresh.enforce_checks(target, target.head(), as_of, fail)


def review_growth(spark: SparkSession, folder: str, as_of: dt.datetime = PUBLISHED_AS_OF) -> DataFrame:
    return reports.review_growth(staging.stage_change_events(read_table(spark, folder, "change_log")), as_of)


def retry_latency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.retry_latency(read_table(spark, folder, "search_responses"))


def price_tier_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_tier_mix(staging.stage_restaurants(read_table(spark, folder, "restaurant_current")))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    responses, snapshots, run_times = _landed(spark, folder, reused=True)
    events = cdc.replay_changes(snapshots, read_table(spark, folder, "change_state"), run_times)
    return reports.run_summary(responses, snapshots, events)


# ---------------------------------------------------------------- store-writing runs

def open_store(spark: SparkSession, folder: str, label: str, root: str | None = None) -> Store:
    """The store at ``root`` over the tables of ``folder``, or a new one under the shared folder."""
    return Store(spark, folder, root or new_run_folder(spark, label))


def next_crawl(store: Store, responses: DataFrame) -> int:
    """The oldest landed crawl that the store has not applied, or the newest one if it has applied all."""
    landed, applied = refresh.landed_crawls(responses), store.head().crawls
    return next((c for c in landed if c not in applied), landed[-1])


def ingest_latest_crawl(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    responses = read_table(spark, folder, "search_responses")
    target = open_store(spark, folder, "ingest", store)
    return refresh.ingest_crawl(target, responses, newest_landed_crawl(responses)).select("crawl_id", *LISTING_COLUMNS)


def _merged_listing(spark: SparkSession, folder: str, label: str, name: str, store: str | None) -> DataFrame:
    """Merge the next crawl into one listing table, make the merged table current and return it."""
    responses = read_table(spark, folder, "search_responses")
    target = open_store(spark, folder, label, store)
    crawl, head = next_crawl(target, responses), target.head()
    merged = refresh.listing_tables(target, head, refresh.ingest_crawl(target, responses, crawl))[name]
    return target.table(name, target.commit_step(head, {name: target.write_version(name, crawl, merged)}))


def upsert_current_restaurants(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    return _merged_listing(spark, folder, "upsert-current", "restaurant_current", store)


def upsert_place_photos(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    return _merged_listing(spark, folder, "upsert-photos", "place_photos", store)


def append_change_events(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Log the next crawl's events; a retry replaces that crawl's part of the log."""
    responses = read_table(spark, folder, "search_responses")
    target = open_store(spark, folder, "append-events", store)
    crawl, head = next_crawl(target, responses), target.head()
    if crawl in head.crawls:
        return target.change_log(head)
    snapshot, run_times = refresh.crawl_inputs(target, refresh.ingest_crawls(target, responses, [crawl]), crawl)
    events, _ = refresh.change_tables(target, head, snapshot, run_times)
    return target.change_log(target.commit_step(head, {}, {crawl: target.write_events(crawl, events)}))


def apply_change_capture(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    responses = read_table(spark, folder, "search_responses")
    target = open_store(spark, folder, "apply-changes", store)
    return target.table("change_state", refresh.apply_crawl(target, responses, next_crawl(target, responses)))


def repair_missed_capture(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Log the events that a failed change capture missed, and bring the change state up to date."""
    return repair.repair_missed_capture(open_store(spark, folder, "repair", store))


def correct_late_crawls(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Correct a store that has applied the landed crawls without the responses that came late."""
    return corrections.correct_late_crawls(open_store(spark, folder, "late", store), read_table(spark, folder, "search_responses"))


def refresh_crawl(spark: SparkSession, folder: str, as_of: dt.datetime = REFRESH_AS_OF, store: str | None = None) -> DataFrame:
    responses = read_table(spark, folder, "search_responses")
    target = open_store(spark, folder, "refresh", store)
    return refresh.refresh_crawl(target, responses, next_crawl(target, responses), as_of)


def catch_up_backlog(spark: SparkSession, folder: str, as_of: dt.datetime = CATCH_UP_AS_OF, store: str | None = None) -> DataFrame:
    responses = read_table(spark, folder, "search_responses")
    return refresh.catch_up(open_store(spark, folder, "catch-up", store), responses, as_of)


def first_load(spark: SparkSession, folder: str, as_of: dt.datetime = CATCH_UP_AS_OF, store: str | None = None) -> DataFrame:
    """Build all tables from the landed responses alone and publish the mart.

    A later run on the same store applies only crawls that it lacks.
    """
    target = Store(spark, None, store or new_run_folder(spark, "first-load"))
    return refresh.catch_up(target, read_table(spark, folder, "search_responses"), as_of)


# ---------------------------------------------------------------- history and exports


def _weekly_mart(spark: SparkSession, folder: str) -> DataFrame:
    responses, snapshots, run_times = _landed(spark, folder, reused=True)
    return history.weekly_scores(
        read_table(spark, folder, "restaurant_current"),
        read_table(spark, folder, "change_log"),
        read_table(spark, folder, "change_state"),
        snapshots,
        run_times,
    )


def weekly_scores_history(spark: SparkSession, folder: str) -> DataFrame:
    return _weekly_mart(spark, folder).select("crawl_id", "place_id", *history.SCORE_COLUMNS)


def weekly_board_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.weekly_board_history(_weekly_mart(spark, folder), BOARD_K)


def caught_up_mart(spark: SparkSession, folder: str, as_of: dt.datetime = CATCH_UP_AS_OF) -> DataFrame:
    """The mart after applying every landed crawl, computed in one pass without a store."""
    _, snapshots, run_times = _landed(spark, folder, reused=True)
    current, log = history.caught_up_tables(
        read_table(spark, folder, "restaurant_current"),
        read_table(spark, folder, "change_log"),
        read_table(spark, folder, "change_state"),
        snapshots,
        run_times,
    )
    return scoring.build_restaurant_scores(current, log, as_of)


def badge_changes(spark: SparkSession, folder: str) -> DataFrame:
    return history.badge_changes(published_mart(spark, folder), caught_up_mart(spark, folder))


def export_recommendations_json(spark: SparkSession, folder: str) -> DataFrame:
    """The best-overall list as JSON lines, written to a new folder and returned."""
    records = serving.to_json_records(recommendations(spark, folder))
    target = new_run_folder(spark, "export")
    records.select("json").write.text(target)
    return records


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What the published-mart queries return, stated in SQL over the tables
# registered as views under their names; the tests compare each job with it.

_MART_SQL = "WITH" + scoring.scored_places_sql(PUBLISHED_AS_OF.strftime("%Y-%m-%d %H:%M:%S"))


def _ranked_sql(where: str, score: str = "rating_score") -> str:
    return _MART_SQL + serving.RANKED_LIST_SQL.format(score=score, where=where, limit=TOP_K)


BUILD_RESTAURANT_SCORES_SQL = _MART_SQL + "SELECT * FROM mart"
RATING_VELOCITY_SQL = scoring.rating_velocity_sql(PUBLISHED_AS_OF.strftime("%Y-%m-%d %H:%M:%S"))
RECOMMENDATIONS_SQL = _ranked_sql("is_best_overall")
RECOMMENDATIONS_HOT_RIGHT_NOW_SQL = _ranked_sql("is_hot_right_now", "velocity_score")
RECOMMENDATIONS_HIDDEN_GEM_SQL = _ranked_sql("is_hidden_gem", "hidden_gem_score")
RECOMMENDATIONS_NEW_SPOT_SQL = _ranked_sql("is_new_spot")
RECOMMENDATIONS_BY_NEIGHBORHOOD_SQL = _ranked_sql(f"lower(neighborhood) = lower('{EXAMPLE_NEIGHBORHOOD}')")
RECOMMENDATIONS_BY_CUISINE_SQL = _ranked_sql(
    f"len(list_filter(all_types, lambda t: contains(lower(t), lower('{EXAMPLE_CUISINE}')))) > 0"
)
RECOMMENDATIONS_BY_PRICE_SQL = _ranked_sql(f"price_level = {EXAMPLE_PRICE_TIER}")
CATEGORY_BOARDS_SQL = _MART_SQL + serving.CATEGORY_BOARDS_SQL.format(k=BOARD_K)
NEIGHBORHOOD_TOP_PLACES_SQL = _MART_SQL + serving.NEIGHBORHOOD_TOP_PLACES_SQL.format(k=BOARD_K)
CUISINE_TOP_PLACES_SQL = _MART_SQL + serving.CUISINE_TOP_PLACES_SQL.format(k=BOARD_K)
LIST_NEIGHBORHOODS_SQL = _MART_SQL + serving.LIST_NEIGHBORHOODS_SQL
LIST_CUISINES_SQL = _MART_SQL + serving.LIST_CUISINES_SQL
NEIGHBORHOOD_SUMMARY_SQL = _MART_SQL + serving.NEIGHBORHOOD_SUMMARY_SQL
RESTAURANT_CARDS_SQL = _MART_SQL + serving.RESTAURANT_CARDS_SQL.replace("{base}", MEDIA_BASE)
OPENING_HOURS_SQL = _MART_SQL + serving.OPENING_HOURS_SQL
REVIEW_GROWTH_SQL = reports.REVIEW_GROWTH_SQL.format(as_of=PUBLISHED_AS_OF)
PRECOMPUTE_BOARDS_SQL = _MART_SQL + boards.PRECOMPUTED_BOARDS_SQL.replace("{k}", str(BOARD_K))
ENFORCE_QUALITY_CHECKS_SQL = _MART_SQL + quality.VIOLATIONS_SELECT_SQL
QUALITY_REPORT_SQL = _MART_SQL + quality.QUALITY_REPORT_SELECT_SQL
NEW_OPENINGS_BY_WEEK_SQL = """
WITH first_seen AS (
  SELECT place_id, min(detected_at) AS first_seen_at FROM change_log WHERE change_type = 'INSERT' GROUP BY place_id)
SELECT CAST(date_trunc('week', f.first_seen_at) AS DATE) AS week_start, c.neighborhood, count(*) AS new_places
FROM first_seen f LEFT JOIN restaurant_current c ON f.place_id = c.place_id
GROUP BY ALL
"""
