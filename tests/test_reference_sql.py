"""Every query with a reference statement agrees with it, on the small and the odd tables."""

import pytest

from dinerank import jobs
from dinerank.operators import areas, cdc, coverage, ingest, quality, reports, scoring, staging, versions
from tests.compare import diff

REFERENCE = {
    "search_plan": ingest.SEARCH_PLAN_SQL,
    "scan_responses": ingest.SCAN_RESPONSES_SQL,
    "failed_responses": ingest.FAILED_RESPONSES_SQL,
    "flatten_places": ingest.FLATTEN_PLACES_SQL,
    "crawl_snapshots": ingest.CRAWL_SNAPSHOTS_SQL,
    "redelivered_responses": ingest.REDELIVERED_RESPONSES_SQL,
    "late_landed_crawls": ingest.LATE_LANDED_CRAWLS_SQL,
    "conflicting_hits": ingest.CONFLICTING_HITS_SQL,
    "neighborhood_label_changes": ingest.NEIGHBORHOOD_LABEL_CHANGES_SQL,
    "stale_places": ingest.STALE_PLACES_SQL,
    "stage_restaurants": staging.STAGE_RESTAURANTS_SQL,
    "stage_change_events": staging.STAGE_CHANGE_EVENTS_SQL,
    "neighborhood_baselines": scoring.NEIGHBORHOOD_BASELINES_SQL,
    "rating_velocity": jobs.RATING_VELOCITY_SQL,
    "first_seen": scoring.FIRST_SEEN_SQL,
    "build_restaurant_scores": jobs.BUILD_RESTAURANT_SCORES_SQL,
    "recommendations": jobs.RECOMMENDATIONS_SQL,
    "recommendations_hot_right_now": jobs.RECOMMENDATIONS_HOT_RIGHT_NOW_SQL,
    "recommendations_hidden_gem": jobs.RECOMMENDATIONS_HIDDEN_GEM_SQL,
    "recommendations_new_spot": jobs.RECOMMENDATIONS_NEW_SPOT_SQL,
    "recommendations_by_neighborhood": jobs.RECOMMENDATIONS_BY_NEIGHBORHOOD_SQL,
    "recommendations_by_cuisine": jobs.RECOMMENDATIONS_BY_CUISINE_SQL,
    "recommendations_by_price": jobs.RECOMMENDATIONS_BY_PRICE_SQL,
    "category_boards": jobs.CATEGORY_BOARDS_SQL,
    "neighborhood_top_places": jobs.NEIGHBORHOOD_TOP_PLACES_SQL,
    "cuisine_top_places": jobs.CUISINE_TOP_PLACES_SQL,
    "list_neighborhoods": jobs.LIST_NEIGHBORHOODS_SQL,
    "list_cuisines": jobs.LIST_CUISINES_SQL,
    "restaurant_cards": jobs.RESTAURANT_CARDS_SQL,
    "opening_hours": jobs.OPENING_HOURS_SQL,
    "neighborhood_summary": jobs.NEIGHBORHOOD_SUMMARY_SQL,
    "new_openings_by_week": jobs.NEW_OPENINGS_BY_WEEK_SQL,
    "quality_report": jobs.QUALITY_REPORT_SQL,
    "not_null_check": quality.NOT_NULL_CHECK_SQL,
    "unique_check": quality.UNIQUE_CHECK_SQL,
    "accepted_values_check": quality.ACCEPTED_VALUES_CHECK_SQL,
    "duplicate_change_events": cdc.DUPLICATE_CHANGE_EVENTS_SQL,
    "state_consistency_check": cdc.STATE_CONSISTENCY_CHECK_SQL,
    "rating_history": cdc.RATING_HISTORY_SQL,
    "change_field_diffs": cdc.CHANGE_FIELD_DIFFS_SQL,
    "review_growth": jobs.REVIEW_GROWTH_SQL,
    "price_tier_mix": reports.PRICE_TIER_MIX_SQL,
    "place_appearances": ingest.PLACE_APPEARANCES_SQL,
    "search_outcomes": ingest.SEARCH_OUTCOMES_SQL,
    "search_yield": coverage.SEARCH_YIELD_SQL,
    "photo_turnover": coverage.PHOTO_TURNOVER_SQL,
    "nearest_areas": areas.NEAREST_AREAS_SQL,
    "place_versions": versions.PLACE_VERSIONS_SQL,
    "precompute_boards": jobs.PRECOMPUTE_BOARDS_SQL,
    "enforce_quality_checks": jobs.ENFORCE_QUALITY_CHECKS_SQL,
}


@pytest.mark.parametrize("name", sorted(REFERENCE))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    problems = diff(getattr(jobs, name)(spark, folder), folder, REFERENCE[name])
    assert not problems, "\n".join(problems)
