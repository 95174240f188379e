"""Tunable thresholds and the fixed vocabularies the jobs share."""

from __future__ import annotations

from dataclasses import dataclass

# The nine listing fields whose change is logged; coordinates, neighborhood and
# load time are deliberately not tracked.
TRACKED_FIELDS = (
    "name",
    "rating",
    "review_count",
    "price_level",
    "website",
    "address",
    "types",
    "hours",
    "photo_url",
)

# The fourteen columns of the current-state table, in table order.
LISTING_COLUMNS = (
    "place_id",
    "name",
    "rating",
    "review_count",
    "price_level",
    "website",
    "photo_url",
    "address",
    "types",
    "hours",
    "lat",
    "lng",
    "neighborhood",
    "ingested_at",
)

# Raw price levels and their 1-4 tier; any other value has no tier.
PRICE_TIERS = {
    "PRICE_LEVEL_INEXPENSIVE": 1,
    "PRICE_LEVEL_MODERATE": 2,
    "PRICE_LEVEL_EXPENSIVE": 3,
    "PRICE_LEVEL_VERY_EXPENSIVE": 4,
}

# Change types the staged event model keeps.
CHANGE_TYPES = ("INSERT", "UPDATE")

# Category name -> (flag column, score column used to rank it), in badge order.
CATEGORIES = {
    "best_overall": ("is_best_overall", "rating_score"),
    "hot_right_now": ("is_hot_right_now", "velocity_score"),
    "hidden_gem": ("is_hidden_gem", "hidden_gem_score"),
    "new_spot": ("is_new_spot", "rating_score"),
}


@dataclass(frozen=True)
class ScoreConfig:
    """Score and flag thresholds; defaults follow the published scoring model."""

    velocity_days: int = 30
    newcomer_days: int = 180
    best_min_rating: float = 4.0
    gem_min_ratio: float = 1.8
    gem_min_reviews: int = 30
    popularity_scale: int = 5
    popularity_cap: int = 10


DEFAULT_SCORES = ScoreConfig()

# Results per search request; the search service offers no paging.
MAX_RESULTS = 20
