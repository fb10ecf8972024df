"""Frozen configuration: field aliases, budget bands, tag synonyms, score weights and thresholds.

Every job takes these objects as parameters with the defaults below, so a caller can change a rule
without touching the jobs themselves.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class BudgetBand:
    name: str
    min_cost: float
    max_cost: float


# Budget bands for two people: name, inclusive lower and upper cost.
DEFAULT_BANDS: tuple[BudgetBand, ...] = (
    BudgetBand("low", 0.0, 700.0),
    BudgetBand("medium", 701.0, 1800.0),
    BudgetBand("high", 1801.0, 100000.0),
)

# Cuisine tag synonyms, written as synonym -> canonical tag (lower case).
DEFAULT_SYNONYMS: dict[str, str] = {
    "quick bites": "fast food",
    "fast-food": "fast food",
    "italiano": "italian",
    "chineese": "chinese",
}


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of the four score parts; the score adds them in this order."""

    rating: float = 0.45
    cuisine_match: float = 0.30
    budget_fit: float = 0.20
    popularity: float = 0.05
    # Part values used when the tag is missing or the cost is unknown.
    cuisine_miss: float = 0.3
    unknown_cost_fit: float = 0.3


@dataclass(frozen=True)
class QualityThresholds:
    """A quality report passes when every rate is strictly below its limit."""

    null_name: float = 0.10
    null_city: float = 0.10
    null_cuisines: float = 0.20
    invalid_rating: float = 0.05
    invalid_cost: float = 0.05
    duplicates: float = 0.20


@dataclass(frozen=True)
class MatchingConfig:
    """Request matching rules."""

    bands: tuple[BudgetBand, ...] = DEFAULT_BANDS
    synonyms: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_SYNONYMS))
    weights: ScoreWeights = ScoreWeights()
    default_top_k: int = 50
    max_top_k: int = 200
    # Relaxed budget tier: bounds widened to [max(0, lo * low_factor), hi * high_factor].
    relax_low_factor: float = 0.75
    relax_high_factor: float = 1.25
    # Fuzzy locality resolution: minimum similarity (0..100) and the confidence given to misses.
    fuzzy_cutoff: float = 60.0
    unresolved_confidence: float = 0.40
    empty_inventory_confidence: float = 0.0
    # Normalization confidence part for a cuisine that was rewritten by a synonym.
    synonym_confidence: float = 0.8


@dataclass(frozen=True)
class RerankConfig:
    """Routing and reply rules of the model rerank stage."""

    max_model_candidates: int = 30
    min_explanation_chars: int = 8
    model_version: str = "ranker-2026-02"
    prompt_version: str = "prompt-v1"
    fallback_explanation: str = "Ranked by the deterministic fallback ordering of match scores."


# Source column aliases per canonical field, highest priority first.
RAW_ALIASES: dict[str, tuple[str, ...]] = {
    "restaurant_id": ("Restaurant ID", "restaurant_id", "id"),
    "name": ("Restaurant Name", "restaurant_name", "name"),
    "location_city": ("City", "city", "location_city", "listed_in(city)", "listed_in_city"),
    "locality": ("Locality", "locality", "location"),
    "cuisines": ("Cuisines", "cuisines"),
    "rating": ("Aggregate rating", "rating", "rate"),
    "avg_cost_for_two": (
        "Average Cost for two",
        "avg_cost_for_two",
        "approx_cost(for two people)",
        "approx_cost_for_two_people",
    ),
}

ID_PREFIX = "row-"

CATALOG_COLUMNS = (
    "restaurant_id",
    "name",
    "location_city",
    "locality",
    "cuisines",
    "avg_cost_for_two",
    "rating",
)
