"""Retrieval plans: requests and a curated catalog to scored, ranked shortlists.

Everything here is one lazy plan per call; Catalyst pushes the filters and prunes the columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.config import MatchingConfig
from forkcast.functions.numbers import round_places
from forkcast.functions.text import canonicalize_tags
from forkcast.operators import matching as M
from forkcast.operators.locality import inventory, resolve_locations
from forkcast.operators.requests import canonical_cuisine, normalization_confidence, with_budget
from forkcast.session import cut_lineage


def normalize(
    accepted_requests: DataFrame, catalog: DataFrame, cfg: MatchingConfig = MatchingConfig(), localities: DataFrame | None = None
) -> DataFrame:
    """Accepted requests with resolved locality, canonical cuisine, band, bounds and confidences.

    ``localities`` is the catalog's inventory, if the caller has it at hand.
    """
    # Every pass of the locality search reads the inventory, so the catalog is scanned for it once.
    loc = resolve_locations(accepted_requests, localities or cut_lineage(inventory(catalog)), cfg)
    canon, synonym_used = canonical_cuisine(cfg)
    base = with_budget(accepted_requests, cfg).select(
        "request_id",
        F.col("band").alias("budget"),
        canon.alias("cuisine"),
        synonym_used.alias("_synonym"),
        F.col("minimum_rating").cast("double").alias("minimum_rating"),
        F.col("top_k").cast("int").alias("top_k"),
        "additional_preferences",
        "budget_min",
        "budget_max",
    )
    joined = base.join(loc, "request_id")
    return joined.select(
        "request_id",
        "locality",
        F.col("confidence").alias("location_match_confidence"),
        "budget",
        "cuisine",
        "minimum_rating",
        "top_k",
        normalization_confidence(F.col("_synonym"), F.col("confidence"), cfg).alias("normalization_confidence"),
        "additional_preferences",
        "budget_min",
        "budget_max",
    )


def _match_catalog(catalog: DataFrame, cfg: MatchingConfig) -> DataFrame:
    """Matching columns plus the facts a shortlist row carries (tags canonical)."""
    return catalog.select(
        "restaurant_id",
        "source_pos",
        "locality_key",
        canonicalize_tags(F.col("cuisines"), cfg.synonyms).alias("tags"),
        F.col("avg_cost_for_two").alias("cost"),
        F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating_c"),
        "name",
        F.col("locality").alias("cand_locality"),
        "rating",
        "avg_cost_for_two",
    )


def _shortlist_rows(per_request: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    ranked = M.rounded_scores(per_request)
    return ranked.select(
        "request_id",
        F.col("candidate_rank").cast("int").alias("candidate_rank"),
        "restaurant_id",
        "name",
        F.col("cand_locality").alias("locality"),
        F.col("tags").alias("cuisines"),
        "rating",
        "avg_cost_for_two",
        F.col("score").alias("candidate_score"),
        "rating_part",
        "cuisine_match",
        "budget_fit",
        "popularity",
        "source_pos",
        "top_k",
        *extra,
    )


def scored_pairs(normalized: DataFrame, catalog: DataFrame, tier: str = "strict", cfg: MatchingConfig = MatchingConfig()) -> DataFrame:
    """Every (request, catalog row) pair passing one tier's tests, with unrounded score parts."""
    rp = M.with_preference(normalized)
    pairs = M.tier_pairs(M.preferences(rp), _match_catalog(catalog, cfg), tier, cfg)
    return M.join_to_requests(rp, M.scored(pairs, cfg), cut=False)


def shortlist(normalized: DataFrame, catalog: DataFrame, cfg: MatchingConfig = MatchingConfig()) -> DataFrame:
    """Each request's best top_k strict matches, ranked by score then source position, rounded after ranking."""
    rp = M.with_preference(normalized)
    pairs = M.ranking_pairs(M.preferences(rp), _match_catalog(catalog, cfg), "strict", cfg.max_top_k, cfg)
    # Ranking shuffles the pairs, so the score's parts are worked out again afterwards instead of going along.
    facts = ("restaurant_id", "source_pos", "tags", "name", "cand_locality", "rating", "avg_cost_for_two")
    ranked = M.rank_per_preference(M.scored(pairs, cfg).select(*M.PREF_COLS, *facts, "score"), cfg.max_top_k)
    parts, _ = M.score_columns(cfg)
    inputs = {"cost": F.col("avg_cost_for_two"), "rating_c": F.coalesce(F.col("rating"), F.lit(0.0))}
    return _shortlist_rows(M.join_to_requests(rp, ranked.withColumns(inputs).select(*ranked.columns, *parts)))


def match_counts(
    normalized: DataFrame, catalog: DataFrame, cfg: MatchingConfig = MatchingConfig(), tiers: tuple[str, ...] = M.TIERS
) -> DataFrame:
    """Per request, how many catalog rows pass each of ``tiers`` (one row per request, zeros included)."""
    rp = M.with_preference(normalized)
    counts = M.tier_counts(M.preferences(rp), M.match_catalog(catalog, cfg), cfg, tiers)
    return M.join_to_requests(rp, counts, cut=False)


def outcome(normalized: DataFrame, shortlist_rows: DataFrame) -> DataFrame:
    """Per request: candidate count and tier (strict when any candidate, else no_candidates)."""
    counts = shortlist_rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("candidate_count"))
    out = normalized.select("request_id").join(counts, "request_id", "left")
    n = F.coalesce(F.col("candidate_count"), F.lit(0)).cast("bigint")
    return out.select(
        "request_id",
        n.alias("candidate_count"),
        F.when(n > 0, F.lit("strict")).otherwise(F.lit(M.NO_CANDIDATES)).alias("tier"),
    )


def relaxed_shortlist(normalized: DataFrame, catalog: DataFrame, cfg: MatchingConfig = MatchingConfig()) -> DataFrame:
    """Per request, the first tier with any match answers; unanswered requests get one row with no candidate."""
    rp = M.with_preference(normalized)
    prefs = M.preferences(rp)
    counts = M.tier_counts(prefs, M.match_catalog(catalog, cfg), cfg)
    tier = F.lit(M.NO_CANDIDATES)
    for t in reversed(M.TIERS):
        tier = F.when(F.col(f"n_{t}") > 0, F.lit(t)).otherwise(tier)
    # One row per distinct preference, read by every tier branch below: computed once.
    chosen = cut_lineage(counts.select(*M.PREF_COLS, tier.alias("tier")))
    # The widened tier ignores the locality: without it, its requests share far fewer preferences.
    rp = M.join_to_requests(rp, chosen, cut=False).withColumn(
        "p_locality", F.when(F.col("tier") != "widened_locality", F.col("p_locality"))
    )
    chosen = rp.select(*M.PREF_COLS, "tier").distinct()
    mc = M.match_catalog(catalog, cfg)
    parts = [
        M.ranking_pairs(chosen.where(F.col("tier") == t).drop("tier"), mc, t, cfg.max_top_k, cfg)
        for t in M.TIERS
    ]
    pairs = parts[0]
    for p in parts[1:]:
        pairs = pairs.unionByName(p)
    # Rank narrow rows only: the widest tier can pair a preference with much of the catalog.
    narrow = M.scored(pairs, cfg).select(*M.PREF_COLS, "restaurant_id", "source_pos", "score")
    ranked = M.rank_per_preference(narrow, cfg.max_top_k)
    answered = M.join_to_requests(rp, ranked).select(
        "request_id", F.col("candidate_rank").cast("int").alias("candidate_rank"), "restaurant_id",
        round_places(F.col("score"), 4).alias("candidate_score"), "tier",
    )
    empty = rp.where(F.col("tier") == M.NO_CANDIDATES).select(
        "request_id",
        F.lit(None).cast("int").alias("candidate_rank"),
        F.lit(None).cast("string").alias("restaurant_id"),
        F.lit(None).cast("double").alias("candidate_score"),
        "tier",
    )
    return answered.unionByName(empty)
