"""Recommendation plans: shortlists to final ordered items and one response per request.

Per request: an empty shortlist gives no items; a long shortlist, a missing or an invalid reply gives the
deterministic ranking; otherwise the model's picks come first, backfilled from the deterministic ranking.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.config import RerankConfig
from forkcast.operators import rerank as R

ITEM_COLUMNS = (
    "request_id",
    "item_rank",
    "restaurant_id",
    "restaurant_name",
    "locality",
    "cuisine",
    "rating",
    "estimated_cost",
    "explanation",
    "fit_score",
    "origin",
    "llm_used",
)


@dataclass
class RerankStages:
    """Intermediate tables of one rerank run, for jobs that report on a single stage."""

    routes: DataFrame
    arrays: DataFrame
    checked: DataFrame
    items: DataFrame


def rerank(normalized: DataFrame, shortlist: DataFrame, replies: DataFrame, cfg: RerankConfig = RerankConfig()) -> RerankStages:
    """Final items per request from shortlists and recorded replies of one model version."""
    routes = R.route(R.candidate_counts(normalized, shortlist), cfg)
    model_routed = routes.where(F.col("route") == R.ROUTE_MODEL).select("request_id")
    # A shortlist that goes to the model has no ranks beyond the model's limit.
    arrays = R.shortlist_ids(shortlist.where(F.col("candidate_rank") <= cfg.max_model_candidates))
    checked = R.check_replies(replies.join(model_routed, "request_id", "left_semi"), arrays, cfg)
    items = R.backfill(R.ground_picks(checked, shortlist), cfg).select(*ITEM_COLUMNS)
    return RerankStages(routes=routes, arrays=arrays, checked=checked, items=items)


def responses(
    normalized: DataFrame,
    shortlist: DataFrame,
    items: DataFrame,
    cfg: RerankConfig = RerankConfig(),
    data_version: str | None = None,
) -> DataFrame:
    """One row per normalized request: the echo, item count, tier and version metadata, plus the ordered
    items as a nested array (empty results included)."""
    version = data_version or datetime.now(timezone.utc).date().isoformat()
    item_struct = F.struct(*[c for c in ITEM_COLUMNS if c not in ("request_id", "llm_used")])
    per_request = items.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("item_count"),
        F.max("llm_used").alias("llm_used"),
        F.array_sort(F.collect_list(item_struct)).alias("items"),
    )
    has_candidates = shortlist.select("request_id").distinct().withColumn("_has", F.lit(True))
    out = normalized.join(per_request, "request_id", "left").join(has_candidates, "request_id", "left")
    return out.select(
        "request_id",
        "locality",
        "location_match_confidence",
        "budget",
        "cuisine",
        "minimum_rating",
        "top_k",
        "normalization_confidence",
        F.coalesce(F.col("item_count"), F.lit(0)).cast("int").alias("item_count"),
        F.when(F.col("_has"), F.lit("strict")).otherwise(F.lit("no_candidates")).alias("fallback_tier"),
        F.coalesce(F.col("llm_used"), F.lit(False)).alias("llm_used"),
        F.lit(cfg.prompt_version).alias("prompt_version"),
        F.lit(cfg.model_version).alias("model_version"),
        F.lit(version).alias("data_version"),
        F.coalesce(F.col("items"), F.array().cast(per_request.schema["items"].dataType)).alias("items"),
    )


def flat_items(responses: DataFrame) -> DataFrame:
    """The items of nested responses, one row each."""
    return responses.select("request_id", "llm_used", F.inline("items")).select(*ITEM_COLUMNS)
