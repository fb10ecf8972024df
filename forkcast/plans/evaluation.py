"""Offline evaluation: run named scenarios through recommendation in one batch and report coverage.

Scenarios are just a small request table keyed by name, so the evaluation is one retrieval run plus two
aggregations; an invalid scenario becomes an error row instead of stopping the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.config import MatchingConfig
from forkcast.functions.numbers import round_places
from forkcast.operators.ranking import rank_distinct_venues
from forkcast.operators.requests import accepted, validate
from forkcast.plans import retrieval as RET


def evaluate_scenarios(scenarios: DataFrame, catalog: DataFrame, cfg: MatchingConfig = MatchingConfig()) -> DataFrame:
    """One row per scenario: recommendation_count, fallback_tier and status ('ok' or 'error')."""
    requests = scenarios.withColumn("request_id", F.col("name"))
    checked = validate(requests, cfg)
    normalized = RET.normalize(accepted(checked), catalog, cfg)
    shortlist = RET.shortlist(normalized, catalog, cfg)
    counts = rank_distinct_venues(shortlist).groupBy("request_id").agg(F.count(F.lit(1)).alias("_items"))
    out = checked.select("request_id", "accepted").join(counts, "request_id", "left")
    ok = F.col("accepted")
    return out.select(
        F.col("request_id").alias("scenario"),
        F.when(ok, F.coalesce(F.col("_items"), F.lit(0))).otherwise(F.lit(0)).cast("int").alias("recommendation_count"),
        F.when(ok, F.when(F.col("_items") > 0, F.lit("strict")).otherwise(F.lit("no_candidates"))).alias("fallback_tier"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
    )


def coverage(results: DataFrame) -> DataFrame:
    """Totals and the share of scenarios with at least one recommendation, to 2 places (0 when none)."""
    totals = results.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_scenarios"),
        F.count_if(F.col("recommendation_count") > 0).cast("bigint").alias("non_empty_recommendation_scenarios"),
    )
    rate = F.col("non_empty_recommendation_scenarios") / F.greatest(F.col("total_scenarios"), F.lit(1))
    return totals.select("*", round_places(rate.cast("double"), 2).alias("coverage_rate"))


def evaluation_report(results: DataFrame) -> DataFrame:
    """One row: totals, coverage and the per-scenario results ordered by scenario name."""
    per = results.agg(F.array_sort(F.collect_list(F.struct("scenario", "recommendation_count", "fallback_tier", "status"))).alias("results"))
    return coverage(results).withColumn("results", per.select("results").scalar())
