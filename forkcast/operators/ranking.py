"""Deterministic ranking of shortlists and the response items built from it.

Shortlists hold at most ``top_k`` (<= 200) rows per request, so the per-request windows here work on
bounded groups whatever the size of the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.config import RerankConfig
from forkcast.functions.numbers import round_int_half_even
from forkcast.functions.text import key_text, title_case


def venue_columns(name: Column, locality: Column) -> list[Column]:
    """The venue key: trimmed lower-case name and locality ('' when null)."""
    return [key_text(name).alias("venue_name"), key_text(F.coalesce(locality, F.lit(""))).alias("venue_locality")]


def fit_score(score4: Column) -> Column:
    """The 4-place score times 100, rounded half to even, clamped to 1..100."""
    return F.greatest(F.lit(1), F.least(F.lit(100), round_int_half_even(score4 * F.lit(100.0)).cast("int")))


def first_tag_title(cuisines: Column) -> Column:
    """First tag title-cased, or 'Unknown' when there are no tags."""
    return F.coalesce(title_case(F.get(cuisines, 0)), F.lit("Unknown"))


def first_of_each_venue(rows: DataFrame, *order: Column) -> DataFrame:
    """Walk each request's rows in the given order, keep the first row of each venue, number the kept rows up to top_k.

    Both windows lie within a request, so rows that are already partitioned by request_id are not shuffled again.
    """
    with_venue = rows.select("*", *venue_columns(F.col("name"), F.col("locality")))
    first = Window.partitionBy("request_id", "venue_name", "venue_locality").orderBy(*order)
    kept = with_venue.withColumn("_nth", F.row_number().over(first)).where(F.col("_nth") == 1).drop("_nth")
    ranked = kept.withColumn("item_rank", F.row_number().over(Window.partitionBy("request_id").orderBy(*order)))
    return ranked.where(F.col("item_rank") <= F.col("top_k")).withColumn("fit_score", fit_score(F.col("candidate_score")))


def rank_distinct_venues(shortlist: DataFrame) -> DataFrame:
    """Walk each shortlist by candidate_rank, keep the first row of each venue, number the kept rows.

    Expects request_id, candidate_rank, top_k, name, locality and the rounded candidate_score.
    """
    return first_of_each_venue(shortlist.repartition("request_id"), F.col("candidate_rank"))


def recommendation_items(ranked: DataFrame, cfg: RerankConfig = RerankConfig(), *extra: str) -> DataFrame:
    """Shape ranked rows as response items with the deterministic explanation; ``extra`` columns are kept."""
    return ranked.select(
        "request_id",
        F.col("item_rank").cast("int").alias("item_rank"),
        "restaurant_id",
        F.col("name").alias("restaurant_name"),
        "locality",
        first_tag_title(F.col("cuisines")).alias("cuisine"),
        "rating",
        F.col("avg_cost_for_two").alias("estimated_cost"),
        F.col("fit_score").cast("int").alias("fit_score"),
        F.lit(cfg.fallback_explanation).alias("explanation"),
        "venue_name",
        "venue_locality",
        *extra,
    )
