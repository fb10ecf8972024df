"""Catalog and demand insights: venue counts per city, cross-city venues, tag supply, unmet demand and
venue exposure in recommendations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.text import canonicalize_tags, key_text
from forkcast.operators.ranking import venue_columns


def approx_venues_per_city(catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per city: exact listing count and a HyperLogLog++ estimate of distinct venues (relative sd ``rsd``)."""
    venue = F.concat_ws("\u0000", key_text(F.col("name")), key_text(F.coalesce(F.col("locality"), F.lit(""))))
    return catalog.groupBy("location_city").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.approx_count_distinct(venue, rsd).cast("bigint").alias("venues_estimate"),
    )


def cross_city_venues(catalog: DataFrame) -> DataFrame:
    """Venues listed under more than one distinct city, with the sorted cities and the listing count."""
    keyed = catalog.select(*venue_columns(F.col("name"), F.col("locality")), "location_city")
    per_city = keyed.groupBy("venue_name", "venue_locality", "location_city").agg(F.count(F.lit(1)).alias("_n"))
    venues = per_city.groupBy("venue_name", "venue_locality").agg(
        F.array_sort(F.collect_list("location_city")).alias("cities"),
        F.count(F.lit(1)).cast("bigint").alias("city_count"),
        F.sum("_n").cast("bigint").alias("listings"),
    )
    return venues.where(F.col("city_count") > 1)


def locality_tag_supply(catalog: DataFrame, synonyms: Mapping[str, str]) -> DataFrame:
    """Per (locality key, canonical tag): catalog rows carrying the tag, each row counted once."""
    rows = catalog.select(
        key_text(F.col("locality")).alias("locality_key"),
        F.explode(F.array_distinct(canonicalize_tags(F.col("cuisines"), synonyms))).alias("tag"),
    ).where(F.col("locality_key").isNotNull() & (F.col("locality_key") != ""))
    return rows.groupBy("locality_key", "tag").agg(F.count(F.lit(1)).cast("bigint").alias("venues"))


def unmatched_demand(normalized: DataFrame, outcome: DataFrame, resolved_at: float = 0.6) -> DataFrame:
    """Requests without candidates, by resolved locality (lower case) and cuisine."""
    missed = normalized.join(outcome.where(F.col("tier") == "no_candidates").select("request_id"), "request_id", "left_semi")
    return missed.groupBy(F.lower(F.col("locality")).alias("locality"), "cuisine").agg(
        F.count_distinct("request_id").cast("bigint").alias("requests"),
        F.count_distinct(F.when(F.col("location_match_confidence") >= resolved_at, F.col("request_id"))).cast("bigint").alias("resolved"),
    )


def venue_exposure(items: DataFrame) -> DataFrame:
    """Per recommended venue id: appearances, first places and picks made by the model."""
    return items.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("appearances"),
        F.count_if(F.col("item_rank") == 1).cast("bigint").alias("first_place"),
        F.count_if(F.col("origin") == "model").cast("bigint").alias("via_model"),
    )
