"""Comparing two versions of something: catalog releases, shortlists, and the replies of model versions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.config import RerankConfig
from forkcast.functions.text import canonicalize_tags
from forkcast.operators.rerank import read_picks

VENUE = ("name", "location_city", "locality")


def release_diff(published: DataFrame, new: DataFrame, synonyms: Mapping[str, str]) -> DataFrame:
    """One row per venue of either catalog, with its ``status``: added, removed, changed or unchanged.

    A venue is its name, city and locality, where missing localities equal each other. It has changed if its rating, cost or
    set of canonical cuisine tags differs. Columns ``old_`` are from ``published``, columns ``new_`` from ``new``.
    """

    def side(catalog: DataFrame, prefix: str) -> DataFrame:
        tags = F.array_sort(F.array_distinct(canonicalize_tags(F.col("cuisines"), synonyms)))
        facts = F.struct("restaurant_id", "rating", F.col("avg_cost_for_two").alias("cost"), tags.alias("tags"))
        return catalog.select(*[F.col(c).alias(f"{prefix}_{c}") for c in VENUE], facts.alias(prefix))

    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in VENUE]
    both = side(published, "old").join(side(new, "new"), same, "full_outer")
    equal = F.lit(True)
    for fact in ("rating", "cost", "tags"):
        equal &= F.col(f"old.{fact}").eqNullSafe(F.col(f"new.{fact}"))
    status = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(equal, "unchanged").otherwise("changed")
    )
    return both.select(
        *[F.coalesce(f"new_{c}", f"old_{c}").alias(c) for c in VENUE],
        status.alias("status"),
        *[F.col(f"{side_}.{fact}").alias(f"{side_}_{fact}") for fact in ("restaurant_id", "rating", "cost") for side_ in ("old", "new")],
    )


def shortlist_changes(requests: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per request: the sizes of its shortlist ``before`` and ``after``, how many venues both have (``kept``), and whether both
    begin with the same one (``same_first``, null if either is empty)."""
    key = ["request_id", "restaurant_id"]
    sides = [s.select(*key, F.col("candidate_rank").alias(n)) for s, n in ((before, "old"), (after, "new"))]
    first = [F.max(F.when(F.col(n) == 1, F.col("restaurant_id"))) for n in ("old", "new")]
    changes = sides[0].join(sides[1], key, "full_outer").groupBy("request_id").agg(
        F.count("old").alias("before"), F.count("new").alias("after"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()).alias("kept"), (first[0] == first[1]).alias("same_first"),
    )
    zeros = [F.coalesce(c, F.lit(0)).alias(c) for c in ("before", "after", "kept")]
    return requests.select("request_id").join(changes, "request_id", "left").select("request_id", *zeros, "same_first")


def _top_picks(replies: DataFrame, requests: DataFrame, cfg: RerankConfig) -> DataFrame:
    ids = F.transform("_picks", lambda p: p["restaurant_id"])
    usable = read_picks(replies, cfg).where("shape_ok").join(requests.select("request_id", "top_k"), "request_id")
    return usable.select(
        "request_id", "model_version", F.array_distinct(F.slice(ids, F.lit(1), F.col("top_k"))).alias("top"), F.get(ids, 0).alias("first")
    )


def version_agreement(requests: DataFrame, replies: DataFrame, cfg: RerankConfig = RerankConfig()) -> DataFrame:
    """For each request and pair of model versions: how far their top picks overlap.

    ``replies`` has one row per request and version. Replies that break a rule other than naming venues outside the shortlist
    are left out, and so are those to other requests. Top picks are the different ids among the first ``top_k``.
    """
    a, b = (
        _top_picks(replies, requests, cfg).select("request_id", *[F.col(c).alias(f"{c}_{side}") for c in ("model_version", "top", "first")])
        for side in "ab"
    )
    pairs = a.join(b, "request_id").where("model_version_a < model_version_b")
    shared, either = F.size(F.array_intersect("top_a", "top_b")), F.size(F.array_union("top_a", "top_b"))
    return pairs.select(
        "request_id", F.col("model_version_a").alias("version_a"), F.col("model_version_b").alias("version_b"),
        F.size("top_a").alias("picks_a"), F.size("top_b").alias("picks_b"), shared.alias("shared"),
        F.when(either == 0, 1.0).otherwise(shared / either).alias("overlap"), (F.col("first_a") == F.col("first_b")).alias("same_first"),
    )


def preferred_replies(first: DataFrame, second: DataFrame) -> DataFrame:
    """One reply per request and model version from two tables; where both have one, that of ``first``."""
    rows = [t.select("request_id", "model_version", F.struct(F.lit(k).alias("order"), "reply").alias("choice")) for k, t in enumerate((first, second))]
    chosen = rows[0].union(rows[1]).groupBy("request_id", "model_version").agg(F.min("choice").alias("choice"))
    return chosen.select("request_id", "model_version", "choice.reply")


def supply_and_demand(catalog: DataFrame, normalized: DataFrame, shortlist: DataFrame) -> DataFrame:
    """Per locality: venues of the catalog, requests for it, how many of them were answered, and their candidates."""
    venues = catalog.where("locality_key is not null").groupBy("locality_key").agg(F.count("*").alias("venues"))
    found = shortlist.groupBy("request_id").agg(F.count("*").alias("found"))
    asked = normalized.select("request_id", F.lower("locality").alias("locality_key")).join(found, "request_id", "left")
    demand = asked.groupBy("locality_key").agg(
        F.count("*").alias("requests"), F.count("found").alias("answered"), F.sum("found").alias("candidates")
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("venues", "requests", "answered", "candidates")]
    return venues.join(demand, "locality_key", "full_outer").select("locality_key", *counts)
