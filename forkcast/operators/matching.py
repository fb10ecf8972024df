"""Matching requests to the catalog: tier filters, counts, scores and per-request top-k.

Requests are first reduced to distinct preferences (locality, cuisine, cost bounds, minimum rating); all
matching, scoring and ranking runs once per preference and is joined back to the requests, so a popular
preference shared by many requests is ranked once.

Join keys per tier:

* strict and relaxed_budget: equi-join on (locality, tag), the catalog exploded on its distinct tags;
* relaxed_cuisine: equi-join on locality;
* widened_locality: no equality at all, only a cost range. The catalog is put into logarithmic cost buckets
  and each preference is exploded over the buckets its range touches (clipped to the catalog's own range),
  which turns the range join into an equi-join; the exact bounds are checked afterwards.

Counts never need the rows themselves: the catalog is first aggregated to (key, cost, rating) -> rows, which
collapses a hot locality to its few distinct price and rating points before any join. Ranking keeps a
literal row limit in the window predicate, so Spark applies the limit map-side (WindowGroupLimit) before the
shuffle on the preference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.config import MatchingConfig
from forkcast.functions.numbers import round_places
from forkcast.functions.text import canonicalize_tags

TIERS = ("strict", "relaxed_budget", "relaxed_cuisine", "widened_locality")
NO_CANDIDATES = "no_candidates"
PREF_COLS = ("p_locality", "p_cuisine", "p_min", "p_max", "p_rating")
# Logarithmic cost buckets per doubling of the cost, for the range join of the widened tier.
BUCKETS_PER_DOUBLING = 16


def match_catalog(catalog: DataFrame, cfg: MatchingConfig = MatchingConfig()) -> DataFrame:
    """Catalog columns used by matching: canonical tags, cost, and the rating with null read as 0."""
    return catalog.select(
        "restaurant_id",
        "source_pos",
        "locality_key",
        canonicalize_tags(F.col("cuisines"), cfg.synonyms).alias("tags"),
        F.col("avg_cost_for_two").alias("cost"),
        F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating_c"),
    )


def with_preference(normalized: DataFrame) -> DataFrame:
    """Add the preference columns to normalized requests (bounds already attached)."""
    return normalized.select(
        "*",
        F.lower(F.col("locality")).alias("p_locality"),
        F.col("cuisine").alias("p_cuisine"),
        F.col("budget_min").alias("p_min"),
        F.col("budget_max").alias("p_max"),
        F.col("minimum_rating").alias("p_rating"),
    )


def preferences(requests_with_pref: DataFrame) -> DataFrame:
    return requests_with_pref.select(*PREF_COLS).distinct()


def relaxed_bounds(cfg: MatchingConfig = MatchingConfig()) -> tuple[Column, Column]:
    lo = F.greatest(F.lit(0.0), F.col("p_min") * F.lit(cfg.relax_low_factor))
    hi = F.col("p_max") * F.lit(cfg.relax_high_factor)
    return lo, hi


def _cost_bucket(cost: Column) -> Column:
    return F.floor(F.log2(F.greatest(cost, F.lit(0.0)) + F.lit(1.0)) * F.lit(float(BUCKETS_PER_DOUBLING))).cast("int")


def _tag_rows(mc: DataFrame) -> DataFrame:
    return mc.select("*", F.explode(F.array_distinct("tags")).alias("tag"))


def _bucketed(mc: DataFrame) -> DataFrame:
    return mc.where(F.col("cost").isNotNull()).withColumn("bucket", _cost_bucket(F.col("cost")))


def _bucket_probes(prefs: DataFrame, bucketed: DataFrame) -> DataFrame:
    """Each preference exploded over the cost buckets its strict range touches, clipped to the catalog's."""
    lo_b = bucketed.select(F.min("bucket")).scalar()
    hi_b = bucketed.select(F.max("bucket")).scalar()
    first = F.greatest(_cost_bucket(F.col("p_min")) - 1, lo_b)
    last = F.least(_cost_bucket(F.col("p_max")) + 1, hi_b)
    return prefs.select("*", F.explode(F.sequence(first, F.greatest(first, last))).alias("bucket"))


def _rating_ok(rating: Column) -> Column:
    return rating >= F.col("p_rating")


def _strict_cost(cost: Column) -> Column:
    return cost.isNotNull() & (cost >= F.col("p_min")) & (cost <= F.col("p_max"))


def tier_counts(
    prefs: DataFrame, mc: DataFrame, cfg: MatchingConfig = MatchingConfig(), tiers: tuple[str, ...] = TIERS
) -> DataFrame:
    """Per preference, the number of catalog rows passing the tests of each of ``tiers`` (zeros included)."""
    prefs = spread(prefs)
    priced = mc.where(F.col("cost").isNotNull())
    hits = []
    if {"strict", "relaxed_budget"} & set(tiers):
        r_lo, r_hi = relaxed_bounds(cfg) if "relaxed_budget" in tiers else (F.col("p_min"), F.col("p_max"))
        by_tag = _tag_rows(priced).groupBy("locality_key", "tag", "cost", "rating_c").agg(F.count(F.lit(1)).alias("n"))
        hits.append(prefs.join(
            by_tag,
            (by_tag["locality_key"] == prefs["p_locality"]) & (by_tag["tag"] == prefs["p_cuisine"])
            & _rating_ok(by_tag["rating_c"]) & (by_tag["cost"] >= r_lo) & (by_tag["cost"] <= r_hi),
        ).groupBy(*PREF_COLS).agg(
            F.sum(F.when(_strict_cost(F.col("cost")), F.col("n")).otherwise(F.lit(0))).alias("n_strict"),
            F.sum("n").alias("n_relaxed_budget"),
        ))
    if "relaxed_cuisine" in tiers:
        by_loc = priced.groupBy("locality_key", "cost", "rating_c").agg(F.count(F.lit(1)).alias("n"))
        hits.append(prefs.join(
            by_loc,
            (by_loc["locality_key"] == prefs["p_locality"]) & _rating_ok(by_loc["rating_c"]) & _strict_cost(by_loc["cost"]),
        ).groupBy(*PREF_COLS).agg(F.sum("n").alias("n_relaxed_cuisine")))
    if "widened_locality" in tiers:
        bucketed = _bucketed(priced)
        by_bucket = bucketed.groupBy("bucket", "cost", "rating_c").agg(F.count(F.lit(1)).alias("n"))
        hits.append(_bucket_probes(prefs, bucketed).join(by_bucket, "bucket").where(
            _rating_ok(F.col("rating_c")) & _strict_cost(F.col("cost"))
        ).groupBy(*PREF_COLS).agg(F.sum("n").alias("n_widened_locality")))

    out = prefs
    for counted in hits:
        out = _left_on_prefs(out, counted)
    return out.select(*PREF_COLS, *[F.coalesce(F.col(f"n_{t}"), F.lit(0)).cast("bigint").alias(f"n_{t}") for t in tiers])


def _left_on_prefs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on the preference columns (null-safe, as a preference's fields may be null)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in PREF_COLS], *[c for c in right.columns if c not in PREF_COLS])
    cond = None
    for c in PREF_COLS:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left").drop(*[f"_r_{c}" for c in PREF_COLS])


def spread(prefs: DataFrame) -> DataFrame:
    """Hash-partition preferences as widely as the session's shuffles.

    The preference table is small, so Spark keeps it in few partitions and, when the catalog side is
    broadcast, those few tasks would generate and rank every pair alone.
    """
    return prefs.repartition(int(prefs.sparkSession.conf.get("spark.sql.shuffle.partitions")), *PREF_COLS)


def tier_pairs(prefs: DataFrame, mc: DataFrame, tier: str, cfg: MatchingConfig = MatchingConfig()) -> DataFrame:
    """(preference, catalog row) pairs passing one tier's tests."""
    prefs = spread(prefs)
    rating_ok = _rating_ok(F.col("rating_c"))
    if tier in ("strict", "relaxed_budget"):
        rows = _tag_rows(mc)
        cond = (rows["locality_key"] == prefs["p_locality"]) & (rows["tag"] == prefs["p_cuisine"])
        if tier == "strict":
            cost_ok = _strict_cost(rows["cost"])
        else:
            lo, hi = relaxed_bounds(cfg)
            cost_ok = rows["cost"].isNotNull() & (rows["cost"] >= lo) & (rows["cost"] <= hi)
        return prefs.join(rows, cond & (rows["rating_c"] >= prefs["p_rating"]) & cost_ok).drop("tag")
    if tier == "relaxed_cuisine":
        cond = (mc["locality_key"] == prefs["p_locality"]) & (mc["rating_c"] >= prefs["p_rating"]) & _strict_cost(mc["cost"])
        return prefs.join(mc, cond)
    if tier == "widened_locality":
        bucketed = _bucketed(mc)
        probes = _bucket_probes(prefs, bucketed)
        return probes.join(bucketed, "bucket").where(rating_ok & _strict_cost(F.col("cost"))).drop("bucket")
    raise ValueError(f"unknown tier {tier}")


def _pool(rows: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """The ``limit`` earliest rows (by source position) of each class of rows sharing ``keys``.

    The limit is a literal, so Spark keeps at most ``limit`` rows per class in each map task before the
    shuffle, and a class holding a large share of the catalog costs no more than a small one.
    """
    w = Window.partitionBy(*keys).orderBy("source_pos")
    return rows.withColumn("_pool_rank", F.row_number().over(w)).where(F.col("_pool_rank") <= F.lit(limit)).drop("_pool_rank")


def _ranking_classes(mc: DataFrame, tier: str) -> tuple[DataFrame, list[str]]:
    """Priced catalog rows with the columns of their class: all rows of a class score the same for a preference.

    A row stands in one class for each of its tags (``by_tag``). Tiers that ignore the cuisine add a class without tag,
    where the row counts as lacking the preference's cuisine. ``area`` is the locality, or the cost bucket in the widened
    tier.
    """
    area = _cost_bucket(F.col("cost")) if tier == "widened_locality" else F.col("locality_key")
    priced = mc.where(F.col("cost").isNotNull()).withColumn("area", area)
    rows = _tag_rows(priced).withColumn("by_tag", F.lit(True))
    if tier in ("relaxed_cuisine", "widened_locality"):
        rows = rows.unionByName(priced.withColumns({"tag": F.lit(""), "by_tag": F.lit(False)}))
    return rows, ["by_tag", "area", "tag", "cost", "rating_c"]


def _class_probes(prefs: DataFrame, mc: DataFrame, tier: str) -> DataFrame:
    """Each preference with the areas and tags of the classes that it may draw from."""
    if tier == "widened_locality":
        probes = _bucket_probes(prefs, _bucketed(mc)).withColumnRenamed("bucket", "area")
    else:
        probes = prefs.withColumn("area", F.col("p_locality"))
    kinds = [F.struct(F.lit(True).alias("by_tag"), F.col("p_cuisine").alias("tag"))]
    if tier in ("relaxed_cuisine", "widened_locality"):
        kinds.append(F.struct(F.lit(False).alias("by_tag"), F.lit("").alias("tag")))
    return probes.select("*", F.inline(F.array(*kinds)))


def ranking_pairs(
    prefs: DataFrame, mc: DataFrame, tier: str, limit: int, cfg: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Pairs of one tier that are enough to rank each preference's best ``limit`` rows exactly.

    For a preference, the score of a row depends only on its cost, its rating and whether it carries the
    preference's cuisine; ties go to the smaller source position. So classes of rows are scored first. Once the
    classes down to some score hold ``limit`` rows, no class below that score can matter. Only then are rows fetched, and
    only the ``limit`` earliest of each class left. A row's class without tag gives at most its true score, so counting
    those classes and the tag classes apart never cuts too early.
    """
    rows, keys = _ranking_classes(mc, tier)
    classes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    lo, hi = relaxed_bounds(cfg) if tier == "relaxed_budget" else (F.col("p_min"), F.col("p_max"))
    drawn = _class_probes(spread(prefs), mc, tier).join(classes, ["by_tag", "area", "tag"]).where(
        _rating_ok(F.col("rating_c")) & (F.col("cost") >= lo) & (F.col("cost") <= hi)
    )
    no_tags = F.array().cast("array<string>")
    drawn = scored(drawn.withColumn("tags", F.when(F.col("by_tag"), F.array("p_cuisine")).otherwise(no_tags)), cfg)
    # Rows of equal score are peers in this window, so a score counts with all its classes or not at all.
    down = Window.partitionBy(*PREF_COLS).orderBy(F.col("score").desc())
    held = F.greatest(*[F.sum(F.when(F.col("by_tag") == kind, F.col("n")).otherwise(0)).over(down) for kind in (True, False)])
    lowest = F.max(F.when(F.col("held") >= F.lit(limit), F.col("score"))).over(Window.partitionBy(*PREF_COLS))
    reached = drawn.withColumn("held", held).withColumn("lowest", lowest).where(
        F.col("lowest").isNull() | (F.col("score") >= F.col("lowest"))
    ).select(*PREF_COLS, *keys)
    pairs = reached.join(_pool(rows, keys, limit), keys)
    has_cuisine = F.coalesce(F.array_contains("tags", F.col("p_cuisine")), F.lit(False))
    return pairs.where(F.col("by_tag") | ~has_cuisine).select(*PREF_COLS, *mc.columns)


def score_columns(cfg: MatchingConfig = MatchingConfig()) -> tuple[list[Column], Column]:
    """Score parts and the weighted score of a pair, added in a fixed order so doubles are reproducible."""
    w = cfg.weights
    mid = (F.col("p_min") + F.col("p_max")) / F.lit(2.0)
    rating_part = F.col("rating_c") / F.lit(5.0)
    cuisine_match = F.when(F.array_contains(F.col("tags"), F.col("p_cuisine")), F.lit(1.0)).otherwise(F.lit(w.cuisine_miss))
    fit = F.lit(1.0) - F.abs(F.col("cost") - mid) / F.greatest(mid, F.lit(1.0))
    budget_fit = F.when(F.col("cost").isNull(), F.lit(w.unknown_cost_fit)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), fit))
    )
    score = (
        F.lit(w.rating) * F.col("rating_part")
        + F.lit(w.cuisine_match) * F.col("cuisine_match")
        + F.lit(w.budget_fit) * F.col("budget_fit")
        + F.lit(w.popularity) * F.col("popularity")
    )
    return [
        rating_part.alias("rating_part"),
        cuisine_match.alias("cuisine_match"),
        budget_fit.alias("budget_fit"),
        rating_part.alias("popularity"),
    ], score


def scored(pairs: DataFrame, cfg: MatchingConfig = MatchingConfig()) -> DataFrame:
    parts, score = score_columns(cfg)
    return pairs.select("*", *parts).withColumn("score", score)


def rank_per_preference(scored_pairs: DataFrame, limit: int) -> DataFrame:
    """Rank pairs per preference by score (desc), ties by source position; keep ranks up to ``limit``.

    ``limit`` is a literal, so Spark limits each map-side partition before the shuffle.
    """
    w = Window.partitionBy(*PREF_COLS).orderBy(F.col("score").desc(), F.col("source_pos").asc())
    return scored_pairs.withColumn("candidate_rank", F.row_number().over(w)).where(F.col("candidate_rank") <= F.lit(limit))


def join_to_requests(requests_with_pref: DataFrame, ranked: DataFrame, cut: bool = True) -> DataFrame:
    """Attach per-preference rows to each request; ranked rows are cut at the request's own top_k."""
    r = ranked.select(*[F.col(c).alias(f"_k_{c}") for c in PREF_COLS], *[c for c in ranked.columns if c not in PREF_COLS])
    cond = None
    for c in PREF_COLS:
        e = requests_with_pref[c].eqNullSafe(r[f"_k_{c}"])
        cond = e if cond is None else cond & e
    joined = requests_with_pref.join(r, cond)
    if cut:
        joined = joined.where(F.col("candidate_rank") <= F.col("top_k"))
    return joined.drop(*[f"_k_{c}" for c in PREF_COLS])


def rounded_scores(df: DataFrame) -> DataFrame:
    """Scores and parts rounded to 4 places, after ranking on the exact values."""
    return df.withColumns({c: round_places(F.col(c), 4) for c in ("score", "rating_part", "cuisine_match", "budget_fit", "popularity")})
