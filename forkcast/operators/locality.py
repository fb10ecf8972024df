"""Locality resolution: match request locations to the catalog's locality inventory.

Exact matches are a plain equi-join on the trimmed lower-case text. Only the distinct texts left over are
fuzzy-scored, in passes at falling cutoffs. A high cutoff admits few partners, and most misspellings are settled there;
only texts without a partner that close go on to the next, wider pass. Within a pass, candidates come from an equi-join
on rare characters (prefix filtering), so no cross join is formed and the best match is the one that scoring all pairs
would find.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.config import MatchingConfig
from forkcast.functions.numbers import round_places
from forkcast.functions.similarity import similarity
from forkcast.functions.text import clean_text, key_text, title_case
from forkcast.session import cut_lineage


def inventory(catalog: DataFrame) -> DataFrame:
    """Distinct non-blank lower-case locality keys with the smallest source position that carries each."""
    keyed = catalog.select(key_text(F.col("locality")).alias("locality_key"), "source_pos")
    return (
        keyed.where(F.col("locality_key").isNotNull() & (F.col("locality_key") != ""))
        .groupBy("locality_key")
        .agg(F.min("source_pos").alias("first_pos"))
    )


def exact_matches(requests: DataFrame, inv: DataFrame) -> DataFrame:
    """Requests whose trimmed lower-case location equals a locality key: that locality, confidence 1.0."""
    keyed = requests.select("request_id", key_text(F.col("location")).alias("_t"))
    return keyed.join(inv, keyed["_t"] == inv["locality_key"]).select(
        "request_id", title_case(F.col("locality_key")).alias("locality"), F.lit(1.0).alias("confidence")
    )


# Similarities at which passes of the fuzzy search stop, before the last one at the configured cutoff.
PASS_CUTOFFS = (85.0, 70.0)


def character_tokens(strings: DataFrame) -> DataFrame:
    """``text`` and ``tokens``: a token for the n-th occurrence of each character, those that few strings have first.

    Equal characters pair up in a common subsequence, so it is at most as long as the number of shared tokens.
    """
    chars = strings.select("text").distinct().select("text", F.explode(F.regexp_extract_all("text", F.lit(r"(?s)(.)"), 1)).alias("ch"))
    counted = chars.groupBy("text", "ch").agg(F.count(F.lit(1)).alias("n"))
    numbered = F.transform(F.sequence(F.lit(1), F.col("n").cast("int")), lambda n: F.concat("ch", n.cast("string")))
    tokens = counted.select("text", F.explode(numbered).alias("token"))
    spread = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("strings"))
    ordered = F.array_sort(F.collect_list(F.struct("strings", "token")))
    return tokens.join(spread, "token").groupBy("text").agg(F.transform(ordered, lambda t: t["token"]).alias("tokens"))


def _rarest(tokens: Column, cutoff: float) -> Column:
    """So many of a text's rarest tokens that any two texts as similar as the cutoff have one of them in common.

    With f = cutoff / 200, such a pair shares at least f * (la + lb) tokens, and a partner of a text of length l is
    at least l * f / (1 - f) long, so every pair of a text shares at least floor(l * f / (1 - f)) tokens. Two
    token lists in the same order that share s tokens have a common one among their first (size - s + 1).
    """
    f = cutoff / 200.0
    shared = F.floor(F.size(tokens) * F.lit(f / (1.0 - f))).cast("int")
    return F.slice(tokens, F.lit(1), F.size(tokens) - shared + 1)


def candidate_pairs(texts: DataFrame, keys: DataFrame, cutoff: float) -> DataFrame:
    """Pairs of ``texts`` (_t, tokens) and ``keys`` (locality_key, first_pos, key_tokens) whose characters allow the cutoff.

    Every pair that reaches the cutoff is among them, once.
    """
    left = texts.withColumn("_rare", _rarest(F.col("tokens"), cutoff)).withColumn("_token", F.explode("_rare"))
    right = keys.withColumn("_key_rare", _rarest(F.col("key_tokens"), cutoff)).withColumn("_token", F.explode("_key_rare"))
    # A pair meets at each rare token it shares and counts at the first.
    once = F.col("_token") == F.get(F.array_intersect("_rare", "_key_rare"), 0)
    shared = F.size(F.array_intersect("tokens", "key_tokens"))
    enough = 200.0 * shared >= F.lit(cutoff) * (F.size("tokens") + F.size("key_tokens"))
    return left.join(right, "_token").where(once & enough).select("_t", "locality_key", "first_pos")


def best_fuzzy_partner(texts: DataFrame, inv: DataFrame, cutoff: float) -> DataFrame:
    """For each distinct text ``_t`` with a locality key at least as similar as the cutoff: the most similar one, ties to
    first_pos, as ``_best_key`` and ``_best_sim``. Other texts get no row."""
    names = texts.select(F.col("_t").alias("text")).union(inv.select("locality_key"))
    tokens = cut_lineage(character_tokens(names))
    left = texts.join(tokens, texts["_t"] == tokens["text"]).select("_t", "tokens")
    keys = inv.join(tokens, inv["locality_key"] == tokens["text"]).select("locality_key", "first_pos", F.col("tokens").alias("key_tokens"))
    settled = []
    for level in [*(c for c in PASS_CUTOFFS if c > cutoff), cutoff]:
        # Dealt out by text, as scoring is Python work.
        pairs = candidate_pairs(left, keys, level).repartition("_t").withColumn("_sim", similarity(F.col("_t"), F.col("locality_key")))
        best = pairs.where(F.col("_sim") >= level).groupBy("_t").agg(
            F.max_by(F.struct("locality_key", "_sim"), F.struct("_sim", -F.col("first_pos"))).alias("_best")
        )
        settled.append(cut_lineage(best.select("_t", F.col("_best.locality_key").alias("_best_key"), F.col("_best._sim").alias("_best_sim"))))
        left = left.join(settled[-1], "_t", "left_anti")
    return reduce(DataFrame.unionAll, settled)


def fuzzy_matches(requests: DataFrame, inv: DataFrame, cfg: MatchingConfig = MatchingConfig()) -> DataFrame:
    """Resolve requests without an exact match: best key when similar enough, else the cleaned location."""
    keyed = requests.select("request_id", "location", key_text(F.col("location")).alias("_t"))
    leftover = keyed.join(inv, keyed["_t"] == inv["locality_key"], "left_anti")
    texts = leftover.select("_t").distinct()
    best = best_fuzzy_partner(texts, inv, cfg.fuzzy_cutoff)
    # Inventory size as a scalar subquery: evaluated once, no join needed.
    inv_size = inv.select(F.count(F.lit(1))).scalar()
    resolved = leftover.join(best, "_t", "left").withColumn("_inv_size", inv_size)
    hit = F.col("_best_sim") >= F.lit(cfg.fuzzy_cutoff)
    return resolved.select(
        "request_id",
        F.when(hit, title_case(F.col("_best_key"))).otherwise(clean_text(F.col("location"))).alias("locality"),
        F.when(F.col("_inv_size") == 0, F.lit(cfg.empty_inventory_confidence))
        .when(hit, round_places(F.col("_best_sim") / F.lit(100.0), 2))
        .otherwise(F.lit(cfg.unresolved_confidence))
        .alias("confidence"),
    )


def resolve_locations(requests: DataFrame, inv: DataFrame, cfg: MatchingConfig = MatchingConfig()) -> DataFrame:
    """Exact matches, else fuzzy resolution: one row per request with locality and confidence."""
    return exact_matches(requests, inv).unionByName(fuzzy_matches(requests, inv, cfg))
