"""Pooled candidates rank exactly like all pairs, also when classes hold far more rows than the limit."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from forkcast.operators import matching as M

LIMIT = 3


def _catalog(spark, crowded: bool = False):
    rnd = random.Random(7)
    rows = []
    for pos in range(400):
        locality = rnd.choice(["hill", "lake", "fort"])
        tags = rnd.sample(["thai", "chinese", "italian", "fast food"], rnd.randint(0, 3))
        cost = rnd.choice([None, 500.0, 800.0] if crowded else [None, 300.0, 500.0, 500.0, 800.0, 1200.0, 2500.0])
        rating = rnd.choice([4.0, 4.5] if crowded else [None, 3.5, 4.0, 4.0, 4.5])
        rows.append((f"r{pos}", pos, locality, tags, cost, rating if rating is not None else 0.0))
    return spark.createDataFrame(
        rows, "restaurant_id string, source_pos long, locality_key string, tags array<string>, cost double, rating_c double"
    )


def _prefs(spark):
    rows = [
        ("hill", "thai", 0.0, 700.0, 0.0),
        ("lake", "chinese", 701.0, 1800.0, 4.0),
        ("fort", "italian", 0.0, 3000.0, 3.5),
        ("hill", "fast food", 400.0, 600.0, 0.0),
        ("nowhere", "thai", 0.0, 100000.0, 0.0),
    ]
    return spark.createDataFrame(rows, "p_locality string, p_cuisine string, p_min double, p_max double, p_rating double")


def _ranked(df):
    return {
        (r.p_locality, r.p_cuisine, r.p_min, r.p_max, r.p_rating, r.candidate_rank): (r.restaurant_id, r.score)
        for r in M.rank_per_preference(M.scored(df), LIMIT).collect()
    }


@pytest.mark.parametrize("crowded", [False, True])
@pytest.mark.parametrize("tier", M.TIERS)
def test_pooled_ranking_equals_full_ranking(spark, tier, crowded):
    catalog, prefs = _catalog(spark, crowded), _prefs(spark)
    full = _ranked(M.tier_pairs(prefs, catalog, tier))
    pooled = _ranked(M.ranking_pairs(prefs, catalog, tier, LIMIT))
    assert full and pooled == full


def test_pools_are_much_smaller_than_pairs(spark):
    catalog, prefs = _catalog(spark), _prefs(spark)
    full = M.tier_pairs(prefs, catalog, "widened_locality").count()
    pooled = M.ranking_pairs(prefs, catalog, "widened_locality", LIMIT).count()
    assert pooled < full / 3


def test_counts_of_one_tier_plan_that_tier_only(spark):
    catalog, prefs = _catalog(spark), _prefs(spark)
    every = {tuple(r[c] for c in M.PREF_COLS): r for r in M.tier_counts(prefs, catalog).collect()}
    for tier in M.TIERS:
        alone = M.tier_counts(prefs, catalog, tiers=(tier,))
        assert {tuple(r[c] for c in M.PREF_COLS): r[f"n_{tier}"] for r in alone.collect()} == {
            k: r[f"n_{tier}"] for k, r in every.items()
        }
        assert ("bucket" in alone._jdf.queryExecution().toString()) == (tier == "widened_locality")


def test_row_with_the_cuisine_beats_better_rated_rows_without_it(spark):
    # Three rows without the cuisine fill the limit; the one with it still comes first in the tiers that ignore cuisine.
    rows = [(f"r{k}", k, "hill", ["thai"] if k == 3 else [], 500.0, 4.0 if k == 3 else 4.5) for k in range(8)]
    catalog = spark.createDataFrame(
        rows, "restaurant_id string, source_pos long, locality_key string, tags array<string>, cost double, rating_c double"
    )
    prefs = spark.createDataFrame([("hill", "thai", 0.0, 1000.0, 0.0)], ", ".join(f"{c} {t}" for c, t in zip(M.PREF_COLS, ["string"] * 2 + ["double"] * 3)))
    for tier in ("relaxed_cuisine", "widened_locality"):
        ranked = M.rank_per_preference(M.scored(M.ranking_pairs(prefs, catalog, tier, LIMIT)), LIMIT)
        assert [r.restaurant_id for r in ranked.orderBy("candidate_rank").collect()] == ["r3", "r0", "r1"]
