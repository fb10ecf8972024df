"""Retrieval on a three-venue catalog: strict matches, scores, fit, echoes and relaxation tiers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forkcast.operators import curation as C
from forkcast.operators.ranking import rank_distinct_venues
from forkcast.operators.requests import accepted, validate
from forkcast.plans import retrieval as RET


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [
        ("1", "Pasta Place", "Bangalore", "Indiranagar", ["italian", "continental"], 1200.0, 4.3, 0),
        ("2", "Curry House", "Bangalore", "Koramangala", ["indian"], 900.0, 4.4, 1),
        ("3", "Roma", "Delhi", "CP", ["italian"], 2800.0, 4.6, 2),
    ]
    df = spark.createDataFrame(
        rows,
        "restaurant_id string, name string, location_city string, locality string, cuisines array<string>, "
        "avg_cost_for_two double, rating double, source_pos long",
    )
    return df.withColumn("locality_key", F.lower(F.trim("locality")))


def _requests(spark, budget, cuisine):
    return spark.createDataFrame(
        [(1, "Indiranagar", budget, cuisine, 4.0, None, 5)],
        "request_id long, location string, budget string, cuisine string, minimum_rating double, "
        "additional_preferences string, top_k int",
    )


def _normalized(spark, catalog, budget, cuisine):
    return RET.normalize(accepted(validate(_requests(spark, budget, cuisine))), catalog)


def test_medium_italian_gives_row_one(spark, catalog):
    normalized = _normalized(spark, catalog, "medium", "Italian")
    rows = RET.shortlist(normalized, catalog).collect()
    assert [r.restaurant_id for r in rows] == ["1"]
    r = rows[0]
    assert (r.budget_fit, r.candidate_score, r.cuisine_match) == (0.9596, 0.9219, 1.0)
    fits = [x.fit_score for x in rank_distinct_venues(RET.shortlist(normalized, catalog)).collect()]
    assert fits == [92]


def test_amount_budget_echoes_band_and_scores_zero_fit(spark, catalog):
    normalized = _normalized(spark, catalog, "1200", "Italian")
    assert normalized.collect()[0].budget == "medium"
    r = RET.shortlist(normalized, catalog).collect()[0]
    assert (r.restaurant_id, r.budget_fit, r.candidate_score) == ("1", 0.0, 0.73)


@pytest.mark.parametrize("budget,cuisine,tier,score", [
    ("low", "Chinese", "no_candidates", None),
    ("1000", "Italian", "relaxed_budget", None),
    ("medium", "Chinese", "relaxed_cuisine", 0.7119),
])
def test_relaxation_tiers(spark, catalog, budget, cuisine, tier, score):
    normalized = _normalized(spark, catalog, budget, cuisine)
    assert RET.shortlist(normalized, catalog).count() == 0
    rows = RET.relaxed_shortlist(normalized, catalog).collect()
    assert {r.tier for r in rows} == {tier}
    if tier == "no_candidates":
        assert [(r.candidate_rank, r.restaurant_id) for r in rows] == [(None, None)]
    else:
        assert [r.restaurant_id for r in rows] == ["1"]
        if score is not None:
            assert rows[0].candidate_score == score


def test_locality_misspelling_resolves_with_confidence(spark, catalog):
    normalized = RET.normalize(
        accepted(validate(spark.createDataFrame(
            [(1, "indranagar", "medium", "quick bites", 0.0, None, None)],
            "request_id long, location string, budget string, cuisine string, minimum_rating double, "
            "additional_preferences string, top_k int",
        ))),
        catalog,
    ).collect()[0]
    assert normalized.locality == "Indiranagar"
    assert normalized.cuisine == "fast food" and normalized.top_k == 50
    assert normalized.location_match_confidence == round(200 * 10 / 21 / 100, 2)
    assert normalized.normalization_confidence == round((1.0 + 0.8 + normalized.location_match_confidence) / 3, 2)


def test_curation_keeps_first_and_titles(spark):
    raw = spark.createDataFrame(
        [("joe's 5th block", "avon", "  mill lane ", "Italian, ,quick bites", "4.1/5", "1,200", 0),
         ("JOE'S 5TH BLOCK", "Avon", "mill lane", "thai", "3.9", "300", 1),
         ("Joe's 5th Block", "brill", None, None, "NEW", "Rs. 500", 2),
         ("", "avon", "x", "thai", "4.0", "100", 3)],
        "name string, listed_in_city string, location string, cuisines string, rate string, "
        "approx_cost_for_two_people string, source_pos long",
    )
    got = {r.restaurant_id: r for r in C.curate(raw).collect()}
    assert set(got) == {"row-0", "row-2"}
    assert got["row-0"].name == "Joe'S 5Th Block" and got["row-0"].locality == "Mill Lane"
    assert got["row-0"].cuisines == ["italian", "quick bites"] and got["row-0"].rating == 4.15
    assert got["row-0"].avg_cost_for_two == 1200.0
    assert got["row-2"].locality is None and got["row-2"].cuisines == [] and got["row-2"].rating is None
    assert got["row-2"].avg_cost_for_two == 0.5
