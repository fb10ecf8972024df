"""Evaluation, outcomes, prompts, record rules and reports on a catalog of five venues, with results written out."""

from __future__ import annotations

import json

import pytest

from forkcast.config import RerankConfig
from forkcast.operators import curation as C
from forkcast.operators import quality as Q
from forkcast.operators import rerank as R
from forkcast.operators.requests import accepted, validate
from forkcast.plans import recommend as REC
from forkcast.plans import retrieval as RET
from forkcast.plans.evaluation import coverage, evaluate_scenarios, evaluation_report
from forkcast.session import run_dir
from forkcast.sources import io

VENUES = [
    ("a", "Blue Door", "City", "Old Town", ["thai"], 500.0, 4.0, 0, "old town"),
    ("b", "Blue Door", "City", "Old Town", ["thai"], 500.0, 3.0, 1, "old town"),
    ("c", "Red Gate", "City", "Old Town", ["italian", "thai"], 500.0, 5.0, 2, "old town"),
    ("d", "Far Hut", "City", "North End", ["thai"], 500.0, 5.0, 3, "north end"),
    ("e", "Bad Row", "", "North End", [], -1.0, 5.5, 4, "north end"),
]
CATALOG = (
    "restaurant_id string, name string, location_city string, locality string, cuisines array<string>, avg_cost_for_two double, "
    "rating double, source_pos long, locality_key string"
)
# Made-up requests: answered, answered in part, unanswerable and invalid.
REQUESTS = [
    (1, "old town", "1000", "thai", 3.5, None, 5), (2, " OLD TOWN ", "1000", "Thai", 0.0, "quiet", 1),
    (3, "old town", "1000", "french", 0.0, None, 5), (4, "x", "1000", "thai", 0.0, None, 5),
]
FIELDS = "location string, budget string, cuisine string, minimum_rating double, additional_preferences string, top_k int"


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(VENUES, CATALOG)


@pytest.fixture(scope="module")
def retrieved(spark, catalog):
    requests = spark.createDataFrame(REQUESTS, f"request_id long, {FIELDS}")
    normalized = RET.normalize(accepted(validate(requests)), catalog).cache()
    return normalized, RET.shortlist(normalized, catalog).cache()


def test_outcomes(retrieved):
    shortlists = sorted((r.request_id, r.candidate_rank, r.restaurant_id) for r in retrieved[1].collect())
    assert shortlists == [(1, 1, "c"), (1, 2, "a"), (2, 1, "c")]
    assert sorted(map(tuple, RET.outcome(*retrieved).collect())) == [(1, 2, "strict"), (2, 1, "strict"), (3, 0, "no_candidates")]


def test_scenarios_are_evaluated(spark, catalog):
    scenarios = spark.createDataFrame([(f"s{i}", *rest) for i, *rest in REQUESTS] + [("s5", "old town", "1000", "thai", 0.0, None, 5)], f"name string, {FIELDS}")
    results = evaluate_scenarios(scenarios, catalog)
    # s5 finds both rows of the Blue Door, which count as one venue.
    want = [("s1", 2, "strict", "ok"), ("s2", 1, "strict", "ok"), ("s3", 0, "no_candidates", "ok"), ("s4", 0, None, "error"), ("s5", 2, "strict", "ok")]
    assert sorted(map(tuple, results.collect())) == want
    assert [tuple(r) for r in coverage(results).collect()] == [(5, 3, 0.6)]
    path = f"{run_dir(spark, 'report_test')}/report"
    io.write_report(evaluation_report(results), path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert len(lines) == 1 and json.loads(lines[0]) == {
        "total_scenarios": 5, "non_empty_recommendation_scenarios": 3, "coverage_rate": 0.6,
        "results": [dict(zip(("scenario", "recommendation_count", "fallback_tier", "status"), row)) for row in want],
    }


def test_prompts_hold_the_request_and_its_shortlist(retrieved):
    prompts = {r.request_id: r for r in R.build_prompts(*retrieved).collect()}
    assert sorted(prompts) == [1, 2] and prompts[1].candidate_ids == ["c", "a"]
    rules, rest = prompts[2].prompt.split("Request: ")
    request, candidates = rest.split("\nCandidates: ")
    assert "at most 1 " in rules
    asked = json.loads(request)
    assert (asked["location"], asked["cuisine"], asked["additional_preferences"], asked["top_k"]) == ("Old Town", "thai", "quiet", 1)
    assert [(c["restaurant_id"], c["name"], c["cuisines"], c["rating"]) for c in json.loads(candidates)] == [("c", "Red Gate", ["italian", "thai"], 5.0)]


def test_responses_merge_valid_replies_and_fallbacks(spark, retrieved):
    """Request 1 has a valid made-up reply with one pick and is filled up; request 2 has a broken one."""
    reply = '{"recommendations": [{"restaurant_id": "a", "explanation": "made up for the test", "fit_score": 70}]}'
    replies = spark.createDataFrame([(1, reply), (2, "no JSON")], "request_id long, reply string")
    items = REC.rerank(*retrieved, replies, RerankConfig()).items
    got = sorted((r.request_id, r.item_rank, r.restaurant_id, r.origin, r.llm_used) for r in items.collect())
    assert got == [(1, 1, "a", "model", True), (1, 2, "c", "fallback", True), (2, 1, "c", "fallback", False)]
    answers = {r.request_id: r for r in REC.responses(*retrieved, items, data_version="v").collect()}
    assert {i: (r.item_count, r.fallback_tier, r.llm_used, [x.restaurant_id for x in r["items"]]) for i, r in answers.items()} == {
        1: (2, "strict", True, ["a", "c"]), 2: (1, "strict", False, ["c"]), 3: (0, "no_candidates", False, []),
    }


def test_record_rules(catalog):
    broken = {r.restaurant_id: r.errors for r in Q.catalog_record_errors(catalog).collect()}
    assert broken == {"a": [], "b": [], "c": [], "d": [], "e": ["cost_negative", "rating_range", "city_empty"]}


def test_incomplete_rows_go_and_copies_are_grouped(catalog):
    complete = C.drop_incomplete(catalog)
    assert sorted(r.restaurant_id for r in complete.collect()) == ["a", "b", "c", "d"]
    groups = {(r.name, r.locality): (r.kept_pos, r.copies) for r in C.duplicate_groups(complete).collect()}
    assert groups == {("Blue Door", "Old Town"): (0, 2), ("Red Gate", "Old Town"): (2, 1), ("Far Hut", "North End"): (3, 1)}
