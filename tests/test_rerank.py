"""Reply validation, routing and merging: hand-built cases and the whole job against the Python model."""

from __future__ import annotations

import os
from collections import Counter

import brute
import pytest
from pyspark.sql import functions as F

from forkcast.config import RerankConfig
from forkcast.operators import rerank as R
from forkcast.plans import jobs
from forkcast.plans.recommend import rerank

IDS = ["11", "22", "33"]

# Replies below are made up for the test; the expected validity follows the reply rules.
REPLIES = [
    (1, '{"recommendations": [{"restaurant_id": "11", "explanation": "good for two", "fit_score": 87}]}', True),
    (2, '  {"recommendations": [{"restaurant_id": "22", "explanation": "good for two", "fit_score": "87"}]}\n', True),
    (3, '{"recommendations": [{"restaurant_id": "22", "explanation": "good for two", "fit_score": 87.0, "x": 1}]}', True),
    (4, '{"recommendations": []}', True),
    (5, '```json\n{"recommendations": []}\n```', False),
    (6, '{"recommendations": []} and more', False),
    (7, '{"recommendations": [{"restaurant_id": "11", "explanation": "good for two", "fit_score": 101}]}', False),
    (8, '{"recommendations": [{"restaurant_id": "11", "explanation": "7 chars", "fit_score": 50}]}', False),
    (9, '{"recommendations": [{"restaurant_id": 11, "explanation": "good for two", "fit_score": 50}]}', False),
    (10, '{"recommendations": [{"restaurant_id": "11", "explanation": "good for two", "fit_score": 87.5}]}', False),
    (11, '{"recommendations": [{"restaurant_id": "99", "explanation": "good for two", "fit_score": 50}]}', False),
    (12, None, False),
    (13, "not json at all", False),
    (14, '[{"recommendations": []}]', False),
    (15, '{"picks": []}', False),
    (16, '{"recommendations": [{"restaurant_id": "11", "explanation": "good for two", "fit_score": -1}]}', False),
    (17, '{"recommendations": ["11"]}', False),
]


@pytest.fixture(scope="module")
def checked(spark):
    replies = spark.createDataFrame([(i, "v", r, None) for i, r, _ in REPLIES], "request_id long, model_version string, reply string, error string")
    arrays = spark.createDataFrame([(i, IDS) for i, _, _ in REPLIES], "request_id long, candidate_ids array<string>")
    return {r.request_id: r for r in R.check_replies(replies, arrays, RerankConfig()).collect()}


@pytest.mark.parametrize("request_id,reply,valid", REPLIES)
def test_reply_validity(checked, request_id, reply, valid):
    assert checked[request_id].valid is valid
    assert brute.reply_picks(reply, set(IDS))[0] is valid


def test_picks_counted_only_when_valid(checked):
    assert checked[1].picks == 1 and checked[4].picks == 0 and checked[7].picks is None


def test_unknown_ids_listed_for_well_formed_replies(spark, checked):
    replies = spark.createDataFrame([(11, "v", REPLIES[10][1], None), (9, "v", REPLIES[8][1], None)],
                                    "request_id long, model_version string, reply string, error string")
    arrays = spark.createDataFrame([(11, IDS), (9, IDS)], "request_id long, candidate_ids array<string>")
    shortlist = spark.createDataFrame([(11, s) for s in IDS] + [(9, s) for s in IDS], "request_id long, restaurant_id string")
    got = R.unknown_pick_ids(R.check_replies(replies, arrays), shortlist).collect()
    assert [(r.request_id, r.restaurant_id) for r in got] == [(11, "99")]


def test_routes(spark):
    counts = spark.createDataFrame([(1, 0), (2, 1), (3, 30), (4, 31)], "request_id long, candidate_count long")
    got = {r.request_id: r.route for r in R.route(counts).collect()}
    assert got == {1: "empty", 2: "model", 3: "model", 4: "deterministic"}


def _shortlist(spark):
    # Venue X appears twice (ids a and c); the request asks for 4 items.
    rows = [
        (1, 1, "a", "Spot", "Hill", ["thai"], 4.0, 500.0, 0.9),
        (1, 2, "b", "Other", "Hill", ["thai"], 4.0, 500.0, 0.8),
        (1, 3, "c", " spot ", "hill", [], 4.0, 500.0, 0.7),
        (1, 4, "d", "Third", None, ["thai"], 4.0, 500.0, 0.6),
    ]
    return spark.createDataFrame(
        rows,
        "request_id long, candidate_rank int, restaurant_id string, name string, locality string, "
        "cuisines array<string>, rating double, avg_cost_for_two double, candidate_score double",
    ).withColumn("top_k", F.lit(4))


def _normalized(spark):
    return spark.createDataFrame([(1, 4)], "request_id long, top_k int")


def test_merge_keeps_model_order_then_backfills(spark):
    reply = '{"recommendations": [' + ",".join(
        f'{{"restaurant_id": "{i}", "explanation": "picked by model", "fit_score": 70}}' for i in ["d", "c", "d"]
    ) + "]}"
    replies = spark.createDataFrame([(1, "v", reply, None)], "request_id long, model_version string, reply string, error string")
    items = rerank(_normalized(spark), _shortlist(spark), replies).items.orderBy("item_rank").collect()
    assert [(r.restaurant_id, r.origin) for r in items] == [("d", "model"), ("c", "model"), ("b", "fallback")]
    assert all(r.llm_used for r in items)
    assert items[0].cuisine == "Thai" and items[1].cuisine == "Unknown"


def test_empty_valid_reply_is_fully_backfilled(spark):
    replies = spark.createDataFrame([(1, "v", '{"recommendations": []}', None)], "request_id long, model_version string, reply string, error string")
    items = rerank(_normalized(spark), _shortlist(spark), replies).items.orderBy("item_rank").collect()
    assert [(r.restaurant_id, r.origin, r.llm_used) for r in items] == [
        ("a", "fallback", True), ("b", "fallback", True), ("d", "fallback", True)
    ]


def test_invalid_reply_falls_back(spark):
    replies = spark.createDataFrame([(1, "v", "oops", None)], "request_id long, model_version string, reply string, error string")
    items = rerank(_normalized(spark), _shortlist(spark), replies).items.orderBy("item_rank").collect()
    assert [(r.restaurant_id, r.llm_used, r.fit_score) for r in items] == [("a", False, 90), ("b", False, 80), ("d", False, 60)]


def _valid_picks(folder, shortlists):
    """Per request that the model may rank and answered validly: the picks of its reply."""
    version = RerankConfig().model_version
    replies = {r["request_id"]: r["reply"] for r in brute.rows(os.path.join(folder, "model_replies.parquet")) if r["model_version"] == version}
    checked = {i: brute.reply_picks(replies[i], {c["restaurant_id"] for c in s}) for i, (s, _) in shortlists.items() if len(s) <= 30 and i in replies}
    return {i: [p["restaurant_id"] for p in picks] for i, (valid, picks) in checked.items() if valid}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_items_are_the_model_choice_and_then_the_plain_ranking(spark, data_root, name):
    folder = os.path.join(data_root, name)
    catalog = brute.curate(brute.rows(os.path.join(folder, "listings_local.parquet")), brute.RAW_ALIASES)
    requests = brute.normalize(brute.rows(os.path.join(folder, "requests.parquet")), catalog)
    shortlists = {q["request_id"]: (brute.top_k(q, catalog), q["top_k"]) for q in requests}
    shortlists = {i: s for i, s in shortlists.items() if s[0]}
    picks = _valid_picks(folder, shortlists)
    got = {i: [] for i in shortlists}
    for r in jobs.rerank_with_fallback(spark, folder).orderBy("request_id", "item_rank").collect():
        got[r.request_id].append(r)
    for request_id, items in got.items():
        shortlist, top_k = shortlists[request_id]
        venues = {c["restaurant_id"]: brute.venue(c) for c in shortlist}
        chosen = [r.restaurant_id for r in items if r.origin == "model"]
        rest = [r.restaurant_id for r in items if r.origin == "fallback"]
        replied = picks.get(request_id, [])[:top_k]
        assert [r.restaurant_id for r in items] == chosen + rest
        assert {r.llm_used for r in items} == {request_id in picks}
        # A subsequence of the reply with each of its venues once, at its first place.
        places = [replied.index(i) for i in chosen]
        assert places == sorted(places)
        assert Counter(venues[i] for i in chosen) == Counter({venues[i] for i in replied})
        assert all(venues[i] not in {venues[j] for j in replied[:k]} for i, k in zip(chosen, places))
        plain = [c["restaurant_id"] for c in brute.distinct_venues(shortlist, len(shortlist))]
        # Only the best top_k venues may fill up.
        fill = [i for i in plain[:top_k] if venues[i] not in {venues[j] for j in chosen}]
        assert rest == fill[: top_k - len(chosen)]


def test_item_and_candidate_rules(spark):
    from forkcast.operators import quality as Q

    items = spark.createDataFrame(
        [(1, 1, "a", "Spot", "Thai", "why", 50), (1, 2, "b", "", "", "", 101), (1, 3, "c", "X", "Y", "Z", None)],
        "request_id long, item_rank int, restaurant_id string, restaurant_name string, cuisine string, "
        "explanation string, fit_score int",
    )
    got = {r.item_rank: (r.valid, r.errors) for r in Q.item_record_errors(items).collect()}
    assert got == {1: (True, []), 2: (False, ["fit_range", "name_empty", "cuisine_empty", "explanation_empty"]), 3: (True, [])}
    short = spark.createDataFrame([(1, 1, "a", "Spot", 0.5), (1, 2, "", "", -0.1)],
                                  "request_id long, candidate_rank int, restaurant_id string, name string, candidate_score double")
    got = {r.candidate_rank: r.errors for r in Q.candidate_record_errors(short).collect()}
    assert got == {1: [], 2: ["score_negative", "id_empty", "name_empty"]}


def test_reply_failure_reasons(spark):
    replies = spark.createDataFrame([(i, "v", r, None) for i, r, _ in REPLIES], "request_id long, model_version string, reply string, error string")
    arrays = spark.createDataFrame([(i, IDS) for i, _, _ in REPLIES], "request_id long, candidate_ids array<string>")
    got = {r.request_id: r.reason for r in R.reply_failures(replies, arrays).collect()}
    assert got == {
        5: "not_one_json_object", 6: "not_one_json_object", 7: "bad_pick", 8: "bad_pick", 9: "bad_pick",
        10: "bad_pick", 11: "unknown_id", 12: "no_reply", 13: "not_one_json_object", 14: "not_one_json_object",
        15: "no_recommendations_array", 16: "bad_pick", 17: "bad_pick",
    }


def test_client_that_cannot_be_created_gives_error_rows(spark):
    def factory():
        raise OSError("no route to the model")

    prompts = spark.createDataFrame([(1, "p"), (2, "q")], "request_id long, prompt string")
    got = {(r.request_id, r.reply, r.error) for r in R.batch_complete(prompts, factory, "v").collect()}
    assert got == {(i, None, "OSError: no route to the model") for i in (1, 2)}


def test_shortlist_facts_are_shuffled_once(spark):
    replies = spark.createDataFrame([(1, "v", '{"recommendations": []}', None)], "request_id long, model_version string, reply string, error string")
    items = rerank(_normalized(spark), _shortlist(spark), replies).items
    plan = items._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffles = [node for node in plan.split("\n\n") if ") Exchange" in node]
    assert sum(" name#" in node for node in shuffles) == 1
