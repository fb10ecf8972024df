"""Publishing, live replies, feedback, learnt weights, wishes and comparisons, on small tables with expected results
written out or computed in plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forkcast.config import DEFAULT_SYNONYMS, RerankConfig
from forkcast.functions.numbers import digits_number, first_number
from forkcast.operators import comparison, feedback, weights, wishes
from forkcast.operators.replies import complete_with_store, stored_replies
from forkcast.plans import jobs, studies
from forkcast.session import CATALOG_DIR_CONF, run_dir
from forkcast.sources.releases import publish_catalog, published_catalog


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


# ------------------------------------------------------------------------------------------------- publishing


def _catalog(spark, names: str):
    return spark.createDataFrame([(f"id-{n}", n, f"loc {n}") for n in names], "restaurant_id string, name string, locality_key string")


def test_a_new_release_replaces_the_earlier_one_as_a_whole(spark):
    folder = run_dir(spark, "release_test")
    publish_catalog(_catalog(spark, "abc"), folder)
    earlier = published_catalog(spark, folder)
    publish_catalog(_catalog(spark, "d"), folder)
    assert [r.name for r in published_catalog(spark, folder).collect()] == ["d"]
    assert sorted(r.name for r in earlier.collect()) == ["a", "b", "c"]


def test_jobs_share_a_published_catalog(spark, sf0001):
    """Reports from raw listings and from the published copy agree, and other jobs use the copy without the listings."""
    folder = run_dir(spark, "release_test")
    report = rows(studies.nightly_refresh(spark, sf0001, folder))
    assert rows(studies.answer_from_published(spark, sf0001, folder)) == report
    curated = [rows(job(spark, sf0001)) for job in (jobs.dataset_summary, jobs.retrieve_candidates)]
    spark.conf.set(CATALOG_DIR_CONF, folder)
    try:
        assert [rows(job(spark, sf0001)) for job in (jobs.dataset_summary, jobs.retrieve_candidates)] == curated
        assert jobs.list_localities(spark, "/no/such/folder").count() > 0
    finally:
        spark.conf.unset(CATALOG_DIR_CONF)
    assert sum(r[2] for r in report) == jobs.normalize_requests(spark, sf0001).count()
    assert sum(r[4] for r in report) == len(curated[1])


def test_supply_and_demand_counts_both_sides(spark):
    catalog = spark.createDataFrame([("old town",), ("old town",), ("",), (None,)], "locality_key string")
    asked = spark.createDataFrame([(1, "Old Town"), (2, "Old Town"), (3, "Nowhere")], "request_id long, locality string")
    found = spark.createDataFrame([(1,), (1,), (1,)], "request_id long")
    assert rows(comparison.supply_and_demand(catalog, asked, found)) == [("", 1, 0, 0, 0), ("nowhere", 0, 1, 0, 0), ("old town", 2, 2, 1, 3)]


# ------------------------------------------------------------------------------------------------- live replies


def _model(log: str):
    """A made-up model that notes each prompt it gets in a file, and fails for one."""

    def client():
        def complete(prompt: str) -> str:
            with open(log, "a") as file:
                file.write(prompt + "\n")
            if prompt == "bad":
                raise ValueError("made-up failure")
            return prompt.upper()

        return complete

    return client


def test_stored_replies_are_not_asked_for_again(spark, tmp_path):
    log, store = tmp_path / "sent", run_dir(spark, "reply_store_test")
    prompts = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "bad")], "request_id long, prompt string")
    want = [(1, "m1", "A", None), (2, "m1", "A", None), (3, "m1", "B", None), (4, "m1", None, "ValueError: made-up failure")]
    for _ in range(2):
        got = complete_with_store(prompts, store, _model(str(log)), "m1", 3)
        assert rows(got.select("request_id", "model_version", "reply", "error")) == want
    assert Counter(log.read_text().split()) == {"a": 1, "b": 1, "bad": 2}
    more = complete_with_store(prompts.where("request_id = 3"), store, _model(str(log)), "m2", 3)
    assert [r.model_version for r in more.collect()] == ["m2"] and log.read_text().split().count("b") == 2


def test_a_client_that_cannot_be_created_fails_every_call(spark):
    def broken():
        raise ConnectionError("made-up outage")

    store = run_dir(spark, "reply_store_test")
    prompts = spark.createDataFrame([(1, "a"), (2, "b")], "request_id long, prompt string")
    got = complete_with_store(prompts, store, broken, "m1", 2).collect()
    assert [(r.reply, r.error) for r in got] == [(None, "ConnectionError: made-up outage")] * 2
    assert stored_replies(spark, store, "m1").where("reply is not null").count() == 0


def test_failed_calls_leave_the_deterministic_ranking(spark, sf0001):
    def broken():
        raise ConnectionError("made-up outage")

    got = studies.recommend_live(spark, sf0001, broken, "m1", run_dir(spark, "reply_store_test"))
    assert got.count() > 0 and got.where("llm_used or origin <> 'fallback'").count() == 0


# ------------------------------------------------------------------------------------------------- feedback

AT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
JUDGED = [
    (1, 10, AT, False, " Too Expensive "), (2, 10, AT + dt.timedelta(1), True, None), (3, 10, AT + dt.timedelta(2), None, "far away"),
    (4, 11, AT, True, None), (5, 11, AT, False, "FAR AWAY"), (5, 11, AT, False, "FAR AWAY"), (6, 12, AT, False, "other"), (7, 99, AT, True, None),
]


def _judged(spark):
    table = spark.createDataFrame(JUDGED, "feedback_id long, request_id long, given_at timestamp, helpful boolean, reason_tag string")
    return feedback.judgements(table)


def test_latest_judgement_counts(spark):
    assert rows(_judged(spark)) == [(10, True, None), (11, False, "FAR AWAY"), (12, False, "other"), (99, True, None)]


def test_acceptance_by_outcome(spark):
    requests = spark.createDataFrame([(10,), (11,), (12,), (13,)], "request_id long")
    items = spark.createDataFrame([(10, True), (10, True), (11, False), (12, False)], "request_id long, llm_used boolean")
    assert rows(feedback.acceptance_by_outcome(requests, items, _judged(spark))) == [
        ("empty", 1, 0, 0, None, None, 0, 0, 0), ("fallback", 2, 2, 0, 0.0, False, 0, 0, 1), ("model", 1, 1, 1, 1.0, True, 0, 0, 0),
    ]


def test_acceptance_by_diner(spark):
    requests = spark.createDataFrame([(10,), (11,), (12,), (13,), (14,)], "request_id long")
    sessions = spark.createDataFrame([(10, 1, 5), (11, 1, 5), (12, 1, 6), (13, 2, 7), (77, 3, 8)], "request_id long, user_id long, session_id long")
    assert rows(feedback.acceptance_by_diner(requests, sessions, _judged(spark))) == [
        (1, 3, 2, True, 3, 1, 1 / 3), (2, 1, 1, False, 0, 0, None),
    ]


# ------------------------------------------------------------------------------------------------- weights


def _quality(sets, shares) -> float:
    scores = [(good, round(sum(p * (w / weights.SHARES) for p, w in zip(parts, shares)), 6)) for good, *parts in sets]
    pairs = [(a > b) + (a == b) / 2 for good, a in scores if good for bad, b in scores if not bad]
    return sum(pairs) / len(pairs)


@pytest.mark.parametrize("seed", [1, 2])
def test_learnt_weights_beat_todays_and_each_part(spark, seed):
    r = random.Random(seed)
    sets = []
    for _ in range(150):
        parts = [round(r.random(), 1) for _ in range(4)]
        sets.append((r.random() < 0.2 + 0.6 * parts[2] * (seed == 1) + 0.3 * parts[1], *parts))
    table = spark.createDataFrame(sets, "helpful boolean, " + ", ".join(f"{p} double" for p in weights.PARTS))
    found, before, after = weights.tune_weights(table)
    shares = tuple(round(w * weights.SHARES) for w in found)
    assert sum(shares) == weights.SHARES and min(shares) >= 0
    assert before == pytest.approx(_quality(sets, (450, 300, 200, 50))) and after == pytest.approx(_quality(sets, shares))
    assert after >= max(before, *(_quality(sets, [1000 * (k == j) for k in range(4)]) for j in range(4)))


def test_without_pairs_todays_weights_stay(spark):
    table = spark.createDataFrame([(True, 0.1, 0.2, 0.3, 0.4)], "helpful boolean, " + ", ".join(f"{p} double" for p in weights.PARTS))
    for sets in (table, table.where("false")):
        assert weights.tune_weights(sets) == ([0.45, 0.3, 0.2, 0.05], None, None)


# ------------------------------------------------------------------------------------------------- wishes

WISHES = ["Family-friendly, QUIET; quiet!", "families", None, "?!", "café 24x7 rooftop", "Rooftop 24x7 CAFÉ café"]
REVIEWS = ["A quiet family place. Friendly!", "families love the rooftop", "", "Café open 24x7"]


def test_wish_match_is_the_share_of_words_found_whole(spark):
    requests = spark.createDataFrame(list(enumerate(WISHES)), "request_id long, additional_preferences string")
    shortlist = spark.createDataFrame(
        [(r, f"row-{v}", v, v + 1) for r in range(len(WISHES)) for v in range(4)], "request_id long, restaurant_id string, source_pos long, candidate_rank int"
    )
    reviews = spark.createDataFrame(list(enumerate(REVIEWS)), "source_pos long, reviews string")
    words = lambda text: set(re.findall(r"[^\W_]+", (text or "").lower()))
    want = []
    for r, text in enumerate(WISHES):
        if words(text):
            match = [(-len(words(text) & words(v)) / len(words(text)), k + 1, f"row-{k}") for k, v in enumerate(REVIEWS)]
            want += [(r, place, venue, rank, -share) for place, (share, rank, venue) in enumerate(sorted(match), 1)]
    assert rows(wishes.rank_by_wishes(requests, shortlist, reviews)) == sorted(want, key=repr)


# ------------------------------------------------------------------------------------------------- comparisons

CATALOG = "restaurant_id string, name string, location_city string, locality string, cuisines array<string>, avg_cost_for_two double, rating double"


def test_release_diff(spark):
    old = [("1", "A", "C", None, ["fast-food", "thai"], 5.0, None), ("2", "B", "C", "L", [], 5.0, 4.0), ("3", "D", "C", "L", None, 1.0, 1.0), ("4", "E", "C", "", [], 1.0, 1.0)]
    new = [("a", "A", "C", None, ["thai", "thai", "fast food"], 5.0, None), ("b", "B", "C", "L", [], None, 4.0), ("e", "E", "C", None, [], 1.0, 1.0)]
    tables = [spark.createDataFrame(t, CATALOG) for t in (old, new)]
    assert DEFAULT_SYNONYMS["fast-food"] == "fast food"
    got = {(r.name, r.locality): tuple(r)[3:] for r in comparison.release_diff(*tables, DEFAULT_SYNONYMS).collect()}
    assert got == {
        ("A", None): ("unchanged", "1", "a", None, None, 5.0, 5.0), ("B", "L"): ("changed", "2", "b", 4.0, 4.0, 5.0, None),
        ("D", "L"): ("removed", "3", None, 1.0, None, 1.0, None), ("E", ""): ("removed", "4", None, 1.0, None, 1.0, None),
        ("E", None): ("added", None, "e", None, 1.0, None, 1.0),
    }
    swapped = {(r.name, r.locality): r.status for r in comparison.release_diff(*tables[::-1], DEFAULT_SYNONYMS).collect()}
    assert swapped == {k: {"added": "removed", "removed": "added"}.get(v[0], v[0]) for k, v in got.items()}


def _reply(*ids: str, fit: int = 50) -> str:
    picks = ", ".join(f'{{"restaurant_id": "{i}", "explanation": "made up for the test", "fit_score": {fit}}}' for i in ids)
    return f'{{"recommendations": [{picks}]}}'


def test_version_agreement(spark):
    requests = spark.createDataFrame([(1, 3), (2, 3), (3, 3)], "request_id long, top_k int")
    schema = "request_id long, model_version string, reply string"
    first = [(1, "v1", _reply("a", "b", "a", "z")), (2, "v1", _reply()), (3, "v1", _reply("a")), (9, "v1", _reply("a"))]
    second = [
        (1, "v1", _reply("q")), (1, "v2", _reply("b", "c")), (1, "V3", _reply("a", "b")), (2, "v2", _reply()), (3, "v2", _reply("a", fit=101)),
        (3, "v4", None), (9, "v2", _reply("a")),
    ]
    replies = comparison.preferred_replies(*(spark.createDataFrame(t, schema) for t in (first, second)))
    assert rows(comparison.version_agreement(requests, replies, RerankConfig())) == sorted([
        (1, "V3", "v1", 2, 2, 2, 1.0, True), (1, "V3", "v2", 2, 2, 1, 1 / 3, False), (1, "v1", "v2", 2, 2, 1, 1 / 3, False),
        (2, "v1", "v2", 0, 0, 0, 1.0, None),
    ], key=repr)


def test_shortlist_changes(spark):
    requests = spark.createDataFrame([(1,), (2,), (3,)], "request_id long")
    schema = "request_id long, restaurant_id string, candidate_rank int"
    before = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "a", 1)], schema)
    after = spark.createDataFrame([(1, "b", 1), (1, "c", 2), (1, "d", 3)], schema)
    assert rows(comparison.shortlist_changes(requests, before, after)) == [(1, 2, 3, 1, False), (2, 1, 0, 0, None), (3, 0, 0, 0, None)]


def test_numbers_by_all_digits_or_the_first(spark):
    read = {
        "4.1/5": (4.15, 4.1), "4/5": (45.0, 4.0), "Rs. 500": (0.5, 500.0), "1,200 INR": (1200.0, 1200.0), "1.2.3": (None, 1.2),
        "NEW": (None, None), "-": (None, None), None: (None, None), ".5": (0.5, 5.0), "3.": (3.0, 3.0),
    }
    table = spark.createDataFrame([(t,) for t in read], "t string")
    got = table.select("t", digits_number(F.col("t")), first_number(F.col("t"))).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == read
