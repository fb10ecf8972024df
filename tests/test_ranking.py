"""Deterministic ranking of shortlists."""

from __future__ import annotations

from forkcast.operators.ranking import rank_distinct_venues


def test_ranking_shuffles_a_shortlist_once(spark):
    rows = [
        ("a", 1, 2, "Cafe", "North", 0.9), ("a", 2, 2, " cafe", "north", 0.8), ("a", 3, 2, "Bar", None, 0.7), ("a", 4, 2, "Inn", "East", 0.6),
        ("b", 1, 1, "Bar", None, 0.5),
    ]
    shortlist = spark.createDataFrame(
        rows, "request_id string, candidate_rank int, top_k int, name string, locality string, candidate_score double"
    )
    ranked = rank_distinct_venues(shortlist)
    assert ranked._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    got = {(r.request_id, r.item_rank, r.candidate_rank, r.fit_score) for r in ranked.collect()}
    assert got == {("a", 1, 1, 90), ("a", 2, 3, 70), ("b", 1, 1, 50)}
