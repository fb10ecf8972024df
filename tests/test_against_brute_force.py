"""Whole jobs over the small tables, compared row for row with the row-at-a-time model in ``brute``."""

from __future__ import annotations

import math
import os

import brute
import pytest

from forkcast.plans import jobs

FOLDERS = ["sf0.001", "odd"]


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _compare(actual: list[dict], expected: list[dict], key: tuple[str, ...], columns: tuple[str, ...]):
    got = {tuple(r[k] for k in key): r for r in actual}
    want = {tuple(r[k] for k in key): r for r in expected}
    assert len(got) == len(actual), "duplicate keys in job output"
    missing = sorted(set(want) - set(got), key=str)[:5]
    extra = sorted(set(got) - set(want), key=str)[:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
    for k, w in want.items():
        g = got[k]
        for c in columns:
            assert _same(g[c], w[c]), f"{k} {c}: job {g[c]!r} expected {w[c]!r}"


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _raw(folder):
    return brute.rows(os.path.join(folder, "listings_raw.parquet"))


def _local(folder):
    return brute.rows(os.path.join(folder, "listings_local.parquet"))


def _requests(folder):
    return brute.rows(os.path.join(folder, "requests.parquet"))


CATALOG_COLS = ("restaurant_id", "name", "location_city", "locality", "cuisines", "avg_cost_for_two", "rating")


def test_curate_catalog(spark, folder):
    got = [r.asDict(True) for r in jobs.curate_catalog(spark, folder).collect()]
    _compare(got, brute.curate(_raw(folder), brute.RAW_ALIASES), ("restaurant_id",), CATALOG_COLS)


def test_curate_local_layout(spark, folder):
    got = [r.asDict(True) for r in jobs.curate_local_layout(spark, folder).collect()]
    _compare(got, brute.curate(_local(folder), brute.RAW_ALIASES), ("restaurant_id",), CATALOG_COLS)


def test_curate_mixed_layouts(spark, folder):
    got = [r.asDict(True) for r in jobs.curate_mixed_layouts(spark, folder).collect()]
    _compare(got, brute.curate(_raw(folder) + _local(folder), brute.RAW_ALIASES), ("restaurant_id",), CATALOG_COLS)


def test_validate_requests(spark, folder):
    got = [r.asDict(True) for r in jobs.validate_requests(spark, folder).collect()]
    seen, want = set(), []
    for r in _requests(folder):
        if r["request_id"] not in seen:
            seen.add(r["request_id"])
            want.append(brute.validate(r))
    _compare(got, want, ("request_id",), ("accepted", "errors", "budget_label", "budget_amount", "top_k"))


@pytest.fixture(scope="module")
def model(folder):
    catalog = brute.curate(_raw(folder), brute.RAW_ALIASES)
    return catalog, brute.normalize(_requests(folder), catalog)


def test_normalize_requests(spark, folder, model):
    _, normalized = model
    got = [r.asDict(True) for r in jobs.normalize_requests(spark, folder).collect()]
    _compare(got, normalized, ("request_id",), (
        "locality", "location_match_confidence", "budget", "cuisine", "minimum_rating", "top_k",
        "normalization_confidence",
    ))


@pytest.mark.parametrize("tier", ["strict", "relaxed_budget", "relaxed_cuisine", "widened_locality"])
def test_match_counts(spark, folder, model, tier):
    catalog, normalized = model
    job = getattr(jobs, f"match_{tier}")
    got = [r.asDict(True) for r in job(spark, folder).collect()]
    want = [{"request_id": q["request_id"], "match_count": sum(brute.passes(q, c, tier) for c in catalog)} for q in normalized]
    _compare(got, want, ("request_id",), ("match_count",))


def test_top_k_candidates(spark, folder, model):
    catalog, normalized = model
    got = [r.asDict(True) for r in jobs.retrieve_candidates(spark, folder).collect()]
    want = [row for q in normalized for row in brute.top_k(q, catalog)]
    for w in want:
        w["candidate_score"] = w["score"]
    _compare(got, want, ("request_id", "candidate_rank"), (
        "restaurant_id", "name", "locality", "cuisines", "rating", "avg_cost_for_two", "candidate_score",
        "rating_part", "cuisine_match", "budget_fit", "popularity",
    ))


def test_retrieve_with_relaxation(spark, folder, model):
    catalog, normalized = model
    got = [r.asDict(True) for r in jobs.retrieve_with_relaxation(spark, folder).collect()]
    want = []
    for q in normalized:
        tier, rows_ = brute.relaxed(q, catalog)
        if not rows_:
            want.append({"request_id": q["request_id"], "tier": tier, "candidate_rank": None, "restaurant_id": None, "candidate_score": None})
        for r in rows_:
            want.append({"request_id": q["request_id"], "tier": tier, "candidate_rank": r["candidate_rank"],
                         "restaurant_id": r["restaurant_id"], "candidate_score": r["score"]})
    _compare(got, want, ("request_id", "candidate_rank"), ("tier", "restaurant_id", "candidate_score"))


def test_rank_distinct_venues(spark, folder, model):
    catalog, normalized = model
    got = [r.asDict(True) for r in jobs.rank_distinct_venues(spark, folder).collect()]
    want = []
    for q in normalized:
        want += [dict(r, request_id=q["request_id"]) for r in brute.distinct_venues(brute.top_k(q, catalog), q["top_k"])]
    _compare(got, want, ("request_id", "item_rank"), ("restaurant_id", "fit_score"))
