"""A slow, row-at-a-time Python model of the job semantics, used only to check the Spark jobs.

It walks rows in order with plain loops and dictionaries, so its results are easy to audit by eye.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd
import pyarrow.parquet as pq

SYNONYMS = {"quick bites": "fast food", "fast-food": "fast food", "italiano": "italian", "chineese": "chinese"}
BANDS = {"low": (0.0, 700.0), "medium": (701.0, 1800.0), "high": (1801.0, 100000.0)}


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def is_missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def title(s: str) -> str:
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:], s.lower())


def clean_text(v) -> str:
    return title(("" if v is None else v).strip())


def clean_locality(v):
    if v is None or v == "":
        return None
    return clean_text(v)


def split_tags(v) -> list[str]:
    if v is None:
        return []
    return [p.strip() for p in v.lower().split(",") if p.strip()]


def canon(tags: list[str]) -> list[str]:
    return [SYNONYMS.get(t, t) for t in tags]


def digits_number(v):
    if v is None:
        return None
    s = re.sub(r"[^0-9.]", "", v)
    try:
        return float(s) if s else None
    except ValueError:
        return None


def clamp(v, lo=0.0, hi=5.0):
    return None if v is None else max(lo, min(hi, v))


def number_of(v):
    """An alias value as a number: text through the digit filter, typed numbers by magnitude."""
    if is_missing(v):
        return None
    if isinstance(v, str):
        return digits_number(v)
    return abs(float(v))


def curate(raw_rows: list[dict], aliases: dict[str, list[str]]) -> list[dict]:
    """Rows in source order -> catalog rows with source_pos, keep-first per (name, city, locality)."""
    out, seen = [], set()
    for pos, r in enumerate(raw_rows):
        def first(field):
            for a in aliases[field]:
                if a in r and not is_missing(r[a]):
                    return r[a]
            return None

        rid = first("restaurant_id")
        name = clean_text(first("name") if first("name") is not None else "")
        city = clean_text(first("location_city") if first("location_city") is not None else "")
        loc_raw = first("locality")
        locality = clean_locality("" if loc_raw is None else loc_raw)
        cuisines = split_tags(first("cuisines"))
        rating = clamp(number_of(first("rating")))
        cost = number_of(first("avg_cost_for_two"))
        if not name or not city:
            continue
        key = (name, city, locality)
        if key in seen:
            continue
        seen.add(key)
        out.append({
            "restaurant_id": str(rid) if rid is not None else f"row-{pos}",
            "name": name, "location_city": city, "locality": locality, "cuisines": cuisines,
            "avg_cost_for_two": cost, "rating": rating, "source_pos": pos,
        })
    return out


RAW_ALIASES = {
    "restaurant_id": ["restaurant_id"],
    "name": ["restaurant_name", "name"],
    "location_city": ["city", "listed_in_city"],
    "locality": ["locality", "location"],
    "cuisines": ["cuisines"],
    "rating": ["rating", "rate"],
    "avg_cost_for_two": ["avg_cost_for_two", "approx_cost_for_two_people"],
}

_NUMBER = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def validate(r: dict) -> dict:
    errors = []
    loc, cui = r.get("location"), r.get("cuisine")
    if loc is None or len(loc) < 2:
        errors.append("location_short")
    if cui is None or len(cui) < 2:
        errors.append("cuisine_short")
    rating = r.get("minimum_rating")
    if rating is None or math.isnan(rating) or rating < 0 or rating > 5:
        errors.append("rating_range")
    top_k = 50 if r.get("top_k") is None else int(r["top_k"])
    if top_k < 1 or top_k > 200:
        errors.append("top_k_range")
    b = r.get("budget")
    label = amount = None
    if b is not None and b.strip().lower() in BANDS:
        label = b.strip().lower()
    elif b is not None and _NUMBER.match(b):
        value = float(b)
        if math.isfinite(value):
            amount = value
            if value < 0:
                errors.append("budget_negative")
        else:
            errors.append("budget_invalid")
    else:
        errors.append("budget_invalid")
    return {"request_id": r["request_id"], "accepted": not errors, "errors": errors,
            "budget_label": label, "budget_amount": amount, "top_k": top_k}


def lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, d in enumerate(b):
            cur.append(prev[j] + 1 if ch == d else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def inventory(catalog: list[dict]) -> list[tuple[str, int]]:
    first = {}
    for c in sorted(catalog, key=lambda c: c["source_pos"]):
        if c["locality"] is None:
            continue
        k = c["locality"].strip().lower()
        if k and k not in first:
            first[k] = c["source_pos"]
    return sorted(first.items(), key=lambda kv: kv[1])


def resolve(location: str, inv: list[tuple[str, int]]):
    t = location.strip().lower()
    if not inv:
        return clean_text(location), 0.0
    for k, _ in inv:
        if k == t:
            return title(k), 1.0
    best = None
    for k, pos in inv:
        total = len(t) + len(k)
        sim = 100 * 2 * lcs(t, k) / total if total else 0.0
        if best is None or sim > best[0]:
            best = (sim, k)
    if best[0] >= 60:
        return title(best[1]), round(best[0] / 100, 2)
    return clean_text(location), 0.40


def normalize(requests: list[dict], catalog: list[dict]) -> list[dict]:
    inv = inventory(catalog)
    seen, out = set(), []
    for r in requests:
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        v = validate(r)
        if not v["accepted"]:
            continue
        locality, conf = resolve(r["location"], inv)
        plain = r["cuisine"].strip().lower()
        cuisine = SYNONYMS.get(plain, plain)
        c = 0.8 if cuisine != plain else 1.0
        if v["budget_label"]:
            band = v["budget_label"]
            lo, hi = BANDS[band]
        else:
            a = v["budget_amount"]
            band = "low" if a <= 700 else "medium" if a <= 1800 else "high"
            lo, hi = 0.0, a
        out.append({
            "request_id": r["request_id"], "locality": locality, "location_match_confidence": conf,
            "budget": band, "cuisine": cuisine, "minimum_rating": r["minimum_rating"], "top_k": v["top_k"],
            "normalization_confidence": round((1.0 + c + conf) / 3, 2), "budget_min": lo, "budget_max": hi,
            "additional_preferences": r.get("additional_preferences"),
        })
    return out


def passes(req: dict, c: dict, tier: str) -> bool:
    rating = c["rating"] if c["rating"] is not None else 0.0
    if rating < req["minimum_rating"]:
        return False
    cost = c["avg_cost_for_two"]
    lo, hi = req["budget_min"], req["budget_max"]
    if tier == "relaxed_budget":
        lo, hi = max(0, lo * 0.75), hi * 1.25
    if cost is None or not (lo <= cost <= hi):
        return False
    if tier != "widened_locality":
        key = c["locality"].strip().lower() if c["locality"] is not None else None
        if key != req["locality"].lower():
            return False
    if tier in ("strict", "relaxed_budget") and req["cuisine"] not in canon(c["cuisines"]):
        return False
    return True


def score(req: dict, c: dict) -> dict:
    mid = (req["budget_min"] + req["budget_max"]) / 2
    rating_part = (c["rating"] if c["rating"] is not None else 0.0) / 5.0
    cm = 1.0 if req["cuisine"] in canon(c["cuisines"]) else 0.3
    cost = c["avg_cost_for_two"]
    fit = 0.3 if cost is None else max(0.0, min(1.0, 1.0 - abs(cost - mid) / max(mid, 1.0)))
    s = 0.45 * rating_part + 0.30 * cm + 0.20 * fit + 0.05 * rating_part
    return {"rating_part": rating_part, "cuisine_match": cm, "budget_fit": fit, "popularity": rating_part, "score": s}


def top_k(req: dict, catalog: list[dict], tier: str = "strict") -> list[dict]:
    matches = [(c, score(req, c)) for c in catalog if passes(req, c, tier)]
    matches.sort(key=lambda cs: (-cs[1]["score"], cs[0]["source_pos"]))
    out = []
    for rank, (c, s) in enumerate(matches[: req["top_k"]], start=1):
        out.append({"request_id": req["request_id"], "candidate_rank": rank, "restaurant_id": c["restaurant_id"],
                    "name": c["name"], "locality": c["locality"], "cuisines": canon(c["cuisines"]),
                    "rating": c["rating"], "avg_cost_for_two": c["avg_cost_for_two"],
                    **{k: round(v, 4) for k, v in s.items()}})
    return out


def relaxed(req: dict, catalog: list[dict]) -> tuple[str, list[dict]]:
    for tier in ("strict", "relaxed_budget", "relaxed_cuisine", "widened_locality"):
        rows_ = top_k(req, catalog, tier)
        if rows_:
            return tier, rows_
    return "no_candidates", []


def venue(candidate: dict) -> tuple[str, str]:
    return candidate["name"].strip().lower(), (candidate["locality"] or "").strip().lower()


def distinct_venues(shortlist: list[dict], k: int) -> list[dict]:
    """The best-ranked candidate of each venue: the k best of them, numbered, with a fit of 1 to 100."""
    ranks = pd.DataFrame([venue(c) for c in shortlist], columns=["name", "locality"]).reset_index()
    best = ranks.groupby(["name", "locality"])["index"].min().nsmallest(k)
    fits = (100 * pd.Series([shortlist[r]["score"] for r in best], dtype=float)).round().clip(1, 100).astype(int)
    return [dict(shortlist[r], item_rank=n, fit_score=fit) for n, (r, fit) in enumerate(zip(best, fits.tolist()), start=1)]


def reply_picks(reply, allowed: set[str]):
    """(valid, picks or None) for one reply text, following the reply contract."""
    if reply is None:
        return False, None
    try:
        payload = json.loads(reply)
    except ValueError:
        return False, None
    if not isinstance(payload, dict) or not isinstance(payload.get("recommendations"), list):
        return False, None
    picks = []
    for item in payload["recommendations"]:
        if not isinstance(item, dict):
            return False, None
        rid, exp, fit = item.get("restaurant_id"), item.get("explanation"), item.get("fit_score")
        if not isinstance(rid, str) or not isinstance(exp, str) or len(exp) < 8:
            return False, None
        if isinstance(fit, bool):
            return False, None
        if isinstance(fit, int):
            value = fit
        elif isinstance(fit, float) and fit.is_integer():
            value = int(fit)
        elif isinstance(fit, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", fit):
            value = int(fit)
        else:
            return False, None
        if not 0 <= value <= 100:
            return False, None
        picks.append({"restaurant_id": rid, "explanation": exp, "fit_score": value})
    if any(p["restaurant_id"] not in allowed for p in picks):
        return False, picks
    return True, picks
