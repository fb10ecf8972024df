"""Fuzzy locality resolution against an all-pairs Python search, on built texts including hard cases."""

from __future__ import annotations

import random
from collections import Counter

import brute
from pyspark.sql import functions as F

from forkcast.config import MatchingConfig
from forkcast.operators import locality
from forkcast.operators.locality import fuzzy_matches

KEYS = ["axbxc", "lindaldre junction", "savwen junction", "5th block", "hsr layout", "mg road", "aa", "zz top",
        "bbbbbbbbbb", "old town", "north gate", "riverside"]
TEXTS = ["aybyc", "lindaldr ejunction", "savwen jn", "5th blk", "layout hsr", "m g road", "a", "zz", "qqqq",
         "  OLD TOWN ", "bb", "b", "", "nort gate", "riversid", "junction", "block 5th", "xyz"]


def _run(spark, keys, texts):
    inv = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "locality_key string, first_pos long")
    reqs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "request_id long, location string")
    return {r.request_id: (r.locality, r.confidence) for r in fuzzy_matches(reqs, inv, MatchingConfig()).collect()}


def _expected(keys, texts):
    inv = [(k, i) for i, k in enumerate(keys)]
    out = {}
    for i, t in enumerate(texts):
        if t.strip().lower() in keys:
            continue
        out[i] = brute.resolve(t, inv)
    return out


def test_hard_cases(spark):
    assert _run(spark, KEYS, TEXTS) == _expected(KEYS, TEXTS)


def test_random_texts(spark):
    rnd = random.Random(11)
    alphabet = "abcde fgh"
    keys = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 12))).strip() or "k" for _ in range(60)})
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 14))) for _ in range(200)]
    assert _run(spark, keys, texts) == _expected(keys, texts)


def test_empty_inventory(spark):
    inv = spark.createDataFrame([], "locality_key string, first_pos long")
    reqs = spark.createDataFrame([(1, " Old Town ")], "request_id long, location string")
    got = fuzzy_matches(reqs, inv, MatchingConfig()).collect()
    assert [(r.locality, r.confidence) for r in got] == [("Old Town", 0.0)]


def test_few_pairs_are_scored_and_none_is_missed(spark):
    """All pairs as similar as a cutoff are candidates, once each, and at a high cutoff hardly any others."""
    rnd = random.Random(5)
    keys = sorted({" ".join("".join(rnd.choice("abcdefghijklmnopqrst") for _ in range(rnd.randint(3, 8))) for _ in range(2)) for _ in range(120)})
    texts = sorted({k[:at] + k[at + 1 :] for k in keys[::2] for at in (2, 5)} | {"aaaa", "a", "zzz", "b" * 3000})
    tokens = locality.character_tokens(spark.createDataFrame([(x,) for x in keys + texts], "text string")).collect()
    tokens = {r.text: r.tokens for r in tokens}
    left = spark.createDataFrame([(t, tokens[t]) for t in texts], "_t string, tokens array<string>")
    right = spark.createDataFrame([(k, i, tokens[k]) for i, k in enumerate(keys)], "locality_key string, first_pos long, key_tokens array<string>")
    shares = []
    for cutoff in (85.0, 70.0, 60.0):
        got = Counter((r._t, r.locality_key) for r in locality.candidate_pairs(left, right, cutoff).collect())
        similar = {(t, k) for t in texts for k in keys if 200 * brute.lcs(t, k) / (len(t) + len(k)) >= cutoff}
        assert similar <= set(got) and set(got.values()) == {1}
        shares.append(len(got) / (len(texts) * len(keys)))
    assert shares[0] < 0.02 and shares == sorted(shares)
