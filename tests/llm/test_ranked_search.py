"""Ranked search against scores of every document, computed one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from corpora import corpus, table

from forkcast.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _terms(text: str | None) -> list[str]:
    return [t.translate(ASCII_LOWER) for t in TERM.findall(text or "")]


def _best(rows, items, k: int) -> dict:
    counts = [Counter(_terms(t)) for _, t in rows]
    n = sum(map(bool, counts))
    total = sum(c.total() for c in counts)
    holding = Counter(t for c in counts for t in c)
    best = {}
    for item, text in set(items):
        scored = []
        for (doc_id, _), own in zip(rows, counts):
            m = 25 + 75 * own.total() * n // total if total else 0
            score = 0
            for t in _terms(text):
                if own[t]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                    score += weight * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m))
            if score:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        best[item, text] = [(rank, d, -s) for rank, (s, _, _, d) in enumerate(sorted(scored)[:k], 1)]
    return best


def _items(rows) -> list[tuple[int, str | None]]:
    """Made-up queries: pieces of texts, common and unknown words, repeats, nothing, and a very long one."""
    r = random.Random(5)
    texts = [t for _, t in rows if t and len(t.split()) > 20]
    pieces = [" ".join(r.choice(texts).split()[k : k + 12]) for k in range(12)]
    odd = [None, "", "?! ", "nosuchword", "ha HA ha", "two, words", "İ é", texts[0], " ".join(texts[1:4])]
    return list(enumerate(pieces + odd)) + [(0, pieces[0]), (0, "ha two")]


@pytest.mark.parametrize("bucket", [4, 256])
def test_best_documents_equal_full_scoring(spark, monkeypatch, bucket):
    monkeypatch.setattr(ranked_search, "BUCKET_DOCUMENTS", bucket)
    rows = corpus()
    schema = "item_id int, text string, query string, score int"
    items = spark.createDataFrame([(i, t, "q", 1) for i, t in _items(rows)], schema)
    got = ranked_search.best_documents(table(spark, rows), items, 5).collect()
    want = Counter((item, *hit) for (item, _), hits in _best(rows, _items(rows), 5).items() for hit in hits)
    assert Counter(map(tuple, got)) == want


def test_nothing_to_search(spark):
    docs, items = table(spark, corpus()), spark.createDataFrame([(1, "ha")], "item_id long, text string")
    assert ranked_search.best_documents(docs.where("doc_id < 0"), items).collect() == []
    assert ranked_search.best_documents(docs, items.where("item_id < 0")).collect() == []
    assert ranked_search.best_documents(docs, items).columns == ["item_id", "rank", "doc_id", "score"]
