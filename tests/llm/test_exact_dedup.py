"""Exact duplicates against a plain grouping of whole texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from corpora import corpus, table

from forkcast.llm import exact_dedup


def _normal(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def _expected(rows: list[tuple[int | None, str | None]]) -> Counter:
    groups = defaultdict(list)
    for i, t in rows:
        groups[_normal(t)].append((-len(t or ""), i is None, i or 0, i))
    want: Counter = Counter()
    for i, t in rows:
        group = groups[_normal(t)]
        less, _, _, keep = min(group)
        digest = hashlib.sha256(_normal(t).encode()).hexdigest().upper()
        want[i, keep, len(group), (i, -len(t or "")) == (keep, less), digest] += 1
    return want


def _rows() -> list[tuple[int | None, str | None]]:
    """Made up: copies that differ in white space, same lengths, same prefixes, ties and other white space."""
    long_ = "x" * 300
    return corpus() + [
        (900, "a b c"), (901, "abc"), (902, "a  b c"), (899, "a\tb\n c"), (903, "abd"), (904, "a bc"), (905, "a bc"),
        (906, long_ + "a"), (907, long_ + "b"), (908, long_ + " a"), (909, "\x1cabc"), (910, "é"), (911, "é"),
    ]


def test_groups_equal_plain_grouping(spark):
    got = exact_dedup.exact_duplicates(table(spark, _rows()), digest_all=True)
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex().upper()) for r in got.collect())
    assert got == _expected(_rows())


def test_texts_alone_need_no_digest_and_results_are_the_same(spark):
    rows = exact_dedup.exact_duplicates(table(spark, _rows())).collect()
    bare = {r.doc_id for r in rows if r.digest is None}
    assert len(bare) > 40 and all(r.group_size == 1 for r in rows if r.digest is None)
    assert {906, 907, 908}.isdisjoint(bare)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows) == Counter(
        {k[:4]: 0 for k in _expected(_rows())} | Counter(k[:4] for k in _expected(_rows()).elements())
    )


def test_groups_that_share_a_bit_are_still_told_apart(spark, monkeypatch):
    """With one row of bits and every bit set, all texts are digested."""
    import numpy as np

    monkeypatch.setattr(exact_dedup, "shared_groups", lambda docs: np.full(exact_dedup.BITMAP_BITS // 8, 255, np.uint8))
    got = exact_dedup.exact_duplicates(table(spark, _rows())).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex().upper()) for r in got) == _expected(_rows())


def test_one_of_each_group_stays(spark):
    docs = table(spark, [(1, "a b"), (2, "ab"), (3, "c"), (None, "c"), (4, None), (5, " ")])
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0 for r in left.collect())) == [0, 1, 3, 5]


def test_empty_table(spark):
    docs = table(spark, [(1, "a")]).where("doc_id < 0")
    assert exact_dedup.exact_duplicates(docs).collect() == []
