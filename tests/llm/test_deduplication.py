"""SimHash groups and repeated passages against plain searches."""

from __future__ import annotations

from collections import Counter

import pytest
import xxhash
from corpora import corpus, sentence, table

from forkcast.llm import passages, simhash
from forkcast.llm.components import connected_components


def _fold(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _print(text: str | None) -> int:
    words = _fold(text)
    n = max(1, len(words) - 2)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(n)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > max(1, len(hashes)))


def _components(ids: set, links: list[tuple]) -> dict:
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_simhash_groups_equal_all_pairs_search(spark):
    rows = corpus()
    prints = [_print(t) for _, t in rows]
    links = [(a, b) for a in set(prints) for b in set(prints) if a < b and (a ^ b).bit_count() <= 2]
    root = _components(set(prints), links)
    smallest: dict[int, int] = {}
    for (i, _), p in zip(rows, prints):
        if i is not None:
            smallest[root[p]] = min(i, smallest.get(root[p], i))
    want = Counter((i, f"{p:016x}", smallest[root[p]]) for (i, _), p in zip(rows, prints))
    assert Counter(map(tuple, simhash.simhash_groups(table(spark, rows)).collect())) == want


def test_anchors_find_all_close_fingerprints(spark):
    base = 0x0123456789ABCDEF
    import numpy as np

    near = [base] + [base ^ (1 << a) ^ (1 << b) for a in range(0, 64, 7) for b in range(1, 64, 9) if a != b]
    cosets = simhash.cosets(2)
    index, anchor, home = simhash.anchors(np.array(near, np.uint64), 2, cosets)
    at_home = {int(a) for i, a, h in zip(index, anchor, home) if i == 0 and h}
    met = {int(i) for i, a in zip(index, anchor) if int(a) in at_home}
    assert met == set(range(len(near)))


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, corpus())
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {13, 14, 15} <= set(ids) and not {50, 51, 53} & set(ids)
    assert ids.count(None) == 2


@pytest.mark.parametrize("links", [[], [(1, 1)], [(k, k + 1) for k in range(40)], [(0, k) for k in range(1, 40)], [(5, 2), (9, 5), (7, 8)]])
def test_connected_components(spark, links):
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == _components({x for a, b in links if a != b for x in (a, b)}, [x for x in links if x[0] != x[1]])


def test_every_repeated_run_of_words_is_covered(spark):
    rows = [(i, t) for i, t in corpus() if i is not None and i not in (64, 65)]
    spans: dict[int, set[int]] = {}
    for r in passages.repeated_passages(table(spark, corpus())).collect():
        assert r.end_word - r.first_word >= 50 and r.source_doc_id < r.doc_id
        spans.setdefault(r.doc_id, set()).update(range(r.first_word, r.end_word))
    seen: dict[tuple, int] = {}
    for i, text in sorted(set(rows), key=lambda row: row[0]):
        words = _fold(text)
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k : k + 50]), i) != i:
                assert set(range(k, k + 50)) <= spans[i]
    assert {50, 51, 52, 53, 55, 56} == set(spans)


def test_near_copies_of_a_passage_are_found(spark):
    import random

    r = random.Random(1)
    words = sentence(r, 200).split()
    changed = ["other" if k % 60 == 30 else w for k, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, sentence(r, 40) + " " + " ".join(changed)), (3, sentence(r, 300))]
    found = passages.repeated_passages(table(spark, rows)).collect()
    assert {(x.doc_id, x.source_doc_id) for x in found} == {(2, 1)}
    assert max(x.end_word - x.first_word for x in found) > 150


def test_passages_with_inserted_and_dropped_words_are_found(spark):
    import random

    r = random.Random(4)
    short, long = sentence(r, 80).split(), sentence(r, 400).split()
    inserted = [w for k, v in enumerate(long) for w in ([v, "added"] if k % 49 == 48 else [v])]
    rows = [
        (1, " ".join(short)), (2, " ".join(long)),
        (3, " ".join([sentence(r, 30), *short[:40], "added", *short[40:], sentence(r, 30)])),
        (4, " ".join(short[:40] + short[41:])), (5, " ".join(inserted)),
        (6, " ".join(long[200:] + long[:200])),
    ]
    found = {(x.doc_id, x.source_doc_id, x.first_word, x.end_word, x.source_word) for x in passages.repeated_passages(table(spark, rows)).collect()}
    assert {(3, 1, 30, 111, 0), (4, 1, 0, 79, 0), (5, 2, 0, len(inserted), 0), (6, 2, 0, 200, 200), (6, 2, 200, 400, 0)} <= found


def test_passages_made_of_phrases_of_earlier_documents_are_found(spark):
    import random

    r = random.Random(8)
    rows = []
    for k in range(40):
        words = sentence(r, 64).split()
        # Every shingle of the passage stands in an earlier document, within a phrase of 24 words.
        rows += [(100 * k + at, " ".join([sentence(r, 40), *words[at : at + 24], sentence(r, 40)])) for at in range(0, 60, 8)]
        rows += [(100 * k + 90 + copy, " ".join([sentence(r, 20), *words, sentence(r, 20)])) for copy in (0, 1)]
    found = {(x.doc_id, x.source_doc_id, x.first_word, x.end_word) for x in passages.repeated_passages(table(spark, rows)).collect()}
    assert found == {(100 * k + 91, 100 * k + 90, 20, 84) for k in range(40)}


@pytest.mark.parametrize("block", [passages.BLOCK_WINDOWS, 4])
def test_changed_passages_made_of_phrases_of_earlier_documents_are_found(spark, monkeypatch, block):
    import random

    monkeypatch.setattr(passages, "BLOCK_WINDOWS", block)
    r = random.Random(8)
    rows = []
    for k in range(30):
        words = sentence(r, 90).split()
        # Every shingle of the passage stands in an earlier document, within a phrase of 24 words.
        rows += [(100 * k + at, " ".join([sentence(r, 40), *words[at : at + 24], sentence(r, 40)])) for at in range(0, 80, 8)]
        changed = [*words[:30], "other", *words[31:60], "added", *words[60:]]
        rows += [(100 * k + 90, " ".join([sentence(r, 20), *words])), (100 * k + 91, " ".join([*changed, sentence(r, 20)]))]
    found = {(x.doc_id, x.source_doc_id, x.first_word, x.end_word) for x in passages.repeated_passages(table(spark, rows)).collect()}
    assert found == {(100 * k + 91, 100 * k + 90, 0, 91) for k in range(30)}


def test_a_short_copy_does_not_hide_a_longer_changed_one(spark):
    import random

    r = random.Random(5)
    rows, texts = [], []
    for k in range(100):
        words = sentence(r, 100).split()
        # Made up for the test: document 1 has the middle word for word, document 2 all of it with two other words.
        changed = [*words[:18], "other", *words[19:81], "another", *words[82:]]
        rows.append((10 * k + 1, " ".join([sentence(r, 30), *words[20:80], sentence(r, 30)])))
        texts += [(10 * k + 2, " ".join(changed)), (10 * k + 3, " ".join(words))]

    def covered(documents):
        found = passages.repeated_passages(table(spark, documents)).where("doc_id % 10 = 3").collect()
        return {(x.doc_id, word) for x in found for word in range(x.first_word, x.end_word)}

    alone = covered(texts)
    assert len(alone) > 9_000 and alone <= covered(rows + texts)


def test_cutting_leaves_each_passage_in_its_first_document(spark):
    rows = corpus()
    docs = table(spark, rows)
    cut = passages.cut_repeated_passages(docs)
    assert cut.columns == docs.columns
    left = {r.doc_id: r for r in cut.collect()}
    texts = dict(rows)
    assert not {50, 51, 53} & set(left)  # copies in full
    assert left[54].text == texts[54]
    for i in (55, 56):
        assert 45 <= len(left[i].text.split()) <= 55 and left[i].n_chars == len(left[i].text)
        assert set(left[i].text.split()) <= set(texts[i].split())
    assert left[57].text is None and left[10].text == texts[10]


def test_cutting_takes_changed_passages_that_a_later_document_has(spark):
    import random

    r = random.Random(9)
    rows, own = [], {}
    for k in range(30):
        words, own[k] = sentence(r, 90).split(), sentence(r, 20)
        rows += [(100 * k + at, " ".join([sentence(r, 40), *words[at : at + 24], sentence(r, 40)])) for at in range(0, 80, 8)]
        changed = [*words[:30], "other", *words[31:60], "added", *words[60:]]
        rows += [(100 * k + 90, " ".join(words)), (100 * k + 91, " ".join([own[k], *changed]))]
    left = {x.doc_id: x.text for x in passages.cut_repeated_passages(table(spark, rows)).collect()}
    assert {k: left[100 * k + 91] for k in own} == own
    assert all(left[i] == text for i, text in rows if i % 100 != 91)


def test_empty_tables(spark):
    nothing = table(spark, corpus()).where("false")
    for result in (simhash.simhash_groups(nothing), simhash.one_per_group(nothing), passages.repeated_passages(nothing), passages.cut_repeated_passages(nothing)):
        assert result.collect() == []


def test_one_word_repeated_a_million_times_takes_no_deep_tree():
    import time

    import numpy as np

    n, length = 1_000_000, 46
    began = time.process_time()
    at, begin, end = passages.compact_windows(np.full(n, 7 << 40, np.uint64), np.array([0, n]), length)
    assert time.process_time() - began < 20
    # The windows hold every part of the least length once.
    inside = np.minimum(at, end - length) - np.maximum(begin, at - length + 1) + 1
    assert inside.sum() == n - length + 1
