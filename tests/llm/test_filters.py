"""Quality rules, benchmark items in documents, and toxicity scores."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from corpora import corpus, sentence, table
from pyspark.sql import functions as F

from forkcast.llm import contamination, quality, toxicity


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = text.encode().split()
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    chars = sum(len(w.decode()) for w in words)
    return len(words), chars, sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)


def test_counts_and_base_rule_follow_their_definitions(spark):
    rows = corpus() + [(90, "a b\na b\n\n  \na b\u0085c # $"), (91, "<<|>> x y z x y z")]
    got = quality.quality_verdicts(table(spark, rows)).collect()
    want = Counter((i, *_counts(t)) for i, t in rows)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == want
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_rules_weigh_each_other(spark):
    r = random.Random(2)
    # Made-up prose and made-up junk lists.
    prose = [". ".join(" ".join(w for x in sentence(r, 12).split() for w in ("the", x)) for _ in range(6)) for _ in range(60)]
    junk = ["\n".join(["# BUY NOW! $$ % | CLICK! * & HERE!"] * 3 + [sentence(r, 20).upper()] * 2) for _ in range(20)]
    docs = table(spark, list(enumerate(prose + junk)))
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert kept == set(range(60))
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(docs.where("false")).collect() == [] == quality.quality_verdicts(docs.where("false")).collect()


def test_contained_items_equal_plain_search(spark):
    r = random.Random(4)
    items = [(k, sentence(r, n)) for k, n in enumerate([5, 8, 12, 25, 40, 90, 200, 3, 1])] + [(20, None), (21, ""), (22, " ")]
    items.append(items[2])
    texts = [f"{sentence(r, r.randint(0, 3000))} {items[k % 9][1].upper()} {sentence(r, 100)}" for k in range(27)]
    texts += [" ".join(w if k % 30 else "x" for k, w in enumerate(items[6][1].split(), 1)), items[7][1], items[8][1], None, ""]
    rows = list(enumerate(texts)) + [(0, texts[0]), (None, texts[3])]

    def parts(text: str | None) -> set[tuple]:
        words = (text or "").lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    want = Counter()
    for i, text in rows:
        for k, item in set(items):
            share = len(parts(item) & parts(text)) / len(parts(item)) if parts(item) else 0
            if share >= 0.8:
                want[(i, k, round(share, 6))] += 1
    docs, tests = table(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    found = contamination.contaminated_documents(docs, tests).collect()
    assert Counter((x.doc_id, x.item_id, round(x.containment, 6)) for x in found) == want
    hit = {i for i, _, _ in want}
    assert {x.doc_id for x in contamination.drop_contaminated(docs, tests).collect()} == {i for i, _ in rows} - hit
    assert contamination.contaminated_documents(docs, tests.where("false")).collect() == []
    assert contamination.drop_contaminated(docs, tests.where("false")).count() == len(rows)
    assert contamination.contaminated_documents(docs.where("false"), tests).collect() == []


def test_toxicity_recognises_misspelt_words_in_unseen_texts(spark):
    r = random.Random(6)
    # Made-up insults; the second list has misspellings that training never sees.
    known, misspelt = ["grumbledolt", "snivelwort", "muckspout"], ["grumbledollt", "sniveelwort", "mucksp0ut"]

    def text(insults: list[str]) -> str:
        words = sentence(r, 30).split()
        for k in range(3 if insults else 0):
            words.insert(r.randrange(30), r.choice(insults))
        return " ".join(words)

    labelled = spark.createDataFrame([(text(known if k % 3 == 0 else []), int(k % 3 == 0)) for k in range(300)] + [(None, 0), ("x", None)], "text string, label int")
    model = toxicity.fit_toxicity(labelled)
    rows = [(k, text(misspelt if k % 2 else [])) for k in range(100)] + [(None, None), (200, ""), (1, "x")]
    scores = toxicity.score_toxicity(table(spark, rows), model).collect()
    assert len(scores) == len(rows) and all(0 <= s.score <= 1 for s in scores)
    right = sum((s.score >= 0.5) == bool(s.doc_id % 2) for s in scores if s.doc_id is not None and s.doc_id < 100)
    assert right >= 95


def test_copies_of_a_labelled_text_count_once(spark):
    r = random.Random(7)
    labelled = spark.createDataFrame([(sentence(r, 20), k % 2) for k in range(80)], "text string, label int")
    copies = labelled.where("label = 1").orderBy(F.xxhash64("text")).limit(1).crossJoin(spark.range(50)).select("text", "label")
    once, often = (toxicity.fit_toxicity(rows, per_label=20) for rows in (labelled, labelled.union(copies)))
    assert all(np.array_equal(a, b) for a, b in zip(once, often))


def test_labels_in_their_own_table_give_the_same_model(spark):
    r = random.Random(8)
    rows = [(k, sentence(r, 20), k % 2) for k in range(60)] + [(60, None, 1), (61, "x", None)]
    together = spark.createDataFrame(rows, "doc_id long, text string, label int")
    docs = table(spark, [row[:2] for row in rows] + [(None, "a")])
    apart = toxicity.fit_labelled_documents(docs, together.select("doc_id", "label"), per_label=20)
    assert all(np.array_equal(a, b) for a, b in zip(apart, toxicity.fit_toxicity(together, per_label=20)))


def test_toxicity_without_both_labels(spark):
    one_kind = spark.createDataFrame([("a b c", 1)], "text string, label int")
    docs = table(spark, [(1, "some text"), (2, None)])
    assert all(r.score > 0.9 for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(one_kind)).collect())
    contrast, log_odds, bias = toxicity.fit_toxicity(one_kind.where("false"))
    assert bias == 0 and not np.any(contrast) and not np.any(log_odds)


def test_contrast_is_the_share_gap_in_standard_errors_squared():
    bags = [np.array([3, 5]), np.array([3]), np.array([3, 7]), np.array([3, 7])]
    contrast = toxicity.label_contrast(bags, np.array([0, 0, 1, 1]))
    # Bucket 7: in both texts of label 1 and none of label 0; smoothed share 3/6.
    assert np.isclose(contrast[7], 1 / (0.5 * 0.5 * (1 / 2 + 1 / 2)))
    assert contrast[3] == 0 and contrast[9] == 0 and 0 < contrast[5] < contrast[7]
