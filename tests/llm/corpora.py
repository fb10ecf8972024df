"""Small made-up corpora for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, value string, trie string, hit string"


def sentence(random_: random.Random, words: int) -> str:
    return " ".join("".join(random_.choices("abcdeilnorst", k=random_.randint(2, 7))) for _ in range(words))


def corpus(seed: int = 3) -> list[tuple[int | None, str | None]]:
    """Texts with exact and near copies, a shared passage, nulls, blanks, one very long text and repeated rows."""
    r = random.Random(seed)
    texts: list[str | None] = [sentence(r, r.choice((5, 60, 120, 300))) for _ in range(40)]
    texts += [texts[3], texts[3], texts[4] + " end", texts[5].upper()]
    passage = sentence(r, 70)
    texts += [f"{sentence(r, 30)} {passage} {sentence(r, 20)}" for _ in range(3)]
    texts += [None, "", " \t\n\v\f\r ", "one", "two words", " İ é <s> \U0001f600", sentence(r, 30_000), "ha " * 5000]
    rows: list[tuple[int | None, str | None]] = list(enumerate(texts, start=10))
    return rows + [rows[1], rows[1], (None, texts[2]), (None, None)]


def table(spark, rows):
    """Documents with columns beside the usual ones, named like those that operators use inside."""
    return spark.createDataFrame([(i, t, "xx", "made up", None if t is None else len(t), "v", "t", "h") for i, t in rows], SCHEMA).repartition(3)
