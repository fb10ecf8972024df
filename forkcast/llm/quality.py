"""Document quality by weak supervision: rules vote or abstain, and expectation-maximisation weighs their votes.

No labels are needed. Every rule looks at one trait of a text and votes for "good", for "bad", or not at all. How
reliable each vote is follows from how the rules agree over the whole corpus, which gives every document a
probability of being good. One odd trait does not reject a document if the rest speaks for it.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast.session import cut_lineage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL = re.compile(r"[#*$%&|<>]")

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    b"a an and are as at be by de del der des die du el en es est et for from ist it la las le les los not of on que se"
    b" sie sur that the this to un und une was with y zu".split()
)

# Each rule: the share that it looks at, from where on it votes "bad", and up to where it votes "good". Where the
# first bound is the lower one, small shares are bad.
RULES = {
    "symbols": ("n_symbols / n_words", 0.10, 0.02),
    "repetition": ("n_repeat_words / n_words", 0.20, 0.02),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.20, 0.00),
    "capitals": ("n_capitals / n_words", 0.20, 0.03),
    "shouting": ("n_shouts / n_words", 0.05, 0.01),
    "function_words": ("n_function_words / n_words", 0.04, 0.12),
    "word_length": ("word_chars / n_words", 12.0, 9.0),
}
TRAITS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_shouts", "n_function_words",
]
BAD, ABSTAIN, GOOD = range(3)


def traits(text: str) -> tuple[int, ...]:
    """The counts named in ``TRAITS`` over a whole text.

    Words are runs without ASCII white space. ``n_dup_lines``: lines with a word that equal an earlier line.
    ``n_repeat_words``: words inside three-word windows that the text holds twice or more.
    """
    raw = text.encode()
    words = raw.split()
    n = len(words)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = 0
    if len(often) < len(windows):
        inside = np.zeros(n, bool)
        at = np.flatnonzero(np.fromiter((often[w] > 1 for w in windows), bool, len(windows)))
        inside[at] = inside[at + 1] = inside[at + 2] = True
        repeated = int(inside.sum())
    lines = [line for line in raw.split(b"\n") if line.split()]
    joined = b"".join(words)
    counts = Counter(words)
    capitals = sum(c for w, c in counts.items() if w.isupper() and len(w) > 1)
    shouts = sum(c for w, c in counts.items() if w.endswith(b"!"))
    function_words = sum(c for w, c in counts.items() if w.lower() in FUNCTION_WORDS)
    return (
        n, len(joined.decode()), len(SYMBOL.findall(text)), len(lines) - len(set(lines)), repeated,
        len(lines), capitals, shouts, function_words,
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in TRAITS]))
def text_traits(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([traits(t or "") for t in texts], columns=TRAITS)


def votes(of: str) -> Column:
    """The votes on the counts in struct column ``of``, one digit per rule."""
    digits = []
    for share, bad, good in RULES.values():
        value = F.coalesce(F.expr(" / ".join(f"nullif({of}.{name}, 0)" for name in share.split(" / "))), F.lit(0.0))
        is_bad, is_good = (value >= bad, value <= good) if bad > good else (value <= bad, value >= good)
        digits.append(F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN))
    return F.concat(*(d.cast("string") for d in digits))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over vote patterns (rows; one column per rule) and how many documents have each.

    Returns the log odds of "good" before any vote, and the log odds that each vote of each rule adds (rules by
    votes). It starts from the majority of the votes, so "good" keeps its meaning.
    """
    hot = np.eye(3)[patterns]
    balance = hot[:, :, GOOD].sum(axis=1) - hot[:, :, BAD].sum(axis=1)
    good = 1 / (1 + np.exp(-balance))
    for _ in range(steps):
        weight = np.stack([counts * good, counts * (1 - good)])
        # One made-up document per vote and class keeps unseen votes possible.
        seen = np.einsum("cp,prv->crv", weight, hot) + 1
        share = np.log(seen / seen.sum(axis=2, keepdims=True))
        prior = np.log(weight[0].sum() + 1) - np.log(weight[1].sum() + 1)
        added = share[0] - share[1]
        good = 1 / (1 + np.exp(-np.clip(prior + np.einsum("prv,rv->p", hot, added), -500, 500)))
    return float(prior), added


def good_probability(votes_column: Column, observed: DataFrame, column: str) -> Column:
    """The probability of "good" given a row's votes, fitted to all votes in ``column`` of ``observed``.

    The driver sees one row per distinct pattern of votes: 3 to the number of rules at most.
    """
    table = sorted((row[0], row[1]) for row in observed.groupBy(column).count().collect())
    if not table:
        return F.lit(None).cast("double")
    patterns = np.array([[int(v) for v in p] for p, _ in table])
    prior, added = fit_votes(patterns, np.array([n for _, n in table], float))
    odds = F.lit(prior)
    for k, row in enumerate(added.tolist()):
        odds += F.element_at(F.array(*map(F.lit, row)), F.substring(votes_column, k + 1, 1).cast("int") + 1)
    return 1 / (1 + F.exp(-odds))


def base_failed(of: str) -> Column:
    """Too short to judge, or mostly made of repeated windows."""
    n = F.col(f"{of}.n_words")
    return (n < MIN_WORDS) | (100 * F.col(f"{of}.n_repeat_words") > MAX_REPEATED_PERCENT * n)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the counts of its text, ``base_failed``, ``kept`` and ``good_probability``.

    ``kept`` is false for documents that fail the base rule, else whether the probability is at least one half.
    Null and empty texts have no words and fail. Repeated rows and null ``doc_id`` values are kept and judged each
    for itself; only ``doc_id`` and ``text`` are read. An empty table gives an empty result.
    """
    judged = cut_lineage(docs.select("doc_id", text_traits("text").alias("t")).select("*", votes("t").alias("votes")))
    probability = good_probability(F.col("votes"), judged, "votes")
    return judged.select(
        "doc_id",
        *(F.col(f"t.{name}") for name in TRAITS[:5]),
        base_failed("t").alias("base_failed"),
        (~base_failed("t") & (probability >= 0.5)).alias("kept"),
        probability.alias("good_probability"),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that ``quality_verdicts`` keeps, with the columns that they came with."""
    judged = docs.select(F.struct("*").alias("doc"), text_traits(docs["text"]).alias("t"))
    judged = judged.select("doc", "t", votes("t").alias("votes"))
    kept = ~base_failed("t") & (good_probability(F.col("votes"), judged, "votes") >= 0.5)
    return judged.where(kept).select("doc.*")
