"""Learning the weights of the candidate score from diners' judgements.

An example is a judged recommendation set, described by the means of its score parts. Good weights give helpful sets higher
scores than unhelpful ones. How well they do is the share of pairs (one helpful set, one unhelpful) in the right order. It
is computed exactly from counts per score, without forming pairs.

The search starts from the best of several weightings: today's, each part alone, and the least-squares fit over all
pairs, which needs only means and covariances. It then moves weight from one part to another for as long as that helps. All
weightings of a step are judged in one pass over the examples, so the result is at least as good as each starting point.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.config import ScoreWeights
from forkcast.functions.numbers import round_places
from forkcast.session import cut_lineage

PARTS = ("rating_part", "cuisine_match", "budget_fit", "popularity")
# Weightings are whole shares of this number, so they sum to 1 exactly.
SHARES = 1000
STEPS = (200, 100, 50, 20, 10, 5)
# An upper bound on passes for one step size; each pass must raise the quality.
PASSES = 10
SCORE_PLACES = 6

Shares = tuple[int, ...]


def examples(shortlist: DataFrame, judged: DataFrame) -> DataFrame:
    """Per judged request with candidates: ``helpful`` and the mean of each score part over its shortlist."""
    means = shortlist.groupBy("request_id").agg(*[F.avg(p).alias(p) for p in PARTS])
    return means.join(judged.select("request_id", "helpful"), "request_id").select("helpful", *PARTS)


def qualities(sets: DataFrame, weightings: Sequence[Shares]) -> dict[Shares, float]:
    """For each weighting the share of (helpful, unhelpful) pairs in the right order, ties counting half.

    Scores are rounded, so there are at most a million different ones per weighting, however many examples.
    """
    scores = [round_places(sum(F.col(p) * (w / SHARES) for p, w in zip(PARTS, shares)), SCORE_PLACES) for shares in weightings]
    rows = sets.select("helpful", F.posexplode(F.array(*scores)).alias("weighting", "score"))
    counts = rows.groupBy("weighting", "score").agg(F.count_if("helpful").alias("good"), F.count_if(~F.col("helpful")).alias("bad"))
    below = Window.partitionBy("weighting").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ordered = counts.withColumn("beaten", F.coalesce(F.sum("bad").over(below), F.lit(0)) + F.col("bad") / 2)
    right, pairs = F.sum(F.col("good") * F.col("beaten")), F.sum("good") * F.sum("bad").cast("double")
    return {tuple(weightings[r[0]]): r[1] for r in ordered.groupBy("weighting").agg(F.try_divide(right, pairs)).collect()}


def least_squares_shares(sets: DataFrame) -> Shares | None:
    """Non-negative shares along the least-squares fit of score differences over all pairs, or None if there is no such fit.

    The sum over all pairs depends only on both groups' means and covariances.
    """
    moments = [F.avg(p).alias(p) for p in PARTS] + [F.covar_pop(a, b).alias(f"{a}_{b}") for a in PARTS for b in PARTS]
    rows = {r.helpful: r for r in sets.groupBy("helpful").agg(*moments).collect()}
    mean = {k: np.array([r[p] for p in PARTS]) for k, r in rows.items()}
    spread = sum(np.array([[r[f"{a}_{b}"] for b in PARTS] for a in PARTS]) for r in rows.values())
    along = np.clip(np.linalg.pinv(spread) @ (mean[True] - mean[False]), 0, None)
    return whole_shares(along) if np.isfinite(along).all() and along.sum() > 0 else None


def whole_shares(weights: Sequence[float]) -> Shares:
    """Weights as whole shares that sum to SHARES; what rounding leaves goes to the largest."""
    shares = np.floor(np.array(weights) / np.sum(weights) * SHARES + 0.5).astype(int)
    shares[np.argmax(shares)] += SHARES - shares.sum()
    return tuple(shares.tolist())


def neighbours(shares: Shares, step: int) -> list[Shares]:
    """The weightings that move up to ``step`` shares from one part to another."""
    found = []
    for a, b in permutations(range(len(shares)), 2):
        moved = min(step, shares[a])
        if moved:
            found.append(tuple(s + (k == b) * moved - (k == a) * moved for k, s in enumerate(shares)))
    return found


def tune_weights(sets: DataFrame, today: ScoreWeights = ScoreWeights()) -> tuple[list[float], float | None, float | None]:
    """The weights found (in the order of PARTS), the quality of today's weights, and that of the ones found.

    Without a pair to compare, today's weights come back, and both qualities are None.
    """
    current = whole_shares((today.rating, today.cuisine_match, today.budget_fit, today.popularity))
    sets = cut_lineage(sets)
    single = [tuple(SHARES * (k == part) for k in range(len(PARTS))) for part in range(len(PARTS))]
    known = qualities(sets, [current, *single])
    before = known.get(current)
    if before is None:
        return [s / SHARES for s in current], None, None
    fit = least_squares_shares(sets)
    if fit and fit not in known:
        known |= qualities(sets, [fit])
    best = max(known, key=known.get)
    for step in STEPS:
        for _ in range(PASSES):
            new = [s for s in neighbours(best, step) if s not in known]
            known |= qualities(sets, new) if new else {}
            better = max(known, key=known.get)
            if known[better] <= known[best]:
                break
            best = better
    return [s / SHARES for s in best], before, known[best]
