"""Toxicity scores from subword vectors: a misspelt insult shares most of its character n-grams with the known one.

A text is the bag of the character n-grams of its words, hashed into buckets. Each bucket has a vector; a linear
softmax over the weighted average of a text's vectors gives the score. A bucket weighs more the more surely its presence
tells the labels apart, so that a few marked words count in a long text and rare n-grams are not learned by heart. Vectors
and softmax are trained together in numpy, on a bounded sample of labelled texts that Spark turns into bags first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

N_GRAMS = (3, 4, 5)
BUCKETS = 1 << 16
DIMENSIONS = 8
TINY = 1e-9

# Per bucket its weight in the average and its log odds of label 1; and the log odds of an empty text.
Model = tuple[np.ndarray, np.ndarray, float]


def buckets(text: str) -> np.ndarray:
    """Buckets of all character n-grams inside the text's words in lower case, word ends included, repeats kept."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    space = (chars == 0x20) | ((chars >= 0x09) & (chars <= 0x0D))
    chars = np.where(space, np.uint32(0x20), chars)
    spaces_before = np.concatenate([[0], np.cumsum(space, dtype=np.int32)])
    found = []
    rolling = chars
    for n in range(2, max(N_GRAMS) + 1):
        if len(rolling) < 2:
            break
        rolling = rolling[:-1] * np.uint32(0x01000193) ^ chars[n - 1 :]
        if n in N_GRAMS:
            # A space may stand first or last, not between.
            inner = spaces_before[n - 1 : len(rolling) + n - 1] == spaces_before[1 : len(rolling) + 1]
            mixed = rolling[inner] * np.uint32(0x9E3779B1)
            found.append(mixed >> np.uint32(16))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct buckets of each text and how often each occurs."""
    for batch in batches:
        bags, counts = [], []
        for text in batch.column("text"):
            count = np.bincount(buckets(text.as_py() or ""), minlength=BUCKETS)
            bag = np.flatnonzero(count)
            bags.append(bag.astype("<u2").tobytes())
            counts.append(count[bag].astype("<f4").tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(bags, pa.binary()), pa.array(counts, pa.binary())], ["label", "bag", "counts"]
        )


def label_contrast(bags: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Per bucket, the chi-square statistic of its presence in a text against the text's label."""
    texts = np.bincount(labels, minlength=2)
    having = [
        np.bincount(np.concatenate([b for b, l in zip(bags, labels) if l == label]), minlength=BUCKETS) for label in (0, 1)
    ]
    share = (having[0] + having[1] + 1) / (texts.sum() + 2)
    gap = having[1] / texts[1] - having[0] / texts[0]
    return gap**2 / (share * (1 - share) * (1 / texts[0] + 1 / texts[1]))


def train(bags: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, epochs: int = 15) -> tuple[np.ndarray, float]:
    """Learn bucket vectors and softmax together, by Adagrad over small batches.

    Returns what each bucket adds to the log odds of label 1 if it makes up the whole text, and the log odds of an
    empty text.
    """
    random = np.random.default_rng(5)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax, bias = random.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    squares = [np.full(x.shape, 1e-8) for x in (vectors, softmax, bias)]
    wanted = np.eye(2)[labels]
    for epoch in range(epochs):
        for rows in np.array_split(random.permutation(len(bags)), max(1, len(bags) // 32)):
            sizes = [len(bags[r]) for r in rows]
            text = np.repeat(np.arange(len(rows)), sizes)
            bag = np.concatenate([bags[r] for r in rows]).astype(np.int64)
            share = np.concatenate([shares[r] for r in rows]).astype(np.float64)
            average = np.stack(
                [np.bincount(text, share * vectors[bag, d], len(rows)) for d in range(DIMENSIONS)], axis=1
            )
            logits = average @ softmax + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
            back = error @ softmax.T
            slopes = (
                np.stack([np.bincount(bag, share * back[text, d], BUCKETS) for d in range(DIMENSIONS)], axis=1),
                average.T @ error,
                error.sum(axis=0),
            )
            for value, slope, square in zip((vectors, softmax, bias), slopes, squares):
                square += slope**2
                value -= 0.3 * slope / np.sqrt(square)
    return vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0])


def _lowest(rows: DataFrame, per_label: int) -> DataFrame:
    """The ``label`` and text ``hash`` of the first different texts of each label, in order of their hashes."""
    place = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    known = rows.where("label in (0, 1)").select(F.col("label").cast("int").alias("label"), "hash").distinct()
    return known.withColumn("place", place).where(F.col("place") <= per_label).select("label", "hash")


def fit_toxicity(labelled: DataFrame, per_label: int = 1500) -> Model:
    """Train on columns ``text`` and ``label`` (0 or 1; other rows are left out).

    At most ``per_label`` different texts of each label are used, those with the lowest hash, so the driver gets a
    bounded sample whatever the table's size, and copies of a text count once. Without texts of both labels all scores are those of the label seen,
    or one half.
    """
    rows = labelled.select("text", F.col("label").cast("int").alias("label"), F.xxhash64("text").alias("hash"))
    return _fit(rows.join(F.broadcast(_lowest(rows, per_label)), ["label", "hash"], "left_semi"))


def fit_labelled_documents(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> Model:
    """``fit_toxicity`` for labels in a table of their own (``doc_id``, ``label``), without moving any texts but the sample."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    chosen = _lowest(texts.select("doc_id", "hash").join(labels, "doc_id"), per_label)
    return _fit(texts.join(F.broadcast(chosen), "hash"))


def _fit(sample: DataFrame) -> Model:
    sample = sample.select("label", "hash", "text").distinct().orderBy("label", "hash", "text")
    seen = sample.mapInArrow(_bags, "label int, bag binary, counts binary").collect()
    labels = np.array([r.label for r in seen], np.int64)
    if len(set(labels.tolist())) < 2:
        return np.zeros(BUCKETS), np.zeros(BUCKETS), float(10 * (2 * labels[0] - 1)) if len(labels) else 0.0
    bags = [np.frombuffer(r.bag, "<u2") for r in seen]
    contrast = label_contrast(bags, labels)
    weights = [np.frombuffer(r.counts, "<f4") * contrast[bag] for r, bag in zip(seen, bags)]
    return contrast, *train(bags, [w / max(w.sum(), TINY) for w in weights], labels)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 likelier) of every row; only the text decides the score.

    Null and empty texts get the score of a text without n-grams. Repeated rows and null ``doc_id`` values are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contrast, log_odds, bias = shared.value
        weighted_odds = contrast * log_odds
        for batch in batches:
            odds = []
            for text in batch.column("text"):
                found = buckets(text.as_py() or "")
                odds.append(bias + weighted_odds[found].sum() / max(contrast[found].sum(), TINY))
            scores = 1 / (1 + np.exp(-np.clip(np.array(odds), -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
