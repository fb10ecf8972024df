"""Ranked lexical search: the best documents for each of many queries, as a maximum inner product search.

A document is a vector with one impact per query term it has, a query one of term weights, and a score is their inner product.
Within a task, documents are put into buckets by the length of their vectors, longest first. A query skips a bucket if even
its longest vector, pointing the query's way, would score too low (Cauchy-Schwarz). Inside a bucket, the exact part
of a few heavy coordinates plus the same bound for all others rules out most documents. Scores of the rest are computed
in integers, so that results do not depend on rounding. What counts as too low rises with each task's own best documents.

Queries are searched in blocks of bounded size, block after block. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.llm.contamination import item_blocks
from forkcast.llm.words import Words, ragged, slices_by_bytes
from forkcast.session import cut_lineage

BUCKET_DOCUMENTS = 256
# Heavy coordinates of a query that are computed before a document is scored in full.
FOCUS_TERMS = 6
# Bounds are computed in floating point; this much more room keeps them safe.
SLACK = 1 + 1e-9
# Stands for a missing doc_id, which comes last among equal scores.
NO_ID = np.iinfo(np.int64).max
TERMS, DOCUMENTS = -1, -2


def terms(texts: pa.Array) -> Words:
    """Runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z in lower case."""
    return Words(texts, split_at_signs=True)


def runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))


@dataclass
class Queries:
    """A block of queries: distinct terms as sorted hashes, and per query its terms with their counts, in rows."""

    vocabulary: np.ndarray
    first: np.ndarray
    term: np.ndarray
    count: np.ndarray

    @classmethod
    def build(cls, texts: list[str]) -> Queries:
        words = terms(pa.array(texts, pa.string()))
        vocabulary, term = np.unique(words.hashes, return_inverse=True)
        query = np.repeat(np.arange(len(texts)), np.diff(words.first))
        pairs, counts = np.unique(query * max(len(vocabulary), 1) + term, return_counts=True)
        query, term = np.divmod(pairs, max(len(vocabulary), 1))
        return cls(vocabulary, np.searchsorted(query, np.arange(len(texts) + 1)), term, counts)

    def found_in(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of each text the query terms it has: text, term and occurrences, sorted. Last, every text's number of terms."""
        words = terms(texts)
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.hashes
        lengths = np.diff(words.first)
        keys = np.repeat(np.arange(len(texts)), lengths)[known] * len(self.vocabulary) + at[known]
        keys, counts = np.unique(keys, return_counts=True)
        return *np.divmod(keys, len(self.vocabulary)), counts, lengths


@dataclass
class Search:
    """Finds the ``k`` best documents of each query of a block, given how often terms occur in the corpus."""

    queries: Queries
    documents: int
    terms: int
    holding: np.ndarray
    k: int

    def __post_init__(self) -> None:
        q = self.queries
        weights = np.floor(1000 * np.log((2 * self.documents + 2) / (2 * self.holding + 1))).astype(np.int64)
        self.weight = weights[q.term] * q.count
        self.size = len(q.first) - 1
        owner = np.repeat(np.arange(self.size), np.diff(q.first))
        squares = self.weight.astype(float) ** 2
        self.norm = np.sqrt(np.bincount(owner, squares, self.size))
        # The heaviest terms of each query, as rows sorted by term.
        order = np.lexsort((-self.weight, owner))
        heavy = order[np.arange(len(order)) - q.first[owner[order]] < FOCUS_TERMS]
        self.rest = np.sqrt(np.maximum(self.norm**2 - np.bincount(owner[heavy], squares[heavy], self.size), 0)) * SLACK
        heavy = heavy[np.argsort(q.term[heavy], kind="stable")]
        self.focus_query, self.focus_weight = owner[heavy], self.weight[heavy].astype(float)
        self.focus_first = np.searchsorted(q.term[heavy], np.arange(len(q.vocabulary) + 1))
        self.best = [np.zeros(0, np.int64)] * 3
        self.least = np.ones(self.size, np.int64)

    def add(self, texts: pa.Array, doc_ids: np.ndarray) -> None:
        """Let more documents compete."""
        text, term, count, lengths = self.queries.found_in(texts)
        if not len(text):
            return
        dampening = 8 * (25 + 75 * lengths * self.documents // self.terms)
        impact = 1_000_000_000 * count // (1000 * count + dampening[text])
        begin = runs(text)
        norms = np.sqrt(np.add.reduceat(impact.astype(float) ** 2, begin)) * SLACK
        counts = np.diff(np.append(begin, len(text)))
        longest = np.argsort(-norms, kind="stable")
        for at in range(0, len(longest), BUCKET_DOCUMENTS):
            bucket = longest[at : at + BUCKET_DOCUMENTS]
            entries = ragged(begin[bucket], counts[bucket])
            row = np.repeat(np.arange(len(bucket)), counts[bucket])
            self._search_bucket(row, term[entries], impact[entries], norms[bucket], doc_ids[text[begin[bucket]]])

    def _search_bucket(self, row, term, impact, norms, doc_ids) -> None:
        alive = self.norm * norms[0] >= self.least
        if not alive.any():
            return
        postings = np.diff(self.focus_first)[term]
        at = ragged(self.focus_first[term], postings)
        cell = np.repeat(row, postings) * self.size + self.focus_query[at]
        part = np.bincount(cell, np.repeat(impact, postings) * self.focus_weight[at], len(norms) * self.size)
        bound = part.reshape(-1, self.size) * SLACK + np.outer(norms, self.rest)
        docs, queries = np.nonzero(alive & (bound >= self.least))
        scores = self._scores(row, term, impact, docs, queries)
        better = scores >= self.least[queries]
        self._keep(queries[better], scores[better], doc_ids[docs[better]])

    def _scores(self, row, term, impact, docs, queries) -> np.ndarray:
        """Exact scores of pairs of a document of the bucket and a query."""
        q, width = self.queries, len(self.queries.vocabulary)
        keys, scores = row * width + term, np.zeros(len(docs), np.int64)
        for a in range(0, len(docs), 1 << 14):
            some = slice(a, a + (1 << 14))
            counts = np.diff(q.first)[queries[some]]
            at = ragged(q.first[queries[some]], counts)
            wanted = np.repeat(docs[some], counts) * width + q.term[at]
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            products = np.where(keys[place] == wanted, impact[place], 0) * self.weight[at]
            scores[some] = np.add.reduceat(products, np.cumsum(counts) - counts)
        return scores

    def _keep(self, queries: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        query, score, doc_id = (np.concatenate(x) for x in zip(self.best, (queries, scores, doc_ids)))
        order = np.lexsort((doc_id, -score, query))
        begin = runs(query[order])
        place = np.arange(len(order)) - np.repeat(begin, np.diff(np.append(begin, len(order))))
        last = order[place == self.k - 1]
        self.least[query[last]] = score[last]
        order = order[place < self.k]
        self.best = [query[order], score[order], doc_id[order]]


def _count_terms(queries) -> Iterator[pa.RecordBatch]:
    """A counter for Spark: in how many documents each query term occurs, and the totals of the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Queries(**queries.value)
        holding, documents, total = np.zeros(len(block.vocabulary), np.int64), 0, 0
        for batch in batches:
            for part in slices_by_bytes(batch, "text"):
                _, term, _, lengths = block.found_in(part.column("text"))
                holding += np.bincount(term, minlength=len(holding))
                documents += np.count_nonzero(lengths)
                total += int(lengths.sum())
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found, [TERMS, DOCUMENTS])), pa.array(np.append(holding[found], [total, documents]))],
            ["term", "count"],
        )

    return run


def _search_block(docs: DataFrame, texts: list[str], k: int) -> DataFrame:
    """``query`` (position in the block), ``doc_id`` and ``score`` of the best documents of each task."""
    context = docs.sparkSession.sparkContext
    queries = Queries.build(texts)
    shared = context.broadcast(vars(queries))
    counts = docs.mapInArrow(_count_terms(shared), "term long, count long").groupBy("term").agg(F.sum("count"))
    # One row for each term of the block at most.
    counts = dict(map(tuple, counts.collect()))
    totals = {"documents": counts.pop(DOCUMENTS, 0), "terms": counts.pop(TERMS, 0)}
    holding = np.zeros(len(queries.vocabulary), np.int64)
    holding[list(counts)] = list(counts.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(Queries(**shared.value), holding=holding, k=k, **totals)
        for batch in batches:
            for part in slices_by_bytes(batch, "text"):
                search.add(part.column("text"), part.column("doc_id").fill_null(NO_ID).to_numpy())
        query, score, doc_id = search.best
        ids = pa.array(doc_id, mask=doc_id == NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(query), ids, pa.array(score)], ["query", "doc_id", "score"])

    return docs.mapInArrow(run, "query long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    A term of a query weighs floor(1000 ln((2N + 2) / (2d + 1))), where N documents have any term and d have this one, as often
    as the query has it. Its impact on a document that has it t times is 10**9 t / (1000 t + 8m), rounded down. m is 25
    plus 75 times the document's number of terms by the average, rounded down. Scores are integers; ties go to the smaller ``doc_id``.

    Only documents with a score above 0 are ranked, so a query may have fewer than ``k`` or none. Null and empty texts have no
    terms. Repeated documents each take a place; repeated items count once, and items that share an ``item_id`` but not
    the text are ranked apart. Documents without ``doc_id`` come last among equals. Very long texts are read whole,
    one at a time. Other columns are not read; either table may be empty.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = []
    for ids, texts in item_blocks(items):
        named = items.sparkSession.createDataFrame(list(enumerate(ids)), "query long, item_id " + items.schema["item_id"].dataType.simpleString())
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = _search_block(docs, texts, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(cut_lineage(ranked.join(named, "query").select("item_id", "rank", "doc_id", "score")))
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, found)
