"""A word n-gram model of a corpus, kept as Elias-Fano tries, and the probability of texts under it.

With c counting in the training texts, N tokens and V distinct ones, ``P(w) = (c(w) + 0.5) / (N + 0.5 (V + 1))`` and

    P(w | v)   = (c(v w)   + m(v) P(w))        / W(v),     W(v)   = c(v) + m(v)
    P(w | u v) = (c(u v w) + k W(v) P(w | v))  / W(u v),   W(u v) = c(u v) + k W(v)

and so on for longer contexts. k is ``SHORTER_WEIGHT``, and m(v) is ``WORD_WEIGHT`` plus the count of v beyond
``FREQUENT_SHARE`` of all tokens. At most 1 / FREQUENT_SHARE words have such a count, so every task may know them.

W(v) cancels out of k W(v) P(w | v). So the logarithm of a probability is a sum of terms that need either the n-gram and its
endings, or the context and its endings, and each term is found where the n-gram or context ends. Words can therefore be
spread over many tries by their hash, with the contexts of a frequent word spread over all tries, and no trie or task needs
more than its share of the model.

A trie has a level for each length. The first holds the last words of n-grams, each further level the word before. The nodes
below one node stand in a row, whose start a growing sequence of pointers gives. Within a row, words are stored as
distances from the end of the row before, which makes the whole level one growing sequence: a word is looked for as the
successor of that end. What a node adds to the logarithm, as an n-gram and as a context, takes one byte each.

Every text ends with an end token, which is also the context of its first word; contexts reach back no further.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm import files
from forkcast.llm.eliasfano import EliasFano
from forkcast.llm.words import Words, free_memory, freeing, mix, slices_by_bytes
from forkcast.session import cut_lineage, run_dir

FREQUENT_SHARE = 1e-5
WORD_WEIGHT = 50.0
SHORTER_WEIGHT = 0.01
# Tokens of the training texts per trie. Building one takes about 100 bytes for each.
TRIE_TOKENS = 1 << 21
# Largest logarithms that one byte can tell: of a known n-gram, and of a known context.
MAX_GAIN = 16.0
MAX_CHARGE = float(np.log10(1 + 1 / SHORTER_WEIGHT))
END = np.uint64(0x5DEECE66D1234567)
RARE = np.uint64(1 << 63)
RARE_SHORT = np.uint32(1 << 31)
# Codes from here on are stored apart, as they need more than two bytes.
LONG_CODE = 65535

PACKED = "trie int, slice long, ids array<long>, lengths array<long>, codes array<binary>, texts binary, times binary"
SCORED = "slice long, ids array<long>, lengths array<long>, texts binary, known binary, base binary, score binary"


@dataclass
class Totals:
    """``tokens``: N. ``distinct``: V. ``tries``: how many tries hold the model.

    ``frequent``: sorted hashes of the words seen ``least_frequent`` times or more, with their counts.
    """

    tokens: int
    distinct: int
    tries: int
    least_frequent: float
    frequent: np.ndarray
    frequent_counts: np.ndarray

    def code(self, hashes: np.ndarray) -> np.ndarray:
        """The place of a frequent word, from 1; other words keep their hash, with the highest bit set."""
        if not len(self.frequent):
            return hashes | RARE
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == hashes, (at + 1).astype(np.uint64), hashes | RARE)

    def with_frequent(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The given counts, with those of frequent words replaced by their counts in all texts."""
        common = codes < (RARE if codes.dtype == np.uint64 else RARE_SHORT)
        counts = counts.copy()
        counts[common] = self.frequent_counts[codes[common].astype(np.int64) - 1]
        return counts

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """P(w) of words with these counts."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))

    def weight(self, counts: np.ndarray) -> np.ndarray:
        """m(v) of words with these counts."""
        return WORD_WEIGHT + np.maximum(0, counts - self.least_frequent)


def count_words(docs: DataFrame) -> Totals:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in freeing(batches):
            for part in slices_by_bytes(batch, "text"):
                found, counts = np.unique(Words(part.column("text")).hashes, return_counts=True)
                found, counts = np.append(found, END), np.append(counts, part.num_rows)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["word", "n"])

    with files.shuffles_used_once(docs.sparkSession):
        words = docs.select("text").mapInArrow(run, "word long, n long")
        counts = cut_lineage(words.groupBy("word").agg(F.sum("n").alias("n")))
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    least = max(1.0, FREQUENT_SHARE * total)
    rows = counts.where(F.col("n") >= least).collect()
    words = np.array([r.word for r in rows], np.int64).view(np.uint64)
    order = np.argsort(words)
    return Totals(
        total, distinct, total // TRIE_TOKENS + 1, least, words[order], np.array([r.n for r in rows], np.int64)[order]
    )


def _short(codes: np.ndarray) -> np.ndarray:
    """Codes of context words, in four bytes."""
    return np.where(codes < RARE, codes, codes >> np.uint64(32)).astype(np.uint32)


def ngrams(totals: Totals, texts: pa.Array, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Text index of every token, and codes of the token and of the ``order - 1`` tokens before it, nearest first.

    The code is 0 where the context does not reach.
    """
    words = Words(texts)
    sizes = np.diff(words.first) + 1
    codes = totals.code(np.insert(words.hashes, words.first[1:], END))
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    short, levels = _short(codes), [codes]
    end = _short(totals.code(np.array([END])))[0]
    for k in range(1, order):
        context = np.zeros_like(short)
        context[k:] = short[:-k]
        context[place < k] = 0
        context[place == k - 1] = end
        levels.append(context)
    return np.repeat(np.arange(len(sizes)), sizes), levels


def _by_trie(totals: Totals, levels: list[np.ndarray]) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order of the n-grams by trie that keeps their order within each, and the part of each trie."""
    word = levels[0]
    spread = np.where(word < RARE, mix(word ^ levels[1].astype(np.uint64) << np.uint64(32)), word)
    trie = (spread % np.uint64(totals.tries)).astype(np.uint16 if totals.tries <= 1 << 16 else np.int32)
    order = np.argsort(trie, kind="stable")
    numbers, begin = np.unique(trie[order], return_index=True)
    return order, [(int(t), slice(a, b)) for t, a, b in zip(numbers, begin, np.append(begin[1:], len(trie)))]


def _packed(trie: int, levels: list[np.ndarray], times: np.ndarray, texts=(), about=(None, None, None)) -> pa.RecordBatch:
    codes = []
    for level in levels:
        short, long = np.minimum(level, LONG_CODE).astype("<u2"), level[level >= LONG_CODE]
        codes += [zstandard.compress(part.tobytes(), 1) for part in (short, long)]
    values = (trie, *about, codes, np.asarray(texts, "<u4").tobytes(), times.astype("<u4").tobytes())
    longs = pa.list_(pa.int64())
    types = (pa.int32(), pa.int64(), longs, longs, pa.list_(pa.binary()), pa.binary(), pa.binary())
    names = ["trie", "slice", "ids", "lengths", "codes", "texts", "times"]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)


def _unpacked(codes: list[bytes]) -> list[np.ndarray]:
    levels = []
    for k in range(0, len(codes), 2):
        kind = np.uint32 if k else np.uint64
        short = np.frombuffer(zstandard.decompress(codes[k]), "<u2")
        level = short.astype(kind)
        level[short == LONG_CODE] = np.frombuffer(zstandard.decompress(codes[k + 1]), kind)
        levels.append(level)
    return levels


def _joined(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """The n-grams of all rows, and how often each was seen."""
    parts = [_unpacked(codes.as_py()) for codes in table.column("codes")]
    times = [np.frombuffer(t.as_py(), "<u4") for t in table.column("times")]
    return [np.concatenate(level) for level in zip(*parts)], np.concatenate(times)


def _bytes(logarithms: np.ndarray, most: float) -> np.ndarray:
    return np.minimum(np.rint(logarithms * (255 / most)), 255).astype(np.uint8)


def build_trie(totals: Totals, levels: list[np.ndarray], times: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of one trie from its n-grams and how often each was seen; n-grams may repeat."""
    order = np.lexsort(levels[::-1])
    levels, times = [level[order] for level in levels], times[order].astype(np.int64)
    new = np.zeros(len(times), bool)
    new[0] = True
    arrays: dict[str, np.ndarray] = {}
    for k, level in enumerate(levels):
        new[1:] |= level[1:] != level[:-1]
        begin = np.flatnonzero(new)
        seen, codes = np.add.reduceat(times, begin), level[begin]
        reached = codes != 0
        begin, seen, codes = begin[reached], seen[reached], codes[reached]
        if k == 0:
            arrays |= EliasFano.encode(codes).arrays("words") | EliasFano.encode(np.cumsum(seen)).arrays("counts")
            counts = totals.with_frequent(codes, seen)
            numerator, whole = totals.probability(counts), counts + totals.weight(counts)
        else:
            parent = np.searchsorted(above, begin, "right") - 1
            context = totals.weight(totals.with_frequent(codes, np.zeros(len(codes), np.int64))) if k == 1 else SHORTER_WEIGHT
            lower, rest = context * numerator[parent], SHORTER_WEIGHT * whole[parent]
            starts = np.searchsorted(parent, np.arange(len(above) + 1))
            last = np.where(np.diff(starts) > 0, codes[np.maximum(starts[1:], 1) - 1] if len(codes) else 0, 0).astype(np.uint64)
            arrays |= EliasFano.encode((np.cumsum(last) - last)[parent] + codes).arrays(f"words{k}")
            arrays |= EliasFano.encode(starts).arrays(f"starts{k}")
            arrays[f"gains{k}"] = _bytes(np.log10(1 + seen / lower), MAX_GAIN)
            if k < len(levels) - 1:
                arrays[f"charges{k}"] = _bytes(np.log10(1 + seen / rest), MAX_CHARGE)
            numerator, whole = seen + lower, seen + rest
        above = begin
    return arrays


class Trie:
    def __init__(self, arrays: dict[str, np.ndarray], order: int):
        self.arrays = arrays
        self.words, self.counts = (EliasFano.from_arrays(name, arrays) for name in ("words", "counts"))
        self.levels = [[EliasFano.from_arrays(f"{name}{k}", arrays) for name in ("words", "starts")] for k in range(1, order)]

    def count(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word in the first level, or -1, and how often it was seen."""
        at = self.words.find(codes)
        known = np.flatnonzero(at >= 0)
        counts = np.zeros(len(codes), np.int64)
        earlier = np.where(at[known] > 0, self.counts.get(np.maximum(at[known] - 1, 0)), 0)
        counts[known] = self.counts.get(at[known]) - earlier
        return at, counts

    def below(self, level: int, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Place of each word among the nodes below its parent, or -1."""
        words, starts = self.levels[level - 1]
        if not words.size:
            return np.full(len(parents), -1)
        begin = starts.get(parents).astype(np.int64)
        before = np.where(begin > 0, words.get(np.maximum(begin - 1, 0)), 0)
        at = words.find(before + codes)
        found = np.flatnonzero(at >= 0)
        beyond = at[found] >= starts.get(parents[found] + 1).astype(np.int64)
        at[found[beyond]] = -1
        return at


def score_ngrams(totals: Totals, trie: Trie | None, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token: its count, log10 P(w), and all that the trie adds to the text's logarithm for it."""
    codes, same = np.unique(levels[0], return_inverse=True)
    node, counts = trie.count(codes) if trie else (np.full(len(codes), -1), np.zeros(len(codes), np.int64))
    counts = totals.with_frequent(codes, counts)
    base, weight = np.log10(totals.probability(counts)), totals.weight(counts)
    node, counts, base, score = (x[same] for x in (node, counts, base, base + np.log10(weight / (counts + weight))))
    # The end token is a context of one word only.
    inner = levels[0] != totals.code(np.array([END]))[0]
    for k in range(1, len(levels)):
        left = np.flatnonzero((node >= 0) & (levels[k] != 0))
        if not left.size:
            break
        pairs, same = np.unique(node[left].astype(np.uint64) << np.uint64(32) | levels[k][left], return_inverse=True)
        at = trie.below(k, (pairs >> np.uint64(32)).astype(np.int64), pairs & np.uint64(0xFFFFFFFF))[same]
        node = np.full(len(node), -1)
        node[left] = at
        left, at = left[at >= 0], at[at >= 0]
        score[left] += trie.arrays[f"gains{k}"][at] * (MAX_GAIN / 255)
        if k < len(levels) - 1:
            score[left] -= inner[left] * trie.arrays[f"charges{k}"][at] * (MAX_CHARGE / 255)
    return counts, base, score


@dataclass
class LanguageModel:
    folder: str
    totals: Totals
    order: int

    def trie_uri(self, trie: int) -> str:
        return f"{self.folder}/{trie:06d}.arrow"

    def trie(self, trie: int) -> Trie | None:
        uri = self.trie_uri(trie)
        return Trie(files.load_arrays(uri), self.order) if files.exists(uri) else None


def fit_language_model(docs: DataFrame, order: int = 3) -> LanguageModel:
    """Learn n-grams of up to ``order`` words (2 or more) from the ``text`` column. Tries go to the shared folder.

    Null and empty texts count as one end token. Very long texts are taken whole, and need memory in proportion.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = docs.sparkSession
    model = LanguageModel(run_dir(spark, "language_model"), count_words(docs), order)
    shared = spark.sparkContext.broadcast(model)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = shared.value.totals
        for batch in freeing(batches):
            for part in slices_by_bytes(batch, "text"):
                _, levels = ngrams(totals, part.column("text"), order)
                key = levels[0]
                for level in levels[1:]:
                    key = mix(key) ^ level
                _, first, times = np.unique(key, return_index=True, return_counts=True)
                levels = [level[first] for level in levels]
                by_trie, parts = _by_trie(totals, levels)
                for trie, own in parts:
                    yield _packed(trie, [level[by_trie[own]] for level in levels], times[by_trie[own]])

    def build(key: tuple, table: pa.Table) -> pa.Table:
        trie = key[0].as_py()
        arrays = build_trie(shared.value.totals, *_joined(table))
        files.save_arrays(shared.value.trie_uri(trie), arrays)
        free_memory()
        return pa.table({"trie": pa.array([trie], pa.int32()), "ngrams": [len(arrays[f"gains{order - 1}"])]})

    with files.shuffles_used_once(spark):
        packed = docs.select("text").mapInArrow(pack, PACKED).select("trie", "codes", "times")
        packed.groupBy("trie").applyInArrow(build, "trie int, ngrams long").agg(F.sum("ngrams")).collect()
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Scores are log10 probabilities of the whole text with its end token, ``base_score`` under P(w) alone. Null and empty texts
    are an end token. Very long texts are scored whole. Repeated rows and null ``doc_id`` values are kept; other columns are not
    read. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = shared.value.totals
        for batch in freeing(batches):
            for part in slices_by_bytes(batch, "text"):
                text, levels = ngrams(totals, part.column("text"), shared.value.order)
                number = part.column("row")[0].as_py()
                about = (number, part.column("doc_id").to_pylist(), np.bincount(text).tolist())
                by_trie, parts = _by_trie(totals, levels)
                for trie, own in parts:
                    texts, times = np.unique(text[by_trie[own]], return_counts=True)
                    yield _packed(trie, [level[by_trie[own]] for level in levels], times, texts, about)
                    about = (number, None, None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, trie = None, None
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if row["trie"] != number:
                    number, trie = row["trie"], shared.value.trie(row["trie"])
                counts, base, whole = score_ngrams(shared.value.totals, trie, _unpacked(row["codes"]))
                times = np.frombuffer(row["times"], "<u4")
                begin = np.cumsum(times, dtype=np.int64) - times
                sums = [np.add.reduceat(x, begin).astype(kind) for x, kind in (((counts > 0).astype(int), "<u4"), (base, "<f8"), (whole, "<f8"))]
                data = [row["texts"], *(s.tobytes() for s in sums)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["slice"]]), *(pa.array([row[c]], pa.list_(pa.int64())) for c in ("ids", "lengths")),
                     *(pa.array([d], pa.binary()) for d in data)],
                    ["slice", "ids", "lengths", "texts", "known", "base", "score"],
                )

    def add_up(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        about = next(row for row in rows if row["ids"] is not None)
        sums = {name: np.zeros(len(about["ids"]), kind) for name, kind in (("known", "<i8"), ("base", "<f8"), ("score", "<f8"))}
        for row in rows:
            texts = np.frombuffer(row["texts"], "<u4")
            for name, total in sums.items():
                total[texts] += np.frombuffer(row[name], "<u4" if name == "known" else "<f8")
        return pa.table({
            "doc_id": pa.array(about["ids"], pa.int64()), "n_tokens": pa.array(about["lengths"], pa.int64()),
            "n_known": sums["known"], "base_score": sums["base"], "score": sums["score"],
        })

    packed = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(pack, PACKED)
    scored = packed.hint("rebalance", "trie").sortWithinPartitions("trie").mapInArrow(score, SCORED)
    return scored.groupBy("slice").applyInArrow(
        add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
