"""Benchmark decontamination: documents that contain test items, by MinHash containment and an exact check.

A test item is short and a document may be long, so the two are never compared whole. Items are put into classes by
their number of word shingles, doubling from class to class. For each class, a document is covered by overlapping
windows about as long as the class's items, so that an item makes up a fair share of some window. Windows
and items that share any of their MinHash values are candidates. A candidate counts if the document really has enough
of the item's distinct shingles.

Items are searched in blocks of bounded size, each block in every document; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast.llm.words import Words, shingles, slices_by_bytes

# With these many functions, fewer than one in 100,000 items contained in full escapes the search.
FUNCTIONS = 48
# Words of items that one block holds, and so the size of what each executor gets.
BLOCK_WORDS = 500_000


def multipliers() -> np.ndarray:
    return np.random.default_rng(11).integers(0, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class ItemIndex:
    """The shingles of a block of items, and per size class the items' MinHash values, sorted, for each function."""

    ids: list
    size: int
    shingles: list[np.ndarray]
    classes: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, ids: list, texts: list[str], size: int) -> ItemIndex:
        words = Words(pa.array(texts, pa.string()))
        hashes, first = shingles(words.hashes, words.first, size)
        distinct = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
        members: dict[int, list[int]] = {}
        for k, own in enumerate(distinct):
            if len(own):
                members.setdefault(len(own).bit_length(), []).append(k)
        classes = {}
        for bits, items in sorted(members.items()):
            lowest = np.array([[(distinct[k] * m).min() for k in items] for m in multipliers()])
            order = np.argsort(lowest, axis=1)
            classes[bits] = np.take_along_axis(lowest, order, 1), np.array(items)[order]
        return cls(ids, size, distinct, classes)

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of document and item that share a MinHash value in some window; documents given as shingles."""
        found: set[tuple[int, int]] = set()
        lengths = np.diff(first)
        if not len(hashes) or not self.classes:
            return found
        # Items of a class have fewer than 2**bits shingles; blocks are that long, windows two blocks.
        blocks = {}
        for bits in self.classes:
            per_text = -(-lengths >> bits)
            text = np.repeat(np.arange(len(lengths)), per_text)
            nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
            blocks[bits] = text, first[text] + (nth << bits)
        for f, multiplier in enumerate(multipliers()):
            values = hashes * multiplier
            for bits, (lowest, items) in self.classes.items():
                text, starts = blocks[bits]
                least = np.minimum.reduceat(values, starts)
                least[:-1] = np.where(text[:-1] == text[1:], np.minimum(least[:-1], least[1:]), least[:-1])
                left, right = (np.searchsorted(lowest[f], least, side) for side in ("left", "right"))
                for w in np.flatnonzero(left < right):
                    found.update((int(text[w]), int(k)) for k in items[f][left[w] : right[w]])
        return found

    def search(self, texts: pa.Array, threshold: float) -> list[list[tuple]]:
        """For each text, the items it contains with the contained share, by position in the block."""
        words = Words(texts)
        hashes, first = shingles(words.hashes, words.first, self.size)
        hits: list[list[tuple]] = [[] for _ in range(len(texts))]
        own, last = np.zeros(0, np.uint64), -1
        for text, item in sorted(self.candidates(hashes, first)):
            if text != last:
                own, last = np.unique(hashes[first[text] : first[text + 1]]), text
            wanted = self.shingles[item]
            share = float(np.mean(own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted))
            if share >= threshold:
                hits[text].append((self.ids[item], share))
        return hits


def item_blocks(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Distinct items with a word, streamed through the driver in blocks of about ``BLOCK_WORDS`` words."""
    ids, texts, words = [], [], 0
    for row in items.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        words += len(row[1].split())
        if words >= BLOCK_WORDS:
            yield ids, texts
            ids, texts, words = [], [], 0
    if ids:
        yield ids, texts


def _searcher(fields: Broadcast[dict], threshold: float) -> Callable[[pa.Array], pa.Array]:
    def search(texts: pa.Array) -> pa.Array:
        index, hits = ItemIndex(**fields.value), []
        for part in slices_by_bytes(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            hits += index.search(part.column(0), threshold)
        rows = [[{"item_id": i, "containment": c} for i, c in row] for row in hits]
        id_type = pa.array(index.ids).type
        return pa.array(rows, pa.list_(pa.struct([("item_id", id_type), ("containment", pa.float64())])))

    return search


def contained_items(text: Column, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> Column:
    """An array of (``item_id``, ``containment``) for the items that a text contains."""
    hits = T.ArrayType(
        T.StructType(
            [T.StructField("item_id", items.schema["item_id"].dataType), T.StructField("containment", T.DoubleType())]
        )
    )
    found = F.array().cast(hits)
    for ids, texts in item_blocks(items):
        index = items.sparkSession.sparkContext.broadcast(vars(ItemIndex.build(ids, texts, shingle_words)))
        found = F.concat(found, F.arrow_udf(_searcher(index, threshold), hits)(text))
    return found


def contaminated_documents(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` with ``containment``: the share of the item's distinct word shingles in the document.

    Pairs from ``threshold`` on are returned. Words are compared with A-Z in lower case. An item with fewer words
    than a shingle is only found in documents that have exactly its words. Null and empty texts contain nothing and
    are contained in nothing. Repeated items count once, repeated documents each time. Either table may be empty.
    """
    hits = docs.select("doc_id", F.explode(contained_items(F.col("text"), items, shingle_words, threshold)).alias("hit"))
    return hits.select("doc_id", "hit.item_id", "hit.containment")


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents that contain no item, with the columns that they came with."""
    return docs.where(F.size(contained_items(docs["text"], items, shingle_words, threshold)) == 0)
