"""Near-duplicate documents by SimHash fingerprints, found through the anchors of a covering code.

A 64-bit fingerprint has a bit set where more than half of the text's shingle hashes have it. Documents whose
fingerprints differ in few bits are linked; a group is everything that links lead to.

Anchors are the codewords of two 23-bit Golay codes laid over 46 of the bits (2**24 anchors). The code is perfect:
each half of a fingerprint has exactly one codeword within 3 bits, the covering radius, so every fingerprint has
one home anchor. Each fingerprint is also copied to every anchor within covering radius plus threshold. If two
fingerprints differ in no more bits than the threshold, one of them lies at the other's home, so comparing what
meets at an anchor finds every link. Copies per fingerprint do not depend on the size of the corpus (about 61 for a
threshold of 2).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.components import connected_components
from forkcast.llm.words import ragged
from forkcast.session import cut_lineage

HASH_SEED = 42
COUNT_AT_ONCE = 1 << 16
GOLAY_BITS, GOLAY_RADIUS, GOLAY_GENERATOR = 23, 3, 0b101011100011


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles (A-Z in lower case); 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    runs = map(b" ".join, zip(*(words[k : k + n] for k in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, COUNT_AT_ONCE):
        eights = hashes[at : at + COUNT_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(eights, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _fingerprint_batches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return run


def cosets(threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit patterns of up to radius + threshold ones, by their remainder modulo the generator, lightest first.

    Adding to a word any pattern with the word's own remainder gives a codeword. Returns the patterns, their
    weights beyond the radius (0 for the nearest codeword), and where each remainder's patterns begin.
    """
    patterns = [sum(1 << i for i in c) for w in range(GOLAY_RADIUS + threshold + 1) for c in combinations(range(GOLAY_BITS), w)]
    patterns = np.array(patterns, np.uint64)
    extra = np.maximum(np.bitwise_count(patterns).astype(np.int64) - GOLAY_RADIUS, 0)
    rest = _remainder(patterns)
    order = np.lexsort((extra, rest))
    begins = np.searchsorted(rest[order], np.arange((1 << 11) + 1))
    return patterns[order], extra[order], begins


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials modulo the generator, which is 0 for codewords only."""
    words = words.copy()
    for bit in range(GOLAY_BITS - 1, 10, -1):
        words ^= ((words >> np.uint64(bit)) & np.uint64(1)) * np.uint64(GOLAY_GENERATOR << (bit - 11))
    return words.astype(np.int64)


def anchors(prints: np.ndarray, threshold: int, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each copy: index of its fingerprint, its anchor, and whether the anchor is the fingerprint's home.

    ``table`` is what ``cosets(threshold)`` returns.
    """
    patterns, extra, begins = table
    index, anchor, spent = np.arange(len(prints)), np.zeros(len(prints), np.int64), np.zeros(len(prints), np.int64)
    for block in range(2):
        part = (prints >> np.uint64(GOLAY_BITS * block)) & np.uint64((1 << GOLAY_BITS) - 1)
        rest = _remainder(part)[index]
        counts = begins[rest + 1] - begins[rest]
        choice = ragged(begins[rest], counts)
        index, anchor, spent = (np.repeat(x, counts) for x in (index, anchor, spent))
        spent = spent + extra[choice]
        near = spent <= threshold
        index, anchor, spent, choice = index[near], anchor[near], spent[near], choice[near]
        # The upper 12 bits of a codeword determine it.
        anchor = (anchor << 12) | ((part[index] ^ patterns[choice]) >> np.uint64(11)).astype(np.int64)
    return index, anchor, spent == 0


def _copy_to_anchors(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = cosets(threshold)
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(prints), 4096):
                part = prints[at : at + 4096]
                index, anchor, home = anchors(part.view(np.uint64), threshold, table)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.astype(np.int32)), pa.array(part[index]), pa.array(home)], ["anchor", "print", "home"]
                )

    return run


def links_at_anchor(prints: np.ndarray, home: np.ndarray, threshold: int) -> list[tuple[int, int]]:
    """Links that join what is within the threshold of one another, as few as connect it: at most one per print."""
    links = []
    left = np.arange(len(prints))
    for start in np.flatnonzero(home):
        if start not in left:
            continue
        left = left[left != start]
        queue = [start]
        while queue and len(left):
            here = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[here]) <= threshold
            if near.any():
                links += [(int(prints[here]), int(x)) for x in prints[left[near]]]
                queue += left[near].tolist()
                left = left[~near]
    return links


def _compare_at_anchors(threshold: int):
    """Rows come sorted by anchor; an anchor's rows may go over from one batch to the next."""

    def compare(anchor: np.ndarray, prints: np.ndarray, home: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(anchor)) + 1
        starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(anchor)]])
        homes = np.add.reduceat(home.astype(np.int64), starts) if len(anchor) else starts
        links = []
        for k in np.flatnonzero((homes > 0) & (ends - starts > 1)):
            here = slice(starts[k], ends[k])
            links += links_at_anchor(prints[here].view(np.uint64), home[here], threshold)
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            rows = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]
            if not len(rows[0]):
                continue
            last = int(np.searchsorted(rows[0], rows[0][-1]))
            if last or (held and held[0][0][0] != rows[0][0]):
                held.append([x[:last] for x in rows])
                yield compare(*(np.concatenate(x) for x in zip(*held)))
                held = []
            held.append([x[last:] for x in rows])
        if held:
            yield compare(*(np.concatenate(x) for x in zip(*held)))

    return run


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``max_bits`` differing bits lead to, the
    document itself included. Documents with equal fingerprints are linked through the fingerprint, so copies make
    no links of their own. Texts that are null or have no words have fingerprint 0, linked like any other. A null
    ``doc_id`` stays a row and gets the smallest id of its group, or null if the group has no other. Repeated rows
    are kept. Only ``doc_id`` and ``text`` are read; an empty table gives an empty result.
    """
    prints = cut_lineage(
        docs.select("doc_id", "text").mapInArrow(_fingerprint_batches(shingle_words), "doc_id long, print long")
    )
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    copies = distinct.select("print").mapInArrow(_copy_to_anchors(max_bits), "anchor int, print long, home boolean")
    links = (
        copies.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare_at_anchors(max_bits), "a long, b long")
    )
    roots = connected_components(links).withColumnRenamed("node", "print")
    groups = distinct.join(roots, "print", "left").select("print", "first_id", F.coalesce("root", "print").alias("root"))
    groups = cut_lineage(groups)
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = groups.join(smallest, "root").select("print", "component_id")
    return prints.join(labels, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near-duplicates of one with a smaller ``doc_id``; columns as given.

    Of each SimHash group the document with the smallest ``doc_id`` stays. Rows that repeat its ``doc_id`` stay too,
    and so do rows whose ``doc_id`` is null, as they cannot be told apart.
    """
    dropped = (
        simhash_groups(docs, shingle_words, max_bits)
        .where("doc_id <> component_id")
        .select(F.col("doc_id").alias("_dropped_id"))
        .distinct()
    )
    return docs.join(dropped, docs["doc_id"] == F.col("_dropped_id"), "left_anti")
