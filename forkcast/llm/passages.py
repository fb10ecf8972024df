"""Passages that repeat across documents, exactly or nearly, found through compact windows.

A document is a sequence of word-shingle hashes. Under one hash function, the MinHash of any part of the sequence is
the value at its lowest position. A Cartesian tree over the values groups all parts that share a lowest position into one
compact window: a position and how far parts around it may reach. Windows too short to hold a passage are left out, so
a text of n words has about 2 n / length windows, whatever its parts.

Documents with an equal window value may share a passage, or no more than a phrase. Each window goes through the earlier
documents that have its value, in order, until its surroundings are covered on both sides; none is left out. Common passages
around a window all hold its lowest shingle, so the two that go furthest to either side cover what all of them do. Most
documents are ruled out by bitmaps of their shingles, and a copy is settled by the first document that has all of it. Values
of very many windows are dealt out in blocks, each pair of blocks on its own.

The parts that the windows of two documents span are then aligned: runs of equal shingles are chained, also where inserted
or dropped words shift one text against the other.

Of passages that agree word for word, all parts of the least length around a repeated value are looked up as well, and
each is compared with the first document that has all of it. They are thus always covered in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.words import Words, freeing, mix, ragged, shingles, slices_by_bytes, text_bytes
from forkcast.session import WorkTables

# Hash functions. A passage with changed words is missed only if under each of them its lowest shingle was changed.
FUNCTIONS = 4
# Windows of one value that are compared at once, and pairs of windows.
BLOCK_WINDOWS = 20_000
PAIRS_AT_ONCE = 20_000
BITMAP_BITS = 1024
POSITION_BITS = 28
BLOCK_BITS = 4
# The numbers below 4096 with their twelve bits in reverse order.
REVERSED = np.array([int(f"{k:012b}"[::-1], 2) for k in range(1 << 12)], np.uint64)


def _scattered(positions: np.ndarray) -> np.ndarray:
    """Positions with the bits of their block number in reverse order. Applied twice, this gives the positions back."""
    block = positions >> np.uint64(BLOCK_BITS)
    reverse = REVERSED[block & np.uint64(4095)] << np.uint64(12) | REVERSED[block >> np.uint64(12)]
    return reverse << np.uint64(BLOCK_BITS) | positions & np.uint64((1 << BLOCK_BITS) - 1)


def compact_windows(values: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowest position, begin and end of each compact window of at least ``length`` values; texts begin at ``first``.

    Goes down the Cartesian trees of all texts level by level: a window's lowest position splits it in two.
    """
    low_bits = np.uint64((1 << POSITION_BITS) - 1)
    # The lowest packed value also tells its position. Of equal values the first of a block counts, and of blocks one that
    # splits the window well: one word repeated a million times would otherwise make a tree as deep.
    packed = (values & ~low_bits) | _scattered(np.arange(len(values), dtype=np.uint64))
    begin, end = first[:-1], first[1:]
    found = []
    while True:
        long = end - begin >= length
        begin, end = begin[long], end[long]
        if not len(begin):
            break
        counts = end - begin
        lowest = np.minimum.reduceat(packed[ragged(begin, counts)], np.cumsum(counts) - counts)
        at = _scattered(lowest & low_bits).astype(np.int64)
        found.append((at, begin, end))
        begin, end = np.concatenate([begin, at + 1]), np.concatenate([at, end])
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def _window_batches(shingle_words: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in freeing(batches):
            for part in slices_by_bytes(batch, "text"):
                words = Words(part.column("text"))
                hashes, first = shingles(words.hashes, words.first, shingle_words)
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                for f in range(FUNCTIONS):
                    # The lowest bits name the function.
                    values = mix(hashes + np.uint64(f)) & ~np.uint64(FUNCTIONS - 1) | np.uint64(f)
                    at, begin, end = compact_windows(values, first, length)
                    text = np.searchsorted(first, at, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(values[at].view(np.int64)),
                            pa.array(ids[text]),
                            pa.array((at - first[text]).astype(np.int32)),
                            pa.array((at - begin).astype(np.int32)),
                            pa.array((end - at).astype(np.int32)),
                        ],
                        ["value", "doc_id", "at", "before", "after"],
                    )

    return run


def _shingle_batches(shingle_words: int):
    """32 bits of every shingle hash of a text, as one binary value, so that Spark can cut out parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in freeing(batches):
            for part in slices_by_bytes(batch, "text"):
                words = Words(part.column("text"))
                hashes, first = shingles(words.hashes, words.first, shingle_words)
                data = memoryview((hashes >> np.uint64(32)).astype("<u4")).cast("B")
                rows = [data[4 * a : 4 * b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "shingles"])

    return run


def part_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every part of ``length`` values, by its begin."""
    out, size = mix(values.astype(np.uint64) + np.uint64(1)), 1
    while size < length:
        step = min(size, length - size)
        out = mix(out[:-step] * np.uint64(0x9E3779B97F4A7C15) + out[step:]) if len(out) > step else out[:0]
        size += step
    return out


def _part_batches(length: int):
    """Hashes of the parts of the least length whose lowest shingle is that of a given window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in freeing(batches):
            for k in range(batch.num_rows):
                hashes = part_hashes(np.frombuffer(batch.column("shingles")[k].as_py(), "<u4"), length)
                found = batch.column("windows")[k].values
                at, before, after = (found.field(c).to_numpy().astype(np.int64) for c in ("at", "before", "after"))
                first = at - np.minimum(before, length - 1)
                begin = ragged(first, np.minimum(at, at + after - length) + 1 - first)
                ids = np.full(len(begin), batch.column("doc_id")[k].as_py(), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[begin].view(np.int64)), pa.array(ids), pa.array(begin.astype(np.int32))],
                    ["part", "doc_id", "at"],
                )

    return run


def equal_runs(a: np.ndarray, b: np.ndarray, shifts: np.ndarray, margin: int) -> np.ndarray:
    """Rows of begin in ``a``, begin in ``b`` and size of the runs where two sequences agree, by their begins.

    Looks along the given shifts (position in ``a`` less position in ``b``), and within ``margin`` of every value that
    stands once in each sequence.
    """
    (in_a, at_a, n_a), (in_b, at_b, n_b) = (np.unique(x, return_index=True, return_counts=True) for x in (a, b))
    once_a, once_b = n_a == 1, n_b == 1
    _, x, y = np.intersect1d(in_a[once_a], in_b[once_b], assume_unique=True, return_indices=True)
    at = at_a[once_a][x]
    shift = at - at_b[once_b][y]
    order = np.lexsort((at, shift))
    at, shift = at[order], shift[order]
    new = np.flatnonzero(np.diff(shift, prepend=shift[:1] - 1))
    whole = set(shifts.tolist())
    spans = [(d, 0, len(a)) for d in whole]
    last = np.append(new[1:], len(at)) - 1
    for d, begin, end in zip(shift[new].tolist(), at[new].tolist(), at[last].tolist() if len(new) else []):
        if d not in whole:
            spans.append((d, begin - margin, end + margin + 1))
    runs = []
    for d, begin, end in spans:
        begin, end = max(begin, d, 0), min(end, len(a), len(b) + d)
        if begin < end:
            same = np.zeros(end - begin + 2, np.int8)
            same[1:-1] = a[begin:end] == b[begin - d : end - d]
            edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)
            runs.append(np.stack([edges[:, 0] + begin, edges[:, 0] + begin - d, edges[:, 1] - edges[:, 0]], axis=1))
    found = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
    return found[np.lexsort((found[:, 1], found[:, 0]))]


def _chains(runs: np.ndarray, similarity: float) -> list[np.ndarray]:
    """Chains of runs that follow each other in both sequences, each linked to the predecessor that keeps most agreement.

    Columns: begin and end in the first sequence, begin and end in the second, and the positions skipped before. Where
    runs overlap, the later one is shortened.
    """
    ends = runs[:, :2] + runs[:, 2:]
    score = (1 - similarity) * runs[:, 2]
    before = np.full(len(runs), -1)
    cut, skipped = np.zeros((2, len(runs)), np.int64)
    for k in range(1, len(runs)):
        gaps = runs[k, :2] - ends[:k]
        overlap = np.maximum(-gaps.min(axis=1), 0)
        lost = gaps.max(axis=1) + overlap
        gain = np.where(
            (overlap < runs[k, 2]) & (runs[:k, 1] < runs[k, 1]), score[:k] - similarity * lost - (1 - similarity) * overlap, -np.inf
        )
        best = int(gain.argmax())
        if gain[best] > -np.inf:
            before[k], cut[k], skipped[k] = best, overlap[best], lost[best]
            score[k] += max(0.0, gain[best])
    chains = []
    for k in np.setdiff1d(np.arange(len(runs)), before).tolist():
        path = []
        while k >= 0:
            path.append(k)
            k = before[k]
        path = np.array(path[::-1])
        begins = runs[path, :2] + cut[path, None]
        chains.append(np.column_stack([begins[:, 0], ends[path, 0], begins[:, 1], ends[path, 1], skipped[path]]))
    return chains


def shared_parts(
    a: np.ndarray, b: np.ndarray, shifts: np.ndarray, length: int, similarity: float
) -> list[tuple[int, int, int]]:
    """Begin and end in ``a``, and begin in ``b``, of the longest parts in which two sequences agree in the given share.

    The share is that of the aligned positions, where a gap counts as long as its longer side. Parts have at least
    ``length`` positions in both sequences; none lies within another.
    """
    runs = equal_runs(a, b, shifts, length)
    parts = [(x, x + n, y) for x, y, n in runs[runs[:, 2] >= length].tolist()]
    for chain in _chains(runs, similarity) if len(runs) > 1 else []:
        begin, end, other, other_end, skipped = chain.T
        equal = end - begin
        # What the agreement up to a run's end exceeds the share by; a part keeps the share if this doesn't fall.
        after = np.cumsum((1 - similarity) * equal - similarity * skipped)
        start = after - (1 - similarity) * equal
        highest = np.maximum.accumulate(after[::-1])
        last = len(chain) - 1 - np.searchsorted(highest, start - 1e-9)
        long = (end[last] - begin >= length) & (other_end[last] - other >= length)
        parts += zip(begin[long].tolist(), end[last][long].tolist(), other[long].tolist())
    kept: list[tuple[int, int, int]] = []
    for part in sorted(parts, key=lambda p: (p[0], -p[1])):
        if not kept or part[1] > kept[-1][1]:
            kept.append(part)
    return kept


def _verified(length: int, similarity: float):
    def run(own: pa.Array, other: pa.Array, shifts: pa.Array) -> pa.Array:
        rows = []
        for x, y, d in zip(own, other, shifts):
            a, b = (np.frombuffer(z.as_py(), "<u4") for z in (x, y))
            parts = shared_parts(a, b, d.values.to_numpy().astype(np.int64), length, similarity)
            rows.append([{"begin": i, "end": j, "other": k} for i, j, k in parts])
        return pa.array(rows, pa.list_(pa.struct([(c, pa.int32()) for c in ("begin", "end", "other")])))

    return F.arrow_udf(run, "array<struct<begin: int, end: int, other: int>>")


def _surrounding_batches(reach: int):
    """Each window with 16 bits of every shingle up to ``reach`` positions around its lowest one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in freeing(batches):
            for k in range(batch.num_rows):
                values = np.frombuffer(batch.column("shingles")[k].as_py(), "<u4") >> np.uint32(16)
                data = memoryview(np.maximum(values, 1).astype("<u2")).cast("B")
                found = batch.column("windows")[k].values
                at, before, after = (found.field(c).to_numpy().astype(np.int64) for c in ("at", "before", "after"))
                begin, end = at - np.minimum(before, reach), at + np.minimum(after, reach)
                near = [data[2 * a : 2 * b] for a, b in zip(begin.tolist(), end.tolist())]
                ids = pa.array(np.full(len(at), batch.column("doc_id")[k].as_py(), np.int64))
                columns = [found.field(c) for c in ("value", "n", "at", "before", "after")]
                yield pa.RecordBatch.from_arrays([ids, *columns, pa.array(near, pa.binary())], ["doc_id", "value", "n", "at", "before", "after", "near"])

    return run


class Surroundings:
    """The shingles around windows, for comparing many pairs of them at once.

    ``near``: 16 bits of each shingle, never 0, all windows in a row; ``first``: where each window's begin, and the total;
    ``lowest``: how many of them precede the window's lowest shingle.
    """

    def __init__(self, near: np.ndarray, first: np.ndarray, lowest: np.ndarray, length: int, similarity: float):
        self.near, self.first, self.lowest, self.length, self.similarity = near, first, lowest, length, similarity
        self.least = math.ceil(similarity * length - 1e-9)
        counts = np.diff(first)
        row = np.repeat(np.arange(len(counts)), counts)
        bits = np.zeros((len(counts), BITMAP_BITS), bool)
        bits[row, near % BITMAP_BITS] = True
        self.bits = np.packbits(bits, axis=1).view(np.uint64)
        # Bits by position; a last column, which no window has, fills up shorter ones.
        self.has = np.column_stack([bits, np.zeros(len(counts), bool)])
        self.places = np.full((len(counts), counts.max(initial=0)), BITMAP_BITS, np.int16)
        self.places[row, np.arange(len(near)) - np.repeat(first[:-1], counts)] = near % BITMAP_BITS
        self.values = np.zeros(self.places.shape, np.uint16)
        self.values[row, np.arange(len(near)) - np.repeat(first[:-1], counts)] = near
        # As far as parts of the least length around the lowest shingle can go, before it and from it on.
        self.whole = np.stack([np.minimum(lowest, length - 1), np.minimum(counts - lowest, length)]).astype(np.int64)
        self.aligned_reach: dict[tuple[bytes, int, bytes, int], tuple[int, int]] = {}
        # Shingles that share a bit with another one of their window can hide as many common shingles.
        self.common = self.least - (counts - bits.sum(axis=1))
        column = np.arange(len(near)) - np.repeat(first[:-1] + lowest, counts) + length - 1
        inside = (column >= 0) & (column < 2 * length - 1)
        self.aligned = np.zeros((len(counts), 2 * length - 1), np.uint16)
        self.aligned[row[inside], column[inside]] = near[inside]

    def may_reach(self, a: np.ndarray, b: np.ndarray, covered: np.ndarray) -> np.ndarray:
        """How far common passages may go before the lowest shingle and from it on, by the bitmaps: never less than they do.

        Both are 0 for pairs without a common passage that goes beyond what is ``covered``.
        """
        reach = np.zeros((2, len(a)), np.int64)
        at = np.flatnonzero(np.bitwise_count(self.bits[a] & self.bits[b]).sum(axis=1, dtype=np.int64) >= self.common[a])
        reach[:, at] = self._reach(self.has[b[at, None], self.places[a[at]]], a[at])
        reach[:, (reach <= covered).all(axis=0)] = 0
        at = np.flatnonzero(reach[1])
        reach[:, at[~self._may_hold_part(self.has[a[at, None], self.places[b[at]]])]] = 0
        return reach

    def reach_by_values(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Like ``may_reach``, but by the shingles themselves: slower, and seldom more than passages really go."""
        reach = [np.zeros((2, 0), np.int64)]
        for k in range(0, len(a), 1000):
            own, other = self.values[a[k : k + 1000]], self.values[b[k : k + 1000]]
            hits = (own[:, :, None] == other[:, None, :]).any(axis=2) & (own != 0)
            reach.append(self._reach(hits, a[k : k + 1000]))
        return np.concatenate(reach, axis=1)

    def _above(self, hits: np.ndarray) -> np.ndarray:
        """What the hits before each position exceed the share by."""
        above = np.zeros((len(hits), hits.shape[1] + 1), np.float32)
        np.cumsum(hits - np.float32(self.similarity), axis=1, out=above[:, 1:])
        return above

    def _may_hold_part(self, hits: np.ndarray) -> np.ndarray:
        """Whether a part of the least length or more begins and ends in hits and has enough of them."""
        if hits.shape[1] < self.length:
            return np.zeros(len(hits), bool)
        above = self._above(hits)
        begins, ends = hits[:, : hits.shape[1] - self.length + 1], hits[:, self.length - 1 :]
        least = np.minimum.accumulate(np.where(begins, above[:, : begins.shape[1]], np.float32(np.inf)), axis=1)
        return (ends & (above[:, self.length :] - least >= -1e-3)).any(axis=1)

    def _reach(self, hits: np.ndarray, a: np.ndarray) -> np.ndarray:
        """How far such parts around the lowest shingles of ``a`` go, before it and from it on; 0 where there is none."""
        size = hits.shape[1] - self.length + 1
        if size < 1 or not len(a):
            return np.zeros((2, len(a)), np.int64)
        above, lowest, begin = self._above(hits), self.lowest[a], np.arange(size)
        begins = hits[:, :size] & (begin <= lowest[:, None])
        ends = hits[:, self.length - 1 :] & (begin + self.length > lowest[:, None])
        before, after = above[:, :size], above[:, self.length :]
        least = np.minimum.accumulate(np.where(begins, before, np.float32(np.inf)), axis=1)
        most = np.maximum.accumulate(np.where(ends, after, np.float32(-np.inf))[:, ::-1], axis=1)[:, ::-1]
        first, last = begins & (most - before >= -1e-3), ends & (after - least >= -1e-3)
        reach = np.stack([lowest - first.argmax(axis=1), size - last[:, ::-1].argmax(axis=1) + self.length - 1 - lowest])
        return np.where(last.any(axis=1), np.minimum(reach, self.whole[:, a]), 0)

    def reach_in_place(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How far parts of the least length around the lowest shingles agree without a shift; 0 where none does."""
        same = (self.aligned[a] == self.aligned[b]) & (self.aligned[a] != 0)
        sums = np.zeros((len(a), same.shape[1] + 1), np.int32)
        np.cumsum(same, axis=1, out=sums[:, 1:])
        enough = sums[:, self.length :] - sums[:, : self.length] >= self.least
        found = enough & same[:, : self.length] & same[:, self.length - 1 :]
        reach = np.stack([self.length - 1 - found.argmax(axis=1), self.length - found[:, ::-1].argmax(axis=1)])
        return np.where(found.any(axis=1), reach, 0)

    def reach_aligned(self, a: int, b: int) -> tuple[int, int]:
        """How far common passages that hold the lowest shingle go, inserted and dropped words allowed."""
        own, other = (self.near[self.first[k] : self.first[k + 1]] for k in (a, b))
        low, there = int(self.lowest[a]), int(self.lowest[b])
        # Repetitive texts have the same few surroundings again and again.
        key = own.tobytes(), low, other.tobytes(), there
        if key not in self.aligned_reach:
            parts = shared_parts(own, other, np.array([low - there]), self.length, self.similarity)
            around = [(low - i, j - low) for i, j, _ in parts if i <= low < j]
            self.aligned_reach[key] = tuple(map(max, zip(*around))) if around else (0, 0)
        return self.aligned_reach[key]


def furthest_partners(near: Surroundings, begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows with a partner that agrees among the ``count`` windows from ``begin`` on, and that partner.

    A window has two partners if no single one agrees furthest on both sides. Of partners that go equally far, the first counts.
    """
    covered, partner = np.zeros((2, len(count)), np.int64), np.full((2, len(count)), -1)

    def extend(a: np.ndarray, b: np.ndarray, reach: np.ndarray) -> None:
        for side in (0, 1):
            order = np.lexsort((-reach[side], a))
            order = order[np.diff(a[order], prepend=-1) != 0]
            order = order[reach[side, order] > covered[side, a[order]]]
            covered[side, a[order]], partner[side, a[order]] = reach[side, order], b[order]

    active, done, step = np.flatnonzero(count), 0, 2
    while len(active):
        step = max(1, min(2 * step, PAIRS_AT_ONCE // len(active)))
        counts = np.minimum(count[active] - done, step)
        a, b = np.repeat(active, counts), ragged(begin[active] + done, counts)
        likely = near.may_reach(a, b, covered[:, a])[1] > 0
        a, b = a[likely], b[likely]
        extend(a, b, near.reach_in_place(a, b))
        open_ = (covered[:, a] < near.whole[:, a]).any(axis=0)
        a, b = a[open_], b[open_]
        reach = near.reach_by_values(a, b)
        for k in np.flatnonzero((reach > covered[:, a]).any(axis=0)).tolist():
            if (reach[:, k] > covered[:, a[k]]).any():
                extend(a[k : k + 1], b[k : k + 1], np.array(near.reach_aligned(int(a[k]), int(b[k])))[:, None])
        done += step
        active = active[(count[active] > done) & (covered[:, active] < near.whole[:, active]).any(axis=0)]
    one, two = np.flatnonzero(partner[0] >= 0), np.flatnonzero((partner[1] >= 0) & (partner[1] != partner[0]))
    return np.concatenate([one, two]), np.concatenate([partner[0, one], partner[1, two]])


def _partner_batches(length: int, reach: int, similarity: float):
    """Pairs of windows that agree, from windows sorted by value, pair of blocks and document."""

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        value, i, j, ids, at, before, after = (
            rows.column(c).to_numpy() for c in ("value", "i", "j", "doc_id", "at", "before", "after")
        )
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])
        group = np.flatnonzero(new)[np.cumsum(new) - 1]
        new[1:] |= ids[1:] != ids[:-1]
        earlier = np.flatnonzero(new)[np.cumsum(new) - 1] - group
        data, first = text_bytes(rows.column("near").combine_chunks())
        near = Surroundings(data.view("<u2"), first // 2, np.minimum(before, reach), length, similarity)
        a, b = furthest_partners(near, group, earlier)
        # The very first document is compared in full as well: it may agree farther from the lowest shingle.
        later = np.flatnonzero(earlier)
        a, b = np.concatenate([a, later]), np.concatenate([b, group[later]])
        columns = {"doc_id": ids[a], "source": ids[b]}
        for side, k in (("", a), ("there_", b)):
            columns |= {side + "at": at[k], side + "before": before[k], side + "after": after[k]}
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in freeing(batches):
            rows = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
            keys = np.stack([rows.column(c).to_numpy() for c in ("value", "i", "j")])
            # The last group may go on in the next batch.
            ends = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            cut = int(ends[-1]) if len(ends) else 0
            if cut:
                yield pairs(rows.slice(0, cut))
            kept = rows.slice(cut)
        if kept is not None and len(kept):
            yield pairs(kept)

    return run


def repeated_passages(
    docs: DataFrame, min_words: int = 50, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document (one with a smaller ``doc_id``) has too.

    Columns: ``doc_id``, ``first_word`` and ``end_word`` (positions in the text, end excluded), ``source_doc_id``
    and ``source_word``, where the earlier document has the passage. At least the share ``similarity`` of the
    aligned word shingles agree; words may be replaced, inserted or dropped. Words are compared with A-Z in lower case. Passages found through several earlier
    documents have a row for each. Null, empty and short texts have no passages. Rows with null ``doc_id`` are left
    out, and repeated rows of one ``doc_id`` don't count as another document. Only ``doc_id`` and ``text`` are read.
    """
    tables = WorkTables(docs.sparkSession, "repeated_passages")
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    length = min_words - shingle_words + 1
    windows = tables.store(
        "windows",
        texts.mapInArrow(_window_batches(shingle_words, length), "value long, doc_id long, at int, before int, after int"),
    )
    # Stored, so that the join below reads both sides by value alone and Spark can split frequent values.
    repeated = tables.store(
        "repeated",
        windows.groupBy("value")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n"))
        .where("first < last")
        .select("value", "n"),
    )
    # How much longer one side of a passage of the least length may be.
    slack = math.ceil((1 - similarity) * length / similarity)

    def reach(side: str, own: str, other: str):
        return F.least(F.col(own + side), F.col(other + side) + slack)

    # Windows of every document that has a repeated value, the first one included.
    met = tables.store("met", windows.join(repeated, "value"))
    tables.drop("windows")
    tables.drop("repeated")
    sequences = tables.store(
        "sequences",
        texts.dropDuplicates(["doc_id"])
        .join(met.select("doc_id").distinct(), "doc_id")
        .mapInArrow(_shingle_batches(shingle_words), "doc_id long, shingles binary"),
    )
    near = length + slack
    blocks = F.ceil(F.col("n") / BLOCK_WINDOWS).cast("int")
    own_block = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    block_pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(F.least(own_block, k).alias("i"), F.greatest(own_block, k).alias("j"))
    )
    surroundings = (
        sequences.join(met.groupBy("doc_id").agg(F.collect_set(F.struct("value", "n", "at", "before", "after")).alias("windows")), "doc_id")
        .mapInArrow(_surrounding_batches(near), "doc_id long, value long, n long, at int, before int, after int, near binary")
        .select("*", F.inline(block_pairs))
        .drop("n")
    )
    partners = tables.store(
        "partners",
        # A fixed number of partitions, as comparing takes far longer than their size tells.
        surroundings.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "value", "i", "j")
        .sortWithinPartitions("value", "i", "j", "doc_id", "at")
        .mapInArrow(
            _partner_batches(length, near, similarity),
            "doc_id long, source long, at int, before int, after int, there_at int, there_before int, there_after int",
        ),
    )
    aligned = partners.select(
        "doc_id",
        "source",
        (F.col("at") - F.col("there_at")).alias("shift"),
        (F.col("at") - reach("before", "", "there_")).alias("begin"),
        (F.col("at") + reach("after", "", "there_")).alias("end"),
        (F.col("there_at") - reach("before", "there_", "")).alias("other_begin"),
        (F.col("there_at") + reach("after", "there_", "")).alias("other_end"),
    ).where((F.col("end") - F.col("begin") >= length) & (F.col("other_end") - F.col("other_begin") >= length))
    around = (
        met.where(F.col("value").bitwiseAND(FUNCTIONS - 1) == 0)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("at", "before", "after")).alias("windows"))
    )
    whole = tables.store(
        "whole", sequences.join(around, "doc_id").mapInArrow(_part_batches(length), "part long, doc_id long, at int")
    )
    first_whole = (
        whole.groupBy("part")
        .agg(F.min(F.struct("doc_id", "at")).alias("there"), F.max("doc_id").alias("last"))
        .where("there.doc_id < last")
        .select("part", "there")
    )
    exact = (
        whole.join(first_whole, "part")
        .where("doc_id > there.doc_id")
        .select(
            "doc_id",
            F.col("there.doc_id").alias("source"),
            (F.col("at") - F.col("there.at")).alias("shift"),
            F.col("at").alias("begin"),
            (F.col("at") + length).alias("end"),
            F.col("there.at").alias("other_begin"),
            (F.col("there.at") + length).alias("other_end"),
        )
    )
    candidates = tables.store(
        "candidates",
        aligned.union(exact).groupBy("doc_id", "source").agg(
            F.collect_set("shift").alias("shifts"),
            *(f(c).alias(c) for f, c in ((F.min, "begin"), (F.max, "end"), (F.min, "other_begin"), (F.max, "other_end"))),
        ),
    )
    tables.drop("met")
    tables.drop("whole")
    tables.drop("partners")

    def part(begin: str, end: str):
        return F.expr(f"substring(shingles, 4 * {begin} + 1, 4 * ({end} - {begin}))")

    both = (
        candidates.join(sequences, "doc_id")
        .withColumn("own", part("begin", "end"))
        .drop("shingles")
        .join(sequences.withColumnRenamed("doc_id", "source"), "source")
        .withColumn("other", part("other_begin", "other_end"))
        .withColumn("shifts", F.expr("transform(shifts, s -> s - begin + other_begin)"))
    )
    parts = both.select(
        "doc_id", "source", "begin", "other_begin", F.explode(_verified(length, similarity)("own", "other", "shifts")).alias("part")
    )
    return parts.select(
        "doc_id",
        (F.col("begin") + F.col("part.begin")).alias("first_word"),
        (F.col("begin") + F.col("part.end") + shingle_words - 1).alias("end_word"),
        F.col("source").alias("source_doc_id"),
        (F.col("other_begin") + F.col("part.other")).alias("source_word"),
    )


def _without_words(text: str, spans: list[dict]) -> str:
    """The text without the given spans of words; white space before a removed word goes with it."""
    raw = text.encode()
    words = Words(pa.array([text]))
    gone = np.zeros(len(words.starts), bool)
    for span in spans:
        gone[span["first_word"] : span["end_word"]] = True
    begins = np.concatenate([[0], words.ends[:-1]])
    keep = np.ones(len(raw), bool)
    keep[ragged(begins[gone], (words.ends - begins)[gone])] = False
    return np.frombuffer(raw, np.uint8)[keep].tobytes().decode()


def cut_repeated_passages(docs: DataFrame, min_words: int = 50, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents without the passages that ``repeated_passages`` finds, so that each stays in its first document.

    Columns are as given; ``n_chars``, where there is one, counts the characters left. Documents of which no word
    is left go; documents without repeated passages stay as they are.
    """

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([_without_words(t.as_py() or "", s.as_py() or []) for t, s in zip(texts, spans)], pa.string())

    spans = (
        repeated_passages(docs, min_words, shingle_words, similarity)
        .select(F.col("doc_id").alias("_cut_id"), "first_word", "end_word")
        .distinct()
        .groupBy("_cut_id")
        .agg(F.collect_list(F.struct("first_word", "end_word")).alias("_spans"))
    )
    joined = docs.select(F.struct("*").alias("doc")).join(spans, F.col("doc.doc_id") == F.col("_cut_id"), "left")
    hit = F.col("_spans").isNotNull()
    text = F.when(hit, F.arrow_udf(cut, "string")("doc.text", "_spans")).otherwise(F.col("doc.text"))
    left = joined.select("doc", hit.alias("hit"), text.alias("text")).where("not hit or text rlike '[^ \\\\t-\\\\r]'")
    columns = {c: F.col(f"doc.`{c}`") for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("hit"), F.length("text")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return left.select(*(c.alias(name) for name, c in columns.items()))
