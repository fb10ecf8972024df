"""Words and word shingles of many texts at once, as 64-bit hashes in flat numpy arrays.

A word is a run of bytes other than ASCII white space (space, tab, line feed, vertical tab, form feed, carriage
return), which is also how ``bytes.split()`` cuts.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SEGMENT_BYTES = 1 << 16
BATCH_BYTES = 8 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SPACE_OR_SIGN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _hash_tables(fold_case: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte, and powers of an odd base and of its inverse."""
    byte_values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    if fold_case:
        byte_values[ord("A") : ord("Z") + 1] = byte_values[ord("a") : ord("z") + 1]
    base = 0x9E3779B97F4A7C15
    up = np.full(SEGMENT_BYTES, base, np.uint64)
    down = np.full(SEGMENT_BYTES, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return byte_values, np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def slices_by_bytes(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes; a longer text stands alone."""
    sizes = np.array([n or 0 for n in pa.compute.binary_length(batch.column(column)).to_pylist()], np.int64)
    run = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def free_memory() -> None:
    """Give memory that the C library keeps for later use back to the system."""
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def freeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches. After each one, memory that it needed goes back to the system.

    Spark keeps Python processes for later tasks, and the C library keeps what they have freed. Over several stages
    that adds up to some hundred megabytes for each core.
    """
    for batch in batches:
        yield batch
        del batch
        free_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more offset than texts). Null is empty."""
    texts = pa.compute.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a column of texts.

    ``fold_case`` makes A-Z hash like a-z; ``split_at_signs`` also ends words at ASCII signs and control characters.

    ``hashes``: one per word, all texts in a row. ``first``: index of each text's first word, and the total.
    ``starts``, ``ends``: byte positions of each word within the concatenated texts. ``offsets``: of the texts.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = True, split_at_signs: bool = False):
        data, self.offsets = text_bytes(texts)
        space = (_SPACE_OR_SIGN if split_at_signs else _SPACE)[data]
        begins, ends = ~space, ~space
        begins[1:] &= space[:-1]
        ends[:-1] &= space[1:]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(data))]
        begins[inner] = ~space[inner]
        ends[inner - 1] = ~space[inner - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.hashes = self._hash(data, fold_case)

    def _hash(self, data: np.ndarray, fold_case: bool) -> np.ndarray:
        out = np.empty(len(self.starts), np.uint64)
        values, up, down = _hash_tables(fold_case)
        at = 0
        while at < len(out):
            origin = self.starts[at]
            to = int(np.searchsorted(self.ends, origin + SEGMENT_BYTES, "right"))
            if to == at:  # one word longer than a segment
                word = data[origin : self.ends[at]].tobytes()
                out[at] = xxhash.xxh64_intdigest(word.lower() if fold_case else word)
                at += 1
                continue
            a, b = self.starts[at:to] - origin, self.ends[at:to] - origin
            sums = np.zeros(b[-1] + 1, np.uint64)
            np.cumsum(values[data[origin : origin + b[-1]]] * up[: b[-1]], out=sums[1:])
            out[at:to] = mix((sums[b] - sums[a]) * down[a])
            at = to
        return out


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, repeats included, and the index of each text's first one.

    A text with fewer words has one shingle, of all its words; a text without words has none.
    """
    counts = np.diff(first)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(per_text)])
    at = np.repeat(first[:-1] - begin[:-1], per_text) + np.arange(begin[-1])
    stop = np.repeat(first[1:], per_text)
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        here = at + k
        inside = here < stop
        word = hashes[np.minimum(here, len(hashes) - 1)] if len(hashes) else out
        out = np.where(inside, (out ^ word) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k + 1), out)
    return mix(out), begin


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions of the runs that begin at ``starts`` and are ``counts`` long, one run after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)
