"""Alignment of two tokenizers: which tokens of one stand for the same bytes as which tokens of the other.

Every token covers some bytes of the text, so a tokenized text is a sparse matrix of tokens by bytes. The product of one
tokenizer's matrix with the other's transpose links tokens that overlap. Offsets where tokens of both end cut the text into
groups; the product of the token-by-group matrices links tokens that share a group. How many documents of the
corpus hold a pair of ids linked tells how well the ids match.

No token of either vocabulary crosses from a word into the white space after it, so a text falls into units there, and
each distinct unit is tokenized and aligned once per chunk of documents. What a chunk leaves behind is small: the units
of its documents, the linked pairs of its units, and in how many documents each pair occurs. Only pairs and counts
are joined across chunks; texts are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forkcast.llm.bpe import byte_symbols
from forkcast.llm.words import free_memory, ragged
from forkcast.session import cut_lineage

# Text of one chunk, and text whose new units are aligned at once.
CHUNK_CHARS = 8_000_000
ALIGNED_CHARS = 500_000
LINE_CHARS = 10_000

UNIT = re.compile(r"(?<=\S)(?=[ \n])")
SPACE = "▁"
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")

DOCUMENT = np.dtype(
    [("doc_id", "i8"), ("missing", "?"), ("units", "i8"), *((c, "i8") for c in ("n_a", "n_b", "n_groups", "n_links", "n_overlaps")), ("sha256", "S64")]
)
LINK = np.dtype([("unit", "i4"), ("pair", "i4"), ("times", "i8")])


@dataclass
class Csr:
    """A sparse matrix in compressed rows: where each row begins, and the columns and values of its entries."""

    first: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, row: np.ndarray, column: np.ndarray, rows: int, value: np.ndarray | None = None) -> Csr:
        """From entries in any order; entries of one cell add up."""
        value = np.ones(len(row), np.int64) if value is None else value
        order = np.lexsort((column, row))
        row, column, value = row[order], column[order], value[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (column[1:] != column[:-1])
        begin = np.flatnonzero(new)
        value = np.add.reduceat(value, begin) if len(begin) else value
        return cls(np.searchsorted(row[begin], np.arange(rows + 1)), column[begin], value)

    @property
    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def transposed(self, columns: int) -> Csr:
        return Csr.build(self.column, self.rows, columns, self.value)

    def __matmul__(self, other: Csr) -> Csr:
        """Row by row after Gustavson: a row of the product is the sum of the other's rows that its entries name."""
        counts = np.diff(other.first)[self.column]
        at = ragged(other.first[self.column], counts)
        values = np.repeat(self.value, counts) * other.value[at]
        return Csr.build(np.repeat(self.rows, counts), other.column[at], len(self.first) - 1, values)


@dataclass
class Side:
    """One tokenizer's tokens of some text: ids, and the byte offset where each ends."""

    ids: np.ndarray
    ends: np.ndarray


class Aligner:
    """Tokenizes and aligns units of text by a byte-level BPE vocabulary (a) and a piece vocabulary (b)."""

    def __init__(self, byte_bpe: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_bpe)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        octet = {s: b for b, s in enumerate(byte_symbols())}
        vocabulary = json.loads(byte_bpe)["model"]["vocab"]
        self.bytes_a = {i: bytes(map(octet.__getitem__, t)) for t, i in vocabulary.items()}
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search(rf"[^{SPACE}]{SPACE}|\n", n) for n in names):
            raise ValueError("pieces that go on after the end of a word are not supported")
        self.bytes_b = [
            bytes([int(m[1], 16)]) if self.b.is_byte(i) and (m := BYTE_PIECE.fullmatch(n)) else n.replace(SPACE, " ").encode()
            for i, n in enumerate(names)
        ]
        self.size_a, self.size_b = max(self.bytes_a) + 1, len(names)
        self.length_a, self.length_b = np.zeros(self.size_a, np.int64), np.array(list(map(len, self.bytes_b)))
        self.length_a[list(self.bytes_a)] = list(map(len, self.bytes_a.values()))
        # How ids are written, inside a group and at the end of its a or b side.
        numbers = [b"%d" % i for i in range(max(self.size_a, self.size_b))]
        self.written = [n + sign for sign in (b",", b"|", b";") for n in numbers]
        self.written_length = np.array(list(map(len, self.written)))

    def tokens(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of a text that begins with white space, or None if the tokens' bytes are not the text's."""
        # With a letter before it, the text's own first space is not taken for the one that piece vocabularies add.
        a = self.a.encode("x" + text, add_special_tokens=False).ids
        b = self.b.encode("x" + text)
        data = text.encode()
        whole = b"".join(map(self.bytes_a.__getitem__, a)) == b"x" + data and b"".join(map(self.bytes_b.__getitem__, b)) == b" x" + data
        return (a[1:], b[1:]) if whole and self.length_a[a[0]] == 1 and self.length_b[b[0]] == 2 else None

    def tokenize(self, units: list[str]) -> tuple[Side, Side, np.ndarray, np.ndarray]:
        """Tokens of all units in a row, the byte offset where each unit ends, and which units have tokens at all."""
        ids: tuple[list[int], list[int]] = ([], [])
        sizes, good = np.zeros(len(units), np.int64), np.ones(len(units), bool)

        def found(a: int, b: int) -> bool:
            tokens = self.tokens("".join(units[a:b]))
            if tokens:
                ids[0].extend(tokens[0])
                ids[1].extend(tokens[1])
                sizes[a:b] = [len(u.encode()) for u in units[a:b]]
            return tokens is not None

        # Not recursive: a function that names itself would keep the ids of every call until Python looks for cycles.
        def add(a: int, b: int) -> None:
            if b - a == 1 or not found(a, b):
                for k in range(a, b):
                    good[k] = found(k, k + 1)

        begin = length = 0
        for k, unit in enumerate(units):
            # White space at the end of a text would grow together with the next unit's.
            alone = unit[-1].isspace()
            if k > begin and (alone or length > LINE_CHARS):
                add(begin, k)
                begin, length = k, 0
            length += len(unit)
            if alone:
                add(k, k + 1)
                begin, length = k + 1, 0
        if begin < len(units):
            add(begin, len(units))
        a, b = (np.array(x, np.int64) for x in ids)
        return Side(a, np.cumsum(self.length_a[a])), Side(b, np.cumsum(self.length_b[b])), np.cumsum(sizes), good

    def align(self, units: list[str]) -> tuple[dict[str, np.ndarray], list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """Per unit its counts and its written groups; then per linked pair of ids in a unit: unit, pair and number of links.

        A pair is the number ``a * size_b + b``.
        """
        a, b, ends, good = self.tokenize(units)
        total = int(ends[-1]) if len(ends) else 0
        cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
        # Units without tokens have no bytes here: the last of the units that end at an offset isn't theirs.
        unit_at = np.flatnonzero(good)[np.searchsorted(ends[good], cuts)] if good.any() else cuts
        group_a, group_b = np.searchsorted(cuts, a.ends), np.searchsorted(cuts, b.ends)
        unit_a, unit_b = unit_at[group_a], unit_at[group_b]

        # Tokens by bytes.
        size_a, size_b = self.length_a[a.ids], self.length_b[b.ids]
        bytes_of_a = Csr(np.append(0, a.ends), np.arange(total), np.ones(total, np.int64))
        b_by_byte = Csr(np.arange(total + 1), np.repeat(np.arange(len(b.ids)), size_b), np.ones(total, np.int64))
        overlaps = bytes_of_a @ b_by_byte

        # Ids of a unit by groups, with how often a group has the id.
        kinds_a, kind_a = np.unique(unit_a * self.size_a + a.ids, return_inverse=True)
        kinds_b, kind_b = np.unique(unit_b * self.size_b + b.ids, return_inverse=True)
        links = Csr.build(kind_a, group_a, len(kinds_a)) @ Csr.build(kind_b, group_b, len(kinds_b)).transposed(len(cuts))
        unit, id_a = np.divmod(kinds_a[links.rows], self.size_a)
        pair = id_a * self.size_b + kinds_b[links.column] % self.size_b

        count = lambda x, w=None: np.bincount(x, w, len(units)).astype(np.int64)
        counts = {
            "n_a": count(unit_a), "n_b": count(unit_b), "n_groups": count(unit_at), "n_links": count(unit, links.value),
            "n_overlaps": count(unit_a[overlaps.rows]), "good": good,
        }
        return counts, self._write(a, b, group_a, group_b, unit_a, unit_b, len(units)), unit, pair, links.value

    def _write(self, a: Side, b: Side, group_a, group_b, unit_a, unit_b, units: int) -> list[bytes]:
        """Each unit's groups as text: ``a1,a2|b1;a3|b2,b3;``"""
        numbers = len(self.written) // 3
        last = lambda group: np.append(group[1:] != group[:-1], True) if len(group) else np.zeros(0, bool)
        code = np.concatenate([a.ids + numbers * last(group_a), b.ids + 2 * numbers * last(group_b)])
        order = np.lexsort((np.repeat([0, 1], [len(a.ids), len(b.ids)]), np.concatenate([group_a, group_b])))
        code, unit = code[order], np.concatenate([unit_a, unit_b])[order]
        text = b"".join(map(self.written.__getitem__, code.tolist()))
        ends = np.cumsum(np.bincount(unit, self.written_length[code], units).astype(np.int64)).tolist()
        return [text[x:y] for x, y in zip([0, *ends], ends)]


class Numbered(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = len(self)
        return self[key]


def align_chunk(aligner: Aligner, doc_ids: list[int | None], unit: np.ndarray, first: np.ndarray, names: list[str]) -> dict[str, np.ndarray]:
    """What is kept of a chunk of documents, given their units as numbers of ``names``.

    ``documents``: a DOCUMENT each; ``units``: the units of all that have tokens; ``links``: the LINKs of units, with
    pairs as positions in ``pairs``; ``holding``: the number of documents that hold each pair.
    """
    counts: dict[str, list] = {}
    written: list[bytes] = []
    links: list[tuple] = []
    cuts = np.flatnonzero(np.diff(np.cumsum([len(n) for n in names]) // ALIGNED_CHARS)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(names)]):
        if a == b:
            continue
        own, texts, at, pair, times = aligner.align(names[a:b])
        for name, values in own.items():
            counts.setdefault(name, []).append(values)
        written += texts
        links.append((at + a, pair, times))
    totals = {name: np.concatenate(values) for name, values in counts.items()}
    documents = np.zeros(len(doc_ids), DOCUMENT)
    documents["missing"] = [i is None for i in doc_ids]
    documents["doc_id"] = [i or 0 for i in doc_ids]
    good = np.array([len(own := unit[a:b]) > 0 and totals["good"][own].all() for a, b in zip(first, first[1:])], bool)
    for k in np.flatnonzero(good):
        own = unit[first[k] : first[k + 1]]
        text = b"".join(map(written.__getitem__, own.tolist()))
        documents[k]["sha256"] = hashlib.sha256(memoryview(text)[:-1]).hexdigest().encode()
        documents[k]["units"] = len(own)
        for name in ("n_a", "n_b", "n_groups", "n_links", "n_overlaps"):
            documents[k][name] = totals[name][own].sum()
    unit = unit[np.repeat(good, np.diff(first))]
    at, pair, times = (np.concatenate(x) for x in zip(*links)) if links else (np.zeros(0, np.int64),) * 3
    pairs, place = np.unique(pair, return_inverse=True)
    table = np.zeros(len(at), LINK)
    table["unit"], table["pair"], table["times"] = at, place, times
    begin = np.searchsorted(at, np.arange(len(names) + 1))
    holding = np.zeros(len(pairs), np.int64)
    ends = np.cumsum(documents["units"])
    for a, b in zip(ends - documents["units"], ends):
        own = np.unique(unit[a:b])
        holding[np.unique(place[ragged(begin[own], begin[own + 1] - begin[own])])] += 1
    return {"documents": documents, "units": unit.astype(np.int32), "links": table, "pairs": pairs, "holding": holding}


def _pack(values: np.ndarray) -> bytes:
    data = values.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(data: bytes, dtype) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), dtype)


PACKED = {"documents": DOCUMENT, "units": np.int32, "links": LINK, "pairs": np.int64, "holding": np.int64}


def _chunks(byte_bpe, pieces):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner(byte_bpe.value, pieces.value), TaskContext.get().partitionId() << 32
        names, doc_ids, units, chars = Numbered(), [], [], 0

        def close() -> pa.RecordBatch:
            first = np.cumsum([0, *map(len, units)])
            kept = align_chunk(aligner, doc_ids, np.concatenate(units), first, list(names))
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), *(pa.array([_pack(kept[c])], pa.binary()) for c in PACKED)], ["chunk", *PACKED]
            )

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                own = UNIT.split(" " + text) if text else []
                doc_ids.append(doc_id)
                units.append(np.fromiter(map(names.__getitem__, own), np.int64, len(own)))
                chars += len(text or "")
                if chars >= CHUNK_CHARS:
                    yield close()
                    number, names, doc_ids, units, chars = number + 1, Numbered(), [], [], 0
                    free_memory()
        if doc_ids:
            yield close()

    return run


def _pairs_of_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, pairs, holding in zip(*(batch.column(c).to_pylist() for c in ("chunk", "pairs", "holding"))):
            pairs, holding = _unpack(pairs, np.int64), _unpack(holding, np.int64)
            columns = [np.full(len(pairs), chunk), np.arange(len(pairs), dtype=np.int32), pairs, holding]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["chunk", "at", "pair", "holding"])


def _judge_chunk(chunk: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of a chunk with the corpus-wide counts of their links added up."""
    kept = {c: _unpack(chunk.column(c)[0].as_py(), PACKED[c]) for c in ("documents", "units", "links")}
    documents, links = kept["documents"], kept["links"]
    count, best = np.zeros((2, counts.num_rows), np.int64)
    at = counts.column("at").to_numpy()
    count[at], best[at] = counts.column("count").to_numpy(), counts.column("best").to_numpy()
    ends = np.cumsum(documents["units"])
    width = int(kept["units"].max(initial=-1)) + 1
    links = links[links["unit"] < width]

    def per_document(of_pair: np.ndarray) -> np.ndarray:
        of_unit = np.zeros(width, np.int64)
        np.add.at(of_unit, links["unit"], links["times"] * of_pair[links["pair"]])
        total = np.concatenate([[0], np.cumsum(of_unit[kept["units"]])])
        return total[ends] - total[ends - documents["units"]]

    columns = {"doc_id": pa.array(documents["doc_id"], mask=documents["missing"])}
    columns |= {c: pa.array(documents[c]) for c in ("n_a", "n_b", "n_groups", "n_links")}
    columns |= {"n_best": pa.array(per_document(best)), "count_sum": pa.array(per_document(count))}
    columns |= {"groups_sha256": pa.array(documents["sha256"].astype(str)), "n_overlaps": pa.array(documents["n_overlaps"])}
    return pa.table(columns)


RESULT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, n_overlaps long"
)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def chunk_pairs(chunks: DataFrame, size_b: int) -> DataFrame:
    """``chunk``, ``at`` and the pair of every chunk's pairs, with the pair's ``count`` of documents in all chunks and whether
    that is the ``best`` of all pairs with the same a id."""
    pairs = chunks.select("chunk", "pairs", "holding").mapInArrow(_pairs_of_chunks, "chunk long, at int, pair long, holding long")
    counts = pairs.groupBy("pair").agg(F.sum("holding").alias("count")).withColumn("a", F.floor(F.col("pair") / size_b))
    # One row for each id of the vocabulary at most.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("highest")))
    judged = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    return pairs.join(judged, "pair").select("chunk", "at", "pair", "count", "best")


def align_tokens(docs: DataFrame, byte_bpe_path: str, pieces_path: str) -> DataFrame:
    """How the tokens of every text match between a byte-level BPE file (a) and a piece model (b), one row per document.

    Tokenized is a space and the text, without special tokens; their strings inside texts are ordinary text. Columns:
    ``doc_id``; ``n_a``, ``n_b``: tokens; ``n_groups``: parts between offsets where tokens of both end;
    ``n_links``: pairs of tokens in the same group; ``n_best``: links whose pair of ids is linked in as many documents as any
    other pair with that a id; ``count_sum``: these numbers of documents over all links; ``groups_sha256``: digest
    of the groups, written as ``a1,a2|b1;a3|b2,b3``; ``n_overlaps``: pairs of tokens that share a byte.

    Null and empty texts, and texts that either tokenizer does not render byte by byte, have no tokens: zeros
    and an empty digest. Repeated rows and null ``doc_id`` values are kept and count like any other. Very long texts are
    aligned whole, as a chunk of their own. Other columns are not read; an empty table gives an empty result.
    """
    context = docs.sparkSession.sparkContext
    byte_bpe, pieces = context.broadcast(_read(byte_bpe_path).decode()), context.broadcast(_read(pieces_path))
    schema = "chunk long, " + ", ".join(f"{c} binary" for c in PACKED)
    chunks = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_chunks(byte_bpe, pieces), schema))
    size_b = sentencepiece.SentencePieceProcessor(model_proto=pieces.value).get_piece_size()
    counts = chunk_pairs(chunks, size_b).select("chunk", "at", "count", "best")
    packed = chunks.select("chunk", "documents", "units", "links")
    return packed.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(_judge_chunk, RESULT)
