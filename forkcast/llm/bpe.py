"""Byte-pair encoding and decoding of whole text columns with a public vocabulary file.

A text falls into words at ASCII white space, and no token crosses it, so each distinct word of a batch is encoded
once. The distinct words' symbols lie in one flat array. A merge round looks up every neighbouring pair by
binary search over the sorted pair keys, finds each word's lowest rank, and merges that pair wherever the word has
it; rounds go on until no word has a known pair.

Vocabulary files are JSON as written by the ``tokenizers`` library, with a BPE model over byte symbols and a split
rule that drops white space. The library itself applies the file's normalization and splits uncommon words.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forkcast.llm.words import Words, freeing, ragged, slices_by_bytes, text_bytes

NO_RANK = np.iinfo(np.int64).max
# Memory for the distinct words that a task keeps encoded.
KEPT_BYTES = 32 << 20
# Text whose new words are encoded at once; merging takes some hundred bytes of memory for each of theirs.
ENCODED_BYTES = 2 << 20

# Printable Latin letters, digits and signs. They have no combining forms and the same classes in all Unicode versions.
COMMON = regex.compile("[!-~\u00a1-\u00ac\u00ae-\u024f]+")

WordEncoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable ones stand for themselves, the
    others for the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Bpe:
    """Encodes distinct words and decodes ids, by the tables of one vocabulary file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        symbols = byte_symbols()
        self.inner = np.array([ids.get(s, -1) for s in symbols], np.int64)
        self.final = np.array([ids.get(s + suffix, -1) for s in symbols], np.int64)
        self.base = max(ids.values()) + 1
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        keys = np.array([ids[a] * self.base + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.tokens = {i: t for t, i in ids.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")" if self.added else "(?!)")
        self.rules = Tokenizer.from_str(vocabulary)
        splits = [s for s in spec["pre_tokenizer"].get("pretokenizers", []) if s["type"] == "Split" and s["behavior"] == "Removed"]
        if len(splits) != 1 or not splits[0]["invert"] or self.rules.pre_tokenizer.pre_tokenize_str(" "):
            raise ValueError("only vocabularies that drop white space and keep what one pattern matches are supported")
        self.piece_or_space = regex.compile(splits[0]["pattern"]["Regex"] + r"|\s")
        self.byte_of = {s: b for b, s in enumerate(symbols)}
        self.octets = np.zeros(0x200, np.uint8)
        self.octets[[ord(s) for s in symbols]] = np.arange(256)
        self.decoder = (spec.get("decoder") or {}).get("type")
        if self.decoder not in (None, "ByteLevel"):
            raise ValueError(f"unsupported decoder {self.decoder}")

    def normalized(self, text: str) -> str:
        return text if self.rules.normalizer is None else self.rules.normalizer.normalize_str(text)

    def cut_common(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cut words of common characters together: one a line, with the spaces left in to tell the words apart."""
        found = self.piece_or_space.findall(self.normalized("\n".join(words)))
        space = np.fromiter(map(str.isspace, found), bool, len(found))
        pieces = [p.encode() for p in found if not p.isspace()]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        return np.frombuffer(b"".join(pieces), np.uint8), lengths, np.cumsum(space)[~space]

    def cut_any(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Cut any words, one by one. Also returns the id of each piece that is an added token, else -1."""
        pieces: list[str] = []
        owner: list[int] = []
        added: list[int] = []
        for k, word in enumerate(words):
            for part in self.split_added.split(word):
                found = [""] if part in self.added else []
                if part and not found:
                    found = [p for p, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.normalized(part))]
                pieces += found
                owner += [k] * len(found)
                added += [self.added.get(part, -1)] * len(found)
        flat = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        return self.octets[flat], lengths, np.array(owner, np.int64), np.array(added, np.int64)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many pieces, given in a row, until no piece has a known pair."""
        done_ids, done_piece = [], []
        piece = np.repeat(np.arange(len(lengths)), lengths)
        while len(symbols):
            key = symbols[:-1] * self.base + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = (self.keys[at] == key) & (piece[:-1] == piece[1:])
            rank = np.append(np.where(known, self.ranks[at], NO_RANK), NO_RANK)
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            lowest = np.minimum.reduceat(rank, starts)
            counts = np.diff(np.append(starts, len(symbols)))
            open_ = np.repeat(lowest < NO_RANK, counts)
            done_ids.append(symbols[~open_])
            done_piece.append(piece[~open_])
            here = np.flatnonzero(open_ & (rank == np.repeat(lowest, counts)))
            # Of overlapping pairs (a a a) the first, third, ... merge.
            run = np.cumsum(np.diff(here, prepend=-2) > 1)
            first = np.flatnonzero(np.diff(run, prepend=0))
            here = here[(np.arange(len(here)) - np.repeat(first, np.diff(np.append(first, len(here))))) % 2 == 0]
            symbols = symbols.copy()
            symbols[here] = self.merged[rank[here]]
            open_[here + 1] = False
            symbols, piece = symbols[open_], piece[open_]
        ids, piece = np.concatenate([*done_ids, symbols]), np.concatenate([*done_piece, piece])
        return ids[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(lengths))

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        texts = [w.decode() for w in words]
        common = np.fromiter((COMMON.fullmatch(t) and not self.split_added.search(t) for t in texts), bool, len(texts))
        octets, lengths, owner = self.cut_common([t for t, c in zip(texts, common) if c])
        more_octets, more_lengths, more_owner, added = self.cut_any([t for t, c in zip(texts, common) if not c])
        octets, lengths = np.concatenate([octets, more_octets]), np.concatenate([lengths, more_lengths])
        owner = np.concatenate([np.flatnonzero(common)[owner], np.flatnonzero(~common)[more_owner]])
        added = np.concatenate([np.full(len(owner) - len(added), -1), added])
        symbols = self.inner[octets]
        last = np.cumsum(lengths)[lengths > 0] - 1
        symbols[last] = self.final[octets[last]]
        ids, counts = self.merge(symbols, lengths)
        ids = np.insert(ids, (np.cumsum(counts) - counts)[added >= 0], added[added >= 0])
        counts += added >= 0
        order = np.argsort(owner, kind="stable")
        ids = ids[ragged((np.cumsum(counts) - counts)[order], counts[order])]
        return ids, np.bincount(owner, counts, len(words)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: tokens joined by spaces, or the bytes that they stand for if the file has a byte decoder."""
        tokens = map(self.tokens.__getitem__, ids.tolist())
        if self.decoder is None:
            return " ".join(tokens)
        return b"".join(
            t.encode() if t in self.added else bytes(map(self.byte_of.__getitem__, t)) for t in tokens
        ).decode(errors="replace")


class TextEncoder:
    """Encodes columns of texts through an encoder of distinct words, which it asks for each word once."""

    def __init__(self, encode_words: WordEncoder):
        self.encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts = self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the index of each text's first id (one more than texts)."""
        words = Words(texts, fold_case=False)
        distinct, where, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if sum(x.nbytes for x in (self.known, self.starts, self.counts, self.ids)) > KEPT_BYTES:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            data, _ = text_bytes(texts)
            data = memoryview(data)
            spans = zip(words.starts[where[new]].tolist(), words.ends[where[new]].tolist())
            ids, counts = self.encode_words([bytes(data[a:b]) for a, b in spans])
            starts = np.cumsum(counts) - counts + len(self.ids)
            known = np.concatenate([self.known, distinct[new]])
            order = np.argsort(known, kind="stable")
            self.known = known[order]
            self.starts = np.concatenate([self.starts, starts])[order]
            self.counts = np.concatenate([self.counts, counts])[order]
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            at = np.searchsorted(self.known, distinct)
        counts = self.counts[at][inverse]
        total = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[ragged(self.starts[at][inverse], counts)], total[words.first]


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_column(docs: DataFrame, make_encoder: Callable[[], WordEncoder]) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, 32-bit little-endian) of every row; each task makes its own word encoder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(make_encoder())
        for batch in freeing(batches):
            for part in slices_by_bytes(batch, "text", ENCODED_BYTES):
                ids, first = encoder(part.column("text"))
                data = memoryview(ids.astype("<u4")).cast("B")
                rows = [data[4 * a : 4 * b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row, as the ``tokenizers`` library encodes the whole text without special tokens.

    ``ids`` is binary: one little-endian 32-bit number per token. Null and empty texts have no ids. Repeated rows
    and null ``doc_id`` values are kept. Other columns are not read.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    return encode_column(docs, lambda: Bpe(vocabulary.value).encode_words)


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """The rows of ``encode`` with their decoded ``text``; null ``ids`` give an empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = Bpe(vocabulary.value)
        for batch in freeing(batches):
            for part in slices_by_bytes(batch, "ids"):
                texts = [bpe.decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """What ``decode(encode(docs))`` gives, in one pass, so that a task needs one Python process and one set of tables."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = Bpe(vocabulary.value)
        encoder = TextEncoder(bpe.encode_words)
        for batch in freeing(batches):
            for part in slices_by_bytes(batch, "text", ENCODED_BYTES):
                ids, first = encoder(part.column("text"))
                rows = [ids[a:b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                columns = [pa.array([r.astype("<u4").tobytes() for r in rows], pa.binary()), pa.array(map(bpe.decode, rows), pa.string())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "ids", "text"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, text string")


def round_trip_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document: how many tokens it has, and SHA-256 digests of its ids and of the text decoded from them."""
    return round_trip(docs, vocabulary_path).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
