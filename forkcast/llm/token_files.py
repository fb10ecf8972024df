"""Token ids of documents in plain binary files, with constant-time access by document key.

A folder of token files holds

* ``ids/*.ids``: little-endian ids, one document after the other in ascending ``doc_id`` order, without headers. They take 16 bits
  each if the vocabulary has no more than 65,536 ids, else 32;
* ``index/*.arrow``: where documents lie. Keys are spread over the index files by hash. Each has a minimal perfect
  hash function: it gives every key a slot of its own, with no slot left over, in about three bits a key. The slot
  has the document's position and a fingerprint of its key, by which keys that were never stored are told apart (one in four
  billion is not);
* ``keys``: a Parquet table of all keys.

A key is a ``doc_id`` and a number ``copy``: 0, and for further rows of the same ``doc_id`` 1, 2, ...
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forkcast.llm import files
from forkcast.llm.bpe import ENCODED_BYTES, TextEncoder, WordEncoder, read_vocabulary
from forkcast.llm.words import mix, ragged, slices_by_bytes

END_ID = 1
# Key of rows without a doc_id.
NULL_ID = -(2**63)
# Size from which a new file of ids begins, and keys per index file.
FILE_BYTES = 256 << 20
INDEX_KEYS = 1 << 20
# Letters that stay single letters in lower case.
LETTERS = re.compile("[A-Za-z\u00df-\u00f6\u00f8-\u00ff]+")
LINE_WORDS = 1000

SLOTS = "doc_id long, copy long, file int, start long, n_tokens long"


def key_hash(doc_id: np.ndarray, copy: np.ndarray, seed: int) -> np.ndarray:
    """Two different keys never have equal hashes under all seeds."""
    salt = np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    return mix(mix(doc_id.view(np.uint64) ^ salt) + mix(copy.view(np.uint64) + salt))


def build_hash(doc_id: np.ndarray, copy: np.ndarray) -> dict[str, np.ndarray]:
    """Bit vectors of a minimal perfect hash function, one for each round, in a row.

    In each round every key that is left marks one bit of a vector twice as long as there are keys. Keys that are
    alone on their bit keep it; the others go on to the next round. A key's slot is the number of kept bits before its own.
    """
    vectors, sizes = [np.zeros(0, np.uint64)], []
    left = np.arange(len(doc_id))
    while len(left):
        size = -(-2 * len(left) // 64) * 64
        at = (key_hash(doc_id[left], copy[left], len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        vectors.append(np.packbits(alone, bitorder="little").view(np.uint64))
        sizes.append(size)
        left = left[~alone[at]]
    return {"bits": np.concatenate(vectors), "sizes": np.array(sizes, np.int64)}


def slots(index: dict[str, np.ndarray], doc_id: np.ndarray, copy: np.ndarray) -> np.ndarray:
    """The slot of each key; a key that was never stored gets any slot, or -1."""
    bits = index["bits"]
    before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
    out = np.full(len(doc_id), -1, np.int64)
    left, begin = np.arange(len(doc_id)), 0
    for seed, size in enumerate(index["sizes"].tolist()):
        bit = (key_hash(doc_id[left], copy[left], seed) % np.uint64(size)).astype(np.int64) + begin
        word, inside = bits[bit >> 6], (bit & 63).astype(np.uint64)
        kept = (word >> inside & np.uint64(1)).astype(bool)
        rank = before[bit >> 6] + np.bitwise_count(word & ((np.uint64(1) << inside) - np.uint64(1)))
        out[left[kept]] = rank[kept]
        left, begin = left[~kept], begin + size
    return out


def fingerprints(doc_id: np.ndarray, copy: np.ndarray) -> np.ndarray:
    return (key_hash(doc_id, copy, -1) >> np.uint64(32)).astype(np.uint32)


def library_encoder(vocabulary: str) -> WordEncoder:
    """Encodes words by the ``tokenizers`` library, on one thread: Spark's tasks keep all cores busy already.

    Words of Latin letters go in long lines, which is twice as fast as one by one. If each of them gives one
    token that ends a word, these tokens tell the words apart.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    suffix = json.loads(vocabulary)["model"].get("end_of_word_suffix")
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    if suffix:
        ends[[i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(suffix)]] = True

    def one_by_one(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int64), np.array(list(map(len, ids)), np.int64)

    def in_lines(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lines = [" ".join(words[at : at + LINE_WORDS]) for at in range(0, len(words), LINE_WORDS)]
        ids, _ = one_by_one(lines)
        last = np.flatnonzero(ends[ids])
        return (ids, np.diff(last, prepend=-1)) if len(last) == len(words) else one_by_one(words)

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [w.decode() for w in words]
        plain = np.fromiter((LETTERS.fullmatch(t) is not None for t in texts), bool, len(texts))
        ids, counts = in_lines([t for t, p in zip(texts, plain) if p])
        more_ids, more_counts = one_by_one([t for t, p in zip(texts, plain) if not p])
        ids, counts = np.concatenate([ids, more_ids]), np.concatenate([counts, more_counts])
        order = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)]))
        return ids[ragged((np.cumsum(counts) - counts)[order], counts[order])], counts[order]

    return encode


def _ids_uri(folder: str, file: int) -> str:
    return f"{folder}/ids/{file >> 12:06d}-{file & 4095:04d}.ids"


def id_type(vocabulary: str) -> np.dtype:
    """The smaller of two number types that holds all ids of a vocabulary."""
    size = max(END_ID + 1, Tokenizer.from_str(vocabulary).get_vocab_size())
    return np.dtype("<u2" if size <= 1 << 16 else "<u4")


def _write_ids(folder: str, vocabulary: Broadcast[str], kind: np.dtype):
    """Encode sorted documents and write their ids to files as they come.

    A file is numbered by its task and by its place among the task's files.
    """
    end, width = np.array([END_ID], kind).tobytes(), kind.itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(library_encoder(vocabulary.value))
        file, start = TaskContext.get().partitionId() << 12, 0
        last, copy = object(), 0
        with ExitStack() as stack:
            stream = None
            for batch in batches:
                for part in slices_by_bytes(batch, "text", ENCODED_BYTES):
                    rows = []
                    ids, first = encoder(part.column("text"))
                    data = memoryview(ids.astype(kind)).cast("B")
                    for doc_id, a, b in zip(part.column("doc_id").to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                        size = b - a + 1
                        if start and width * (start + size) > FILE_BYTES:
                            stack.close()
                            file, start = file + 1, 0
                        if not start:
                            stream = stack.enter_context(files.new_file(_ids_uri(folder, file)))
                        copy = copy + 1 if doc_id == last else 0
                        last = doc_id
                        rows.append((doc_id, copy, file, start, size))
                        stream.write(data[width * a : width * b])
                        stream.write(end)
                        start += size
                    types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "copy", "file", "start", "n_tokens"]
                    )

    return run


def write_token_files(docs: DataFrame, vocabulary_path: str, folder: str) -> None:
    """Encode every text with the ``tokenizers`` library, append ``END_ID``, and write ids and index to a new folder.

    Null and empty texts have the end id only. Rows with null ``doc_id`` come first, as document ``NULL_ID``. Repeated rows are
    stored each. Every ``doc_id`` lies within one task; ids are written as they come, so memory does not depend on their number.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    keyed = docs.select(F.coalesce("doc_id", F.lit(NULL_ID)).alias("doc_id"), "text")
    # Texts are sorted before they are encoded: to find the ranges, Spark reads its input twice.
    ordered = keyed.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    kind = id_type(vocabulary.value)
    ordered.mapInArrow(_write_ids(folder, vocabulary, kind), SLOTS).write.parquet(f"{folder}/keys")
    slots_table = spark.read.parquet(f"{folder}/keys")
    # One row for each file of ids.
    sizes = sorted(slots_table.groupBy("file").agg(F.sum("n_tokens"), F.count("*")).collect())
    starts = dict(zip((r[0] for r in sizes), accumulate((r[1] for r in sizes), initial=0)))
    parts = sum(r[2] for r in sizes) // INDEX_KEYS + 1
    files.save_arrays(
        f"{folder}/files.arrow",
        {"file": np.array(list(starts), np.int64), "start": np.array(list(starts.values()), np.int64), "parts": np.array([parts]), "width": np.array([kind.itemsize])},
    )

    def index(key: tuple, table: pa.Table) -> pa.Table:
        doc_id, copy, file, start, n_tokens = (table[c].to_numpy() for c in ("doc_id", "copy", "file", "start", "n_tokens"))
        arrays = build_hash(doc_id, copy)
        order = np.argsort(slots(arrays, doc_id, copy))
        arrays |= {"fingerprint": fingerprints(doc_id, copy)[order], "file": file[order], "start": start[order], "n_tokens": n_tokens[order]}
        files.save_arrays(_index_uri(folder, key[0].as_py()), arrays)
        return pa.table({"keys": [len(order)]})

    slots_table.groupBy(_part(parts).alias("part")).applyInArrow(index, "keys long").agg(F.sum("keys")).collect()


def _index_uri(folder: str, part: int) -> str:
    return f"{folder}/index/{part:06d}.arrow"


def _part(parts: int):
    return F.pmod(F.xxhash64("doc_id", "copy"), F.lit(parts)).cast("int")


def stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``copy`` of every stored document."""
    return spark.read.parquet(f"{folder}/keys").select("doc_id", "copy")


def locate(keys: DataFrame, folder: str) -> DataFrame:
    """The keys (``doc_id``, ``copy``) that are stored, with their ``file``, ``start`` in it and ``n_tokens``."""
    parts = int(files.load_arrays(f"{folder}/files.arrow")["parts"][0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, index = None, {}
        for batch in batches:
            part = batch.column("part").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if part[a] != number:
                    number = part[a]
                    index = files.load_arrays(_index_uri(folder, number)) if files.exists(_index_uri(folder, number)) else None
                if index is None:
                    continue
                doc_id, copy = (batch.column(c).to_numpy()[a:b] for c in ("doc_id", "copy"))
                slot = slots(index, doc_id, copy)
                found = (slot >= 0) & (index["fingerprint"][slot] == fingerprints(doc_id, copy))
                slot = slot[found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (doc_id[found], copy[found], index["file"][slot], index["start"][slot], index["n_tokens"][slot])],
                    ["doc_id", "copy", "file", "start", "n_tokens"],
                )

    routed = keys.select("doc_id", "copy", _part(parts).alias("part")).hint("rebalance", "part")
    return routed.sortWithinPartitions("part").mapInArrow(run, SLOTS)


def read_documents(keys: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``copy``, ``start`` and ``ids`` (binary, 32 bits each) of the keys that are stored.

    ``start`` counts the ids of all documents before it. Reads follow the order of the files.
    """
    arrays = files.load_arrays(f"{folder}/files.arrow")
    starts = dict(zip(arrays["file"].tolist(), arrays["start"].tolist()))
    width = int(arrays["width"][0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, source = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = []
                for doc_id, copy, file, start, n_tokens in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns)):
                    if file != number:
                        number, source = file, files.open_file(_ids_uri(folder, file))
                    source.seek(width * start)
                    ids = np.frombuffer(source.read(width * n_tokens), f"<u{width}")
                    rows.append((doc_id, copy, starts[file] + start, ids.astype("<u4").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "copy", "start", "ids"],
                )

    ordered = locate(keys, folder).repartitionByRange("file", "start").sortWithinPartitions("file", "start")
    return ordered.mapInArrow(run, "doc_id long, copy long, start long, ids binary")
