"""Exact duplicates by progressive refinement: length first, then a prefix, then a digest of the full text.

White space does not count: texts are equal if they are identical without ASCII white space. One scan groups all
documents by length and hash of a prefix. Most texts are alone in their group and need nothing more. Which groups have
company is marked in a bitmap of fixed size that every executor gets, so the second scan digests and shuffles only
documents that may have a duplicate. Two groups on one bit cost a needless digest, never a wrong result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.session import cut_lineage

WHITE_SPACE = b" \t\n\v\f\r"
PREFIX_BYTES = 256
# Size of the bitmap: 8 MB.
BITMAP_BITS = 1 << 26
# Bits in one row of Spark's bitmap functions.
ROW_BITS = 32768


def solid(text: pa.Scalar) -> bytes:
    """The bytes of a text without white space; null is empty."""
    data = text.as_buffer()
    return b"" if data is None else data.to_pybytes().translate(None, WHITE_SPACE)


def prefix_hash(text: bytes) -> int:
    return xxhash.xxh64_intdigest(text[:PREFIX_BYTES], len(text))


def _lengths_and_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [solid(t) for t in batch.column("text").cast(pa.large_binary())]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        hashes = np.fromiter(map(prefix_hash, texts), np.uint64, len(texts))
        yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(hashes.view(np.int64))], ["length", "prefix"])


def shared_groups(docs: DataFrame) -> np.ndarray:
    """Bitmap of the groups (texts of one length with one prefix) that have more than one document."""
    groups = docs.select("text").mapInArrow(_lengths_and_prefixes, "length long, prefix long")
    shared = groups.groupBy("length", "prefix").count().where("count > 1")
    # Spark's functions count bits from 1.
    bit = F.pmod("prefix", F.lit(BITMAP_BITS)) + 1
    rows = shared.groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit))).collect()
    bitmap = np.zeros((BITMAP_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for number, bits in rows:
        bitmap[number - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def exact_duplicates(docs: DataFrame, digest_all: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Of equal texts the one with the most code points stays, white space included, and of these the smallest
    ``doc_id``: ``keep_id``. ``digest`` is the SHA-256 of the text without white space. Documents known to be alone have
    null there, unless ``digest_all`` asks for theirs too.

    Null texts count as empty, and all empty texts are equal. Very long texts are digested whole. A null ``doc_id`` stays only
    if its group has no other. Rows that repeat both the ``doc_id`` and the length of the one that stays cannot be told
    apart from it and are kept too. Other columns are not read; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(shared_groups(docs))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            company, digests = [], []
            for text in texts.cast(pa.large_binary()):
                text = solid(text)
                bit = prefix_hash(text) % BITMAP_BITS
                company.append(bool(shared.value[bit >> 3] >> (bit & 7) & 1))
                digests.append(hashlib.sha256(text).digest() if company[-1] or digest_all else None)
            chars = pc.fill_null(pc.utf8_length(texts), 0).cast(pa.int64())
            columns = [batch.column("doc_id"), chars, pa.array(company, pa.bool_()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "chars", "company", "digest"])

    schema = "doc_id long, chars long, company boolean, digest binary"
    rows = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, schema))
    first = F.min(F.struct((-F.col("chars")).alias("less"), F.isnull("doc_id").alias("unnamed"), "doc_id"))
    # Stored, so that the join shuffles both sides itself and can split a group that holds much of the corpus.
    groups = cut_lineage(
        rows.where("company").groupBy("digest").agg(F.count("*").alias("group_size"), first.alias("first"))
    )
    together = rows.where("company").join(groups, "digest").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("chars") == -F.col("first.less"))).alias("kept"),
        "digest",
    )
    alone = rows.where("not company").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    return together.unionByName(alone)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with the columns they came with; rows without a ``doc_id`` stay."""
    dropped = exact_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col("_dropped_id"), "left_anti")
