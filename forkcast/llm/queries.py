"""Corpus jobs over the tables of one folder; each is a function of (spark, data_dir).

``documents`` has doc_id, text, lang, source and n_chars. Tokenizer files are taken from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm import (
    alignment, bpe, contamination, exact_dedup, language_model, licenses, passages, quality, ranked_search, simhash,
    token_files, toxicity,
)
from forkcast.session import run_dir
from forkcast.sources.tables import read_table

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and the quality verdict of every document."""
    return quality.quality_verdicts(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, and digests of its token ids and of the text decoded from them."""
    return bpe.round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_file(WORD_BPE))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a test item of ``benchmark`` (item_id, text)."""
    return contamination.contaminated_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from ``labels`` (doc_id, toxic) of four fifths of the documents.

    The other fifth is marked ``held_out``, so that the scores can be judged on documents never learnt from.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_labelled_documents(docs, labels.where(~held_out))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a model learnt from four fifths of them; the rest is ``held_out``."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = language_model.fit_language_model(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.totals.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def token_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, read back by key from the files written."""
    folder = run_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file(WORD_BPE), folder)
    return token_files.read_documents(token_files.stored_keys(spark, folder), folder).select(
        F.nullif("doc_id", F.lit(token_files.NULL_ID)).alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents name or quote."""
    return licenses.find_licences(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, white space aside, with every text's digest."""
    rows = exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"), digest_all=True)
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece vocabulary match in every document."""
    return alignment.align_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_BPE), tokenizer_file(PIECE_BPE)
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each item of ``benchmark`` best."""
    return ranked_search.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
