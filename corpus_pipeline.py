"""Turns a raw document table into deduplicated, decontaminated token ids, stage by stage.

Each stage is a function of (spark, docs, data_dir). Its result is written as Parquet and read again as the next stage's
documents. Intermediate tables lie in a new folder of the session's output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkcast.llm import bpe, contamination, passages, quality, simhash
from forkcast.llm.queries import WORD_BPE, tokenizer_file
from forkcast.session import run_dir
from forkcast.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.one_per_group(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return passages.cut_repeated_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return contamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left, and the text that they decode to."""
    return bpe.round_trip(docs, tokenizer_file(WORD_BPE)).withColumnRenamed("text", "decoded_text")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the last one's table."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
