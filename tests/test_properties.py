"""Properties of retrieval: a request alone equals the same request in a batch, results do not depend on
partitioning, and ranks are gap-free and within top_k."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from forkcast.operators import curation as C
from forkcast.operators.requests import accepted, distinct_requests, validate
from forkcast.plans import retrieval as RET
from forkcast.sources.tables import table_path, with_source_pos

COLUMNS = ("request_id", "candidate_rank", "restaurant_id", "candidate_score")


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    catalog = C.curate(with_source_pos(spark, [table_path(sf0001, "listings_raw")])).persist()
    requests = accepted(validate(distinct_requests(spark.read.parquet(table_path(sf0001, "requests"))))).persist()
    return catalog, requests


def _rows(df):
    return sorted(tuple(r[c] for c in COLUMNS) for r in df.collect())


def test_single_requests_equal_batch(spark, inputs):
    catalog, requests = inputs
    batch = _rows(RET.shortlist(RET.normalize(requests, catalog), catalog))
    ids = [r.request_id for r in requests.select("request_id").orderBy("request_id").limit(6).collect()]
    for rid in ids:
        alone = _rows(RET.shortlist(RET.normalize(requests.where(F.col("request_id") == rid), catalog), catalog))
        assert alone == [row for row in batch if row[0] == rid]


def test_partitioning_does_not_change_results(spark, inputs):
    catalog, requests = inputs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(RET.relaxed_shortlist(RET.normalize(requests, catalog), catalog))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = _rows(RET.relaxed_shortlist(RET.normalize(requests.repartition(5), catalog.repartition(7)), catalog))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_ranks_gap_free_and_within_top_k(spark, inputs):
    catalog, requests = inputs
    short = RET.shortlist(RET.normalize(requests, catalog), catalog)
    per = short.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("candidate_rank").alias("hi"), F.min("candidate_rank").alias("lo"),
        F.first("top_k").alias("k"),
    ).collect()
    assert per and all(r.lo == 1 and r.hi == r.n and r.n <= r.k for r in per)
