"""Jobs that publish the catalog, call a live model, learn from feedback, and compare versions.

Each takes a session and the folder holding the input tables, like those in ``jobs``. Besides the tables named there they read
``set_feedback``, ``request_sessions`` and ``model_trials``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.numbers import first_number
from forkcast.operators import comparison, feedback, weights, wishes
from forkcast.operators import curation as C
from forkcast.operators import quality as Q
from forkcast.operators import rerank as R
from forkcast.operators.replies import complete_with_store
from forkcast.operators.requests import accepted, rejected
from forkcast.plans import jobs
from forkcast.plans import recommend as REC
from forkcast.plans import retrieval as RET
from forkcast.session import run_dir
from forkcast.sources import io
from forkcast.sources.releases import publish_catalog, published_catalog
from forkcast.sources.tables import read_table


def _retrieve(spark: SparkSession, data_dir: str, catalog: DataFrame, job: str) -> tuple[DataFrame, DataFrame]:
    """Normalized requests and their shortlists, both stored."""
    normalized = jobs.materialize(spark, jobs.normalized_requests(spark, data_dir, catalog), job, "normalized")
    return normalized, jobs.materialize(spark, RET.shortlist(normalized, catalog, jobs.MATCHING), job, "shortlist")


def _judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback.judgements(read_table(spark, data_dir, "set_feedback"))


def refresh_catalog(spark: SparkSession, data_dir: str, catalog_dir: str) -> str:
    """Curate the raw listings and publish them in ``catalog_dir``, in place of the earlier release."""
    return publish_catalog(C.curate(jobs.raw_positioned(spark, data_dir)), catalog_dir)


def answer_from_published(spark: SparkSession, data_dir: str, catalog_dir: str) -> DataFrame:
    """Answer all requests from the published catalog and report supply and demand per locality.

    The quality report of the catalog, the shortlists and the rejected requests are written under the output root.
    """
    job = "answer_from_published"
    base = run_dir(spark, job)
    catalog = published_catalog(spark, catalog_dir)
    io.write_report(Q.quality_report(C.catalog_view(catalog)), f"{base}/quality_report")
    checked = jobs.materialize(spark, jobs.validated_requests(spark, data_dir), job, "validated")
    rejected(checked).write.parquet(f"{base}/rejected")
    normalized = jobs.materialize(spark, RET.normalize(accepted(checked), catalog, jobs.MATCHING), job, "normalized")
    shortlist = jobs.materialize(spark, RET.shortlist(normalized, catalog, jobs.MATCHING), job, "shortlist")
    return comparison.supply_and_demand(catalog, normalized, shortlist)


def nightly_refresh(spark: SparkSession, data_dir: str, catalog_dir: str | None = None) -> DataFrame:
    """Publish the catalog, then answer all requests from the published copy; without a folder, in a new one."""
    catalog_dir = catalog_dir or f"{run_dir(spark, 'nightly_refresh')}/catalog"
    refresh_catalog(spark, data_dir, catalog_dir)
    return answer_from_published(spark, data_dir, catalog_dir)


def recommend_live(
    spark: SparkSession, data_dir: str, client_factory: Callable[[], Callable[[str], str]], model_version: str, store: str
) -> DataFrame:
    """Final items per request, ranked by a live model whose replies are kept in ``store`` and reused.

    Requests whose call failed get the deterministic ranking.
    """
    job = "recommend_live"
    normalized, shortlist = _retrieve(spark, data_dir, jobs.local_catalog(spark, data_dir, job), job)
    routes = R.route(R.candidate_counts(normalized, shortlist), jobs.RERANK)
    routed = normalized.join(routes.where(F.col("route") == R.ROUTE_MODEL), "request_id", "left_semi")
    replies = complete_with_store(R.build_prompts(routed, shortlist), store, client_factory, model_version)
    items = REC.rerank(normalized, shortlist, replies, jobs.RERANK).items
    return items.select("request_id", F.col("item_rank").cast("int").alias("item_rank"), "restaurant_id", "fit_score", "origin", "llm_used")


def tune_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score weights learnt from feedback on whole recommendation sets, with their quality and that of today's weights."""
    job = "tune_weights"
    _, shortlist = _retrieve(spark, data_dir, jobs.raw_catalog(spark, data_dir, job), job)
    found, before, after = weights.tune_weights(weights.examples(shortlist, _judgements(spark, data_dir)), jobs.MATCHING.weights)
    names = ("rating_weight", "cuisine_weight", "budget_weight", "popularity_weight", "quality_before", "quality_after")
    return spark.createDataFrame([(*found, before, after)], ", ".join(f"{n} double" for n in names))


def rank_by_wishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlists reranked by how many words of the request's free-text wishes the venue's reviews have."""
    job = "rank_by_wishes"
    normalized, shortlist = _retrieve(spark, data_dir, jobs.raw_catalog(spark, data_dir, job), job)
    reviews = jobs.raw_positioned(spark, data_dir).select("source_pos", F.col("reviews_list").alias("reviews"))
    return wishes.rank_by_wishes(normalized, shortlist, reviews)


def catalog_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changes for venues if the catalog of the scraped layout replaces that of the typed layout."""
    new = C.curate(jobs.raw_positioned(spark, data_dir))
    return comparison.release_diff(C.curate(jobs.local_positioned(spark, data_dir)), new, jobs.MATCHING.synonyms)


def model_version_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the top picks of two model versions overlap, per request that both answered."""
    replies = comparison.preferred_replies(read_table(spark, data_dir, "model_replies"), read_table(spark, data_dir, "model_trials"))
    return comparison.version_agreement(accepted(jobs.validated_requests(spark, data_dir)), replies, jobs.RERANK)


def acceptance_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often diners accept model rankings, deterministic rankings and empty results, and why they decline."""
    job = "acceptance_by_outcome"
    normalized, shortlist = _retrieve(spark, data_dir, jobs.local_catalog(spark, data_dir, job), job)
    replies = R.replies_of_version(read_table(spark, data_dir, "model_replies"), jobs.RERANK.model_version)
    items = REC.rerank(normalized, shortlist, replies, jobs.RERANK).items
    return feedback.acceptance_by_outcome(normalized, items, _judgements(spark, data_dir))


def diner_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per diner: requests, sessions and acceptance."""
    requests = accepted(jobs.validated_requests(spark, data_dir))
    return feedback.acceptance_by_diner(requests, read_table(spark, data_dir, "request_sessions"), _judgements(spark, data_dir))


def first_number_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How shortlists change when ratings and costs are read by their first number instead of all their digits."""
    job = "first_number_impact"
    catalog = jobs.materialize(spark, C.curate(jobs.raw_positioned(spark, data_dir)), job, "all_digits")
    other = jobs.materialize(spark, C.curate(jobs.raw_positioned(spark, data_dir), read_number=first_number), job, "first_number")
    normalized, before = _retrieve(spark, data_dir, catalog, job)
    changes = comparison.shortlist_changes(normalized, before, RET.shortlist(normalized, other, jobs.MATCHING))
    return changes.select("request_id", F.col("before").alias("all_digits"), F.col("after").alias("first_number"), "kept", "same_first")
