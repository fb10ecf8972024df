"""Runnable jobs. Each takes a session and the folder holding the input tables (``<name>.parquet``) and
returns a DataFrame; jobs that persist data write it under a fresh folder of the session's output root.

Inputs: ``listings_raw`` (scraped hub layout), ``listings_local`` (typed layout with ids), ``requests``,
``model_replies``, ``request_log``, ``feedback``, ``scenarios`` and ``seed_catalog``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.config import CATALOG_COLUMNS, MatchingConfig, RerankConfig
from forkcast.functions.numbers import clamp, digits_number, nan_to_null
from forkcast.functions.text import (
    canonicalize_tags,
    clean_locality,
    clean_text,
    decode_tag_array,
    decode_tag_text,
    split_tags,
)
from forkcast.operators import curation as C
from forkcast.operators import insights as I
from forkcast.operators import metrics as MET
from forkcast.operators import quality as Q
from forkcast.operators import rerank as R
from forkcast.operators.locality import exact_matches, fuzzy_matches, inventory
from forkcast.operators.ranking import rank_distinct_venues as rank_venues
from forkcast.operators.ranking import recommendation_items as shape_items
from forkcast.operators.requests import accepted, budget_band as band_expr, budget_bounds as bounds_expr
from forkcast.operators.requests import distinct_requests, rejected, validate
from forkcast.plans import recommend as REC
from forkcast.plans import retrieval as RET
from forkcast.session import CATALOG_DIR_CONF, run_dir
from forkcast.sources import io
from forkcast.sources.releases import published_catalog
from forkcast.sources.tables import read_table, table_path, with_source_pos

MATCHING = MatchingConfig()
RERANK = RerankConfig()

VALIDATION_COLUMNS = ("request_id", "accepted", "errors", "budget_label", "budget_amount", "top_k")


# --------------------------------------------------------------------------------------------- shared inputs


def materialize(spark: SparkSession, df: DataFrame, job: str, label: str) -> DataFrame:
    """Write an intermediate table under the output root and read it back, cutting its lineage."""
    path = f"{run_dir(spark, job)}/{label}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def raw_positioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_source_pos(spark, [table_path(data_dir, "listings_raw")])


def local_positioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_source_pos(spark, [table_path(data_dir, "listings_local")])


def mixed_positioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_source_pos(spark, [table_path(data_dir, "listings_raw"), table_path(data_dir, "listings_local")])


def raw_catalog(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The catalog published in the folder that ``forkcast.catalog.dir`` names, else that of the scraped layout.

    The latter is curated anew, written once and read back for reuse within the job.
    """
    return _published(spark) or materialize(spark, C.curate(raw_positioned(spark, data_dir)), job, "catalog")


def local_catalog(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Like ``raw_catalog``, from the typed layout."""
    return _published(spark) or materialize(spark, C.curate(local_positioned(spark, data_dir)), job, "catalog")


def _published(spark: SparkSession) -> DataFrame | None:
    folder = spark.conf.get(CATALOG_DIR_CONF, None)
    return published_catalog(spark, folder) if folder else None


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(distinct_requests(read_table(spark, data_dir, "requests")), MATCHING)


def normalized_requests(spark: SparkSession, data_dir: str, catalog: DataFrame) -> DataFrame:
    return RET.normalize(accepted(validated_requests(spark, data_dir)), catalog, MATCHING)


# ---------------------------------------------------------------------------------------------- curation


def resolve_column_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw layouts combined by column name, canonical text fields by first present alias."""
    positioned = mixed_positioned(spark, data_dir)
    resolved = C.resolve_aliases(positioned)
    return resolved.select(
        "source_pos",
        F.col("source_id").cast("bigint").alias("source_id"),
        "name",
        "location_city",
        "locality",
        "cuisines",
    )


def assign_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.assign_ids(C.resolve_aliases(mixed_positioned(spark, data_dir))).select("source_pos", "restaurant_id")


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_positioned(spark, data_dir)
    return raw.select(
        "source_pos",
        clean_text(F.col("name")).alias("name"),
        clean_text(F.col("listed_in_city")).alias("location_city"),
        clean_locality(F.col("location")).alias("locality"),
    )


def split_tag_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_positioned(spark, data_dir).select("source_pos", split_tags(F.col("cuisines")).alias("tags"))


def extract_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_positioned(spark, data_dir).select(
        "source_pos",
        digits_number(F.col("rate")).alias("rating"),
        digits_number(F.col("approx_cost_for_two_people")).alias("avg_cost_for_two"),
    )


def clamp_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    local = read_table(spark, data_dir, "listings_local")
    return local.select("restaurant_id", clamp(nan_to_null(F.col("rating")), 0.0, 5.0).alias("rating"))


def canonicalize_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_positioned(spark, data_dir).select(
        "source_pos", canonicalize_tags(split_tags(F.col("cuisines")), MATCHING.synonyms).alias("tags")
    )


def decode_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_positioned(spark, data_dir).select(
        F.lit("raw").alias("source"),
        F.col("source_pos").cast("string").alias("ref"),
        canonicalize_tags(decode_tag_text(F.col("cuisines")), MATCHING.synonyms).alias("tags"),
    )
    seed = read_table(spark, data_dir, "seed_catalog").select(
        F.lit("seed").alias("source"),
        F.col("restaurant_id").alias("ref"),
        canonicalize_tags(decode_tag_array(F.col("cuisines")), MATCHING.synonyms).alias("tags"),
    )
    return raw.unionByName(seed)


def _cleaned_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_listings(C.resolve_aliases(raw_positioned(spark, data_dir)))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_incomplete(_cleaned_raw(spark, data_dir)).select("source_pos")


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.duplicate_groups(C.drop_incomplete(_cleaned_raw(spark, data_dir)))


def _curate_and_store(spark: SparkSession, positioned: DataFrame, job: str, extra_sinks: bool = False) -> DataFrame:
    base = run_dir(spark, job)
    catalog_path = f"{base}/catalog"
    io.write_catalog(C.curate(positioned), catalog_path)
    stored = spark.read.parquet(catalog_path)
    if extra_sinks:
        io.export_jsonl(C.catalog_view(stored), f"{base}/serving_jsonl")
        io.write_report(Q.quality_report(C.catalog_view(stored)), f"{base}/quality_report")
    return C.catalog_view(stored)


def curate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped listings to the canonical catalog; writes the catalog, a JSON-lines export and a quality report."""
    return _curate_and_store(spark, raw_positioned(spark, data_dir), "curate_catalog", extra_sinks=True)


def curate_local_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return _curate_and_store(spark, local_positioned(spark, data_dir), "curate_local_layout")


def curate_mixed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _curate_and_store(spark, mixed_positioned(spark, data_dir), "curate_mixed_layouts")


def catalog_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'catalog_parquet_sink')}/catalog"
    io.write_catalog(C.curate(raw_positioned(spark, data_dir)), path)
    return spark.read.parquet(path).select(*CATALOG_COLUMNS, "source_pos", "locality_key")


def serving_jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = raw_catalog(spark, data_dir, "serving_jsonl_export")
    path = f"{run_dir(spark, 'serving_jsonl_export')}/jsonl"
    io.export_jsonl(C.catalog_view(catalog), path)
    return io.read_jsonl_catalog(spark, path)


def catalog_or_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated catalog when it has 10+ rows and 5+ distinct localities, else the seed catalog."""
    catalog = C.catalog_view(raw_catalog(spark, data_dir, "catalog_or_seed"))
    seed = read_table(spark, data_dir, "seed_catalog").select(*CATALOG_COLUMNS)
    return Q.catalog_or_seed(catalog, seed)


def ingest_listing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return io.ingest_snapshot(spark, table_path(data_dir, "listings_raw"), run_dir(spark, "ingest_listing_snapshot"))


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = read_table(spark, data_dir, "listings_local")
    man = io.manifest(spark, snapshot, "listings_local")
    io.write_report(man, f"{run_dir(spark, 'snapshot_manifest')}/manifest")
    return man


# ----------------------------------------------------------------------------------------------- quality


def _raw_quality_input(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "listings_raw")
    return raw.select(
        "name",
        F.col("listed_in_city").alias("location_city"),
        F.col("location").alias("locality"),
        "cuisines",
        digits_number(F.col("rate")).alias("rating"),
        digits_number(F.col("approx_cost_for_two_people")).alias("avg_cost_for_two"),
    )


def quality_report_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    report = Q.quality_report(_raw_quality_input(spark, data_dir))
    path = f"{run_dir(spark, 'quality_report_raw')}/report"
    io.write_report(report, path)
    return spark.read.schema(report.schema).json(path)


def quality_report_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = C.catalog_view(raw_catalog(spark, data_dir, "quality_report_curated"))
    report = Q.quality_report(catalog)
    path = f"{run_dir(spark, 'quality_report_curated')}/report"
    io.write_report(report, path)
    return spark.read.schema(report.schema).json(path)


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "listings_raw").select(
        "name", F.col("listed_in_city").alias("location_city"), "cuisines"
    )
    return df.agg(
        Q.null_rate(df, "name").cast("double").alias("null_rate_name"),
        Q.null_rate(df, "location_city").cast("double").alias("null_rate_location_city"),
        Q.null_rate(df, "cuisines").cast("double").alias("null_rate_cuisines"),
    )


def range_violation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "listings_local").select(
        F.col("rating").cast("double").alias("rating"), F.col("avg_cost_for_two").cast("double").alias("avg_cost_for_two")
    )
    return df.agg(
        Q.invalid_rating_rate(df).cast("double").alias("invalid_rating_rate"),
        Q.invalid_cost_rate(df).cast("double").alias("invalid_cost_rate"),
    )


def duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "listings_raw")
    return Q.duplicate_counts(raw, ("name", "listed_in_city", "location"))


def validate_catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.catalog_record_errors(raw_catalog(spark, data_dir, "validate_catalog_records"))


def record_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.rule_counts(Q.catalog_record_errors(raw_catalog(spark, data_dir, "record_rule_counts")))


def validate_candidate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist rows of the scraped-layout retrieval checked against the candidate record rules."""
    return Q.candidate_record_errors(_raw_shortlist(spark, data_dir, "validate_candidate_records"))


def validate_item_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final recommendation items checked against the response item rules."""
    _, _, stages = _rerank_run(spark, data_dir, "validate_item_records")
    return Q.item_record_errors(stages.items)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dataset_summary(raw_catalog(spark, data_dir, "dataset_summary"))


def list_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.list_localities(raw_catalog(spark, data_dir, "list_localities"), 200)


def approx_distinct_venues_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.approx_venues_per_city(raw_catalog(spark, data_dir, "approx_distinct_venues_per_city"))


def cross_city_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.cross_city_venues(raw_catalog(spark, data_dir, "cross_city_venues"))


def locality_tag_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.locality_tag_supply(raw_catalog(spark, data_dir, "locality_tag_supply"), MATCHING.synonyms)


# ---------------------------------------------------------------------------------------------- requests


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate distinct requests; accepted rows and rejects (with errors) go to separate tables."""
    base = run_dir(spark, "validate_requests")
    checked = materialize(spark, validated_requests(spark, data_dir), "validate_requests", "validated")
    accepted(checked).write.mode("overwrite").parquet(f"{base}/accepted")
    rejected(checked).write.mode("overwrite").parquet(f"{base}/rejected")
    return checked.select(*VALIDATION_COLUMNS)


def request_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.rule_counts(rejected(validated_requests(spark, data_dir)), "error", "requests", key="request_id")


def budget_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(validated_requests(spark, data_dir)).select("request_id", band_expr(MATCHING).alias("band"))


def budget_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = bounds_expr(MATCHING)
    return accepted(validated_requests(spark, data_dir)).select("request_id", lo.alias("budget_min"), hi.alias("budget_max"))


def locality_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory(raw_catalog(spark, data_dir, "locality_inventory"))


def locality_exact_join(spark: SparkSession, data_dir: str) -> DataFrame:
    inv = inventory(raw_catalog(spark, data_dir, "locality_exact_join"))
    return exact_matches(accepted(validated_requests(spark, data_dir)), inv)


def locality_fuzzy_join(spark: SparkSession, data_dir: str) -> DataFrame:
    inv = inventory(raw_catalog(spark, data_dir, "locality_fuzzy_join"))
    return fuzzy_matches(accepted(validated_requests(spark, data_dir)), inv, MATCHING)


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = raw_catalog(spark, data_dir, "normalize_requests")
    return normalized_requests(spark, data_dir, catalog).select(
        "request_id", "locality", "location_match_confidence", "budget", "cuisine", "minimum_rating", "top_k",
        "normalization_confidence",
    )


def read_request_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Request payloads delivered as JSON lines, read into the typed request table."""
    return io.read_requests_jsonl(spark, path)


def read_scenario_document(spark: SparkSession, path: str) -> DataFrame:
    """Named scenarios from one JSON array document, flattened to one request row per scenario."""
    return io.read_scenarios(spark, path)


# ---------------------------------------------------------------------------------------------- matching


def _retrieval_inputs(spark: SparkSession, data_dir: str, job: str, layout: str = "raw") -> tuple[DataFrame, DataFrame]:
    catalog = raw_catalog(spark, data_dir, job) if layout == "raw" else local_catalog(spark, data_dir, job)
    normalized = materialize(spark, normalized_requests(spark, data_dir, catalog), job, "normalized")
    return catalog, normalized


def _match_count(spark: SparkSession, data_dir: str, tier: str) -> DataFrame:
    catalog, normalized = _retrieval_inputs(spark, data_dir, f"match_{tier}")
    return RET.match_counts(normalized, catalog, MATCHING, (tier,)).select("request_id", F.col(f"n_{tier}").alias("match_count"))


def match_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _match_count(spark, data_dir, "strict")


def match_relaxed_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return _match_count(spark, data_dir, "relaxed_budget")


def match_relaxed_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _match_count(spark, data_dir, "relaxed_cuisine")


def match_widened_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    return _match_count(spark, data_dir, "widened_locality")


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, normalized = _retrieval_inputs(spark, data_dir, "score_candidates")
    return RET.scored_pairs(normalized, catalog, "strict", MATCHING).select(
        "request_id", "restaurant_id", "rating_part", "cuisine_match", "budget_fit", "popularity", "score"
    )


def top_k_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, normalized = _retrieval_inputs(spark, data_dir, "top_k_candidates")
    return RET.shortlist(normalized, catalog, MATCHING).select(
        "request_id", "candidate_rank", "restaurant_id", F.col("candidate_score").alias("score"),
        "rating_part", "cuisine_match", "budget_fit", "popularity",
    )


def retrieval_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, normalized = _retrieval_inputs(spark, data_dir, "retrieval_outcome")
    return RET.outcome(normalized, RET.shortlist(normalized, catalog, MATCHING))


SHORTLIST_COLUMNS = (
    "request_id", "candidate_rank", "restaurant_id", "name", "locality", "cuisines", "rating", "avg_cost_for_two",
    "candidate_score", "rating_part", "cuisine_match", "budget_fit", "popularity",
)


def retrieve_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole retrieval from raw tables: rejected requests and per-request outcomes are written aside."""
    job = "retrieve_candidates"
    base = run_dir(spark, job)
    catalog = raw_catalog(spark, data_dir, job)
    checked = materialize(spark, validated_requests(spark, data_dir), job, "validated")
    rejected(checked).write.mode("overwrite").parquet(f"{base}/rejected")
    normalized = materialize(spark, RET.normalize(accepted(checked), catalog, MATCHING), job, "normalized")
    shortlist = materialize(spark, RET.shortlist(normalized, catalog, MATCHING), job, "shortlist")
    RET.outcome(normalized, shortlist).write.mode("overwrite").parquet(f"{base}/outcome")
    return shortlist.select(*SHORTLIST_COLUMNS)


def retrieve_with_relaxation(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, normalized = _retrieval_inputs(spark, data_dir, "retrieve_with_relaxation")
    return RET.relaxed_shortlist(normalized, catalog, MATCHING).select(
        "request_id", "tier", "candidate_rank", "restaurant_id", "candidate_score"
    )


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, normalized = _retrieval_inputs(spark, data_dir, "tier_distribution")
    relaxed = RET.relaxed_shortlist(normalized, catalog, MATCHING)
    return relaxed.groupBy("tier").agg(F.count_distinct("request_id").cast("bigint").alias("requests"))


def unmatched_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, normalized = _retrieval_inputs(spark, data_dir, "unmatched_demand")
    outcome = RET.outcome(normalized, RET.shortlist(normalized, catalog, MATCHING))
    return I.unmatched_demand(normalized, outcome)


def _raw_shortlist(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    catalog, normalized = _retrieval_inputs(spark, data_dir, job)
    return materialize(spark, RET.shortlist(normalized, catalog, MATCHING), job, "shortlist")


def rank_distinct_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = rank_venues(_raw_shortlist(spark, data_dir, "rank_distinct_venues"))
    return ranked.select("request_id", F.col("item_rank").cast("int").alias("item_rank"), "restaurant_id", "fit_score")


def recommendation_items(spark: SparkSession, data_dir: str) -> DataFrame:
    items = shape_items(rank_venues(_raw_shortlist(spark, data_dir, "recommendation_items")), RERANK)
    return items.select(
        "request_id", "item_rank", "restaurant_name", "locality", "cuisine", "rating", "estimated_cost", "fit_score",
        "explanation",
    )


# ------------------------------------------------------------------------------------------------ rerank


def _rerank_run(spark: SparkSession, data_dir: str, job: str, cfg: RerankConfig = RERANK) -> tuple[DataFrame, DataFrame, REC.RerankStages]:
    catalog, normalized = _retrieval_inputs(spark, data_dir, job, layout="local")
    shortlist = materialize(spark, RET.shortlist(normalized, catalog, MATCHING), job, "shortlist")
    replies = R.replies_of_version(read_table(spark, data_dir, "model_replies"), cfg.model_version)
    return normalized, shortlist, REC.rerank(normalized, shortlist, replies, cfg)


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, stages = _rerank_run(spark, data_dir, "route_requests")
    return stages.routes


def route_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, stages = _rerank_run(spark, data_dir, "route_distribution")
    return stages.routes.groupBy("route").agg(F.count(F.lit(1)).cast("bigint").alias("requests"))


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    normalized, shortlist, stages = _rerank_run(spark, data_dir, "build_prompts")
    routed = normalized.join(stages.routes.where(F.col("route") == R.ROUTE_MODEL), "request_id", "left_semi")
    return R.build_prompts(routed, shortlist)


def validate_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, stages = _rerank_run(spark, data_dir, "validate_replies")
    return stages.checked.select("request_id", "valid", "picks")


def unknown_pick_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    _, shortlist, stages = _rerank_run(spark, data_dir, "unknown_pick_ids")
    return R.unknown_pick_ids(stages.checked, shortlist)


def ground_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, stages = _rerank_run(spark, data_dir, "ground_picks")
    # Picks come first among a request's items, so the item's rank is that of the pick.
    return stages.items.where(F.col("origin") == "model").select(
        "request_id", F.col("item_rank").cast("int").alias("pick_rank"), "restaurant_id", "restaurant_name", "locality",
        "explanation", "fit_score",
    )


def backfill_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, stages = _rerank_run(spark, data_dir, "backfill_ranking")
    return stages.items.where(F.col("llm_used")).select(
        "request_id", F.col("item_rank").cast("int").alias("item_rank"), "restaurant_id", "origin"
    )


def rerank_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, stages = _rerank_run(spark, data_dir, "rerank_with_fallback")
    return stages.items.withColumn("item_rank", F.col("item_rank").cast("int"))


RESPONSE_COLUMNS = (
    "request_id", "locality", "location_match_confidence", "budget", "cuisine", "minimum_rating", "top_k",
    "normalization_confidence", "item_count", "fallback_tier", "llm_used", "prompt_version", "model_version",
    "data_version",
)


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """One response per accepted request; writes nested responses, a flat items table and the rejects."""
    job = "recommend"
    base = run_dir(spark, job)
    catalog = local_catalog(spark, data_dir, job)
    checked = materialize(spark, validated_requests(spark, data_dir), job, "validated")
    rejected(checked).write.mode("overwrite").parquet(f"{base}/rejected")
    normalized = materialize(spark, RET.normalize(accepted(checked), catalog, MATCHING), job, "normalized")
    shortlist = materialize(spark, RET.shortlist(normalized, catalog, MATCHING), job, "shortlist")
    replies = R.replies_of_version(read_table(spark, data_dir, "model_replies"), RERANK.model_version)
    # Reranked items are still partitioned by request, so nesting them first saves a shuffle.
    items = REC.rerank(normalized, shortlist, replies, RERANK).items
    responses = materialize(spark, REC.responses(normalized, shortlist, items, RERANK), job, "responses")
    REC.flat_items(responses).write.parquet(f"{base}/items")
    return responses.select(*RESPONSE_COLUMNS)


def reply_validity_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, stages = _rerank_run(spark, data_dir, "reply_validity_rate")
    routed = stages.routes.where(F.col("route") == R.ROUTE_MODEL).select("request_id")
    per = routed.join(stages.checked.select("request_id", "valid"), "request_id", "left")
    return per.agg(
        F.count(F.lit(1)).cast("bigint").alias("routed"),
        F.count("valid").cast("bigint").alias("replied"),
        F.count_if(F.coalesce(F.col("valid"), F.lit(False))).cast("bigint").alias("valid"),
    ).select(
        "routed", "replied", "valid",
        (F.col("valid") / F.greatest(F.col("routed"), F.lit(1))).cast("double").alias("validity_rate"),
        ((F.col("valid") / F.greatest(F.col("routed"), F.lit(1))) >= F.lit(0.95)).alias("meets_target"),
    )


def reply_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid replies to model-routed requests, counted by the first rule they break."""
    normalized, shortlist, stages = _rerank_run(spark, data_dir, "reply_failure_reasons")
    routed = stages.routes.where(F.col("route") == R.ROUTE_MODEL).select("request_id")
    replies = R.replies_of_version(read_table(spark, data_dir, "model_replies"), RERANK.model_version)
    failures = R.reply_failures(replies.join(routed, "request_id", "left_semi"), stages.arrays, RERANK)
    return failures.groupBy("reason").agg(F.count(F.lit(1)).cast("bigint").alias("replies"))


def picks_outside_shortlist_count(spark: SparkSession, data_dir: str) -> DataFrame:
    _, shortlist, stages = _rerank_run(spark, data_dir, "picks_outside_shortlist_count")
    unknown = R.unknown_pick_ids(stages.checked, shortlist)
    return unknown.agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"), F.count_distinct("request_id").cast("bigint").alias("requests")
    )


def venue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, stages = _rerank_run(spark, data_dir, "venue_exposure")
    return I.venue_exposure(stages.items)


# -------------------------------------------------------------------------------------------- evaluation


def scenario_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scenario through validation, retrieval and the deterministic ranking; invalid ones are errors."""
    from forkcast.plans.evaluation import evaluate_scenarios

    catalog = raw_catalog(spark, data_dir, "scenario_results")
    scenarios = read_table(spark, data_dir, "scenarios").select("name", "payload.*")
    return evaluate_scenarios(scenarios, catalog, MATCHING)


def offline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario results, plus an evaluation report (totals, coverage, per-scenario results) written as JSON."""
    from forkcast.plans.evaluation import evaluation_report

    results = materialize(spark, scenario_results(spark, data_dir), "offline_evaluation", "results")
    io.write_report(evaluation_report(results), f"{run_dir(spark, 'offline_evaluation')}/report")
    return results


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from forkcast.plans.evaluation import coverage

    return coverage(scenario_results(spark, data_dir))


# ----------------------------------------------------------------------------------------------- metrics


def request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return MET.request_counters(MET.handled_requests(read_table(spark, data_dir, "request_log")))


def success_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return MET.success_rate_daily(MET.handled_requests(read_table(spark, data_dir, "request_log")))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return MET.latency_quantiles(MET.handled_requests(read_table(spark, data_dir, "request_log")))


def acceptance_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return MET.acceptance_rate_daily(read_table(spark, data_dir, "feedback"))


def feedback_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every feedback row to a CSV log and read the log back."""
    log_dir = f"{run_dir(spark, 'feedback_append')}/feedback_log"
    io.append_feedback(read_table(spark, data_dir, "feedback"), log_dir)
    return io.read_feedback_log(spark, log_dir)
