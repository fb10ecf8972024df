"""Model reranking of shortlists: routing, prompts, batch completion, reply checks and merging.

The model is any caller-supplied function ``complete(prompt) -> reply text``. Replies are validated with
Spark's JSON variant functions, so the checks run in the JVM; a bad reply only voids its own request, which
then falls back to the deterministic ranking.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast.config import RerankConfig
from forkcast.functions.text import strip_ws
from forkcast.operators.ranking import first_of_each_venue, recommendation_items

ROUTE_EMPTY, ROUTE_DETERMINISTIC, ROUTE_MODEL = "empty", "deterministic", "model"

REPLY_FIELDS = [
    T.StructField("model_version", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("replied_at", T.TimestampType()),
]


def candidate_counts(requests: DataFrame, shortlist: DataFrame) -> DataFrame:
    """Per request (empty shortlists included), the number of shortlist rows."""
    counts = shortlist.groupBy("request_id").agg(F.count(F.lit(1)).alias("candidate_count"))
    return requests.select("request_id").join(counts, "request_id", "left").select(
        "request_id", F.coalesce(F.col("candidate_count"), F.lit(0)).cast("bigint").alias("candidate_count")
    )


def route(counts: DataFrame, cfg: RerankConfig = RerankConfig()) -> DataFrame:
    """empty for no candidates, deterministic above the model limit, model otherwise (the limit included)."""
    n = F.col("candidate_count")
    return counts.withColumn(
        "route",
        F.when(n == 0, F.lit(ROUTE_EMPTY)).when(n > cfg.max_model_candidates, F.lit(ROUTE_DETERMINISTIC)).otherwise(F.lit(ROUTE_MODEL)),
    )


def shortlist_arrays(shortlist: DataFrame) -> DataFrame:
    """Per request: the shortlist as an ordered array of prompt entries, and the ids in rank order."""
    entry = F.struct(
        F.col("candidate_rank"),
        F.struct(
            "restaurant_id", "name", "cuisines", "rating", "avg_cost_for_two", "candidate_score"
        ).alias("entry"),
    )
    grouped = shortlist.groupBy("request_id").agg(F.array_sort(F.collect_list(entry)).alias("_ranked"))
    return grouped.select(
        "request_id",
        F.transform("_ranked", lambda x: x["entry"]).alias("candidates"),
        F.transform("_ranked", lambda x: x["entry"]["restaurant_id"]).alias("candidate_ids"),
    )


def shortlist_ids(shortlist: DataFrame) -> DataFrame:
    """Per request, the ids of its shortlist (``candidate_ids``), which is all that checking a reply needs."""
    return shortlist.groupBy("request_id").agg(F.collect_set("restaurant_id").alias("candidate_ids"))


def prompt_text(request_json: Column, candidates_json: Column, top_k: Column) -> Column:
    """The ranking prompt: rules, reply schema, the pick limit, the request and the shortlist."""
    return F.concat(
        F.lit("You rank restaurants for one diner. Choose only from the restaurant_id values listed under Candidates.\n"),
        F.lit('Reply with one JSON object and nothing else, shaped as {"recommendations": [{"restaurant_id": "<id>", '
              '"explanation": "<why it fits>", "fit_score": <integer 0-100>}]}.\n'),
        F.lit("Give at most "), top_k.cast("string"), F.lit(" recommendations, best first.\n"),
        F.lit("Request: "), request_json, F.lit("\n"),
        F.lit("Candidates: "), candidates_json,
    )


def build_prompts(requests: DataFrame, shortlist: DataFrame) -> DataFrame:
    """One prompt per request in ``requests`` (normalized, already routed to the model)."""
    arrays = shortlist_arrays(shortlist)
    opts = {"ignoreNullFields": "false"}
    request_json = F.to_json(
        F.struct(
            F.col("locality").alias("location"),
            F.col("budget"),
            F.col("cuisine"),
            F.col("minimum_rating"),
            F.col("additional_preferences"),
            F.col("top_k"),
        ),
        opts,
    )
    joined = requests.join(arrays, "request_id")
    return joined.select(
        "request_id",
        prompt_text(request_json, F.to_json(F.col("candidates"), opts), F.col("top_k")).alias("prompt"),
        "candidate_ids",
    )


def batch_complete(
    prompts: DataFrame,
    client_factory: Callable[[], Callable[[str], str]],
    model_version: str,
    key: str = "request_id",
) -> DataFrame:
    """Send each prompt to the model; one client per task, a failure only affects its own row.

    Replies carry the column ``key`` of their prompt.

    If a client cannot be created, its task's rows all say why and have no reply.

    Replies should be written to a table before use: tasks can be retried, and a model need not answer the
    same prompt twice in the same way.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        try:
            complete = client_factory()
        except Exception as exc:
            reason = exc

            def complete(prompt: str) -> str:
                raise reason

        for batch in batches:
            replies, errors, stamps = [], [], []
            for prompt in batch["prompt"]:
                try:
                    replies.append(complete(prompt))
                    errors.append(None)
                except Exception as exc:
                    replies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
                stamps.append(datetime.now(timezone.utc))
            yield pd.DataFrame(
                {
                    key: batch[key],
                    "model_version": model_version,
                    "reply": replies,
                    "error": errors,
                    "replied_at": pd.to_datetime(stamps, utc=True),
                }
            )

    schema = T.StructType([T.StructField(key, prompts.schema[key].dataType), *REPLY_FIELDS])
    return prompts.select(key, "prompt").mapInPandas(run, schema)


def replies_of_version(model_replies: DataFrame, model_version: str) -> DataFrame:
    """One reply per request for one model version (rows repeated for the same key are copies)."""
    return model_replies.where(F.col("model_version") == F.lit(model_version)).dropDuplicates(["request_id", "model_version"])


def _one_object_picks(wrapped: Column) -> Column:
    """From ``[reply]`` parsed as a variant: the recommendations array when the array holds exactly one
    JSON object whose recommendations field is an array; null otherwise."""
    outer = F.try_variant_get(wrapped, "$", "array<variant>")
    one_object = (F.size(outer) == 1) & F.schema_of_variant(F.get(outer, 0)).startswith("OBJECT")
    return F.when(one_object, F.try_variant_get(wrapped, "$[0].recommendations", "array<variant>"))


def _pick_fields(item: Column) -> Column:
    """One pick as a struct of checked fields: the id when it is a JSON string, the explanation when it is
    a string, the fit score when it is a whole number (a JSON number without fraction, or integer text)."""
    kind_id = F.schema_of_variant(F.try_variant_get(item, "$.restaurant_id", "variant"))
    kind_exp = F.schema_of_variant(F.try_variant_get(item, "$.explanation", "variant"))
    kind_fit = F.schema_of_variant(F.try_variant_get(item, "$.fit_score", "variant"))
    as_double = F.try_variant_get(item, "$.fit_score", "double")
    text = F.try_variant_get(item, "$.fit_score", "string")
    numeric = kind_fit.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|FLOAT|DOUBLE)$")
    whole_number = F.when(numeric & (as_double == F.floor(as_double)), as_double)
    whole_text = F.when((kind_fit == F.lit("STRING")) & text.rlike(r"(?U)^\s*[+-]?[0-9]+\s*$"), strip_ws(text).try_cast("double"))
    return F.struct(
        F.schema_of_variant(item).startswith("OBJECT").alias("is_object"),
        F.when(kind_id == F.lit("STRING"), F.try_variant_get(item, "$.restaurant_id", "string")).alias("restaurant_id"),
        F.when(kind_exp == F.lit("STRING"), F.try_variant_get(item, "$.explanation", "string")).alias("explanation"),
        F.coalesce(whole_number, whole_text).alias("fit"),
    )


def _pick_ok(p: Column, cfg: RerankConfig) -> Column:
    """Shape and bounds of one extracted pick (membership in the shortlist is checked separately)."""
    return F.coalesce(
        p["is_object"]
        & p["restaurant_id"].isNotNull()
        & (F.length(p["explanation"]) >= cfg.min_explanation_chars)
        & (p["fit"] >= 0)
        & (p["fit"] <= 100),
        F.lit(False),
    )


def read_picks(replies: DataFrame, cfg: RerankConfig = RerankConfig()) -> DataFrame:
    """Add the extracted ``_picks`` array and ``shape_ok``: one object with an array of well-formed picks.

    The text is parsed once, wrapped in brackets so that trailing text or a second value fails to parse,
    and each pick's fields are extracted once; the checks then read plain struct fields.
    """
    parsed = replies.withColumn("_wrapped", F.try_parse_json(F.concat(F.lit("["), F.col("reply"), F.lit("]"))))
    raw = parsed.withColumn("_raw_picks", _one_object_picks(F.col("_wrapped"))).drop("_wrapped")
    picks = raw.withColumn("_picks", F.transform("_raw_picks", _pick_fields)).drop("_raw_picks")
    shape_ok = F.coalesce(F.col("_picks").isNotNull() & F.forall("_picks", lambda p: _pick_ok(p, cfg)), F.lit(False))
    return picks.withColumn("shape_ok", shape_ok)


def check_replies(replies: DataFrame, arrays: DataFrame, cfg: RerankConfig = RerankConfig()) -> DataFrame:
    """Per reply: ``shape_ok`` and ``_picks`` (see ``read_picks``), ``valid`` (shape and only shortlist ids) and
    ``picks`` (count when valid)."""
    picks = read_picks(replies.join(arrays.select("request_id", "candidate_ids"), "request_id"), cfg)
    known = F.coalesce(
        F.forall("_picks", lambda p: F.array_contains(F.col("candidate_ids"), p["restaurant_id"])), F.lit(False)
    )
    out = picks.withColumn("valid", F.col("shape_ok") & known)
    return out.withColumn("picks", F.when(F.col("valid"), F.size("_picks").cast("int")))


def reply_failures(replies: DataFrame, arrays: DataFrame, cfg: RerankConfig = RerankConfig()) -> DataFrame:
    """Per invalid reply, the first rule it breaks: no_reply, not_one_json_object, no_recommendations_array,
    bad_pick (a pick that is not an object, or lacks a string id, an explanation of enough characters or a
    whole fit score in 0..100) or unknown_id (a pick outside the shortlist)."""
    checked = check_replies(replies, arrays, cfg)
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("reply"), F.lit("]")))
    outer = F.try_variant_get(wrapped, "$", "array<variant>")
    one_object = F.coalesce((F.size(outer) == 1) & F.schema_of_variant(F.get(outer, 0)).startswith("OBJECT"), F.lit(False))
    reason = (
        F.when(F.col("reply").isNull(), F.lit("no_reply"))
        .when(~one_object, F.lit("not_one_json_object"))
        .when(F.col("_picks").isNull(), F.lit("no_recommendations_array"))
        .when(~F.col("shape_ok"), F.lit("bad_pick"))
        .otherwise(F.lit("unknown_id"))
    )
    return checked.where(~F.col("valid")).select("request_id", reason.alias("reason"))


def exploded_picks(checked: DataFrame) -> DataFrame:
    """One row per pick of well-formed replies: position (0-based), id, explanation and fit."""
    return checked.where(F.col("shape_ok")).select(
        "request_id", F.posexplode("_picks").alias("pick_pos", "_pick")
    ).select(
        "request_id",
        "pick_pos",
        F.col("_pick.restaurant_id").alias("restaurant_id"),
        F.col("_pick.explanation").alias("explanation"),
        F.col("_pick.fit").cast("int").alias("fit_score"),
    )


def unknown_pick_ids(checked: DataFrame, shortlist: DataFrame) -> DataFrame:
    """(request, id) pairs named by a well-formed reply but absent from the request's shortlist."""
    picks = exploded_picks(checked).select("request_id", "restaurant_id")
    return picks.join(shortlist.select("request_id", "restaurant_id"), ["request_id", "restaurant_id"], "left_anti").distinct()


def ground_picks(checked: DataFrame, shortlist: DataFrame) -> DataFrame:
    """All shortlist rows, with the place, explanation and fit score that a valid reply's first top_k picks give them.

    ``pick_pos`` is null where the reply doesn't pick the row, ``llm_used`` tells whether the request has a valid reply. The
    shortlist is shuffled once, by request_id, and stays partitioned that way for the steps that follow.
    """
    replies = checked.where(F.col("valid")).select("request_id", "_picks")
    rows = shortlist.repartition("request_id").join(replies, "request_id", "left")
    # If a shortlist repeats an id, the last candidate supplies the facts.
    last = Window.partitionBy("request_id", "restaurant_id").orderBy(F.col("candidate_rank").desc())
    ids = F.transform(F.slice("_picks", F.lit(1), F.col("top_k")), lambda p: p["restaurant_id"])
    place = F.nullif(F.array_position(ids, F.col("restaurant_id")), F.lit(0))
    placed = rows.withColumn("pick_pos", F.when(F.row_number().over(last) == 1, place - 1).cast("int"))
    pick = F.get("_picks", F.col("pick_pos"))
    return placed.select(
        *shortlist.columns, "pick_pos", pick["explanation"].alias("pick_explanation"), pick["fit"].cast("int").alias("pick_fit_score"),
        F.col("_picks").isNotNull().alias("llm_used"),
    )


def backfill(grounded: DataFrame, cfg: RerankConfig = RerankConfig()) -> DataFrame:
    """Items of each request: its picks first, in the reply's order, then the deterministic ranking's new venues, up to top_k.

    A request without a valid reply has no picks, so this is its deterministic ranking.
    """
    ranked = first_of_each_venue(grounded, F.col("pick_pos").asc_nulls_last(), F.col("candidate_rank"))
    picked = F.col("pick_pos").isNotNull()
    explained = ranked.withColumn("fit_score", F.when(picked, F.col("pick_fit_score")).otherwise(F.col("fit_score")))
    return recommendation_items(explained, cfg, "pick_explanation", "pick_pos", "llm_used").withColumns({
        "explanation": F.when(picked, F.col("pick_explanation")).otherwise(F.col("explanation")),
        "origin": F.when(picked, F.lit("model")).otherwise(F.lit("fallback")),
    }).drop("pick_explanation", "pick_pos")
