"""What diners say about the recommendations they were given: acceptance by outcome and by diner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.text import key_text

ACCEPTANCE_TARGET = 0.70
DECLINE_REASONS = {"too_expensive": "too expensive", "wrong_cuisine": "wrong cuisine", "far_away": "far away"}


def judgements(set_feedback: DataFrame) -> DataFrame:
    """Per request its latest judgement (``helpful``, ``reason_tag``): ties go to the highest feedback_id, rows without
    an opinion don't count, and repeated rows change nothing."""
    latest = F.max(F.struct("given_at", "feedback_id", "helpful", "reason_tag"))
    judged = set_feedback.where("helpful is not null").groupBy("request_id").agg(latest.alias("latest"))
    return judged.select("request_id", "latest.helpful", "latest.reason_tag")


def _acceptance() -> list[Column]:
    rated, helpful = F.count("helpful"), F.count_if("helpful")
    return [rated.alias("rated"), helpful.alias("helpful"), F.try_divide(helpful, rated).alias("acceptance_rate")]


def acceptance_by_outcome(requests: DataFrame, items: DataFrame, judged: DataFrame) -> DataFrame:
    """Per outcome ('model', 'fallback' or 'empty') of ``requests``: how many were judged and accepted, and why not.

    ``items`` are the final recommendations with ``llm_used``; a request without any counts as empty.
    """
    used = items.groupBy("request_id").agg(F.max("llm_used").alias("llm_used"))
    outcome = F.when(F.col("llm_used"), "model").when(~F.col("llm_used"), "fallback").otherwise("empty")
    rows = requests.select("request_id").join(used, "request_id", "left").join(judged, "request_id", "left")
    declined = [F.count_if(~F.col("helpful") & (key_text(F.col("reason_tag")) == tag)).alias(c) for c, tag in DECLINE_REASONS.items()]
    result = rows.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("requests"), *_acceptance(), *declined)
    meets = (F.col("acceptance_rate") >= ACCEPTANCE_TARGET).alias("meets_target")
    return result.select("outcome", "requests", "rated", "helpful", "acceptance_rate", meets, *DECLINE_REASONS)


def acceptance_by_diner(requests: DataFrame, sessions: DataFrame, judged: DataFrame) -> DataFrame:
    """Per user with any of ``requests``: requests, sessions, whether they came back, and how often they accepted."""
    owned = requests.select("request_id").join(sessions, "request_id").join(judged, "request_id", "left")
    result = owned.groupBy("user_id").agg(F.count("*").alias("requests"), F.count_distinct("session_id").alias("sessions"), *_acceptance())
    repeat = (F.col("sessions") > 1).alias("repeat_diner")
    return result.select("user_id", "requests", "sessions", repeat, "rated", "helpful", "acceptance_rate")
