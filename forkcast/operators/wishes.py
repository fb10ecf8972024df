"""Ranking shortlists by what the venues' reviews say about the free-text wishes of a request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_words(text: Column) -> Column:
    """The different words of a text: runs of Unicode letters and digits, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), 1), F.lower))


def rank_by_wishes(requests: DataFrame, shortlist: DataFrame, reviews: DataFrame) -> DataFrame:
    """Shortlists of the ``requests`` with a word in ``additional_preferences``, ordered by ``wish_match``.

    That is the share of the request's words which the venue's ``reviews`` (source_pos, reviews) have too; ties keep the
    order of ``candidate_rank``. Each shortlist is ranked whole.

    Reviews are long, so only words that any request asks for leave them, and only those of shortlisted venues.
    """
    wishes = requests.select("request_id", distinct_words(F.col("additional_preferences")).alias("words")).where(F.size("words") > 0)
    candidates = shortlist.select("request_id", "restaurant_id", "source_pos", "candidate_rank").join(wishes, "request_id")
    asked = wishes.select(F.explode("words").alias("word")).distinct()
    venues = reviews.join(candidates.select("source_pos").distinct(), "source_pos", "left_semi")
    said = venues.select("source_pos", F.explode(distinct_words(F.col("reviews"))).alias("word")).join(asked, "word", "left_semi")
    wanted = candidates.select("request_id", "source_pos", F.explode("words").alias("word"))
    met = wanted.join(said, ["source_pos", "word"]).groupBy("request_id", "source_pos").agg(F.count("*").alias("met"))
    matched = candidates.join(met, ["request_id", "source_pos"], "left").select(
        "request_id", "restaurant_id", "candidate_rank", (F.coalesce("met", F.lit(0)) / F.size("words")).alias("wish_match")
    )
    order = Window.partitionBy("request_id").orderBy(F.desc("wish_match"), "candidate_rank")
    return matched.select("request_id", F.row_number().over(order).alias("wish_rank"), "restaurant_id", "candidate_rank", "wish_match")
