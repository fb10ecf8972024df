"""A store of model replies by prompt and model version, so that no prompt is paid for twice.

The store is a Parquet table that runs append to. A prompt is known by its SHA-256. Failed calls are recorded with their
error and tried again in the next run; answered ones are never sent again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators.rerank import batch_complete
from forkcast.sources.io import path_exists

STORE_SCHEMA = "prompt_key string, model_version string, reply string, error string, replied_at timestamp"


def stored_replies(spark: SparkSession, store: str, model_version: str) -> DataFrame:
    """One row per prompt that was sent to this model version: its first reply, or if it has none its last error."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], STORE_SCHEMA)
    sent = spark.read.schema(STORE_SCHEMA).parquet(store).where(F.col("model_version") == model_version)
    answer = F.min(F.when(F.col("reply").isNotNull(), F.struct("replied_at", "reply")))
    failure = F.max(F.when(F.col("reply").isNull(), F.struct("replied_at", "error")))
    best = sent.groupBy("prompt_key", "model_version").agg(answer.alias("answer"), failure.alias("failure"))
    return best.select(
        "prompt_key", "model_version", "answer.reply",
        F.when(F.col("answer").isNull(), F.col("failure.error")).alias("error"),
        F.coalesce("answer.replied_at", "failure.replied_at").alias("replied_at"),
    )


def complete_with_store(
    prompts: DataFrame,
    store: str,
    client_factory: Callable[[], Callable[[str], str]],
    model_version: str,
    concurrent_tasks: int = 64,
) -> DataFrame:
    """The reply or error of every row of ``prompts`` (request_id, prompt), asking the model only what the store lacks.

    Equal prompts are sent once. At most ``concurrent_tasks`` tasks call the model at the same time. Returns
    request_id, model_version, reply, error and replied_at, read back from the store.
    """
    spark = prompts.sparkSession
    keyed = prompts.select("request_id", "prompt", F.sha2("prompt", 256).alias("prompt_key"))
    answered = stored_replies(spark, store, model_version).where("reply is not null")
    missing = keyed.select("prompt_key", "prompt").dropDuplicates(["prompt_key"]).join(answered, "prompt_key", "left_anti")
    replies = batch_complete(missing.repartition(concurrent_tasks, "prompt_key"), client_factory, model_version, key="prompt_key")
    replies.write.mode("append").parquet(store)
    return keyed.select("request_id", "prompt_key").join(stored_replies(spark, store, model_version), "prompt_key").drop("prompt_key")
