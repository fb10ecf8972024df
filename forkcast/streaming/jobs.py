"""Structured Streaming jobs: requests, the request log and feedback processed as they arrive.

Delivery guarantees come from two pieces:

* the file source and any state (request and log-id de-duplication) are checkpointed, so a restarted query
  resumes after the last committed micro-batch and never sees a file twice;
* every sink writes one folder per micro-batch (``batch_id=<n>``) in overwrite mode, so replaying a batch
  after a failure replaces its own output instead of appending a second copy.

Ranking windows are not allowed on streaming DataFrames, so recommendation runs the batch plan on each
micro-batch inside ``foreachBatch``.

De-duplication state holds one key per distinct request or log id. Late rows must still count, so no
watermark can drop that state; for long-running streams use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass`` set to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``), which keeps it on disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forkcast.config import MatchingConfig, RerankConfig
from forkcast.operators import metrics as MET
from forkcast.operators.locality import inventory
from forkcast.operators.requests import accepted, rejected, validate
from forkcast.plans import recommend as REC
from forkcast.plans import retrieval as RET
from forkcast.session import cut_lineage
from forkcast.sources import io

VALIDATION_COLUMNS = ("request_id", "accepted", "errors", "budget_label", "budget_amount", "top_k")


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A Parquet folder read as a stream, ``files_per_batch`` new files per micro-batch, in arrival order."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint_dir).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def validate_requests_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    schema: T.StructType = io.REQUEST_SCHEMA,
    cfg: MatchingConfig = MatchingConfig(),
    available_now: bool = True,
) -> StreamingQuery:
    """Validate arriving requests once per request_id; accepted rows to ``out_dir/accepted``, rejects to the
    quarantine ``out_dir/rejected``. Resends are dropped by checkpointed de-duplication state, so a resend in
    a later micro-batch or after a restart is not validated twice."""
    stream = read_stream(spark, source_dir, schema).dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate(batch, cfg).persist()
        accepted(checked).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/accepted", batch_id))
        rejected(checked).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/rejected", batch_id))
        checked.unpersist()

    return _start(stream, handle, checkpoint_dir, available_now, "validate_requests_stream")


def read_validated(spark: SparkSession, out_dir: str) -> DataFrame:
    """All validated requests written so far, accepted and quarantined."""
    parts = [spark.read.parquet(f"{out_dir}/{kind}") for kind in ("accepted", "rejected")]
    return parts[0].unionByName(parts[1]).select(*VALIDATION_COLUMNS)


def recommend_stream(
    spark: SparkSession,
    source_dir: str,
    catalog: DataFrame,
    replies: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    schema: T.StructType = io.REQUEST_SCHEMA,
    matching: MatchingConfig = MatchingConfig(),
    rerank: RerankConfig = RerankConfig(),
    data_version: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer arriving requests exactly once each: responses, flat items and rejects per micro-batch.

    ``catalog`` (curated, with source_pos and locality_key) and ``replies`` (one model version) are static
    tables joined to every micro-batch.
    """
    stream = read_stream(spark, source_dir, schema).dropDuplicates(["request_id"])
    # The same for every micro-batch, so computed before the first.
    localities = cut_lineage(inventory(catalog))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def stage(df: DataFrame, name: str) -> DataFrame:
            # Each intermediate is written to this batch's work folder and read back: later steps plan
            # over a plain scan, and a replayed batch overwrites its own folders.
            path = _batch_path(f"{out_dir}/_work/{name}", batch_id)
            df.write.mode("overwrite").parquet(path)
            return session.read.parquet(path)

        checked = stage(validate(batch, matching), "validated")
        rejected(checked).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/rejected", batch_id))
        normalized = stage(RET.normalize(accepted(checked), catalog, matching, localities), "normalized")
        shortlist = stage(RET.shortlist(normalized, catalog, matching), "shortlist")
        items = REC.rerank(normalized, shortlist, replies, rerank).items
        answered = _batch_path(f"{out_dir}/responses", batch_id)
        REC.responses(normalized, shortlist, items, rerank, data_version).write.mode("overwrite").parquet(answered)
        REC.flat_items(session.read.parquet(answered)).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/items", batch_id))

    return _start(stream, handle, checkpoint_dir, available_now, "recommend_stream")


def read_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/responses").drop("batch_id")


def request_metrics_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    available_now: bool = True,
) -> StreamingQuery:
    """Running request counters over the log: each log_id counted once (checkpointed state), late rows
    included. Each micro-batch writes the complete counters to its own folder; the latest one is current."""
    log = read_stream(spark, source_dir, schema)
    handled = log.where(
        (F.col("endpoint") == F.lit(MET.RECOMMEND_ENDPOINT)) & (F.col("status_code") != F.lit(MET.VALIDATION_STATUS))
    ).dropDuplicates(["log_id"])
    counters = handled.agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("status_code") == F.lit(MET.SUCCESS_STATUS)).alias("successful_requests"),
        F.count_if(F.col("status_code") != F.lit(MET.SUCCESS_STATUS)).alias("failed_requests"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))

    writer = (
        counters.writeStream.queryName("request_metrics_stream")
        .outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handle)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_latest_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counters written by the most recent micro-batch."""
    all_batches = spark.read.parquet(out_dir)
    latest = all_batches.select(F.max("batch_id")).scalar()
    return all_batches.where(F.col("batch_id") == latest).select(
        *[F.col(c).cast("bigint").alias(c) for c in ("total_requests", "successful_requests", "failed_requests")]
    )


def feedback_append_stream(
    spark: SparkSession,
    source_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    schema: T.StructType = io.FEEDBACK_SCHEMA,
    available_now: bool = True,
) -> StreamingQuery:
    """Append arriving feedback to the CSV log, one folder per micro-batch (replays replace their own folder)."""
    stream = read_stream(spark, source_dir, schema).select("timestamp_utc", "helpful", "reason")

    def handle(batch: DataFrame, batch_id: int) -> None:
        io.append_feedback(batch, log_dir, _batch_path("", batch_id).strip("/"))

    return _start(stream, handle, checkpoint_dir, available_now, "feedback_append_stream")


def read_feedback_stream_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return io.read_feedback_log(spark, f"{log_dir}/batch_id=*")
