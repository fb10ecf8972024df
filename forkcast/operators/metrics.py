"""Service metrics from the request log and user feedback: counters, daily rates and latency quantiles.

Log rows shipped twice share a log_id and are whole-row copies, so counting distinct log_ids is exact.
Daily figures group by the UTC date of each row's own timestamp, so late rows land on their own day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECOMMEND_ENDPOINT = "/recommendations"
VALIDATION_STATUS = 422
SUCCESS_STATUS = 200


def handled_requests(log: DataFrame, endpoint: str = RECOMMEND_ENDPOINT) -> DataFrame:
    """Log rows that count as handled recommendation requests: one per log_id, validation failures excluded."""
    return (
        log.where((F.col("endpoint") == F.lit(endpoint)) & (F.col("status_code") != F.lit(VALIDATION_STATUS)))
        .dropDuplicates(["log_id"])
    )


def _counter_columns() -> list:
    ok = F.col("status_code") == F.lit(SUCCESS_STATUS)
    return [
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(ok).alias("successful_requests"),
        F.count_if(~ok).alias("failed_requests"),
    ]


def request_counters(handled: DataFrame) -> DataFrame:
    """total, successful (status 200; an empty result is a success) and failed requests."""
    return handled.agg(*_counter_columns()).select(
        *[F.col(c).cast("bigint").alias(c) for c in ("total_requests", "successful_requests", "failed_requests")]
    )


def _utc_date(column: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86400).cast("int"))


def success_rate_daily(handled: DataFrame) -> DataFrame:
    daily = handled.groupBy(_utc_date("logged_at").alias("day")).agg(*_counter_columns())
    return daily.select(
        "day",
        *[F.col(c).cast("bigint").alias(c) for c in ("total_requests", "successful_requests", "failed_requests")],
        (F.col("successful_requests") / F.col("total_requests")).alias("success_rate"),
    )


def latency_quantiles(handled: DataFrame, target_ms: float = 3000.0, accuracy: int = 10000) -> DataFrame:
    """Per day: sample count and approximate median and 95th percentile (relative rank error 1/accuracy)."""
    timed = handled.where(F.col("latency_ms").isNotNull())
    daily = timed.groupBy(_utc_date("logged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("latency_ms", [0.5, 0.95], accuracy).alias("_q"),
    )
    return daily.select(
        "day",
        F.col("samples").cast("bigint").alias("samples"),
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p95_ms"),
        (F.col("_q")[1] <= F.lit(target_ms)).alias("meets_target"),
    )


def acceptance_rate_daily(feedback: DataFrame) -> DataFrame:
    """Per day: submissions, rated (helpful not null), helpful, and helpful / rated (null when none rated)."""
    daily = feedback.groupBy(_utc_date("timestamp_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count("helpful").alias("rated"),
        F.count_if(F.col("helpful")).alias("helpful"),
    )
    return daily.select(
        "day",
        F.col("submissions").cast("bigint").alias("submissions"),
        F.col("rated").cast("bigint").alias("rated"),
        F.col("helpful").cast("bigint").alias("helpful"),
        F.when(F.col("rated") > 0, F.col("helpful") / F.col("rated")).alias("acceptance_rate"),
    )


# Reference SQL (DuckDB dialect, tables as views under their own names) stating the counters exactly.
HANDLED_REQUESTS_SQL = """
    SELECT DISTINCT ON (log_id) *
    FROM request_log
    WHERE endpoint = '/recommendations' AND status_code <> 422
"""

REQUEST_COUNTERS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_requests,
       CAST(count(*) FILTER (WHERE status_code = 200) AS BIGINT) AS successful_requests,
       CAST(count(*) FILTER (WHERE status_code <> 200) AS BIGINT) AS failed_requests
FROM ({HANDLED_REQUESTS_SQL}) h
"""

SUCCESS_RATE_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS total_requests,
       CAST(count(*) FILTER (WHERE status_code = 200) AS BIGINT) AS successful_requests,
       CAST(count(*) FILTER (WHERE status_code <> 200) AS BIGINT) AS failed_requests,
       CAST(count(*) FILTER (WHERE status_code = 200) AS DOUBLE) / count(*) AS success_rate
FROM ({HANDLED_REQUESTS_SQL}) h
GROUP BY 1
"""

ACCEPTANCE_RATE_DAILY_SQL = """
SELECT CAST(timezone('UTC', timestamp_utc) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS submissions,
       CAST(count(helpful) AS BIGINT) AS rated,
       CAST(count(*) FILTER (WHERE helpful) AS BIGINT) AS helpful,
       CASE WHEN count(helpful) > 0
            THEN CAST(count(*) FILTER (WHERE helpful) AS DOUBLE) / count(helpful) END AS acceptance_rate
FROM feedback
GROUP BY 1
"""
