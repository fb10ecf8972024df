"""Sources and sinks: raw snapshots and manifests, the curated catalog, JSON-lines export, JSON reports,
the feedback CSV log and JSON request payloads.

Writers produce directories of part files (the distributed form of one file). Each writer takes its
destination from the caller; overwriting a destination is the documented meaning of ``mode='overwrite'``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast.operators.curation import CATALOG_SCHEMA

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("location", T.StringType()),
        T.StructField("budget", T.StringType()),
        T.StructField("cuisine", T.StringType()),
        T.StructField("minimum_rating", T.DoubleType()),
        T.StructField("additional_preferences", T.StringType()),
        T.StructField("top_k", T.IntegerType()),
    ]
)

PAYLOAD_SCHEMA = T.StructType([f for f in REQUEST_SCHEMA.fields if f.name not in ("request_id", "received_at")])

SCENARIO_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("payload", PAYLOAD_SCHEMA)]
)

FEEDBACK_SCHEMA = T.StructType(
    [
        T.StructField("timestamp_utc", T.TimestampType()),
        T.StructField("helpful", T.BooleanType()),
        T.StructField("reason", T.StringType()),
    ]
)

# CSV options that keep free text intact: every value quoted with quotes doubled inside, no backslash
# escapes, no trimming, multi-line values allowed; '' is written as "" and null as the unquoted marker \N,
# so the two stay apart; timestamps keep microseconds and an explicit UTC offset.
CSV_NULL = "\\N"
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": CSV_NULL,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
# Spark skips files whose names begin with an underscore; in a listing this one comes before the part files.
CSV_HEADER_FILE = "_header.csv"
CSV_READ_OPTIONS = dict(CSV_OPTIONS, multiLine="true", mode="FAILFAST", emptyValue="")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def manifest(
    spark: SparkSession,
    df: DataFrame,
    dataset_id: str,
    split: str = "train",
    source_mode: str = "local",
    landed_at: datetime | None = None,
) -> DataFrame:
    """One manifest row: source, split, landing time, row count and column names exactly as spelled."""
    stamp = landed_at or datetime.now(timezone.utc)
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(dataset_id).alias("dataset_id"),
        F.lit(split).alias("split"),
        F.lit(stamp).cast("timestamp").alias("downloaded_at_utc"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("columns"),
        F.lit(source_mode).alias("source_mode"),
    )


def ingest_snapshot(
    spark: SparkSession,
    source_path: str,
    snapshot_dir: str,
    dataset_id: str = "listings_raw",
    split: str = "train",
    source_format: str = "parquet",
) -> DataFrame:
    """Copy a source table unchanged to ``snapshot_dir/data`` (replacing an earlier snapshot) and write its
    manifest as JSON beside it. A missing source fails instead of landing an empty snapshot."""
    if not path_exists(spark, source_path):
        raise FileNotFoundError(f"snapshot source does not exist: {source_path}")
    source = spark.read.format(source_format).load(source_path)
    data_dir = f"{snapshot_dir.rstrip('/')}/data"
    source.write.mode("overwrite").parquet(data_dir)
    landed = spark.read.parquet(data_dir)
    mode = "local" if source_path.startswith(("/", "file:")) else source_path.split(":", 1)[0]
    man = manifest(spark, landed, dataset_id, split, mode)
    write_report(man, f"{snapshot_dir.rstrip('/')}/manifest")
    return man


def write_report(report: DataFrame, path: str) -> None:
    """Persist a small report as one JSON document (one part file), nulls kept."""
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Store the curated catalog as Parquet, range-partitioned and sorted by locality_key so that each file
    covers a narrow band of localities and row-group statistics prune lookups by locality."""
    (
        catalog.repartitionByRange("locality_key", "restaurant_id")
        .sortWithinPartitions("locality_key", "restaurant_id")
        .write.mode("overwrite")
        .parquet(path)
    )


def export_jsonl(catalog: DataFrame, path: str) -> None:
    """Export catalog rows as UTF-8 JSON lines with every field present (nulls as null)."""
    catalog.write.mode("overwrite").option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)


def read_jsonl_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).json(path)


def append_feedback(feedback: DataFrame, log_dir: str, batch: str | None = None) -> None:
    """Write feedback rows to the CSV log, beside those that it has.

    The header is a file of its own, written with the first rows, so the files of the log together make one CSV document
    with one header. Rows of a named ``batch`` go to a subfolder and replace what an earlier try of the batch left there. A
    reason that reads like the null marker gets one more backslash, which ``read_feedback_log`` takes off.
    """
    _write_once(feedback.sparkSession, f"{log_dir}/{CSV_HEADER_FILE}", ",".join(f'"{f.name}"' for f in FEEDBACK_SCHEMA) + "\n")
    reason = F.regexp_replace("reason", r"\A(\\+N)\z", r"\\$1")
    rows = feedback.select("timestamp_utc", "helpful", reason.alias("reason"))
    path, mode = (f"{log_dir}/{batch}", "overwrite") if batch else (log_dir, "append")
    rows.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def _write_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file unless it exists."""
    if not path_exists(spark, path):
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
        stream.write(bytearray(text.encode()))
        stream.close()


def read_feedback_log(spark: SparkSession, log_dir: str) -> DataFrame:
    log = spark.read.schema(FEEDBACK_SCHEMA).options(**CSV_READ_OPTIONS).csv(log_dir)
    return log.withColumn("reason", F.regexp_replace("reason", r"\A\\(\\+N)\z", "$1"))


def write_requests_jsonl(requests: DataFrame, path: str) -> None:
    """Requests as JSON lines: all eight fields, budget as a string, ISO-8601 UTC times, nulls kept."""
    requests.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REQUEST_SCHEMA.fields]).write.mode(
        "overwrite"
    ).option("ignoreNullFields", "false").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


def read_requests_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Typed request table from JSON lines."""
    return spark.read.schema(REQUEST_SCHEMA).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


def read_scenarios(spark: SparkSession, path: str) -> DataFrame:
    """Named scenarios from JSON documents each holding an array of {name, payload}, flattened."""
    return spark.read.schema(SCENARIO_SCHEMA).option("multiLine", "true").json(path).select("name", "payload.*")
