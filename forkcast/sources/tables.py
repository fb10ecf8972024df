"""Reading the input tables, and giving raw rows a stable position.

Row order matters for generated ids and keep-first deduplication, but a DataFrame has none. The position of
a row is its index inside its file (``_metadata.row_index``) plus the number of rows in all earlier files,
files taken in path order and inputs in the order given. It does not depend on how Spark splits the files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Above this many input files the per-file offset table is joined without a broadcast.
MAX_BROADCAST_FILES = 200_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def with_source_pos(spark: SparkSession, paths: Sequence[str], pos_col: str = "source_pos") -> DataFrame:
    """Read Parquet inputs, combined by column name, with a 0-based position running over all of them."""
    frames = []
    n_files = 0
    n_splits = 0
    for i, path in enumerate(paths):
        df = spark.read.parquet(path)
        n_files += len(df.inputFiles())
        n_splits += df.rdd.getNumPartitions()
        frames.append(
            df.select(
                "*",
                F.lit(i).alias("_input"),
                F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.row_index").alias("_row"),
            )
        )
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    if n_files == 1:
        # One file: the position is the row index, no offsets to count.
        single = combined.withColumn(pos_col, F.col("_row").cast("bigint")).drop("_input", "_file", "_row")
        return spread_small_input(spark, single, n_splits)
    counts = combined.groupBy("_input", "_file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per input file: a global running sum over this small table is cheap.
    before = Window.orderBy("_input", "_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_input", "_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if n_files <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    out = combined.join(offsets, ["_input", "_file"])
    out = out.withColumn(pos_col, (F.col("_offset") + F.col("_row")).cast("bigint")).drop(
        "_input", "_file", "_row", "_offset"
    )
    return spread_small_input(spark, out, n_splits)


def spread_small_input(spark: SparkSession, df: DataFrame, n_splits: int) -> DataFrame:
    """Spread an input read by fewer tasks than there are cores (e.g. one small file).

    Large inputs are split into many more partitions than cores and pass through unchanged, so this adds
    no shuffle at scale; it only keeps the text cleaning of small inputs from running on a single core.
    """
    cores = spark.sparkContext.defaultParallelism
    if n_splits < cores:
        return df.repartition(cores)
    return df

