"""Session settings and the shared folder that jobs write their tables into.

Jobs never invent machine-local paths on a cluster: they write under the folder named by the session
setting ``forkcast.output.dir`` or, failing that, under ``spark.checkpoint.dir``. Only a local-mode session
without either setting gets a fresh folder under the system temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "forkcast.output.dir"
# Folder of a published catalog, which jobs then use instead of curating the raw listings.
CATALOG_DIR_CONF = "forkcast.catalog.dir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "forkcast", driver_memory: str = "12g"
) -> SparkSession:
    """A session with the settings these jobs are tuned for (AQE on, UTC, no web UI).

    In local mode the driver's heap is the executors' memory too, so it is sized up from the 1g default.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def _checkpoint_dir(spark: SparkSession) -> str | None:
    jsc = spark.sparkContext._jsc
    opt = jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return conf or None


def output_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, checkpoints and stream state."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    ckpt = _checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/forkcast"
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder before running forkcast jobs."
        )
    root = tempfile.mkdtemp(prefix="forkcast-")
    spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root


def cut_lineage(df):
    """Materialize a DataFrame to the session's checkpoint folder and continue from the stored copy.

    Used for small intermediate tables that several branches of one plan read, so they are computed once.
    """
    spark = df.sparkSession
    if _checkpoint_dir(spark) is None:
        spark.sparkContext.setCheckpointDir(output_root(spark) + "/checkpoints")
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of one job, so runs never overwrite each other."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


class WorkTables:
    """Large intermediate tables of one run, as Parquet in a new folder of the output root.

    Unlike checkpoints they are compressed, and later steps read only the columns they need. ``drop`` deletes a table that
    no later step reads; only tables stored by the same object can be dropped.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._folder, self._names = spark, run_dir(spark, job), set()

    def store(self, name: str, df):
        """Write a DataFrame and continue from the stored copy."""
        df.write.parquet(f"{self._folder}/{name}")
        self._names.add(name)
        # Spark deletes the shuffle files of a finished job once the driver's JVM has collected its garbage.
        self._spark.sparkContext._jvm.System.gc()
        return self._spark.read.schema(df.schema).parquet(f"{self._folder}/{name}")

    def drop(self, name: str) -> None:
        self._names.remove(name)
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
