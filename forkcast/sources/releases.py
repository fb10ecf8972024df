"""Publishing a catalog as a whole, so that jobs can share one curated copy.

A catalog folder holds ``releases/<name>``, a Parquet table for each release, and ``published``, a log with one line per
release, written once its table is complete. Readers take the newest release in the log. So a new release replaces the
earlier one in a single step, a failed run publishes nothing, and jobs still reading the earlier release are not disturbed.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.sources.io import write_catalog

# Names begin with the time of publication in UTC and so sort by it.
NAME_FORMAT = "%Y%m%dT%H%M%S.%fZ"


def publish_catalog(catalog: DataFrame, folder: str) -> str:
    """Make ``catalog`` (as returned by ``curate``) the published one of ``folder``; returns the release's name."""
    spark = catalog.sparkSession
    name = f"{datetime.now(timezone.utc).strftime(NAME_FORMAT)}-{uuid.uuid4().hex}"
    write_catalog(catalog, f"{folder}/releases/{name}")
    log = spark.range(1).select(F.lit(name).alias("release"))
    log.write.mode("append").json(f"{folder}/published")
    return name


def published_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The newest release in ``folder``; fails if nothing was published there."""
    newest = spark.read.schema("release string").json(f"{folder}/published").agg(F.max("release")).first()[0]
    return spark.read.parquet(f"{folder}/releases/{newest}")
