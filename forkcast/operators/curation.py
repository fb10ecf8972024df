"""Catalog curation: raw listings of any layout to the canonical venue catalog.

The whole curation is one projection (alias resolution, cleaning, parsing), one filter and one
aggregation on the venue key that keeps the earliest listing. The aggregation takes the minimum of a
struct led by ``source_pos``, so Spark combines copies map-side before the shuffle and a venue listed a
million times costs one row per map task, not one hot reducer.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast.config import CATALOG_COLUMNS, ID_PREFIX, RAW_ALIASES
from forkcast.functions.numbers import clamp, digits_number, nan_to_null
from forkcast.functions.text import clean_locality, clean_text, key_text, split_tags, strip_ws

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location_city", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("cuisines", T.ArrayType(T.StringType())),
        T.StructField("avg_cost_for_two", T.DoubleType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

DEDUPE_KEYS = ("name", "location_city", "locality")


def _present(df: DataFrame, aliases: Sequence[str]) -> list[str]:
    """Aliases that exist in the table, spelled exactly (case matters)."""
    names = set(df.columns)
    return [a for a in aliases if a in names]


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def first_present(df: DataFrame, aliases: Sequence[str], parse, default: Column | None = None) -> Column:
    """Per row, the first alias whose value is not null (nor NaN), converted by ``parse(column, type)``.

    An empty string counts as present, so it wins over later aliases.
    """
    expr = None
    for name in reversed(_present(df, aliases)):
        value = parse(F.col(f"`{name}`"), df.schema[name].dataType)
        fallback = expr if expr is not None else (default if default is not None else F.lit(None))
        expr = F.when(~_is_missing(df, name), value).otherwise(fallback)
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr


def _as_text(c: Column, dtype: T.DataType) -> Column:
    return c.cast("string")


NumberReader = Callable[[Column], Column]


def _number_parser(read_number: NumberReader) -> Callable[[Column, T.DataType], Column]:
    """Texts go through ``read_number``; typed numbers keep their magnitude (text has no signs either)."""

    def parse(c: Column, dtype: T.DataType) -> Column:
        return F.abs(nan_to_null(c.cast("double"))) if isinstance(dtype, T.NumericType) else read_number(c.cast("string"))

    return parse


def resolve_aliases(
    df: DataFrame, aliases: Mapping[str, Sequence[str]] = RAW_ALIASES, read_number: NumberReader = digits_number
) -> DataFrame:
    """Canonical raw fields, uncleaned: text fields as text ('' when every alias is missing), numbers read by ``read_number``.

    Keeps ``source_pos``. ``source_id`` is the source id as text, or null when the layout has none.
    """
    empty, number = F.lit(""), _number_parser(read_number)
    return df.select(
        F.col("source_pos"),
        first_present(df, aliases["restaurant_id"], _as_text).cast("string").alias("source_id"),
        first_present(df, aliases["name"], _as_text, empty).alias("name"),
        first_present(df, aliases["location_city"], _as_text, empty).alias("location_city"),
        first_present(df, aliases["locality"], _as_text, empty).alias("locality"),
        first_present(df, aliases["cuisines"], _as_text, empty).alias("cuisines"),
        first_present(df, aliases["rating"], number).cast("double").alias("rating"),
        first_present(df, aliases["avg_cost_for_two"], number).cast("double").alias("avg_cost_for_two"),
    )


def assign_ids(resolved: DataFrame, prefix: str = ID_PREFIX) -> DataFrame:
    """Source id as text, otherwise prefix plus the raw position; ids of dropped rows leave gaps."""
    return resolved.withColumn(
        "restaurant_id", F.coalesce(F.col("source_id"), F.concat(F.lit(prefix), F.col("source_pos").cast("string")))
    )


def clean_listings(resolved: DataFrame, prefix: str = ID_PREFIX) -> DataFrame:
    """Clean text, split tags and clamp ratings of alias-resolved rows (no row is dropped)."""
    return assign_ids(resolved, prefix).select(
        "restaurant_id",
        clean_text(F.col("name")).alias("name"),
        clean_text(F.col("location_city")).alias("location_city"),
        clean_locality(F.col("locality")).alias("locality"),
        split_tags(F.col("cuisines")).alias("cuisines"),
        F.col("avg_cost_for_two"),
        clamp(F.col("rating"), 0.0, 5.0).alias("rating"),
        "source_pos",
    )


def drop_incomplete(cleaned: DataFrame) -> DataFrame:
    """Drop rows whose cleaned name or city is empty."""
    return cleaned.where((F.length("name") > 0) & (F.length("location_city") > 0))


def dedupe_keep_first(cleaned: DataFrame, keys: Sequence[str] = DEDUPE_KEYS) -> DataFrame:
    """Keep the row with the smallest ``source_pos`` per key; null keys equal each other and differ from ''."""
    others = [c for c in cleaned.columns if c not in keys and c != "source_pos"]
    kept = cleaned.groupBy(*keys).agg(F.min(F.struct("source_pos", *others)).alias("_first"))
    return kept.select(*keys, "_first.*")


def duplicate_groups(cleaned: DataFrame, keys: Sequence[str] = DEDUPE_KEYS) -> DataFrame:
    """Per distinct key: the kept position and how many rows share the key."""
    return cleaned.groupBy(*keys).agg(F.min("source_pos").alias("kept_pos"), F.count(F.lit(1)).alias("copies"))


def has_text(c: Column) -> Column:
    """Whether text is non-empty once trimmed; title-casing keeps the length, so this decides emptiness of
    the cleaned value without computing it."""
    return F.length(strip_ws(F.coalesce(c, F.lit("")))) > 0


def curate(
    positioned: DataFrame,
    aliases: Mapping[str, Sequence[str]] = RAW_ALIASES,
    prefix: str = ID_PREFIX,
    read_number: NumberReader = digits_number,
) -> DataFrame:
    """Raw positioned listings to the catalog with ``source_pos`` and ``locality_key`` kept for later jobs.

    Ratings and costs given as text are read by ``read_number``: all their digits, or ``first_number``.

    Incomplete rows are dropped before the text is cleaned, on the equivalent test of the trimmed raw text.
    """
    resolved = resolve_aliases(positioned, aliases, read_number)
    complete = resolved.where(has_text(F.col("name")) & has_text(F.col("location_city")))
    kept = dedupe_keep_first(clean_listings(complete, prefix))
    return kept.select(*CATALOG_COLUMNS, "source_pos", key_text(F.col("locality")).alias("locality_key"))


def catalog_view(catalog: DataFrame) -> DataFrame:
    """Only the seven catalog columns, in order."""
    return catalog.select(*CATALOG_COLUMNS)
