"""Data quality: null and range-violation rates, duplicate share, the gate, record rules and summaries.

Each report is a single aggregation pass (partial aggregation map-side, one tiny shuffle), except the
duplicate share, which needs the distinct count of a key and therefore one shuffle on that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.config import QualityThresholds
from forkcast.functions.text import strip_ws

REPORT_COLUMNS = (
    "row_count",
    "null_rate_name",
    "null_rate_location_city",
    "null_rate_cuisines",
    "invalid_rating_rate",
    "invalid_cost_rate",
    "duplicate_rate",
    "checks_passed",
)


def _share(condition: Column) -> Column:
    """Share of all rows meeting a condition; null on an empty table."""
    n = F.count(F.lit(1))
    return F.when(n > 0, F.count_if(condition) / n)


def null_rate(df: DataFrame, column: str) -> Column:
    """Share of nulls in a column; an absent column scores 1.0."""
    if column not in df.columns:
        return F.lit(1.0)
    return _share(F.col(column).isNull())


def invalid_rating_rate(df: DataFrame, column: str = "rating") -> Column:
    """Share of rows with a rating outside 0..5; null and NaN are valid; an absent column scores 1.0."""
    if column not in df.columns:
        return F.lit(1.0)
    c = F.col(column)
    return _share(c.isNotNull() & ~F.isnan(c) & ((c < 0) | (c > 5)))


def invalid_cost_rate(df: DataFrame, column: str = "avg_cost_for_two") -> Column:
    """Share of rows with a negative cost; null and NaN are valid; an absent column scores 1.0."""
    if column not in df.columns:
        return F.lit(1.0)
    c = F.col(column)
    return _share(c.isNotNull() & ~F.isnan(c) & (c < 0))


def duplicate_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, distinct keys (null a value of its own) and the duplicate share over max(rows, 1)."""
    if any(k not in df.columns for k in keys):
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            "rows", F.lit(None).cast("bigint").alias("distinct_keys"), F.lit(1.0).alias("duplicate_rate")
        )
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"))
    return totals.select(
        "rows",
        "distinct_keys",
        ((F.col("rows") - F.col("distinct_keys")) / F.greatest(F.col("rows"), F.lit(1))).cast("double").alias("duplicate_rate"),
    )


def quality_report(
    df: DataFrame,
    keys: Sequence[str] = ("name", "location_city", "locality"),
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """One row of rates and the pass flag; every rate must be strictly under its limit to pass."""
    rates = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        null_rate(df, "name").cast("double").alias("null_rate_name"),
        null_rate(df, "location_city").cast("double").alias("null_rate_location_city"),
        null_rate(df, "cuisines").cast("double").alias("null_rate_cuisines"),
        invalid_rating_rate(df).cast("double").alias("invalid_rating_rate"),
        invalid_cost_rate(df).cast("double").alias("invalid_cost_rate"),
    )
    # The duplicate share is a one-row aggregate of its own, attached as a scalar subquery.
    report = rates.withColumn("duplicate_rate", duplicate_counts(df, keys).select("duplicate_rate").scalar())
    passed = F.coalesce(
        (F.col("row_count") > 0)
        & (F.col("null_rate_name") < limits.null_name)
        & (F.col("null_rate_location_city") < limits.null_city)
        & (F.col("null_rate_cuisines") < limits.null_cuisines)
        & (F.col("invalid_rating_rate") < limits.invalid_rating)
        & (F.col("invalid_cost_rate") < limits.invalid_cost)
        & (F.col("duplicate_rate") < limits.duplicates),
        F.lit(False),
    )
    return report.select(
        *[c for c in REPORT_COLUMNS if c != "checks_passed" and c != "duplicate_rate"],
        F.when(F.col("row_count") > 0, F.col("duplicate_rate")).alias("duplicate_rate"),
        passed.alias("checks_passed"),
    ).select(*REPORT_COLUMNS)


def catalog_record_errors(catalog: DataFrame) -> DataFrame:
    """Rule codes broken by each catalog row, in rule order; nulls break no rule."""
    checks = [
        F.when(F.col("avg_cost_for_two") < 0, F.lit("cost_negative")),
        F.when((F.col("rating") < 0) | (F.col("rating") > 5), F.lit("rating_range")),
        F.when(F.col("name") == "", F.lit("name_empty")),
        F.when(F.col("location_city") == "", F.lit("city_empty")),
    ]
    errors = F.filter(F.array(*checks), lambda e: e.isNotNull())
    return catalog.select("restaurant_id", (F.size(errors) == 0).alias("valid"), errors.alias("errors"))


def candidate_record_errors(shortlist: DataFrame) -> DataFrame:
    """Rule codes broken by each shortlist row: a negative score, empty id or name; nulls break no rule."""
    checks = [
        F.when(F.col("candidate_score") < 0, F.lit("score_negative")),
        F.when(F.col("restaurant_id") == "", F.lit("id_empty")),
        F.when(F.col("name") == "", F.lit("name_empty")),
    ]
    errors = F.filter(F.array(*checks), lambda e: e.isNotNull())
    return shortlist.select("request_id", "candidate_rank", "restaurant_id", (F.size(errors) == 0).alias("valid"), errors.alias("errors"))


def item_record_errors(items: DataFrame) -> DataFrame:
    """Rule codes broken by each response item: fit outside 0..100, empty name, cuisine or explanation."""
    checks = [
        F.when((F.col("fit_score") < 0) | (F.col("fit_score") > 100), F.lit("fit_range")),
        F.when(F.col("restaurant_name") == "", F.lit("name_empty")),
        F.when(F.col("cuisine") == "", F.lit("cuisine_empty")),
        F.when(F.col("explanation") == "", F.lit("explanation_empty")),
    ]
    errors = F.filter(F.array(*checks), lambda e: e.isNotNull())
    return items.select("request_id", "item_rank", "restaurant_id", (F.size(errors) == 0).alias("valid"), errors.alias("errors"))


def rule_counts(errors: DataFrame, code_col: str = "rule", count_col: str = "rows", key: str | None = None) -> DataFrame:
    """Per rule code that occurs: rows (or distinct keys) whose errors contain it."""
    codes = errors.select(*([key] if key else []), F.explode(F.array_distinct("errors")).alias(code_col))
    agg = F.count_distinct(key) if key else F.count(F.lit(1))
    return codes.groupBy(code_col).agg(agg.cast("bigint").alias(count_col))


def _distinct_trimmed(c: str) -> Column:
    t = strip_ws(F.col(c))
    return F.count_distinct(F.when(t != F.lit(""), t))


def dataset_summary(catalog: DataFrame) -> DataFrame:
    """Rows, and distinct trimmed non-blank localities and cities (case kept)."""
    return catalog.agg(
        F.count(F.lit(1)).alias("restaurant_count"),
        (_distinct_trimmed("locality") if "locality" in catalog.columns else F.lit(0)).cast("bigint").alias("locality_count"),
        (_distinct_trimmed("location_city") if "location_city" in catalog.columns else F.lit(0)).cast("bigint").alias("city_count"),
    )


def list_localities(catalog: DataFrame, limit: int = 200) -> DataFrame:
    """The first ``limit`` distinct trimmed non-blank localities in ascending code-point order, numbered."""
    t = strip_ws(F.col("locality"))
    distinct = catalog.select(t.alias("locality")).where(F.col("locality").isNotNull() & (F.col("locality") != "")).distinct()
    # Ordering by binary value compares code points of the UTF-8 text.
    ordered = distinct.orderBy(F.col("locality").cast("binary")).limit(limit)
    w = Window.orderBy(F.col("locality").cast("binary"))
    return ordered.select(F.row_number().over(w).cast("int").alias("position"), "locality")


def catalog_ready(catalog: DataFrame, min_rows: int = 10, min_localities: int = 5) -> Column:
    """Scalar: whether the catalog has enough rows and distinct localities to serve."""
    stats = dataset_summary(catalog)
    return stats.select((F.col("restaurant_count") >= min_rows) & (F.col("locality_count") >= min_localities)).scalar()


def catalog_or_seed(catalog: DataFrame, seed: DataFrame, min_rows: int = 10, min_localities: int = 5) -> DataFrame:
    """All catalog rows when the catalog is ready to serve, else all seed rows; nothing is overwritten."""
    ready = catalog_ready(catalog, min_rows, min_localities)
    return catalog.where(ready).unionByName(seed.where(~ready))


# Reference SQL (DuckDB dialect, tables as views under their own names) for the raw-table rates. NaN is
# recognised by its text form: DuckDB's isnan can fold to false from Parquet statistics.
RAW_NULL_RATES_SQL = """
SELECT CAST(count(*) FILTER (WHERE name IS NULL) AS DOUBLE) / count(*) AS null_rate_name,
       CAST(count(*) FILTER (WHERE listed_in_city IS NULL) AS DOUBLE) / count(*) AS null_rate_location_city,
       CAST(count(*) FILTER (WHERE cuisines IS NULL) AS DOUBLE) / count(*) AS null_rate_cuisines
FROM listings_raw
"""

LOCAL_RANGE_VIOLATION_RATES_SQL = """
SELECT CAST(count(*) FILTER (WHERE NOT lower(CAST(rating AS VARCHAR)) LIKE '%nan' AND (rating < 0 OR rating > 5)) AS DOUBLE) / count(*)
           AS invalid_rating_rate,
       CAST(count(*) FILTER (WHERE avg_cost_for_two < 0) AS DOUBLE) / count(*) AS invalid_cost_rate
FROM listings_local
"""

RAW_DUPLICATE_RATE_SQL = """
WITH keys AS (SELECT DISTINCT name, listed_in_city, location FROM listings_raw)
SELECT CAST((SELECT count(*) FROM listings_raw) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM keys) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM listings_raw) - (SELECT count(*) FROM keys) AS DOUBLE)
           / greatest((SELECT count(*) FROM listings_raw), 1) AS duplicate_rate
"""

LOCAL_CLAMPED_RATINGS_SQL = """
SELECT restaurant_id,
       CASE WHEN rating IS NULL OR lower(CAST(rating AS VARCHAR)) LIKE '%nan' THEN NULL ELSE greatest(0.0, least(5.0, rating)) END AS rating
FROM listings_local
"""
