"""Preference requests: validation, budget bands and bounds, and normalization.

A request table is validated row by row with column expressions; nothing raises, so one bad request never
fails a batch. Rejected rows carry an ``errors`` array naming each broken rule, in rule order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.config import MatchingConfig
from forkcast.functions.numbers import round_places
from forkcast.functions.text import canonical_tag, key_text, strip_ws

# A finite decimal number with optional sign, fraction and exponent; blanks around it are allowed.
_NUMBER = r"(?U)^[\s\x1c-\x1f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x1c-\x1f]*$"

def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; client resends are exact copies, so any copy represents the request."""
    return requests.dropDuplicates(["request_id"])


def _band_names(cfg: MatchingConfig) -> list[str]:
    return [b.name for b in cfg.bands]


def validate(requests: DataFrame, cfg: MatchingConfig = MatchingConfig()) -> DataFrame:
    """Add ``errors``, ``accepted``, ``budget_label``, ``budget_amount`` and the defaulted ``top_k``.

    Rules, in order: location and cuisine need 2+ characters before trimming; minimum_rating in 0..5;
    top_k in 1..max (null means the default); budget is a band name (any case, padded) or a finite,
    non-negative number.
    """
    budget_text = F.col("budget").cast("string")
    label_text = F.lower(strip_ws(budget_text))
    is_label = F.coalesce(label_text.isin(*_band_names(cfg)), F.lit(False))
    is_number = ~is_label & F.coalesce(budget_text.rlike(_NUMBER), F.lit(False))
    amount = F.when(is_number, strip_ws(budget_text).try_cast("double"))
    finite = F.coalesce(amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf"))), F.lit(False))
    rating = F.col("minimum_rating").cast("double")
    top_k = F.coalesce(F.col("top_k").cast("int"), F.lit(cfg.default_top_k))

    def short(c: Column) -> Column:
        return c.isNull() | (F.length(c) < 2)

    checks = [
        F.when(short(F.col("location")), F.lit("location_short")),
        F.when(short(F.col("cuisine")), F.lit("cuisine_short")),
        F.when(rating.isNull() | F.isnan(rating) | (rating < 0) | (rating > 5), F.lit("rating_range")),
        F.when((top_k < 1) | (top_k > cfg.max_top_k), F.lit("top_k_range")),
        F.when(finite & (amount < 0), F.lit("budget_negative")).when(
            ~is_label & ~finite, F.lit("budget_invalid")
        ),
    ]
    errors = F.filter(F.array(*checks), lambda e: e.isNotNull())
    return requests.select(
        "*",
        F.when(is_label, label_text).alias("budget_label"),
        F.when(finite, amount).alias("budget_amount"),
        top_k.alias("top_k_value"),
        errors.alias("errors"),
    ).select(
        *[c for c in requests.columns if c != "top_k"],
        F.col("top_k_value").alias("top_k"),
        "budget_label",
        "budget_amount",
        "errors",
        (F.size("errors") == 0).alias("accepted"),
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("accepted"))


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("accepted"))


def budget_band(cfg: MatchingConfig = MatchingConfig()) -> Column:
    """The label when given, else the first band whose upper cost bounds the amount (the last band otherwise)."""
    amount = F.col("budget_amount")
    expr = None
    for band in cfg.bands[:-1]:
        expr = (F.when(amount <= band.max_cost, F.lit(band.name)) if expr is None
                else expr.when(amount <= band.max_cost, F.lit(band.name)))
    last = F.lit(cfg.bands[-1].name)
    banded = expr.otherwise(last) if expr is not None else last
    return F.coalesce(F.col("budget_label"), banded)


def budget_bounds(cfg: MatchingConfig = MatchingConfig()) -> tuple[Column, Column]:
    """Inclusive cost range from the original budget: an amount a gives [0, a], a label its band."""
    lo = hi = None
    for band in cfg.bands:
        is_band = F.col("budget_label") == F.lit(band.name)
        lo = F.when(is_band, F.lit(band.min_cost)) if lo is None else lo.when(is_band, F.lit(band.min_cost))
        hi = F.when(is_band, F.lit(band.max_cost)) if hi is None else hi.when(is_band, F.lit(band.max_cost))
    amount = F.col("budget_amount")
    lo = lo.when(amount.isNotNull(), F.lit(0.0))
    hi = hi.when(amount.isNotNull(), amount)
    return lo.cast("double"), hi.cast("double")


def with_budget(accepted_requests: DataFrame, cfg: MatchingConfig = MatchingConfig()) -> DataFrame:
    lo, hi = budget_bounds(cfg)
    return accepted_requests.select("*", budget_band(cfg).alias("band"), lo.alias("budget_min"), hi.alias("budget_max"))


def canonical_cuisine(cfg: MatchingConfig = MatchingConfig()) -> tuple[Column, Column]:
    """The trimmed lower-case cuisine with synonyms replaced, and whether a synonym was applied."""
    plain = key_text(F.col("cuisine"))
    canon = canonical_tag(plain, cfg.synonyms)
    return canon, canon != plain


def normalization_confidence(synonym_used: Column, location_confidence: Column, cfg: MatchingConfig = MatchingConfig()) -> Column:
    """Mean of the budget part (always 1.0), the cuisine part and the location confidence, to 2 places."""
    c = F.when(synonym_used, F.lit(cfg.synonym_confidence)).otherwise(F.lit(1.0))
    return round_places((F.lit(1.0) + c + location_confidence) / F.lit(3.0), 2)


# Reference SQL (DuckDB dialect, tables as views under their own names) for request validation. White
# space is Python's: Unicode separators plus tab, line feed, vertical tab, form feed, carriage return,
# the ASCII separators 0x1C-0x1F and next-line.
_SQL_WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]"

REQUEST_VALIDATION_SQL = rf"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests),
b AS (
    SELECT *,
           lower(regexp_replace(budget, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')) AS _label,
           regexp_matches(budget, '^{_SQL_WS}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_SQL_WS}*$') AS _numeric,
           coalesce(top_k, 50) AS _top_k
    FROM r
),
a AS (
    SELECT *,
           coalesce(_label IN ('low', 'medium', 'high'), false) AS _is_label,
           CASE WHEN NOT coalesce(_label IN ('low', 'medium', 'high'), false) AND coalesce(_numeric, false)
                THEN TRY_CAST(regexp_replace(budget, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') AS DOUBLE) END AS _amount
    FROM b
),
f AS (
    SELECT *, coalesce(_amount IS NOT NULL AND isfinite(_amount), false) AS _finite FROM a
),
v AS (
    SELECT request_id,
           list_filter([
               CASE WHEN location IS NULL OR length(location) < 2 THEN 'location_short' END,
               CASE WHEN cuisine IS NULL OR length(cuisine) < 2 THEN 'cuisine_short' END,
               CASE WHEN minimum_rating IS NULL OR lower(CAST(minimum_rating AS VARCHAR)) LIKE '%nan' OR minimum_rating < 0 OR minimum_rating > 5
                    THEN 'rating_range' END,
               CASE WHEN _top_k < 1 OR _top_k > 200 THEN 'top_k_range' END,
               CASE WHEN _finite AND _amount < 0 THEN 'budget_negative'
                    WHEN NOT _is_label AND NOT _finite THEN 'budget_invalid' END
           ], lambda e: e IS NOT NULL) AS errors,
           CASE WHEN _is_label THEN _label END AS budget_label,
           CASE WHEN _finite THEN _amount END AS budget_amount,
           CAST(_top_k AS INTEGER) AS top_k
    FROM f
)
SELECT request_id, len(errors) = 0 AS accepted, errors, budget_label, budget_amount, top_k FROM v
"""

REJECTION_REASONS_SQL = f"""
SELECT e AS error, CAST(count(DISTINCT request_id) AS BIGINT) AS requests
FROM (SELECT request_id, unnest(list_distinct(errors)) AS e FROM ({REQUEST_VALIDATION_SQL}) v)
GROUP BY e
"""

BUDGET_BAND_SQL = f"""
SELECT request_id,
       coalesce(budget_label,
                CASE WHEN budget_amount <= 700 THEN 'low' WHEN budget_amount <= 1800 THEN 'medium' ELSE 'high' END)
           AS band
FROM ({REQUEST_VALIDATION_SQL}) v
WHERE accepted
"""

BUDGET_BOUNDS_SQL = f"""
SELECT request_id,
       CAST(CASE budget_label WHEN 'low' THEN 0 WHEN 'medium' THEN 701 WHEN 'high' THEN 1801 ELSE 0 END AS DOUBLE)
           AS budget_min,
       CAST(CASE budget_label WHEN 'low' THEN 700 WHEN 'medium' THEN 1800 WHEN 'high' THEN 100000
                 ELSE budget_amount END AS DOUBLE) AS budget_max
FROM ({REQUEST_VALIDATION_SQL}) v
WHERE accepted
"""
