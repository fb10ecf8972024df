"""Column expressions for numbers: digit-filter parsing, clamping and Python-compatible rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def digits_number(c: Column) -> Column:
    """Delete every character except ASCII digits and dots, then parse; empty or several dots give null.

    So ``4.1/5`` reads 4.15, ``1,200 INR`` reads 1200 and ``Rs. 500`` reads 0.5.
    """
    s = F.regexp_replace(c, r"[^0-9.]+", "")
    return F.when(s.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), s.try_cast("double"))


def first_number(c: Column) -> Column:
    """The first number of a text: digits with commas between them, and decimals if a dot and digits follow; else null.

    So ``4.1/5`` reads 4.1, ``1,200 INR`` reads 1200 and ``Rs. 500`` reads 500.
    """
    return F.regexp_replace(F.regexp_extract(c, r"[0-9][0-9,]*(\.[0-9]+)?", 0), ",", "").try_cast("double")


def clamp(c: Column, lo: float, hi: float) -> Column:
    """Bound a value to [lo, hi]; null stays null."""
    return F.when(c.isNotNull(), F.greatest(F.lit(float(lo)), F.least(F.lit(float(hi)), c)))


def round_places(c: Column, places: int) -> Column:
    """Round a double to ``places`` decimals the way Python's ``round`` does (from the exact binary value).

    Spark's ``round`` and ``bround`` round a decimal image of the double, which differs on values such as
    0.53375; formatting with a fixed pattern rounds the exact value, half to even.
    """
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.when(c.isNotNull() & ~F.isnan(c), F.call_function("format_number", c, F.lit(pattern)).cast("double"))


def round_int_half_even(c: Column) -> Column:
    """Nearest integer, exact halves to even, like Python's ``round(x)``."""
    return F.rint(c)
