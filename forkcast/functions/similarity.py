"""String similarity for fuzzy locality resolution.

The similarity of two strings is ``100 * 2 * LCS(a, b) / (len a + len b)``, LCS being the longest common
subsequence in characters. LCS lengths are computed by a pandas UDF over Arrow batches of candidate pairs,
with the bit-parallel algorithm (one big-integer step per character of the second string), so each pair
costs O(len b) integer operations instead of an O(len a * len b) table.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings (bit-parallel, exact)."""
    if not a or not b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


@F.pandas_udf(T.IntegerType())
def lcs_length_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([lcs_length(x, y) if x is not None and y is not None else None for x, y in zip(a, b)], dtype="Int32")


# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def similarity(a: Column, b: Column) -> Column:
    """``100 * 2 * LCS / (len a + len b)`` as a double; 0 when both strings are empty."""
    total = F.length(a) + F.length(b)
    return F.when(total > 0, F.lit(200.0) * lcs_length_udf(a, b) / total).otherwise(F.lit(0.0))
