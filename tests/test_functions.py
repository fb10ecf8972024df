"""Column expressions on hand-built rows, odd values included, against plain Python."""

from __future__ import annotations

import brute
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forkcast.functions.numbers import clamp, digits_number, round_places
from forkcast.functions.similarity import lcs_length
from forkcast.functions.text import (
    canonicalize_tags,
    clean_locality,
    clean_text,
    decode_tag_array,
    decode_tag_text,
    split_tags,
    strip_ws,
    title_case,
)
from forkcast.operators.ranking import fit_score

TEXTS = [
    "joe's 5th block", "  HSR layout\t", "", None, " ", " Ñandú　", "a-b c_d", "MG ROAD\r\n",
    "café  au   lait", "12 main st.", "o'neil's", "\x1c padded \x1f",
]


def test_clean_text_and_locality(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = df.select(clean_text(F.col("t")).alias("c"), clean_locality(F.col("t")).alias("l")).collect()
    for t, row in zip(TEXTS, got):
        assert row.c == brute.clean_text(t), t
        assert row.l == brute.clean_locality(t), t


def test_title_case_examples(spark):
    df = spark.createDataFrame([("joe's 5th block",), ("hsr layout",)], "t string")
    assert [r.c for r in df.select(clean_text(F.col("t")).alias("c")).collect()] == ["Joe'S 5Th Block", "Hsr Layout"]


def test_white_space_and_title_case_of_every_character(spark):
    # Made up for the test: each character of the basic plane at both ends of a text and between letters.
    chars = [chr(k) for k in range(1, 0x10000) if not 0xD800 <= k < 0xE000]
    df = spark.createDataFrame([(c, f"{c}a{c}b{c}") for c in chars], "c string, t string")
    old = F.regexp_replace("t", F.lit(r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"), F.lit(""))
    assert [r.c for r in df.where(strip_ws(F.col("t")) != old).collect()] == []
    plain = [" mg  road", "MG ROAD", "", "  ", "a b C dE ", "\x01 a\x01b", *(f"a{chr(k)}bC{chr(k)} d{chr(k)}{chr(k)}e" for k in range(1, 128))]
    df = spark.createDataFrame([(t,) for t in plain], "t string")
    assert [r.c for r in df.select(title_case(F.col("t")).alias("c")).collect()] == [t.title() for t in plain]


TAG_TEXTS = ["Italian, Chinese", " NORTH Indian ,, thai,", "", None, "quick bites, Quick Bites", ",", "a,b,a"]


def test_split_and_canonical_tags(spark):
    df = spark.createDataFrame([(t,) for t in TAG_TEXTS], "t string")
    got = df.select(
        split_tags(F.col("t")).alias("s"), canonicalize_tags(split_tags(F.col("t")), brute.SYNONYMS).alias("c")
    ).collect()
    for t, row in zip(TAG_TEXTS, got):
        assert row.s == brute.split_tags(t)
        assert row.c == brute.canon(brute.split_tags(t))


def test_decode_tag_lists(spark):
    df = spark.createDataFrame(
        [("['Italiano', \"Thai\"]",), ("[]",), ("Chineese, ,x",), (None,), ("[  'a' ]",), ("[",)], "t string"
    )
    got = [r.d for r in df.select(canonicalize_tags(decode_tag_text(F.col("t")), brute.SYNONYMS).alias("d")).collect()]
    assert got == [["italian", "thai"], [], ["chinese", "x"], [], ["a"], ["["]]
    arr = spark.createDataFrame([([" Italiano ", "", "THAI"],), (None,)], "a array<string>")
    got = [r.d for r in arr.select(canonicalize_tags(decode_tag_array(F.col("a")), brute.SYNONYMS).alias("d")).collect()]
    assert got == [["italian", "", "thai"], []]


NUMBERS = ["4.1/5", "4.1 /5", "1,200 INR", "Rs. 500", "NEW", "-", ".", "1.2.3", "-3", "5.", ".5", None, "", "3.9", "5.6/5"]


def test_digits_number(spark):
    df = spark.createDataFrame([(t,) for t in NUMBERS], "t string")
    got = [r.n for r in df.select(digits_number(F.col("t")).alias("n")).collect()]
    assert got == [brute.digits_number(t) for t in NUMBERS]
    assert got[:4] == [4.15, 4.15, 1200.0, 0.5]


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(6.1,), (-1.0,), (None,), (4.2,)], "x double")
    assert [r.c for r in df.select(clamp(F.col("x"), 0.0, 5.0).alias("c")).collect()] == [5.0, 0.0, None, 4.2]


def test_rounding_matches_python(spark):
    values = [0.53375, 0.53625, 2.675, 0.925, 0.735, 0.0, 1.0, 0.12345, 0.99995, 0.30000000000000004]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(round_places(F.col("x"), 4).alias("r4"), round_places(F.col("x"), 2).alias("r2")).collect()
    assert [r.r4 for r in got] == [round(v, 4) for v in values]
    assert [r.r2 for r in got] == [round(v, 2) for v in values]


def test_fit_score_rounds_half_even_and_clamps(spark):
    df = spark.createDataFrame([(0.925,), (0.735,), (0.0,), (1.0,), (0.005,)], "s double")
    got = [r.f for r in df.select(fit_score(F.col("s")).alias("f")).collect()]
    assert got == [max(1, min(100, int(round(s * 100)))) for s in (0.925, 0.735, 0.0, 1.0, 0.005)]
    assert got[:3] == [92, 74, 1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcdeé ", max_size=12), st.text(alphabet="abcdeé ", max_size=12))
def test_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == brute.lcs(a, b)


def test_lcs_long_strings():
    a, b = "lindaldre junction" * 8, "lindaldr ejunction" * 7
    assert lcs_length(a, b) == brute.lcs(a, b)
