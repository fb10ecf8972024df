"""Quality gate, summary and locality list on hand-built catalogs."""

from __future__ import annotations

from forkcast.operators import quality as Q

SCHEMA = ("name string, location_city string, locality string, cuisines array<string>, "
          "avg_cost_for_two double, rating double")


def _rows(n, **override):
    base = {"name": "Venue", "location_city": "Avon", "locality": "Hill", "cuisines": ["thai"],
            "avg_cost_for_two": 500.0, "rating": 4.0}
    out = []
    for i in range(n):
        r = dict(base, name=f"Venue {i}")
        out.append(tuple(override.get(k, r[k]) if i == 0 else r[k] for k in base))
    return out


def test_clean_table_passes(spark):
    report = Q.quality_report(spark.createDataFrame(_rows(10), SCHEMA)).collect()[0]
    assert report.checks_passed and report.row_count == 10 and report.duplicate_rate == 0.0


def test_one_null_name_in_ten_fails(spark):
    report = Q.quality_report(spark.createDataFrame(_rows(10, name=None), SCHEMA)).collect()[0]
    assert report.null_rate_name == 0.1 and not report.checks_passed


def test_empty_strings_are_not_null_and_ranges_count(spark):
    df = spark.createDataFrame(_rows(20, name="", rating=5.5), SCHEMA)
    report = Q.quality_report(df).collect()[0]
    assert report.null_rate_name == 0.0 and report.invalid_rating_rate == 0.05 and not report.checks_passed


def test_empty_table_has_null_rates_and_fails(spark):
    report = Q.quality_report(spark.createDataFrame([], SCHEMA)).collect()[0]
    assert report.row_count == 0 and report.null_rate_name is None and report.duplicate_rate is None
    assert report.checks_passed is False


def test_absent_columns_score_one(spark):
    df = spark.createDataFrame([("a",), ("b",)], "name string")
    report = Q.quality_report(df).collect()[0]
    assert report.null_rate_location_city == 1.0 and report.invalid_cost_rate == 1.0
    assert report.duplicate_rate == 1.0 and not report.checks_passed


def test_duplicates_count_null_keys_as_values(spark):
    rows = [("A", "X", None, [], None, None)] * 3 + [("A", "X", "", [], None, None)]
    got = Q.duplicate_counts(spark.createDataFrame(rows, SCHEMA), ("name", "location_city", "locality")).collect()[0]
    assert (got.rows, got.distinct_keys, got.duplicate_rate) == (4, 2, 0.5)


def test_summary_and_locality_list(spark):
    rows = [(f"V{i}", city, loc, [], None, None) for i, (city, loc) in enumerate(
        [("Avon", "b"), (" Avon", " B "), ("avon", "a"), ("Brill", None), ("Brill", ""), ("Corby", "  "), ("Corby", "Ä")]
    )]
    df = spark.createDataFrame(rows, SCHEMA)
    s = Q.dataset_summary(df).collect()[0]
    assert (s.restaurant_count, s.locality_count, s.city_count) == (7, 4, 4)
    got = [(r.position, r.locality) for r in Q.list_localities(df, 3).collect()]
    assert got == [(1, "B"), (2, "a"), (3, "b")]
