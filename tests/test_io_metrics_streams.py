"""Sinks read back losslessly, metrics against plain Python, streams equal batch across a restart, and the
shape of the important plans."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict
from pathlib import Path

import brute
import pytest
from pyspark.sql import functions as F

from forkcast.operators import curation as C
from forkcast.operators import metrics as MET
from forkcast.plans import jobs
from forkcast.plans import retrieval as RET
from forkcast.sources import io
from forkcast.sources.tables import table_path, with_source_pos
from forkcast.streaming import jobs as S

UTC = dt.timezone.utc


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="forkcast-test-")


def test_feedback_csv_round_trip(spark):
    # Feedback text made up for the test: commas, quotes, line breaks, padding, '' and Unicode.
    rows = [
        (dt.datetime(2026, 3, 1, 10, 0, 0, 123456, tzinfo=UTC), True, 'great, "really" good'),
        (dt.datetime(2026, 3, 1, 11, 0, 0, 1, tzinfo=UTC), None, "line one\nline two\r\nthree"),
        (dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=UTC), False, "  padded  "),
        (dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=UTC), False, ""),
        (dt.datetime(2026, 3, 3, 23, 59, 59, 999999, tzinfo=UTC), True, "très bon — 辛くない \\ back\\slash"),
    ]
    df = spark.createDataFrame(rows, io.FEEDBACK_SCHEMA)
    log = os.path.join(_fresh(), "log")
    io.append_feedback(df, log)
    io.append_feedback(df, log)
    back = io.read_feedback_log(spark, log).collect()
    assert Counter(tuple(r) for r in back) == Counter({tuple(r): 2 for r in df.collect()})
    files = sorted(f for f in os.listdir(log) if f.endswith(".csv"))
    text = "".join(Path(log, f).read_text() for f in files)
    assert text.startswith('"timestamp_utc","helpful","reason"\n') and text.count("timestamp_utc") == 1


def test_feedback_job_keeps_every_row(spark, sf0001):
    source = spark.read.parquet(table_path(sf0001, "feedback")).select("timestamp_utc", "helpful", "reason")
    back = jobs.feedback_append(spark, sf0001)
    assert back.count() == source.count()
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_jsonl_export_round_trip(spark, odd_dir):
    exported = jobs.serving_jsonl_export(spark, odd_dir)
    catalog = C.catalog_view(C.curate(with_source_pos(spark, [table_path(odd_dir, "listings_raw")])))
    assert exported.exceptAll(catalog).count() == 0 and catalog.exceptAll(exported).count() == 0


def test_snapshot_equals_source_and_missing_source_fails(spark, sf0001):
    out = _fresh()
    man = io.ingest_snapshot(spark, table_path(sf0001, "listings_raw"), out).collect()[0]
    source = spark.read.parquet(table_path(sf0001, "listings_raw"))
    landed = spark.read.parquet(f"{out}/data")
    assert landed.schema == source.schema
    assert landed.exceptAll(source).count() == 0 and source.exceptAll(landed).count() == 0
    assert man.row_count == source.count() and man.columns == source.columns and man.source_mode == "local"
    with pytest.raises(FileNotFoundError):
        io.ingest_snapshot(spark, os.path.join(out, "no_such_table.parquet"), os.path.join(out, "other"))


def test_catalog_sink_is_clustered_and_complete(spark, sf0001):
    stored = jobs.catalog_parquet_sink(spark, sf0001)
    catalog = C.curate(with_source_pos(spark, [table_path(sf0001, "listings_raw")]))
    assert stored.exceptAll(catalog).count() == 0 and catalog.exceptAll(stored).count() == 0
    # Within each file the rows are sorted by locality key.
    per_file = stored.select("locality_key", F.input_file_name().alias("f")).collect()
    files = defaultdict(list)
    for r in per_file:
        files[r.f].append(r.locality_key)
    for keys in files.values():
        present = [k for k in keys if k is not None]
        assert present == sorted(present)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_request_metrics_against_python(spark, data_root, name):
    folder = os.path.join(data_root, name)
    log = brute.rows(table_path(folder, "request_log"))
    seen, total, ok, days = set(), 0, 0, defaultdict(lambda: [0, 0])
    for r in log:
        if r["endpoint"] != "/recommendations" or r["status_code"] == 422 or r["log_id"] in seen:
            continue
        seen.add(r["log_id"])
        total += 1
        ok += r["status_code"] == 200
        day = r["logged_at"].astimezone(UTC).date()
        days[day][0] += 1
        days[day][1] += r["status_code"] == 200
    got = jobs.request_metrics(spark, folder).collect()[0]
    assert (got.total_requests, got.successful_requests, got.failed_requests) == (total, ok, total - ok)
    daily = {r.day: (r.total_requests, r.successful_requests) for r in jobs.success_rate_daily(spark, folder).collect()}
    assert daily == {d: tuple(v) for d, v in days.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_acceptance_rate_against_python(spark, data_root, name):
    folder = os.path.join(data_root, name)
    days = defaultdict(lambda: [0, 0, 0])
    for r in brute.rows(table_path(folder, "feedback")):
        d = days[r["timestamp_utc"].astimezone(UTC).date()]
        d[0] += 1
        d[1] += r["helpful"] is not None
        d[2] += r["helpful"] is True
    got = {r.day: (r.submissions, r.rated, r.helpful) for r in jobs.acceptance_rate_daily(spark, folder).collect()}
    assert got == {d: tuple(v) for d, v in days.items()}


def test_latency_quantiles_within_rank_tolerance(spark, sf0001):
    handled = MET.handled_requests(spark.read.parquet(table_path(sf0001, "request_log")))
    per_day = defaultdict(list)
    for r in handled.where(F.col("latency_ms").isNotNull()).collect():
        per_day[r.logged_at.astimezone(UTC).date()].append(r.latency_ms)
    for r in jobs.latency_quantiles(spark, sf0001).collect():
        values = sorted(per_day[r.day])
        n = len(values)
        assert r.samples == n
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            exact = -(-int(q * n * 1000) // 1000)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


def _deliver(spark, folder: str, table: str, parts: int, into: str, start: int, stop: int):
    positioned = with_source_pos(spark, [table_path(folder, table)])
    columns = spark.read.parquet(table_path(folder, table)).columns
    n = positioned.count()
    size = -(-n // parts)
    for i in range(start, stop):
        chunk = positioned.where((F.col("source_pos") >= i * size) & (F.col("source_pos") < (i + 1) * size))
        chunk.select(*columns).coalesce(1).write.parquet(f"{into}/c{i:03d}")


def test_validation_stream_equals_batch_across_restart(spark, odd_dir):
    base = _fresh()
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    schema = spark.read.parquet(table_path(odd_dir, "requests")).schema
    _deliver(spark, odd_dir, "requests", 4, src, 0, 2)
    S.validate_requests_stream(spark, f"{src}/c*", out, ckpt, schema).awaitTermination()
    _deliver(spark, odd_dir, "requests", 4, src, 2, 4)
    S.validate_requests_stream(spark, f"{src}/c*", out, ckpt, schema).awaitTermination()
    streamed = S.read_validated(spark, out)
    batch = jobs.validate_requests(spark, odd_dir)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_counter_stream_counts_each_log_id_once(spark, odd_dir):
    base = _fresh()
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    schema = spark.read.parquet(table_path(odd_dir, "request_log")).schema
    _deliver(spark, odd_dir, "request_log", 4, src, 0, 2)
    S.request_metrics_stream(spark, f"{src}/c*", out, ckpt, schema).awaitTermination()
    _deliver(spark, odd_dir, "request_log", 4, src, 2, 4)
    S.request_metrics_stream(spark, f"{src}/c*", out, ckpt, schema).awaitTermination()
    assert S.read_latest_counters(spark, out).collect() == jobs.request_metrics(spark, odd_dir).collect()


def test_feedback_stream_appends_each_row_once(spark, odd_dir):
    base = _fresh()
    src, log, ckpt = f"{base}/src", f"{base}/log", f"{base}/ckpt"
    schema = spark.read.parquet(table_path(odd_dir, "feedback")).schema
    _deliver(spark, odd_dir, "feedback", 4, src, 0, 2)
    S.feedback_append_stream(spark, f"{src}/c*", log, ckpt, schema).awaitTermination()
    _deliver(spark, odd_dir, "feedback", 4, src, 2, 4)
    S.feedback_append_stream(spark, f"{src}/c*", log, ckpt, schema).awaitTermination()
    streamed = S.read_feedback_stream_log(spark, log)
    source = spark.read.parquet(table_path(odd_dir, "feedback")).select("timestamp_utc", "helpful", "reason")
    assert streamed.exceptAll(source).count() == 0 and source.exceptAll(streamed).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_shapes(spark, sf0001):
    catalog = jobs.raw_catalog(spark, sf0001, "plan-check")
    normalized = jobs.normalized_requests(spark, sf0001, catalog)
    shortlist_plan = _plan(RET.shortlist(normalized, catalog))
    assert "WindowGroupLimit" in shortlist_plan
    for tier in ("strict", "relaxed_budget", "relaxed_cuisine", "widened_locality"):
        plan = _plan(RET.scored_pairs(normalized, catalog, tier))
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, tier
    curation_plan = _plan(C.curate(with_source_pos(spark, [table_path(sf0001, "listings_raw")])))
    assert "Python" not in curation_plan and "ArrowEval" not in curation_plan


def test_positions_run_over_files_in_path_order(spark, sf0001):
    base = _fresh()
    source = spark.read.parquet(table_path(sf0001, "requests"))
    ordered = with_source_pos(spark, [table_path(sf0001, "requests")]).orderBy("source_pos")
    rows = ordered.collect()
    first, second = rows[:20], rows[20:]
    cols = source.columns
    spark.createDataFrame([tuple(r[c] for c in cols) for r in second], source.schema).coalesce(1).write.parquet(f"{base}/b")
    spark.createDataFrame([tuple(r[c] for c in cols) for r in first], source.schema).coalesce(1).write.parquet(f"{base}/a")
    both = with_source_pos(spark, [f"{base}/a", f"{base}/b"]).orderBy("source_pos").collect()
    assert [r.source_pos for r in both] == list(range(len(rows)))
    assert [r.request_id for r in both] == [r.request_id for r in rows]


def _catalog_rows(spark, localities):
    rows = [(f"id{i}", f"Venue {i}", "Avon", loc, ["thai"], 500.0, 4.0) for i, loc in enumerate(localities)]
    return spark.createDataFrame(rows, "restaurant_id string, name string, location_city string, locality string, "
                                       "cuisines array<string>, avg_cost_for_two double, rating double")


@pytest.mark.parametrize("localities,ready", [
    (["A", "B", "C", "D", "E", "A", "B", "C", "D", "E"], True),
    (["A", "B", "C", "D", "E", "A", "B", "C", "D"], False),
    (["A", " a", "a ", "B", "C", "D", None, "", "  ", "b"], True),
    (["A", "A ", " A", "B", "C", "D", None, "", "  ", "B"], False),
])
def test_catalog_or_seed_threshold(spark, localities, ready):
    from forkcast.operators import quality as Q

    catalog = _catalog_rows(spark, localities)
    seed = _catalog_rows(spark, ["S1", "S2"]).withColumn("restaurant_id", F.concat(F.lit("seed-"), "restaurant_id"))
    got = Q.catalog_or_seed(catalog, seed)
    expected = catalog if ready else seed
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_reasons_like_the_null_marker_survive(spark, tmp_path):
    from forkcast.sources import io

    # Made-up notes that look like the log's null marker.
    reasons = ["\\N", "\\\\N", "N", "\\N\n", "x\\N", "", None]
    rows = spark.createDataFrame([(None, k % 2 == 0, r) for k, r in enumerate(reasons)], io.FEEDBACK_SCHEMA)
    io.append_feedback(rows, f"{tmp_path}/log")
    assert Counter(r.reason for r in io.read_feedback_log(spark, f"{tmp_path}/log").collect()) == Counter(reasons)


def test_days_are_utc_in_any_session(spark):
    from forkcast.operators import metrics

    rows = spark.sql("select timestamp'2026-03-02 01:00:00Z' timestamp_utc, true helpful")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert [str(r.day) for r in metrics.acceptance_rate_daily(rows).collect()] == ["2026-03-02"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
