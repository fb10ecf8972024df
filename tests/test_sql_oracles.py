"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from forkcast.operators import metrics as MET
from forkcast.operators import quality as Q
from forkcast.operators import requests as REQ
from forkcast.plans import jobs

TABLES = ("listings_raw", "listings_local", "requests", "request_log", "feedback")

CASES = [
    ("request_metrics", MET.REQUEST_COUNTERS_SQL, ()),
    ("success_rate_daily", MET.SUCCESS_RATE_DAILY_SQL, ("day",)),
    ("acceptance_rate_daily", MET.ACCEPTANCE_RATE_DAILY_SQL, ("day",)),
    ("null_rates", Q.RAW_NULL_RATES_SQL, ()),
    ("range_violation_rates", Q.LOCAL_RANGE_VIOLATION_RATES_SQL, ()),
    ("duplicate_rate", Q.RAW_DUPLICATE_RATE_SQL, ()),
    ("clamp_ratings", Q.LOCAL_CLAMPED_RATINGS_SQL, ("restaurant_id",)),
    ("validate_requests", REQ.REQUEST_VALIDATION_SQL, ("request_id",)),
    ("request_rejection_reasons", REQ.REJECTION_REASONS_SQL, ("error",)),
    ("budget_band", REQ.BUDGET_BAND_SQL, ("request_id",)),
    ("budget_bounds", REQ.BUDGET_BOUNDS_SQL, ("request_id",)),
]


def _duck(folder: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, float):
        return round(v, 12)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder_name, job, sql, key):
    folder = os.path.join(data_root, folder_name)
    got = [r.asDict(True) for r in getattr(jobs, job)(spark, folder).collect()]
    want = _duck(folder, sql)
    assert len(got) == len(want)
    columns = list(want[0]) if want else []

    def as_map(rows):
        return {tuple(_norm(r[k]) for k in key): tuple(_norm(r[c]) for c in columns) for r in rows}

    assert as_map(got) == as_map(want)
