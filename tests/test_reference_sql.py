"""Every job with reference SQL returns what DuckDB returns for that SQL over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pytest

from candlelake.plans import jobs, reference_sql

duckdb = pytest.importorskip("duckdb")

TABLES = ["binance_us_ohlc", "coinbase_ohlc", "kraken_ohlc", "venue_pair_map", "pair_map_edits", "venue_payloads"]
NAMES = [n for n in reference_sql.available() if not n.startswith("_") and hasattr(jobs, n)]
ODD_NAMES = ["batch_summary", "payload_load_report", "restated_candles", "snapshot_pair_map"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _compare(spark, source_dir, name):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"create view {t} as select * from '{path}'")
    got = sorted((tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, source_dir).collect()), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in con.sql(reference_sql.load(name)).fetchall()), key=_key)
    assert len(got) == len(want), name
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (name, a, b)
            else:
                assert x == y, (name, a, b)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf_small, name):
    _compare(spark, sf_small, name)
