"""Jobs without exact reference SQL, checked against brute-force answers on the small tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from candlelake.plans import jobs
from candlelake.sources.tables import read_raw
from candlelake.sources.venues import VENUES


def test_distinct_candle_estimate_within_five_percent(spark, sf_small):
    est = {r.venue: r for r in jobs.distinct_candle_estimate(spark, sf_small).collect()}
    raw = read_raw(spark, sf_small)
    for venue, df in raw.items():
        exact = df.select("_venue_symbol", "_granularity", VENUES[venue].time_column).distinct().count()
        assert est[venue].rows == df.count()
        assert abs(est[venue].estimated_candles - exact) <= 0.05 * exact


def test_spread_percentiles_rank_bound(spark, sf_small):
    got = {(r.asset_pair, r.granularity): r for r in jobs.spread_percentiles(spark, sf_small).collect()}
    mart = jobs.flagship(spark, sf_small).where(F.col("spread_bps").isNotNull())
    groups = {}
    for r in mart.select("asset_pair", "granularity", "spread_bps").collect():
        groups.setdefault((r.asset_pair, r.granularity), []).append(r.spread_bps)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.rows == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (key, q)


def test_verify_incremental_report(spark, sf_small):
    report = {r.check_name: r for r in jobs.verify_incremental(spark, sf_small).collect()}
    assert set(report) == {"rerun", "restatement", "full_refresh"}
    assert report["rerun"].passed and report["rerun"].left_only == 0 and report["rerun"].right_only == 0
    full_rows = jobs.candle_fact(spark, sf_small).count()
    assert report["rerun"].row_count == full_rows
    diff = jobs.fact_table_diff(spark, sf_small).first()
    assert (report["full_refresh"].left_only, report["full_refresh"].right_only) == (diff.left_only, diff.right_only)
    assert report["restatement"].left_only == 0


def test_build_and_test_reports_all_declared_checks(spark, sf_small):
    rows = jobs.build_and_test(spark, sf_small).collect()
    assert len(rows) == 70
    assert {r.status for r in rows} <= {"pass", "fail", "warn"}
    by = {(r.table_name, r.check_name): r.failures for r in rows}
    assert by[("fct_ohlc_candles", "unique(ohlc_key)")] == 0
    assert by[("fct_venue_dislocation", "expression(venue_count > 1)")] == 0
