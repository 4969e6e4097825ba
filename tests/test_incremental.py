"""Incremental refresh, partition-local merge and the replay of the landing history."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from candlelake.operators import incremental
from candlelake.plans.pipeline import CandlePipeline
from candlelake.sources import sinks
from tests.helpers import SYMBOLS, pair_map, raw_frames

D0 = datetime(2024, 1, 1)


def candle(venue, start, close, loaded, batch, gran="1h"):
    return (venue, SYMBOLS[venue], gran, start, close, close, close, close, "1", loaded, batch)


def _listing(path):
    out = {}
    for root, _, files in os.walk(path):
        for f in files:
            p = os.path.join(root, f)
            out[p] = os.stat(p).st_mtime_ns
    return out


def test_refresh_rewrites_only_touched_dates(spark, tmp_path):
    rows = [candle("binance_us", D0 + timedelta(hours=h), "100", D0 + timedelta(days=3), "b1") for h in range(0, 72, 6)]
    p = CandlePipeline(raw_frames(spark, rows), pair_map(spark))
    fact_path = str(tmp_path / "fact")
    sinks.full_refresh_fact(p.fact(), fact_path)
    before = _listing(fact_path)
    # the newest candle (day 3, 18:00) is re-landed with a new close; the lookback reaches back to 15:00
    newest = D0 + timedelta(hours=66)
    relanded = rows + [candle("binance_us", newest, "101", D0 + timedelta(days=4), "b2")]
    p2 = CandlePipeline(raw_frames(spark, relanded), pair_map(spark))
    touched = incremental.refresh(spark, p2, fact_path, str(tmp_path / "work"), lookback_hours=3)
    assert [str(d) for d in touched] == ["2024-01-03"]
    after = _listing(fact_path)
    untouched = {k: v for k, v in before.items() if "candle_date=2024-01-03" not in k}
    assert all(after.get(k) == v for k, v in untouched.items())
    fact = sinks.read_fact(spark, fact_path)
    assert fact.count() == 12
    assert fact.where(F.col("candle_start") == newest).first().close == 101


def test_lookback_edge_is_inclusive(spark, tmp_path):
    base = [candle("coinbase", D0 + timedelta(hours=h), "10", D0 + timedelta(hours=13), "b1") for h in (8, 9, 12)]
    p = CandlePipeline(raw_frames(spark, base), pair_map(spark))
    fact_path = str(tmp_path / "fact")
    sinks.full_refresh_fact(p.fact(), fact_path)
    changed = base + [candle("coinbase", D0 + timedelta(hours=h), "20", D0 + timedelta(hours=14), "b2") for h in (8, 9)]
    incremental.refresh(spark, CandlePipeline(raw_frames(spark, changed), pair_map(spark)), fact_path,
                        str(tmp_path / "w"), lookback_hours=3)
    closes = {r.candle_start.hour: int(r.close) for r in sinks.read_fact(spark, fact_path).collect()}
    assert closes == {8: 10, 9: 20, 12: 10}


def test_per_series_bound_reaches_lagging_series(spark, tmp_path):
    rows = [candle("binance_us", D0 + timedelta(hours=h), "1", D0 + timedelta(days=1), "b1") for h in range(20)]
    rows += [candle("kraken", D0 + timedelta(hours=h), "1", D0 + timedelta(days=1), "b1") for h in range(5)]
    p = CandlePipeline(raw_frames(spark, rows), pair_map(spark))
    later = rows + [candle("kraken", D0 + timedelta(hours=4), "2", D0 + timedelta(days=2), "b2")]
    p2 = CandlePipeline(raw_frames(spark, later), pair_map(spark))
    for per_series, expected in ((False, 1), (True, 2)):
        path = str(tmp_path / f"fact-{per_series}")
        sinks.full_refresh_fact(p.fact(), path)
        fn = incremental.refresh_per_series if per_series else incremental.refresh
        fn(spark, p2, path, str(tmp_path / f"w-{per_series}"), 3)
        row = sinks.read_fact(spark, path).where((F.col("venue") == "kraken") & (F.hour("candle_start") == 4)).first()
        assert int(row.close) == expected


def _history(spark):
    """Hourly pulls of two venues plus a late backfill and a lagging series (invented values)."""
    rows = []
    for run in range(6):
        loaded = D0 + timedelta(hours=run + 1, minutes=1)
        for h in range(max(0, run - 2), run + 1):
            forming = h == run
            rows.append(candle("binance_us", D0 + timedelta(hours=h), str(100 + h + (0.5 if forming else 0)),
                               loaded, f"run-{run}-b"))
            if run < 3:
                rows.append(candle("kraken", D0 + timedelta(hours=h), str(200 + h), loaded, f"run-{run}-k"))
    rows.append(candle("kraken", D0, "250", D0 + timedelta(hours=9), "run-backfill"))
    rows.append(candle("coinbase", D0 + timedelta(hours=5), "300", D0 + timedelta(hours=9, minutes=30), "run-late"))
    return CandlePipeline(raw_frames(spark, rows), pair_map(spark))


def replay_runs(spark, pipeline, root: str, lookback_hours: float = 3) -> str:
    """Replay the land-then-run cycle literally: one stored table version per run; returns the last one's path."""
    run_ids = [r["_batch_id"] for r in incremental.landing_runs(pipeline).orderBy("first_loaded", "_batch_id").collect()]
    path = None
    for k, _ in enumerate(run_ids, start=1):
        landed = set(run_ids[:k])
        upto = type(pipeline)(
            {v: df.where(F.col("_batch_id").isin(list(landed))) for v, df in pipeline.raw.items()},
            pipeline.pair_map,
        )
        version = f"{root}/run={k:06d}"
        if path is None:
            sinks.full_refresh_fact(upto.fact(), version)
        else:
            sinks.full_refresh_fact(sinks.read_fact(spark, path), version)
            incremental.refresh(spark, upto, version, f"{root}/work-{k:06d}", lookback_hours)
        path = version
    return path


def test_replay_one_pass_equals_run_by_run(spark, tmp_path):
    p = _history(spark)
    last = replay_runs(spark, p, str(tmp_path / "replay"), lookback_hours=3)
    looped = sinks.read_fact(spark, last)
    one_pass = incremental.fact_after_run(incremental.fact_versions(p, 3))
    assert looped.count() == one_pass.count() > 0
    assert looped.subtract(one_pass).count() == 0 and one_pass.subtract(looped).count() == 0
    # the backfilled kraken candle sits behind the bound and keeps its first value
    k0 = looped.where((F.col("venue") == "kraken") & (F.col("candle_start") == D0)).first()
    assert int(k0.close) == 200
    assert len([d for d in os.listdir(tmp_path / "replay") if d.startswith("run=")]) == 11


def test_replay_on_landed_batches(spark, sf_small, tmp_path):
    """The first landing batches of the small tables, replayed run by run and in one pass."""
    from candlelake.sources.tables import read_raw, read_table

    full = CandlePipeline(read_raw(spark, sf_small), read_table(spark, sf_small, "venue_pair_map"))
    order = incremental.landing_runs(full).orderBy("first_loaded", "_batch_id").limit(6)
    first = [r["_batch_id"] for r in order.collect()]
    p = full.where_raw(lambda v: F.col("_batch_id").isin(first))
    last = replay_runs(spark, p, str(tmp_path / "replay"), lookback_hours=3)
    looped = sinks.read_fact(spark, last)
    one_pass = incremental.fact_after_run(incremental.fact_versions(p, 3))
    assert looped.subtract(one_pass).count() == 0 and one_pass.subtract(looped).count() == 0


def test_stored_versions_give_the_fact_of_every_run(spark, tmp_path):
    p = _history(spark)
    root = str(tmp_path / "replay")
    replay_runs(spark, p, root, lookback_hours=3)
    versions = incremental.fact_versions(p, 3).cache()
    runs = incremental.landing_runs(p).orderBy("first_loaded", "_batch_id").collect()
    for k, run in enumerate(runs, start=1):
        version = sinks.read_fact(spark, f"{root}/run={k:06d}")
        rebuilt = incremental.fact_after_run(versions, run["first_loaded"], run["_batch_id"])
        assert version.subtract(rebuilt).count() == 0 and rebuilt.subtract(version).count() == 0, k
