"""The candle pipeline on hand-made raw rows: staging, mapping, settled candles and spreads."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from candlelake.operators import candles, monitoring
from candlelake.plans.pipeline import CandlePipeline
from tests.helpers import SYMBOLS, pair_map, physical_plan, raw_frames

H0 = datetime(2024, 1, 1)
BATCH = "11111111-0000-4000-8000-000000000000"

# closes per hour and venue (None: the venue has no candle that hour)
CLOSES = [
    ("100.00", "100.10", "99.90"),
    ("101", "103", None),
    ("104", None, None),
    ("105", "106", "107"),
]
VOLUMES = {"binance_us": "1", "coinbase": "2", "kraken": "3"}


def flagship_candles(loaded=datetime(2024, 1, 1, 4)):
    out = []
    for hour, closes in enumerate(CLOSES):
        for venue, close in zip(("binance_us", "coinbase", "kraken"), closes):
            if close is None:
                continue
            c = Decimal(close)
            out.append((venue, SYMBOLS[venue], "1h", H0 + timedelta(hours=hour), str(c), str(c + 1), str(c - 1),
                        close, VOLUMES[venue], loaded, BATCH))
    return out


@pytest.fixture(scope="module")
def pipeline(spark):
    return CandlePipeline(raw_frames(spark, flagship_candles()), pair_map(spark))


def test_flagship_dislocation(pipeline):
    rows = {r.candle_start: r for r in pipeline.dislocation().collect()}
    assert sorted(rows) == [H0, H0 + timedelta(hours=1)]
    r0, r1 = rows[H0], rows[H0 + timedelta(hours=1)]
    assert (r0.venue_count, r0.spread_abs, r0.total_volume) == (3, Decimal("0.2"), Decimal("6"))
    assert math.isclose(r0.mean_close, 100.0) and math.isclose(r0.spread_bps, 20.0)
    assert (r1.venue_count, r1.spread_abs, r1.total_volume) == (2, Decimal("2"), Decimal("3"))
    assert math.isclose(r1.mean_close, 102.0) and math.isclose(r1.spread_bps, 196.078431, rel_tol=1e-6)


def test_fact_keeps_forming_candle_and_is_unique(pipeline):
    fact = pipeline.fact()
    assert fact.count() == 9
    assert fact.select("ohlc_key").distinct().count() == 9
    assert pipeline.settled().count() == 6


def test_latest_copy_wins_and_restatement(spark):
    rows = flagship_candles()
    later = ("binance_us", "BTCUSDT", "1h", H0 + timedelta(hours=3), "105", "200", "104", "199", "1",
             datetime(2024, 1, 1, 5), "22222222-0000-4000-8000-000000000000")
    p = CandlePipeline(raw_frames(spark, rows + [later]), pair_map(spark))
    fact = p.fact()
    assert fact.count() == 9
    row = fact.where((F.col("venue") == "binance_us") & (F.col("candle_start") == H0 + timedelta(hours=3))).first()
    assert row.close == Decimal("199") and row._batch_id.startswith("2222")


def test_unmapped_symbol_dropped_and_reported(spark):
    extra = ("kraken", "DOGEUSD", "1h", H0, "1", "1", "1", "1", "1", datetime(2024, 1, 1, 4), BATCH)
    raw = raw_frames(spark, flagship_candles() + [extra])
    p = CandlePipeline(raw, pair_map(spark))
    assert p.fact().where(F.col("venue_symbol") == "DOGEUSD").count() == 0
    report = monitoring.unmapped_symbols(raw, pair_map(spark)).collect()
    assert [(r.venue, r.venue_symbol, r.raw_rows, r.candle_keys) for r in report] == [("kraken", "DOGEUSD", 1, 1)]


def test_zero_mean_gives_null_bps(spark):
    zeros = [(v, SYMBOLS[v], "1h", H0 + timedelta(hours=h), "0", "0", "0", "0", "0", datetime(2024, 1, 2), BATCH)
             for v in ("binance_us", "coinbase") for h in range(2)]
    out = CandlePipeline(raw_frames(spark, zeros), pair_map(spark)).dislocation().collect()
    assert len(out) == 1 and out[0].spread_bps is None and out[0].spread_abs == 0


def test_trailing_space_makes_another_pair(spark):
    pm = pair_map(spark, [("binance_us", "BTCUSDT", "BTC-USD ", "BTC", "USDT"),
                          ("coinbase", "BTC-USD", "BTC-USD", "BTC", "USD"),
                          ("kraken", "XBTUSD", "BTC-USD", "BTC", "USD")])
    out = CandlePipeline(raw_frames(spark, flagship_candles()), pm).dislocation().collect()
    assert {(r.asset_pair, r.venue_count) for r in out} == {("BTC-USD", 2)}


def test_plan_broadcasts_map_and_has_no_python(spark, tmp_path):
    raw = raw_frames(spark, flagship_candles())
    for v, df in raw.items():
        df.write.parquet(str(tmp_path / f"{v}.parquet"))
    pair_map(spark).write.parquet(str(tmp_path / "pm.parquet"))
    from candlelake.sources.venues import VENUES

    files = {v: spark.read.schema(VENUES[v].raw_schema).parquet(str(tmp_path / f"{v}.parquet")) for v in VENUES}
    p = CandlePipeline(files, spark.read.parquet(str(tmp_path / "pm.parquet")))
    plan = physical_plan(p.dislocation())
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert marker not in plan
    # a lookback filter on the raw epoch reaches the Parquet scan
    from candlelake.operators.incremental import raw_since

    bounded = p.where_raw(raw_since(datetime(2024, 1, 1, 2))).fact()
    scan = physical_plan(bounded)
    assert "PushedFilters: [IsNotNull(open_time), GreaterThanOrEqual(open_time," in scan
    assert bounded.count() == 4


def test_session_time_zone_does_not_change_results(spark):
    p = CandlePipeline(raw_frames(spark, flagship_candles()), pair_map(spark))
    utc = sorted(tuple(r) for r in p.fact().collect())
    utc_mart = sorted(tuple(r) for r in p.dislocation().collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = sorted(tuple(r) for r in p.fact().collect())
        ny_mart = sorted(tuple(r) for r in p.dislocation().collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == ny and utc_mart == ny_mart
