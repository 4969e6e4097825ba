"""Gaps, volumes and spreads of a few candles, worked out by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from candlelake.plans import jobs
from candlelake.sources.venues import VENUES
from tests.helpers import pair_map, raw_frames

HOUR = [datetime(2024, 1, 1, h) for h in range(6)]
CANDLES = [  # venue, symbol, hour, close, volume
    ("binance_us", "BTCUSDT", 0, "100", "1"), ("binance_us", "BTCUSDT", 1, "101", "2"), ("binance_us", "BTCUSDT", 4, "104", "3"),
    ("coinbase", "BTC-USD", 0, "102", "5"), ("coinbase", "BTC-USD", 1, "103", None), ("coinbase", "BTC-USD", 2, "900", "7"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("hand-worked")
    rows = [(v, s, "1h", HOUR[h], c, c, c, c, vol, HOUR[5], "b1") for v, s, h, c, vol in CANDLES]
    for venue, df in raw_frames(spark, rows).items():
        df.write.parquet(f"{root}/{VENUES[venue].raw_table}.parquet")
    pair_map(spark).write.parquet(f"{root}/venue_pair_map.parquet")
    return str(root)


def test_gaps(spark, folder):
    gaps = jobs.missing_candles(spark, folder).collect()
    assert [tuple(r) for r in gaps] == [("binance_us", "BTCUSDT", "1h", HOUR[4], HOUR[1], 2)]
    assert sorted(r.candle_start for r in jobs.missing_candle_starts(spark, folder).collect()) == HOUR[2:4]
    coverage = {r.venue: (r.first_candle, r.last_candle, r.candles, r.expected, r.missing) for r in jobs.series_coverage(spark, folder).collect()}
    assert coverage == {"binance_us": (HOUR[0], HOUR[4], 3, 5, 2), "coinbase": (HOUR[0], HOUR[2], 3, 3, 0)}


def test_volumes(spark, folder):
    wide = {r.candle_start.hour: (r.binance_us, r.coinbase, r.kraken) for r in jobs.venue_volume_pivot(spark, folder).collect()}
    assert wide == {0: (1, 5, 0), 1: (2, 0, 0), 2: (0, 7, 0), 4: (3, 0, 0)}
    total = {r.candle_start.hour: r.total_volume for r in jobs.cross_venue_volume_sum(spark, folder).collect()}
    assert total == {0: 6, 1: 2, 2: 7, 4: 3}


def test_spreads(spark, folder):
    """The newest candle of each venue (hours 4 and 2) may still be forming and doesn't count."""
    deviation = {(r.candle_start.hour, r.venue): r.deviation_bps for r in jobs.venue_close_deviation(spark, folder).collect()}
    assert deviation == pytest.approx({
        (0, "binance_us"): -1e4 / 101, (0, "coinbase"): 1e4 / 101, (1, "binance_us"): -1e4 / 102, (1, "coinbase"): 1e4 / 102,
    })
    mean, most = (2e4 / 101 + 2e4 / 102) / 2, 2e4 / 101
    (day,) = jobs.daily_spread_summary(spark, folder).collect()
    assert (day.day, day.candles, day.max_spread_abs, day.total_volume) == (HOUR[0].date(), 2, Decimal(2), Decimal(8))
    assert (day.mean_spread_bps, day.max_spread_bps) == pytest.approx((mean, most))
    (pair,) = jobs.spread_summary(spark, folder).collect()
    assert (pair.asset_pair, pair.candles, pair.comparable_candles) == ("BTC-USD", 6, 2)
    assert (pair.mean_spread_bps, pair.max_spread_bps) == pytest.approx((mean, most))
