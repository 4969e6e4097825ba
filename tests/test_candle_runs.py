"""Episodes of wide spreads, backfill requests and lead-lag, by hand and against plain loops."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from candlelake.operators import candle_models
from candlelake.operators.backfill import plan_requests
from candlelake.operators.episodes import wide_episodes
from candlelake.operators.monitoring import missing_candles

T0 = datetime(2024, 1, 1)
WIDTH = {"1m": timedelta(minutes=1), "1h": timedelta(hours=1)}
LIMITS = {"binance_us": 500, "coinbase": 300, "kraken": 720}


def settled(spark, closes):
    """Settled candles from (pair, granularity, step, venue, close)."""
    rows = [(v, f"{pair}-{v}", pair, g, T0 + step * WIDTH[g], c) for pair, g, step, v, c in closes]
    schema = "venue string, venue_symbol string, asset_pair string, granularity string, candle_start timestamp_ntz, close string"
    return spark.createDataFrame(rows, schema).selectExpr("* except (close)", "cast(close as decimal(38,18)) close", "cast(1 as decimal(38,18)) volume")


def test_an_episode_ends_at_a_narrow_or_missing_candle(spark):
    spreads = {0: "101", 1: "102", 2: "100", 3: "99", 5: "99", 6: None}
    closes = [("X", "1h", h, "kraken", "100") for h in spreads] + [("X", "1h", h, "coinbase", c) for h, c in spreads.items()]
    closes += [("X", "1h", 1, "binance_us", "102")]
    found = sorted(wide_episodes(settled(spark, closes), 5).collect(), key=lambda r: r.started_at)
    hour = WIDTH["1h"]
    assert [(r.started_at, r.ended_at, r.candles) for r in found] == [(T0, T0 + 2 * hour, 2), (T0 + 3 * hour, T0 + 4 * hour, 1), (T0 + 5 * hour, T0 + 6 * hour, 1)]
    assert (found[0].peak_at, found[0].high_venue, found[0].low_venue) == (T0 + hour, "binance_us", "kraken")
    assert (found[0].mean_bps, found[0].peak_bps) == pytest.approx(((99.5025 + 197.3684) / 2, 197.3684))
    assert (found[1].high_venue, found[1].low_venue) == ("kraken", "coinbase")


def test_episodes_over_several_days_match_a_loop(spark):
    rng = random.Random(5)
    wide = [m for m in range(5000) if not (m % 1440 == 0 and m > 3000) and rng.random() < 0.995]
    closes = [("X", "1m", m, v, c) for m in wide for v, c in (("kraken", "100"), ("coinbase", "101"))]
    expected, start = [], wide[0]
    for a, b in zip(wide, [*wide[1:], None], strict=True):
        if b != a + 1:
            expected.append((T0 + start * WIDTH["1m"], a - start + 1))
            start = b
    found = wide_episodes(settled(spark, closes), 5).collect()
    assert sorted((r.started_at, r.candles) for r in found) == expected
    assert all(r.peak_at == r.started_at for r in found)


def greedy_requests(present, limit):
    missing = [m for m in range(min(present), max(present)) if m not in present]
    requests = []
    for m in missing:
        if requests and m < requests[-1][0] + limit:
            requests[-1][1:] = [m, requests[-1][2] + 1]
        else:
            requests.append([m, m, 1])
    return requests


def test_backfill_requests_match_a_loop(spark):
    rng = random.Random(3)
    present = {
        "coinbase": set(range(-1, 302)) - {0, 299, 300},
        "kraken": set(range(9000)) - set(range(100, 2900)) - {m for m in range(1, 8999) if rng.random() < 0.01},
        "binance_us": {m for m in range(20000) if rng.random() < 0.3 or m % 7000 < 900},
    }
    offset = timedelta(seconds=7)
    rows = [(v, "S", "1m", T0 + offset + m * WIDTH["1m"]) for v, at in present.items() for m in at]
    staged = spark.createDataFrame(rows, "venue string, venue_symbol string, granularity string, candle_start timestamp_ntz")
    found = {v: [] for v in present}
    for r in plan_requests(missing_candles(staged)).collect():
        places = [(t - T0 - offset) // WIDTH["1m"] for t in (r.request_start, r.request_end)]
        found[r.venue].append([*places, r.missing_candles])
    for venue, at in present.items():
        assert sorted(found[venue]) == greedy_requests(at, LIMITS[venue]), venue
    assert sorted(found["coinbase"]) == [[0, 299, 2], [300, 300, 1]]


def test_a_follower_shows_at_its_lag(spark):
    moves = [1.0, -2.0, 4.0, 0.5, -3.0, 2.5]
    rows = [("coinbase", "A", "X", "1h", T0 + h * WIDTH["1h"], m) for h, m in enumerate(moves)]
    rows += [("kraken", "B", "X", "1h", T0 + (h + 1) * WIDTH["1h"], m) for h, m in enumerate(moves)]
    rows += [("binance_us", "C", "X", "1h", T0 + h * WIDTH["1h"], 7.0) for h in range(2)] + [("kraken", "D", None, "1h", T0, 1.0)]
    schema = "venue string, venue_symbol string, asset_pair string, granularity string, candle_start timestamp_ntz, return_bps double"
    found = candle_models.venue_lead_lag(spark.createDataFrame(rows, schema)).collect()
    pair = {r.lag: r for r in found if (r.venue_a, r.venue_b) == ("coinbase", "kraken")}
    assert {lag: r.matches for lag, r in pair.items()} == {-3: 2, -2: 3, -1: 4, 0: 5, 1: 6, 2: 5, 3: 4}
    assert pair[1].correlation == pytest.approx(1) and abs(pair[0].correlation) < 0.99
    flat = [r for r in found if r.venue_a == "binance_us"]
    assert flat and all(r.correlation is None for r in flat)
    assert len(found) == len(pair) + len(flat)
