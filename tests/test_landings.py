"""Point-in-time mapping, landing summaries and the hourly stream, on hand-made rows and by brute force."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from candlelake.operators.history import attach_pair_as_of, history_from_revisions
from candlelake.plans import jobs
from candlelake.sources.venues import PAIR_MAP_EDITS_SCHEMA, VENUES
from candlelake.streaming.landings import HourlyLandings
from tests.helpers import raw_frames

T = datetime(2024, 1, 1, 10)


def test_candles_keep_the_pair_of_their_time(spark):
    at = lambda minutes: T + timedelta(minutes=minutes)
    edits = [
        (1, at(0), "kraken", "X", "X-USD", "X", "USD"), (1, at(0), "kraken", "GONE", "G-USD", "G", "USD"),
        (2, at(137), "kraken", "X", "X-USD", "X", "USDT"),  # 12:17
        (3, at(200), "kraken", "X", "X-USD", "X", "USDT"),
    ]
    history = history_from_revisions(spark.createDataFrame(edits, PAIR_MAP_EDITS_SCHEMA))
    starts = [("X", at(-600)), ("X", at(120)), ("X", at(137)), ("X", at(180)), ("X", None), ("GONE", at(900)), ("NEVER", at(0))]
    candles = spark.createDataFrame([("kraken", s, t) for s, t in starts], "venue string, venue_symbol string, candle_start timestamp_ntz")
    got = {(r.venue_symbol, r.candle_start): r.quote_asset for r in attach_pair_as_of(candles, history).collect()}
    assert got == dict(zip(starts[:6], ["USD", "USD", "USDT", "USDT", "USDT", "USD"], strict=True))


def landed(hour, minute, second, symbol="BTC-USD", start_hour=0, venue="coinbase"):
    loaded = datetime(2024, 1, 1, hour, minute, second)
    return (venue, symbol, "1h", datetime(2024, 1, 1, start_hour), "1", "1", "1", "1", "1", loaded, f"b{hour}-{minute}-{second}")


@pytest.mark.parametrize("batches", [1, 4])
def test_hours_close_after_the_lookback(spark, tmp_path, batches):
    rows = [
        landed(10, 30, 0, start_hour=10), landed(11, 0, 0, start_hour=10), landed(12, 0, 0, "ETH-USD", 10), landed(12, 30, 0, start_hour=12),
        landed(13, 59, 59, "SOL-USD", 10), landed(14, 0, 0, "ADA-USD", 10),  # in time, and too late
        landed(20, 0, 0, start_hour=19), landed(20, 0, 1, start_hour=10), landed(20, 1, 0, start_hour=12),
    ]
    stream = HourlyLandings(spark, {v: (f"{tmp_path}/{s.raw_table}", None) for v, s in VENUES.items()}, f"{tmp_path}/out")
    size = math.ceil(len(rows) / batches)
    for i in range(0, len(rows), size):  # landed bit by bit, the stream resumes each time
        for venue, df in raw_frames(spark, rows[i : i + size]).items():
            df.write.mode("append").parquet(f"{tmp_path}/{VENUES[venue].raw_table}")
        stream.run()
    stream.finish()
    assert sorted((r.hour_start.hour, r.landed_rows, r.candles) for r in stream.hours().collect()) == [(10, 4, 3), (12, 1, 1), (19, 1, 1)]
    late = spark.read.parquet(f"{tmp_path}/out/late_rows").collect()
    assert sorted(r._batch_id for r in late) == ["b14-0-0", "b20-0-1", "b20-1-0"]


def test_hourly_landings_of_the_tables(spark, sf_small):
    epoch, expected = datetime(1970, 1, 1), defaultdict(list)
    for venue, spec in VENUES.items():
        for r in spark.read.parquet(f"{sf_small}/{spec.raw_table}.parquet").collect():
            if r[spec.time_column] is not None:
                start = epoch + timedelta(seconds=r[spec.time_column] / (1000 if spec.epoch_unit == "MILLISECOND" else 1))
                hour = start.replace(minute=0, second=0, microsecond=0)
                if r._loaded_at < hour + timedelta(hours=4):
                    expected[venue, hour].append((r._venue_symbol, r._granularity, start))
    got = {(r.venue, r.hour_start): (r.landed_rows, r.candles) for r in jobs.stream_hourly_landings(spark, sf_small).collect()}
    assert got == {key: (len(rows), len(set(rows))) for key, rows in expected.items()}


def test_summaries_answer_for_a_week(spark, sf_small):
    landings = defaultdict(list)
    for venue, spec in VENUES.items():
        for r in spark.read.parquet(f"{sf_small}/{spec.raw_table}.parquet").collect():
            start = r[spec.time_column]
            start = None if start is None else start / (1000 if spec.epoch_unit == "MILLISECOND" else 1)
            age = None if start is None else math.floor((r._loaded_at - datetime(1970, 1, 1)).total_seconds() - start)
            landings[venue, r._loaded_at.date()].append(((r._venue_symbol, r._granularity, start), age))
    got = jobs.landing_overlap(spark, sf_small).collect()
    assert {(r.venue, r.day) for r in got} == set(landings)
    for r in got:
        window = [x for back in range(7) for x in landings.get((r.venue, r.day - timedelta(days=back)), [])]
        distinct, ages = len({c for c, _ in window}), sorted(a for _, a in window if a is not None)
        assert r.landed_rows == len(window) and abs(r.estimated_candles - distinct) <= 0.05 * distinct
        for share, age in ((0.5, r.median_age), (0.99, r.p99_age)):
            low, high = ages.index(age) + 1, len(ages) - ages[::-1].index(age)
            wanted, slack = math.ceil(share * len(ages)), 1 + 0.02 * len(ages)
            assert low - slack <= wanted <= high + slack


def test_closes_of_the_most_landed_symbols(spark, sf_small):
    wide = jobs.top_symbol_closes(spark, sf_small)
    top = [r.venue_symbol for r in jobs.top_symbols(spark, sf_small).collect()]
    assert wide.columns == ["candle_start", *top]
    staged = {(r.candle_start, r.venue_symbol): r.close for r in jobs.stage_binance(spark, sf_small).where("granularity = '1h'").collect() if r.venue_symbol in top}
    rows = wide.collect()
    assert {(r.candle_start, s) for r in rows for s in top if r[s] is not None} == {k for k, close in staged.items() if close is not None}
    assert all(r[s] == staged.get((r.candle_start, s)) for r in rows for s in top)
