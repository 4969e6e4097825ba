"""A stored fact brought to an edited symbol map."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from candlelake.operators.remap import apply_map
from candlelake.plans import jobs
from candlelake.plans.pipeline import CandlePipeline
from candlelake.sources import sinks
from tests.helpers import pair_map, raw_frames

DAY = [datetime(2024, 1, 1) + timedelta(days=d) for d in range(5)]
OLD = [("kraken", "KEPT", "K-USD", "K", None), ("kraken", "MOVED", "M-USD", "M", "USD"), ("kraken", "GONE", "G-USD", "G", "USD")]
NEW = [OLD[0], ("kraken", "MOVED", "M-USD", "M", ""), ("coinbase", "FRESH", "F-USD", "F", "USD")]


def test_only_dates_with_changed_rows_are_rewritten(spark, tmp_path):
    candles = [("kraken", "KEPT", 0), ("kraken", "KEPT", 1), ("kraken", "MOVED", 1), ("kraken", "GONE", 2), ("coinbase", "FRESH", 3)]
    raw = raw_frames(spark, [(v, s, "1h", DAY[d], *"12131", DAY[4], "b") for v, s, d in candles])
    path = str(tmp_path / "fact")
    sinks.full_refresh_fact(CandlePipeline(raw, pair_map(spark, OLD)).fact(), path)
    files = lambda day: sorted(f for f in os.listdir(f"{path}/candle_date=2024-01-0{day}") if f.endswith(".parquet"))
    before = [files(1), files(2)]

    current = CandlePipeline(raw, pair_map(spark, NEW))
    found = {r.venue_symbol: r for r in apply_map(spark, current, path, str(tmp_path / "work")).collect()}
    assert {s: r.change for s, r in found.items()} == {"MOVED": "remapped", "GONE": "removed", "FRESH": "added"}
    assert (found["MOVED"].old_quote_asset, found["MOVED"].quote_asset) == ("USD", "")
    assert (found["GONE"].old_asset_pair, found["GONE"].asset_pair) == ("G-USD", None)
    assert (found["FRESH"].old_asset_pair, found["FRESH"].asset_pair) == (None, "F-USD")

    assert sorted(map(repr, sinks.read_fact(spark, path).collect())) == sorted(map(repr, current.fact().collect()))
    assert files(1) == before[0] and files(2) != before[1]
    assert apply_map(spark, current, path, str(tmp_path / "again")).isEmpty()


def test_edits_of_the_tables_reach_the_fact(spark, sf_small):
    changed = jobs.apply_map_edits(spark, sf_small)
    assert changed.count() == changed.select("ohlc_key").distinct().count() > 0
    current = jobs.candle_fact(spark, sf_small).select("ohlc_key", "asset_pair")
    kept = changed.where("change <> 'removed'")
    assert kept.join(current, ["ohlc_key", "asset_pair"]).count() == kept.count()
    assert changed.where("change = 'removed'").join(current, "ohlc_key", "left_semi").isEmpty()
