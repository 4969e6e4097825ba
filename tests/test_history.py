"""SCD2 history of the symbol map."""

from __future__ import annotations

from datetime import datetime

from candlelake.operators.history import apply_snapshot, empty_history, history_from_revisions, replay_revisions

T1, T2, T3 = datetime(2026, 3, 1), datetime(2026, 3, 2), datetime(2026, 3, 3)
SCHEMA = ("revision bigint, revised_at timestamp_ntz, venue string, venue_symbol string, asset_pair string, "
          "base_asset string, quote_asset string")


def edits(spark):
    r1 = [("binance_us", "AAAUSDT", "AAA-USD", "AAA", "USD"), ("coinbase", "BBB-USD", "BBB-USD", "BBB", "")]
    r2 = [("binance_us", "AAAUSDT", "AAA-USD", "AAA", "USDT"), ("kraken", "CCCUSD", "CCC-USD", "CCC", "USD")]
    rows = [(1, T1, *r) for r in r1] + [(2, T2, *r) for r in r2] + [(3, T3, *r) for r in r2]
    return spark.createDataFrame(rows, SCHEMA)


def _versions(df):
    return sorted((r.venue_symbol, r.quote_asset, r.valid_from, r.valid_to) for r in df.collect())


def test_replay_versions(spark, tmp_path):
    path = replay_revisions(spark, edits(spark), str(tmp_path / "snap"))
    got = _versions(spark.read.parquet(path))
    assert got == [
        ("AAAUSDT", "USD", T1, T2),
        ("AAAUSDT", "USDT", T2, None),
        ("BBB-USD", "", T1, None),  # removed from the map, left open
        ("CCCUSD", "USD", T2, None),
    ]
    assert got == _versions(history_from_revisions(edits(spark)))


def test_rerun_changes_nothing(spark):
    e = edits(spark)
    state = e.where("revision = 2")
    once = apply_snapshot(apply_snapshot(empty_history(spark), e.where("revision = 1"), T1), state, T2)
    twice = apply_snapshot(once, state, T3)
    assert _versions(once) == _versions(twice)
