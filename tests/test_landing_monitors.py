"""Landing monitors on a few landed rows, worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

from candlelake.operators import monitoring
from candlelake.operators.staging import stage
from tests.helpers import epoch_seconds, raw_frames

H0, H1 = datetime(2024, 1, 1), datetime(2024, 1, 1, 1)
AT = {"b1": H0 + timedelta(minutes=30), "b2": H1 + timedelta(minutes=30), "b3": H1 + timedelta(hours=25), "b4": H1 + timedelta(hours=48, seconds=10)}


def landed(spark):
    rows = [("kraken", "XBTUSD", H0, "100", "b1"), ("kraken", "XBTUSD", H0, "100", "b1"),  # an exact copy, still forming
            ("kraken", "XBTUSD", H0, "101", "b2"), ("kraken", "XBTUSD", H1, "7", "b2"), ("kraken", "XBTUSD", H1, "7", "b3"),
            ("coinbase", "BTC-USD", H0, "100", "b4"), ("coinbase", "BTC-USD", None, "100", "b4")]
    return raw_frames(spark, [(v, s, "1h", start, c, c, c, c, "1", AT[b], b) for v, s, start, c, b in rows])


def test_batches_count_rows_candles_and_forming_ones(spark):
    found = {(r._batch_id, r.venue): (r.rows, r.candles, r.series, r.loaded_at, r.forming_rows) for r in monitoring.batch_summary(landed(spark)).collect()}
    assert found == {("b1", "kraken"): (2, 1, 1, AT["b1"], 2), ("b2", "kraken"): (2, 2, 1, AT["b2"], 1),
                     ("b3", "kraken"): (1, 1, 1, AT["b3"], 0), ("b4", "coinbase"): (2, 2, 1, AT["b4"], 0)}


def test_only_copies_inside_a_batch_are_duplicates(spark):
    (row,) = monitoring.duplicate_landings(landed(spark)).collect()
    assert (row.venue, row.candle_time, row._batch_id, row.copies) == ("kraken", epoch_seconds(H0), "b1", 2)


def test_a_landing_a_day_after_the_close_is_not_late_yet(spark):
    """The second hour closes at 02:00 and lands again exactly a day later."""
    assert [tuple(r) for r in monitoring.late_landings(landed(spark)).collect()] == [("coinbase", "BTC-USD", "1h", 1, 172810)]


def test_equal_values_landed_twice_are_no_restatement(spark):
    (row,) = monitoring.restated_candles(landed(spark)).collect()
    assert (row.candle_start, row.versions, row.landings, row.first_loaded, row.last_loaded) == (H0, 2, 3, AT["b1"], AT["b2"])
