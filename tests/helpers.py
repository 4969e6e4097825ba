"""Builders for small hand-made raw tables used across tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from candlelake.sources.venues import PAIR_MAP_SCHEMA, VENUES

EPOCH = datetime(1970, 1, 1)


def epoch_seconds(ts: datetime) -> int:
    return int((ts - EPOCH).total_seconds())


def raw_frames(spark, candles):
    """Raw venue tables from (venue, symbol, granularity, start, open, high, low, close, volume, loaded_at, batch).

    Prices are given as text; each venue's native layout and types are filled in.
    """
    rows = {v: [] for v in VENUES}
    for venue, symbol, gran, start, o, h, l, c, vol, loaded, batch in candles:
        t = epoch_seconds(start) if start is not None else None
        if venue == "binance_us":
            ms = t * 1000 if t is not None else None
            rows[venue].append((ms, o, h, l, c, vol, (ms + 3_599_999) if ms is not None else None, "0", 1, "0", "0",
                                "0", symbol, gran, loaded, batch))
        elif venue == "coinbase":
            exact = [None if x is None else Decimal(x) for x in (l, h, o, c, vol)]
            rows[venue].append((t, *exact, symbol, gran, loaded, batch))
        else:
            rows[venue].append((t, o, h, l, c, c, vol, 1, symbol, gran, loaded, batch))
    return {v: spark.createDataFrame(rows[v], VENUES[v].raw_schema) for v in VENUES}


def pair_map(spark, rows=None):
    rows = rows or [
        ("binance_us", "BTCUSDT", "BTC-USD", "BTC", "USDT"),
        ("coinbase", "BTC-USD", "BTC-USD", "BTC", "USD"),
        ("kraken", "XBTUSD", "BTC-USD", "BTC", "USD"),
    ]
    return spark.createDataFrame(rows, PAIR_MAP_SCHEMA)


SYMBOLS = {"binance_us": "BTCUSDT", "coinbase": "BTC-USD", "kraken": "XBTUSD"}


def physical_plan(df) -> str:
    """The physical plan text as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()
