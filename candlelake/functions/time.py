"""Epoch conversions and candle widths.

Candle times are stored as ``timestamp_ntz`` holding UTC. Conversions use
``timestampadd`` on an NTZ epoch literal, which never consults the session time
zone (``timestamp_millis`` followed by a cast to NTZ would shift by it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"

# Width in seconds of each candle granularity label.
GRANULARITY_SECONDS = {"1m": 60, "1h": 3600, "1d": 86400}


def _epoch() -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{EPOCH}'")


def epoch_to_timestamp(col: Column | str, unit: str) -> Column:
    """Epoch count in ``unit`` ('MILLISECOND' or 'SECOND') as a UTC ``timestamp_ntz``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add(unit, c.cast("bigint"), _epoch())


def epoch_millis_to_timestamp(col: Column | str) -> Column:
    return epoch_to_timestamp(col, "MILLISECOND")


def epoch_seconds_to_timestamp(col: Column | str) -> Column:
    return epoch_to_timestamp(col, "SECOND")


def timestamp_to_epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since the epoch of an NTZ timestamp, rounded down."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.timestamp_diff("MICROSECOND", _epoch(), c) / F.lit(1_000_000)).cast("bigint")


def candle_width_seconds(granularity: Column | str) -> Column:
    """Seconds per candle for '1m', '1h' and '1d'; NULL for any other label."""
    g = F.col(granularity) if isinstance(granularity, str) else granularity
    expr = None
    for label, seconds in GRANULARITY_SECONDS.items():
        expr = (F.when(g == label, F.lit(seconds)) if expr is None else expr.when(g == label, F.lit(seconds)))
    return expr.cast("bigint")


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a naive datetime or 'yyyy-MM-dd HH:mm:ss[.ffffff]' text.

    Built from text, so no session or machine time zone is involved.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def utc_timestamp(instant: Column) -> Column:
    """A point in time as a zone-free timestamp in UTC, whatever the session's zone."""
    return F.convert_timezone(None, F.lit("UTC"), instant.cast("timestamp_ntz"))
