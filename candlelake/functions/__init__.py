"""Column expressions shared by the operators (all native Spark functions)."""

from candlelake.functions.geo import haversine_distance
from candlelake.functions.keys import NULL_KEY_MARKER, surrogate_key
from candlelake.functions.numeric import exact_decimal, safe_add, safe_divide, safe_subtract
from candlelake.functions.time import (
    EPOCH,
    candle_width_seconds,
    epoch_millis_to_timestamp,
    epoch_seconds_to_timestamp,
    epoch_to_timestamp,
    ntz_literal,
    timestamp_to_epoch_seconds,
)
from candlelake.functions.web import url_host, url_parameter, url_path

__all__ = [
    "EPOCH",
    "NULL_KEY_MARKER",
    "candle_width_seconds",
    "epoch_millis_to_timestamp",
    "epoch_seconds_to_timestamp",
    "epoch_to_timestamp",
    "exact_decimal",
    "haversine_distance",
    "safe_add",
    "safe_divide",
    "safe_subtract",
    "surrogate_key",
    "timestamp_to_epoch_seconds",
    "ntz_literal",
    "url_host",
    "url_parameter",
    "url_path",
]
