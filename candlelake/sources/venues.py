"""Venue specs: the native raw layout of each exchange and how to stage it.

Each venue lands candles in its own column layout. A spec names the raw table,
the epoch column and unit, the payload array width and the native columns in
payload order; staging is then one generic select driven by the spec.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EXACT = DecimalType(38, 18)

AUDIT_FIELDS = [
    StructField("_venue_symbol", StringType()),
    StructField("_granularity", StringType()),
    StructField("_loaded_at", TimestampNTZType()),
    StructField("_batch_id", StringType()),
]

PRICE_COLUMNS = ("open", "high", "low", "close", "volume")


@dataclass(frozen=True)
class VenueSpec:
    name: str
    raw_table: str
    time_column: str
    epoch_unit: str  # 'MILLISECOND' or 'SECOND'
    native: tuple  # (column, type) in payload order
    payload_width: int
    request_limit: int  # most candles that the venue returns at once

    @property
    def native_schema(self) -> StructType:
        return StructType([StructField(c, t) for c, t in self.native])

    @property
    def raw_schema(self) -> StructType:
        return StructType(self.native_schema.fields + AUDIT_FIELDS)

    @property
    def native_columns(self) -> list[str]:
        return [c for c, _ in self.native]


BINANCE_US = VenueSpec(
    name="binance_us",
    raw_table="binance_us_ohlc",
    time_column="open_time",
    epoch_unit="MILLISECOND",
    native=(
        ("open_time", LongType()),
        ("open", StringType()),
        ("high", StringType()),
        ("low", StringType()),
        ("close", StringType()),
        ("volume", StringType()),
        ("close_time", LongType()),
        ("quote_asset_volume", StringType()),
        ("number_of_trades", LongType()),
        ("taker_buy_base_asset_volume", StringType()),
        ("taker_buy_quote_asset_volume", StringType()),
        ("ignore", StringType()),
    ),
    payload_width=12,
    request_limit=500,
)

COINBASE = VenueSpec(
    name="coinbase",
    raw_table="coinbase_ohlc",
    time_column="time",
    epoch_unit="SECOND",
    native=(
        ("time", LongType()),
        ("low", EXACT),
        ("high", EXACT),
        ("open", EXACT),
        ("close", EXACT),
        ("volume", EXACT),
    ),
    payload_width=6,
    request_limit=300,
)

KRAKEN = VenueSpec(
    name="kraken",
    raw_table="kraken_ohlc",
    time_column="time",
    epoch_unit="SECOND",
    native=(
        ("time", LongType()),
        ("open", StringType()),
        ("high", StringType()),
        ("low", StringType()),
        ("close", StringType()),
        ("vwap", StringType()),
        ("volume", StringType()),
        ("count", LongType()),
    ),
    payload_width=8,
    request_limit=720,
)

# The configured venues, in their canonical order.
VENUES = {spec.name: spec for spec in (BINANCE_US, COINBASE, KRAKEN)}

PAIR_MAP_COLUMNS = ("venue", "venue_symbol", "asset_pair", "base_asset", "quote_asset")
PAIR_MAP_SCHEMA = StructType([StructField(c, StringType()) for c in PAIR_MAP_COLUMNS])
PAIR_MAP_EDITS_SCHEMA = StructType(
    [StructField("revision", LongType()), StructField("revised_at", TimestampNTZType())] + PAIR_MAP_SCHEMA.fields
)
PAYLOAD_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("venue", StringType()),
        StructField("venue_symbol", StringType()),
        StructField("granularity", StringType()),
        StructField("request_url", StringType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)
