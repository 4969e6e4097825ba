"""Staging: venue-native raw rows -> one shared 11-column candle layout.

Every venue stages the same way: a venue literal, the audit columns renamed,
the epoch turned into a UTC ``candle_start``, the five measures read exactly as
``decimal(38,18)``, venue-only columns dropped, and finally one row per candle
key: the latest landed copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.numeric import exact_decimal
from candlelake.functions.time import epoch_to_timestamp
from candlelake.sources.venues import PRICE_COLUMNS, VENUES

SERIES_KEY = ["venue", "venue_symbol", "granularity"]
CANDLE_KEY = SERIES_KEY + ["candle_start"]
STAGED_COLUMNS = CANDLE_KEY + list(PRICE_COLUMNS) + ["_loaded_at", "_batch_id"]


def latest_first() -> list[Column]:
    """Newest landing first; the batch id breaks ties between equal landing times.

    Copies that still tie are identical in the landed data; ordering on the
    measures as well keeps the choice deterministic if they ever are not, so
    reruns agree.
    """
    return [F.col("_loaded_at").desc_nulls_last(), F.col("_batch_id").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in PRICE_COLUMNS
    ]


def candle_start(venue: str) -> Column:
    spec = VENUES[venue]
    return epoch_to_timestamp(F.col(spec.time_column), spec.epoch_unit)


def normalize(raw: DataFrame, venue: str, keep=()) -> DataFrame:
    """Project one venue's raw rows onto the staged columns, one row per landed copy.

    ``keep`` names extra columns of ``raw`` to carry along after the staged ones.
    """
    return raw.select(
        F.lit(venue).alias("venue"),
        F.col("_venue_symbol").alias("venue_symbol"),
        F.col("_granularity").alias("granularity"),
        candle_start(venue).alias("candle_start"),
        *[exact_decimal(c).alias(c) for c in PRICE_COLUMNS],
        F.col("_loaded_at"),
        F.col("_batch_id"),
        *[F.col(c) for c in keep],
    )


def deduplicate(df: DataFrame, partition_by: list[str], order_by: list[Column]) -> DataFrame:
    """First row of each partition under ``order_by``; rows holding NULLs are kept.

    NULL partition values group together. Spark plans the ``row_number() = 1``
    filter as a window group limit, so each task trims its input to one row per
    key before the shuffle.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_row_number", F.row_number().over(w)).where(F.col("_row_number") == 1).drop("_row_number")


def latest_copy(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Latest landed copy per candle key (greatest ``_loaded_at``, then ``_batch_id``)."""
    return deduplicate(df, key or CANDLE_KEY, latest_first())


def stage(raw: DataFrame, venue: str) -> DataFrame:
    """The staged view of one venue: normalized, one row per candle key."""
    return latest_copy(normalize(raw, venue))
