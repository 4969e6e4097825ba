"""Candle marts: union, pair mapping, the keyed fact and cross-venue spreads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from candlelake.functions.keys import surrogate_key
from candlelake.functions.numeric import exact_difference
from candlelake.operators.staging import CANDLE_KEY, SERIES_KEY, STAGED_COLUMNS
from candlelake.sources.venues import PAIR_MAP_COLUMNS

PAIR_COLUMNS = ["asset_pair", "base_asset", "quote_asset"]
UNIONED_COLUMNS = ["venue", "venue_symbol", *PAIR_COLUMNS, "granularity", "candle_start",
                   "open", "high", "low", "close", "volume", "_loaded_at", "_batch_id"]
FACT_COLUMNS = ["ohlc_key", *UNIONED_COLUMNS]
DISLOCATION_KEY = ["asset_pair", "granularity", "candle_start"]
DISLOCATION_COLUMNS = DISLOCATION_KEY + ["venue_count", "min_close", "max_close", "mean_close",
                                         "spread_abs", "spread_bps", "total_volume"]


def union_venues(staged: list[DataFrame]) -> DataFrame:
    """Stack staged venues by column name (UNION ALL)."""
    return reduce(DataFrame.unionByName, [df.select(*STAGED_COLUMNS) for df in staged])


def attach_pair(candles: DataFrame, pair_map: DataFrame, keep=()) -> DataFrame:
    """Inner-join the symbol map on exact (venue, venue_symbol); unmapped symbols drop out.

    The map is small and read from a file, so the planner's size estimate
    broadcasts it; if it ever outgrows the broadcast limit the same plan
    becomes a shuffle join instead of failing. ``keep`` names extra columns to carry along.
    """
    pairs = pair_map.select(*PAIR_MAP_COLUMNS)
    return candles.join(pairs, ["venue", "venue_symbol"], "inner").select(*UNIONED_COLUMNS, *keep)


def ohlc_key() -> F.Column:
    return surrogate_key(*CANDLE_KEY, types={"candle_start": TimestampNTZType()})


def key_candles(unioned: DataFrame, keep=()) -> DataFrame:
    """Add the candle surrogate key: MD5 of venue, symbol, granularity and start."""
    return unioned.select(ohlc_key().alias("ohlc_key"), *UNIONED_COLUMNS, *keep)


def with_candle_date(fact: DataFrame) -> DataFrame:
    """The fact plus its partition column (UTC date of the candle)."""
    return fact.withColumn("candle_date", F.to_date("candle_start"))


def newest_per_series(candles: DataFrame) -> DataFrame:
    """Newest candle start of every series (one row per series)."""
    return candles.groupBy(*SERIES_KEY).agg(F.max("candle_start").alias("_newest"))


def settled_candles(fact: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """Drop the newest candle of every series, which may still be forming.

    By position, not by clock. The newest start per series is a small table
    (one row per series) joined back, broadcast after a size check, so no task
    sorts or shuffles a whole hot series. ``newest`` may be given when it is
    cheaper to find elsewhere (e.g. from the raw rows, before deduplication).
    """
    from candlelake.operators.joins import join_small

    newest = newest if newest is not None else newest_per_series(fact)
    kept = join_small(fact, newest, SERIES_KEY, "inner").where(
        (F.col("candle_start") < F.col("_newest"))
        | (F.col("candle_start").isNull() & F.col("_newest").isNotNull())
    )
    return kept.select(*fact.columns)


def venue_dislocation(settled: DataFrame, also: dict[str, F.Column] | None = None) -> DataFrame:
    """Cross-venue close dispersion per (asset_pair, granularity, candle_start).

    venue_count counts rows, so two symbols of one venue count twice. The mean
    is the exact decimal sum over the count, as double; basis points are NULL
    unless the mean is positive. Groups seen on a single venue are dropped.
    ``also`` names further aggregates to carry along.
    """
    also = also or {}
    agg = settled.groupBy(*DISLOCATION_KEY).agg(
        F.count(F.lit(1)).alias("venue_count"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.try_divide(F.sum("close").cast("double"), F.count("close").cast("double")).alias("mean_close"),
        F.sum("volume").alias("total_volume"),
        *[column.alias(name) for name, column in also.items()],
    )
    spread = exact_difference(F.col("max_close"), F.col("min_close"))
    return (
        agg.where(F.col("venue_count") > 1)
        .withColumn("spread_abs", spread)
        .withColumn(
            "spread_bps",
            F.when(F.col("mean_close") > 0, F.col("spread_abs").cast("double") / F.col("mean_close") * 10000.0),
        )
        .select(*DISLOCATION_COLUMNS, *also)
    )


def spread_by_quote_asset(settled: DataFrame) -> DataFrame:
    """The spread of each candle seen on several venues, apart for every real quote asset.

    A stablecoin that loses its peg shows as a ``ratio_to_usd`` away from 1, while the
    spreads inside each quote asset stay small.
    """
    by_quote = settled.groupBy(*DISLOCATION_KEY, "quote_asset").agg(
        F.count(F.lit(1)).alias("venue_count"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.try_divide(F.sum("close").cast("double"), F.count("close").cast("double")).alias("mean_close"),
    )
    candle = Window.partitionBy(*DISLOCATION_KEY)  # a handful of quote assets each
    usd = F.max(F.when((F.col("quote_asset") == "USD") & (F.col("mean_close") > 0), F.col("mean_close"))).over(candle)
    spread = exact_difference(F.col("max_close"), F.col("min_close"))
    return by_quote.withColumns({"_rows": F.sum("venue_count").over(candle), "_usd": usd}).where("_rows > 1").select(
        *DISLOCATION_KEY, "quote_asset", "venue_count", "min_close", "max_close", "mean_close",
        spread.alias("spread_abs"),
        F.when(F.col("mean_close") > 0, spread.cast("double") / F.col("mean_close") * 10000.0).alias("spread_bps"),
        (F.col("mean_close") / F.col("_usd")).alias("ratio_to_usd"),
    )


def venue_close_deviation(settled: DataFrame) -> DataFrame:
    """Each settled close against its group's cross-venue mean, in basis points.

    Only groups with more than one row count. A group is one candle of one
    pair, so it holds a handful of rows (one per venue symbol); the statistics
    are a window over that group, one shuffle with no join back.
    """
    from pyspark.sql import Window

    group = Window.partitionBy(*DISLOCATION_KEY)
    mean = F.try_divide(F.sum("close").over(group).cast("double"), F.count("close").over(group).cast("double"))
    stats = settled.withColumn("_rows", F.count(F.lit(1)).over(group)).withColumn("mean_close", mean)
    kept = stats.where(F.col("_rows") > 1)
    deviation = F.when(
        F.col("close").isNotNull() & (F.col("mean_close") > 0),
        (F.col("close").cast("double") - F.col("mean_close")) / F.col("mean_close") * 10000.0,
    )
    return kept.select(
        *DISLOCATION_KEY, "venue", "venue_symbol", "close", "mean_close", deviation.alias("deviation_bps")
    )


def volume_by_venue(unioned: DataFrame, venues: list[str], absent_as_zero: bool) -> DataFrame:
    """Volume per (asset_pair, granularity, candle_start), one column per venue.

    ``absent_as_zero``: a venue missing from the group gives 0 (pivot style);
    otherwise it gives NULL. Either way a sum over only NULL volumes is NULL.
    """
    cols = []
    for v in venues:
        vol = F.when(F.col("venue") == v, F.col("volume"))
        if absent_as_zero:
            # rows of other venues add 0, so only an all-NULL venue sums to NULL
            vol = F.when(F.col("venue") == v, F.col("volume")).otherwise(F.lit(0).cast("decimal(38,18)"))
        cols.append(F.sum(vol).cast("decimal(38,18)").alias(v))
    return unioned.groupBy(*DISLOCATION_KEY).agg(*cols)
