"""Episodes: runs of candles in which the venues' closes stay far apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.time import candle_width_seconds, timestamp_to_epoch_seconds
from candlelake.operators.candles import venue_dislocation
from candlelake.session import new_workspace

MARKET = ["asset_pair", "granularity"]
#: Candles of one market that one window looks at: a day of minutes, 60 days of hours.
CANDLES_PER_SPAN = 1440


def wide_candles(settled: DataFrame, min_bps: float) -> DataFrame:
    """Candles whose spread, rounded to 4 decimals, is at least ``min_bps``, with the dearest and the cheapest venue.

    Of equal closes the venue first in the alphabet counts.
    """
    known = F.col("close").isNotNull()
    dearest = F.min(F.when(known, F.struct((-F.col("close")).alias("order"), "venue")))["venue"]
    cheapest = F.min(F.when(known, F.struct("close", "venue")))["venue"]
    mart = venue_dislocation(settled, {"high_venue": dearest, "low_venue": cheapest})
    bps = F.round("spread_bps", 4).cast("decimal(20,4)")  # exact, so sums don't depend on their order
    timed = mart.where(F.col("candle_start").isNotNull() & candle_width_seconds("granularity").isNotNull())
    return timed.select(*MARKET, "candle_start", bps.alias("bps"), "high_venue", "low_venue").where(F.col("bps") >= min_bps)


def _merged(parts: DataFrame, *run: str) -> DataFrame:
    """One row per run, from rows that each stand for some of its candles."""
    totals = [F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
              F.sum("candles").alias("candles"), F.sum("total").cast("decimal(38,4)").alias("total"), F.min("peak").alias("peak")]
    return parts.groupBy(*MARKET, *run).agg(*totals)


def _numbered(parts: DataFrame, *within: str) -> DataFrame:
    """Add ``run``, which rises wherever a part doesn't start where the one before it ended."""
    ordered = Window.partitionBy(*MARKET, *within).orderBy("started_at")
    broken = (~F.lag("ended_at").over(ordered).eqNullSafe(F.col("started_at"))).cast("int")
    return parts.withColumn("_broken", broken).withColumn("run", F.sum("_broken").over(ordered)).drop("_broken")


def wide_episodes(settled: DataFrame, min_bps: float = 5) -> DataFrame:
    """The longest runs of wide candles of each market, each candle one width after the one before.

    Runs are first found inside spans of ``CANDLES_PER_SPAN`` candles. Only those that
    touch the edge of their span, two a span at most, are then joined along the market,
    so no task orders all candles of a heavily traded pair.
    """
    width = candle_width_seconds("granularity")

    def span(moment: Column) -> Column:
        return F.floor(timestamp_to_epoch_seconds(moment) / (width * CANDLES_PER_SPAN))

    peak = F.struct((-F.col("bps")).alias("order"), F.col("candle_start").alias("at"), "high_venue", "low_venue")
    single = wide_candles(settled, min_bps).select(
        *MARKET, F.col("candle_start").alias("started_at"), F.timestamp_add("SECOND", width, F.col("candle_start")).alias("ended_at"),
        F.lit(1).cast("bigint").alias("candles"), F.col("bps").alias("total"), peak.alias("peak"), span(F.col("candle_start")).alias("span"),
    )
    before = F.timestamp_add("SECOND", -width, F.col("started_at"))
    runs = _merged(_numbered(single, "span"), "span", "run")
    runs = runs.withColumn("at_edge", (span(before) != F.col("span")) | (span(F.col("ended_at")) != F.col("span"))).drop("span", "run")
    path = new_workspace(settled.sparkSession, "wide-runs")
    runs.write.parquet(path)
    runs = settled.sparkSession.read.parquet(path)
    joined = _merged(_numbered(runs.where("at_edge")), "run").drop("run")
    return runs.where("not at_edge").drop("at_edge").unionByName(joined).select(
        *MARKET, "started_at", "ended_at", "candles",
        (F.col("total").cast("double") / F.col("candles")).alias("mean_bps"),
        (-F.col("peak.order")).cast("double").alias("peak_bps"),
        F.col("peak.at").alias("peak_at"), F.col("peak.high_venue").alias("high_venue"), F.col("peak.low_venue").alias("low_venue"),
    )
