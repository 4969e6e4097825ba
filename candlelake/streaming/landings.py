"""What each venue delivered in time, hour by hour, as a stream whose state stays small.

An hour of candles closes once the lookback after it has passed. Until then its candles
are kept as state, to count copies once; then its totals are written and its state is
dropped. Rows that land later change no closed hour and go to a table of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.functions.time import epoch_seconds_to_timestamp, timestamp_to_epoch_seconds
from candlelake.operators.staging import candle_start
from candlelake.streaming.sources import raw_stream

LOOKBACK_HOURS = 3
_HOUR = 3600


def _landings(rows: DataFrame, venue: str, lookback_hours: int) -> DataFrame:
    start = candle_start(venue)
    hour = timestamp_to_epoch_seconds(start) - F.pmod(timestamp_to_epoch_seconds(start), F.lit(_HOUR))
    closes = hour + (1 + lookback_hours) * _HOUR
    return rows.select(
        F.lit(venue).alias("venue"), hour.alias("hour"), F.timestamp_seconds(closes).alias("closes_at"),
        (F.col("_loaded_at") < epoch_seconds_to_timestamp(closes)).alias("in_time"),
        "_venue_symbol", "_granularity", start.alias("candle_start"), "_loaded_at", "_batch_id",
    ).where("hour is not null")


def hourly_totals(in_time: DataFrame, lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """``venue, hour, landed_rows, candles`` of closed hours, from rows that landed in time.

    A row names the moment when its hour closes, which lies at most one hour and the
    lookback after its landing. The watermark stays behind by as much and so never passes
    a row that lands in time. A row without a venue only moves the watermark: it is always
    the latest, so its own hour never closes.
    """
    moment = in_time.withWatermark("closes_at", f"{1 + lookback_hours} hours")
    candle = ["venue", "hour", "closes_at", "_venue_symbol", "_granularity", "candle_start"]
    copies = moment.groupBy(*candle).agg(F.count(F.lit(1)).alias("copies"))
    hours = copies.groupBy("venue", "hour", "closes_at").agg(F.sum("copies").alias("landed_rows"), F.count(F.lit(1)).alias("candles"))
    return hours.select("venue", "hour", "landed_rows", "candles")


class HourlyLandings:
    """The stream's tables under ``root``: ``hours``, ``late_rows`` and the checkpoints that let it resume."""

    def __init__(self, spark: SparkSession, raw_sources: dict[str, tuple[str, str | None]], root: str, lookback_hours: int = LOOKBACK_HOURS):
        self.spark, self.sources, self.root, self.lookback_hours = spark, raw_sources, root, lookback_hours

    def _ticks(self, moments: list[str]) -> DataFrame:
        return self.spark.createDataFrame([(m,) for m in moments], "moment string").select(F.col("moment").cast("timestamp").alias("closes_at"))

    def run(self) -> None:
        """Take in everything that has landed since the last run. Landings must arrive in the order of their time."""
        self._ticks([]).write.mode("append").parquet(f"{self.root}/ticks")
        rows = [_landings(raw_stream(self.spark, path, venue, glob), venue, self.lookback_hours) for venue, (path, glob) in self.sources.items()]
        rows = reduce(DataFrame.unionByName, rows)
        ticks = self.spark.readStream.schema("closes_at timestamp").parquet(f"{self.root}/ticks")
        in_time = rows.where("in_time").unionByName(ticks, allowMissingColumns=True)
        late = rows.where("not in_time").drop("in_time", "closes_at")
        for name, table in (("hours", hourly_totals(in_time, self.lookback_hours)), ("late_rows", late)):
            query = (
                table.writeStream.format("parquet").outputMode("append").option("path", f"{self.root}/{name}")
                .option("checkpointLocation", f"{self.root}/_checkpoints/{name}").trigger(availableNow=True).start()
            )
            query.awaitTermination()

    def finish(self) -> None:
        """Close the hours that are still open; no landing is expected any more."""
        self._ticks(["9999-01-01 00:00:00"]).write.mode("append").parquet(f"{self.root}/ticks")
        self.run()

    def hours(self) -> DataFrame:
        table = self.spark.read.schema("venue string, hour long, landed_rows long, candles long").parquet(f"{self.root}/hours")
        return table.select("venue", epoch_seconds_to_timestamp("hour").alias("hour_start"), "landed_rows", "candles")
