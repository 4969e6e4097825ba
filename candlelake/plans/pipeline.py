"""The candle pipeline as lazy layers over the raw tables and the symbol map.

raw x3 -> staged (per venue) -> unioned + pair map -> keyed fact -> settled -> dislocation

Each method returns a DataFrame whose plan Catalyst optimizes as a whole; only
``settled`` and ``dislocation`` first write one small side table (column pruning reaches the Parquet scans, the symbol map
is broadcast, and each layer adds at most one shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.operators import candles, staging
from candlelake.sources.tables import read_raw, read_table
from candlelake.sources.venues import VENUES


class CandlePipeline:
    def __init__(self, raw: dict[str, DataFrame], pair_map: DataFrame):
        missing = set(VENUES) - set(raw)
        if missing:
            raise ValueError(f"raw tables missing for venues: {sorted(missing)}")
        self.raw = raw
        self.pair_map = pair_map

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> "CandlePipeline":
        return cls(read_raw(spark, source_dir), read_table(spark, source_dir, "venue_pair_map"))

    def where_raw(self, predicate_for_venue) -> "CandlePipeline":
        """A pipeline over filtered raw rows; ``predicate_for_venue(venue)`` gives a Column."""
        return CandlePipeline(
            {v: df.where(predicate_for_venue(v)) for v, df in self.raw.items()}, self.pair_map
        )

    def staged(self, venue: str) -> DataFrame:
        return staging.stage(self.raw[venue], venue)

    def normalized_all(self) -> DataFrame:
        """Every landed copy of every venue on the staged columns (before deduplication)."""
        return candles.union_venues([staging.normalize(self.raw[v], v) for v in VENUES])

    def landed_keys(self) -> DataFrame:
        """The candle key of every landed copy; no price is read."""
        return self.normalized_all().select(*staging.CANDLE_KEY)

    def candle_keys(self) -> DataFrame:
        """The key of every staged candle, mapped or not, without staging its values."""
        return self.landed_keys().distinct()

    def symbol_counts(self) -> DataFrame:
        """Per venue symbol: ``landed`` rows, ``staged`` candles, and candles in the ``fact`` (NULL if unmapped)."""
        per_candle = self.landed_keys().groupBy(*staging.CANDLE_KEY).agg(F.count(F.lit(1)).alias("copies"))
        symbol = ["venue", "venue_symbol"]
        counts = per_candle.groupBy(*symbol).agg(F.sum("copies").alias("landed"), F.count(F.lit(1)).alias("staged"))
        entries = self.pair_map.groupBy(*symbol).agg(F.count(F.lit(1)).alias("entries"))
        return counts.join(entries, symbol, "left").withColumn("fact", F.col("staged") * F.col("entries")).drop("entries")

    def staged_all(self) -> DataFrame:
        """All venues staged and stacked, mapped or not.

        The venue is part of the candle key, so one deduplication over the
        stacked rows equals stacking the per-venue staged views, with a single
        shuffle instead of one per venue.
        """
        return staging.latest_copy(self.normalized_all())

    def unioned(self) -> DataFrame:
        return candles.attach_pair(self.staged_all(), self.pair_map)

    def fact(self) -> DataFrame:
        return candles.key_candles(self.unioned())

    def newest_per_series(self) -> DataFrame:
        """Newest mapped candle start per series, from the raw rows.

        Deduplication keeps every candle key, so the newest start is the same
        before and after it; reading it off the raw rows skips a second pass
        through staging.
        """
        mapped = candles.attach_pair(self.normalized_all(), self.pair_map)
        return candles.newest_per_series(mapped)

    def settled(self) -> DataFrame:
        return candles.settled_candles(self.fact(), self.newest_per_series())

    def dislocation(self) -> DataFrame:
        return candles.venue_dislocation(self.settled())
