"""Landing monitors over the raw tables and the staged candles.

All of these are aggregations. Where a result needs distinct counts, rows are
first grouped at the finest key (which aggregates partially on each task) and
then rolled up, so no distinct pass or single task sees a whole hot series.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.numeric import exact_decimal
from candlelake.functions.time import candle_width_seconds, timestamp_to_epoch_seconds
from candlelake.operators.joins import join_small
from candlelake.operators.staging import CANDLE_KEY, SERIES_KEY, candle_start
from candlelake.sources.venues import PRICE_COLUMNS, VENUES

# Most candle starts of one series that one window partition holds when
# gaps are found: a 1m series is cut into days, a 1h series into 60-day spans.
CANDLES_PER_WINDOW_BUCKET = 1440


def raw_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw row of every venue as (venue, symbol, granularity, native time, start, audit)."""
    parts = []
    for venue, df in raw.items():
        spec = VENUES[venue]
        parts.append(
            df.select(
                F.lit(venue).alias("venue"),
                F.col("_venue_symbol").alias("venue_symbol"),
                F.col("_granularity").alias("granularity"),
                F.col(spec.time_column).cast("bigint").alias("candle_time"),
                candle_start(venue).alias("candle_start"),
                "_loaded_at",
                "_batch_id",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _candle_end(start: F.Column, granularity: F.Column) -> F.Column:
    return F.timestamp_add("SECOND", candle_width_seconds(granularity), start)


def batch_summary(raw: dict[str, DataFrame]) -> DataFrame:
    """Per (batch, venue): rows, distinct candles and series, first landing time, forming rows."""
    rows = raw_keys(raw).withColumn(
        "_forming", (_candle_end(F.col("candle_start"), F.col("granularity")) > F.col("_loaded_at")).cast("int")
    )
    per_candle = rows.groupBy("_batch_id", "venue", "venue_symbol", "granularity", "candle_time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("_forming"), F.lit(0)).alias("forming_rows"),
        F.min("_loaded_at").alias("loaded_at"),
    )
    per_series = per_candle.groupBy("_batch_id", "venue", "venue_symbol", "granularity").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("candles"),
        F.sum("forming_rows").alias("forming_rows"),
        F.min("loaded_at").alias("loaded_at"),
    )
    return per_series.groupBy("_batch_id", "venue").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("candles").cast("bigint").alias("candles"),
        F.count(F.lit(1)).alias("series"),
        F.min("loaded_at").alias("loaded_at"),
        F.sum("forming_rows").cast("bigint").alias("forming_rows"),
    )


def duplicate_landings(raw: dict[str, DataFrame]) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) with more than one copy."""
    parts = []
    for venue, df in raw.items():
        spec = VENUES[venue]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        parts.append(
            groups.select(
                F.lit(venue).alias("venue"),
                F.col(spec.time_column).cast("bigint").alias("candle_time"),
                "_venue_symbol",
                "_granularity",
                "_batch_id",
                "copies",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def late_landings(raw: dict[str, DataFrame], late_after_seconds: int = 86400) -> DataFrame:
    """Per series: rows landed more than ``late_after_seconds`` after their candle closed."""
    keys = raw_keys(raw).where(F.col("candle_start").isNotNull())
    end = _candle_end(F.col("candle_start"), F.col("granularity"))
    lag = F.floor(F.timestamp_diff("MICROSECOND", end, F.col("_loaded_at")) / F.lit(1_000_000)).cast("bigint")
    late = keys.where(end.isNotNull()).withColumn("_lag", lag).where(F.col("_lag") > late_after_seconds)
    return late.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("_lag").alias("max_lag_seconds")
    )


def restated_candles(raw: dict[str, DataFrame]) -> DataFrame:
    """Candle keys landed with more than one distinct (open, high, low, close, volume)."""
    from candlelake.operators.staging import normalize

    landed = reduce(DataFrame.unionByName, [normalize(df, v) for v, df in raw.items()])
    versions = landed.groupBy(*CANDLE_KEY, *PRICE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_landings"),
        F.min("_loaded_at").alias("_first"),
        F.max("_loaded_at").alias("_last"),
    )
    per_key = versions.groupBy(*CANDLE_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_landings").cast("bigint").alias("landings"),
        F.min("_first").alias("first_loaded"),
        F.max("_last").alias("last_loaded"),
    )
    return per_key.where(F.col("versions") > 1)


def unmapped_symbols(raw: dict[str, DataFrame], pair_map: DataFrame) -> DataFrame:
    """Symbols that land candles but have no symbol-map row (exact text match)."""
    mapped = pair_map.select("venue", "venue_symbol").distinct()
    orphans = raw_keys(raw).join(mapped, ["venue", "venue_symbol"], "left_anti")
    per_candle = orphans.groupBy("venue", "venue_symbol", "granularity", "candle_time").agg(
        F.count(F.lit(1)).alias("rows"), F.min("candle_start").alias("candle_start")
    )
    return per_candle.groupBy("venue", "venue_symbol").agg(
        F.sum("rows").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("candle_keys"),
        F.min("candle_start").alias("first_candle"),
        F.max("candle_start").alias("last_candle"),
    )


def distinct_candle_estimate(raw: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog estimate of distinct candles per venue table."""
    parts = []
    for venue, df in raw.items():
        spec = VENUES[venue]
        key = F.struct("_venue_symbol", "_granularity", F.col(spec.time_column))
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.approx_count_distinct(key, rsd).cast("bigint").alias("estimated_candles"),
            ).select(F.lit(venue).alias("venue"), "rows", "estimated_candles")
        )
    return reduce(DataFrame.unionByName, parts)


def _timed_series(staged: DataFrame) -> DataFrame:
    width = candle_width_seconds("granularity")
    return (
        staged.where(F.col("candle_start").isNotNull())
        .withColumn("_width", width)
        .where(F.col("_width").isNotNull())
        .withColumn("_epoch", timestamp_to_epoch_seconds("candle_start"))
    )


def series_coverage(staged: DataFrame) -> DataFrame:
    """Per series: first and last candle, candles present, expected between them, missing."""
    agg = _timed_series(staged).groupBy(*SERIES_KEY).agg(
        F.min("candle_start").alias("first_candle"),
        F.max("candle_start").alias("last_candle"),
        F.count("candle_start").alias("candles"),  # staged rows are unique per start
        F.min("_epoch").alias("_lo"),
        F.max("_epoch").alias("_hi"),
        F.first("_width").alias("_width"),
    )
    expected = (F.floor((F.col("_hi") - F.col("_lo")) / F.col("_width")) + 1).cast("bigint")
    return agg.select(
        *SERIES_KEY, "first_candle", "last_candle", "candles", expected.alias("expected"),
        (expected - F.col("candles")).alias("missing"),
    )


def _bucketed(df: DataFrame) -> DataFrame:
    return _timed_series(df).withColumn(
        "_bucket", F.floor(F.col("_epoch") / (F.col("_width") * CANDLES_PER_WINDOW_BUCKET)).cast("bigint")
    )


def missing_candles(staged: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Candles that do not follow the previous one of their series by exactly one width.

    The previous candle is found without a window over a whole series: each
    series is cut into buckets of at most ``CANDLES_PER_WINDOW_BUCKET`` starts,
    ``lag`` runs inside a bucket, and a bucket's first candle takes the last
    start of the nearest earlier bucket from a small per-bucket table.
    ``keys`` may be any frame holding the same candle keys (such as the landed
    rows before deduplication); the per-bucket table is then read off it, so
    the staging shuffle is not run a second time to build that table.
    """
    timed = _bucketed(staged)
    inner = Window.partitionBy(*SERIES_KEY, "_bucket").orderBy("candle_start")
    timed = timed.withColumn("_prev_in_bucket", F.lag("candle_start").over(inner))
    edge_rows = timed if keys is None else _bucketed(keys)
    edges = edge_rows.groupBy(*SERIES_KEY, "_bucket").agg(F.max("candle_start").alias("_bucket_last"))
    by_bucket = Window.partitionBy(*SERIES_KEY).orderBy("_bucket")
    edges = edges.withColumn("_prev_bucket_last", F.lag("_bucket_last").over(by_bucket)).drop("_bucket_last")
    joined = join_small(timed, edges, SERIES_KEY + ["_bucket"], "left")
    previous = F.coalesce(F.col("_prev_in_bucket"), F.col("_prev_bucket_last"))
    out = joined.withColumn("previous_start", previous).where(F.col("previous_start").isNotNull())
    gap = F.col("_epoch") - timestamp_to_epoch_seconds("previous_start")
    out = out.where(gap != F.col("_width"))
    return out.select(
        *SERIES_KEY, "candle_start", "previous_start",
        (F.floor(gap / F.col("_width")) - 1).cast("bigint").alias("missing"),
    )


def missing_candle_starts(gaps: DataFrame) -> DataFrame:
    """Every candle start absent from its series, expanded from gap rows.

    ``gaps`` is the output of ``missing_candles``: (series, candle_start,
    previous_start, missing). Each gap is cut into chunks of at most
    ``CANDLES_PER_WINDOW_BUCKET`` starts before expanding, so a gap of weeks of
    minute candles spreads over many rows instead of one huge array.
    """
    width = candle_width_seconds("granularity")
    g = gaps.where(F.col("missing") > 0).withColumn("_width", width)
    chunk = F.lit(CANDLES_PER_WINDOW_BUCKET)
    chunks = g.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("missing") - 1) / chunk).cast("bigint")))
    )
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(F.col("missing"), (F.col("_chunk") + 1) * chunk)
    steps = chunks.withColumn("_k", F.explode(F.sequence(lo, hi)))
    start = F.timestamp_add("SECOND", F.col("_k") * F.col("_width"), F.col("previous_start"))
    return steps.select(*SERIES_KEY, start.alias("candle_start"))
