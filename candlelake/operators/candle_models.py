"""Models on top of the candles: returns, coarser candles, value history, repairs and peg-adjusted spreads.

All of them group by candle or by period, never by a whole series, so one heavily
traded symbol spreads over as many tasks as it has candles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.numeric import exact_difference
from candlelake.functions.time import candle_width_seconds, epoch_to_timestamp, timestamp_to_epoch_seconds
from candlelake.operators.candles import DISLOCATION_KEY
from candlelake.operators.joins import join_small
from candlelake.operators.staging import CANDLE_KEY, SERIES_KEY
from candlelake.sources.venues import PRICE_COLUMNS, VENUES

#: How many candles one venue's returns are shifted against another's, either way.
MOST_LAG = 3

#: Coarser candles built from each landed width.
ROLLUPS = {"1m": ("1h", "1d"), "1h": ("1d",)}


def candle_returns(settled: DataFrame) -> DataFrame:
    """Each close against the close one candle width earlier, in basis points.

    Every candle also reports its close to the start that follows it, and one grouping
    by start brings both together. A gap has no such report, so no return spans it.
    """
    width = candle_width_seconds("granularity")
    timed = settled.where(F.col("candle_start").isNotNull() & width.isNotNull())
    reports = F.array(
        F.struct(F.lit(True).alias("own"), F.col("candle_start").alias("at")),
        F.struct(F.lit(False).alias("own"), F.timestamp_add("SECOND", width, F.col("candle_start")).alias("at")),
    )
    met = timed.select(*SERIES_KEY, "asset_pair", "close", F.inline(reports)).groupBy(*SERIES_KEY, "asset_pair", "at").agg(
        F.bool_or("own").alias("present"),
        F.max(F.when(F.col("own"), F.col("close"))).alias("close"),
        F.max(F.when(~F.col("own"), F.col("close"))).alias("previous_close"),
    )
    change = exact_difference(F.col("close"), F.col("previous_close")).cast("double")
    return met.where("present").select(
        "venue", "venue_symbol", "asset_pair", "granularity", F.col("at").alias("candle_start"), "close", "previous_close",
        F.when(F.col("previous_close") > 0, change / F.col("previous_close").cast("double") * 10000.0).alias("return_bps"),
    )


def venue_lead_lag(returns: DataFrame, most_lag: int = MOST_LAG) -> DataFrame:
    """Correlation of two venues' returns for one asset pair, with the second shifted by up to ``most_lag`` candles.

    A peak at a positive lag means that venue a, the first in the alphabet, moves first.
    The correlation is NULL for a single match and where either side never changes.
    Returns meet by candle, and each task sums up its matches for every two series.
    """
    width = candle_width_seconds("granularity")
    known = returns.where("return_bps is not null")
    market = ["asset_pair", "granularity", "candle_start"]
    ends = sorted(VENUES)
    a = known.where(F.col("venue") < ends[-1]).select(
        *market, F.col("venue").alias("venue_a"), F.col("venue_symbol").alias("venue_symbol_a"), F.col("return_bps").alias("of_a"))
    lags = F.explode(F.array(*map(F.lit, range(-most_lag, most_lag + 1)))).alias("lag")
    b = known.where(F.col("venue") > ends[0]).select("*", lags).select(
        "asset_pair", "granularity", F.timestamp_add("SECOND", -F.col("lag") * width, F.col("candle_start")).alias("candle_start"),
        F.col("venue").alias("venue_b"), F.col("venue_symbol").alias("venue_symbol_b"), "lag", F.col("return_bps").alias("of_b"))
    series = ["asset_pair", "granularity", "venue_a", "venue_symbol_a", "venue_b", "venue_symbol_b", "lag"]
    varied = (F.min("of_a") < F.max("of_a")) & (F.min("of_b") < F.max("of_b"))
    # corr itself fails on a side without variance
    related = F.try_divide(F.covar_pop("of_a", "of_b"), F.stddev_pop("of_a") * F.stddev_pop("of_b"))
    return a.join(b, market).where("venue_a < venue_b").groupBy(*series).agg(
        F.count(F.lit(1)).alias("matches"), F.when(varied, related).alias("correlation"))


def rollup_candles(settled: DataFrame) -> DataFrame:
    """Hourly and daily candles built from finer ones, with a mark for complete periods.

    Open and close come from the earliest and latest candle that has one; a period
    without any value of a measure has NULL there.
    """
    targets = reduce(
        lambda found, source: found.when(F.col("granularity") == source, F.array(*map(F.lit, ROLLUPS[source]))),
        ROLLUPS, F.when(F.lit(False), F.array(F.lit(""))),
    )
    fine = settled.where(F.col("candle_start").isNotNull()).select("*", F.explode(targets).alias("target"))
    width = candle_width_seconds("target")
    period = F.floor(timestamp_to_epoch_seconds("candle_start") / width) * width
    built = fine.withColumn("period", period).groupBy("venue", "venue_symbol", "asset_pair", "granularity", "target", "period").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("candle_start"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("candle_start"))).alias("close"),
        F.sum("volume").cast("decimal(38,18)").alias("volume"),
        F.count(F.lit(1)).alias("source_candles"),
    )
    whole = candle_width_seconds("target") / candle_width_seconds("granularity")
    return built.select(
        "venue", "venue_symbol", "asset_pair", F.col("granularity").alias("source_granularity"), F.col("target").alias("granularity"),
        epoch_to_timestamp("period", "SECOND").alias("candle_start"), *PRICE_COLUMNS, "source_candles",
        (F.col("source_candles") == whole).alias("complete"),
    )


def candle_history(landed: DataFrame) -> DataFrame:
    """Every candle's values over time: one row per version, with the time span in which it was the latest known.

    ``landed`` holds all landed copies. A version ends when a later landing differs in
    any measure; of several batches landed at one time only the greatest batch id counts.
    """
    landings = Window.partitionBy(*CANDLE_KEY).orderBy("_loaded_at", "_batch_id", *PRICE_COLUMNS)
    later = F.lead("_loaded_at").over(landings)
    deciding = landed.withColumn("_later", later).where(F.col("_later").isNull() | (F.col("_later") > F.col("_loaded_at")))
    values = F.struct(*PRICE_COLUMNS)
    versions = deciding.withColumn("_changed", ~values.eqNullSafe(F.lag(values).over(landings))).where("_changed")
    return versions.select(*CANDLE_KEY, *PRICE_COLUMNS, F.col("_loaded_at").alias("valid_from"), later.alias("valid_to"))


def faults() -> Column:
    """What is wrong with a landed candle, as text; '' for a sound one."""
    found = {f"{c} is missing": F.col(c).isNull() for c in ("candle_start", *PRICE_COLUMNS)}
    for higher, lower in (("high", "low"), ("high", "open"), ("high", "close"), ("open", "low"), ("close", "low")):
        found[f"{higher} is below {lower}"] = F.col(higher) < F.col(lower)
    found["volume is negative"] = F.col("volume") < 0
    return F.concat_ws("; ", *[F.when(wrong, F.lit(text)) for text, wrong in found.items()])


def judged_candles(landed: DataFrame) -> DataFrame:
    """Per candle key: its ``latest`` landing, the ``reason`` if that is faulty, and a sound ``replacement``.

    A replacement was landed after the candle had ended, so partial values never stand in.
    """
    content = F.struct(*content_fields())
    end = F.timestamp_add("SECOND", candle_width_seconds("granularity"), F.col("candle_start"))
    sound = (F.col("fault") == "") & (F.col("_loaded_at") >= end)
    return landed.withColumn("fault", faults()).groupBy(*CANDLE_KEY).agg(
        F.max(F.struct(*content_fields(), "fault")).alias("latest"), F.max(F.when(sound, content)).alias("replacement")
    ).withColumn("reason", F.nullif(F.col("latest.fault"), F.lit("")))


def content_fields() -> list[str]:
    """What a landing brings, in the order that decides which one is latest."""
    return ["_loaded_at", "_batch_id", *PRICE_COLUMNS]


def repairs(judged: DataFrame) -> DataFrame:
    """The candles whose latest landing is faulty: replaced by a sound landing, or quarantined with NULL values."""
    return judged.where("reason is not null").select(
        *CANDLE_KEY,
        F.when(F.col("replacement").isNull(), F.lit("quarantined")).otherwise(F.lit("replaced")).alias("outcome"),
        "reason", *[F.col(f"replacement.{c}") for c in (*PRICE_COLUMNS, "_loaded_at", "_batch_id")],
    )


def repaired_staging(judged: DataFrame) -> DataFrame:
    """Staged candles with the faulty ones replaced, and left out where nothing can replace them."""
    chosen = {c: F.when(F.col("reason").isNull(), F.col(f"latest.{c}")).otherwise(F.col(f"replacement.{c}")) for c in content_fields()}
    kept = judged.where("reason is null or replacement is not null")
    return kept.select(*CANDLE_KEY, *[chosen[c].alias(c) for c in (*PRICE_COLUMNS, "_loaded_at", "_batch_id")])


def closes_by_peg(settled: DataFrame) -> DataFrame:
    """Per pair, width and start: the closes quoted in USDT and all others, each side summed up."""
    tether, close = F.coalesce(F.col("quote_asset") == "USDT", F.lit(False)), F.col("close").cast("double")
    sides = {"usdt": tether, "other": ~tether}
    priced = {f"{q}_price": F.avg(F.when((F.col("quote_asset") == q) & (close > 0), close)) for q in ("USD", "USDT")}
    ends = {f"{f.__name__}_{side}": f(F.when(rows, close)) for side, rows in sides.items() for f in (F.min, F.max, F.sum)}
    totals = {"venue_count": F.count(F.lit(1)), "closes": F.count("close")}
    return settled.where(F.col("candle_start").isNotNull()).groupBy(*DISLOCATION_KEY).agg(
        *[c.alias(n) for n, c in (totals | priced | ends).items()]
    )


def peg_adjusted_dislocation(closes: DataFrame) -> DataFrame:
    """Cross-venue spread with USDT closes converted at the day's market rate, so a depeg is no dislocation.

    ``closes`` is the stored output of ``closes_by_peg``. The rate of a UTC day is the
    exact median over its candles priced in both; a day has at most one for each pair,
    width and start. Days without one convert at 1.
    """
    by_day = closes.withColumn("day", F.to_date("candle_start"))
    rates = by_day.groupBy("day").agg(F.median(F.col("USD_price") / F.col("USDT_price")).alias("rate"))
    rated = join_small(by_day.where("venue_count > 1"), rates, "day").withColumn("usdt_usd", F.coalesce("rate", F.lit(1.0)))
    least = F.least(F.col("min_usdt") * F.col("usdt_usd"), F.col("min_other"))
    greatest = F.greatest(F.col("max_usdt") * F.col("usdt_usd"), F.col("max_other"))
    total = F.coalesce(F.col("sum_usdt") * F.col("usdt_usd"), F.lit(0.0)) + F.coalesce("sum_other", F.lit(0.0))
    mean = F.when(F.col("closes") > 0, total / F.col("closes"))
    return rated.withColumn("mean_close", mean).select(
        *DISLOCATION_KEY, "venue_count", "usdt_usd", "mean_close",
        F.when(F.col("mean_close") > 0, F.round((greatest - least) / F.col("mean_close") * 10000.0, 4)).alias("spread_bps"),
    )
