"""Planning of backfills: the fewest venue requests that fetch all missing candles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.time import candle_width_seconds, epoch_to_timestamp, timestamp_to_epoch_seconds
from candlelake.operators.staging import SERIES_KEY
from candlelake.sources.venues import VENUES

_REQUEST = "struct<first: bigint, last: bigint, missing: bigint, times: bigint>"


def _request(first: Column, last: Column, missing: Column, times: Column) -> Column:
    return F.struct(first, last, missing, times).cast(_REQUEST)


def _requests(gaps: Column, limit: Column) -> Column:
    """Requests for ordered gaps, each starting at the first missing candle that the one before doesn't reach.

    ``times`` repeats a request back to back, for gaps longer than the limit.
    """
    nothing = _request(F.element_at(gaps, 1)["first"] - limit, F.lit(0), F.lit(0), F.lit(0))
    start = F.struct(F.array().cast(f"array<{_REQUEST}>").alias("done"), nothing.alias("open"))

    def take(state: Column, gap: Column) -> Column:
        open_ = state["open"]
        reach = open_["first"] + limit - 1
        within = F.least(gap["last"], reach)
        grown = _request(open_["first"], within, open_["missing"] + within - gap["first"] + 1, open_["times"])
        open_ = F.when(gap["first"] <= reach, grown).otherwise(open_)
        first = F.greatest(gap["first"], reach + 1)
        full = F.floor((gap["last"] - first) / limit).cast("bigint")
        last = first + full * limit
        further = F.struct(
            F.concat(state["done"], F.array(open_, _request(first, first + limit - 1, limit, full))).alias("done"),
            _request(last, gap["last"], gap["last"] - last + 1, F.lit(1)).alias("open"),
        )
        return F.when(gap["last"] > reach, further).otherwise(F.struct(state["done"].alias("done"), open_.alias("open")))

    return F.aggregate(gaps, start, take, lambda state: F.concat(state["done"], F.array(state["open"])))


def plan_requests(gaps: DataFrame) -> DataFrame:
    """One row per request: its first and last missing candle and how many are missing in its reach.

    ``gaps`` is the output of ``monitoring.missing_candles``. A request reaches as many
    consecutive candles as its venue returns at once. Where more candles than that lie
    between two gaps, the later one starts a new request in any case; each stretch
    between such places is planned on its own, so a long series spreads over many tasks.
    """
    width = candle_width_seconds("granularity")
    limit = F.coalesce(*[F.when(F.col("venue") == v, F.lit(spec.request_limit)) for v, spec in VENUES.items()]).cast("bigint")
    seconds = timestamp_to_epoch_seconds("previous_start")
    first = F.floor(seconds / width).cast("bigint") + 1
    placed = gaps.where("missing > 0").select(
        *SERIES_KEY, F.pmod(seconds, width).alias("offset"), limit.alias("limit"), first.alias("first"), (first + F.col("missing") - 1).alias("last"),
    )
    series = Window.partitionBy(*SERIES_KEY, "offset").orderBy("first")
    apart = (F.col("first") - F.lag("last").over(series) >= F.col("limit")).cast("int")
    stretches = placed.withColumn("apart", F.coalesce(apart, F.lit(0))).withColumn("stretch", F.sum("apart").over(series))
    stretches = stretches.groupBy(*SERIES_KEY, "offset", "limit", "stretch").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("gaps"))
    planned = stretches.select(*SERIES_KEY, "offset", "limit", F.inline(_requests(F.col("gaps"), F.col("limit")))).where("times > 0")
    shift = F.explode(F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("times") - 1), lambda i: i * F.col("limit")))
    planned = planned.withColumn("shift", shift)

    def moment(place: str) -> Column:
        return epoch_to_timestamp((F.col(place) + F.col("shift")) * width + F.col("offset"), "SECOND")

    return planned.select(*SERIES_KEY, moment("first").alias("request_start"), moment("last").alias("request_end"),
                          F.col("missing").alias("missing_candles"))
