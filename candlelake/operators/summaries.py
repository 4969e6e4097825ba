"""Small stored summaries of what was landed each day, which answer for any span of days.

A day's summary holds its rows, a sketch of its distinct candles and a sketch of their
ages. Sketches of several days merge into that of the whole span, so a question about a
span never reads the raw rows again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.functions.time import timestamp_to_epoch_seconds
from candlelake.operators.staging import candle_start

CANDLE_BITS = 14  # distinct candles within about 1 % of the exact number
AGE_SIZE = 800  # ages within about 0.5 % of the exact rank


def daily_summaries(raw: dict[str, DataFrame]) -> DataFrame:
    """``venue, day, landed_rows, candles, ages``: one row per venue and UTC day on which it landed rows."""
    parts = []
    for venue, rows in raw.items():
        start = candle_start(venue)
        candle = ["_venue_symbol", "_granularity", F.coalesce(start.cast("string"), F.lit("none"))]
        age = timestamp_to_epoch_seconds("_loaded_at") - timestamp_to_epoch_seconds(start)
        # whole seconds, rounded down: candles start at whole seconds or, in milliseconds, part of one later
        early = F.date_format(start, "SSSSSS") > F.date_format("_loaded_at", "SSSSSS")
        parts.append(rows.select(
            F.lit(venue).alias("venue"), F.to_date("_loaded_at").alias("day"), F.xxhash64(*candle).alias("candle"),
            (age - F.when(early, 1).otherwise(0)).alias("age"),
        ))
    return reduce(DataFrame.unionByName, parts).groupBy("venue", "day").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.hll_sketch_agg("candle", CANDLE_BITS).alias("candles"),
        F.kll_sketch_agg_bigint("age", AGE_SIZE).alias("ages"),
    )


def trailing_overlap(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For each venue and day with landings, how often candles repeat and how old they are over the last ``days`` days."""
    reach = summaries.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    spans = reach.groupBy("venue", F.date_add("day", F.col("ahead")).alias("day")).agg(
        F.min("ahead").alias("nearest"), F.sum("landed_rows").alias("landed_rows"),
        F.hll_union_agg("candles").alias("candles"), F.kll_merge_agg_bigint("ages").alias("ages"),
    )
    age = lambda share: F.when(F.kll_sketch_get_n_bigint("ages") > 0, F.kll_sketch_get_quantile_bigint("ages", F.lit(share)))
    return spans.where("nearest = 0").select(
        "venue", "day", "landed_rows", F.hll_sketch_estimate("candles").alias("estimated_candles"),
        age(0.5).alias("median_age"), age(0.99).alias("p99_age"),
    )
