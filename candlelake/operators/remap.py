"""Bringing a stored candle fact up to date with an edited symbol map, without a full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.operators.candles import FACT_COLUMNS, attach_pair, key_candles, with_candle_date
from candlelake.operators.history import KEY_COLUMNS, TRACKED_COLUMNS
from candlelake.operators.incremental import fact_schema, on_dates
from candlelake.operators.staging import STAGED_COLUMNS, latest_copy
from candlelake.sources import sinks

REPORT_COLUMNS = ["ohlc_key", "change", "venue", "venue_symbol", "granularity", "candle_start",
                  *[f"old_{c}" for c in TRACKED_COLUMNS], *TRACKED_COLUMNS]


def symbol_changes(fact: DataFrame, pair_map: DataFrame) -> DataFrame:
    """Symbols that the fact and the map treat differently: ``added``, ``removed`` or ``remapped``.

    What the fact's own rows say is the old mapping, so a fact that is up to date has no
    changes. Text compares exactly and NULL equals NULL.
    """
    def mappings(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*KEY_COLUMNS).agg(F.array_sort(F.collect_set(F.struct(*TRACKED_COLUMNS))).alias(name))

    both = mappings(fact, "old").join(mappings(pair_map, "new"), KEY_COLUMNS, "full").where("not (old <=> new)")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("remapped")
    values = [F.get(side, F.lit(0))[c].alias(f"{prefix}{c}") for side, prefix in (("old", "old_"), ("new", "")) for c in TRACKED_COLUMNS]
    return both.select(*KEY_COLUMNS, change.alias("change"), *values)


def apply_map(spark: SparkSession, pipeline, fact_path: str, work_dir: str) -> DataFrame:
    """Bring the fact at ``fact_path`` to the pipeline's symbol map; returns the rows that change.

    Candles of remapped symbols are taken from the fact itself, only those of added symbols are
    staged from the raw tables. Just the candle dates with a changed row are rewritten, from
    copies under ``work_dir``, so a failed write can be repeated. A symbol that the map lists
    more than once reports its first mapping.
    """
    fact = spark.read.schema(fact_schema()).parquet(fact_path)
    sinks.overwrite_table(symbol_changes(fact, pipeline.pair_map), f"{work_dir}/symbols")
    changes = spark.read.parquet(f"{work_dir}/symbols")
    symbols = changes.select(*KEY_COLUMNS)

    moved = fact.join(symbols, KEY_COLUMNS, "left_semi").select(*STAGED_COLUMNS).dropDuplicates(STAGED_COLUMNS)
    added = changes.where("change = 'added'").select(*KEY_COLUMNS)
    if not added.isEmpty():
        moved = moved.unionByName(latest_copy(pipeline.normalized_all().join(added, KEY_COLUMNS, "left_semi")))
    sinks.overwrite_table(moved, f"{work_dir}/candles")
    moved = spark.read.parquet(f"{work_dir}/candles")

    dates = [r.candle_date for r in with_candle_date(moved).select("candle_date").distinct().collect()]
    if dates:
        kept = fact.where(on_dates(dates)).join(symbols, KEY_COLUMNS, "left_anti").select(*FACT_COLUMNS)
        sinks.overwrite_table(kept.unionByName(key_candles(attach_pair(moved, pipeline.pair_map))), f"{work_dir}/rows")
        sinks.replace_dates(spark.read.parquet(f"{work_dir}/rows"), fact_path, dates)
    return key_candles(moved.join(changes, KEY_COLUMNS), keep=["change", *[f"old_{c}" for c in TRACKED_COLUMNS]]).select(*REPORT_COLUMNS)
