"""Incremental maintenance of the candle fact.

* ``lookback_bound``      – one global restatement bound: newest target candle minus the lookback.
* ``merge_into_fact``     – delete-by-key then insert, rewriting only the candle dates the batch
                            touches (dynamic partition overwrite) after staging the merged rows.
* ``refresh``             – bound + batch + merge, with the bound pushed to the raw epoch columns.
* ``fact_versions``       – the fact after every run of a batch-by-batch replay of the landing
                            history, found in one pass instead of one job per batch.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.functions.time import ntz_literal, timestamp_to_epoch_seconds
from candlelake.operators.candles import FACT_COLUMNS, with_candle_date
from candlelake.operators.staging import SERIES_KEY, candle_start
from candlelake.sources import sinks
from candlelake.sources.tables import path_exists
from candlelake.sources.venues import VENUES

EMPTY_TARGET_ANCHOR = datetime(1970, 1, 1)


def _epoch_seconds(ts: datetime) -> int:
    return int((ts - datetime(1970, 1, 1)).total_seconds())


def lookback_bound(target: DataFrame, lookback_hours: float) -> datetime:
    """Newest ``candle_start`` of the target minus the lookback (1970-01-01 anchors an empty target)."""
    newest = target.agg(F.max("candle_start").alias("m")).first()["m"]
    return (newest or EMPTY_TARGET_ANCHOR) - timedelta(hours=lookback_hours)


def raw_since(bound: datetime):
    """Predicate factory keeping raw rows whose candle starts at or after ``bound``.

    It tests the native epoch column, so Parquet row-group statistics skip old data.
    """
    seconds = _epoch_seconds(bound)

    def predicate(venue: str) -> Column:
        spec = VENUES[venue]
        scale = 1000 if spec.epoch_unit == "MILLISECOND" else 1
        return F.col(spec.time_column) >= F.lit(seconds * scale)

    return predicate


def on_dates(dates: list) -> Column:
    """Rows of these candle dates; None among them stands for candles without a start."""
    match = F.col("candle_date").isin([d for d in dates if d is not None])
    return match | F.col("candle_date").isNull() if None in dates else match


def merge_into_fact(spark: SparkSession, batch: DataFrame, fact_path: str, work_dir: str) -> list:
    """Replace target rows whose ``ohlc_key`` is in the batch, insert the batch, keep the rest.

    A key always lands in the partition of its own candle date, so only the
    dates the batch touches are read, merged and rewritten; all other date
    partitions are left byte-for-byte untouched. The batch and the merged rows
    are written to ``work_dir`` first, so a failed final write can simply be
    retried from there. Returns the touched dates.
    """
    batch_path = f"{work_dir}/batch"
    merged_path = f"{work_dir}/merged"
    # staging copies are plain files (the date stays a column); only the final write is partitioned
    with_candle_date(batch.select(*FACT_COLUMNS)).write.mode("overwrite").parquet(batch_path)
    staged_batch = spark.read.schema(fact_schema()).parquet(batch_path)
    dates = [r["candle_date"] for r in staged_batch.select("candle_date").distinct().collect()]
    if not dates:
        return []
    target = spark.read.parquet(fact_path).where(on_dates(dates))
    kept = target.join(staged_batch.select("ohlc_key"), "ohlc_key", "left_anti")
    merged = kept.select(*FACT_COLUMNS, "candle_date").unionByName(staged_batch.select(*FACT_COLUMNS, "candle_date"))
    merged.write.mode("overwrite").parquet(merged_path)
    sinks.write_fact(spark.read.schema(fact_schema()).parquet(merged_path).select(*FACT_COLUMNS), fact_path,
                     mode="overwrite")
    return dates


def refresh(spark: SparkSession, pipeline, fact_path: str, work_dir: str, lookback_hours: float = 3) -> list:
    """One incremental run with a single global bound; returns the rewritten dates."""
    target = sinks.read_fact(spark, fact_path)
    bound = lookback_bound(target, lookback_hours)
    batch = pipeline.where_raw(raw_since(bound)).fact().where(F.col("candle_start") >= ntz_literal(bound))
    return merge_into_fact(spark, batch, fact_path, work_dir)


def refresh_per_series(spark: SparkSession, pipeline, fact_path: str, work_dir: str,
                       lookback_hours: float = 3) -> list:
    """One incremental run with a bound per series; series new to the target are taken whole.

    The per-series bounds form a small table (one row per series) that is
    joined to the raw rows before staging, so old candles never reach the
    shuffle.
    """
    target = sinks.read_fact(spark, fact_path)
    bounds = target.groupBy(*SERIES_KEY).agg(
        F.timestamp_add("SECOND", F.lit(-int(lookback_hours * 3600)), F.max("candle_start")).alias("_bound")
    )
    bounds.write.mode("overwrite").parquet(f"{work_dir}/bounds")  # the target is aggregated once for all venues
    bounds = spark.read.parquet(f"{work_dir}/bounds")

    def keep(raw: DataFrame, venue: str) -> DataFrame:
        b = bounds.where(F.col("venue") == venue).select(
            F.col("venue_symbol").alias("_venue_symbol"), F.col("granularity").alias("_granularity"), "_bound"
        )
        j = raw.join(b, ["_venue_symbol", "_granularity"], "left")
        return j.where(F.col("_bound").isNull() | (candle_start(venue) >= F.col("_bound"))).drop("_bound")

    filtered = type(pipeline)({v: keep(df, v) for v, df in pipeline.raw.items()}, pipeline.pair_map)
    return merge_into_fact(spark, filtered.fact(), fact_path, work_dir)


# ------------------------------------------------------------------ replay of the landing history

# Runs are bucketed by the hour of their first landing for the ordered scan below.
RUN_BUCKET_SECONDS = 3600


def landing_runs(pipeline) -> DataFrame:
    """One row per landing batch: first landing time and newest mapped candle start it holds."""
    from functools import reduce

    mapped = pipeline.pair_map.select("venue", "venue_symbol").distinct().withColumn("_mapped", F.lit(True))
    parts = []
    for venue, df in pipeline.raw.items():
        parts.append(
            df.select(
                F.lit(venue).alias("venue"),
                F.col("_venue_symbol").alias("venue_symbol"),
                candle_start(venue).alias("candle_start"),
                "_loaded_at",
                "_batch_id",
            )
        )
    rows = reduce(DataFrame.unionByName, parts).join(mapped, ["venue", "venue_symbol"], "left")
    return rows.groupBy("_batch_id").agg(
        F.min("_loaded_at").alias("first_loaded"),
        F.max(F.when(F.col("_mapped"), F.col("candle_start"))).alias("newest_mapped"),
    )


def replay_bounds(runs: DataFrame, lookback_hours: float) -> DataFrame:
    """Per run: whether it is the first run, and the lookback bound its incremental refresh uses.

    Runs are ordered by (first_loaded, _batch_id). The target before run p holds
    every mapped candle of runs 1..p-1, so its newest start is the running
    maximum of ``newest_mapped`` over earlier runs. That prefix maximum is a
    two-level scan: a window inside each hour bucket of runs, plus a window
    over the per-bucket maxima (one row per hour of landing history).
    """
    bucket = F.floor(timestamp_to_epoch_seconds("first_loaded") / F.lit(RUN_BUCKET_SECONDS)).cast("bigint")
    runs = runs.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy("_bucket").orderBy("first_loaded", "_batch_id")
    before = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_prev_in_bucket", F.max("newest_mapped").over(before)).withColumn(
        "_rank_in_bucket", F.row_number().over(in_bucket)
    )
    buckets = runs.groupBy("_bucket").agg(F.max("newest_mapped").alias("_bucket_max"))
    # one row per hour of landing history: bounded by the calendar span, not by the data volume
    by_bucket = Window.orderBy("_bucket")
    buckets = buckets.withColumn(
        "_prev_buckets", F.max("_bucket_max").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("_first_bucket", F.row_number().over(by_bucket) == 1)
    j = runs.join(buckets.select("_bucket", "_prev_buckets", "_first_bucket"), "_bucket")
    newest_before = F.coalesce(
        F.greatest("_prev_in_bucket", "_prev_buckets"), ntz_literal(EMPTY_TARGET_ANCHOR)
    )
    bound = F.timestamp_add("SECOND", F.lit(-int(lookback_hours * 3600)), newest_before)
    return j.select(
        "_batch_id",
        "first_loaded",
        (F.col("_first_bucket") & (F.col("_rank_in_bucket") == 1)).alias("_first_run"),
        bound.alias("_run_bound"),
    )


def fact_schema():
    from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType, TimestampNTZType

    exact = DecimalType(38, 18)
    types = {"candle_start": TimestampNTZType(), "_loaded_at": TimestampNTZType(), "candle_date": DateType()}
    for c in ("open", "high", "low", "close", "volume"):
        types[c] = exact
    return StructType([StructField(c, types.get(c, StringType())) for c in FACT_COLUMNS + ["candle_date"]])


def ensure_fact(spark: SparkSession, fact_path: str) -> None:
    """Create an empty fact table at ``fact_path`` unless one is there."""
    if not path_exists(spark, fact_path):
        spark.createDataFrame([], fact_schema()).write.mode("append").partitionBy("candle_date").parquet(fact_path)


def read_fact_table(spark: SparkSession, fact_path: str) -> DataFrame:
    return spark.read.schema(fact_schema()).parquet(fact_path)


def merge_latest_into_fact(spark: SparkSession, batch: DataFrame, fact_path: str, work_dir: str) -> list:
    """Upsert fact rows last-write-wins: per ``ohlc_key`` the greatest (_loaded_at, _batch_id) stays.

    Unlike ``merge_into_fact`` an older copy arriving late never replaces a
    newer one, and merging the same rows twice changes nothing, so stream
    replays and out-of-order files are harmless. Only touched dates are rewritten, and
    only keys of the batch are ranked; the dates' other rows pass by.
    """
    from candlelake.operators.staging import deduplicate, latest_first

    ensure_fact(spark, fact_path)
    batch_path = f"{work_dir}/batch"
    merged_path = f"{work_dir}/merged"
    with_candle_date(batch.select(*FACT_COLUMNS)).write.mode("overwrite").parquet(batch_path)
    staged_batch = spark.read.schema(fact_schema()).parquet(batch_path)
    dates = [r["candle_date"] for r in staged_batch.select("candle_date").distinct().collect()]
    if not dates:
        return []
    target = read_fact_table(spark, fact_path).where(on_dates(dates))
    keys = staged_batch.select("ohlc_key")
    copies = target.join(keys, "ohlc_key", "left_semi").unionByName(staged_batch)
    merged = target.join(keys, "ohlc_key", "left_anti").unionByName(deduplicate(copies, ["ohlc_key"], latest_first()))
    merged.write.mode("overwrite").parquet(merged_path)
    sinks.write_fact(spark.read.schema(fact_schema()).parquet(merged_path).select(*FACT_COLUMNS), fact_path)
    return dates


def replay_log(pipeline, lookback_hours: float = 3) -> DataFrame:
    """Every raw row that a batch-by-batch replay lets into the fact, staged, with its run.

    The bound only grows, so a row of run p counts from run p on when p is the
    first run or its candle starts at or after run p's bound, and never otherwise.
    """
    from functools import reduce

    from candlelake.operators.staging import normalize

    bounds = replay_bounds(landing_runs(pipeline), lookback_hours)
    parts = []
    for venue, raw in pipeline.raw.items():
        j = raw.join(bounds.withColumnRenamed("first_loaded", "_run_first_loaded"), "_batch_id", "inner")
        kept = j.where(F.col("_first_run") | (candle_start(venue) >= F.col("_run_bound")))
        parts.append(normalize(kept, venue, keep=["_run_first_loaded"]))
    return reduce(DataFrame.unionByName, parts)


def _run(first_loaded, batch_id):
    """A landing run as one value; runs compare by their first landing, then by batch id."""
    return F.struct(first_loaded.alias("first_loaded"), batch_id.alias("batch_id"))


def fact_versions(pipeline, lookback_hours: float = 3) -> DataFrame:
    """The fact rows of a batch-by-batch replay, with the run that brought each in and the one that replaced it.

    ``added_by`` and ``replaced_by`` are (first_loaded, batch_id); ``replaced_by`` is
    NULL for rows of the final fact. A row is stored once however many runs it
    outlives, so the history of all runs grows with what changed. One window per
    candle key finds the copies that were the latest when they landed.
    """
    from candlelake.operators import candles
    from candlelake.operators.staging import CANDLE_KEY
    from candlelake.sources.venues import PRICE_COLUMNS

    copies = replay_log(pipeline, lookback_hours).select(
        "*",
        _run(F.col("_run_first_loaded"), F.col("_batch_id")).alias("added_by"),
        F.struct("_loaded_at", "_batch_id", *PRICE_COLUMNS).alias("_copy"),
    )
    by_run = Window.partitionBy(*CANDLE_KEY).orderBy("added_by", F.desc("_copy"))
    latest_before = F.max("_copy").over(by_run.rowsBetween(Window.unboundedPreceding, -1))
    latest = copies.withColumn("_before", latest_before).where("_before is null or _copy > _before")
    runs = ["added_by", "replaced_by"]
    versions = latest.withColumn("replaced_by", F.lead("added_by").over(by_run))
    return candles.key_candles(candles.attach_pair(versions, pipeline.pair_map, keep=runs), keep=runs)


def fact_after_run(versions: DataFrame, first_loaded=None, batch_id: str | None = None) -> DataFrame:
    """The replayed fact as it stood after one run (after the last one when no run is given)."""
    current = F.col("replaced_by").isNull()
    if first_loaded is not None:
        run = _run(ntz_literal(first_loaded), F.lit(batch_id))
        current = (F.col("added_by") <= run) & (current | (F.col("replaced_by") > run))
    return versions.where(current).select(*FACT_COLUMNS)
