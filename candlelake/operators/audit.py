"""Reconciliation of the incremental fact against a full refresh.

Every check works on scratch copies under the checkpoint root, so the
published fact table is never modified.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.operators import incremental
from candlelake.operators.staging import latest_copy, normalize
from candlelake.session import new_workspace
from candlelake.sources import sinks
from candlelake.functions.time import ntz_literal

RESTATED_CLOSE = "99999"
RESTATEMENT_BATCH = "restatement-proof"


def _diff_counts(left: DataFrame, right: DataFrame) -> tuple[int, int]:
    return left.subtract(right).count(), right.subtract(left).count()


def _copy_fact(spark: SparkSession, src: str, purpose: str) -> str:
    dst = new_workspace(spark, purpose)
    sinks.full_refresh_fact(sinks.read_fact(spark, src), dst)
    return dst


def restatement_row(raw_binance: DataFrame, symbol: str = "BTCUSDT", granularity: str = "1h") -> DataFrame:
    """The newest candle of one binance series landed again an hour later with close 99999.

    ``high`` is raised to at least the new close so the OHLC invariants still hold.
    """
    series = raw_binance.where((F.col("_venue_symbol") == symbol) & (F.col("_granularity") == granularity))
    staged = latest_copy(normalize(series, "binance_us"))
    newest = staged.orderBy(F.col("candle_start").desc()).limit(1).select("candle_start", "_loaded_at", "_batch_id")
    cols = [c for c in raw_binance.columns]
    src = series.alias("r").join(
        newest.alias("n"),
        (F.col("r._loaded_at") == F.col("n._loaded_at")) & (F.col("r._batch_id") == F.col("n._batch_id"))
        & (F.timestamp_add("MILLISECOND", F.col("r.open_time"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
           == F.col("n.candle_start")),
    ).select([F.col(f"r.{c}").alias(c) for c in cols]).limit(1)
    high = F.greatest(F.col("high").cast("decimal(38,18)"), F.lit(RESTATED_CLOSE).cast("decimal(38,18)"))
    return src.withColumn("close", F.lit(RESTATED_CLOSE)).withColumn(
        "high", F.regexp_replace(high.cast("string"), r"\.?0+$", "")
    ).withColumn("_loaded_at", F.timestamp_add("HOUR", F.lit(1), F.col("_loaded_at"))).withColumn(
        "_batch_id", F.lit(RESTATEMENT_BATCH)
    ).select(*cols)


def verify_incremental(spark: SparkSession, pipeline, cutoff, lookback_hours: float = 3) -> DataFrame:
    """One row per check: check_name, passed, left_only, right_only, row_count.

    * rerun        – an incremental run over a full refresh with unchanged raw rows changes nothing.
    * restatement  – re-landing the newest BTCUSDT 1h candle with a new close restates it in place.
    * full_refresh – the incremental build (target before ``cutoff`` + one run) equals a full refresh.
    """
    full_path = new_workspace(spark, "audit-full")
    sinks.full_refresh_fact(pipeline.fact(), full_path)
    full = sinks.read_fact(spark, full_path)
    full_rows = full.count()
    results = []

    rerun_path = _copy_fact(spark, full_path, "audit-rerun")
    incremental.refresh(spark, pipeline, rerun_path, new_workspace(spark, "audit-rerun-work"), lookback_hours)
    rerun = sinks.read_fact(spark, rerun_path)
    lo, ro = _diff_counts(rerun, full)
    results.append(("rerun", lo == 0 and ro == 0, lo, ro, rerun.count()))

    extra = restatement_row(pipeline.raw["binance_us"]).cache()
    relanded = dict(pipeline.raw)
    relanded["binance_us"] = pipeline.raw["binance_us"].unionByName(extra)
    restated_pipeline = type(pipeline)(relanded, pipeline.pair_map)
    restate_path = _copy_fact(spark, full_path, "audit-restatement")
    incremental.refresh(spark, restated_pipeline, restate_path, new_workspace(spark, "audit-restatement-work"),
                        lookback_hours)
    restated = sinks.read_fact(spark, restate_path)
    target_key = restated_pipeline.where_raw(lambda v: F.col("_batch_id") == RESTATEMENT_BATCH).fact().select(
        "ohlc_key")
    dup_keys = restated.groupBy("ohlc_key").count().where(F.col("count") > 1).count()
    wrong_close = restated.join(target_key, "ohlc_key", "left_semi").where(
        ~F.col("close").eqNullSafe(F.lit(RESTATED_CLOSE).cast("decimal(38,18)"))
    ).count()
    restated_rows = restated.count()
    has_target = target_key.count() > 0
    results.append(("restatement", dup_keys == 0 and wrong_close == 0 and has_target and restated_rows == full_rows,
                    dup_keys, wrong_close if has_target else 1, restated_rows))

    inc_path = new_workspace(spark, "audit-incremental")
    early = pipeline.where_raw(lambda v: F.col("_loaded_at") < ntz_literal(cutoff))
    sinks.full_refresh_fact(early.fact(), inc_path)
    incremental.refresh(spark, pipeline, inc_path, new_workspace(spark, "audit-incremental-work"), lookback_hours)
    inc = sinks.read_fact(spark, inc_path)
    lo, ro = _diff_counts(inc, full)
    results.append(("full_refresh", lo == 0 and ro == 0, lo, ro, inc.count()))

    schema = "check_name string, passed boolean, left_only bigint, right_only bigint, row_count bigint"
    return spark.createDataFrame(results, schema)
