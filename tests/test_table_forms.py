"""Tables as single files and as folders of part files; missing columns; values kept exactly."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from candlelake.operators import candles
from candlelake.operators.staging import normalize
from candlelake.plans import jobs
from tests.helpers import pair_map

RAW = ("binance_us_ohlc", "coinbase_ohlc", "kraken_ohlc")


@pytest.fixture(scope="module")
def as_folders(spark, sf_small, tmp_path_factory):
    """The small tables rewritten as folders of several part files."""
    root = tmp_path_factory.mktemp("folders")
    for name in (*RAW, "venue_pair_map", "venue_payloads"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def rows(df):
    return sorted(map(str, df.collect()))


def test_streams_equal_batch_jobs_on_folders(spark, as_folders):
    assert rows(jobs.stream_candles(spark, as_folders)) == rows(jobs.candle_fact(spark, as_folders))
    mart = rows(jobs.stream_dislocation(spark, as_folders))
    assert mart == rows(jobs.venue_dislocation(spark, as_folders)) and mart
    assert rows(jobs.stream_payload_landing(spark, as_folders)) == rows(jobs.payload_load_report(spark, as_folders))


def test_new_tables_are_found_and_renamed_columns_fail(spark, as_folders, tmp_path):
    for name in os.listdir(as_folders):
        os.symlink(f"{as_folders}/{name}", tmp_path / name)
    spark.createDataFrame([(7,)], "time long").write.parquet(f"{tmp_path}/okx_ohlc.parquet")
    assert jobs.union_by_pattern(spark, str(tmp_path)).where("time = 7").count() == 1
    os.unlink(tmp_path / "kraken_ohlc.parquet")
    raw = spark.read.parquet(f"{as_folders}/kraken_ohlc.parquet").withColumnRenamed("volume", "vol")
    raw.write.parquet(f"{tmp_path}/kraken_ohlc.parquet")
    with pytest.raises(ValueError, match="volume"):
        jobs.stage_kraken(spark, str(tmp_path))


def test_a_depeg_shows_between_quote_assets(spark):
    closes = [("USD", "99"), ("USD", "101"), ("USDT", "103")]
    settled = spark.createDataFrame(closes, "quote_asset string, close string").select(
        F.lit("BTC-USD").alias("asset_pair"), F.lit("1h").alias("granularity"),
        F.lit("2026-03-02").cast("timestamp_ntz").alias("candle_start"), "quote_asset", F.col("close").cast("decimal(38,18)"),
    )
    got = {r.quote_asset: (r.venue_count, r.spread_bps, r.ratio_to_usd) for r in candles.spread_by_quote_asset(settled).collect()}
    assert got == {"USD": (2, 200.0, 1.0), "USDT": (1, 0.0, 1.03)}
