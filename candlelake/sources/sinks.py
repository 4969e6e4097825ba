"""Writers for the published layers: views, overwritten marts, the partitioned fact."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators.candles import FACT_COLUMNS, with_candle_date

FACT_PARTITION = "candle_date"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a lazy layer under a name; nothing is computed."""
    df.createOrReplaceTempView(name)
    return df


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a mart table with the rows of ``df``."""
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a table, creating it on first write."""
    df.write.mode("append").parquet(path)


def write_fact(fact: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write candle-fact rows partitioned by candle date.

    ``rebalance`` lets adaptive execution split a heavy date and merge light
    ones, so each date gets a few well-sized files instead of one file per task.
    With mode 'overwrite' and the session's dynamic overwrite setting, only the
    dates present in ``fact`` are replaced.
    """
    out = with_candle_date(fact).hint("rebalance", FACT_PARTITION)
    (
        out.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(FACT_PARTITION)
        .parquet(path)
    )


def replace_dates(rows: DataFrame, path: str, dates: list[date | None]) -> None:
    """Make ``rows`` all that the fact holds for these candle dates (None: candles without a start)."""
    write_fact(rows, path)
    left = {r[FACT_PARTITION] for r in with_candle_date(rows).select(FACT_PARTITION).distinct().collect()}
    for day in set(dates) - left:  # a dynamic overwrite leaves dates without rows alone
        folder = f"{FACT_PARTITION}={day or '__HIVE_DEFAULT_PARTITION__'}"
        overwrite_table(rows.limit(0), f"{path}/{folder}")


def full_refresh_fact(fact: DataFrame, path: str, watch: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Rebuild the whole fact table: every old partition is removed. ``watch`` may observe the rows written."""
    out = watch(with_candle_date(fact).hint("rebalance", FACT_PARTITION))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(FACT_PARTITION)
        .parquet(path)
    )


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact table's 15 columns (the partition column is derived, so it is left out)."""
    return spark.read.parquet(path).select(*FACT_COLUMNS)
