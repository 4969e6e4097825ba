"""What differs between two builds of a large table, found without comparing every row.

Rows fall into buckets by their key. Each side adds up the hashes of a bucket's rows, and
only rows of buckets whose sums differ are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.operators.joins import join_small
from candlelake.operators.reshape import symmetric_diff_counts

BUCKETS = 1 << 16


def _bucket(key: list[str], buckets: int):
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def fingerprints(df: DataFrame, key: list[str], buckets: int = BUCKETS) -> DataFrame:
    """``bucket, rows, sums``: an additive 128-bit fingerprint of each bucket's rows, in any order.

    Sums are kept by 32-bit parts, which cannot overflow. A hash skips NULL values, so which
    ones are NULL is hashed as well.
    """
    values = [*df.columns, *(F.col(c).isNull() for c in df.columns)]
    hashes = [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]
    parts = [part for h in hashes for part in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]
    sums = df.select(_bucket(key, buckets).alias("bucket"), *(p.alias(f"p{i}") for i, p in enumerate(parts))).groupBy("bucket")
    sums = sums.agg(F.count(F.lit(1)).alias("rows"), *(F.sum(f"p{i}").alias(f"p{i}") for i in range(len(parts))))
    return sums.select("bucket", "rows", F.array(*(f"p{i}" for i in range(len(parts)))).alias("sums"))


def differing_buckets(left: DataFrame, right: DataFrame, key: list[str], buckets: int = BUCKETS) -> DataFrame:
    """``bucket``: where the two tables hold different rows, or the same ones a different number of times."""
    ours, theirs = (fingerprints(df, key, buckets).select("bucket", F.struct("rows", "sums").alias(side)) for df, side in ((left, "l"), (right, "r")))
    return ours.join(theirs, "bucket", "full").where(~F.col("l").eqNullSafe(F.col("r"))).select("bucket")


def diff_counts(left: DataFrame, right: DataFrame, key: list[str], buckets: int = BUCKETS) -> DataFrame:
    """One row: distinct rows only in ``left`` and only in ``right`` (NULL equals NULL).

    Both tables are read twice, but only rows of differing buckets are shuffled.
    """
    right = right.select(*left.columns)
    apart = differing_buckets(left, right, key, buckets)
    sides = [join_small(df.withColumn("bucket", _bucket(key, buckets)), apart, "bucket", "left_semi").drop("bucket") for df in (left, right)]
    return symmetric_diff_counts(*sides)
