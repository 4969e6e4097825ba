"""Ordered work over whole tables without gathering them in one task.

A window without groups runs in a single task. Here the rows are dealt by ranges of the
order instead, and only one row per range, the edge, is looked at across ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.operators.joins import join_small
from candlelake.session import new_workspace

RANGE, PLACE = "_range", "_place"


def deal_by_range(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """``df`` stored in ranges of the order, with each row's range and a place that rises with the order.

    Equal rows may be dealt to several ranges, so a very common value burdens no single task.
    """
    keys = [f"_order_{i}" for i in range(len(order_by))]
    tied = df.withColumns({**dict(zip(keys, order_by, strict=True)), "_tie": F.monotonically_increasing_id()})
    dealt = tied.repartitionByRange(*keys, "_tie").sortWithinPartitions(*keys, "_tie").drop(*keys, "_tie")
    dealt = dealt.withColumn(PLACE, F.monotonically_increasing_id()).withColumn(RANGE, F.shiftright(PLACE, 33))
    path = new_workspace(df.sparkSession, "ranges")
    dealt.write.parquet(path)
    return df.sparkSession.read.schema(dealt.schema).parquet(path)


def with_neighbour(df: DataFrame, order_by: list[Column], value: Column, name: str, following: bool = False) -> DataFrame:
    """Add ``value`` of the row before each row in the whole table's order, or of the one after it.

    ``name`` is a struct with the field ``value``, NULL for the first (or last) row.
    """
    dealt = deal_by_range(df.withColumn("_own", F.struct(value.alias("value"))), order_by)
    nearest, edge = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    # one row per range: what its neighbour range ends (or begins) with
    edges = dealt.groupBy(RANGE).agg(edge("_own", PLACE).alias("_edge"))
    edges = edges.select(RANGE, nearest("_edge").over(Window.orderBy(RANGE)).alias("_edge"))
    inside = nearest("_own").over(Window.partitionBy(RANGE).orderBy(PLACE))
    joined = join_small(dealt.withColumn(name, inside), edges, RANGE)
    return joined.withColumn(name, F.coalesce(name, "_edge")).drop("_own", "_edge", RANGE, PLACE)


def with_rank(df: DataFrame, order_by: list[Column], name: str) -> DataFrame:
    """Add each row's number in the whole table's order, from 1."""
    dealt = deal_by_range(df, order_by)
    ranges = dealt.groupBy(RANGE).agg(F.min(PLACE).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = F.sum("_rows").over(Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select(RANGE, (F.coalesce(earlier, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return join_small(dealt, ranges, RANGE).withColumn(name, F.col(PLACE) + F.col("_shift")).drop(RANGE, PLACE, "_shift")
