"""Helpers shared by the text-corpus operators.

Every operator names its own id and text columns and selects only those from its
input, so extra columns of any name neither clash nor travel through a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.session import new_workspace
from candlelake.sources.tables import table_path


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "documents"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    Later stages then start from files that survive a lost executor, and the
    planner knows the table's real size.
    """
    spark = df.sparkSession
    path = new_workspace(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``stored`` for the time of a block, whose end removes the files again."""
    spark = df.sparkSession
    path = new_workspace(spark, purpose)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def in_places(df: DataFrame, place: Column, marked: DataFrame, inside: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``place``, a whole number, is in the only column of ``marked`` (or is not, with ``inside=False``).

    Each task gets one bit for every place in the ranges of 32,768 that have a mark, so
    ``df`` isn't shuffled, however wide its rows are. Places should therefore lie close together.
    """
    mark = F.col(marked.columns[0])
    ranges = marked.groupBy(F.bitmap_bucket_number(mark).alias("range")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(ranges["bits"], F.floor(at / 8) + 1, F.lit(1))), 16, 10).cast("int")
    has_mark = (F.bitmap_bucket_number(place) == ranges["range"]) & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return df.join(F.broadcast(ranges), has_mark, "left_semi" if inside else "left_anti")


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def parts_by_bytes(batch: pa.RecordBatch, text: int, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts (column ``text``) have about ``size`` bytes together, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist()] if len(batch) else []
    for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
        yield batch.slice(start, end - start)


def texts_by_bytes(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow array in lists of a few megabytes, one text at least; NULL counts as empty."""
    for part in parts_by_bytes(pa.RecordBatch.from_arrays([texts], names=["text"]), 0):
        yield [t or "" for t in part[0].to_pylist()]


def positions_by_range(df: DataFrame, group: str, order: str, purpose: str) -> tuple[DataFrame, DataFrame]:
    """Number the rows of each group in order without gathering a group in one task.

    Rows are dealt by ranges of (group, order) and stored in that order with their
    place in the range. The second table has one row per range and group with the
    place of its first row (``first``) and the rows of that group in earlier ranges
    (``before``), so a row's number is ``before + place - first``.
    """
    from pyspark.sql import Window

    dealt = (
        df.repartitionByRange(group, order)
        .sortWithinPartitions(group, order)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("range", F.shiftright("place", 33))
    )
    dealt = stored(dealt, purpose)
    ranges = dealt.groupBy(group, "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return dealt, ranges.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).drop("rows")
