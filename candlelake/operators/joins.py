"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a derived, usually small side into ``big``.

    The small side is first written as a table under the session's checkpoint
    root and read back. Its size is then known from the files, so the planner
    broadcasts it only when it is under ``spark.sql.autoBroadcastJoinThreshold``
    and otherwise plans a shuffle join (where adaptive execution splits skewed
    keys). The write also cuts the small side's lineage: it is computed once and
    survives the loss of the executors that built it.
    """
    from candlelake.session import new_workspace

    spark = small.sparkSession
    path = new_workspace(spark, "join-side")
    small.write.mode("overwrite").parquet(path)
    return big.join(spark.read.parquet(path), on, how)
