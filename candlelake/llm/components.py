"""Connected components of a graph of document ids, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a, b``): the smallest id it is connected with.

    Each pass takes the smallest label among an id's neighbours and then that label's
    own label, so long chains shorten quickly. It ends when nothing changes.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        own = labels.join(near, "id").withColumn("lower", F.least("component", "near"))
        jump = labels.select(F.col("id").alias("lower"), F.col("component").alias("jump"))
        new = own.join(jump, "lower", "left").select("id", F.least("lower", "jump").alias("component"), F.col("component").alias("old"))
        new = stored(new, "labels")
        labels = new.select("id", "component")
        if new.where("component < old").isEmpty():
            return labels
