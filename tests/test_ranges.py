"""Ordered checks over whole tables give what one window over all rows gives."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlelake.operators import quality
from candlelake.operators.ranges import with_neighbour, with_rank


@pytest.fixture(scope="module")
def numbers(spark):
    rng = random.Random(3)
    values = [rng.randrange(400) for _ in range(900)] + [7] * 500 + [None, None]
    rng.shuffle(values)
    return spark.createDataFrame(list(enumerate(values)), "id long, v long").repartition(5)


def test_neighbours_and_ranks_cross_ranges(numbers):
    everything = Window.orderBy("v")
    multiset = lambda df: sorted((str(r.v), str(r.near)) for r in df.collect())
    before = with_neighbour(numbers, [F.col("v")], F.col("v"), "n").select("v", F.col("n.value").alias("near"))
    assert multiset(before) == multiset(numbers.select("v", F.lag("v").over(everything).alias("near")))
    after = with_neighbour(numbers, [F.col("v")], F.col("v"), "n", following=True).select("v", F.col("n.value").alias("near"))
    assert multiset(after) == multiset(numbers.select("v", F.lead("v").over(everything).alias("near")))
    ranked = with_rank(numbers, [F.col("v")], "rank").orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert [r.v for r in ranked] == sorted((r.v for r in ranked), key=lambda v: (v is not None, v))


def test_sequence_without_groups(spark):
    df = spark.createDataFrame([(i,) for i in range(0, 4000, 2) if i not in (400, 2002)] + [(10,)], "v long").repartition(7)
    bad = sorted((r.v, r.previous_value) for r in quality.check_sequential(df, "v", interval=2).collect())
    assert bad == [(10, 10), (402, 398), (2004, 2000)]
    assert quality.check_sequential(df.limit(0), "v").count() == 0


def test_ranges_without_groups(spark):
    rows = [(i, i + 10) for i in range(0, 5000, 10) if i != 2500] + [(4000, 4005), (None, 3)]
    df = spark.createDataFrame(rows, "lo long, hi long").repartition(6)
    for gaps in ("allowed", "not_allowed", "required"):
        one_task = quality.check_exclusive_ranges(df.withColumn("k", F.lit(1)), "lo", "hi", "k", gaps=gaps)
        many = quality.check_exclusive_ranges(df, "lo", "hi", gaps=gaps)
        pairs = lambda found: sorted((str(r.lo), r.hi) for r in found.collect())
        assert pairs(many) == pairs(one_task) and pairs(many)
