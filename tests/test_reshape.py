"""Golden cases for the table transforms."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from candlelake.operators.staging import deduplicate


def test_deduplicate_golden_keeps_null_rows(spark):
    df = spark.createDataFrame([(1, "play", 1), (1, "play", 2), (2, "pause", 1), (3, None, None)],
                               "user_id int, event string, version int")
    out = deduplicate(df, ["user_id"], [F.col("version").desc()])
    assert sorted(tuple(r) for r in out.collect() if r.user_id != 3) == [(1, "play", 2), (2, "pause", 1)]
    assert out.where("user_id = 3").count() == 1
