"""Each data check passes clean input and catches a planted fault (including NULL and repeated rows)."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from candlelake.operators import quality as q


@pytest.fixture(scope="module")
def rows(spark):
    data = [(1, "a", 5.0, "x"), (2, "b", None, " "), (2, "b", None, " "), (3, None, -1.0, ""), (4, "d", 11.0, "x")]
    return spark.createDataFrame(data, "id int, name string, v double, s string")


def test_not_null_unique_accepted_forbidden(rows):
    assert q.check_not_null(rows, "name").count() == 1
    assert [tuple(r) for r in q.check_unique(rows, "id").collect()] == [(2, 2)]
    assert q.check_unique(rows, "name").count() == 1  # NULL names are never duplicates
    assert {r.value: r.n_records for r in q.check_accepted_values(rows, "s", ["x"]).collect()} == {" ": 2, "": 1}
    assert {r.value for r in q.check_forbidden_values(rows, "s", ["", "zz"]).collect()} == {""}


def test_unique_combination_groups_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a")], "a int, b string")
    assert [tuple(r) for r in q.check_unique_combination(df, ["a", "b"]).collect()] == [(1, None, 2)]


def test_expression_and_range(rows):
    assert q.check_expression(rows, "v >= 0").count() == 1  # NULL passes
    assert q.check_expression(rows, ">= 0", column_name="v").count() == 1
    assert q.check_range(rows, "v", min_value=-1, max_value=11).count() == 0
    assert q.check_range(rows, "v", min_value=-1, max_value=11, inclusive=False).count() == 2
    assert q.check_range(rows, "v", min_value=0).count() == 1


def test_at_least_one_not_constant_not_empty(spark, rows):
    df = spark.createDataFrame([("g1", None), ("g1", None), ("g2", 1), ("g3", 2), ("g3", 2), ("g4", None), ("g4", 3)],
                               "g string, c int")
    assert [tuple(r) for r in q.check_at_least_one(df, "c", ["g"]).collect()] == [("g1", 2)]
    assert sorted(tuple(r) for r in q.check_not_constant(df, "c", ["g"]).collect()) == [
        ("g2", 1, 1), ("g3", 2, 2), ("g4", 3, 2)]
    empty = spark.createDataFrame([], "c int")
    assert q.check_at_least_one(empty, "c").count() == 1
    assert q.check_not_empty_string(rows, "s").count() == 3
    assert q.check_not_empty_string(rows, "s", trim_whitespace=False).count() == 1


def test_not_null_proportion_bounds(spark):
    df = spark.createDataFrame([(i, i if i < 5 else None, i if i < 9 else None) for i in range(10)],
                               "i int, point_5 int, point_9 int")
    assert q.check_not_null_proportion(df, "point_5", 0.5, 0.5).count() == 0
    assert q.check_not_null_proportion(df, "point_9", 0.9).count() == 0
    assert q.check_not_null_proportion(df, "point_9", 0.91).count() == 1


def test_equality_precision(spark):
    a = spark.createDataFrame([("1", 1.0000001), ("2", None)], "id string, float_number double")
    b = spark.createDataFrame([("1", 1.0000002), ("2", None)], "id string, float_number double")
    assert q.check_equality(a, b, precision=4).count() == 0
    assert q.check_equality(a, b, precision=8).count() == 2
    c = spark.createDataFrame([("1",)], "other string")
    with pytest.raises(ValueError):
        q.check_equality(a, c)


def test_rowcount_checks(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",)], "g string")
    b = spark.createDataFrame([("x",), ("z",)], "g string")
    assert [tuple(r) for r in q.check_equal_rowcount(a, b, ["g"]).collect()] == [("x", 2, 1, 1)]
    strict = {r.g: r.difference for r in q.check_equal_rowcount(a, b, ["g"], strict=True).collect()}
    assert strict == {"x": 1, "y": 1, "z": 1}
    assert [tuple(r) for r in q.check_fewer_rows(a, b, ["g"]).collect()] == [("x", 2, 1, 1)]
    assert q.check_fewer_rows(b, a).count() == 0 and q.check_fewer_rows(a, a).first().failures == 1


def test_cardinality_and_relationships(spark):
    child = spark.createDataFrame([(1,), (2,), (4,), (None,)], "id int")
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    assert [r.id for r in q.check_relationships(child, parent, "id", "id").collect()] == [4]
    assert q.check_relationships(child, parent, "id", "id", from_condition="id <> 4").count() == 0
    sides = {(r.side, r.id, r.n) for r in q.check_cardinality(child, parent, "id").collect()}
    assert sides == {("a_minus_b", 4, 1), ("a_minus_b", None, 1), ("b_minus_a", 3, 1)}


def test_recency(spark):
    df = spark.createDataFrame([("a", datetime(2026, 5, 31, 23)), ("b", datetime(2026, 5, 31, 21, 59)),
                                ("c", None)], "g string, t timestamp_ntz")
    stale = q.check_recency(df, "t", "hour", 2, datetime(2026, 6, 1), group_by=["g"])
    assert [r.g for r in stale.collect()] == ["b"]
    assert q.check_recency(df.limit(0), "t", "hour", 2, datetime(2026, 6, 1)).count() == 0


def test_exclusive_ranges_modes(spark):
    data = [(1, date(2020, 1, 1), date(2020, 2, 1)), (1, date(2020, 2, 1), date(2020, 3, 1)),
            (2, date(2020, 1, 1), date(2020, 2, 1)), (2, date(2020, 3, 1), date(2020, 4, 1)),
            (3, date(2020, 1, 1), date(2020, 3, 1)), (3, date(2020, 2, 1), date(2020, 4, 1)),
            (4, date(2020, 1, 1), date(2020, 1, 1)), (5, None, date(2020, 1, 1))]
    df = spark.createDataFrame(data, "k int, lo date, hi date")

    def bad(**kw):
        return sorted({r.k for r in q.check_exclusive_ranges(df, "lo", "hi", "k", **kw).collect()})

    assert bad(gaps="allowed") == [3, 4, 5]
    assert bad(gaps="not_allowed") == [2, 3, 4, 5]
    assert bad(gaps="required") == [1, 3, 4, 5]
    assert bad(gaps="allowed", zero_length_range_allowed=True) == [3, 5]


def test_sequential_numbers_and_hours(spark):
    df = spark.createDataFrame([(1, 2), (1, 4), (1, 6), (2, 2), (2, 6), (2, 6)], "col_a int, my_even_sequence int")
    bad = q.check_sequential(df, "my_even_sequence", interval=2, group_by=["col_a"]).collect()
    assert sorted((r.col_a, r.my_even_sequence) for r in bad) == [(2, 6), (2, 6)]
    ts = spark.createDataFrame([(datetime(2024, 1, 1, h),) for h in (0, 1, 2, 4)], "my_timestamp timestamp_ntz")
    gaps = q.check_sequential(ts, "my_timestamp", 1, "hour").collect()
    assert [r.my_timestamp.hour for r in gaps] == [4]
