"""Golden cases for the column functions."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from candlelake.functions import (
    epoch_millis_to_timestamp,
    exact_decimal,
    haversine_distance,
    safe_add,
    safe_divide,
    safe_subtract,
    surrogate_key,
    url_host,
    url_parameter,
    url_path,
)


def test_surrogate_key_golden(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c")], "column_1 string, column_2 string, column_3 string")
    got = [r[0] for r in df.select(surrogate_key("column_1", "column_2", "column_3")).collect()]
    assert got == ["7b193b3d33184464106f41ddf733783b", "4f32a73dc87b7bbb7a654d8898d58c7e"]


def test_surrogate_key_null_differs_from_empty(spark):
    df = spark.createDataFrame([("a", None), ("a", "")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys[0] != keys[1]
    flat = [r[0] for r in df.select(surrogate_key("x", "y", treat_nulls_as_empty=True)).collect()]
    assert flat[0] == flat[1]


def test_epoch_conversion_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1719849600123,), (None,)], "ms bigint")
        got = [r[0] for r in df.select(epoch_millis_to_timestamp("ms")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [datetime(2024, 7, 1, 16, 0, 0, 123000), None]


def test_exact_decimal_keeps_all_digits_and_fails_on_text(spark):
    df = spark.createDataFrame([("64000.123456789012345678",), (None,)], "v string")
    got = [r[0] for r in df.select(exact_decimal("v")).collect()]
    assert got == [Decimal("64000.123456789012345678"), None]
    bad = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(Exception):
        bad.select(exact_decimal("v")).collect()


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None), (None, None, 2)], "a int, b int, c int")
    rows = df.select(safe_add("a", "b", "c").alias("s"), safe_subtract("a", "b", "c").alias("d")).collect()
    assert [r.s for r in rows] == [4, 0, 2]
    assert [r.d for r in rows] == [-2, 0, -2]
    q = spark.createDataFrame([(6.0, 0.0), (0.0, 5.0), (None, 2.0), (3.0, None)], "n double, d double")
    assert [r[0] for r in q.select(safe_divide("n", "d")).collect()] == [None, 0.0, None, None]


def test_haversine_golden(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    row = df.select(haversine_distance("a", "b", "c", "d", "mi").alias("mi"),
                    haversine_distance("a", "b", "c", "d", "km").alias("km")).first()
    assert round(row.mi) == 267 and round(row.km) == 430
    with pytest.raises(ValueError):
        haversine_distance("a", "b", "c", "d", "nm")


@pytest.mark.parametrize(
    "url, host, path",
    [
        ("https://klines.example/api/v3/klines?symbol=X&interval=1m", "klines.example", "api/v3/klines"),
        ("klines.example:8443/api/v3/klines/", "klines.example:8443", "api/v3/klines/"),
        ("android-app://com.example.app/path", "com.example.app", "/com.example.app/path"),
        ("http://host.example", "host.example", "host.example"),
        ("host.example?x=1", "host.example", ""),
        ("https://h.example/a/b#frag?q=1", "h.example", "a/b#frag"),
    ],
)
def test_url_parts(spark, url, host, path):
    df = spark.createDataFrame([(url,)], "u string")
    row = df.select(url_host("u").alias("h"), url_path("u").alias("p")).first()
    assert (row.h, row.p) == (host, path)


def test_url_parameter(spark):
    df = spark.createDataFrame(
        [("h/x?symbol=A&interval=1m",), ("h/x?symbol=A",), ("h/x?interval=",), ("h/x?subinterval=5#top",), (None,)],
        "u string",
    )
    assert [r[0] for r in df.select(url_parameter("u", "interval")).collect()] == ["1m", None, None, "5#top", None]


def test_haversine_is_native(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    from tests.helpers import physical_plan

    plan = physical_plan(df.select(haversine_distance("a", "b", "c", "d")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert math.isclose(df.select(haversine_distance("a", "b", "c", "d")).first()[0], 69.13, rel_tol=1e-3)
