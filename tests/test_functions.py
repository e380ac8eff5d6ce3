"""Scalar functions: keys, title case, codes and exact arithmetic."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staylake.functions import scalar


def one(spark, expr, schema="x string", rows=((None,),)):
    return spark.createDataFrame(list(rows), schema).select(expr.alias("v")).collect()


def test_surrogate_key_matches_known_value(spark):
    df = spark.createDataFrame([(1, dt.date(2020, 5, 11))], "a bigint, b date")
    assert df.select(scalar.surrogate_key("a", "b")).first()[0] == "7490b446373d96d6daf387ef2dc15607"


def test_surrogate_key_null_position_matters(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None)], "a string, b string")
    keys = [r[0] for r in df.select(scalar.surrogate_key("a", "b")).collect()]
    assert keys[0] != keys[1] and all(k is not None for k in keys)


def test_surrogate_key_prints_timestamps_without_fraction(spark):
    df = spark.createDataFrame([("x",)], "a string").select(
        "a", F.lit("2021-10-01 00:00:00").cast("timestamp_ntz").alias("t"))
    import hashlib

    expected = hashlib.md5(b"x-2021-10-01 00:00:00").hexdigest()
    assert df.select(scalar.surrogate_key("a", scalar.timestamp_text("t"))).first()[0] == expected


@pytest.mark.parametrize("raw,expected", [
    ("KU-RING-GAI", "Ku-Ring-Gai"),
    ("O'CONNELL", "O'Connell"),
    ("1ST AVE", "1st Ave"),
    ("HUMINGTON 3RD REACH", "Humington 3rd Reach"),
    ("", ""),
    (None, None),
])
def test_title_case(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "x string")
    assert df.select(scalar.title_case("x")).first()[0] == expected


def test_title_case_is_idempotent(spark):
    df = spark.createDataFrame([("st. ives-north  BAY",)], "x string")
    once = df.select(scalar.title_case("x").alias("x"))
    assert once.select(scalar.title_case("x")).first()[0] == once.first()[0]


def test_parse_code(spark):
    df = spark.createDataFrame([("LGA10050",), (None,)], "x string")
    assert [r[0] for r in df.select(scalar.parse_code("x")).collect()] == [10050, None]


def test_parse_code_rejects_malformed(spark):
    df = spark.createDataFrame([("LGAX1",)], "x string")
    with pytest.raises(Exception):
        df.select(scalar.parse_code("x")).collect()


@pytest.mark.parametrize("a,b,expected", [(7, 2, 3), (-7, 2, -3), (3, 0, None), (None, 2, None), (2, 3, 0)])
def test_integer_divide_truncates(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a bigint, b bigint")
    assert df.select(scalar.integer_divide("a", "b")).first()[0] == expected


@pytest.mark.parametrize("n,d,expected", [(201, 200, 1.01), (1, 8, 0.13), (-1, 8, -0.13), (1, 3, 0.33), (5, 0, None)])
def test_exact_ratio_rounds_half_away_from_zero(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n bigint, d bigint")
    assert df.select(scalar.exact_ratio("n", "d")).first()[0] == expected


def test_binned_mean(spark):
    df = spark.createDataFrame([(10, 10, 20), (0, 0, 0)], "a int, b int, t int")
    out = [r[0] for r in df.select(scalar.binned_mean([("a", "2.5"), ("b", "10")], "t")).collect()]
    assert out == [Decimal("6.3"), None]


def test_revenue_estimate_only_for_active_rows(spark):
    df = spark.createDataFrame([(True, 10, 100), (False, 10, 100), (True, None, 100), (None, 5, 100)],
                               "has_availability boolean, availability_30 int, price int")
    rows = df.select(scalar.stay_estimate(), scalar.revenue_estimate(), scalar.is_active()).collect()
    assert [tuple(r) for r in rows] == [(20, 2000, 1), (None, None, 0), (None, None, 1), (None, None, 0)]
