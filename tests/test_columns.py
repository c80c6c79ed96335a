import math

import pytest
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    dep_hour,
    dep_minute,
    is_finite,
    parse_bool,
    parse_double,
    parse_int,
    uniform_draw,
)

CLOCK_CASES = [
    (930, 9, 30),
    (5, 0, 5),
    (2400, 24, 0),
    (2512, 25, 12),
    (12345, 12, 34),
    (-5, 0, -5),
    (-45, None, 45),
    (1275, 12, 75),
    (0, 0, 0),
]


def test_clock_parts_follow_padded_text(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CLOCK_CASES], "DepTime int")
    got = {r[0]: (r[1], r[2]) for r in df.select("DepTime", dep_hour(), dep_minute()).collect()}
    assert got == {t: (h, m) for t, h, m in CLOCK_CASES}


def test_is_finite(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (float("inf"),), (float("-inf"),)], "x double")
    assert [r[0] for r in df.select(is_finite("x")).collect()] == [True, False, False, False, False]


@pytest.mark.parametrize(
    "text,expected",
    [("12", 12), ("+5", 5), ("-7", -7), ("NA", None), ("930.0", None), (" 5", None), ("", None),
     ("99999999999", None), ("2147483647", 2147483647), ("1e3", None)],
)
def test_parse_int(spark, text, expected):
    assert spark.range(1).select(parse_int(F.lit(text))).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [("8", 8.0), ("-1.5", -1.5), (".5", 0.5), ("1e2", 100.0), ("Inf", math.inf), ("-Infinity", -math.inf),
     ("NA", None), ("abc", None), ("", None), ("0.5d", None)],
)
def test_parse_double(spark, text, expected):
    assert spark.range(1).select(parse_double(F.lit(text))).first()[0] == expected


def test_parse_double_nan(spark):
    assert math.isnan(spark.range(1).select(parse_double(F.lit("NaN"))).first()[0])


@pytest.mark.parametrize(
    "text,expected",
    [("true", True), ("FALSE", False), ("1", True), ("0", False), ("Yes", True), ("n", False), ("NA", None), ("2", None), (" true", None)],
)
def test_parse_bool(spark, text, expected):
    assert spark.range(1).select(parse_bool(F.lit(text))).first()[0] == expected


def test_uniform_draw_is_repeatable_and_independent_of_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = {r[0]: r[1] for r in df.select("k", uniform_draw("k", "split")).collect()}
    b = {r[0]: r[1] for r in df.repartition(7).select("k", uniform_draw("k", "split")).collect()}
    assert a == b
    assert all(0.0 <= v < 1.0 for v in a.values())
    mean = sum(a.values()) / len(a)
    assert abs(mean - 0.5) < 0.03
    other = {r[0]: r[1] for r in df.select("k", uniform_draw("k", "fold")).collect()}
    assert sum(1 for k in a if a[k] == other[k]) == 0
