"""Golden cases for the column functions: rounding, dates, flags, bands, slugs, numbers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stratus.functions import columns as C


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value, expected",
    [(0.145, 0.14), (2.675, 2.68), (-0.005, -0.01), (-0.004, 0.0), (1.005, 1.0), (12.5, 12.5), (None, None)],
)
def test_round2_rounds_the_double_times_100(spark, value, expected):
    got = one(spark, C.round2("x"), value, "x double")
    assert got == expected
    if expected == 0.0:
        assert str(got) == "0.0"


def test_strict_date_accepts_iso_and_rejects_anything_else(spark):
    assert one(spark, C.strict_date("s"), "2024-02-29", "s string") == dt.date(2024, 2, 29)
    assert one(spark, C.strict_date("s"), None, "s string") is None
    for bad in ["2024-02-30", "2024-01-5T", "2024-01-5 ", "2024-01", "2024", "2024-1-05", " 2024-01-05", "2024-01-05T00:00"]:
        assert one(spark, C.try_strict_date("s"), bad, "s string") is None
        with pytest.raises(PySparkException):
            one(spark, C.strict_date("s"), bad, "s string")


def test_flags_keep_null_and_are_strict(spark):
    rows = [(0.0, 50.0), (0.1, 50.1), (None, None)]
    df = spark.createDataFrame(rows, "p double, w double")
    got = [tuple(r) for r in df.select(C.rainy_flag("p"), C.windy_flag("w")).collect()]
    assert got == [(False, False), (True, True), (None, None)]


def test_bands_are_inclusive_and_null_is_cold(spark):
    vals = [30.0, 29.99, 20.0, 10.0, 9.99, -5.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "t double")
    got = [r[0] for r in df.select(C.temperature_band("t")).collect()]
    assert got == ["hot", "warm", "warm", "mild", "cold", "cold", "cold"]


def test_month_start_weekday_and_days_in_month(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 28),), (dt.date(2024, 1, 29),), (dt.date(2024, 2, 10),)], "d date")
    got = [tuple(r) for r in df.select(C.month_start("d"), C.iso_weekday("d"), C.days_in_month("d")).collect()]
    assert got == [
        (dt.date(2024, 1, 1), 7, 31),
        (dt.date(2024, 1, 1), 1, 31),
        (dt.date(2024, 2, 1), 6, 29),
    ]


def test_slug_turns_each_space_into_underscore_then_lowercases(spark):
    names = ["New York", "Port  Velmora", " Édith Ville", "São Paulo"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(C.slug("n")).collect()] == ["new_york", "port__velmora", "_édith_ville", "são_paulo"]


def test_dated_key(spark):
    df = spark.createDataFrame([("2024-01-31", "London")], "d string, n string")
    assert df.select(C.dated_key("d", C.json_leaf("n"))).first()[0] == "weather/2024/01/31/london.json"


@pytest.mark.parametrize(
    "value, text",
    [(40.7128, "40.7128"), (-0.1278, "-0.1278"), (151.0, "151"), (1e-05, "0.00001"), (-74.006, "-74.006"), (0.0, "0")],
)
def test_plain_number_is_shortest_round_trip_text(spark, value, text):
    assert one(spark, C.plain_number("x"), value, "x double") == text


def test_exact_mean_does_not_depend_on_row_order(spark):
    vals = [0.1, 0.2, 0.3, 7.865, 7.865, 1e-3, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    a = df.agg(C.exact_mean("x")).first()[0]
    b = df.orderBy(F.desc_nulls_first("x")).repartition(3).agg(C.exact_mean("x")).first()[0]
    assert a == b == pytest.approx(16.331 / 6)
