"""Parsing rules of the typed layer on odd raw values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.parse import parse_instant, parse_int, parse_mdy_date, parse_number


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_numbers(spark):
    values = ["28.62", "28", "-9.5233333", " 77.10 ", "+12.00", "1.25E4", ".5", "5.",
              "n/a", "NaN", "Infinity", "12,50", "$19.99", "3,400.10", "--", "", None, "1e400", "0x1F"]
    assert _one(spark, values, parse_number) == [
        28.62, 28.0, -9.5233333, 77.1, 12.0, 12500.0, 0.5, 5.0,
        None, None, None, None, None, None, None, None, None, None, None]


def test_integers(spark):
    values = ["17", " 17", "+3", "-4", "n/a", "HQ", "", "0x1F", "12.0", "99999999999", None]
    assert _one(spark, values, parse_int) == [17, 17, 3, -4, None, None, None, None, None, None, None]


def test_dates(spark):
    values = ["1/15/1980", "01/05/2000", "2/29/2020", "2/30/1990", "2/29/2019", "1987-04-12",
              "06/15/82", "", " 1/15/1980", None]
    assert _one(spark, values, parse_mdy_date) == [
        dt.date(1980, 1, 15), dt.date(2000, 1, 5), dt.date(2020, 2, 29), None, None, None, None, None, None, None]


def test_instants_are_utc(spark):
    values = ["2023-12-31 23:50:13", "2020-12-23T16:21:37.000Z", "2020-01-31T23:30:00-05:00",
              "2022-02-30 12:00:00", "31/12/2022 10:15", "not available", "", "2021-01-01", None]
    got = _one(spark, values, lambda c: F.date_format(parse_instant(c), "yyyy-MM-dd HH:mm:ss"))
    assert got == ["2023-12-31 23:50:13", "2020-12-23 16:21:37", "2020-02-01 04:30:00",
                   None, None, None, None, None, None]


def test_instants_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        df = spark.createDataFrame([("2021-06-01 00:30:00",)], "v string")
        epoch = df.select(F.unix_timestamp(parse_instant("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == int(dt.datetime(2021, 6, 1, 0, 30, tzinfo=dt.timezone.utc).timestamp())


def test_strict_mode_raises(spark):
    df = spark.createDataFrame([("n/a",)], "v string")
    with pytest.raises(Exception):
        df.select(parse_number("v", strict=True)).collect()
    assert df.select(parse_number("v")).first()[0] is None
