"""Strict text parsers on hand-built odd values."""

import datetime as dt

from pyspark.sql import functions as F

from retailflow.functions.parsing import (floor_seconds_between, parse_decimal_double,
                                          parse_digits_bigint, parse_iso_date,
                                          parse_iso_timestamp, parse_signed_int)


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_integer_parsers(spark):
    df = _one_col(spark, ["42", "+7", "-1", "4.0", "five", "", None, " 5", "99999999999",
                          "R-12", "12x"])
    rows = df.select(parse_signed_int("v").alias("i"), parse_digits_bigint("v").alias("d")).collect()
    assert [r.i for r in rows] == [42, 7, -1, None, None, None, None, None, None, None, None]
    assert [r.d for r in rows] == [42, None, None, None, None, None, None, None, 99999999999,
                                   None, None]


def test_decimal_parser(spark):
    df = _one_col(spark, ["179.92", "1e2", "-4.50", "1,299.00", "N/A", "", ".5", "5.", "1e"])
    got = [r.x for r in df.select(parse_decimal_double("v").alias("x")).collect()]
    assert got == [179.92, 100.0, -4.5, None, None, None, 0.5, 5.0, None]


def test_date_parser_rejects_other_shapes_and_impossible_dates(spark):
    df = _one_col(spark, ["2024-02-29", "2023-02-29", "2024/01/02", "01-02-2024", "2024",
                          "2024-01-02 10:00:00", "2024-01-02\n"])
    got = [r.x for r in df.select(parse_iso_date("v").alias("x")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_timestamp_parser(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = _one_col(spark, ["2024-01-02 03:04:05", "2024-01-02T03:04:05.123456Z", "2024-01-02",
                          "2024-01-02T03:04:05.1234567", "yesterday", "", "2024-13-01",
                          "2024-01-02 25:00:00"])
    got = [r.x for r in df.select(parse_iso_timestamp("v").alias("x")).collect()]
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5, 123456),
                   dt.datetime(2024, 1, 2), None, None, None, None, None]


def test_timestamp_parser_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = _one_col(spark, ["2024-01-02 03:04:05"])
        secs = df.select(F.unix_seconds(parse_iso_timestamp("v")).alias("s")).first().s
        assert secs == int(dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lag_floors_whole_seconds(spark):
    base = dt.datetime(2025, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
    rows = [(base, base + dt.timedelta(seconds=1.9)), (base, base - dt.timedelta(seconds=0.5)),
            (base, None), (base, base + dt.timedelta(seconds=3))]
    df = spark.createDataFrame(rows, "p timestamp, c timestamp")
    got = [r.l for r in df.select(floor_seconds_between("p", "c").alias("l")).collect()]
    assert got == [1.0, -1.0, None, 3.0]
