"""Sensor line parsing and readings."""

import datetime as dt

from retailflow.plans import sensors as plan

# Readings plus deliberately malformed lines, made up for the test.
LINES = ["s1,2021-07-14,-3.5", "s1,2021-07-15,71.25", "s1,2022-02-28,50.5",
         "s2,2020-02-29,12.75", " s2 , 2021-11-30 ,49.9 ", "s2,2021-14-01,88.125",
         "", "sensor_id,date,temperature", "s3;2016-01-01;70.0", "s4,2016-01-01,abc",
         ",2016-01-01,80.0", "s5,2016-01-01", "s6,2016-01-01,10.0,extra"]


def test_parse_and_quarantine(spark):
    lines = spark.createDataFrame([(x,) for x in LINES], "line string")
    readings = plan.parse_readings(lines).collect()
    assert len(readings) == 7
    assert ("s2", None, 88.125) in [(r.sensor_id, r.reading_date, r.temperature) for r in readings]
    assert ("s2", dt.date(2021, 11, 30), 49.9) in [
        (r.sensor_id, r.reading_date, r.temperature) for r in readings]
    bad = sorted(r.line for r in plan.quarantined_lines(lines).collect())
    assert bad == sorted(["", "sensor_id,date,temperature", "s3;2016-01-01;70.0",
                          "s4,2016-01-01,abc", ",2016-01-01,80.0", "s5,2016-01-01"])


def test_max_and_count_above(spark):
    lines = spark.createDataFrame([(x,) for x in LINES[:6]], "line string")
    readings = plan.parse_readings(lines)
    assert plan.max_reading(readings).first().max_temperature == 88.125
    above = {r.sensor_id: r.reading_count for r in plan.count_above(readings, 50).collect()}
    assert above == {"s1": 2, "s2": 1}
    empty = plan.parse_readings(spark.createDataFrame([("",)], "line string"))
    assert plan.max_reading(empty).first().max_temperature is None


def test_quarantine_reasons(spark):
    lines = spark.createDataFrame([(x,) for x in LINES], "line string")
    got = {r.line: r.reason for r in plan.quarantine_reasons(lines).collect()}
    assert got == {"": "empty", "sensor_id,date,temperature": "bad_temperature",
                   "s3;2016-01-01;70.0": "too_few_fields", "s4,2016-01-01,abc": "bad_temperature",
                   ",2016-01-01,80.0": "no_sensor", "s5,2016-01-01": "too_few_fields"}


def test_hot_spells_pass_over_days_without_readings(spark):
    # Made-up readings: a gap in the first period, a cool day after it, and an exact 50.
    lines = ["a,2021-01-01,51", "a,2021-01-01,12", "a,2021-01-05,60.5", "a,2021-01-06,49", "a,2021-01-07,70",
             "a,2021-01-07,70", "a,2021-13-01,99", "b,2021-01-01,50", "c,2021-01-02,50.5"]
    got = plan.hot_spells(plan.parse_readings(spark.createDataFrame([(x,) for x in lines], "line string"))).collect()
    day = dt.date
    assert sorted(map(tuple, got)) == [("a", day(2021, 1, 1), day(2021, 1, 5), 2, 60.5),
                                       ("a", day(2021, 1, 7), day(2021, 1, 7), 1, 70.0),
                                       ("c", day(2021, 1, 2), day(2021, 1, 2), 1, 50.5)]
