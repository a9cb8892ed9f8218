"""Sensor readings from raw ``sensor_id,date,temperature`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.parsing import PLAIN_DECIMAL, parse_iso_date


def _fields(df: DataFrame, col: str) -> DataFrame:
    # Split at commas, keeping empty fields, and trim spaces from each field.
    return df.withColumn("__f", F.transform(F.split(F.col(col), ",", -1), lambda x: F.trim(x)))


def _is_reading():
    f = F.col("__f")
    return ((F.size(f) >= 3) & (F.length(F.get(f, 0)) > 0)
            & F.coalesce(F.get(f, 2).rlike(PLAIN_DECIMAL), F.lit(False)))


def parse_readings(lines: DataFrame, col: str = "line") -> DataFrame:
    """Typed readings (sensor_id, reading_date, temperature) from lines that have at
    least three fields, a sensor id and a decimal temperature; extra fields are ignored
    and a date that is not YYYY-MM-DD becomes NULL."""
    f = F.col("__f")
    return (_fields(lines, col).filter(_is_reading())
            .select(F.get(f, 0).alias("sensor_id"),
                    parse_iso_date(F.get(f, 1)).alias("reading_date"),
                    F.get(f, 2).cast("double").alias("temperature")))


def quarantined_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Lines that are not readings (empty, headers, wrong separators, bad numbers)."""
    return (_fields(lines, col).filter(~_is_reading())
            .select(F.col(col).alias("line")))


def quarantine_reasons(lines: DataFrame, col: str = "line") -> DataFrame:
    """Unreadable lines with the first reason each fails: empty, too_few_fields,
    no_sensor or bad_temperature."""
    f = F.col("__f")
    reason = (F.when(F.trim(F.col(col)) == "", F.lit("empty"))
               .when(F.size(f) < 3, F.lit("too_few_fields"))
               .when(F.length(F.get(f, 0)) == 0, F.lit("no_sensor"))
               .otherwise(F.lit("bad_temperature")))
    return (_fields(lines, col).filter(~_is_reading())
            .select(F.col(col).alias("line"), reason.alias("reason")))


def max_reading(readings: DataFrame) -> DataFrame:
    """The highest temperature; NULL when there are no readings."""
    return readings.agg(F.max("temperature").alias("max_temperature"))


def count_above(readings: DataFrame, threshold: float = 50) -> DataFrame:
    """Readings strictly above ``threshold`` per sensor; sensors without one are absent."""
    return (readings.filter(F.col("temperature") > threshold)
                    .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("reading_count")))


def hot_spells(readings: DataFrame, threshold: float = 50) -> DataFrame:
    """The periods in which every day with readings of a sensor had one above ``threshold``.

    Days without readings neither end a period nor count in it. Readings are reduced to one row
    for each sensor and day first, so even a sensor with most of the readings is a short list."""
    days = (readings.filter(F.col("reading_date").isNotNull())
            .groupBy("sensor_id", "reading_date").agg(F.max("temperature").alias("high")))
    hot = F.col("high") > threshold
    so_far = Window.partitionBy("sensor_id").orderBy("reading_date")
    # Hot days with the same number of other days before them belong together.
    return (days.withColumn("__others", F.count_if(~hot).over(so_far)).filter(hot)
            .groupBy("sensor_id", "__others")
            .agg(F.min("reading_date").alias("first_day"), F.max("reading_date").alias("last_day"),
                 F.count(F.lit(1)).alias("hot_days"), F.max("high").alias("peak"))
            .drop("__others"))


# SQL stating the expected result (DuckDB) over the `sensor_lines` table.
SENSOR_READINGS_CTE = r"""
fields AS (SELECT list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS f
           FROM sensor_lines),
readings AS (
  SELECT f[1] AS sensor_id,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(f[2] AS DATE) END AS reading_date,
         CAST(f[3] AS DOUBLE) AS temperature
  FROM fields
  WHERE len(f) >= 3 AND length(f[1]) > 0
    AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
)"""

PARSE_SENSOR_READINGS_SQL = "WITH " + SENSOR_READINGS_CTE + "\nSELECT * FROM readings"

MAX_SENSOR_READING_SQL = ("WITH " + SENSOR_READINGS_CTE
                          + "\nSELECT max(temperature) AS max_temperature FROM readings")

SENSOR_READINGS_ABOVE_SQL = ("WITH " + SENSOR_READINGS_CTE + """
SELECT sensor_id, count(*) AS reading_count FROM readings WHERE temperature > 50
GROUP BY sensor_id""")

SENSOR_QUARANTINE_SQL = r"""
WITH fields AS (
  SELECT line, list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS f
  FROM sensor_lines)
SELECT line,
       CASE WHEN trim(line, ' ') = '' THEN 'empty'
            WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN length(f[1]) = 0 THEN 'no_sensor'
            ELSE 'bad_temperature' END AS reason
FROM fields
WHERE NOT (len(f) >= 3 AND length(f[1]) > 0
           AND coalesce(regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))"""

SENSOR_HOT_SPELLS_SQL = "WITH " + SENSOR_READINGS_CTE + """,
highs AS (SELECT sensor_id, reading_date, max(temperature) AS high
          FROM readings WHERE reading_date IS NOT NULL GROUP BY ALL),
days AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY reading_date) AS nth FROM highs),
hot AS (SELECT *, nth - row_number() OVER (PARTITION BY sensor_id ORDER BY reading_date) AS spell
        FROM days WHERE high > 50)
SELECT sensor_id, min(reading_date) AS first_day, max(reading_date) AS last_day,
       count(*) AS hot_days, max(high) AS peak
FROM hot GROUP BY sensor_id, spell"""
