"""Sensor jobs over the ``sensor_lines`` source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.plans import sensors as plan
from retailflow.session import fresh_folder
from retailflow.sources.files import write_parquet
from retailflow.sources.tables import read_table


def parse_sensor_readings(spark: SparkSession, root: str,
                          quarantine: str | None = None) -> DataFrame:
    """Typed readings; lines that cannot be read are written to ``quarantine``."""
    lines = read_table(spark, root, "sensor_lines")
    quarantine = quarantine or fresh_folder(spark, "sensor_quarantine")
    write_parquet(plan.quarantine_reasons(lines), quarantine)
    return plan.parse_readings(lines)


def readings(spark: SparkSession, root: str) -> DataFrame:
    return plan.parse_readings(read_table(spark, root, "sensor_lines"))


def max_sensor_reading(spark: SparkSession, root: str) -> DataFrame:
    return plan.max_reading(readings(spark, root))


def sensor_readings_above(spark: SparkSession, root: str, threshold: float = 50) -> DataFrame:
    return plan.count_above(readings(spark, root), threshold)


def sensor_hot_spells(spark: SparkSession, root: str, threshold: float = 50) -> DataFrame:
    """Periods in which a sensor stayed above the threshold, with their length and peak."""
    return plan.hot_spells(readings(spark, root), threshold)


def sensor_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines that are not readings, with the reason each was set aside."""
    return plan.quarantine_reasons(read_table(spark, root, "sensor_lines"))
