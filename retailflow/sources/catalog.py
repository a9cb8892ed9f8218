"""SQL over named tables: register DataFrames or Parquet folders as views and query them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_tables(spark: SparkSession, tables: dict[str, DataFrame | str]) -> None:
    """Make each table queryable by name; a string is read as a Parquet folder."""
    for name, table in tables.items():
        df = spark.read.parquet(table) if isinstance(table, str) else table
        df.createOrReplaceTempView(name)


def query_catalog(spark: SparkSession, tables: dict[str, DataFrame | str], sql: str) -> DataFrame:
    """Run ``sql`` over the given tables, registered under their names."""
    register_tables(spark, tables)
    return spark.sql(sql)
