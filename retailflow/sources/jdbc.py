"""Database tables through JDBC, and a table sink that writes either to a
database or to Parquet tables in a warehouse folder.

Connection settings are always arguments: a ``Connection`` holds the JDBC URL
and driver properties (user, password, driver class) supplied by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from retailflow.sources.files import read_latest_parquet, replace_parquet


@dataclass(frozen=True)
class Connection:
    url: str
    properties: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Partitioning:
    """A numeric column and bounds that split a JDBC read into parallel queries."""
    column: str
    lower: int
    upper: int
    num_partitions: int


def read_jdbc(spark: SparkSession, conn: Connection, table: str,
              partitioning: Partitioning | None = None) -> DataFrame:
    """Read a whole database table; with ``partitioning``, as parallel range queries."""
    if partitioning is None:
        return spark.read.jdbc(conn.url, table, properties=conn.properties)
    return spark.read.jdbc(conn.url, table, column=partitioning.column,
                           lowerBound=partitioning.lower, upperBound=partitioning.upper,
                           numPartitions=partitioning.num_partitions,
                           properties=conn.properties)


def read_jdbc_query(spark: SparkSession, conn: Connection, query: str) -> DataFrame:
    """Read the result of a query evaluated by the database."""
    return (spark.read.format("jdbc").option("url", conn.url)
            .option("query", query).options(**conn.properties).load())


def write_jdbc(df: DataFrame, conn: Connection, table: str, column_types: str | None = None,
               mode: str = "overwrite") -> None:
    """Replace (or append to) a database table, declaring column types when creating it."""
    writer = df.write.mode(mode).format("jdbc").option("url", conn.url) \
        .option("dbtable", table).options(**conn.properties)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if mode == "overwrite":
        # Keep the declared types: truncate instead of dropping an existing table.
        writer = writer.option("truncate", "true")
    writer.save()


class TableSink:
    """Where a job publishes named tables: a database or a warehouse folder.

    ``TableSink.database(conn)`` replaces database tables through JDBC with
    declared column types; ``TableSink.warehouse(path)`` writes a new version of
    one Parquet table per name with the declared types. ``read``
    returns the current content."""

    def __init__(self, conn: Connection | None = None, folder: str | None = None):
        if (conn is None) == (folder is None):
            raise ValueError("give exactly one of a connection or a folder")
        self.conn = conn
        self.folder = folder.rstrip("/") if folder else None

    @classmethod
    def database(cls, conn: Connection) -> "TableSink":
        return cls(conn=conn)

    @classmethod
    def warehouse(cls, folder: str) -> "TableSink":
        return cls(folder=folder)

    def write(self, df: DataFrame, name: str, column_types: str | None = None) -> None:
        if self.conn is not None:
            write_jdbc(df, self.conn, name, column_types)
        else:
            if column_types:
                df = df.select(*[F.col(field.name).cast(field.dataType) for field in DataType.fromDDL(column_types)])
            replace_parquet(df, f"{self.folder}/{name}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if self.conn is not None:
            return read_jdbc(spark, self.conn, name)
        return read_latest_parquet(spark, f"{self.folder}/{name}")
