"""Where review messages come from and go to: a Kafka topic or a folder of files.

Both sources yield the broker record columns the jobs use: msg_offset,
topic_partition, value (text), produced_at and consumed_at. A topic supplies
offsets and send times itself and the receive time is the processing time; a
folder of record files (Parquet by default) carries all five columns, which is
how recorded broker traffic is replayed and tested.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = ("msg_offset BIGINT, topic_partition INT, value STRING, "
                 "produced_at TIMESTAMP, consumed_at TIMESTAMP")


@dataclass(frozen=True)
class TopicSource:
    """A Kafka topic (needs the Spark Kafka connector on the classpath)."""
    bootstrap_servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class FolderSource:
    """Record files in a folder; ``glob`` selects file names, ``max_files`` sizes batches."""
    path: str
    glob: str | None = None
    fmt: str = "parquet"
    schema: str = RECORD_SCHEMA
    max_files: int | None = None


def _kafka_records(df: DataFrame) -> DataFrame:
    return df.select(F.col("offset").alias("msg_offset"),
                     F.col("partition").alias("topic_partition"),
                     F.col("value").cast("string").alias("value"),
                     F.col("timestamp").alias("produced_at"),
                     F.current_timestamp().alias("consumed_at"))


def subscribe_stream(spark: SparkSession, source: TopicSource | FolderSource) -> DataFrame:
    """A streaming DataFrame of records, from the earliest record when no position is saved."""
    if isinstance(source, TopicSource):
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source.bootstrap_servers)
                  .option("subscribe", source.topic)
                  .option("startingOffsets", "earliest")
                  .options(**source.options))
        return _kafka_records(reader.load())
    reader = spark.readStream.schema(source.schema).format(source.fmt)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if source.max_files:
        reader = reader.option("maxFilesPerTrigger", str(source.max_files))
    return reader.load(source.path).selectExpr(
        *[c.split()[0] for c in RECORD_SCHEMA.split(", ")])


def read_available(spark: SparkSession, source: TopicSource | FolderSource) -> DataFrame:
    """A batch read of every record available now (earliest to latest offsets)."""
    if isinstance(source, TopicSource):
        reader = (spark.read.format("kafka")
                  .option("kafka.bootstrap.servers", source.bootstrap_servers)
                  .option("subscribe", source.topic)
                  .option("startingOffsets", "earliest")
                  .option("endingOffsets", "latest")
                  .options(**source.options))
        return _kafka_records(reader.load())
    reader = spark.read.schema(source.schema).format(source.fmt)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    return reader.load(source.path).selectExpr(
        *[c.split()[0] for c in RECORD_SCHEMA.split(", ")])


@dataclass(frozen=True)
class TopicSink:
    """A Kafka topic to publish unkeyed records to (at-least-once)."""
    bootstrap_servers: str
    topic: str


@dataclass(frozen=True)
class FolderSink:
    """A folder of Parquet record files (exactly-once with a checkpoint)."""
    path: str
