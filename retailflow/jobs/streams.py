"""Streaming jobs over the review topic, replayed from recorded broker traffic.

Each job reads ``review_messages`` (or stages the review warehouse output) as
a stream, runs until the available data is processed (``availableNow``) and
returns what its sink holds; rerun with the same ``out`` folder, it resumes
from its checkpoint. Pass a ``TopicSource`` to read from Kafka instead. For a
query that keeps running, call the ``streaming.reviews`` starters with
``available_now=False`` and a trigger interval.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from retailflow.jobs import messages as message_jobs
from retailflow.jobs import reviews as review_jobs
from retailflow.plans import bursts
from retailflow.plans import messages as message_plan
from retailflow.session import PINNED_CLOCK, fresh_folder
from retailflow.sources.files import write_parquet
from retailflow.streaming import reviews as streams
from retailflow.streaming.sources import (FolderSink, FolderSource, TopicSource, read_available,
                                          subscribe_stream)

ARCHIVE_SCHEMA = "product_id BIGINT, value STRING"
# A running aggregate's change log is folded into a base once this many batches
# have been written since the last one, so reading current values stays short.
COMPACT_AFTER_BATCHES = 50


def _current(spark: SparkSession, changes: str, *key: str) -> DataFrame:
    if streams.batches_since_base(spark, changes) >= COMPACT_AFTER_BATCHES:
        streams.compact_changes(spark, changes, *key)
    return streams.current_values(spark, changes, *key)


def review_topic(root: str) -> FolderSource:
    """The recorded review topic: the ``review_messages`` table under ``root``.

    A stream only reads folders or patterns. The pattern matches the table's own name, so
    the table may be one file or a folder of part files."""
    return FolderSource(path=f"{root.rstrip('/')}/review_messages.parque[t]")


def review_stream_ingest(spark: SparkSession, root: str,
                         source: TopicSource | FolderSource | None = None,
                         out: str | None = None) -> DataFrame:
    """Decode the topic into the fact table folder with lag; resumable via the checkpoint."""
    out = (out or fresh_folder(spark, "review_stream_ingest")).rstrip("/")
    records = subscribe_stream(spark, source or review_topic(root))
    query = streams.start_ingest(records, f"{out}/fact", f"{out}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{out}/fact")


def stream_product_ratings(spark: SparkSession, root: str,
                           source: TopicSource | FolderSource | None = None,
                           out: str | None = None) -> DataFrame:
    out = (out or fresh_folder(spark, "stream_product_ratings")).rstrip("/")
    records = subscribe_stream(spark, source or review_topic(root))
    streams.start_product_ratings(records, f"{out}/changes",
                                  f"{out}/checkpoint").awaitTermination()
    return _current(spark, f"{out}/changes", "product_id")


def stream_reviews_over_time(spark: SparkSession, root: str,
                             source: TopicSource | FolderSource | None = None,
                             out: str | None = None) -> DataFrame:
    out = (out or fresh_folder(spark, "stream_reviews_over_time")).rstrip("/")
    records = subscribe_stream(spark, source or review_topic(root))
    streams.start_reviews_per_day(records, f"{out}/changes",
                                  f"{out}/checkpoint").awaitTermination()
    return _current(spark, f"{out}/changes", "date_id")


def stream_delivery_report(spark: SparkSession, root: str,
                           source: TopicSource | FolderSource | None = None,
                           out: str | None = None) -> DataFrame:
    """Deliveries, distinct and unreadable messages and lag for each day of sending and
    partition, kept up to date from the stream."""
    out = (out or fresh_folder(spark, "stream_delivery_report")).rstrip("/")
    records = subscribe_stream(spark, source or review_topic(root))
    streams.start_delivery_blocks(records, f"{out}/changes", f"{out}/checkpoint").awaitTermination()
    return streams.delivery_report(_current(spark, f"{out}/changes", "sent_on", "topic_partition", "block"))


def stream_latest_ratings(spark: SparkSession, root: str,
                          source: TopicSource | FolderSource | None = None,
                          out: str | None = None) -> DataFrame:
    """Each reviewer's latest rating of each product, kept up to date from the stream;
    repeated, late and revised reviews count once."""
    out = (out or fresh_folder(spark, "stream_latest_ratings")).rstrip("/")
    records = subscribe_stream(spark, source or review_topic(root))
    streams.start_latest_ratings(records, f"{out}/changes", f"{out}/checkpoint").awaitTermination()
    return _current(spark, f"{out}/changes", "product_id", "user_id")


def stream_review_bursts(spark: SparkSession, root: str, gap: timedelta = timedelta(hours=6), min_messages: int = 3,
                         source: TopicSource | FolderSource | None = None,
                         out: str | None = None) -> DataFrame:
    """Bursts of messages about one product. The stream keeps every message once in ``out``, and
    bursts follow from these, so a late message can still join two of them."""
    out = (out or fresh_folder(spark, "stream_review_bursts")).rstrip("/")
    records = subscribe_stream(spark, source or review_topic(root))
    streams.start_distinct_messages(records, f"{out}/messages", f"{out}/checkpoint").awaitTermination()
    return bursts.review_bursts(spark.read.parquet(f"{out}/messages"), gap, min_messages)


def review_stream_publish(spark: SparkSession, root: str, now: datetime | None = PINNED_CLOCK,
                          out: str | None = None) -> DataFrame:
    """Stage the fact table, stream it to the topic folder and return the delivered records."""
    out = (out or fresh_folder(spark, "review_stream_publish")).rstrip("/")
    write_parquet(review_jobs.fact_reviews(spark, root, now), f"{out}/facts")
    facts = spark.readStream.schema(spark.read.parquet(f"{out}/facts").schema) \
        .parquet(f"{out}/facts")
    streams.start_publish(facts, FolderSink(f"{out}/topic"),
                          f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/topic").select("value")


def publish_and_archive(spark: SparkSession, root: str, now: datetime | None = PINNED_CLOCK,
                        out: str | None = None) -> DataFrame:
    """Stage the wide messages, stream them to the sink and the archive; return the archive."""
    out = (out or fresh_folder(spark, "publish_and_archive")).rstrip("/")
    write_parquet(message_jobs.encode_wide_reviews(spark, root, now), f"{out}/wide")
    wide = spark.readStream.schema(spark.read.parquet(f"{out}/wide").schema) \
        .parquet(f"{out}/wide")
    streams.start_publish_and_archive(wide, FolderSink(f"{out}/sent"), f"{out}/archive",
                                      f"{out}/checkpoint").awaitTermination()
    return read_archive(spark, f"{out}/archive")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Every archived record, each micro-batch once."""
    paths = streams.completed_batches(spark, archive)
    if not paths:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).json(paths)


def consume_bounded(spark: SparkSession, root: str, limit: int = 50,
                    source: TopicSource | FolderSource | None = None) -> DataFrame:
    """At most ``limit`` of the records available now, decoded. Every call starts afresh,
    so the cap is per run."""
    available = read_available(spark, source or review_topic(root))
    return message_plan.decode_reviews(available.limit(limit))
