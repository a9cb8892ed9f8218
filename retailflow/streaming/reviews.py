"""Streaming jobs on the review topic.

Every job keeps a checkpoint, so a stop and restart resumes from the saved
position: file sinks commit each micro-batch exactly once, and running
aggregates keep their state in the checkpoint's state store. The transforms
are the batch ones (decode, lag, encode), which work on streaming frames as
they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailflow.functions.parsing import floor_seconds_between, parse_event_time, utc_wall_clock
from retailflow.functions.messages import DEFAULT_MESSAGE, decode_messages
from retailflow.plans.messages import decoded_ok, encode_reviews
from retailflow.sources.fs import child_folders, completed_attempt, new_attempt
from retailflow.streaming.sources import FolderSink, TopicSink

INGEST_COLUMNS = ["msg_offset", "topic_partition", "product_id", "user_id", "date_id", "rating",
                  "review_text", "review_timestamp", "lag_seconds"]


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


def ingest_rows(records: DataFrame) -> DataFrame:
    """Decoded fields, a typed review timestamp (NULL if it does not parse) and the lag."""
    lagged = records.select("msg_offset", "topic_partition", "value",
                            floor_seconds_between("produced_at", "consumed_at")
                            .alias("lag_seconds"))
    return (decode_messages(lagged)
            .withColumn("review_timestamp", parse_event_time("review_timestamp"))
            .select(*INGEST_COLUMNS))


def start_ingest(records: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                 interval: str | None = None) -> StreamingQuery:
    """Append decoded messages with their lag to the fact table folder, in micro-batches."""
    writer = (ingest_rows(records).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now, interval).start(table)


def _start_upserts(agg: DataFrame, out: str, checkpoint: str, available_now: bool,
                   interval: str | None) -> StreamingQuery:
    # Update mode hands each micro-batch only the keys whose running values
    # changed; they are written under the batch id, and a replayed batch that
    # already completed is skipped, so each batch is recorded exactly once.
    def write_changes(batch: DataFrame, batch_id: int) -> None:
        folder = _batch_folder(out, batch_id)
        if completed_attempt(batch.sparkSession, folder) is None:
            batch.withColumn("__batch", F.lit(batch_id).cast("long")) \
                 .write.parquet(new_attempt(folder))

    writer = (agg.writeStream.outputMode("update").foreachBatch(write_changes)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def completed_batches(spark: SparkSession, root: str) -> list[str]:
    """The complete attempt of every micro-batch written under ``root``, in batch order."""
    found = (completed_attempt(spark, b) for b in child_folders(spark, root, "batch="))
    return [p for p in found if p is not None]


def _batch_id(path: str) -> int:
    return int(path.rstrip("/").split("/")[-2].split("=")[1])


def _base(spark: SparkSession, out: str) -> tuple[str | None, int]:
    """The newest complete compacted base under ``out`` and the last batch it covers."""
    bases = [p for p in child_folders(spark, out, "base=") if completed_attempt(spark, p)]
    if not bases:
        return None, -1
    newest = bases[-1]
    return completed_attempt(spark, newest), int(newest.rstrip("/").split("=")[-1])


def _changes(spark: SparkSession, out: str) -> DataFrame:
    base, covered = _base(spark, out)
    newer = [p for p in completed_batches(spark, out) if _batch_id(p) > covered]
    paths = ([base] if base else []) + newer
    if not paths:
        raise FileNotFoundError(f"no batch written under {out}")
    return spark.read.parquet(*paths)


def current_values(spark: SparkSession, out: str, *key: str) -> DataFrame:
    """The running aggregate now: for each key (of one or more columns), the row of the latest batch that changed
    it, read from the newest compacted base and the batches written after it."""
    changes = _changes(spark, out)
    values = [c for c in changes.columns if c not in (*key, "__batch")]
    latest = F.max_by(F.struct(*values), F.col("__batch")).alias("__v")
    return changes.groupBy(*key).agg(latest).select(*key, *[F.col(f"__v.{c}").alias(c)
                                                            for c in values])


def batches_since_base(spark: SparkSession, out: str) -> int:
    """How many complete batches a read of the change log would have to merge."""
    _, covered = _base(spark, out)
    return sum(1 for p in completed_batches(spark, out) if _batch_id(p) > covered)


def compact_changes(spark: SparkSession, out: str, *key: str) -> str | None:
    """Fold the change log into a base holding each key's latest row, so later reads
    skip the batches it covers. Nothing is deleted; returns the base folder."""
    done = completed_batches(spark, out)
    if not done:
        return None
    last = _batch_id(done[-1])
    changes = _changes(spark, out).filter(F.col("__batch") <= last)
    values = [c for c in changes.columns if c not in key]
    latest = F.max_by(F.struct(*values), F.col("__batch")).alias("__v")
    folder = new_attempt(f"{out.rstrip('/')}/base={last:012d}")
    (changes.groupBy(*key).agg(latest)
            .select(*key, *[F.col(f"__v.{c}").alias(c) for c in values])
            .write.parquet(folder))
    return folder


def product_ratings(records: DataFrame) -> DataFrame:
    """Running count and mean decoded rating per product id, every delivery counted."""
    return (decoded_ok(records).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("message_count"), F.avg("rating").alias("avg_rating")))


def reviews_per_day(records: DataFrame) -> DataFrame:
    """Running review count and mean rating per message day (date_id); late messages
    update their own day."""
    return (decoded_ok(records).groupBy("date_id")
            .agg(F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating")))


def delivery_blocks(records: DataFrame) -> DataFrame:
    """Running figures of the deliveries for each day of sending, partition and block of
    offsets.

    A block's offsets are one bitmap, so distinct messages are counted exactly however often
    and late they come, and the state stays a few bytes for each message at most."""
    rows = decode_messages(records.select(
        "msg_offset", "topic_partition", "value", F.to_date(utc_wall_clock("produced_at")).alias("sent_on"),
        floor_seconds_between("produced_at", "consumed_at").alias("lag")))
    default = reduce(Column.__and__, [F.col(name) == value for name, value in DEFAULT_MESSAGE.items()])
    return (rows.groupBy("sent_on", "topic_partition", F.bitmap_bucket_number("msg_offset").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("msg_offset")).alias("offsets"),
                 F.count(F.lit(1)).alias("deliveries"), F.count_if(default).alias("unreadable"),
                 F.count("lag").alias("lags"), F.sum("lag").alias("lag_sum"), F.max("lag").alias("max_lag")))


def delivery_report(blocks: DataFrame) -> DataFrame:
    """Deliveries, distinct messages, unreadable ones and lag for each day and partition."""
    return (blocks.groupBy("sent_on", "topic_partition")
            .agg(F.sum("deliveries").alias("deliveries"), F.sum(F.bitmap_count("offsets")).alias("messages"),
                 F.sum("unreadable").alias("unreadable"),
                 F.try_divide(F.sum("lag_sum").cast("double"), F.sum("lags")).alias("mean_lag"),
                 F.max("max_lag").alias("max_lag")))


def distinct_messages(records: DataFrame) -> DataFrame:
    """Each readable message once, decoded, with its text as ``__text``.

    A delivery is dropped however late it comes again: the checkpoint keeps a digest of every
    message, spread over the cluster by message."""
    sent = records.select("msg_offset", "topic_partition", "produced_at", "value", F.col("value").alias("__text"),
                          F.sha2("value", 256).alias("__digest"))
    return decoded_ok(sent).dropDuplicates(["msg_offset", "topic_partition", "produced_at", "__digest"])


def start_distinct_messages(records: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                            interval: str | None = None) -> StreamingQuery:
    """Append product, reviewer, rating and time of sending of each message once to ``table``."""
    writer = (distinct_messages(records).select("product_id", "user_id", "rating", "produced_at")
              .writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now, interval).start(table)


def latest_ratings(records: DataFrame) -> DataFrame:
    """Running latest rating of each product by each reviewer, and the number of their messages."""
    rated = distinct_messages(records).filter(F.col("rating").between(1, 5))
    order = F.struct("produced_at", "msg_offset", "topic_partition", "__text")
    latest = F.max_by(F.struct("rating", "review_text", parse_event_time("review_timestamp").alias("review_timestamp"),
                               "produced_at"), order)
    return (rated.groupBy("product_id", "user_id").agg(latest.alias("__latest"), F.count(F.lit(1)).alias("message_count"))
            .select("product_id", "user_id", "__latest.*", "message_count"))


def start_latest_ratings(records: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True, interval: str | None = None):
    return _start_upserts(latest_ratings(records), out, checkpoint, available_now, interval)


def start_delivery_blocks(records: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True, interval: str | None = None):
    return _start_upserts(delivery_blocks(records), out, checkpoint, available_now, interval)


def start_product_ratings(records: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True, interval: str | None = None):
    return _start_upserts(product_ratings(records), out, checkpoint, available_now, interval)


def start_reviews_per_day(records: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True, interval: str | None = None):
    return _start_upserts(reviews_per_day(records), out, checkpoint, available_now, interval)


def start_publish(facts: DataFrame, sink: TopicSink | FolderSink, checkpoint: str,
                  available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Publish each fact as an unkeyed compact JSON record."""
    records = encode_reviews(facts).select("value")
    if isinstance(sink, TopicSink):
        writer = (records.writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", sink.bootstrap_servers)
                  .option("topic", sink.topic))
    else:
        writer = records.writeStream.format("parquet").option("path", sink.path)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, interval).start()


def start_publish_and_archive(messages: DataFrame, sink: TopicSink | FolderSink, archive: str,
                              checkpoint: str, available_now: bool = True,
                              interval: str | None = None) -> StreamingQuery:
    """Send every (product_id, value bytes) message to the sink and archive it as JSON.

    Each micro-batch is archived (and, for a folder sink, sent) under its batch
    id; a replayed batch whose output is complete is not written again, so the
    archive holds each batch once. From a folder sink the archive takes what was
    sent, in splits of Spark's usual size, so that a big batch need not be kept in
    memory. A topic sink is at-least-once: a batch replayed before its archive
    completed is sent again."""
    def send_and_archive(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        archived = _batch_folder(archive, batch_id)
        if completed_attempt(spark, archived) is not None:
            return
        if isinstance(sink, TopicSink):
            # A topic cannot be read back, and both outputs must hold the same rows.
            messages = batch.persist()
            (batch.select(F.col("value")).write.format("kafka")
                  .option("kafka.bootstrap.servers", sink.bootstrap_servers)
                  .option("topic", sink.topic).save())
        else:
            folder = _batch_folder(sink.path, batch_id)
            sent = completed_attempt(spark, folder)
            if sent is None:
                sent = new_attempt(folder)
                batch.write.parquet(sent)
            messages = spark.read.schema(batch.schema).parquet(sent)
        (messages.select("product_id", F.decode("value", "UTF-8").alias("value"))
                 .write.json(new_attempt(archived)))
        batch.unpersist()

    writer = (messages.writeStream.foreachBatch(send_and_archive)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()
