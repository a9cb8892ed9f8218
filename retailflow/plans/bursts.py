"""Bursts: runs of messages about one product that follow each other closely.

One product may have a large part of all messages. Its messages are therefore first joined into
runs within each UTC day, which many tasks share, and only these few runs are put in order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.plans.messages import DECODE_CTE

_DAY = 86_400_000_000


def _starts(first: Column, last: Column, gap: int, order: Window) -> Column:
    """The start of the newest run so far: rows begin one if they come ``gap`` or more after the
    row before."""
    begins = F.coalesce(first - F.lag(last).over(order) >= gap, F.lit(True))
    return F.when(begins, first)


def review_bursts(messages: DataFrame, gap: timedelta = timedelta(hours=6), min_messages: int = 3) -> DataFrame:
    """One row for each burst of at least ``min_messages`` messages (product_id, user_id, rating,
    produced_at), each sent less than ``gap`` after the one before."""
    micros = gap // timedelta(microseconds=1)
    sent = F.col("sent")
    rows = (messages.filter(F.col("produced_at").isNotNull())
            .select("product_id", "user_id", "rating", F.unix_micros("produced_at").alias("sent"))
            .withColumn("day", F.floor(sent / _DAY)))
    within_day = Window.partitionBy("product_id", "day").orderBy("sent")
    runs = (rows.withColumn("begins", _starts(sent, sent, micros, within_day))
            .withColumn("run", F.max("begins").over(within_day))
            .groupBy("product_id", "run", "user_id")
            .agg(F.max("sent").alias("last"), F.count(F.lit(1)).alias("messages"), F.sum("rating").alias("ratings")))
    in_order = Window.partitionBy("product_id").orderBy("run")
    bursts = (runs.groupBy("product_id", "run").agg(F.max("last").alias("last"))
              .withColumn("begins", _starts(F.col("run"), F.col("last"), micros, in_order))
              .select("product_id", "run", F.max("begins").over(in_order).alias("burst")))
    reviewers = (runs.join(bursts, ["product_id", "run"]).groupBy("product_id", "burst", "user_id")
                 .agg(F.max("last").alias("last"), F.sum("messages").alias("messages"), F.sum("ratings").alias("ratings")))
    return (reviewers.groupBy("product_id", "burst")
            .agg(F.max("last").alias("last"), F.sum("messages").alias("message_count"),
                 F.count("user_id").alias("reviewer_count"), F.sum("ratings").alias("ratings"))
            .filter(F.col("message_count") >= min_messages)
            .select("product_id", F.timestamp_micros("burst").alias("first_sent"), F.timestamp_micros("last").alias("last_sent"),
                    "message_count", "reviewer_count", (F.col("ratings") / F.col("message_count")).alias("avg_rating")))


# SQL stating the expected result (DuckDB) over review_messages.
STREAM_REVIEW_BURSTS_SQL = "WITH " + DECODE_CTE + """,
messages AS (
  SELECT DISTINCT msg_offset, topic_partition, produced_at, value,
         CAST(json_extract(value, '$.product_id') AS BIGINT) AS product_id,
         CAST(json_extract(value, '$.user_id') AS BIGINT) AS user_id,
         CAST(json_extract(value, '$.rating') AS INTEGER) AS rating
  FROM checked WHERE ok AND produced_at IS NOT NULL),
gaps AS (
  SELECT *, coalesce(epoch_us(produced_at) - lag(epoch_us(produced_at)) OVER (PARTITION BY product_id ORDER BY produced_at)
                     < 21600000000, false) AS follows FROM messages),
runs AS (
  SELECT *, sum(CASE WHEN follows THEN 0 ELSE 1 END) OVER (
    PARTITION BY product_id ORDER BY produced_at, follows ROWS UNBOUNDED PRECEDING) AS run FROM gaps)
SELECT product_id, min(produced_at) AS first_sent, max(produced_at) AS last_sent, count(*) AS message_count,
       count(DISTINCT user_id) AS reviewer_count, avg(rating) AS avg_rating
FROM runs GROUP BY product_id, run HAVING count(*) >= 3"""
