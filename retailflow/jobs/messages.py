"""Message and run-metric jobs over ``review_messages``, ``producer_runs`` and
``consumer_runs``, plus the message encoders fed by the review warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from retailflow.jobs import reviews as review_jobs
from retailflow.plans import messages as plan
from retailflow.session import PINNED_CLOCK, fresh_folder
from retailflow.sources.files import read_json, write_json
from retailflow.sources.tables import read_table

PRODUCER_METRICS_SCHEMA = "msg_offset BIGINT, produced_at TIMESTAMP, rating INT, message_size INT"


def decode_reviews(spark: SparkSession, root: str) -> DataFrame:
    return plan.decode_reviews(read_table(spark, root, "review_messages"))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    return plan.consumer_lag(read_table(spark, root, "review_messages"))


def producer_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-message send time, rating and size, saved as JSON (one record per message)."""
    out = out or fresh_folder(spark, "producer_metrics")
    write_json(plan.producer_metrics(read_table(spark, root, "review_messages")), out)
    return read_json(spark, out, PRODUCER_METRICS_SCHEMA)


def approx_message_size_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return plan.approx_quartiles(plan.producer_metrics(read_table(spark, root, "review_messages")))


def message_metrics(spark: SparkSession, root: str) -> DataFrame:
    return plan.message_metrics(read_table(spark, root, "producer_runs"))


def message_timeline(spark: SparkSession, root: str) -> DataFrame:
    return plan.message_timeline(read_table(spark, root, "producer_runs"),
                                 read_table(spark, root, "consumer_runs"))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    return plan.rating_histogram(message_metrics(spark, root))


def message_size_box(spark: SparkSession, root: str) -> DataFrame:
    return plan.box_stats(message_metrics(spark, root).select("message_size"))


def rating_by_minute(spark: SparkSession, root: str) -> DataFrame:
    return plan.rating_by_minute(message_metrics(spark, root))


def lag_summary(spark: SparkSession, root: str) -> DataFrame:
    return plan.lag_summary(read_table(spark, root, "consumer_runs"))


def encode_reviews(spark: SparkSession, root: str,
                   now: datetime | None = PINNED_CLOCK) -> DataFrame:
    return plan.encode_reviews(review_jobs.fact_reviews(spark, root, now))


def denormalized_reviews(spark: SparkSession, root: str,
                         now: datetime | None = PINNED_CLOCK) -> DataFrame:
    return review_jobs.star_table(review_jobs.keyed(spark, root, now))


def encode_wide_reviews(spark: SparkSession, root: str,
                        now: datetime | None = PINNED_CLOCK) -> DataFrame:
    return plan.encode_wide_reviews(denormalized_reviews(spark, root, now))
