"""Data-quality jobs over the raw ``reviews`` upload (every column read as text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.plans import quality as plan
from retailflow.plans.reviews import RAW_REVIEW_COLUMNS
from retailflow.sources.tables import read_table


def raw_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The upload with every column as text, as a CSV upload would be read."""
    return read_table(spark, root, "reviews").select(
        *[F.col(c).cast("string").alias(c) for c in RAW_REVIEW_COLUMNS])


def check_completeness(spark: SparkSession, root: str) -> DataFrame:
    return plan.check_completeness(raw_reviews(spark, root))


def check_types(spark: SparkSession, root: str) -> DataFrame:
    return plan.check_types(raw_reviews(spark, root))


def check_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return plan.check_uniqueness(raw_reviews(spark, root))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return plan.check_ranges(raw_reviews(spark, root))


def check_date_format(spark: SparkSession, root: str) -> DataFrame:
    return plan.check_date_format(raw_reviews(spark, root))


def mean_rating(spark: SparkSession, root: str) -> DataFrame:
    return plan.mean_rating(raw_reviews(spark, root))


def review_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Findings per check; the mean rating of the same run is cached beside the report
    (see ``review_quality_run`` for both)."""
    report, _ = review_quality_run(spark, root)
    return report


def review_quality_run(spark: SparkSession, root: str) -> tuple[DataFrame, float | None]:
    """Run every check and compute the mean rating from the same aggregation."""
    report, mean = plan.quality_report(raw_reviews(spark, root))
    return report, mean.first()["mean_rating"]


def review_sample(spark: SparkSession, root: str, n: int = 10, seed: int = 0) -> DataFrame:
    return plan.sample_rows(raw_reviews(spark, root), n, seed)
