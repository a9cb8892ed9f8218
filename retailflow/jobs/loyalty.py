"""Loyalty jobs over ``diner_purchases``, ``menu`` and ``members``."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.plans import demand
from retailflow.plans import loyalty as plan
from retailflow.session import fresh_folder, run_concurrently
from retailflow.sources.files import write_parquet
from retailflow.sources.jdbc import TableSink
from retailflow.sources.tables import read_table


def _inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "diner_purchases"),
            read_table(spark, root, "menu"),
            read_table(spark, root, "members"))


def total_spent(spark: SparkSession, root: str) -> DataFrame:
    sales, menu, _ = _inputs(spark, root)
    return plan.total_spent(sales, menu)


def days_visited(spark: SparkSession, root: str) -> DataFrame:
    return plan.days_visited(read_table(spark, root, "diner_purchases"))


def first_item_purchased(spark: SparkSession, root: str) -> DataFrame:
    sales, menu, _ = _inputs(spark, root)
    return plan.first_item_purchased(sales, menu)


def most_purchased_item(spark: SparkSession, root: str) -> DataFrame:
    sales, menu, _ = _inputs(spark, root)
    return plan.most_purchased_item(sales, menu)


def most_popular_item(spark: SparkSession, root: str) -> DataFrame:
    sales, menu, _ = _inputs(spark, root)
    return plan.most_popular_item(sales, menu)


def first_item_after_member(spark: SparkSession, root: str) -> DataFrame:
    return plan.first_item_after_member(*_inputs(spark, root))


def item_before_member(spark: SparkSession, root: str) -> DataFrame:
    return plan.item_before_member(*_inputs(spark, root))


def total_items_before_member(spark: SparkSession, root: str) -> DataFrame:
    return plan.total_items_before_member(*_inputs(spark, root))


def points_per_customer(spark: SparkSession, root: str, bonus: str = "sushi") -> DataFrame:
    sales, menu, _ = _inputs(spark, root)
    return plan.points_per_customer(sales, menu, bonus)


def points_after_membership(spark: SparkSession, root: str, bonus: str = "sushi",
                            days: int = 7, cutoff: str = "2021-01-31") -> DataFrame:
    return plan.points_after_membership(*_inputs(spark, root), bonus, days, cutoff)


def dish_demand_forecast(spark: SparkSession, root: str, start: date = demand.FIRST_DAY,
                         weeks: int = 8) -> DataFrame:
    """Expected sales of each dish on the seven days from ``start`` on, with the usual error."""
    return demand.dish_demand_forecast(read_table(spark, root, "diner_purchases"),
                                       read_table(spark, root, "menu"), start, weeks)


def loyalty_statement(spark: SparkSession, root: str, bonus: str = "sushi", days: int = 7) -> DataFrame:
    return plan.loyalty_statement(*_inputs(spark, root), bonus, days)


def member_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return plan.member_cohort_retention(read_table(spark, root, "diner_purchases"), read_table(spark, root, "members"))


def nearest_purchase_after_joining(spark: SparkSession, root: str) -> DataFrame:
    return plan.nearest_member_purchase(*_inputs(spark, root), side="after")


def nearest_purchase_before_joining(spark: SparkSession, root: str) -> DataFrame:
    return plan.nearest_member_purchase(*_inputs(spark, root), side="before")


def publish_reports(reports: dict[str, DataFrame], sink: TableSink) -> DataFrame:
    """Write each report to its own typed table and return (report, row_count)
    counted from the written tables."""
    spark = next(iter(reports.values())).sparkSession
    run_concurrently(*[lambda n=name, df=df: sink.write(df, n, plan.REPORT_COLUMN_TYPES.get(n))
                       for name, df in reports.items()])
    counts = [sink.read(spark, name).agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(name).alias("report"), "row_count")
              for name in reports]
    return reduce(DataFrame.unionByName, counts)


def loyalty_reports(spark: SparkSession, root: str, sink: TableSink | None = None) -> DataFrame:
    """Compute the ten loyalty questions and publish each to its own table.

    Without a sink the tables go to a fresh warehouse folder under the
    checkpoint root; pass ``TableSink.database(conn)`` to publish to a database. The
    purchases are scanned once: all ten questions read the same stored counts."""
    sink = sink or TableSink.warehouse(fresh_folder(spark, "loyalty_reports"))
    sales, menu, members = _inputs(spark, root)
    counts = fresh_folder(spark, "purchase_counts")
    write_parquet(plan.purchase_counts(sales), counts)
    return publish_reports(plan.loyalty_reports(spark.read.parquet(counts), menu, members), sink)
