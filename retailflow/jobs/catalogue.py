"""Catalogue jobs over the ``products`` source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from retailflow.plans import catalogue as plan
from retailflow.session import fresh_folder
from retailflow.sources.files import read_csv_typed, replace_csv
from retailflow.sources.tables import read_table

CLEAN_PRODUCTS_SCHEMA = StructType(plan.CATALOGUE_SCHEMA.fields + [
    StructField("storeid", StringType()), StructField("productid", StringType()),
    StructField("year", StringType())])


def products(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with its declared schema."""
    return plan.conform_catalogue(read_table(spark, root, "products"))


def product_distinct_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return plan.distinct_values(products(spark, root), ("length", "width"))


def product_dimension_stats(spark: SparkSession, root: str) -> DataFrame:
    return plan.describe_dimensions(products(spark, root))


def clean_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the catalogue and write it as headed CSV, the new current version of ``out``."""
    out = out or fresh_folder(spark, "clean_products")
    path = replace_csv(plan.clean_products(products(spark, root)), out)
    return read_csv_typed(spark, path, CLEAN_PRODUCTS_SCHEMA)


def outliers_by_bounds(spark: SparkSession, root: str, col: str = "width",
                       lo: float = -0.5, hi: float = 1.5) -> DataFrame:
    return plan.outliers_by_bounds(products(spark, root), col, lo, hi)


def outliers_iqr(spark: SparkSession, root: str, col: str = "length", k: float = 1.5) -> DataFrame:
    return plan.outliers_iqr(products(spark, root), col, k)


def approx_outliers_iqr(spark: SparkSession, root: str, col: str = "length",
                        k: float = 1.5) -> DataFrame:
    return plan.approx_outliers_iqr(products(spark, root), col, k)


def product_size_classes(spark: SparkSession, root: str) -> DataFrame:
    return plan.size_class(products(spark, root))


def category_size_pivot(spark: SparkSession, root: str) -> DataFrame:
    return plan.pivot_counts(plan.size_class(products(spark, root)))


def second_longest_per_category(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    return plan.nth_per_group(products(spark, root), "product_category", "length", n)
