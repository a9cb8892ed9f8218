"""Scale-model catalogue: profiling, key splitting, outliers, size classes and rankings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from retailflow.operators.quantiles import approx_quantile_values, exact_quantile_values

# Declared catalogue schema.
CATALOGUE_SCHEMA = StructType([
    StructField("product_number", StringType()),
    StructField("product_name", StringType()),
    StructField("product_category", StringType()),
    StructField("product_scale", StringType()),
    StructField("product_manufacturer", StringType()),
    StructField("product_description", StringType()),
    StructField("length", DoubleType()),
    StructField("width", DoubleType()),
    StructField("height", DoubleType()),
])
DIMENSIONS = ("length", "width", "height")
SIZE_CLASSES = ("Small", "Medium", "Large")


def conform_catalogue(df: DataFrame) -> DataFrame:
    """The catalogue's columns with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in CATALOGUE_SCHEMA.fields])


def distinct_values(df: DataFrame, cols=("length", "width")) -> DataFrame:
    """Distinct values of each column as (dimension, value); NULL counts as a value."""
    parts = [df.select(F.lit(c).alias("dimension"), F.col(c).cast("double").alias("value"))
             for c in cols]
    return reduce(DataFrame.union, parts).distinct()


def describe_dimensions(df: DataFrame, cols=DIMENSIONS) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, one pass."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__stddev"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max")]
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("dimension"),
                     F.col(f"{c}__count").alias("value_count"),
                     F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__stddev").alias("stddev"),
                     F.col(f"{c}__min").cast("double").alias("min_value"),
                     F.col(f"{c}__max").cast("double").alias("max_value")) for c in cols]
    return stats.select(F.inline(F.array(*rows)))


def split_key(df: DataFrame, col: str = "product_number", sep: str = "_") -> DataFrame:
    """storeid: text before the first separator (all of it if none); productid: the
    piece between the first and second separator, NULL without a separator."""
    pieces = F.split(F.col(col), sep, -1)
    return df.withColumns({
        "storeid": F.substring_index(F.col(col), sep, 1),
        "productid": F.get(pieces, 1),
    })


def extract_year(df: DataFrame, col: str = "product_name") -> DataFrame:
    """year: the last four characters of the name when they are digits, else ''."""
    return df.withColumn("year", F.coalesce(F.regexp_extract(F.col(col), r"([0-9]{4})\z", 1),
                                            F.lit("")))


def clean_products(df: DataFrame) -> DataFrame:
    """Split the key, extract the year and drop uncategorised products; outliers stay."""
    return (df.filter(F.col("product_category").isNotNull())
              .transform(split_key)
              .transform(extract_year))


def outliers_by_bounds(df: DataFrame, col: str = "width", lo: float = -0.5,
                       hi: float = 1.5) -> DataFrame:
    """Rows strictly outside [lo, hi]; NULL is never an outlier."""
    return df.filter((F.col(col) < lo) | (F.col(col) > hi))


def _fenced(df: DataFrame, col: str, q1, q3, k: float) -> DataFrame:
    if q1 is None or q3 is None:
        return df.limit(0)
    iqr = q3 - q1
    # Literal fences let the filter reach the Parquet scan.
    return df.filter((F.col(col) < q1 - k * iqr) | (F.col(col) > q3 + k * iqr))


def outliers_iqr(df: DataFrame, col: str = "length", k: float = 1.5) -> DataFrame:
    """Rows outside [Q1 - k*IQR, Q3 + k*IQR] with exact interpolated quartiles."""
    q1, q3 = exact_quantile_values(df, col, [0.25, 0.75])
    return _fenced(df, col, q1, q3, k)


def approx_outliers_iqr(df: DataFrame, col: str = "length", k: float = 1.5,
                        accuracy: int = 100_000) -> DataFrame:
    """As ``outliers_iqr`` with sketch quartiles (rank error at most n / accuracy)."""
    q1, q3 = approx_quantile_values(df, col, [0.25, 0.75], accuracy)
    return _fenced(df, col, q1, q3, k)


def size_class(df: DataFrame, col: str = "length") -> DataFrame:
    """product_size: Small below 1000, Medium 1000 to 2000 inclusive, otherwise
    (including NULL) Large."""
    c = F.col(col)
    return df.withColumn("product_size",
                         F.when(c < 1000, "Small").when(c <= 2000, "Medium").otherwise("Large"))


def pivot_counts(df: DataFrame, row: str = "product_category", col: str = "product_size",
                 values=SIZE_CLASSES) -> DataFrame:
    """Row counts by ``row`` with one column per value of ``col``; empty cells are 0.

    The values are given, so no extra job discovers them."""
    counts = df.groupBy(row).pivot(col, list(values)).count()
    return counts.select(row, *[F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias(v)
                                for v in values])


def nth_per_group(df: DataFrame, group: str = "product_category", col: str = "length",
                  n: int = 2) -> DataFrame:
    """The row at position n per group by ``col`` descending (NULL last, ties by
    product number then name); groups with fewer rows are absent."""
    w = Window.partitionBy(group).orderBy(F.col(col).desc_nulls_last(),
                                          F.col("product_number").asc_nulls_last(),
                                          F.col("product_name").asc_nulls_last())
    return (df.withColumn("rank", F.row_number().over(w))
              .filter(F.col("rank") == n)
              .select(group, "product_name", col, "rank"))


# SQL stating the expected result (DuckDB) over the `products` table.
PRODUCT_DISTINCT_DIMENSIONS_SQL = """
SELECT DISTINCT 'length' AS dimension, CAST(length AS DOUBLE) AS value FROM products
UNION
SELECT DISTINCT 'width', CAST(width AS DOUBLE) FROM products"""

PRODUCT_DIMENSION_STATS_SQL = """
SELECT 'length' AS dimension, count(length) AS value_count, avg(length) AS mean,
       stddev_samp(length) AS stddev, min(length) AS min_value, max(length) AS max_value
FROM products
UNION ALL SELECT 'width', count(width), avg(width), stddev_samp(width), min(width), max(width)
FROM products
UNION ALL SELECT 'height', count(height), avg(height), stddev_samp(height), min(height),
       max(height) FROM products"""

CLEAN_PRODUCTS_SQL = r"""
SELECT *, split_part(product_number, '_', 1) AS storeid,
       CASE WHEN strpos(product_number, '_') > 0 THEN split_part(product_number, '_', 2) END
         AS productid,
       coalesce(regexp_extract(product_name, '([0-9]{4})$', 1), '') AS year
FROM products WHERE product_category IS NOT NULL"""

OUTLIERS_BY_BOUNDS_SQL = """
SELECT * FROM products WHERE width < -0.5 OR width > 1.5"""

OUTLIERS_IQR_SQL = """
WITH q AS (SELECT quantile_cont(length, 0.25) AS q1, quantile_cont(length, 0.75) AS q3
           FROM products)
SELECT p.* FROM products p, q
WHERE p.length < q.q1 - 1.5 * (q.q3 - q.q1) OR p.length > q.q3 + 1.5 * (q.q3 - q.q1)"""

PRODUCT_SIZE_CLASSES_SQL = """
SELECT *, CASE WHEN length < 1000 THEN 'Small' WHEN length <= 2000 THEN 'Medium'
               ELSE 'Large' END AS product_size
FROM products"""

CATEGORY_SIZE_PIVOT_SQL = """
SELECT product_category,
       count(*) FILTER (WHERE length < 1000) AS Small,
       count(*) FILTER (WHERE length >= 1000 AND length <= 2000) AS Medium,
       count(*) FILTER (WHERE length IS NULL OR length > 2000) AS Large
FROM products GROUP BY product_category"""

SECOND_LONGEST_PER_CATEGORY_SQL = """
SELECT product_category, product_name, length, rank FROM (
  SELECT product_category, product_name, length,
         CAST(row_number() OVER (PARTITION BY product_category
              ORDER BY length DESC NULLS LAST, product_number NULLS LAST,
                       product_name NULLS LAST) AS INTEGER) AS rank
  FROM products) WHERE rank = 2"""
