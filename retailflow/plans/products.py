"""One record for every product that reviews name, whatever the spelling.

Names are the same product if they differ only in case and white space. Everything is worked out
from ``name_variants``, which has far fewer rows than the reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.operators.numbering import dense_index
from retailflow.plans.reviews import CLEAN_REVIEWS_CTE


def spelling(name: str) -> Column:
    """The name without white space at its ends and with single spaces inside."""
    return F.trim(F.regexp_replace(name, r"[ \t\r\n]+", " "))


def name_variants(clean: DataFrame) -> DataFrame:
    """Number and rating sum of the reviews with the same product name, brand and price, with the
    tidy ``spelling`` of the name and the ``product`` that it stands for."""
    return (clean.groupBy("product_name", "product_brand", "product_price")
            .agg(F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("ratings"))
            .withColumn("spelling", spelling("product_name")).withColumn("product", F.lower("spelling")))


def _commonest(variants: DataFrame, text: str, name: str) -> DataFrame:
    """The text that most reviews of a product have; of equally common ones the lowest."""
    counts = variants.filter(F.col(text).isNotNull()).groupBy("product", text).agg(F.sum("reviews").alias("n"))
    return counts.groupBy("product").agg(F.min(F.struct(-F.col("n"), F.col(text).alias("text")))["text"].alias(name))


def _median_price(variants: DataFrame) -> DataFrame:
    """The exact median over all reviews, from the number of reviews at each price."""
    counts = (variants.filter(F.col("product_price").isNotNull())
              .groupBy("product", "product_price").agg(F.sum("reviews").alias("n")))
    product = Window.partitionBy("product")
    up_to = F.sum("n").over(product.orderBy("product_price"))
    middle = (counts.withColumns({"last": up_to, "total": F.sum("n").over(product)})
              .withColumn("places", F.array(F.expr("(total + 1) div 2"), F.expr("total div 2 + 1"))))
    held = F.size(F.filter("places", lambda p: (p > F.col("last") - F.col("n")) & (p <= F.col("last"))))
    return (middle.withColumn("held", held).filter("held > 0").groupBy("product")
            .agg((F.sum(F.col("product_price") * F.col("held")) / 2).alias("typical_price")))


def new_keys(variants: DataFrame, known: DataFrame | None) -> DataFrame:
    """(product, product_key) for the products without a key, numbered after the largest one."""
    products = variants.select("product").distinct()
    first = 1
    if known is not None:
        products = products.join(known, "product", "left_anti")
        first = (known.agg(F.max("product_key")).first()[0] or 0) + 1
    return dense_index(products, [F.col("product")], "product_key").withColumn("product_key", F.col("product_key") + first)


def product_records(variants: DataFrame, keys: DataFrame) -> DataFrame:
    """One row a product: key, usual spelling, brand and price, mean rating and reviews."""
    totals = variants.groupBy("product").agg(
        (F.sum("ratings") / F.sum("reviews")).alias("avg_rating"), F.sum("reviews").alias("review_count"))
    return (totals.join(keys, "product").join(_commonest(variants, "spelling", "product_name"), "product")
            .join(_commonest(variants, "product_brand", "product_brand"), "product", "left")
            .join(_median_price(variants), "product", "left")
            .select("product_key", "product_name", "product_brand", "typical_price", "avg_rating", "review_count"))


# SQL stating the expected result (DuckDB) over the raw `reviews` table, but for the keys, which
# depend on earlier runs.
PRODUCT_RECORDS_SQL = "WITH " + CLEAN_REVIEWS_CTE + r""",
named AS (SELECT *, trim(regexp_replace(product_name, '[ \t\r\n]+', ' ', 'g'), ' ') AS spelling FROM clean),
spellings AS (SELECT lower(spelling) AS product, spelling, row_number() OVER (
                PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling) AS n FROM named GROUP BY spelling),
brands AS (SELECT lower(spelling) AS product, product_brand, row_number() OVER (
             PARTITION BY lower(spelling) ORDER BY count(*) DESC, product_brand) AS n
           FROM named WHERE product_brand IS NOT NULL GROUP BY lower(spelling), product_brand),
totals AS (SELECT lower(spelling) AS product, median(product_price) AS typical_price,
                  avg(rating) AS avg_rating, count(*) AS review_count FROM named GROUP BY ALL)
SELECT s.spelling AS product_name, b.product_brand, typical_price, avg_rating, review_count
FROM totals t JOIN spellings s ON s.product = t.product AND s.n = 1
LEFT JOIN brands b ON b.product = t.product AND b.n = 1"""
