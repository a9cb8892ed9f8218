"""The words of product reviews, and how much more often a product's reviews use them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.plans.reviews import CLEAN_REVIEWS_CTE


def words(text: str) -> Column:
    """The distinct words of a text in lower case. A word is a letter of any script with the
    letters and combining marks behind it."""
    found = F.regexp_extract_all(text, F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))
    return F.array_distinct(F.transform(found, F.lower))


def review_terms(clean: DataFrame) -> DataFrame:
    """For each product and word the reviews with it, their ``share`` of the product's reviews,
    and ``lift``: that share divided by the share of all reviews.

    Reviews are counted for each product and word first; the totals come from these counts, so
    a word that almost every review has is never gathered in one place."""
    counts = (clean.select("product_name", F.explode(words("review_text")).alias("word"))
              .groupBy("product_name", "word").agg(F.count(F.lit(1)).alias("review_count")))
    everywhere = counts.groupBy("word").agg(F.sum("review_count").alias("__everywhere"))
    products = clean.groupBy("product_name").agg(F.count(F.lit(1)).alias("__reviews"))
    total = clean.select(F.count(F.lit(1))).scalar()
    share = F.col("review_count") / F.col("__reviews")
    return (counts.join(everywhere, "word").join(products, "product_name")
            .select("product_name", "word", "review_count", share.alias("share"),
                    (share / (F.col("__everywhere") / total)).alias("lift")))


# SQL stating the expected result (DuckDB) over the raw `reviews` table.
PRODUCT_REVIEW_TERMS_SQL = "WITH " + CLEAN_REVIEWS_CTE + r""",
used AS (
  SELECT DISTINCT product_name, user_name, review_text,
         unnest(list_transform(regexp_extract_all(review_text, '\p{L}[\p{L}\p{M}]*'), lambda w: lower(w))) AS word
  FROM clean),
counts AS (SELECT product_name, word, count(*) AS review_count FROM used GROUP BY ALL),
sizes AS (SELECT product_name, count(*) AS reviews FROM clean GROUP BY ALL)
SELECT product_name, word, review_count, review_count / reviews AS share,
       (review_count / reviews) / (sum(review_count) OVER (PARTITION BY word) / (SELECT count(*) FROM clean)) AS lift
FROM counts JOIN sizes USING (product_name)"""
