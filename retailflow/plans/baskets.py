"""Goods that are requested in the same carts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.pairs import BLOCK, pair_counts


def basket_item_pairs(lines: DataFrame, min_carts: int = 5, block: int = BLOCK) -> DataFrame:
    """Items that at least ``min_carts`` carts hold together, each pair in both directions.

    ``confidence`` is the share of the carts with ``item_id`` that hold the other item too, and
    ``lift`` is how many times that exceeds the other item's share of all carts. Items in fewer
    carts are left out before any pair is made."""
    held = lines.select("cart_id", "item_id").distinct()
    items = (held.groupBy("item_id").agg(F.count(F.lit(1)).alias("carts"))
             .filter(F.col("carts") >= min_carts))
    frequent = held.join(items.select("item_id"), "item_id")
    pairs = pair_counts(frequent, "cart_id", "item_id", block).filter(F.col("together") >= min_carts)
    both = pairs.select("together", F.explode(F.array(
        F.struct(F.col("a").alias("item_id"), F.col("b").alias("other_item_id")),
        F.struct(F.col("b").alias("item_id"), F.col("a").alias("other_item_id")))).alias("pair")).select("pair.*", "together")
    total = lines.agg(F.count_distinct("cart_id")).scalar()
    other = items.select(F.col("item_id").alias("other_item_id"), F.col("carts").alias("other_carts"))
    lift = F.col("together").cast("double") * total / (F.col("carts") * F.col("other_carts"))
    return (both.join(items, "item_id").join(other, "other_item_id")
            .select("item_id", "other_item_id", F.col("together").alias("cart_count"),
                    (F.col("together") / F.col("carts")).alias("confidence"), lift.alias("lift")))


# SQL stating the expected result (DuckDB) over cart_lines.
BASKET_ITEM_PAIRS_SQL = """
WITH held AS (SELECT DISTINCT cart_id, item_id FROM cart_lines),
sizes AS (SELECT item_id, count(*) AS carts FROM held GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS cart_count
  FROM held a JOIN held b ON a.cart_id = b.cart_id AND a.item_id <> b.item_id
  GROUP BY ALL HAVING count(*) >= 5)
SELECT p.item_id, p.other_item_id, cart_count, cart_count / a.carts AS confidence,
       (cart_count / a.carts) / (b.carts / (SELECT count(DISTINCT cart_id) FROM cart_lines)) AS lift
FROM pairs p JOIN sizes a ON a.item_id = p.item_id JOIN sizes b ON b.item_id = p.other_item_id"""
