"""Counting how many groups hold two items together, such as carts two goods.

A group of n items has n²/2 pairs, so one huge group would keep one task busy with almost all
of them. The items of a group are therefore dealt into blocks of ``BLOCK`` by their hashes, and
every pair of blocks is joined on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1000


def pair_counts(held: DataFrame, group: str, item: str, block: int = BLOCK) -> DataFrame:
    """(a, b, together) for every two items a < b of which some group holds both.

    ``held`` has each item of a group once. Items that cannot be in a wanted pair, such as
    those in too few groups, should be left out before."""
    rows = held.select(F.col(group).alias("group"), F.col(item).alias("item"))
    # Only groups of more than one block are listed: at most one for every ``block`` rows.
    large = (rows.groupBy("group").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > block)
             .select("group", F.ceil(F.col("size") / block).alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = rows.join(large, "group", "left").select("group", "item", F.pmod(F.xxhash64("item"), blocks).alias("own"),
                                                     F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    one = dealt.select("group", F.col("item").alias("a"), F.col("own").alias("x"), F.col("other").alias("y"))
    two = dealt.select("group", F.col("item").alias("b"), F.col("other").alias("x"), F.col("own").alias("y"))
    return (one.join(two, ["group", "x", "y"]).filter("a < b")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")))
