"""Exact and approximate quantiles of a numeric column.

Exact quantiles follow linear interpolation between order statistics at
position p * (n - 1) (0-based), as SQL ``percentile_cont`` does. They are
computed by rank, not by collecting values: values are first counted per
distinct value (map-side, so repeated values shrink before any shuffle), the
histogram is range-partitioned and sorted, each partition's counts are summed
into offsets (one row per partition), and a single aggregation picks the values
whose rank range covers each target rank. No task holds more than its range
partition, and the driver receives only the final numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.operators.numbering import range_materialize


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> DataFrame:
    """One row with columns q0, q1, ... for ``probs``; NULLs on empty input."""
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    hist = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    ranged = range_materialize(hist, [F.col("v").asc()])
    local = ranged.withColumn(
        "cum", F.sum("c").over(Window.partitionBy("__part").orderBy("__local")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_part = ranged.groupBy("__part").agg(F.sum("c").alias("pc"))
    # One row per range partition: a proven bound for the broadcast.
    offsets = per_part.select(
        "__part",
        (F.sum("pc").over(Window.orderBy("__part")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("pc")).alias("off"),
        F.sum("pc").over(Window.partitionBy()).alias("n"))
    ranks = (local.join(F.broadcast(offsets), "__part")
                  .select("v", (F.col("off") + F.col("cum") - F.col("c")).alias("lo"),
                          (F.col("off") + F.col("cum") - 1).alias("hi"), "n"))
    aggs = []
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("n") - 1)
        r0, r1 = F.floor(h), F.ceil(h)
        aggs += [
            F.max(F.when((F.col("lo") <= r0) & (r0 <= F.col("hi")), F.col("v"))).alias(f"__a{i}"),
            F.max(F.when((F.col("lo") <= r1) & (r1 <= F.col("hi")), F.col("v"))).alias(f"__b{i}"),
            F.max(h - r0).alias(f"__f{i}"),
        ]
    picked = ranks.agg(*aggs)
    return picked.select(*[
        (F.col(f"__a{i}") + F.col(f"__f{i}") * (F.col(f"__b{i}") - F.col(f"__a{i}"))).alias(f"q{i}")
        for i in range(len(probs))])


def exact_quantile_values(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """The exact quantiles as Python numbers (a handful of scalars reach the driver)."""
    row = exact_quantiles(df, col, probs).first()
    return [row[f"q{i}"] for i in range(len(probs))]


def approx_quantile_values(df: DataFrame, col: str, probs: Sequence[float],
                           accuracy: int = 10_000) -> list[float | None]:
    """Approximate quantiles (Greenwald-Khanna sketches merged map-side).

    The rank of each answer is within n / accuracy of the exact rank."""
    row = df.agg(F.percentile_approx(col, list(probs), accuracy).alias("q")).first()
    if row["q"] is None:
        return [None] * len(probs)
    return list(row["q"])
