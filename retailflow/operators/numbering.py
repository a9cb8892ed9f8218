"""Dense 0-based row numbers in a global order, without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here
the rows are range-partitioned on the order instead (Spark samples the keys to
pick balanced boundaries, so a hot key is split by the later sort columns),
sorted inside each partition, and numbered locally. The per-partition row
counts are the only thing aggregated; their running sum, one row per
partition, is broadcast back as each partition's offset. The broadcast side is
bounded by the number of partitions, not by the data.

The locally numbered rows are written once as Parquet into the session's
checkpoint folder. That cuts the lineage (a lost executor re-reads the table
instead of re-sampling the order), lets the count pass read a single column,
and gives every later consumer column pruning. The order must be total (ties
fully broken) for the numbers to be unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.session import fresh_folder

_PART = "__part"
_LOCAL = "__local"


def range_materialize(df: DataFrame, order: Sequence[Column],
                      num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` on ``order`` and store it with each row's
    range partition (``__part``) and local position in it (``__local``).

    The stored copy pins the partition assignment: recomputing a range
    partitioning can sample differently (shuffle output order is not fixed).

    Without ``num_partitions`` adaptive execution sizes the partitions from the
    data; it only merges neighbouring ranges, so partition order is still the
    global order."""
    spark = df.sparkSession
    path = fresh_folder(spark, "ranged")
    ranged = (df.repartitionByRange(num_partitions, *order) if num_partitions
              else df.repartitionByRange(*order))
    (ranged
       .sortWithinPartitions(*order)
       # Inside one partition, monotonically_increasing_id counts up from
       # partition_index << 33 in row order, so this is the local position.
       .withColumn(_PART, F.spark_partition_id())
       .withColumn(_LOCAL, F.monotonically_increasing_id()
                   - F.shiftleft(F.col(_PART).cast("bigint"), 33))
       .write.parquet(path))
    return spark.read.parquet(path)


def dense_index(df: DataFrame, order: Sequence[Column], name: str,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: each row's 0-based position in ``order`` (a total order).

    Numbers are dense (0 to n-1) whatever the partitioning."""
    ranged = range_materialize(df, order, num_partitions)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART)
                           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("__n")).alias("__offset"))
    return (ranged.join(F.broadcast(offsets), _PART)
                  .withColumn(name, F.col("__offset") + F.col(_LOCAL))
                  .drop(_PART, _LOCAL, "__offset"))
