"""The platform's source tables, stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.sources.fs import size_bytes

SOURCE_TABLES = (
    "reviews", "review_messages", "producer_runs", "consumer_runs", "menu", "members",
    "diner_purchases", "products", "sensor_lines", "stock_items", "carts", "cart_lines",
)


# Below this size a table is cheap to read in one task.
REBALANCE_BYTES = 1 << 20
# Stored bytes per partition when an unsplittable table is spread out.
REBALANCE_BYTES_PER_PARTITION = 512 << 10


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table; Parquet keeps filters and column pruning at the scan.

    A table stored unsplittably (one file with one row group) is read by a single
    task, and every per-row parser after it would run in that task too. When such
    a table is big enough to matter (``REBALANCE_BYTES``) and its scan has fewer
    splits than the cluster has cores, its rows are spread round-robin first, over
    as many partitions as the cores or its size allows, whichever is fewer. Small
    lookup tables, and tables stored as many files, are returned as they are."""
    path = table_path(root, name)
    df = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < cores:
        size = size_bytes(spark, path)
        if size >= REBALANCE_BYTES:
            target = min(cores, max(2, size // REBALANCE_BYTES_PER_PARTITION))
            if target > splits:
                df = df.repartition(target)
    return df
