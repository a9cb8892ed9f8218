"""The product master: lasting keys for the products that reviews name.

Its folder holds ``keys`` (every product ever seen with its key), ``variants``, ``names`` (the
key of each product name as written) and ``products``. Each run replaces all but the keys, which
only grow. One run at a time may use a folder; a run that failed is simply repeated."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from retailflow.jobs.reviews import cleaned
from retailflow.plans import products as plan
from retailflow.session import PINNED_CLOCK, fresh_folder
from retailflow.sources.changes import ChangeTable
from retailflow.sources.files import replace_parquet


def update_product_master(spark: SparkSession, clean: DataFrame, out: str) -> DataFrame:
    """Bring the product master in ``out`` up to these cleaned reviews and return its products."""
    variants = spark.read.parquet(replace_parquet(plan.name_variants(clean), f"{out}/variants"))
    table = ChangeTable(spark, f"{out}/keys", "product")
    unseen = plan.new_keys(variants, table.read())
    if not unseen.isEmpty() or table.read() is None:
        table.write(f"{time.time_ns():020d}", unseen)
    keys = table.read()
    names = variants.select("product_name", "product").distinct().join(keys, "product").select("product_name", "product_key")
    replace_parquet(names, f"{out}/names")
    return spark.read.parquet(replace_parquet(plan.product_records(variants, keys), f"{out}/products"))


def product_master(spark: SparkSession, root: str, now: datetime | None = PINNED_CLOCK,
                   out: str | None = None) -> DataFrame:
    """Merge all spellings of a product in the reviews into one record with a lasting key."""
    out = (out or fresh_folder(spark, "product_master")).rstrip("/")
    return update_product_master(spark, cleaned(spark, root, now), out)
