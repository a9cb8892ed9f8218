"""Shop jobs over ``stock_items``, ``carts`` and ``cart_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.plans import baskets
from retailflow.plans import shop as plan
from retailflow.session import fresh_folder
from retailflow.sources.fs import exists, is_file
from retailflow.sources.files import write_parquet
from retailflow.sources.tables import read_table, table_path


def _items(spark: SparkSession, root: str, stock: str | None = None) -> DataFrame:
    """The stock snapshot (given folder, or the stock_items table with its starter rows)."""
    seeded = _seeded_folder(table_path(root, "stock_items"))
    if stock or exists(spark, seeded):
        return spark.read.parquet(stock or seeded)
    return read_table(spark, root, "stock_items")


def _seeded_folder(path: str) -> str:
    """Where the rows of a table go that is one empty file."""
    return f"{path}.rows"


def delivery_fees(spark: SparkSession, root: str) -> DataFrame:
    return plan.delivery_fee(read_table(spark, root, "carts")) \
        .select("cart_id", "distance", "delivery_fee")


def cart_line_details(spark: SparkSession, root: str) -> DataFrame:
    return plan.lookup_items(read_table(spark, root, "cart_lines"), _items(spark, root))


def item_availability(spark: SparkSession, root: str) -> DataFrame:
    return plan.check_availability(read_table(spark, root, "cart_lines"), _items(spark, root))


def allocate_stock(spark: SparkSession, root: str, stock: str | None = None) -> DataFrame:
    return plan.allocate_stock(read_table(spark, root, "cart_lines"), _items(spark, root, stock))


def closing_stock(spark: SparkSession, root: str, stock: str | None = None) -> DataFrame:
    items = _items(spark, root, stock)
    return plan.deduct_stock(items, plan.allocate_stock(read_table(spark, root, "cart_lines"),
                                                        items))


def order_bills(spark: SparkSession, root: str, stock: str | None = None) -> DataFrame:
    items = _items(spark, root, stock)
    decided = plan.allocate_stock(read_table(spark, root, "cart_lines"), items)
    return plan.order_bills(decided, items, read_table(spark, root, "carts"))


def stock_reconciliation(spark: SparkSession, root: str, stock: str | None = None) -> DataFrame:
    """Per item: opening stock, accepted and rejected lines, units sold and closing stock."""
    items = _items(spark, root, stock)
    return plan.stock_reconciliation(
        items, plan.allocate_stock(read_table(spark, root, "cart_lines"), items))


def substitute_items(spark: SparkSession, root: str, stock: str | None = None,
                     out: str | None = None) -> DataFrame:
    """For every rejected cart line, the item of the same kind still in stock that is closest in
    cost. The decided lines are stored in ``out``, so that they are allocated once."""
    items = _items(spark, root, stock)
    decided = f"{(out or fresh_folder(spark, 'substitute_items')).rstrip('/')}/decided_lines"
    write_parquet(plan.allocate_stock(read_table(spark, root, "cart_lines"), items), decided)
    return plan.substitute_items(spark.read.parquet(decided), items)


def basket_item_pairs(spark: SparkSession, root: str, min_carts: int = 5) -> DataFrame:
    return baskets.basket_item_pairs(read_table(spark, root, "cart_lines"), min_carts)


def shop_checkout(spark: SparkSession, root: str, stock: str | None = None,
                  out: str | None = None) -> DataFrame:
    """Allocate all lines once, then write the decided lines, the closing stock
    snapshot and the bills under ``out``; returns the bills.

    Pass the written ``stock_snapshot`` folder as ``stock`` to run the next
    checkout against the reduced stock."""
    out = (out or fresh_folder(spark, "shop_checkout")).rstrip("/")
    items = _items(spark, root, stock)
    write_parquet(plan.allocate_stock(read_table(spark, root, "cart_lines"), items),
                  f"{out}/decided_lines")
    decided = spark.read.parquet(f"{out}/decided_lines")
    write_parquet(plan.deduct_stock(items, decided), f"{out}/stock_snapshot")
    write_parquet(plan.order_bills(decided, items, read_table(spark, root, "carts")),
                  f"{out}/bills")
    return spark.read.parquet(f"{out}/bills")


def seed_if_empty(spark: SparkSession, path: str, rows=plan.SEED_ITEMS,
                  schema: str = plan.ITEM_SCHEMA) -> DataFrame:
    """Write ``rows`` into the Parquet table at ``path`` only if it is missing or empty.

    Rows are appended, so nothing existing is removed; a second run finds the
    table filled and changes nothing. A table that is one empty file cannot take
    rows, so they go into the folder ``<path>.rows`` beside it, which all shop jobs
    read from then on."""
    if is_file(spark, path) and spark.read.schema(schema).parquet(path).isEmpty():
        path = _seeded_folder(path)
    if not exists(spark, path) or spark.read.schema(schema).parquet(path).isEmpty():
        seed = spark.createDataFrame(rows, "id BIGINT, name STRING, quantity INT, cost STRING")
        seed.selectExpr("id", "name", "quantity", "CAST(cost AS DECIMAL(10,2)) AS cost") \
            .write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def seed_table_if_empty(spark: SparkSession, table: str, rows=plan.SEED_ITEMS) -> DataFrame:
    """The same for a catalog table: create it when missing, seed it when empty."""
    if not spark.catalog.tableExists(table) or spark.table(table).isEmpty():
        seed = spark.createDataFrame(rows, "id BIGINT, name STRING, quantity INT, cost STRING")
        seed.selectExpr("id", "name", "quantity", "CAST(cost AS DECIMAL(10,2)) AS cost") \
            .write.mode("append").saveAsTable(table)
    return spark.table(table)


def seed_stock_items(spark: SparkSession, root: str) -> DataFrame:
    """The shop's item table after seeding it if it is missing or empty."""
    return seed_if_empty(spark, table_path(root, "stock_items"))
