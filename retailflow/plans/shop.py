"""Grocery shop: delivery fees, stock checks, in-order allocation, closing stock and bills.

Inputs: ``items`` (id, name, quantity, cost: the stock snapshot), ``lines``
(seq, cart_id, item_id, quantity: requested cart lines, ``seq`` is arrival
order) and ``carts`` (cart_id, name, address, distance). The jobs mark the item
table for broadcasting after checking its row count once per run; otherwise the
item joins shuffle, with adaptive execution splitting a hot item's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.allocation import CHUNK_ROWS, allocate_in_order
from retailflow.operators.nearest import nearest_with_enough

MONEY = "decimal(38,2)"

# Starter stock for an empty shop: (id, name, quantity, cost).
SEED_ITEMS = [(1, "Apple", 50, "10.00"), (2, "Banana", 100, "5.00"), (3, "Milk", 30, "50.00")]
ITEM_SCHEMA = "id BIGINT, name STRING, quantity INT, cost DECIMAL(10,2)"


def delivery_fee(carts: DataFrame, col: str = "distance") -> DataFrame:
    """delivery_fee: 50 up to 10 km (negatives included), 100 up to 20, 150 up to 30,
    NULL beyond 30 km or for an unknown distance."""
    d = F.col(col)
    fee = (F.when(d <= 10, 50).when(d <= 20, 100).when(d <= 30, 150)
            .otherwise(F.lit(None)).cast("int"))
    return carts.withColumn("delivery_fee", fee)


def _stock_lookup(items: DataFrame) -> DataFrame:
    return items.select(F.col("id").alias("item_id"), F.col("name"),
                        F.col("quantity").alias("__stock"), F.col("cost"))


def lookup_items(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Item name, unit cost and line total (cost times quantity) for every line."""
    return (lines.join(_stock_lookup(items), "item_id", "left")
            .select("seq", "cart_id", "item_id", "quantity", "name", "cost",
                    (F.col("cost") * F.col("quantity")).alias("line_total")))


def check_availability(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Whether opening stock alone covers each line; false when unknown, never NULL."""
    joined = lines.join(_stock_lookup(items), "item_id", "left")
    return joined.select("seq", "item_id", "quantity",
                         F.coalesce(F.col("__stock") >= F.col("quantity"),
                                    F.lit(False)).alias("available"))


def allocate_stock(lines: DataFrame, items: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Accept or reject each line in ``seq`` order against its item's remaining stock."""
    opening = items.select(F.col("id").alias("item_id"), F.col("quantity").alias("__stock"))
    joined = lines.select("seq", "cart_id", "item_id", "quantity").join(opening, "item_id",
                                                                         "left")
    return allocate_in_order(joined, "item_id", "seq", "quantity", "__stock", chunk_rows) \
        .select("seq", "cart_id", "item_id", "quantity", "accepted", "remaining")


def deduct_stock(items: DataFrame, decided: DataFrame) -> DataFrame:
    """The item table after subtracting accepted units (pre-aggregated per item)."""
    sold = (decided.filter(F.col("accepted"))
                   .groupBy("item_id").agg(F.sum("quantity").alias("__sold")))
    return (items.join(sold, items["id"] == sold["item_id"], "left")
                 .select("id", "name",
                         (F.col("quantity") - F.coalesce(F.col("__sold"), F.lit(0)))
                         .cast("int").alias("quantity"),
                         "cost"))


def stock_reconciliation(items: DataFrame, decided: DataFrame) -> DataFrame:
    """Per item: opening stock, accepted and rejected lines, accepted units and closing
    stock, so that opening = accepted units + closing for every known stock."""
    per_item = (decided.groupBy("item_id")
                .agg(F.count_if(F.col("accepted")).alias("accepted_lines"),
                     F.count_if(~F.col("accepted")).alias("rejected_lines"),
                     F.sum(F.when(F.col("accepted"), F.col("quantity"))).alias("__units")))
    return (items.join(per_item, items["id"] == per_item["item_id"], "left")
                 .select("id", "name", F.col("quantity").alias("opening"),
                         F.coalesce("accepted_lines", F.lit(0)).alias("accepted_lines"),
                         F.coalesce("rejected_lines", F.lit(0)).alias("rejected_lines"),
                         F.coalesce("__units", F.lit(0)).cast("bigint").alias("accepted_units"),
                         (F.col("quantity") - F.coalesce("__units", F.lit(0)))
                         .cast("int").alias("closing")))


def substitute_items(decided: DataFrame, items: DataFrame) -> DataFrame:
    """For every rejected line the item of the same kind that is closest in cost and of which
    enough is left after all accepted lines; NULLs where there is none.

    Items are of one kind if their names differ at most in a number at the end ("Apple 12").
    Each line is judged alone, so several may be offered the same item."""
    left = deduct_stock(items, decided).select(
        F.regexp_replace("name", r" [0-9]+\z", "").alias("group"), "id", F.col("cost").alias("value"),
        F.col("quantity").alias("amount"))
    rejected = decided.filter(~F.col("accepted")).select("seq", "cart_id", "item_id", "quantity")
    wanted = rejected.select(F.col("item_id").alias("id"), F.col("quantity").alias("wanted")).distinct()
    nearest = nearest_with_enough(left, left.drop("amount").join(wanted, "id")).select(
        F.col("id").alias("item_id"), F.col("wanted").alias("quantity"), F.col("nearest_id").alias("substitute_id"))
    offered = items.select(F.col("id").alias("substitute_id"), F.col("name").alias("substitute_name"),
                           F.col("cost").alias("substitute_cost"))
    return (rejected.join(nearest.join(offered, "substitute_id"), ["item_id", "quantity"], "left")
            .select("seq", "cart_id", "item_id", "quantity", "substitute_id", "substitute_name", "substitute_cost"))


def order_bills(decided: DataFrame, items: DataFrame, carts: DataFrame) -> DataFrame:
    """Per cart: accepted goods (a NULL cost counts as 0), delivery fee, total and
    whether delivery is possible. Lines naming no cart do not appear."""
    costs = items.select(F.col("id").alias("item_id"), "cost")
    goods = (decided.filter(F.col("accepted")).join(costs, "item_id", "left")
             .groupBy("cart_id")
             .agg(F.sum(F.coalesce(F.col("cost"), F.lit(0)) * F.col("quantity"))
                  .alias("__goods")))
    billed = delivery_fee(carts).join(goods, "cart_id", "left")
    goods_total = F.coalesce(F.col("__goods"), F.lit(0)).cast(MONEY)
    return billed.select(
        "cart_id", "name", "address",
        goods_total.alias("goods_total"),
        "delivery_fee",
        (goods_total + F.coalesce(F.col("delivery_fee"), F.lit(0))).cast(MONEY).alias("total"),
        F.col("delivery_fee").isNotNull().alias("deliverable"))


# SQL stating the expected result (DuckDB) over carts, cart_lines and stock_items.
DELIVERY_FEES_SQL = """
SELECT cart_id, distance,
       CAST(CASE WHEN distance <= 10 THEN 50 WHEN distance <= 20 THEN 100
                 WHEN distance <= 30 THEN 150 END AS INTEGER) AS delivery_fee
FROM carts"""

CART_LINE_DETAILS_SQL = """
SELECT l.seq, l.cart_id, l.item_id, l.quantity, s.name, s.cost,
       CAST(s.cost * l.quantity AS DECIMAL(21,2)) AS line_total
FROM cart_lines l LEFT JOIN stock_items s ON s.id = l.item_id"""

ITEM_AVAILABILITY_SQL = """
SELECT l.seq, l.item_id, l.quantity, coalesce(s.quantity >= l.quantity, false) AS available
FROM cart_lines l LEFT JOIN stock_items s ON s.id = l.item_id"""

# Allocation needs each decision before the next; a recursive CTE walks the lines in order.
ALLOCATE_STOCK_SQL = """
WITH RECURSIVE lines AS (
  SELECT l.seq, l.cart_id, l.item_id, l.quantity, s.quantity AS stock,
         row_number() OVER (PARTITION BY l.item_id ORDER BY l.seq) AS pos
  FROM cart_lines l LEFT JOIN stock_items s ON s.id = l.item_id
),
walk AS (
  SELECT seq, cart_id, item_id, quantity, pos,
         (stock IS NOT NULL AND quantity IS NOT NULL AND stock >= quantity) AS accepted,
         CASE WHEN stock IS NOT NULL AND quantity IS NOT NULL AND stock >= quantity
              THEN stock - quantity ELSE stock END AS remaining
  FROM lines WHERE pos = 1
  UNION ALL
  SELECT n.seq, n.cart_id, n.item_id, n.quantity, n.pos,
         (w.remaining IS NOT NULL AND n.quantity IS NOT NULL AND w.remaining >= n.quantity),
         CASE WHEN w.remaining IS NOT NULL AND n.quantity IS NOT NULL
                   AND w.remaining >= n.quantity
              THEN w.remaining - n.quantity ELSE w.remaining END
  FROM walk w JOIN lines n ON n.item_id = w.item_id AND n.pos = w.pos + 1
)
SELECT seq, cart_id, item_id, quantity, accepted, CAST(remaining AS INTEGER) AS remaining
FROM walk"""

CLOSING_STOCK_SQL = ("WITH decided AS (" + ALLOCATE_STOCK_SQL.strip() + """)
SELECT s.id, s.name,
       CAST(s.quantity - coalesce(d.sold, 0) AS INTEGER) AS quantity, s.cost
FROM stock_items s
LEFT JOIN (SELECT item_id, sum(quantity) AS sold FROM decided WHERE accepted
           GROUP BY item_id) d ON d.item_id = s.id""")

ORDER_BILLS_SQL = ("WITH decided AS (" + ALLOCATE_STOCK_SQL.strip() + """),
goods AS (
  SELECT d.cart_id, sum(coalesce(s.cost, 0) * d.quantity) AS goods
  FROM decided d LEFT JOIN stock_items s ON s.id = d.item_id
  WHERE d.accepted GROUP BY d.cart_id
),
fees AS (""" + DELIVERY_FEES_SQL + """)
SELECT c.cart_id, c.name, c.address,
       CAST(coalesce(g.goods, 0) AS DECIMAL(38,2)) AS goods_total,
       f.delivery_fee,
       CAST(coalesce(g.goods, 0) + coalesce(f.delivery_fee, 0) AS DECIMAL(38,2)) AS total,
       f.delivery_fee IS NOT NULL AS deliverable
FROM carts c JOIN fees f USING (cart_id) LEFT JOIN goods g USING (cart_id)""")

# The item table after seeding: unchanged when it has rows, else the starter stock.
STOCK_ITEMS_SQL = """
SELECT id, name, quantity, cost FROM stock_items
UNION ALL
SELECT * FROM (VALUES (1::BIGINT, 'Apple', 50, 10.00::DECIMAL(10,2)),
                      (2::BIGINT, 'Banana', 100, 5.00::DECIMAL(10,2)),
                      (3::BIGINT, 'Milk', 30, 50.00::DECIMAL(10,2))) AS seed(id, name, quantity, cost)
WHERE NOT EXISTS (SELECT 1 FROM stock_items)"""

STOCK_RECONCILIATION_SQL = ("WITH decided AS (" + ALLOCATE_STOCK_SQL.strip() + """),
per_item AS (
  SELECT item_id, count(*) FILTER (WHERE accepted) AS accepted_lines,
         count(*) FILTER (WHERE NOT accepted) AS rejected_lines,
         sum(quantity) FILTER (WHERE accepted) AS units
  FROM decided GROUP BY item_id)
SELECT s.id, s.name, s.quantity AS opening, coalesce(p.accepted_lines, 0) AS accepted_lines,
       coalesce(p.rejected_lines, 0) AS rejected_lines,
       CAST(coalesce(p.units, 0) AS BIGINT) AS accepted_units,
       CAST(s.quantity - coalesce(p.units, 0) AS INTEGER) AS closing
FROM stock_items s LEFT JOIN per_item p ON p.item_id = s.id""")

SUBSTITUTE_ITEMS_SQL = "WITH closing AS (" + CLOSING_STOCK_SQL + """),
decided AS (""" + ALLOCATE_STOCK_SQL.strip() + r"""),
kinds AS (SELECT *, regexp_replace(name, ' [0-9]+$', '') AS kind FROM closing),
ranked AS (
  SELECT d.seq, c.id, c.name, c.cost,
         row_number() OVER (PARTITION BY d.seq ORDER BY abs(c.cost - r.cost), c.cost, c.id) AS n
  FROM decided d JOIN kinds r ON r.id = d.item_id
  JOIN kinds c ON c.kind = r.kind AND c.id <> r.id AND c.quantity >= d.quantity
  WHERE NOT d.accepted AND c.cost IS NOT NULL AND r.cost IS NOT NULL)
SELECT d.seq, d.cart_id, d.item_id, d.quantity, s.id AS substitute_id, s.name AS substitute_name,
       s.cost AS substitute_cost
FROM decided d LEFT JOIN ranked s ON s.seq = d.seq AND s.n = 1 WHERE NOT d.accepted"""
