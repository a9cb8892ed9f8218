"""Restaurant loyalty questions over purchases, the menu and members.

Inputs: ``sales`` (customer_id, order_date, product_id: one row per dish
bought), ``menu`` (product_id, product_name, price) and ``members``
(customer_id, join_date). Customer ids compare as exact text. A customer is a
member from the earliest non-NULL join date on record.

Counts are aggregated by product id before the menu is joined, so the join
sees one row per product or per (customer, product) instead of every purchase.
Spark broadcasts the menu when its size in bytes is under the broadcast threshold.

Every question can also be asked of ``purchase_counts(sales)``, which holds equal
purchases once with their number; several questions then share one scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


MONEY = "decimal(38,2)"


def _menu(menu: DataFrame) -> DataFrame:
    return menu.select("product_id", "product_name", "price")


def purchase_counts(sales: DataFrame) -> DataFrame:
    """Purchases of the same dish by the same customer on the same date as one row."""
    return sales.groupBy("customer_id", "product_id", "order_date").agg(
        F.count(F.lit(1)).alias("__times"))


def _times(sales: DataFrame) -> Column:
    """How many purchases a row stands for."""
    return F.col("__times") if "__times" in sales.columns else F.lit(1)


def membership(members: DataFrame) -> DataFrame:
    """One row per member: the earliest non-NULL join date per customer id."""
    return (members.filter(F.col("join_date").isNotNull())
                   .groupBy("customer_id").agg(F.min("join_date").alias("join_date")))


def menu_purchases(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases of dishes on the menu, with name and price (inner join on product_id)."""
    return sales.join(_menu(menu), "product_id", "inner")


def member_purchases(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Members' menu purchases with the member's join date.

    The member list is an aggregate, so counting it first would cost a full pass;
    the join is left to the planner, which broadcasts it when its estimated or (with
    adaptive execution) measured size is small and otherwise shuffles both sides,
    splitting a skewed customer's partition."""
    return menu_purchases(sales, menu).join(membership(members), "customer_id", "inner")


def _first_per(df: DataFrame, key: str, *order) -> DataFrame:
    # row_number() == 1 lets Spark keep only each map task's best row per key
    # before the shuffle (a partial window group limit), so one heavy customer
    # does not pile every purchase into one task.
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def total_spent(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total price of each customer's menu purchases; NULL prices are skipped."""
    return (menu_purchases(sales, menu)
            .groupBy("customer_id")
            .agg(F.sum(F.col("price") * _times(sales)).cast(MONEY).alias("total_spent")))


def days_visited(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL order dates per customer; no menu join."""
    return sales.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("days_visited"))


def first_item_purchased(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's earliest menu purchase (NULL dates last, then lowest product id)."""
    first = _first_per(menu_purchases(sales, menu), "customer_id",
                       F.col("order_date").asc_nulls_last(), F.col("product_id").asc())
    return first.select("customer_id", "product_name")


def most_purchased_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The menu item bought most often (by product id; ties to the lowest id)."""
    counts = sales.groupBy("product_id").agg(F.sum(_times(sales)).alias("purchase_count"))
    return (counts.join(_menu(menu), "product_id", "inner")
            .orderBy(F.desc("purchase_count"), F.asc("product_id"))
            .limit(1)
            .select("product_name", "purchase_count"))


def most_popular_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most frequently bought menu item (ties to the lowest product id)."""
    counts = (sales.groupBy("customer_id", "product_id")
                   .agg(F.sum(_times(sales)).alias("__n")))
    on_menu = counts.join(_menu(menu), "product_id", "inner")
    return (_first_per(on_menu, "customer_id", F.desc("__n"), F.asc("product_id"))
            .select("customer_id", "product_name"))


def first_item_after_member(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member and item, the first date bought strictly after joining; oldest first."""
    return (member_purchases(sales, menu, members)
            .filter(F.col("order_date") > F.col("join_date"))
            .groupBy("customer_id", "product_name")
            .agg(F.min("order_date").alias("first_purchase_date"))
            .orderBy("first_purchase_date", "customer_id", "product_name"))


def item_before_member(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member and item, the last date bought strictly before joining; newest first."""
    return (member_purchases(sales, menu, members)
            .filter(F.col("order_date") < F.col("join_date"))
            .groupBy("customer_id", "product_name")
            .agg(F.max("order_date").alias("last_purchase_date"))
            .orderBy(F.desc("last_purchase_date"), "customer_id", "product_name"))


def total_items_before_member(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member, items bought and amount spent strictly before joining."""
    return (member_purchases(sales, menu, members)
            .filter(F.col("order_date") < F.col("join_date"))
            .groupBy("customer_id")
            .agg(F.sum(_times(sales)).alias("total_items"),
                 F.sum(F.col("price") * _times(sales)).cast(MONEY).alias("total_spent")))


def points_per_customer(sales: DataFrame, menu: DataFrame, bonus: str = "sushi") -> DataFrame:
    """Ten points per unit of price, twenty for the bonus dish (exact name)."""
    points = F.when(F.col("product_name") == F.lit(bonus), F.col("price") * 20) \
              .otherwise(F.col("price") * 10)
    return (menu_purchases(sales, menu)
            .groupBy("customer_id")
            .agg(F.sum(points * _times(sales)).cast(MONEY).alias("total_points")))


def earned_points(bonus: str, days: int) -> Column:
    """The points of a member's purchase: everything earns double in the first ``days`` days
    from joining, otherwise the bonus dish earns double; bonuses do not stack."""
    first_week = F.col("order_date").between(
        F.col("join_date"), F.date_add(F.col("join_date"), days - 1))
    return (F.when(first_week, F.col("price") * 20)
             .when(F.col("product_name") == F.lit(bonus), F.col("price") * 20)
             .otherwise(F.col("price") * 10))


def points_after_membership(sales: DataFrame, menu: DataFrame, members: DataFrame,
                            bonus: str = "sushi", days: int = 7,
                            cutoff: str | dt.date = "2021-01-31") -> DataFrame:
    """Member points up to ``cutoff``."""
    return (member_purchases(sales, menu, members)
            .filter(F.col("order_date") <= F.lit(cutoff).cast("date"))
            .groupBy("customer_id")
            .agg(F.sum(earned_points(bonus, days) * _times(sales)).cast(MONEY).alias("total_points")))


def loyalty_statement(sales: DataFrame, menu: DataFrame, members: DataFrame,
                      bonus: str = "sushi", days: int = 7) -> DataFrame:
    """Per member and day with purchases: items, spending, points earned and the balance so far.

    Purchases are summed by day before they are put in order, so a member's longest list is
    that of the days."""
    total = lambda amount: F.coalesce(F.sum(amount * _times(sales)), F.lit(0)).cast(MONEY)
    daily = (member_purchases(sales, menu, members).filter("order_date IS NOT NULL")
             .groupBy("customer_id", "order_date")
             .agg(F.sum(_times(sales)).alias("items"), total(F.col("price")).alias("spent"),
                  total(earned_points(bonus, days)).alias("points")))
    so_far = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("balance", F.sum("points").over(so_far).cast(MONEY))


def member_cohort_retention(sales: DataFrame, members: DataFrame) -> DataFrame:
    """How many of the members who joined in one month buy in each later month, as a share of
    all who joined, with or without purchases.

    A member's last purchase of a month tells whether there is one from joining on, so the
    purchases are reduced to one row for each customer and month before the join."""
    joined = membership(members).withColumn("cohort_month", F.trunc("join_date", "month"))
    sizes = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = (sales.filter("order_date IS NOT NULL")
              .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
              .agg(F.max("order_date").alias("last")))
    count = lambda date: F.year(date) * 12 + F.month(date)
    active = (months.join(joined, "customer_id").filter(F.col("last") >= F.col("join_date"))
              .groupBy("cohort_month", (count("month") - count("cohort_month")).alias("months_since_joining"))
              .agg(F.count(F.lit(1)).alias("active_members")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_joining", "cohort_size", "active_members",
        (F.col("active_members") / F.col("cohort_size")).alias("retention"))


def nearest_member_purchase(sales: DataFrame, menu: DataFrame, members: DataFrame,
                            side: str = "after") -> DataFrame:
    """Per member, the single purchase just after (or just before) joining.

    After: earliest order date strictly after joining; before: latest strictly
    before. Ties go to the lowest product id."""
    if side not in ("after", "before"):
        raise ValueError("side must be 'after' or 'before'")
    bought = member_purchases(sales, menu, members)
    if side == "after":
        bought = bought.filter(F.col("order_date") > F.col("join_date"))
        order = (F.asc("order_date"), F.asc("product_id"))
    else:
        bought = bought.filter(F.col("order_date") < F.col("join_date"))
        order = (F.desc("order_date"), F.asc("product_id"))
    return (_first_per(bought, "customer_id", *order)
            .select("customer_id", "product_name", "order_date"))


REPORTS = (
    "total_spent", "days_visited", "first_item_purchased", "most_purchased_item",
    "most_popular_item", "first_item_after_member", "item_before_member",
    "total_items_before_member", "points_per_customer", "points_after_membership",
)

# Column types for the published database tables. STRING becomes the database's text type
# without a length, so no id or name is too long.
REPORT_COLUMN_TYPES = {
    "total_spent": "customer_id STRING, total_spent DECIMAL(38,2)",
    "days_visited": "customer_id STRING, days_visited BIGINT",
    "first_item_purchased": "customer_id STRING, product_name STRING",
    "most_purchased_item": "product_name STRING, purchase_count BIGINT",
    "most_popular_item": "customer_id STRING, product_name STRING",
    "first_item_after_member":
        "customer_id STRING, product_name STRING, first_purchase_date DATE",
    "item_before_member":
        "customer_id STRING, product_name STRING, last_purchase_date DATE",
    "total_items_before_member":
        "customer_id STRING, total_items BIGINT, total_spent DECIMAL(38,2)",
    "points_per_customer": "customer_id STRING, total_points DECIMAL(38,2)",
    "points_after_membership": "customer_id STRING, total_points DECIMAL(38,2)",
}


def loyalty_reports(sales: DataFrame, menu: DataFrame, members: DataFrame) -> dict[str, DataFrame]:
    """The ten loyalty questions with their default parameters."""
    return {
        "total_spent": total_spent(sales, menu),
        "days_visited": days_visited(sales),
        "first_item_purchased": first_item_purchased(sales, menu),
        "most_purchased_item": most_purchased_item(sales, menu),
        "most_popular_item": most_popular_item(sales, menu),
        "first_item_after_member": first_item_after_member(sales, menu, members),
        "item_before_member": item_before_member(sales, menu, members),
        "total_items_before_member": total_items_before_member(sales, menu, members),
        "points_per_customer": points_per_customer(sales, menu),
        "points_after_membership": points_after_membership(sales, menu, members),
    }


# SQL stating the expected result (DuckDB) over diner_purchases, menu and members.
MEMBERSHIP_CTE = """
membership AS (
  SELECT customer_id, min(join_date) AS join_date FROM members
  WHERE join_date IS NOT NULL GROUP BY customer_id
),
bought AS (
  SELECT s.customer_id, s.order_date, s.product_id, m.product_name, m.price, ms.join_date
  FROM diner_purchases s JOIN menu m USING (product_id) JOIN membership ms USING (customer_id)
)"""

TOTAL_SPENT_SQL = """
SELECT customer_id, CAST(sum(price) AS DECIMAL(38,2)) AS total_spent
FROM diner_purchases JOIN menu USING (product_id) GROUP BY customer_id"""

DAYS_VISITED_SQL = """
SELECT customer_id, count(DISTINCT order_date) AS days_visited
FROM diner_purchases GROUP BY customer_id"""

FIRST_ITEM_PURCHASED_SQL = """
SELECT customer_id, product_name FROM (
  SELECT customer_id, product_name, row_number() OVER (
    PARTITION BY customer_id ORDER BY order_date NULLS LAST, product_id) AS rn
  FROM diner_purchases JOIN menu USING (product_id)) WHERE rn = 1"""

MOST_PURCHASED_ITEM_SQL = """
SELECT product_name, count(*) AS purchase_count
FROM diner_purchases JOIN menu USING (product_id)
GROUP BY product_id, product_name
ORDER BY purchase_count DESC, product_id LIMIT 1"""

MOST_POPULAR_ITEM_SQL = """
SELECT customer_id, product_name FROM (
  SELECT customer_id, product_name, row_number() OVER (
    PARTITION BY customer_id ORDER BY n DESC, product_id) AS rn
  FROM (SELECT customer_id, product_id, count(*) AS n FROM diner_purchases
        GROUP BY customer_id, product_id) JOIN menu USING (product_id)) WHERE rn = 1"""

FIRST_ITEM_AFTER_MEMBER_SQL = "WITH " + MEMBERSHIP_CTE + """
SELECT customer_id, product_name, min(order_date) AS first_purchase_date
FROM bought WHERE order_date > join_date GROUP BY customer_id, product_name
ORDER BY first_purchase_date, customer_id, product_name"""

ITEM_BEFORE_MEMBER_SQL = "WITH " + MEMBERSHIP_CTE + """
SELECT customer_id, product_name, max(order_date) AS last_purchase_date
FROM bought WHERE order_date < join_date GROUP BY customer_id, product_name
ORDER BY last_purchase_date DESC, customer_id, product_name"""

TOTAL_ITEMS_BEFORE_MEMBER_SQL = "WITH " + MEMBERSHIP_CTE + """
SELECT customer_id, count(*) AS total_items, CAST(sum(price) AS DECIMAL(38,2)) AS total_spent
FROM bought WHERE order_date < join_date GROUP BY customer_id"""

POINTS_PER_CUSTOMER_SQL = """
SELECT customer_id,
       CAST(sum(CASE WHEN product_name = 'sushi' THEN price * 20 ELSE price * 10 END)
            AS DECIMAL(38,2)) AS total_points
FROM diner_purchases JOIN menu USING (product_id) GROUP BY customer_id"""

POINTS_AFTER_MEMBERSHIP_SQL = "WITH " + MEMBERSHIP_CTE + """
SELECT customer_id,
       CAST(sum(CASE WHEN order_date BETWEEN join_date AND join_date + 6 THEN price * 20
                     WHEN product_name = 'sushi' THEN price * 20
                     ELSE price * 10 END) AS DECIMAL(38,2)) AS total_points
FROM bought WHERE order_date <= DATE '2021-01-31' GROUP BY customer_id"""

LOYALTY_STATEMENT_SQL = "WITH " + MEMBERSHIP_CTE + """
SELECT customer_id, order_date, items, spent, points,
       CAST(sum(points) OVER (PARTITION BY customer_id ORDER BY order_date) AS DECIMAL(38,2)) AS balance
FROM (SELECT customer_id, order_date, count(*) AS items,
             CAST(coalesce(sum(price), 0) AS DECIMAL(38,2)) AS spent,
             CAST(coalesce(sum(CASE WHEN order_date BETWEEN join_date AND join_date + 6 OR product_name = 'sushi'
                                    THEN price * 20 ELSE price * 10 END), 0) AS DECIMAL(38,2)) AS points
      FROM bought WHERE order_date IS NOT NULL GROUP BY customer_id, order_date)"""

MEMBER_COHORT_RETENTION_SQL = "WITH " + MEMBERSHIP_CTE + """,
cohorts AS (SELECT *, CAST(date_trunc('month', join_date) AS DATE) AS cohort_month FROM membership),
active AS (
  SELECT cohort_month, CAST(datediff('month', join_date, order_date) AS INTEGER) AS months_since_joining,
         count(DISTINCT customer_id) AS active_members
  FROM cohorts JOIN diner_purchases USING (customer_id) WHERE order_date >= join_date GROUP BY ALL)
SELECT cohort_month, months_since_joining, cohort_size, active_members, active_members / cohort_size AS retention
FROM active JOIN (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL) USING (cohort_month)"""

NEAREST_PURCHASE_AFTER_JOINING_SQL = "WITH " + MEMBERSHIP_CTE + """
SELECT customer_id, product_name, order_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, product_id) AS rn
  FROM bought WHERE order_date > join_date) WHERE rn = 1"""

NEAREST_PURCHASE_BEFORE_JOINING_SQL = "WITH " + MEMBERSHIP_CTE + """
SELECT customer_id, product_name, order_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, product_id) AS rn
  FROM bought WHERE order_date < join_date) WHERE rn = 1"""

LOYALTY_REPORTS_SQL = "WITH " + MEMBERSHIP_CTE + """
SELECT 'total_spent' AS report, count(*) AS row_count FROM (""" + TOTAL_SPENT_SQL + """)
UNION ALL SELECT 'days_visited', count(*) FROM (""" + DAYS_VISITED_SQL + """)
UNION ALL SELECT 'first_item_purchased', count(*) FROM (""" + FIRST_ITEM_PURCHASED_SQL + """)
UNION ALL SELECT 'most_purchased_item', count(*) FROM (""" + MOST_PURCHASED_ITEM_SQL + """)
UNION ALL SELECT 'most_popular_item', count(*) FROM (""" + MOST_POPULAR_ITEM_SQL + """)
UNION ALL SELECT 'first_item_after_member', count(*) FROM (
  SELECT DISTINCT customer_id, product_name FROM bought WHERE order_date > join_date)
UNION ALL SELECT 'item_before_member', count(*) FROM (
  SELECT DISTINCT customer_id, product_name FROM bought WHERE order_date < join_date)
UNION ALL SELECT 'total_items_before_member', count(DISTINCT customer_id) FROM bought
  WHERE order_date < join_date
UNION ALL SELECT 'points_per_customer', count(*) FROM (""" + POINTS_PER_CUSTOMER_SQL + """)
UNION ALL SELECT 'points_after_membership', count(DISTINCT customer_id) FROM bought
  WHERE order_date <= DATE '2021-01-31'"""
