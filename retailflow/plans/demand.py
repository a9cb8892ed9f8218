"""Forecasts of how many of each dish will be sold."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_DAY = date(2026, 1, 1)


def dish_demand_forecast(sales: DataFrame, menu: DataFrame, start: date = FIRST_DAY, weeks: int = 8) -> DataFrame:
    """Expected sales of every dish on each of the seven days from ``start`` on.

    A forecast is the mean of the last ``weeks`` same weekdays; ``typical_error`` is how far such
    forecasts were off on those days, on average. Days without sales count as 0. Only the sales
    of the last 2 * ``weeks`` weeks are read, and each dish and weekday becomes one short list."""
    ago = F.datediff(F.lit(start), "order_date")  # 1 is the day before the start
    weekday = F.pmod(-ago, F.lit(7))
    daily = (sales.filter(F.col("order_date").between(F.date_sub(F.lit(start), 14 * weeks), F.date_sub(F.lit(start), 1)))
             .groupBy("product_id", weekday.cast("int").alias("day"), F.ceil(ago / 7).cast("int").alias("week"))
             .agg(F.count(F.lit(1)).alias("sold")))
    # At most one entry for each of the 2 * weeks weeks.
    history = (daily.groupBy("product_id", "day")
               .agg(F.map_from_entries(F.collect_list(F.struct("week", "sold"))).alias("by_week")))

    def sold(week):
        return F.coalesce(F.try_element_at("by_week", week), F.lit(0))

    def forecast(week):
        """The mean of the ``weeks`` weeks before the given one; week 0 is the one to come."""
        earlier = F.transform(F.sequence(F.lit(1), F.lit(weeks)), lambda i: sold((week + i).cast("int")))
        return F.aggregate(earlier, F.lit(0).cast("bigint"), lambda total, n: total + n) / F.lit(weeks)

    errors = F.transform(F.sequence(F.lit(1), F.lit(weeks)), lambda week: F.abs(sold(week) - forecast(week)))
    days = menu.select("product_id", "product_name", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day"))
    return (days.join(history, ["product_id", "day"], "left")
            .select("product_id", "product_name", F.date_add(F.lit(start), F.col("day")).alias("forecast_date"),
                    forecast(F.lit(0)).alias("expected"),
                    (F.aggregate(errors, F.lit(0.0), lambda total, e: total + e) / F.lit(weeks)).alias("typical_error")))


# SQL stating the expected result (DuckDB) over diner_purchases and menu.
DISH_DEMAND_FORECAST_SQL = """
WITH days AS (
  SELECT product_id, CAST(DATE '2026-01-01' - CAST(ago AS INTEGER) AS DATE) AS day
  FROM (SELECT DISTINCT product_id FROM menu), range(-6, 113) AS r(ago)),
sales AS (
  SELECT d.product_id, d.day, count(p.order_date) AS sold
  FROM days d LEFT JOIN diner_purchases p ON p.product_id = d.product_id AND p.order_date = d.day
  GROUP BY ALL),
forecasts AS (
  SELECT s.product_id, s.day, s.sold, avg(e.sold) AS expected
  FROM sales s JOIN sales e ON e.product_id = s.product_id AND s.day - e.day IN (7, 14, 21, 28, 35, 42, 49, 56)
  GROUP BY ALL),
errors AS (
  SELECT s.product_id, s.day, avg(abs(e.sold - e.expected)) AS typical_error
  FROM forecasts s JOIN forecasts e ON e.product_id = s.product_id AND s.day - e.day IN (7, 14, 21, 28, 35, 42, 49, 56)
  GROUP BY ALL)
SELECT m.product_id, m.product_name, f.day AS forecast_date, f.expected, e.typical_error
FROM menu m JOIN forecasts f USING (product_id) JOIN errors e ON e.product_id = f.product_id AND e.day = f.day
WHERE f.day >= DATE '2026-01-01'"""
