"""Synthetic reviews: size, numbering, value ranges and ratings falling over time."""

import datetime as dt

from pyspark.sql import functions as F

from retailflow.plans.generate import generate_reviews


def test_generated_reviews(spark):
    catalogue = spark.createDataFrame([(f"Product {i}", f"Brand {i % 3}") for i in range(12)],
                                      "product_name string, product_brand string")
    places = spark.createDataFrame([(f"City {i}", f"State {i % 4}") for i in range(8)],
                                   "user_city string, user_state string")
    today = dt.date(2026, 6, 30)
    df = generate_reviews(spark, 4000, catalogue, places, seed=5, today=today).cache()
    assert df.count() == 4000
    ids = [r.review_id for r in df.orderBy("review_timestamp", "review_id").collect()]
    assert ids == list(range(4000))
    stats = df.agg(F.min("product_price"), F.max("product_price"), F.min("review_date"),
                   F.max("review_date"), F.count_distinct("product_name")).first()
    assert 20 <= stats[0] and stats[1] <= 500
    assert stats[2] >= dt.date(2020, 1, 1) and stats[3] <= today and stats[4] == 12
    by_age = {r.y: r.m for r in df.groupBy(F.year("review_date").alias("y"))
              .agg(F.avg("rating").alias("m")).collect()}
    assert by_age[2026] < by_age[2024] < by_age[2021]
    again = generate_reviews(spark, 4000, catalogue, places, seed=5, today=today)
    assert df.orderBy("review_id").limit(50).collect() == again.orderBy("review_id").limit(50) \
        .collect()
