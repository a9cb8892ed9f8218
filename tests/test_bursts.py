"""Bursts of messages about one product."""

from datetime import datetime, timedelta

from retailflow.plans.bursts import review_bursts

START = datetime(2024, 5, 1, 20)


def test_bursts_cross_days_and_end_at_the_gap(spark):
    # Made-up messages of two products, by hours after the start; the first run goes on past midnight.
    hours = {1: [0, 0, 3, 5.9, 11, 17, 40, 41, 60], 2: [0, 6, 12]}
    rows = [(product, n % 2, 5 if n else 1, START + timedelta(hours=h))
            for product, times in hours.items() for n, h in enumerate(times)] + [(1, 1, 5, None)]
    messages = spark.createDataFrame(rows, "product_id long, user_id long, rating int, produced_at timestamp")
    got = review_bursts(messages, timedelta(hours=6), 2).collect()
    assert sorted(map(tuple, got)) == [
        (1, START, START + timedelta(hours=11), 5, 2, 21 / 5),
        (1, START + timedelta(hours=40), START + timedelta(hours=41), 2, 2, 5.0)]
    assert review_bursts(messages.limit(0)).collect() == []
