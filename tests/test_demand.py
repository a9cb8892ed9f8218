"""Forecasts of dish sales."""

from datetime import date, timedelta

from retailflow.plans.demand import dish_demand_forecast

START = date(2024, 3, 1)


def test_forecast_and_usual_error(spark):
    # Sales one to four weeks before the first day, and sales that must not count.
    sold = {7: 3, 14: 1, 21: 5, 28: 0, 35: 40, 0: 9, 1: 2}
    sales = spark.createDataFrame([(1, START - timedelta(days=ago)) for ago, n in sold.items() for _ in range(n)]
                                  + [(None, START - timedelta(days=7)), (1, None)], "product_id long, order_date date")
    menu = spark.createDataFrame([(1, "soup"), (2, None)], "product_id long, product_name string")
    got = {(r.product_id, r.forecast_date): r for r in dish_demand_forecast(sales, menu, START, weeks=2).collect()}
    assert len(got) == 14
    first = got[1, START]
    # Forecast for 7 days ago: (1 + 5) / 2, for 14 days ago: (5 + 0) / 2.
    assert (first.expected, first.typical_error) == (2.0, (abs(3 - 3.0) + abs(1 - 2.5)) / 2)
    assert got[1, START + timedelta(days=6)].expected == 1.0
    assert got[2, START].expected == got[2, START].typical_error == 0.0
    recent = sum(n for ago, n in sold.items() if 1 <= ago <= 14)
    assert sum(r.expected for (dish, _), r in got.items() if dish == 1) * 2 == recent
