"""Loyalty questions on hand-built purchases."""

import datetime as dt
from decimal import Decimal

from retailflow.plans import loyalty as plan

D = dt.date


def _tables(spark, sales, menu, members):
    return (spark.createDataFrame(sales, "customer_id string, order_date date, product_id long"),
            spark.createDataFrame(menu, "product_id long, product_name string, price decimal(10,2)"),
            spark.createDataFrame(members, "customer_id string, join_date date"))


def test_points_after_membership_worked_example(spark):
    # Joins 2021-01-07; ordinary 15.00 dish on Jan 6, 7, 13, 14 and Feb 1; bonus 10.00 on Jan 8.
    sales = [("A", D(2021, 1, d), 1) for d in (6, 7, 13, 14)] + [("A", D(2021, 2, 1), 1),
                                                                 ("A", D(2021, 1, 8), 2)]
    menu = [(1, "ramen", Decimal("15.00")), (2, "sushi", Decimal("10.00"))]
    s, m, mem = _tables(spark, sales, menu, [("A", D(2021, 1, 7))])
    got = plan.points_after_membership(s, m, mem, cutoff="2021-01-31").collect()
    # Jan 6: 150, Jan 7 and 13 (first week): 300 each, Jan 14: 150, bonus Jan 8: 200;
    # Feb 1 is past the cutoff.
    assert [(r.customer_id, r.total_points) for r in got] == [("A", Decimal("1100.00"))]
    got = plan.points_after_membership(s, m, mem, cutoff="2021-02-28").collect()
    assert got[0].total_points == Decimal("1250.00")


def test_membership_uses_earliest_join_and_strict_dates(spark):
    sales = [("A", D(2021, 1, 5), 1), ("A", D(2021, 1, 10), 2), ("A", D(2021, 1, 20), 1),
             ("B", D(2021, 1, 1), 1), ("a", D(2021, 1, 1), 1), ("A", None, 1)]
    menu = [(1, "curry", Decimal("12.00")), (2, "sushi", None)]
    members = [("A", D(2021, 1, 10)), ("A", D(2021, 1, 15)), ("A", None), ("C", None)]
    s, m, mem = _tables(spark, sales, menu, members)
    after = plan.first_item_after_member(s, m, mem).collect()
    assert [(r.customer_id, r.product_name, r.first_purchase_date) for r in after] == [
        ("A", "curry", D(2021, 1, 20))]
    before = plan.item_before_member(s, m, mem).collect()
    assert [(r.product_name, r.last_purchase_date) for r in before] == [("curry", D(2021, 1, 5))]
    near = plan.nearest_member_purchase(s, m, mem, "after").collect()
    assert [(r.customer_id, r.order_date) for r in near] == [("A", D(2021, 1, 20))]
    totals = plan.total_items_before_member(s, m, mem).collect()
    assert [(r.total_items, r.total_spent) for r in totals] == [(1, Decimal("12.00"))]


def test_customer_questions(spark):
    sales = [("A", D(2021, 1, 2), 2), ("A", D(2021, 1, 1), 3), ("A", D(2021, 1, 1), 2),
             ("A", D(2021, 1, 1), 2), ("B", None, 1), ("B", None, 999), ("C ", D(2021, 1, 3), 1)]
    menu = [(1, "sushi", Decimal("10.00")), (2, "curry", Decimal("15.00")),
            (3, "ramen", Decimal("12.00"))]
    s, m, _ = _tables(spark, sales, menu, [])
    spent = {r.customer_id: r.total_spent for r in plan.total_spent(s, m).collect()}
    assert spent == {"A": Decimal("57.00"), "B": Decimal("10.00"), "C ": Decimal("10.00")}
    days = {r.customer_id: r.days_visited for r in plan.days_visited(s).collect()}
    assert days == {"A": 2, "B": 0, "C ": 1}
    first = {r.customer_id: r.product_name for r in plan.first_item_purchased(s, m).collect()}
    assert first == {"A": "curry", "B": "sushi", "C ": "sushi"}
    top = plan.most_purchased_item(s, m).collect()
    assert [(r.product_name, r.purchase_count) for r in top] == [("curry", 3)]
    popular = {r.customer_id: r.product_name for r in plan.most_popular_item(s, m).collect()}
    assert popular == {"A": "curry", "B": "sushi", "C ": "sushi"}
    points = {r.customer_id: r.total_points for r in plan.points_per_customer(s, m).collect()}
    assert points == {"A": Decimal("570.00"), "B": Decimal("200.00"), "C ": Decimal("200.00")}


def test_nothing_joins_gives_no_top_item(spark):
    s, m, _ = _tables(spark, [("A", D(2021, 1, 1), 999)], [(1, "sushi", Decimal("1.00"))], [])
    assert plan.most_purchased_item(s, m).count() == 0


def test_counted_purchases_answer_alike(spark):
    sales = [("A", D(2021, 1, 1), 2)] * 3 + [("A", D(2021, 1, 9), 1), ("B", None, 1), ("B", None, 1)]
    menu = [(1, "sushi", Decimal("10.00")), (2, "curry", Decimal("15.50"))]
    s, m, mem = _tables(spark, sales, menu, [("A", D(2021, 1, 5))])
    single, counted = (plan.loyalty_reports(x, m, mem) for x in (s, plan.purchase_counts(s)))
    for name in plan.REPORTS:
        assert sorted(single[name].collect()) == sorted(counted[name].collect()), name
