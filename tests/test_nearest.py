"""The closest row with enough, against a comparison of every request with every row."""

import random

from retailflow.operators.nearest import nearest_with_enough

INT_MAX, INT_MIN = 2 ** 31 - 1, -2 ** 31


def _brute_force(rows, requests):
    found = {}
    for group, ident, value, wanted in requests:
        if None in (group, value, wanted):
            continue
        able = [(abs(v - value), v, i) for g, i, v, amount in rows
                if g == group and i != ident and v is not None and amount is not None and amount >= wanted]
        if able:
            _, nearest_value, nearest = min(able)
            found[ident, wanted] = (nearest, nearest_value)
    return found


def test_matches_comparing_all_pairs(spark):
    rng = random.Random(7)
    amounts = [None, INT_MIN, -3, -1, 0, 1, 2, 3, 7, 8, 100, INT_MAX - 1, INT_MAX]
    # Few values, so that many rows tie.
    rows = [(rng.choice(["a", "b", "", None]), i, rng.choice([None, -5, 0, 1, 2, 3, 10]), rng.choice(amounts))
            for i in range(120)]
    requests = [(group, ident, value, wanted) for group, ident, value, _ in rows for wanted in rng.sample(amounts, 4)]
    got = nearest_with_enough(spark.createDataFrame(rows, "group string, id long, value long, amount int"),
                              spark.createDataFrame(requests * 2, "group string, id long, value long, wanted int"))
    assert {(r.id, r.wanted): (r.nearest_id, r.nearest_value) for r in got.collect()} == _brute_force(rows, requests)


def test_no_rows(spark):
    rows = spark.createDataFrame([], "group string, id long, value long, amount int")
    assert nearest_with_enough(rows, rows.withColumnRenamed("amount", "wanted")).collect() == []
