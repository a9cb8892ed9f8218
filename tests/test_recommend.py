"""Pairs of items and the recommendations that rest on them."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from retailflow.operators.pairs import pair_counts
from retailflow.plans.baskets import basket_item_pairs
from retailflow.plans.recommend import recommend_products


@pytest.mark.parametrize("block", [1000, 4])
def test_pairs_equal_brute_force(spark, block):
    rng = random.Random(1)
    groups = {g: rng.sample(range(60), rng.choice([0, 1, 2, 5, 55])) for g in range(30)}
    held = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "g long, i long")
    expected = Counter(pair for items in groups.values() for pair in combinations(sorted(items), 2))
    assert {(r.a, r.b): r.together for r in pair_counts(held, "g", "i", block).collect()} == expected


def test_basket_pairs_agree_in_both_directions(spark):
    rng = random.Random(2)
    lines = [(cart, rng.randrange(12), 1) for cart in range(60) for _ in range(rng.randrange(9))]
    df = spark.createDataFrame(lines + lines[:50], "cart_id long, item_id long, quantity int")
    got = {(r.item_id, r.other_item_id): r for r in basket_item_pairs(df, 3, block=2).collect()}
    carts = {}
    for cart, item, _ in lines:
        carts.setdefault(cart, set()).add(item)
    count = lambda *items: sum(set(items) <= held for held in carts.values())
    assert {pair: r.cart_count for pair, r in got.items()} == {
        (a, b): count(a, b) for a in range(12) for b in range(12) if a != b and count(a, b) >= 3}
    for (a, b), r in got.items():
        assert r.lift == got[b, a].lift == pytest.approx(count(a, b) * len(carts) / count(a) / count(b))
        assert r.confidence == count(a, b) / count(a)


def test_recommendations_beat_popularity_on_held_out_reviews(spark):
    """Made-up reviewers of four tastes, and a few products that everyone buys."""
    rng, rows, held_out, reviewed = random.Random(3), [], {}, {}
    for user in range(240):
        own = rng.sample(range(15), 7)
        likes = [f"{user % 4}-{n}" for n in own]
        held_out[f"u{user}"] = likes.pop()
        bought = [(name, rng.choice([4, 5])) for name in likes] + [(f"all-{n}", 3) for n in range(8) if rng.random() < 0.6]
        bought += [(f"{(user + 1) % 4}-{own[0]}", 1)]
        reviewed[f"u{user}"] = {name for name, _ in bought}
        rows += [(f"u{user}", None if user % 3 else "Lund", "North", name, rating) for name, rating in bought]
    rows.append(("grump", "Lund", "North", "0-1", 1))
    clean = spark.createDataFrame(rows, "user_name string, user_city string, user_state string, product_name string, rating int")
    got = {}
    for r in recommend_products(clean, k=5).orderBy("user_name", "rank").collect():
        got.setdefault(r.user_name, []).append(r.product_name)
    assert all(len(set(names)) == 5 for names in got.values()) and set(got) == {*held_out, "grump"}
    assert not any(set(got[user]) & names for user, names in reviewed.items())
    popular = [name for name, _ in Counter(row[3] for row in rows).most_common()]
    baseline = {user: [name for name in popular if name not in reviewed[user]][:5] for user in held_out}
    hits = lambda lists: sum(name in lists[user] for user, name in held_out.items()) / len(held_out)
    assert hits(got) > 0.5 > 2 * hits(baseline)


def test_candidates_are_not_shuffled(spark):
    rows = [(f"u{user}", "Lund", "North", f"p{(user + n) % 9}", 4) for user in range(30) for n in range(4)]
    clean = spark.createDataFrame(rows, "user_name string, user_city string, user_state string, product_name string, rating int")
    got = recommend_products(clean, k=3)
    assert not re.search(r"Exchange hashpartitioning\(reviewer#\d+L, product#", got._jdf.queryExecution().executedPlan().toString())
    assert {r["count"] for r in got.groupBy("user_name").count().collect()} == {3}
