"""Shop rules: fees, availability, in-order allocation, closing stock, bills and seeding."""

import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from retailflow.jobs.shop import seed_if_empty
from retailflow.plans import shop as plan

ITEMS = "id long, name string, quantity int, cost decimal(10,2)"
LINES = "seq long, cart_id long, item_id long, quantity int"
CARTS = "cart_id long, name string, address string, distance double"


def test_delivery_fee_tiers(spark):
    carts = spark.createDataFrame([(i, "n", "a", d) for i, d in
                                   enumerate([10.0, 20.0, 35.0, 30.0, -1.0, None, 10.5])], CARTS)
    got = [r.delivery_fee for r in plan.delivery_fee(carts).orderBy("cart_id").collect()]
    assert got == [50, 100, None, 150, 50, None, 100]


def test_availability_and_lookup(spark):
    items = spark.createDataFrame([(1, "Apple", 10, Decimal("10.00")),
                                   (2, "Pear", 2, None), (3, "Milk", None, Decimal("1.50"))], ITEMS)
    lines = spark.createDataFrame([(1, 1, 1, 5), (2, 1, 2, 5), (3, 1, 99, 1), (4, 1, 3, 1),
                                   (5, 1, 1, None)], LINES)
    avail = {r.seq: r.available for r in plan.check_availability(lines, items).collect()}
    assert avail == {1: True, 2: False, 3: False, 4: False, 5: False}
    details = {r.seq: (r.name, r.cost, r.line_total)
               for r in plan.lookup_items(lines, items).collect()}
    assert details[1] == ("Apple", Decimal("10.00"), Decimal("50.00"))
    assert details[3] == (None, None, None)


def _walk(lines, stock):
    """Brute force: decide lines one by one per item in seq order."""
    remaining = dict(stock)
    out = {}
    for seq, _cart, item, qty in sorted(lines):
        r = remaining.get(item)
        ok = r is not None and qty is not None and r >= qty
        if ok:
            remaining[item] = r - qty
        out[seq] = (ok, remaining.get(item))
    return out


def test_allocation_worked_example(spark):
    items = spark.createDataFrame([(1, "Apple", 10, Decimal("1.00"))], ITEMS)
    lines = spark.createDataFrame([(1, 1, 1, 6), (2, 1, 1, 6), (3, 1, 1, 4)], LINES)
    got = [(r.accepted, r.remaining) for r in plan.allocate_stock(lines, items).orderBy("seq")
           .collect()]
    assert got == [(True, 4), (False, 4), (True, 0)]


@pytest.mark.parametrize("chunk_rows", [1_000_000, 40, 7])
def test_allocation_matches_brute_force(spark, chunk_rows):
    # Random stock and cart lines, including dirty quantities, made up for the test.
    rng = random.Random(7)
    stock = {i: (None if i == 4 else rng.randint(0, 40)) for i in range(1, 9)}
    stock[1] = 300
    lines = []
    for seq in rng.sample(range(100000), 1500):
        item = 1 if rng.random() < 0.3 else rng.randint(1, 10)   # item 1 is hot; 9, 10 unknown
        qty = rng.choice([None, 0, -2, 500] + list(range(1, 11)) * 3)
        lines.append((seq, rng.randint(1, 50), item, qty))
    items = spark.createDataFrame([(i, f"item {i}", q, Decimal("2.00")) for i, q in stock.items()],
                                  ITEMS)
    df = spark.createDataFrame(lines, LINES).repartition(5)
    decided = plan.allocate_stock(df, items, chunk_rows).cache()
    got = {r.seq: (r.accepted, r.remaining) for r in decided.collect()}
    assert got == _walk(lines, {i: q for i, q in stock.items() if q is not None} | {4: None})
    closing = {r.id: r.quantity for r in plan.deduct_stock(items, decided).collect()}
    sold = {}
    for seq, _c, item, qty in lines:
        if got[seq][0]:
            sold[item] = sold.get(item, 0) + qty
    for i, q in stock.items():
        if q is None:
            assert closing[i] is None
        else:
            assert closing[i] + sold.get(i, 0) == q


def test_bills_worked_example(spark):
    items = spark.createDataFrame([(1, "Apple", 100, Decimal("7.00")),
                                   (2, "Pear", 100, None)], ITEMS)
    carts = spark.createDataFrame([(1, "A", "x", 30.0), (2, "B", "y", 31.0),
                                   (3, "C", "z", 5.0)], CARTS)
    lines = spark.createDataFrame([(1, 1, 1, 10), (2, 2, 1, 10), (3, 2, 2, 3),
                                   (4, 77, 1, 1)], LINES)
    decided = plan.allocate_stock(lines, items)
    bills = {r.cart_id: (r.goods_total, r.delivery_fee, r.total, r.deliverable)
             for r in plan.order_bills(decided, items, carts).collect()}
    assert bills == {1: (Decimal("70.00"), 150, Decimal("220.00"), True),
                     2: (Decimal("70.00"), None, Decimal("70.00"), False),
                     3: (Decimal("0.00"), 50, Decimal("50.00"), True)}


def test_seed_only_missing_or_empty(spark, tmp_path):
    missing = str(tmp_path / "items")
    first = sorted(tuple(r) for r in seed_if_empty(spark, missing).collect())
    assert first == [(1, "Apple", 50, Decimal("10.00")), (2, "Banana", 100, Decimal("5.00")),
                     (3, "Milk", 30, Decimal("50.00"))]
    again = sorted(tuple(r) for r in seed_if_empty(spark, missing).collect())
    assert again == first
    empty = str(tmp_path / "empty")
    spark.createDataFrame([], ITEMS).write.parquet(empty)
    assert seed_if_empty(spark, empty).count() == 3
    # A table stored as one file, empty: its rows go beside it, once.
    single = str(next((tmp_path / "empty").glob("part-*.parquet")).rename(tmp_path / "single.parquet"))
    pq.write_table(pq.read_table(single).slice(0, 0), single)
    assert seed_if_empty(spark, single).count() == seed_if_empty(spark, single).count() == 3
    full = str(tmp_path / "full")
    spark.createDataFrame([(9, "Salt", 4, Decimal("1.00"))], ITEMS).write.parquet(full)
    assert [tuple(r) for r in seed_if_empty(spark, full).collect()] == [
        (9, "Salt", 4, Decimal("1.00"))]


def test_chunk_summary_matches_direct_folds():
    from retailflow.operators.allocation import fold_lines, summarize_chunk
    rng = random.Random(11)
    for _ in range(200):
        qs = [rng.choice([None, 0, -3, 1, 2, 5, 9, 12]) for _ in range(rng.randint(0, 30))]
        m, t, table = summarize_chunk(qs, 15)
        for start in range(0, 80):
            _, _, end = fold_lines(qs, start)
            if start >= m:
                assert end == start - t
            if start < 15:
                assert end == table[start]


def test_many_stock_outs_in_one_item(spark):
    # Negative quantities (returns) refill the stock again and again, so the walk
    # meets a stock-out chunk many times; made-up lines for the test.
    lines = []
    for i in range(400):
        qty = -900 if i % 50 == 49 else (300 if i % 3 else 7)
        lines.append((i, 1, 1, qty))
    items = spark.createDataFrame([(1, "Bulk", 1000, Decimal("1.00"))], ITEMS)
    df = spark.createDataFrame(lines, LINES)
    got = {r.seq: (r.accepted, r.remaining)
           for r in plan.allocate_stock(df, items, chunk_rows=9).collect()}
    assert got == _walk(lines, {1: 1000})


def test_shop_jobs_find_the_starter_stock_of_an_empty_file(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from retailflow.jobs import shop
    items = pa.schema([("id", pa.int64()), ("name", pa.string()), ("quantity", pa.int32()), ("cost", pa.decimal128(10, 2))])
    pq.write_table(items.empty_table(), str(tmp_path / "stock_items.parquet"))
    spark.createDataFrame([(1, 1, 2, 100), (2, 1, 3, 31)], "seq long, cart_id long, item_id long, quantity int") \
        .write.parquet(str(tmp_path / "cart_lines.parquet"))
    assert shop.seed_stock_items(spark, str(tmp_path)).count() == 3
    assert {r.seq: r.available for r in shop.item_availability(spark, str(tmp_path)).collect()} == {1: True, 2: False}
