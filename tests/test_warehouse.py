"""The warehouse that is updated load by load holds what a full rebuild gives."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from retailflow.jobs import reviews, warehouse
from retailflow.plans.reviews import RAW_REVIEW_COLUMNS, CLEAN_REVIEWS_SQL, parse_reviews
from retailflow.plans.warehouse import changed_copies, star_changes
from retailflow.sources.changes import ChangeTable, gone
from tests.support import assert_same_rows, duck, scale_dir


def test_change_table_takes_the_latest_rows(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path / "t"), "id")
    rows = lambda *pairs: spark.createDataFrame(pairs, "id long, v string")
    assert table.read() is None
    table.write("1", rows((1, "a"), (2, "b"), (3, "c")))
    table.write("2", rows((2, "B"), (4, "d")).unionByName(gone(rows((3, "")).select("id")), allowMissingColumns=True))
    table.write("2", rows((9, "written once only")))
    expected = [(1, "a"), (2, "B"), (4, "d")]
    assert sorted(map(tuple, table.read().collect())) == expected
    assert sorted(map(tuple, table.read(before="2").collect())) == [(1, "a"), (2, "b"), (3, "c")]
    table.fold()
    assert sorted(map(tuple, table.read().collect())) == expected
    table.write("3", rows((1, "A"), (3, "again")))
    assert sorted(map(tuple, table.read().collect())) == [(1, "A"), (2, "B"), (3, "again"), (4, "d")]


def test_rows_of_one_load_are_read_without_a_shuffle(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path / "t"), "id")
    table.write("1", spark.range(1000).selectExpr("id", "'old' v"))
    table.write("2", spark.range(990, 1010).selectExpr("id", "'new' v"))
    rows = table.read()
    assert {(r.v, r["count"]) for r in rows.groupBy("v").count().collect()} == {("old", 990), ("new", 20)}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti, BuildRight" in plan and plan.count("Exchange hashpartitioning") == 1


def test_latest_rows_are_not_looked_for_in_the_first_load(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path / "t"), "id")
    table.write("1", spark.range(6).selectExpr("if(id < 4, id, null) id", "'1' v"))
    for load in "234":
        table.write(load, spark.range(int(load), 6).selectExpr("if(id < 5, id, null) id", f"'{load}' v"))
    rows = table.read()
    # Rows without a key are never replaced.
    assert sorted(map(tuple, rows.filter("id is not null").collect())) == [(0, "1"), (1, "1"), (2, "2"), (3, "3"), (4, "4")]
    assert sorted(r.v for r in rows.filter("id is null").collect()) == ["1", "1", "2", "3", "4"]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("InMemoryFileIndex(4 paths)") == plan.count("InMemoryFileIndex(3 paths)") == 1


def raw(spark, rows):
    """Made-up reviews: (id, product, rating, timestamp, price)."""
    full = [(i, product, "Ann Poe", rating, "Fine, \"really\"\nfine", "Lund", "North", "Acme", price, "2024-05-01", at)
            for i, product, rating, at, price in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in RAW_REVIEW_COLUMNS))


def test_later_copies_replace_block_and_remove(spark, tmp_path):
    out = str(tmp_path / "w")
    first = [("5", "lamp", "4", "2024-01-01 00:00:00", "1.0"), ("6", "desk", "9", None, "1.0"),
             ("7", "sofa", "3", "2024-01-02 00:00:00", "1.0"), ("8", "vase", "5", "2024-01-02 00:00:00", "1.0")]
    later = [("3", "lamp", "2", "2025-03-01 00:00:00", "x"), ("9", "desk", "4", "2025-03-02 00:00:00", "1.0"),
             ("1", "sofa", "0", "2025-03-03 00:00:00", "1.0"), ("20", "vase", "1", "2025-03-03 00:00:00", "1.0"),
             ("21", "rug", "5", "2025-03-04 00:00:00", "2.0")]
    read = lambda name, *cols: {tuple(r) for r in warehouse.read_warehouse_table(spark, out, name).select(*cols).collect()}
    warehouse.refresh_warehouse(spark, raw(spark, first), out)
    before = {r.product_name: r for r in warehouse.stored_reviews(spark, out).collect()}
    assert {name: r.rating for name, r in before.items()} == {"lamp": 4, "sofa": 3, "vase": 5}
    for _ in range(2):
        warehouse.refresh_warehouse(spark, raw(spark, first + later), out)
        after = {r.product_name: r for r in warehouse.stored_reviews(spark, out).collect()}
        # A lower id replaces the lamp and removes the sofa; the desk stays blocked.
        assert {name: (r.review_id, r.rating) for name, r in after.items()} == {"lamp": (3, 2), "vase": (8, 5), "rug": (21, 5)}
        assert all(after[name].review_key == before[name].review_key for name in ("lamp", "vase"))
        keys = {name: r.review_key for name, r in after.items()}
        assert len(set(keys.values())) == 3
        assert read("fact_reviews", "product_id", "rating") == {(keys["lamp"], 2), (keys["vase"], 5), (keys["rug"], 5)}
        assert read("dim_product", "product_id", "product_name") == {(keys["vase"], "vase"), (keys["rug"], "rug")}
        assert read("dim_date", "date_id") == {(key,) for key in keys.values()} == read("dim_user", "user_id")


def test_the_first_load_reads_its_reviews_once_for_each_star_table(spark):
    parsed = parse_reviews(raw(spark, [("1", "lamp", "4", None, "1.0"), ("2", "desk", "9", None, "1.0")]))
    copies = changed_copies(None, parsed)
    for first_load, per_load in ((True, 1), (False, 2)):
        changes = star_changes(copies, warehouse.PINNED_CLOCK, first_load)
        once = copies._jdf.queryExecution().optimizedPlan().collectLeaves().size()
        assert {rows._jdf.queryExecution().optimizedPlan().collectLeaves().size() / once for _, rows in changes.values()} == {per_load}
        assert [rows.filter("rating = 4").count() for key, rows in changes.values() if "rating" in rows.columns] == [1]


def test_a_later_load_searches_the_source_once(spark, tmp_path):
    out, searched = str(tmp_path / "w"), spark.sparkContext.accumulator(0)

    def seen(text):
        searched.add(1)
        return text
    first = [("1", "lamp", "4", "2024-01-01 00:00:00", "1.0"), ("2", "desk", "3", None, "1.0")]
    later = [("3", "sofa", "5", "2025-03-01 00:00:00", "1.0"), ("4", "vase", "5", "2025-03-02 00:00:00", "1.0")]
    warehouse.refresh_warehouse(spark, raw(spark, first), out)
    source = raw(spark, first + later).withColumn(
        "review_timestamp", F.udf(seen, "string").asNondeterministic()("review_timestamp"))
    warehouse.refresh_warehouse(spark, source, out)
    assert searched.value == 4
    assert sorted(r.review_id for r in warehouse.stored_reviews(spark, out).collect()) == [1, 2, 3, 4]
    # Nothing is newer now.
    warehouse.refresh_warehouse(spark, source, out)
    assert searched.value == 8 and warehouse.stored_reviews(spark, out).count() == 4


@pytest.mark.parametrize("mark", [datetime(2019, 6, 1), datetime(2025, 1, 1), datetime(2030, 1, 1)])
def test_refresh_equals_a_full_rebuild(spark, mark):
    root = scale_dir("0.001")
    got = warehouse.review_warehouse_refresh(spark, root, mark.replace(tzinfo=timezone.utc))
    assert got.select("review_key").distinct().count() == got.count()
    assert_same_rows(got.drop("review_key"), duck(root).execute(CLEAN_REVIEWS_SQL).fetchall())


def test_an_interrupted_load_is_taken_up_again(spark, tmp_path, monkeypatch):
    out, root = str(tmp_path / "w"), scale_dir("0.001")
    source = spark.read.parquet(f"{root}/reviews.parquet")
    warehouse.refresh_warehouse(spark, source, out, warehouse.FIRST_MARK)

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "run_concurrently", stop)
        with pytest.raises(RuntimeError):
            warehouse.refresh_warehouse(spark, source, out)
    warehouse.refresh_warehouse(spark, source, out)
    assert_same_rows(warehouse.stored_reviews(spark, out).drop("review_key"),
                     reviews.clean_reviews(spark, root).collect())
    fact = warehouse.read_warehouse_table(spark, out, "fact_reviews")
    assert fact.count() == fact.select("product_id").distinct().count() == reviews.clean_reviews(spark, root).count()
