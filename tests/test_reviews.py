"""Review cleaning, keys and the star schema on hand-built rows."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from retailflow.plans import reviews as plan

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
RAW_SCHEMA = ", ".join(f"{c} string" for c in plan.RAW_REVIEW_COLUMNS)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _row(rid, product, user, rating, text, ts="2024-01-02 10:00:00", date="2024-01-02",
         price="10.00"):
    # Raw upload rows, some deliberately malformed, made up for the test.
    return (rid, product, user, rating, text, "Oakridge", "North Calder", "Vexlo", price, date, ts)


def test_clean_trims_spaces_not_tabs_and_drops_incomplete(spark):
    rows = [_row("1", " Product 1 ", "User 1", "5", "Good"),
            _row("2", None, "User 1", "5", "Good"),          # no product
            _row("3", "Product 2", "", "4", ""),              # empty user and text
            _row("4", "\tTabbed", "User 4", "3", "Fine"),
            _row("5", "Product 5", "User 5", "3", "   "),     # text of spaces only
            _row("6", "Product 6", "User 6", "3", "Ok", date="2024/01/02")]
    out = plan.clean_reviews(plan.parse_reviews(_raw(spark, rows)), NOW)
    got = sorted((r.review_id, r.product_name) for r in out.collect())
    assert got == [(1, "Product 1"), (4, "\tTabbed")]


def test_dedup_keeps_lowest_id_before_rating_check(spark):
    rows = [_row("20", "P", "U", "4", "Same"),
            _row("10", "P", "U", "9", "Same"),      # lowest id survives, then fails the rating
            _row("30", "Q", "U", "2", "Other"),
            _row("R-5", "Q", "U", "5", "Other"),    # unparseable id sorts last
            _row("7", "S", "U", "3", "Third", ts=None),
            _row("7", "S", "U", "1", "Third", ts="2024-05-01 00:00:00")]
    out = plan.clean_reviews(plan.parse_reviews(_raw(spark, rows)), NOW)
    got = sorted((r.review_id, r.product_name, r.rating, r.review_timestamp)
                 for r in out.collect())
    assert got == [(7, "S", 1, dt.datetime(2024, 5, 1)), (30, "Q", 2, dt.datetime(2024, 1, 2, 10))]


def test_missing_timestamp_takes_the_clock(spark):
    rows = [_row("1", "P", "U", "5", "T", ts="yesterday")]
    out = plan.clean_reviews(plan.parse_reviews(_raw(spark, rows)), NOW).first()
    assert out.review_timestamp == dt.datetime(2026, 1, 1)


def test_cleaning_twice_changes_nothing(spark):
    rows = [_row(str(i), f"P{i % 3}", f"U{i % 4}", str(i % 6), f"T{i % 5}") for i in range(40)]
    once = plan.clean_reviews(plan.parse_reviews(_raw(spark, rows)), NOW)
    twice = plan.clean_reviews(once, NOW)
    assert sorted(once.collect()) == sorted(twice.collect())


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_keys_are_dense_whatever_the_partitioning(spark, partitions):
    rows = [_row(str(i % 50) if i % 7 else None, f"P{i}", f"U{i % 9}", "3", f"T{i}")
            for i in range(200)]
    clean = plan.clean_reviews(plan.parse_reviews(_raw(spark, rows)), NOW).repartition(partitions)
    keyed = plan.assign_surrogate_keys(clean)
    keys = sorted(r.product_id for r in keyed.select("product_id").collect())
    assert keys == list(range(len(keys)))
    ordered = [r.review_id for r in keyed.orderBy("product_id").collect()]
    non_null = [x for x in ordered if x is not None]
    assert non_null == sorted(non_null) and ordered[len(non_null):] == [None] * (
        len(ordered) - len(non_null))
    assert keyed.filter((F.col("user_id") != F.col("product_id"))
                        | (F.col("date_id") != F.col("product_id"))).count() == 0


def _keyed_pair(spark):
    return spark.createDataFrame(
        [(7, 40, 3, 11, "Desk Lamp", "Orla Marsh", 2, "Flickers at night", "Elmford", "QA", "Lumo", 31.5,
          dt.date(2023, 8, 9), dt.datetime(2023, 8, 9, 6, 30)),
         (8, 41, 4, 12, "Tea Kettle", "Pim Rowan", 3, "Boils slowly", "Westby", "QB", "Kesso", 58.25,
          dt.date(2023, 8, 9), dt.datetime(2023, 8, 9, 21, 5))],
        "product_id long, user_id long, date_id long, review_id long, product_name string, "
        "user_name string, rating int, review_text string, user_city string, user_state string, "
        "product_brand string, product_price double, review_date date, "
        "review_timestamp timestamp")


def test_star_tables_from_keyed_reviews(spark):
    keyed = _keyed_pair(spark)
    fact = plan.fact_reviews(keyed)
    assert fact.columns == ["product_id", "user_id", "date_id", "rating", "review_text",
                            "review_timestamp"]
    product = plan.dim_product(keyed)
    assert sorted((r.product_id, r.product_price) for r in product.collect()) == [
        (7, 31.5), (8, 58.25)]
    assert plan.dim_user(keyed).count() == 2
    dates = plan.dim_date(keyed).collect()
    assert {(r.year, r.month, r.day) for r in dates} == {(2023, 8, 9)}
    assert len({r.review_date for r in dates}) == 1
    denorm = plan.denormalize_star(fact, product, plan.dim_user(keyed), plan.dim_date(keyed))
    assert denorm.count() == 2 and denorm.filter(F.col("product_name").isNull()).count() == 0


def test_forbidden_null_fails_or_is_dropped(spark):
    keyed = _keyed_pair(spark).withColumn(
        "product_price", F.when(F.col("product_id") == 8, None).otherwise(F.col("product_price")))
    with pytest.raises(PySparkException, match="dim_product.product_price"):
        plan.dim_product(keyed).collect()
    assert [r.product_id for r in plan.dim_product(keyed, "drop").collect()] == [7]
    rejects = plan.star_rejects(keyed).collect()
    assert [(r.product_id, r.rejected_by) for r in rejects] == [(8, ["dim_product"])]


def test_reports_on_keyed_rows(spark):
    keyed = _keyed_pair(spark)
    fact, product = plan.fact_reviews(keyed), plan.dim_product(keyed)
    dist = {r.rating: (r.review_count, r.avg_price)
            for r in plan.rating_distribution(fact, product).collect()}
    assert dist == {2: (1, 31.5), 3: (1, 58.25)}
    top = plan.top_reviewers(fact, plan.dim_user(keyed), k=1).collect()
    assert len(top) == 1 and top[0].user_name == "Orla Marsh"


def test_chronological_ids_follow_time(spark):
    rows = [_row(str(10 - i), f"P{i}", "U", "3", "T", ts=f"2024-01-{i + 1:02d} 00:00:00")
            for i in range(9)]
    clean = plan.clean_reviews(plan.parse_reviews(_raw(spark, rows)), NOW)
    out = plan.chronological_ids(clean).orderBy("review_id").collect()
    assert [r.review_id for r in out] == list(range(9))
    assert [r.product_name for r in out] == [f"P{i}" for i in range(9)]


def test_approx_reviewers_close_to_exact(spark):
    rows = [(f"P{i % 3}", f"user {i % (50 + 400 * (i % 3))}") for i in range(6000)]
    df = spark.createDataFrame(rows, "product_name string, user_name string")
    est = {r.product_name: (r.estimated_reviewers, r.review_count)
           for r in plan.approx_reviewers_per_product(df).collect()}
    exact = {r.product_name: r.n for r in
             df.groupBy("product_name").agg(F.count_distinct("user_name").alias("n")).collect()}
    for name, (estimate, count) in est.items():
        assert count == 2000
        assert abs(estimate - exact[name]) <= max(5, 0.05 * exact[name])


def test_warehouse_sql_reports_match_dataframe_reports(spark, tmp_path):
    from retailflow.jobs import reviews as jobs
    from tests.support import assert_same_rows, scale_dir
    root = scale_dir("0.001")
    out = str(tmp_path / "star")
    jobs.build_star_schema(spark, root, out=out)
    for name in plan.WAREHOUSE_REPORTS:
        via_sql = jobs.warehouse_report(spark, out, name)
        direct = getattr(jobs, name)(spark, root)
        assert_same_rows(via_sql, direct.collect())
