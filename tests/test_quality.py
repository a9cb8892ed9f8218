"""Data-quality checks on hand-built raw rows (every column text)."""

from retailflow.plans import quality as plan
from retailflow.plans.reviews import RAW_REVIEW_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in RAW_REVIEW_COLUMNS)


def _row(rid, rating="5", price="25.00", date="2024-01-02", ts="2024-01-02 10:00:00",
         product="P", text="T"):
    return (rid, product, "U", rating, text, "C", "S", "B", price, date, ts)


def _raw(spark):
    # Deliberately dirty upload rows, made up for the test.
    rows = [_row("1"), _row("1"), _row(" 2 ", rating=" 4 "), _row("R-3", rating="five"),
            _row("4", rating="6", price="501"), _row("5", price="1,299.00", date="2024/01/02"),
            _row("6", ts="2024-01-02T10:00:00.123456Z", text=""), _row("7", date="2023-02-29"),
            _row("8", ts=None, product=None), _row("9", rating="0", price="1e2", text=" ")]
    return spark.createDataFrame(rows, SCHEMA)


def test_completeness(spark):
    got = sorted(r.review_id for r in plan.check_completeness(_raw(spark)).collect())
    assert got == ["6", "8"]


def test_types(spark):
    got = sorted((r.review_id, r.column) for r in plan.check_types(_raw(spark)).collect())
    assert got == [("5", "product_price"), ("5", "review_date"), ("7", "review_date"),
                   ("8", "review_timestamp"), ("R-3", "rating"), ("R-3", "review_id")]


def test_uniqueness_ranges_and_formats(spark):
    raw = _raw(spark)
    assert [(r.review_id, r.extra_occurrences) for r in plan.check_uniqueness(raw).collect()] == [
        ("1", 1)]
    ranges = sorted((r.review_id, r.rule, r.value) for r in plan.check_ranges(raw).collect())
    assert ranges == [("4", "price", "501"), ("4", "rating", "6"), ("9", "rating", "0")]
    formats = sorted((r.review_id, r.column) for r in plan.check_date_format(raw).collect())
    assert formats == [("5", "review_date"), ("7", "review_date"), ("8", "review_timestamp")]


def test_mean_rating_and_report(spark):
    raw = _raw(spark)
    # Parsed ratings: 5, 5, 4, 6, 5, 5, 5, 5, 0 -> 40 / 9 = 4.444...
    assert plan.mean_rating(raw).first().mean_rating == 4.44
    report, mean = plan.quality_report(raw)
    assert {r.check: r.findings for r in report.collect()} == {
        "completeness": 2, "types": 6, "uniqueness": 1, "ranges": 3, "date_format": 3}
    assert mean.first().mean_rating == 4.44


def test_mean_rounds_half_up(spark):
    rows = [_row(str(i), rating=r) for i, r in enumerate(["1", "2", "2", "2", "2", "2", "2", "2"])]
    # 15 / 8 = 1.875 rounds up to 1.88
    assert plan.mean_rating(spark.createDataFrame(rows, SCHEMA)).first().mean_rating == 1.88
    none = spark.createDataFrame([_row("1", rating="x")], SCHEMA)
    assert plan.mean_rating(none).first().mean_rating is None


def test_sample_is_exact_repeatable_and_without_replacement(spark):
    raw = _raw(spark)
    a = [tuple(r) for r in plan.sample_rows(raw, 4, seed=1).collect()]
    b = [tuple(r) for r in plan.sample_rows(raw, 4, seed=1).collect()]
    assert len(a) == 4 and sorted(a, key=str) == sorted(b, key=str)
    pool = [tuple(r) for r in raw.collect()]
    for row in set(a):
        assert a.count(row) <= pool.count(row)
    assert plan.sample_rows(raw, 50).count() == raw.count()
