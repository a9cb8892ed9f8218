"""The product master: merged spellings and lasting keys."""

from retailflow.jobs.products import product_master, update_product_master
from retailflow.plans.products import PRODUCT_RECORDS_SQL
from retailflow.sources.files import read_latest_parquet
from tests.support import assert_same_rows, duck, scale_dir

COLUMNS = "product_name string, product_brand string, product_price double, rating int"
# Made-up reviews of a lamp in four spellings, and of a pan without brand or price.
FIRST = [("Desk  Lamp", "Lux", 10.0, 5), ("desk lamp", "Lux", 20.0, 4), ("desk\tlamp ", None, None, 3),
         ("DESK LAMP", "Bright", 40.0, 2), ("Pan", None, None, 1)]
LATER = [("A new thing", "Lux", 1.5, 5), ("desk lamp", "Bright", 50.0, 5), ("pan", "Forge", 7.0, 5)]


def test_merges_spellings_and_keeps_keys(spark, tmp_path):
    out = str(tmp_path)
    first = {r.product_name: r for r in update_product_master(spark, spark.createDataFrame(FIRST, COLUMNS), out).collect()}
    assert set(first) == {"desk lamp", "Pan"}
    assert tuple(first["desk lamp"])[2:] == ("Lux", 20.0, 3.5, 4)
    assert tuple(first["Pan"])[2:] == (None, None, 1.0, 1)
    both = spark.createDataFrame(FIRST + LATER, COLUMNS)
    for _ in range(2):  # a repeated run changes nothing
        later = {r.product_name: r for r in update_product_master(spark, both, out).collect()}
        assert tuple(later["desk lamp"])[2:] == ("Bright", 30.0, 3.8, 5)
        assert later["desk lamp"].product_key == first["desk lamp"].product_key
        assert later["Pan"].product_key == first["Pan"].product_key
        assert len({r.product_key for r in later.values()}) == 3
    names = {r.product_name: r.product_key for r in read_latest_parquet(spark, f"{out}/names").collect()}
    assert set(names) == {row[0] for row in FIRST + LATER}
    assert names["DESK LAMP"] == names["desk\tlamp "] == later["desk lamp"].product_key


def test_no_reviews(spark, tmp_path):
    assert update_product_master(spark, spark.createDataFrame([], COLUMNS), str(tmp_path)).collect() == []


def test_matches_result_sql(spark):
    root = scale_dir("0.001")
    assert_same_rows(product_master(spark, root).drop("product_key"), duck(root).execute(PRODUCT_RECORDS_SQL).fetchall())
