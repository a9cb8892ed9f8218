"""Catalogue profiling, key splitting, outliers and rankings."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailflow.operators.quantiles import approx_quantile_values, exact_quantile_values
from retailflow.plans import catalogue as plan

SCHEMA = ("product_number string, product_name string, product_category string, "
          "product_scale string, product_manufacturer string, product_description string, "
          "length double, width double, height double")


def _products(spark, rows):
    full = [(n, name, cat, "1:18", "Maker", "desc", length, width, 1.0)
            for n, name, cat, length, width in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_split_key_and_year(spark):
    df = _products(spark, [("S10_1678", "Harley 1969", "Motorcycles", 100.0, 0.5),
                           ("S10", "Plane 12345", "Planes", 200.0, 0.5),
                           ("S1_2_3", "Ship", "Ships", 300.0, 0.5),
                           ("S7_9", "Car 1999", None, 400.0, 0.5)])
    got = sorted((r.product_number, r.storeid, r.productid, r.year)
                 for r in plan.clean_products(df).collect())
    assert got == [("S10", "S10", None, "2345"), ("S10_1678", "S10", "1678", "1969"),
                   ("S1_2_3", "S1", "2", "")]


def test_outliers_by_fixed_bounds(spark):
    df = _products(spark, [(f"S{i}", "x", "c", 1.0, w)
                           for i, w in enumerate([-0.6, -0.5, 1.5, 1.6, None])])
    assert sorted(r.width for r in plan.outliers_by_bounds(df).collect()) == [-0.6, 1.6]


def test_size_classes(spark):
    df = _products(spark, [(f"S{i}", "x", "c", v, 0.5)
                           for i, v in enumerate([999.0, 1000.0, 2000.0, 2001.0, 3001.0, None])])
    got = [r.product_size for r in plan.size_class(df).orderBy("product_number").collect()]
    assert got == ["Small", "Medium", "Medium", "Large", "Large", "Large"]
    pivot = plan.pivot_counts(plan.size_class(df)).collect()
    assert [(r.Small, r.Medium, r.Large) for r in pivot] == [(1, 2, 3)]


@pytest.mark.parametrize("values", [[5.0], [3.0, 1.0], [float(x) for x in range(101)],
                                    [1.0, 1.0, 1.0, 7.0, 2.0, 2.0, 100.0, -3.5]])
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantile_values(df, "v", probs)
    want = np.quantile(np.array(values), probs, method="linear")
    assert np.allclose(got, want)


def test_quantiles_of_nothing_are_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantile_values(df, "v", [0.5]) == [None]
    assert approx_quantile_values(df, "v", [0.5]) == [None]


def test_iqr_outliers_brute_force(spark):
    rng = np.random.default_rng(3)
    lengths = list(rng.normal(1000, 100, 300)) + [5000.0, -2000.0, None, 1000.0, 1000.0]
    df = _products(spark, [(f"S{i}", "x", "c", None if v is None else float(v), 0.5)
                           for i, v in enumerate(lengths)])
    arr = np.array([v for v in lengths if v is not None])
    q1, q3 = np.quantile(arr, [0.25, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    want = sorted(v for v in arr if v < lo or v > hi)
    assert sorted(r.length for r in plan.outliers_iqr(df).collect()) == pytest.approx(want)
    approx = sorted(r.length for r in plan.approx_outliers_iqr(df).collect())
    assert {5000.0, -2000.0} <= set(approx)


def test_second_longest_per_category(spark):
    df = _products(spark, [("S1", "a", "c1", 10.0, 0.5), ("S2", "b", "c1", 30.0, 0.5),
                           ("S3", "c", "c1", 30.0, 0.5), ("S4", "d", "c2", 5.0, 0.5),
                           ("S5", "e", None, None, 0.5), ("S6", "f", None, 1.0, 0.5)])
    got = sorted((r.product_category or "", r.product_name, r.rank)
                 for r in plan.nth_per_group(df).collect())
    assert got == [("", "e", 2), ("c1", "c", 2)]


def test_dimension_stats_always_three_rows(spark):
    df = _products(spark, [("S1", "a", "c", 1.0, None), ("S2", "b", "c", 3.0, None)])
    got = {r.dimension: r for r in plan.describe_dimensions(df).collect()}
    assert set(got) == {"length", "width", "height"}
    assert got["length"].value_count == 2 and got["length"].stddev == pytest.approx(2 ** 0.5)
    assert got["width"].value_count == 0 and got["width"].mean is None
    distinct = plan.distinct_values(df).filter(F.col("dimension") == "width").collect()
    assert [r.value for r in distinct] == [None]


def test_approx_outliers_respect_every_allowed_quartile_choice(spark):
    rng = np.random.default_rng(5)
    lengths = [float(v) for v in rng.lognormal(7, 0.6, 3000)]
    df = _products(spark, [(f"S{i}", "x", "c", v, 0.5) for i, v in enumerate(lengths)])
    got = sorted(r.length for r in plan.approx_outliers_iqr(df).collect())
    arr = np.sort(np.array(lengths))
    n = len(arr)
    slack = int(0.001 * n)

    def choices(p):
        r = int(p * (n - 1))
        return arr[max(0, r - slack - 1): min(n, r + slack + 2)]
    q1s, q3s = choices(0.25), choices(0.75)
    lo_min = q1s.min() - 1.5 * (q3s.max() - q1s.min())
    lo_max = q1s.max() - 1.5 * (q3s.min() - q1s.max())
    hi_min = q3s.min() + 1.5 * (q3s.min() - q1s.max())
    hi_max = q3s.max() + 1.5 * (q3s.max() - q1s.min())
    always = [v for v in arr if v < min(lo_min, lo_max) or v > max(hi_min, hi_max)]
    never = [v for v in arr if max(lo_min, lo_max) <= v <= min(hi_min, hi_max)]
    assert set(always) <= set(got)
    assert not set(never) & set(got)
