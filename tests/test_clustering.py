"""Feature scores and k-means on products with known groups."""

import numpy as np
import pytest

from retailflow.plans import clustering as plan

SCHEMA = "product_name string, avg_rating double, review_count long, avg_price double"


def test_scores_and_constant_feature(spark):
    df = spark.createDataFrame([("a", 1.0, 5, 10.0), ("b", 3.0, 5, 30.0)], SCHEMA)
    got = {r.product_name: (r.z_rating, r.z_count, r.z_price)
           for r in plan.feature_scores(df).collect()}
    assert got == {"a": (-1.0, 0.0, -1.0), "b": (1.0, 0.0, 1.0)}


def test_recovers_separated_groups_at_a_fixed_point(spark):
    rng = np.random.default_rng(0)
    centres = [(1.5, 10, 30.0), (4.8, 10, 30.0), (3.0, 500, 40.0), (3.0, 10, 450.0)]
    rows = []
    for g, (r, c, p) in enumerate(centres):
        for i in range(25):
            rows.append((f"g{g}-{i}", r + rng.normal(0, 0.05), int(c + rng.integers(0, 5)),
                         p + rng.normal(0, 2)))
    df = spark.createDataFrame(rows, SCHEMA)
    out = plan.cluster_products(df, k=4, seed=42).collect()
    groups = {}
    for r in out:
        groups.setdefault(r.product_name.split("-")[0], set()).add(r.cluster)
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 4
    scores = {r.product_name: (r.z_rating, r.z_count, r.z_price)
              for r in plan.feature_scores(df).collect()}
    X = np.array([scores[r.product_name] for r in out])
    labels = np.array([r.cluster for r in out])
    cent = np.array([X[labels == j].mean(axis=0) for j in range(4)])
    d = ((X[:, None, :] - cent[None, :, :]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(labels)), labels] <= d.min(axis=1) * (1 + 1e-6) + 1e-12)
    assert list(cent[:, 0]) == sorted(cent[:, 0])


@pytest.mark.parametrize("n", [1, 2])
def test_fewer_points_than_clusters(spark, n):
    df = spark.createDataFrame([(f"p{i}", float(i), i, float(i)) for i in range(n)], SCHEMA)
    out = plan.cluster_products(df, k=4).collect()
    assert sorted(r.cluster for r in out) == list(range(n))
