"""Near copies and clusters of vectors against brute force, with odd rows among them."""

import hashlib
import math

import numpy as np
import pytest

from retailflow.llm import clustering, lattice

ROWS = "vec_id long, embedding array<float>, label int, component string"
ODD = [None, [], [0.0] * 64, [math.nan] * 64, [math.inf] + [1.0] * 63, [None] + [1.0] * 63]


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, "other") for i, v, label in rows], ROWS).repartition(3)


def as_float(v):
    return [float(x) for x in np.asarray(v, np.float32)]


def test_nearest_lattice_points():
    x = np.random.default_rng(1).normal(0, 2, (500, 8))
    near = lattice.nearest_points(x)
    doubled = (2 * near).astype(int)
    assert ((doubled % 2).min(axis=1) == (doubled % 2).max(axis=1)).all() and (near.sum(axis=1) % 2 == 0).all()
    # No neighbouring cell's point is nearer.
    assert len(lattice._SHORTEST) == 240 and np.allclose((lattice._SHORTEST**2).sum(axis=1), 2)
    others = ((x[:, None] - near[:, None] - lattice._SHORTEST)**2).sum(axis=2).min(axis=1)
    assert (((x - near)**2).sum(axis=1) <= others + 1e-9).all()


def expected_links(rows, cosine=0.93):
    links, usable = {}, [(i, np.array(v, float), label) for i, v, label in rows if label is not None and v
                         and None not in v and np.isfinite(v).all() and any(v)]
    for a, v, label in usable:
        for b, w, other in usable:
            if a != b and label == other and len(v) == len(w) and v @ w / math.sqrt((v @ v) * (w @ w)) >= cosine:
                links.setdefault(a, set()).add(b)
    return links


def test_near_vectors_equal_brute_force(spark):
    random = np.random.default_rng(2)
    rows, base = [], random.normal(size=64)
    # A group of near copies, some of them exact or longer; a chain; unrelated vectors.
    for i in range(120):
        v = base + random.normal(0, 0.08 if i % 4 else 0, 64)
        rows.append((i, as_float(v * (1 + i % 3)), 1 if i % 10 else 2))
    a, b = np.eye(64)[:2]
    rows += [(200 + i, as_float(math.cos(i / 4) * a + math.sin(i / 4) * b), 1) for i in range(5)]
    rows += [(300 + i, as_float(random.normal(size=64)), i % 3 or None) for i in range(60)]
    rows += [(400 + i, v, 1) for i, v in enumerate(ODD)] + [(500, [1.0, 0.0], 1), (501, [1.0, 0.1], 1), (502, [0.0, 1.0], 1)]
    links = expected_links(rows)
    got = {r.vec_id: r for r in lattice.near_vectors(table(spark, rows)).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(links.get(i, ())) for i, *_ in rows}
    component = {i: i for i, *_ in rows}
    for _ in rows:
        component = {i: min([component[i], *[component[j] for j in links.get(i, ())]]) for i in component}
    assert {i: r.component_id for i, r in got.items()} == component
    assert all(r.kept == (i == component[i]) for i, r in got.items())
    assert lattice.near_vectors(table(spark, [])).count() == 0


def test_most_pairs_at_the_limit_are_found(spark):
    random, rows = np.random.default_rng(3), []
    for i in range(0, 600, 2):
        v, other = random.normal(size=(2, 64))
        v /= np.linalg.norm(v)
        other -= (other @ v) * v
        other /= np.linalg.norm(other)
        rows += [(i, as_float(v), 1), (i + 1, as_float(0.931 * v + math.sqrt(1 - 0.931**2) * other), 1)]
    found = lattice.near_vectors(table(spark, rows)).filter("n_links = 1").count()
    assert found >= 0.95 * len(rows)


def test_rows_that_repeat_an_id_or_have_none(spark):
    v, w = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    got = lattice.near_vectors(table(spark, [(1, v, 1), (1, w, 1), (2, w, 1), (None, v, 1)])).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, 0, True), (1, 0, 1, True), (1, 1, 1, True), (2, 1, 1, False)]


def expected_clusters(rows, k, rounds=3):
    rows = [(i, v) for i, v, _ in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all()]
    x = np.floor(64 * np.array([v for _, v in rows])).astype(np.int64)
    first = sorted(range(len(rows)), key=lambda n: hashlib.sha256(f"1:{rows[n][0]}".encode()).hexdigest())[:k]
    centroids = x[first]
    for turn in range(rounds + 1):
        distances = ((x[:, None] - centroids)**2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if turn < rounds:
            for j in set(nearest.tolist()):
                centroids[j] = x[nearest == j].sum(axis=0) // (nearest == j).sum()
    least = distances.min(axis=1)
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return {i: (int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), sha[c])
            for (i, _), c, d in zip(rows, nearest, least)}


@pytest.mark.parametrize("vectors", [3, 400])
def test_clusters_equal_brute_force(spark, vectors):
    random = np.random.default_rng(4)
    middles = random.normal(0, 1, (6, 64))
    rows = [(i, as_float(middles[i % 6] + random.normal(0, 0.3, 64)), 1) for i in range(vectors)]
    rows += [(1000 + i, rows[0][1], None) for i in range(20)] + [(2000 + i, v, 1) for i, v in enumerate(ODD)]
    got = {r[0]: tuple(r)[1:] for r in clustering.cluster_vectors(table(spark, rows)).collect()}
    assert got == expected_clusters(rows, 16)


def test_clusters_of_nothing_and_of_huge_components(spark):
    assert clustering.cluster_vectors(table(spark, [(1, None, 1)])).count() == 0
    rows = [(1, [3e38] * 64, 1), (2, [-3e38] * 64, 1), (3, [0.5] * 64, 1)]
    got = {r.vec_id: r.distance for r in clustering.cluster_vectors(table(spark, rows)).collect()}
    assert got == {1: 0, 2: 0, 3: 0}
