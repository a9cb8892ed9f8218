"""Near-duplicate vectors, found by hashing to cells of the E8 lattice.

Vectors are projected at random onto a few groups of eight directions, and each group is decoded
to the nearest point of the lattice E8, the densest packing in eight dimensions. The points of
all groups together are the key of one table. A vector stands in each table under its own key
and looks under the ``PROBES`` keys that are nearest to it: its own and those of neighbouring
cells. What is found is confirmed by the cosine of the full vectors.

Large groups of near copies would make all their pairs, so vectors are first gathered into
balls. A ball has a centre, and members within half the limiting angle of it, so all of them are
linked with each other. Balls, most of them of one vector, are then compared instead of vectors:
by the triangle inequality the angle to another ball's centre mostly tells at once whether a
vector is linked with all of its members or with none. Only where it does not are members
compared one by one. So every link counts, and few pairs are ever made."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.components import components
from retailflow.llm.shingles import mix
from retailflow.llm.storage import portions, stored

# At cosine 0.93 a pair is found with a probability of 0.99, at 0.98 practically always. Two
# unrelated vectors meet with one of 0.00001; for more than some millions of vectors under one
# label, raise LATTICES, and TABLES with it.
LATTICES = 3
TABLES = 14
PROBES = 8
# Standard deviation of each projected component of a unit vector.
SPREAD = 0.5
# Members from whose average a ball's centre is made.
CENTRE_OF = 16
# Angles closer to the limit than this are not decided by the triangle inequality.
MARGIN = 1e-7


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead to the neighbouring cells."""
    whole = np.zeros((112, 8))
    for row, ((i, j), signs) in enumerate(product(combinations(range(8), 2), product((1, -1), repeat=2))):
        whole[row, [i, j]] = signs
    halves = np.array([signs for signs in product((0.5, -0.5), repeat=8) if np.prod(signs) > 0])
    return np.vstack([whole, halves])


_SHORTEST = _shortest()


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole components of an even sum."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] < 0, -1, 1)
    return near


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The point of E8 nearest to each row: whole components, or all of them halves."""
    whole, halves = _even(x), _even(x - 0.5) + 0.5
    return np.where((((x - whole)**2).sum(axis=1) <= ((x - halves)**2).sum(axis=1))[:, None], whole, halves)


def _names(points: np.ndarray) -> np.ndarray:
    """A hash for each lattice point (the last axis)."""
    name = np.zeros(points.shape[:-1], np.uint64)
    for part in np.moveaxis((2 * points).astype(np.int64).view(np.uint64), -1, 0):
        name = mix(name * np.uint64(31) + part)
    return name


def _keys(x: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """The PROBES keys nearest to each projected row in one table, its own first, and the
    name of its first lattice point."""
    name, cost, first = np.full((len(x), 1), table, np.uint64), np.zeros((len(x), 1)), None
    for group in np.split(x, LATTICES, axis=1):
        home = nearest_points(group)
        further = 2 - 2 * (group - home) @ _SHORTEST.T
        order = np.argsort(further, axis=1, kind="stable")[:, :PROBES - 1]
        points = np.concatenate([home[:, None], home[:, None] + _SHORTEST[order]], axis=1)
        names = _names(points)
        first = names[:, 0] if first is None else first
        away = np.hstack([np.zeros((len(x), 1)), np.take_along_axis(further, order, axis=1)])
        name = mix(name[:, :, None] * np.uint64(31) + names[:, None]).reshape(len(x), -1)
        cost = (cost[:, :, None] + away[:, None]).reshape(len(x), -1)
        best = np.argsort(cost, axis=1, kind="stable")[:, :PROBES]
        name, cost = np.take_along_axis(name, best, axis=1), np.take_along_axis(cost, best, axis=1)
    return name, first


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Brings vectors to length 1 and adds their keys. They may differ in their number of
    components."""
    for batch in portions(batches, 1024):
        sizes = pc.list_value_length(batch["v"]).to_numpy()
        keys, cells = np.empty((len(sizes), TABLES, PROBES), np.uint64), np.empty(len(sizes), np.uint64)
        units = [np.empty(0)] * len(sizes)
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            v = batch["v"].take(pa.array(rows)).flatten().to_numpy().astype(np.float64).reshape(len(rows), size)
            v = v / np.abs(v).max(axis=1, keepdims=True)
            v /= np.sqrt((v * v).sum(axis=1, keepdims=True))
            random = np.random.Generator(np.random.PCG64([11, size]))
            for table in range(TABLES):
                x = v @ random.normal(0, SPREAD, (size, 8 * LATTICES)) + random.uniform(0, 2, 8 * LATTICES)
                keys[rows, table], first = _keys(x, table)
                if table == 0:
                    cells[rows] = first
            for row, unit in zip(rows, v):
                units[row] = unit
        yield pa.RecordBatch.from_arrays(
            [*[batch[name] for name in batch.schema.names if name != "v"], pa.array(units, pa.list_(pa.float64())),
             pa.array(sizes, pa.int32()), pa.array(cells.view(np.int64)), _lists(keys[:, :, 0]), _lists(keys)],
            [*[name for name in batch.schema.names if name != "v"], "v", "size", "cell", "own", "near"])


def _lists(keys: np.ndarray) -> pa.Array:
    flat = np.ascontiguousarray(keys).reshape(len(keys), -1)
    ends = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.reshape(-1).view(np.int64)))


def _dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _angle(a: str, b: str) -> Column:
    return F.acos(F.greatest(F.least(_dot(a, b), F.lit(1.0)), F.lit(-1.0)))


def _in_balls(nodes: DataFrame, limit: float) -> DataFrame:
    """``nodes`` with ``ball``, which its smallest member names, its ``centre`` and the ``angle``
    to it. Cells of the first table's first lattice propose the centres."""
    place = ["label", "size", "cell"]
    drawn = F.row_number().over(Window.partitionBy(*place).orderBy(F.xxhash64("node"), "node"))
    add = lambda total, v: F.zip_with(total, v, lambda x, y: x + y)
    centres = (nodes.select(*place, "v", drawn.alias("drawn")).filter(F.col("drawn") <= CENTRE_OF)
               .groupBy(*place).agg(F.collect_list("v").alias("some")).filter(F.size("some") > 1)
               .select(*place, F.aggregate(F.slice("some", 2, CENTRE_OF), F.col("some")[0], add).alias("sum"))
               .select(*place, "sum", F.sqrt(_dot("sum", "sum")).alias("length")).filter("length > 0")
               .select(*place, F.transform("sum", lambda x: x / F.col("length")).alias("centre")))
    inside = (nodes.join(centres, place).select(*place, "node", "centre", _angle("v", "centre").alias("angle"))
              .filter(F.col("angle") <= limit / 2 - MARGIN))
    balls = inside.groupBy(*place).agg(F.min("node").alias("ball"), F.count("*").alias("members")).filter("members > 1")
    return (nodes.join(inside.join(balls, place).select("node", "ball", "centre", "angle"), "node", "left")
            .select("node", "id", "label", "size", "copies", "v", "own", "near", F.coalesce("ball", "node").alias("ball"),
                    F.coalesce("centre", "v").alias("centre"), F.coalesce("angle", F.lit(0.0)).alias("angle")))


def _candidates(nodes: DataFrame) -> DataFrame:
    """(a, b): pairs of balls of which a member of one looked under a key of the other's, in
    both directions."""
    # One number stands for label, size and key, which halves what is shuffled.
    at = lambda keys, ball: (nodes.select("label", "size", F.explode(keys).alias("key"), F.col("ball").alias(ball))
                             .select(F.xxhash64("label", "size", "key").alias("key"), ball).distinct())
    met = (at("near", "a").join(at("own", "b"), "key").filter("a != b")
           .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return met.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
                      ).select("pair.*")


def _links(nodes: DataFrame, pairs: DataFrame, cosine: float) -> DataFrame:
    """(node, a, b, linked): with how many vectors of ball ``b`` a node of ball ``a`` is linked,
    if with any."""
    limit = math.acos(cosine)
    balls = nodes.groupBy(F.col("ball").alias("b")).agg(
        F.max("angle").alias("radius"), F.sum("copies").alias("all"), F.count("*").alias("members"),
        F.first("centre").alias("centre"))
    angle, radius = F.col("between"), F.col("radius")
    judged = (pairs.join(nodes.select("node", "v", F.col("ball").alias("a")), "a").join(balls, "b")
              .withColumn("between", _angle("v", "centre"))
              .select("node", "a", "b", "v", "all",
                      F.when(F.col("members") == 1, _dot("v", "centre") >= cosine)
                      .when(angle + radius <= limit - MARGIN, True)
                      .when(angle - radius > limit + MARGIN, False).alias("linked"))
              .filter("linked or linked is null"))
    judged = stored(judged.select("node", "a", "b", "all", "linked", F.when(F.col("linked").isNull(), F.col("v")).alias("v")),
                    "judged_vectors")
    members = nodes.select(F.col("ball").alias("b"), F.col("v").alias("other"), "copies")
    single = (judged.filter("linked is null").join(members, "b").filter(_dot("v", "other") >= cosine)
              .groupBy("node", "a", "b").agg(F.sum("copies").alias("linked")))
    return judged.filter("linked").select("node", "a", "b", F.col("all").alias("linked")).union(single)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 cosine: float = 0.93) -> DataFrame:
    """One row for each vector: its id, ``n_links`` (how many others it is linked with),
    ``component_id`` (the smallest id that links lead to, itself included) and ``kept`` (whether
    it is that one).

    Vectors with the same label and number of components are linked when the cosine between them
    is ``cosine`` or more, which has to be over 0 and under 1. Without a label, and when it is
    null, of length zero, or has null, infinite or NaN components, a vector has no links. Rows
    that repeat an id are separate vectors. Rows without an id have no links and no component
    and are kept. Other columns play no part."""
    v, number = F.col(vector_col), F.col(id_col).cast("bigint")
    usable = (F.col(label_col).isNotNull() & number.isNotNull() & F.exists(v, lambda x: x != 0)
              & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select(number.alias("id"), F.col(label_col).alias("label"), F.when(usable, v).alias("v"))
    # Equal vectors are one node, so copies make no pairs. Two hashes name a vector.
    same = ["label", "one", "two"]
    rows = rows.withColumns({"one": F.when(F.col("v").isNotNull(), F.xxhash64("v")), "two": F.xxhash64(F.lit(1), "v")})
    nodes = (rows.filter("v is not null").groupBy(*same)
             .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v"))
             .withColumn("node", F.monotonically_increasing_id()))
    kind = vectors.schema[label_col].dataType.simpleString()
    # Stored at once, since another run could number the nodes differently.
    nodes = stored(nodes, "vectors")
    hashed = stored(nodes.select("node", "id", "label", "copies", "v").mapInArrow(
        _hashed, f"node bigint, id bigint, label {kind}, copies bigint, v array<double>, size int, cell bigint, "
                 "own array<bigint>, near array<bigint>"), "hashed_vectors")
    hashed = stored(_in_balls(hashed, math.acos(cosine)), "vector_balls")
    links = stored(_links(hashed, _candidates(hashed), cosine), "vector_links")

    outside = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    inside = hashed.groupBy("ball").agg(F.sum("copies").alias("inside"))
    joined = (hashed.select("node", "id", "ball").join(inside, "ball").join(outside, "node", "left")
              .join(components(links.select("a", "b")).withColumnRenamed("node", "ball"), "ball", "left")
              .withColumn("component", F.coalesce("component", "ball")))
    smallest = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    found = (joined.join(smallest, "component").select(
        "node", (F.coalesce("linked", F.lit(0)) + F.col("inside") - 1).alias("n_links"), "component_id")
             .join(nodes.select("node", *same), "node").drop("node"))
    component = F.coalesce("component_id", "id")
    return (rows.drop("v").join(found, same, "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
