"""K-means over whole-number vectors, with a VA-file in front of the distances.

Beside every vector the stored table keeps an approximation: for each component, the number of
the cell that it falls into, one of a few. Small lookup tables tell what the cells' borders are,
so an interval for the distance to every centroid follows from the approximation alone. A
centroid whose interval begins above the end of another's is out. The full vector is fetched
only where intervals overlap, and compared only with the centroids that are left.

The length of the vector itself is the same in its distance to every centroid. So intervals are
kept for what differs, the distance less that to a common point among the centroids, which makes
them several times as narrow. All sums are whole numbers, so the result does not depend on how
the rows are dealt out."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.storage import stored

CELLS = 32
# Rows, drawn by the hashes of their ids, from which the borders of the cells are taken.
BORDERS_FROM = 2048
# Larger components are taken as this, so that squared distances fit 64 bits.
LARGEST = 2**26
_ROWS = 4096


def _matrix(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(-1, width)


def _drawn(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    rows = vectors.select(order.alias("order"), "x").orderBy("order", "x").limit(count).collect()
    return np.array([row.x for row in rows], np.int64)


class Cells:
    """The borders of every component's cells: low[d, c] to high[d, c], both included."""

    def __init__(self, sample: np.ndarray):
        inner = np.sort(sample, axis=0)[np.arange(1, CELLS) * len(sample) // CELLS].T
        ends = np.full((len(inner), 1), LARGEST, np.int64)
        self.low, self.high = np.hstack([-ends, inner]), np.hstack([inner - 1, ends])

    def approximate(self, x: np.ndarray) -> np.ndarray:
        """The cell of every component, one byte each."""
        return np.stack([np.searchsorted(self.low[d, 1:], x[:, d], side="right") for d in range(x.shape[1])],
                        axis=1).astype(np.uint8)

    def possible(self, cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """[row, centroid]: whether the centroid can be nearest (ties included)."""
        common = centroids.sum(axis=0) // len(centroids)
        each = np.arange(cells.shape[1])
        # Twice the middle and the width of every component's cell.
        middle, width = (self.low + self.high)[each, cells], (self.high - self.low)[each, cells]
        away = (centroids - common).T
        # -2x(c - common) + c² - common² for x anywhere in the cell.
        centre = (centroids**2).sum(axis=1) - (common**2).sum() - middle @ away
        reach = width @ np.abs(away)
        return centre - reach <= (centre + reach).min(axis=1, keepdims=True)


def _nearest(cells: Cells, centroids: np.ndarray, approximations: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The number of the nearest centroid of every vector, the smaller one of equals."""
    possible = cells.possible(approximations, centroids)
    nearest = possible.argmax(axis=1)
    left = np.where((possible.sum(axis=1) > 1)[:, None], possible, False)
    best = np.full(len(x), np.iinfo(np.int64).max)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(left[:, k])
        distances = ((x[rows] - centroid)**2).sum(axis=1)
        closer = distances < best[rows]
        best[rows[closer]], nearest[rows[closer]] = distances[closer], k
    return nearest


def _assigned(batches: Iterator[pa.RecordBatch], cells: Cells, centroids: np.ndarray):
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            x = _matrix(part["x"], np.int64, centroids.shape[1])
            approximations = np.frombuffer(b"".join(part["cells"].to_pylist()), np.uint8).reshape(x.shape)
            yield part, x, _nearest(cells, centroids, approximations, x)


def _moved(table: DataFrame, cells: Cells, centroids: np.ndarray) -> np.ndarray:
    """The centroids after each went to the middle of its vectors, rounded down."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), 1 + centroids.shape[1]), np.int64)
        for _, x, nearest in _assigned(batches, cells, centroids):
            for k in np.unique(nearest):
                total[k] += [(nearest == k).sum(), *x[nearest == k].sum(axis=0)]
        some = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), *map(pa.array, total[some].T)], names)
    names = ["cluster", "n", *[f"x{d}" for d in range(centroids.shape[1])]]
    found = table.mapInArrow(sums, ", ".join(f"{name} bigint" for name in names))
    moved = centroids.copy()
    for k, n, *total in found.groupBy("cluster").agg(*[F.sum(F.col(name).cast("decimal(38,0)")) for name in names[1:]]).collect():
        moved[k] = [int(part) // int(n) for part in total]
    return moved


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 16,
                    rounds: int = 3, seed: int = 1, width: int = 64, scale: int = 64) -> DataFrame:
    """One row for each vector: its id, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (the distances summed over its cluster and over all), and
    ``centroid_sha256``, which names its centroid.

    Components are multiplied by ``scale`` and rounded down; beyond ``LARGEST`` they count as
    that. Vectors that are null, have another number of components than ``width``, or have null,
    infinite or NaN ones are left out. The first centroids are the ``k`` vectors whose ids have
    the smallest hashes with ``seed``, or all when there are fewer. Equal distances go to the
    smaller cluster number. A cluster without vectors keeps its centroid. Rows that repeat an
    id stay apart. An empty table gives an empty result.

    Every round reads the table once and shuffles only one row of sums for each task and cluster."""
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(F.greatest(F.least(v.cast("double") * scale, F.lit(float(LARGEST))),
                                                        F.lit(float(-LARGEST)))).cast("int"))
    usable = vectors.filter((F.size(x) == width) & finite).select(F.col(id_col).cast("bigint").alias("id"), whole.alias("x"))
    centroids = _drawn(usable, k, seed)
    if not len(centroids):
        return usable.select(F.col("id").alias(id_col), *[F.lit(0).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"), ("inertia", "bigint"),
            ("centroid_sha256", "string"))])
    cells = Cells(_drawn(usable, BORDERS_FROM, seed))

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = cells.approximate(_matrix(batch["x"], np.int64, width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in found], pa.binary())],
                                             ["id", "x", "cells"])
    table = stored(usable.mapInArrow(approximate, "id bigint, x array<int>, cells binary"), "vector_cells")
    for _ in range(rounds):
        centroids = _moved(table, cells, centroids)

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x, nearest in _assigned(batches, cells, centroids):
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(nearest.astype(np.int32)), pa.array(((x - centroids[nearest])**2).sum(axis=1))],
                ["id", "cluster", "distance"])
    found = stored(table.mapInArrow(distances, "id bigint, cluster int, distance bigint"), "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    about = F.array(*[F.struct(F.lit(inertia.get(i, 0)).cast("bigint").alias("inertia"),
                               F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()).alias("sha"))
                      for i, c in enumerate(centroids.tolist())])[F.col("cluster")]
    return found.select(F.col("id").alias(id_col), "cluster", "distance", about["inertia"].alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"), about["sha"].alias("centroid_sha256"))
