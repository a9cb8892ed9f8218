"""Product clustering: standardised features and k-means.

Features are each product's mean rating, review count and mean price from the
product summary, standardised with the population standard deviation over all
products (a constant feature scores 0). Spark ML's k-means seeds and runs the
clustering on the cluster; a few Lloyd iterations with the centres as literals
then settle it on an exact fixed point (each centre is the mean of its members
and each product is nearest its own centre). Only the k centres and six
summary numbers ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.session import checkpoint_root

FEATURES = (("avg_rating", "z_rating"), ("review_count", "z_count"), ("avg_price", "z_price"))
SCORES = tuple(z for _, z in FEATURES)


def _score_columns(summary: DataFrame) -> list[Column]:
    aggs = []
    for raw, _ in FEATURES:
        aggs += [F.avg(raw).alias(f"{raw}__mean"), F.stddev_pop(raw).alias(f"{raw}__std")]
    stats = summary.agg(*aggs).first()
    cols = []
    for raw, z in FEATURES:
        mean, std = stats[f"{raw}__mean"], stats[f"{raw}__std"]
        if mean is None or not std:
            cols.append(F.when(F.col(raw).isNotNull(), F.lit(0.0)).alias(z))
        else:
            cols.append(((F.col(raw) - F.lit(mean)) / F.lit(std)).alias(z))
    return cols


def feature_scores(summary: DataFrame) -> DataFrame:
    """z-scores of the three features per product name."""
    return summary.select("product_name", *_score_columns(summary))


def _sq_dist(center: list[float]) -> Column:
    total = F.lit(0.0)
    for z, c in zip(SCORES, center):
        total = total + (F.col(z) - F.lit(c)) * (F.col(z) - F.lit(c))
    return total


def _nearest(centers: list[list[float]]) -> Column:
    """Index of the nearest centre; ties go to the lowest index."""
    dists = [_sq_dist(c) for c in centers]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(centers)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dists[j]).otherwise(best_d)
    return best


def _means(points: DataFrame, centers: list[list[float]]) -> tuple[list[list[float]], dict]:
    """The mean of each centre's members, and a hash of who the members are."""
    members = F.sum(F.xxhash64(*SCORES).cast("decimal(38,0)")).alias("__members")
    rows = (points.withColumn("__c", _nearest(centers)).groupBy("__c")
                  .agg(members, *[F.avg(z).alias(z) for z in SCORES]).orderBy("__c").collect())
    return [[r[z] for z in SCORES] for r in rows], {r["__c"]: r["__members"] for r in rows}


def _farthest(points: DataFrame, centers: list[list[float]], taken: list[list[float]]):
    """The point farthest from its nearest centre, skipping points already used as centres."""
    d = F.least(*[_sq_dist(c) for c in centers]) if len(centers) > 1 else _sq_dist(centers[0])
    cand = points.select(*SCORES, d.alias("__d")).filter(F.col("__d") > 0)
    row = cand.orderBy(F.desc("__d"), *SCORES).first()
    return None if row is None else [row[z] for z in SCORES]


def kmeans_fixed_point(points: DataFrame, k: int = 4, seed: int = 42,
                       max_rounds: int = 100) -> list[list[float]]:
    """Centres of a k-means fixed point over the SCORES columns of ``points``: the rounds end
    when no point changes its centre. Fails if that has not happened after ``max_rounds``."""
    distinct = points.select(*SCORES).distinct().count()
    want = min(k, distinct)
    if want == 0:
        return []
    if want == 1:
        row = points.agg(*[F.avg(z).alias(z) for z in SCORES]).first()
        return [[row[z] for z in SCORES]]
    # Run until no centre moves, so that the rounds below have little left to do.
    assembled = VectorAssembler(inputCols=list(SCORES), outputCol="__features") \
        .transform(points.select(*SCORES))
    model = KMeans(k=want, seed=seed, featuresCol="__features", maxIter=1000, tol=0.0).fit(assembled)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    before = None
    for _ in range(max_rounds):
        new, members = _means(points, centers)
        if members == before:
            return centers
        before = members
        while len(new) < want:
            extra = _farthest(points, new, centers)
            if extra is None:
                break
            new.append(extra)
        centers = new
    raise RuntimeError(f"k-means did not settle in {max_rounds} rounds")


def cluster_products(summary: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """The product summary with a k-means cluster (0 to k-1), clusters numbered by their
    centres in ascending (z_rating, z_count, z_price) order."""
    # The summary is small (one row per product) but is reused by every round,
    # so it is stored once; the scores are plain projections of it.
    checkpoint_root(summary.sparkSession)
    summary = summary.checkpoint(eager=True)
    points = summary.select("product_name", "avg_rating", "review_count", "avg_price",
                            *_score_columns(summary))
    centers = sorted(kmeans_fixed_point(points, k, seed))
    if not centers:
        return points.select("product_name", "avg_rating", "review_count", "avg_price",
                             F.lit(None).cast("int").alias("cluster"))
    return points.select("product_name", "avg_rating", "review_count", "avg_price",
                         _nearest(centers).cast("int").alias("cluster"))
