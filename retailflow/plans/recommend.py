"""Products for reviewers who have not reviewed them yet.

Two products are alike when more reviewers like both than chance would have it. A reviewer is recommended what is most
alike to the products that this reviewer likes, weighted by the ratings, with a lead for products that are liked by many. Reviewers and products
are numbered first, so the joins move numbers instead of names, and only products that someone
likes together are ever paired."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.operators.numbering import dense_index
from retailflow.operators.pairs import pair_counts
from retailflow.session import fresh_folder

REVIEWER = ["user_name", "user_city", "user_state"]
# A product is liked from this mean rating on.
LIKED = 3
# The most alike products that each product is compared by.
NEIGHBOURS = 50
# Fewer common fans are taken for chance.
LEAST_TOGETHER = 3
# Added below the fraction, so that one common reviewer of two rare products says little.
DAMPING = 30
# What a product gains that every reviewer likes; others gain their share of it.
LEAD = 3.0
# Reviewed products for each task that ranks candidates: each brings up to ``NEIGHBOURS`` of them.
REVIEWED_PER_TASK = 50_000


def _numbered(rows: DataFrame, name: str, columns: list[str]) -> DataFrame:
    return dense_index(rows.select(*columns).distinct(), [F.col(c).asc_nulls_last() for c in columns], name)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, computed once and of a size that Spark knows."""
    folder = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def likeness(liked: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(product, other, alike): for each product of ``liked`` (reviewer, product) the most alike
    others."""
    sizes = liked.groupBy("product").agg(F.count(F.lit(1)).alias("fans"))
    pairs = pair_counts(liked, "reviewer", "product").filter(F.col("together") >= LEAST_TOGETHER)
    both = pairs.select("together", F.explode(F.array(
        F.struct(F.col("a").alias("product"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("product"), F.col("a").alias("other")))).alias("pair")).select("pair.*", "together")
    others = sizes.select(F.col("product").alias("other"), F.col("fans").alias("other_fans"))
    everyone = liked.agg(F.count_distinct("reviewer")).scalar()
    both_fans = F.col("fans").cast("double") * F.col("other_fans")
    alike = (F.col("together") - both_fans / everyone) / (F.sqrt(both_fans) + DAMPING)
    first = Window.partitionBy("product").orderBy(F.desc("alike"), "other")
    return (both.join(sizes, "product").join(others, "other").select("product", "other", alike.alias("alike")).filter("alike > 0")
            .withColumn("n", F.row_number().over(first)).filter(F.col("n") <= neighbours).drop("n"))


def recommend_products(clean: DataFrame, k: int = 10, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Up to ``k`` products for every reviewer (name, city and state), best first.

    Everyone may be recommended the most liked products of all, so that reviewers whose
    likings say little get some too."""
    reviewers, products = _numbered(clean, "reviewer", REVIEWER), _numbered(clean, "product", ["product_name"])
    same = [reviewers[c].eqNullSafe(clean[c]) for c in REVIEWER]
    reviewed = _stored(clean.join(reviewers, same).join(products, "product_name")
                       .groupBy("reviewer", "product").agg(F.avg("rating").alias("rating")), "reviewed_products")
    liked = reviewed.filter(F.col("rating") >= LIKED)
    neighbourhood = _stored(likeness(liked.select("reviewer", "product"), neighbours), "alike_products")
    # A list of fixed length.
    most = liked.groupBy("product").count().orderBy(F.desc("count"), "product").limit(5 * k).collect()
    everyone = reviewers.count()
    leads = F.array(*[F.struct(F.lit(row["product"]).cast("bigint").alias("product"),
                               F.lit(LEAD * row["count"] / everyone).alias("score")) for row in most])
    # A reviewer has many more candidates than reviews, so the reviews are brought together by
    # reviewer first, and the candidates are found, added up and ranked where they are.
    tasks = max(clean.sparkSession.sparkContext.defaultParallelism, reviewed.count() // REVIEWED_PER_TASK + 1)
    own = reviewed.repartition(tasks, "reviewer")
    alike = (own.filter(F.col("rating") >= LIKED).join(neighbourhood, "product")
             .select("reviewer", F.col("other").alias("product"), (F.col("rating") * F.col("alike")).alias("score")))
    popular = (reviewers.select("reviewer").repartition(tasks, "reviewer").select("reviewer", F.inline(leads))
               if most else alike.limit(0))
    known = own.select("reviewer", "product", F.lit(0.0).alias("score"), F.lit(True).alias("known"))
    candidates = alike.union(popular).withColumn("known", F.lit(False)).union(known)
    best = Window.partitionBy("reviewer").orderBy(F.desc("score"), "product")
    return (candidates.groupBy("reviewer", "product").agg(F.sum("score").alias("score"), F.bool_or("known").alias("known"))
            .filter(~F.col("known")).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .join(reviewers, "reviewer").join(products, "product")
            .select(*REVIEWER, "rank", "product_name", "score"))
