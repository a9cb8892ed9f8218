"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.session import checkpoint_root

# Links that one task takes.
LINKS_A_TASK = 50_000


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest of the node's neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return (both.join(least, "a").filter("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them. In ``links`` the
    first node of each link is the larger one."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").select("b", "least")
            .union(least.select("a", "least")).toDF("a", "b").filter("a > b").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): the component is its smallest
    node. Nodes without links are absent, and so are links from a node to itself.

    Every round shrinks each component's depth, and a component ends as a star around its
    smallest node; the number of rounds grows with the logarithm of the longest chain.
    Groups of any size stay distributed: a node's neighbours are never gathered. The number
    of tasks follows the number of links, so that many rounds over few links stay cheap."""
    checkpoint_root(links.sparkSession)
    state = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a > b").distinct().checkpoint())
    before = None
    while True:
        # A fixed point has the same links, so the same count and the same sum of hashes.
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                state.select("b", "b").distinct())
        before = now
        tasks = 1 + now[0] // LINKS_A_TASK
        state = _small_star(_large_star(state.coalesce(tasks)).coalesce(tasks)).checkpoint()
