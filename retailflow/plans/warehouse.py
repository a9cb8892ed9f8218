"""Updating a review warehouse with newer reviews, so that it holds what a full rebuild would.

For every review (user, product and text) the warehouse keeps the copy that cleaning would keep:
the first by ``DEDUP_ORDER``. Copies with a bad rating are kept as well, since they still block
later ones; what readers see leaves them out. A review's key stays when its copy is replaced."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailflow.operators.numbering import dense_index
from retailflow.operators.schema import breaks_non_null
from retailflow.plans import reviews
from retailflow.session import fresh_folder
from retailflow.sources.changes import gone, stored_keys

KEY = "review_key"
COLUMNS = [KEY, *reviews.REVIEW_SCHEMA.fieldNames()]


def changed_copies(stored: DataFrame | None, parsed: DataFrame) -> DataFrame:
    """The rows of a new load that come first among all copies of their review, with keys.

    ``stored`` has the first copy of each review so far. Reviews it does not know get the
    numbers after its largest key."""
    batch = parsed.transform(reviews.distinct_reviews).withColumn(KEY, F.lit(None).cast("bigint")).select(*COLUMNS)
    start = 0
    if stored is None:
        unnumbered = batch
    else:
        start = (stored.agg(F.max(KEY)).first()[0] or 0) + 1
        # Digests find the stored reviews that may come again, so the others stay where they are.
        digest = F.xxhash64(*reviews.DEDUP_KEYS).alias("__digest")
        again = parsed.transform(reviews.trim_text, reviews.TEXT_COLUMNS).select(digest)
        known = stored.join(stored_keys(stored.select(KEY, digest).join(again, "__digest", "left_semi").select(KEY)),
                            KEY, "left_semi").select(*COLUMNS)
        both = known.withColumn("__new", F.lit(False)).union(batch.withColumn("__new", F.lit(True)))
        # Two rows a review at most.
        copies = Window.partitionBy(*reviews.DEDUP_KEYS)
        first = copies.orderBy(*[F.col(c).asc_nulls_last() for c in reviews.copy_order(batch.drop(KEY))], "__new")
        winners = (both.withColumns({"__n": F.row_number().over(first), KEY: F.max(KEY).over(copies)})
                   .filter("__n = 1 and __new").select(*COLUMNS))
        # Read several times below.
        folder = fresh_folder(winners.sparkSession, "changed_reviews")
        winners.write.parquet(folder)
        winners = winners.sparkSession.read.parquet(folder)
        unnumbered = winners.filter(F.col(KEY).isNull())
    numbered = dense_index(unnumbered.drop(KEY), reviews.key_order(), KEY).withColumn(KEY, F.col(KEY) + start).select(*COLUMNS)
    return numbered if stored is None else numbered.union(winners.filter(F.col(KEY).isNotNull()))


def visible_reviews(copies: DataFrame, now: datetime | None = None) -> DataFrame:
    """What cleaning gives for these first copies: valid ratings only, with a timestamp."""
    return (copies.transform(reviews.filter_range, "rating", 1, 5)
            .transform(reviews.fill_timestamp, "review_timestamp", now).select(*COLUMNS))


def star_changes(copies: DataFrame, now: datetime | None = None,
                 first_load: bool = False) -> dict[str, tuple[str, DataFrame]]:
    """For each star table its key and the changes that these new first copies bring to it. A
    table's row goes when the copy that replaces it has a bad rating or lacks a required value.
    The first load replaces nothing, so it is not searched for such copies."""
    keys = {name: F.col(KEY) for name in ("product_id", "user_id", "date_id")}
    visible = visible_reviews(copies, now).withColumns(keys)
    bad_rating = ~F.coalesce(F.col("rating").between(1, 5), F.lit(False))

    def changes(schema: StructType, build) -> tuple[str, DataFrame]:
        key = schema.fieldNames()[0]
        rows = build(visible) if build is reviews.fact_reviews else build(visible, "drop", True)
        if first_load:
            return key, rows
        # The fact table and the dates need nothing that a visible review could lack.
        lacks = breaks_non_null(schema) if build in (reviews.dim_product, reviews.dim_user) else F.lit(False)
        left_out = copies.withColumns(keys).filter(bad_rating | lacks).select(key)
        return key, rows.unionByName(gone(left_out), allowMissingColumns=True)

    return {"fact_reviews": changes(reviews.FACT_SCHEMA, reviews.fact_reviews),
            "dim_product": changes(reviews.PRODUCT_SCHEMA, reviews.dim_product),
            "dim_user": changes(reviews.USER_SCHEMA, reviews.dim_user),
            "dim_date": changes(reviews.DATE_SCHEMA, reviews.dim_date)}
