"""Reviews for readers outside, without names and with places that many reviewers share."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.plans.reviews import CLEAN_REVIEWS_CTE

_PLACE = ["user_state", "user_city"]
_REVIEWER = ["user_name", "user_city", "user_state"]


def keyed_digest(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text in lowercase hex. Query plans and event logs of the job hold the
    padded secret, so they must be kept as safe as the secret itself."""
    if not secret:
        raise ValueError("an empty secret protects nobody")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def shown_places(clean: DataFrame, k: int) -> DataFrame:
    """For every place of a reviewer what may be shown of it: ``level`` 2 is state and city,
    1 the state, 0 neither; reviews from places that are not listed must be withheld.

    A place is shown if ``k`` reviewers share it. The others count for their state, and those of
    states that are still too small count together."""
    places = (clean.select(*_REVIEWER).distinct().groupBy(*_PLACE).agg(F.count(F.lit(1)).alias("reviewers")))
    small = F.when(F.col("reviewers") < k, F.col("reviewers"))
    in_state = places.withColumn("in_state", F.sum(small).over(Window.partitionBy("user_state")))
    level = F.when(F.col("reviewers") >= k, 2).when(F.col("in_state") >= k, 1).otherwise(0)
    levels = in_state.select(*_PLACE, "reviewers", level.alias("level"))
    rest = levels.filter("level = 0").agg(F.coalesce(F.sum("reviewers"), F.lit(0))).scalar()
    return levels.filter((F.col("level") > 0) | (rest >= k)).drop("reviewers")


def shareable_reviews(clean: DataFrame, secret: str, k: int = 10) -> DataFrame:
    """The cleaned reviews with a token for the reviewer, the month of the review, and as much of
    the reviewer's place as at least ``k`` reviewers have in common."""
    places = shown_places(clean, k).withColumnsRenamed({c: f"__{c}" for c in _PLACE})
    same = F.col("user_state").eqNullSafe(F.col("__user_state")) & F.col("user_city").eqNullSafe(F.col("__user_city"))
    # As JSON, so that no two reviewers give the same text.
    reviewer = F.to_json(F.struct(*_REVIEWER), {"ignoreNullFields": "false"})
    return clean.join(places, same).select(
        keyed_digest(reviewer, secret).alias("reviewer"), "product_name", "rating",
        F.trunc("review_date", "month").alias("review_month"),
        F.when(F.col("level") >= 1, F.col("user_state")).alias("user_state"),
        F.when(F.col("level") == 2, F.col("user_city")).alias("user_city"))


# SQL stating the expected result (DuckDB) over the raw `reviews` table, without the
# reviewer's token.
SHAREABLE_REVIEWS_SQL = "WITH " + CLEAN_REVIEWS_CTE + """,
people AS (SELECT DISTINCT user_name, user_city, user_state FROM clean),
cities AS (SELECT user_state, user_city, count(*) AS n FROM people GROUP BY ALL),
states AS (SELECT user_state, sum(n) AS n FROM cities WHERE n < 10 GROUP BY ALL),
rest AS (SELECT coalesce(sum(n), 0) AS n FROM states WHERE n < 10)
SELECT product_name, rating, CAST(date_trunc('month', review_date) AS DATE) AS review_month,
       CASE WHEN c.n >= 10 OR s.n >= 10 THEN r.user_state END AS user_state,
       CASE WHEN c.n >= 10 THEN r.user_city END AS user_city
FROM clean r JOIN cities c ON c.user_state IS NOT DISTINCT FROM r.user_state AND c.user_city IS NOT DISTINCT FROM r.user_city
LEFT JOIN states s ON s.user_state IS NOT DISTINCT FROM r.user_state
WHERE c.n >= 10 OR s.n >= 10 OR (SELECT n FROM rest) >= 10"""
