"""Synthetic review tables of any size whose ratings fall over the years.

Every random draw is a uniform number derived from a hash of (seed, row,
draw number), so the table is the same for the same seed whatever the
partitioning, and rows are generated in parallel from ``spark.range``.
Products and places come from tables the caller supplies (for example the
distinct products and cities of real reviews); they are numbered once and
joined by a drawn index. Reviews are finally numbered in time order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.numbering import dense_index

# Given names and family names used for invented reviewers.
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dario", "Edda", "Faro", "Gwen", "Hale", "Ines", "Joss",
               "Kara", "Lino", "Mira", "Noor", "Orla", "Pim", "Quin", "Rhea", "Saul", "Tova"]
LAST_NAMES = ["Ashby", "Brook", "Castell", "Dunmore", "Ellery", "Fenwick", "Garrow", "Hollis",
              "Ingram", "Jessop", "Kerrow", "Lowell", "Marsh", "Norcott", "Oakes", "Penrose",
              "Quarles", "Rowan", "Stroud", "Thorne"]
# Words review texts are drawn from.
REVIEW_WORDS = ["great", "poor", "sturdy", "cheap", "quiet", "loud", "easy", "hard", "value",
                "broke", "works", "daily", "gift", "design", "battery", "price", "quality",
                "fast", "slow", "return", "love", "hate", "okay", "recommend", "again", "box",
                "delivery", "handle", "clean", "heavy", "light", "kitchen", "family", "week"]
WORDS_PER_REVIEW = 15

# How fast ratings fall: each year multiplies the odds of a rating against the next lower
# one by exp(-RATING_DECLINE). Reviews of EVEN_YEARS ago have all ratings equally often.
RATING_DECLINE = 0.35
EVEN_YEARS = 2

PRICE_LOW, PRICE_HIGH = 20.0, 500.0
_MANTISSA = (1 << 53) - 1


def uniform(seed: int, row: Column, draw) -> Column:
    """A uniform number in [0, 1) from (seed, row, draw)."""
    h = F.xxhash64(F.lit(seed), row, draw if isinstance(draw, Column) else F.lit(draw))
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))


def _pick(words: list[str], u: Column) -> Column:
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (F.floor(u * len(words)) + 1).cast("int"))


def _rating(u: Column, years_ago: Column, decline: float) -> Column:
    """A rating from 1 to 5 for the uniform number ``u``, lower for newer reviews."""
    odds = [F.exp(decline * (years_ago - EVEN_YEARS) * rating) for rating in range(1, 6)]
    total = sum(odds)
    return 1 + sum(F.when(u * total >= sum(odds[:i]), 1).otherwise(0) for i in range(1, 5))


def _numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    return dense_index(df.distinct(), [F.col(c).asc_nulls_last() for c in order], name)


def generate_reviews(spark: SparkSession, n: int, catalogue: DataFrame, places: DataFrame,
                     seed: int = 0, today: dt.date | None = None,
                     decline: float = RATING_DECLINE) -> DataFrame:
    """``n`` reviews: product and brand from ``catalogue`` (product_name, product_brand),
    city and state from ``places`` (user_city, user_state), price uniform from 20 to 500,
    a day in the current decade up to ``today`` at a uniform second, and a rating that
    falls with the years at the rate ``decline``. review_id is the position in time order."""
    today = today or dt.date.today()
    products = _numbered(catalogue.select("product_name", "product_brand"),
                         ["product_name", "product_brand"], "__p")
    cities = _numbered(places.select("user_city", "user_state"),
                       ["user_city", "user_state"], "__c")
    n_products, n_places = products.count(), cities.count()
    start = dt.date(today.year // 10 * 10, 1, 1)
    span = (today - start).days + 1
    row = F.col("id")
    day = F.date_add(F.lit(start), F.floor(uniform(seed, row, 6) * span).cast("int"))
    years_ago = F.lit(today.year) - F.year(day)
    rating = _rating(uniform(seed, row, 8), years_ago, decline)
    words = F.transform(F.sequence(F.lit(1), F.lit(WORDS_PER_REVIEW)),
                        lambda i: _pick(REVIEW_WORDS, uniform(seed, row, i + 100)))
    text = F.concat(F.initcap(F.array_join(F.slice(words, 1, 1), "")), F.lit(" "),
                    F.array_join(F.slice(words, 2, WORDS_PER_REVIEW), " "), F.lit("."))
    base = spark.range(n).select(
        row,
        F.floor(uniform(seed, row, 1) * n_products).cast("long").alias("__p"),
        F.floor(uniform(seed, row, 2) * n_places).cast("long").alias("__c"),
        F.concat(_pick(FIRST_NAMES, uniform(seed, row, 3)), F.lit(" "),
                 _pick(LAST_NAMES, uniform(seed, row, 4))).alias("user_name"),
        rating.cast("int").alias("rating"),
        text.alias("review_text"),
        F.round(F.lit(PRICE_LOW) + uniform(seed, row, 5) * (PRICE_HIGH - PRICE_LOW), 2)
        .alias("product_price"),
        day.alias("review_date"),
        F.timestamp_seconds(F.unix_date(day).cast("long") * 86400
                            + F.floor(uniform(seed, row, 7) * 86400).cast("long"))
        .alias("review_timestamp"))
    joined = base.join(products, "__p").join(cities, "__c")
    numbered = dense_index(joined, [F.col("review_timestamp").asc(), F.col("id").asc()],
                           "review_id")
    return numbered.select("review_id", "product_name", "user_name", "rating", "review_text",
                           "user_city", "user_state", "product_brand", "product_price",
                           "review_date", "review_timestamp")
