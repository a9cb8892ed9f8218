"""Review warehouse: cleaning, surrogate keys, the star schema and its reports.

The raw upload is text. ``parse_reviews`` applies the declared column types,
``clean_reviews`` removes bad and repeated reviews, ``assign_surrogate_keys``
numbers the cleaned reviews, and the fact and dimension builders split the
keyed rows into a star. Reports join the fact to one dimension and aggregate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from retailflow.functions.parsing import (parse_decimal_double, parse_digits_bigint,
                                          parse_iso_date, parse_iso_timestamp,
                                          parse_signed_int, trim_spaces)
from retailflow.operators.numbering import dense_index
from retailflow.operators.schema import breaks_non_null, conform_schema

RAW_REVIEW_COLUMNS = [
    "review_id", "product_name", "user_name", "rating", "review_text", "user_city",
    "user_state", "product_brand", "product_price", "review_date", "review_timestamp",
]

# Declared types of a review once parsed.
REVIEW_SCHEMA = StructType([
    StructField("review_id", LongType()),
    StructField("product_name", StringType()),
    StructField("user_name", StringType()),
    StructField("rating", IntegerType()),
    StructField("review_text", StringType()),
    StructField("user_city", StringType()),
    StructField("user_state", StringType()),
    StructField("product_brand", StringType()),
    StructField("product_price", DoubleType()),
    StructField("review_date", DateType()),
    StructField("review_timestamp", TimestampType()),
])

FACT_SCHEMA = StructType([
    StructField("product_id", LongType(), False),
    StructField("user_id", LongType(), False),
    StructField("date_id", LongType(), False),
    StructField("rating", IntegerType(), False),
    StructField("review_text", StringType(), True),
    StructField("review_timestamp", TimestampType(), False),
])
PRODUCT_SCHEMA = StructType([
    StructField("product_id", LongType(), False),
    StructField("product_name", StringType(), True),
    StructField("product_brand", StringType(), False),
    StructField("product_price", DoubleType(), False),
])
USER_SCHEMA = StructType([
    StructField("user_id", LongType(), False),
    StructField("user_name", StringType(), False),
    StructField("user_city", StringType(), False),
    StructField("user_state", StringType(), False),
])
DATE_SCHEMA = StructType([
    StructField("date_id", LongType(), False),
    StructField("review_date", DateType(), True),
    StructField("year", IntegerType(), True),
    StructField("month", IntegerType(), True),
    StructField("day", IntegerType(), True),
])

TEXT_COLUMNS = ["product_name", "user_name", "review_text"]
DEDUP_KEYS = ["user_name", "product_name", "review_text"]
# Which copy of a repeated review survives: lowest id, then earliest time, then lowest rating.
DEDUP_ORDER = ["review_id", "review_timestamp", "rating"]


def parse_reviews(raw: DataFrame) -> DataFrame:
    """Apply the declared review types to the raw text columns; bad text becomes NULL."""
    return raw.select(
        parse_digits_bigint("review_id").alias("review_id"),
        "product_name", "user_name",
        parse_signed_int("rating").alias("rating"),
        "review_text", "user_city", "user_state", "product_brand",
        parse_decimal_double("product_price").alias("product_price"),
        parse_iso_date("review_date").alias("review_date"),
        parse_iso_timestamp("review_timestamp").alias("review_timestamp"),
    )


def trim_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Strip leading and trailing spaces (not tabs) from text columns."""
    return df.withColumns({c: trim_spaces(c) for c in cols})


def require_values(df: DataFrame, non_empty: list[str], non_null: list[str] = ()) -> DataFrame:
    """Drop rows where a ``non_empty`` column is NULL or '' or a ``non_null`` column is NULL."""
    cond = F.lit(True)
    for c in non_empty:
        cond = cond & F.col(c).isNotNull() & (F.length(c) > 0)
    for c in non_null:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def deduplicate(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per ``keys``.

    Without ``order`` an arbitrary copy survives. With it, the copy that is
    smallest in ``order`` (ascending, NULL last, then the remaining columns)
    survives. ``row_number() == 1`` lets Spark keep only each map task's best
    copy per key before the shuffle (a partial window group limit), so a key
    repeated in a third of all rows is reduced before it moves."""
    if not order:
        return df.dropDuplicates(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in list(order) + rest])
    return (df.withColumn("__rn", F.row_number().over(w))
              .filter(F.col("__rn") == 1).drop("__rn"))


def copy_order(df: DataFrame) -> list[str]:
    """The columns, in order, by which the surviving copy of a repeated review is chosen."""
    return DEDUP_ORDER + [c for c in df.columns if c not in DEDUP_KEYS + DEDUP_ORDER]


def filter_range(df: DataFrame, col: str = "rating", lo=1, hi=5) -> DataFrame:
    """Keep an inclusive range; NULL is dropped."""
    return df.filter(F.col(col).between(lo, hi))


def fill_timestamp(df: DataFrame, col: str = "review_timestamp",
                   now: datetime | None = None) -> DataFrame:
    """Replace a NULL timestamp with ``now`` (the current time when not given)."""
    clock = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return df.withColumn(col, F.coalesce(F.col(col), clock))


def distinct_reviews(parsed: DataFrame) -> DataFrame:
    """Complete reviews with trimmed texts, one copy of each, whatever its rating."""
    return (parsed
            .transform(trim_text, TEXT_COLUMNS)
            .transform(require_values, TEXT_COLUMNS, ["review_date"])
            .transform(deduplicate, DEDUP_KEYS, DEDUP_ORDER))


def clean_reviews(parsed: DataFrame, now: datetime | None = None) -> DataFrame:
    """Trim, require values, deduplicate, check the rating and fill the timestamp.

    The order matters: deduplication runs before the rating check, so a
    surviving copy with a bad rating removes the whole review."""
    return (parsed
            .transform(distinct_reviews)
            .transform(filter_range, "rating", 1, 5)
            .transform(fill_timestamp, "review_timestamp", now))


def key_order() -> list[Column]:
    """The total order that defines surrogate keys."""
    return [F.col("review_id").asc_nulls_last(), F.col("review_timestamp").asc_nulls_last(),
            F.col("product_name").asc_nulls_last(), F.col("user_name").asc_nulls_last(),
            F.col("review_text").asc_nulls_last()]


def assign_surrogate_keys(clean: DataFrame) -> DataFrame:
    """Add product_id, user_id and date_id: each the review's 0-based position in review_id order.

    The keyed rows are materialised once, so every table built from them sees the same keys."""
    keyed = dense_index(clean, key_order(), "product_id")
    return keyed.select(
        "product_id",
        F.col("product_id").alias("user_id"),
        F.col("product_id").alias("date_id"),
        *REVIEW_SCHEMA.fieldNames())


def chronological_ids(clean: DataFrame) -> DataFrame:
    """Renumber reviews by time: review_id becomes the 0-based position in timestamp order."""
    order = [F.col("review_timestamp").asc_nulls_last(), F.col("review_id").asc_nulls_last(),
             F.col("product_name").asc_nulls_last(), F.col("user_name").asc_nulls_last(),
             F.col("review_text").asc_nulls_last()]
    numbered = dense_index(clean, order, "__position")
    return (numbered.withColumn("review_id", F.col("__position"))
                    .select(*REVIEW_SCHEMA.fieldNames()))


# Dimension builders take ``on_null``: 'fail' stops the job on a NULL in a
# declared non-null column; 'drop' keeps such rows out of the dimension (the
# star job writes them to a rejects table), so their facts find no match.

def fact_reviews(keyed: DataFrame, on_null: str = "fail") -> DataFrame:
    """The review fact: three keys, rating, text and timestamp; a NULL key fails the job."""
    return conform_schema(keyed, FACT_SCHEMA, "fact_reviews", on_null)


# ``unique_keys=True`` says every keyed row has its own key (as assign_surrogate_keys
# gives), so the distinct that a dimension needs for shared keys is a no-op and its
# shuffle is skipped.

def _distinct_unless(df: DataFrame, unique_keys: bool) -> DataFrame:
    return df if unique_keys else df.distinct()


def dim_product(keyed: DataFrame, on_null: str = "fail", unique_keys: bool = False) -> DataFrame:
    """Distinct products; brand and price must be present."""
    return _distinct_unless(conform_schema(keyed, PRODUCT_SCHEMA, "dim_product", on_null),
                            unique_keys)


def dim_user(keyed: DataFrame, on_null: str = "fail", unique_keys: bool = False) -> DataFrame:
    """Distinct users; name, city and state must be present."""
    return _distinct_unless(conform_schema(keyed, USER_SCHEMA, "dim_user", on_null), unique_keys)


def _calendar(keyed: DataFrame) -> DataFrame:
    return keyed.withColumns({"year": F.year("review_date"), "month": F.month("review_date"),
                              "day": F.dayofmonth("review_date")})


def dim_date(keyed: DataFrame, on_null: str = "fail", unique_keys: bool = False) -> DataFrame:
    """Distinct dates with their calendar parts."""
    return _distinct_unless(conform_schema(_calendar(keyed), DATE_SCHEMA, "dim_date", on_null),
                            unique_keys)


def _present(cols: list[str], table: str, on_null: str) -> Column:
    """True when none of ``cols`` is NULL, so the row may enter the dimension; in
    'fail' mode a NULL stops the job instead."""
    bad = F.lit(False)
    for c in cols:
        bad = bad | F.col(c).isNull()
    if on_null == "fail":
        return F.when(bad, F.raise_error(F.lit(f"NULL in non-nullable column of {table}"))) \
                .otherwise(F.lit(True))
    return ~bad


def _required(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]


# Non-null attributes of each dimension, its key aside.
PRODUCT_REQUIRED = [c for c in _required(PRODUCT_SCHEMA) if c != "product_id"]
USER_REQUIRED = [c for c in _required(USER_SCHEMA) if c != "user_id"]


def require_users(rows: DataFrame) -> DataFrame:
    """The same rows; one without the name, city or state that the user dimension requires
    fails the job."""
    return rows.filter(_present(USER_REQUIRED, "dim_user", "fail"))


def star_rows(keyed: DataFrame) -> DataFrame:
    """The denormalised star straight from keyed reviews with unique keys.

    When every keyed row has its own key, joining the fact to a dimension built
    from the same rows matches each fact with its own row, so the attributes are
    read from the row itself instead of shuffling two copies of the table for the
    joins. A review that the product dimension leaves out keeps the product
    attributes it has; one that the user dimension forbids fails the job."""
    attributes = [c for c in DENORMALIZED_COLUMNS if c not in FACT_SCHEMA.fieldNames()]
    return _calendar(keyed).transform(require_users).select(*_fact_columns(), *attributes)


def report_rows(clean: DataFrame, on_null: str = "fail") -> DataFrame:
    """Cleaned reviews flagged the way the star's joins would see them, without keys.

    With one surrogate key per review, the fact joins each dimension to its own
    row, so a report over fact joined to a dimension aggregates exactly the
    cleaned rows that pass that dimension's non-null rules. Reports read these
    rows and skip the global numbering. ``__in_product`` and ``__in_user`` tell
    whether the row's product and user rows exist."""
    return clean.withColumns({
        "__in_product": _present(PRODUCT_REQUIRED, "dim_product", on_null),
        "__in_user": _present(USER_REQUIRED, "dim_user", on_null)})


def _fact_columns() -> list[Column]:
    cols = []
    for field in FACT_SCHEMA.fields:
        c = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            c = F.when(c.isNull(), F.raise_error(
                F.lit(f"NULL in non-nullable column fact_reviews.{field.name}"))).otherwise(c)
        cols.append(c.alias(field.name))
    return cols


def star_rejects(keyed: DataFrame) -> DataFrame:
    """Keyed reviews that break a dimension's non-null rules, with the failing dimension."""
    return (keyed.withColumn("rejected_by", F.array_compact(F.array(
                F.when(breaks_non_null(PRODUCT_SCHEMA), F.lit("dim_product")),
                F.when(breaks_non_null(USER_SCHEMA), F.lit("dim_user")))))
                 .filter(F.size("rejected_by") > 0))


DENORMALIZED_COLUMNS = [
    "product_id", "user_id", "date_id", "rating", "review_text", "review_timestamp",
    "product_name", "product_brand", "product_price", "user_name", "user_city", "user_state",
    "review_date", "year", "month", "day",
]


def denormalize_star(fact: DataFrame, product: DataFrame, user: DataFrame,
                     date: DataFrame) -> DataFrame:
    """The fact with every dimension attribute; unmatched facts keep NULL attributes."""
    return (fact.join(product, "product_id", "left")
                .join(user, "user_id", "left")
                .join(date, "date_id", "left")
                .select(*DENORMALIZED_COLUMNS))


# Each report is defined on reviews joined with one dimension; the ``*_of`` forms
# take rows that already carry the dimension's attributes (such as ``report_rows``
# filtered to the rows an inner join keeps).

def rating_distribution_of(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("rating")
                .agg(F.count(F.lit(1)).alias("review_count"),
                     F.avg("product_price").alias("avg_price")))


def product_summary_of(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("product_name")
                .agg(F.avg("rating").alias("avg_rating"),
                     F.count(F.lit(1)).alias("review_count"),
                     F.avg("product_price").alias("avg_price")))


def reviews_over_time_of(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("review_date")
                .agg(F.count(F.lit(1)).alias("review_count"),
                     F.avg("rating").alias("avg_rating"))
                .orderBy("review_date"))


def top_reviewers_of(rows: DataFrame, k: int = 20) -> DataFrame:
    return (rows.groupBy("user_name", "user_city", "user_state")
                .agg(F.count(F.lit(1)).alias("review_count"))
                .orderBy(F.desc("review_count"), "user_name", "user_city", "user_state")
                .limit(k))


def rating_distribution(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Reviews and mean product price per rating."""
    return rating_distribution_of(fact.join(product, "product_id"))


def product_summary(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Mean rating, review count and mean price (over reviews) per product name."""
    return product_summary_of(fact.join(product, "product_id"))


def reviews_over_time(fact: DataFrame, date: DataFrame) -> DataFrame:
    """Review count and mean rating per review date, oldest first."""
    return reviews_over_time_of(fact.join(date, "date_id"))


def top_reviewers(fact: DataFrame, user: DataFrame, k: int = 20) -> DataFrame:
    """The k most active reviewers by (name, city, state)."""
    return top_reviewers_of(fact.join(user, "user_id"), k)


def approx_reviewers_per_product(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reviewers per product (HyperLogLog++) and the exact review count.

    Sketches merge map-side, so a product with a tenth of all reviews costs no
    more memory than any other."""
    return (clean.groupBy("product_name")
                 .agg(F.approx_count_distinct("user_name", rsd).cast("double")
                      .alias("estimated_reviewers"),
                      F.count(F.lit(1)).alias("review_count")))


# SQL stating the expected result (DuckDB) for the cleaning chain, over the raw `reviews` table,
# with the pinned clock 2026-01-01 00:00:00 UTC.
CLEAN_REVIEWS_CTE = r"""
parsed AS (
  SELECT
    CASE WHEN regexp_full_match(review_id, '[0-9]+') THEN TRY_CAST(review_id AS BIGINT) END AS review_id,
    trim(product_name, ' ') AS product_name,
    trim(user_name, ' ') AS user_name,
    CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+') THEN TRY_CAST(rating AS INTEGER) END AS rating,
    trim(review_text, ' ') AS review_text,
    user_city, user_state, product_brand,
    CASE WHEN regexp_full_match(product_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(product_price AS DOUBLE) END AS product_price,
    CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(review_date AS DATE) END AS review_date,
    CASE WHEN regexp_full_match(review_timestamp,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?)?')
         THEN TRY_CAST(replace(rtrim(review_timestamp, 'Z'), 'T', ' ') AS TIMESTAMP) END AS review_timestamp
  FROM reviews
),
required AS (
  SELECT * FROM parsed
  WHERE product_name IS NOT NULL AND length(product_name) > 0
    AND user_name IS NOT NULL AND length(user_name) > 0
    AND review_text IS NOT NULL AND length(review_text) > 0
    AND review_date IS NOT NULL
),
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_name, product_name, review_text
      ORDER BY review_id NULLS LAST, review_timestamp NULLS LAST, rating NULLS LAST,
               user_city NULLS LAST, user_state NULLS LAST, product_brand NULLS LAST,
               product_price NULLS LAST, review_date NULLS LAST) AS rn
    FROM required) WHERE rn = 1
),
clean AS (
  SELECT review_id, product_name, user_name, rating, review_text, user_city, user_state,
         product_brand, product_price, review_date,
         coalesce(review_timestamp, TIMESTAMP '2026-01-01 00:00:00') AS review_timestamp
  FROM deduped WHERE rating BETWEEN 1 AND 5
),
keyed AS (
  SELECT row_number() OVER (ORDER BY review_id NULLS LAST, review_timestamp NULLS LAST,
           product_name NULLS LAST, user_name NULLS LAST, review_text NULLS LAST) - 1 AS product_id,
         *
  FROM clean
)"""

CLEAN_REVIEWS_SQL = "WITH " + CLEAN_REVIEWS_CTE + "\nSELECT * FROM clean"

REVIEW_SURROGATE_KEYS_SQL = ("WITH " + CLEAN_REVIEWS_CTE + """
SELECT product_id, product_id AS user_id, product_id AS date_id, review_id, product_name,
       user_name, rating, review_text, user_city, user_state, product_brand, product_price,
       review_date, review_timestamp
FROM keyed""")

FACT_REVIEWS_SQL = ("WITH " + CLEAN_REVIEWS_CTE + """
SELECT product_id, product_id AS user_id, product_id AS date_id, rating, review_text,
       review_timestamp
FROM keyed""")

DIM_PRODUCT_SQL = ("WITH " + CLEAN_REVIEWS_CTE + """
SELECT DISTINCT product_id, product_name, product_brand, product_price FROM keyed
WHERE product_brand IS NOT NULL AND product_price IS NOT NULL""")

DIM_USER_SQL = ("WITH " + CLEAN_REVIEWS_CTE + """
SELECT DISTINCT product_id AS user_id, user_name, user_city, user_state FROM keyed
WHERE user_name IS NOT NULL AND user_city IS NOT NULL AND user_state IS NOT NULL""")

DIM_DATE_SQL = ("WITH " + CLEAN_REVIEWS_CTE + """
SELECT DISTINCT product_id AS date_id, review_date, year(review_date)::INTEGER AS year,
       month(review_date)::INTEGER AS month, day(review_date)::INTEGER AS day
FROM keyed""")

DENORMALIZED_STAR_SQL = ("WITH " + CLEAN_REVIEWS_CTE + """
SELECT product_id, product_id AS user_id, product_id AS date_id, rating, review_text,
       review_timestamp, product_name, product_brand, product_price, user_name, user_city,
       user_state, review_date, year(review_date)::INTEGER AS year,
       month(review_date)::INTEGER AS month, day(review_date)::INTEGER AS day
FROM keyed""")

RATING_DISTRIBUTION_SQL = ("WITH " + CLEAN_REVIEWS_CTE + """
SELECT rating, count(*) AS review_count, avg(product_price) AS avg_price
FROM keyed WHERE product_brand IS NOT NULL AND product_price IS NOT NULL
GROUP BY rating""")

PRODUCT_SUMMARY_SQL = ("WITH " + CLEAN_REVIEWS_CTE + """
SELECT product_name, avg(rating) AS avg_rating, count(*) AS review_count,
       avg(product_price) AS avg_price
FROM keyed WHERE product_brand IS NOT NULL AND product_price IS NOT NULL
GROUP BY product_name""")

REVIEWS_OVER_TIME_SQL = ("WITH " + CLEAN_REVIEWS_CTE + """
SELECT review_date, count(*) AS review_count, avg(rating) AS avg_rating
FROM keyed GROUP BY review_date ORDER BY review_date""")

TOP_REVIEWERS_SQL = ("WITH " + CLEAN_REVIEWS_CTE + """
SELECT user_name, user_city, user_state, count(*) AS review_count
FROM keyed WHERE user_name IS NOT NULL AND user_city IS NOT NULL AND user_state IS NOT NULL
GROUP BY user_name, user_city, user_state
ORDER BY review_count DESC, user_name, user_city, user_state
LIMIT 20""")

CHRONOLOGICAL_REVIEW_IDS_SQL = ("WITH " + CLEAN_REVIEWS_CTE + """
SELECT row_number() OVER (ORDER BY review_timestamp NULLS LAST, review_id NULLS LAST,
         product_name NULLS LAST, user_name NULLS LAST, review_text NULLS LAST) - 1 AS review_id,
       product_name, user_name, rating, review_text, user_city, user_state, product_brand,
       product_price, review_date, review_timestamp
FROM clean""")

# z-scores of the product summary features (population standard deviation).
PRODUCT_FEATURE_SCORES_SQL = ("WITH " + CLEAN_REVIEWS_CTE + """,
s AS (
  SELECT product_name, avg(rating) AS avg_rating, count(*) AS review_count,
         avg(product_price) AS avg_price
  FROM keyed WHERE product_brand IS NOT NULL AND product_price IS NOT NULL
  GROUP BY product_name),
st AS (SELECT avg(avg_rating) AS mr, stddev_pop(avg_rating) AS sr, avg(review_count) AS mc,
              stddev_pop(review_count) AS sc, avg(avg_price) AS mp, stddev_pop(avg_price) AS sp
       FROM s)
SELECT product_name,
       CASE WHEN sr > 0 THEN (avg_rating - mr) / sr ELSE 0 END AS z_rating,
       CASE WHEN sc > 0 THEN (review_count - mc) / sc ELSE 0 END AS z_count,
       CASE WHEN sp > 0 THEN (avg_price - mp) / sp ELSE 0 END AS z_price
FROM s, st""")

# The reports as SQL over the warehouse tables fact_reviews, dim_product, dim_user and
# dim_date (run them with sources.catalog.query_catalog).
WAREHOUSE_REPORT_SCHEMA = (
    "report STRING, rating INT, product_name STRING, review_date DATE, user_name STRING, user_city STRING, "
    "user_state STRING, review_count BIGINT, avg_rating DOUBLE, avg_price DOUBLE")
WAREHOUSE_REPORTS = {
    "rating_distribution": """
        SELECT f.rating, count(*) AS review_count, avg(p.product_price) AS avg_price
        FROM fact_reviews f JOIN dim_product p ON f.product_id = p.product_id
        GROUP BY f.rating""",
    "product_summary": """
        SELECT p.product_name, avg(f.rating) AS avg_rating, count(*) AS review_count,
               avg(p.product_price) AS avg_price
        FROM fact_reviews f JOIN dim_product p ON f.product_id = p.product_id
        GROUP BY p.product_name""",
    "reviews_over_time": """
        SELECT d.review_date, count(*) AS review_count, avg(f.rating) AS avg_rating
        FROM fact_reviews f JOIN dim_date d ON f.date_id = d.date_id
        GROUP BY d.review_date ORDER BY d.review_date""",
    "top_reviewers": """
        SELECT u.user_name, u.user_city, u.user_state, count(*) AS review_count
        FROM fact_reviews f JOIN dim_user u ON f.user_id = u.user_id
        GROUP BY u.user_name, u.user_city, u.user_state
        ORDER BY review_count DESC, u.user_name, u.user_city, u.user_state LIMIT 20""",
}

# Keyed reviews kept out of a dimension by its non-null rules.
STAR_REJECTS_SQL = ("WITH " + CLEAN_REVIEWS_CTE + """
SELECT * FROM (
  SELECT product_id, product_id AS user_id, product_id AS date_id, review_id, product_name,
         user_name, rating, review_text, user_city, user_state, product_brand, product_price,
         review_date, review_timestamp,
         list_filter([CASE WHEN product_brand IS NULL OR product_price IS NULL
                           THEN 'dim_product' END,
                      CASE WHEN user_name IS NULL OR user_city IS NULL OR user_state IS NULL
                           THEN 'dim_user' END], lambda x: x IS NOT NULL) AS rejected_by
  FROM keyed)
WHERE len(rejected_by) > 0""")
