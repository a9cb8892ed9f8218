"""Data-quality checks on the raw review upload (every column text).

Each check returns its findings as rows, not printed lines, so they can be
stored, counted or joined back. Row-level checks build an array of findings
per row and explode it: one scan, no shuffle. Only the uniqueness check
groups, and it pre-aggregates per id map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.parsing import (ISO_DATE, ISO_TIMESTAMP, parse_decimal_double,
                                          parse_iso_date, parse_iso_timestamp,
                                          parse_signed_bigint, parse_signed_int, trim_spaces)
from retailflow.plans.reviews import RAW_REVIEW_COLUMNS

QUALITY_CHECKS = ("completeness", "types", "uniqueness", "ranges", "date_format")

# Valid ranges of the numeric review fields (inclusive).
RATING_RANGE = (1, 5)
PRICE_RANGE = (20, 500)


def _type_failures() -> list[tuple[str, Column]]:
    """(column, fails) for each typed column; surrounding spaces are allowed."""
    return [
        ("review_id", parse_signed_bigint(trim_spaces("review_id")).isNull()),
        ("rating", parse_signed_int(trim_spaces("rating")).isNull()),
        ("product_price", parse_decimal_double(trim_spaces("product_price")).isNull()),
        ("review_date", parse_iso_date(trim_spaces("review_date")).isNull()),
        ("review_timestamp", parse_iso_timestamp(trim_spaces("review_timestamp")).isNull()),
    ]


def _range_failures() -> list[tuple[str, str, Column]]:
    """(rule, column, broken) for each range rule; unparseable values are left to check_types."""
    rating = parse_signed_int(trim_spaces("rating"))
    price = parse_decimal_double(trim_spaces("product_price"))
    return [
        ("rating", "rating", F.coalesce(~rating.between(*RATING_RANGE), F.lit(False))),
        ("price", "product_price", F.coalesce(~price.between(*PRICE_RANGE), F.lit(False))),
    ]


def _format_failures() -> list[tuple[str, Column]]:
    """(column, fails) for ISO 8601 dates and timestamps, checked exactly (no trimming)."""
    date = F.col("review_date")
    ts = F.col("review_timestamp")
    return [
        ("review_date", ~F.coalesce(date.rlike(ISO_DATE) & parse_iso_date(date).isNotNull(),
                                    F.lit(False))),
        ("review_timestamp", ~F.coalesce(ts.rlike(ISO_TIMESTAMP)
                                         & parse_iso_timestamp(ts).isNotNull(), F.lit(False))),
    ]


def _findings_array(entries: list[tuple[str, str, Column]], label: str) -> Column:
    structs = [F.struct(F.lit(name).alias(label), F.col(col).alias("value"), bad.alias("bad"))
               for name, col, bad in entries]
    return F.filter(F.array(*structs), lambda x: x["bad"])


def _explode_findings(raw: DataFrame, findings: Column, label: str) -> DataFrame:
    return (raw.select("review_id", F.explode(findings).alias("f"))
               .select("review_id", F.col(f"f.{label}").alias(label), F.col("f.value").alias("value")))


def _missing_any(cols) -> Column:
    return F.exists(F.array(*[F.col(c) for c in cols]), lambda x: x.isNull() | (x == F.lit("")))


def check_completeness(raw: DataFrame) -> DataFrame:
    """Rows with any NULL or empty field (a field of spaces is not missing)."""
    return raw.filter(_missing_any(RAW_REVIEW_COLUMNS))


def _types_array() -> Column:
    return _findings_array([(c, c, bad) for c, bad in _type_failures()], "column")


def check_types(raw: DataFrame) -> DataFrame:
    """One finding (review_id, column, value) per value that does not parse as its type."""
    return _explode_findings(raw, _types_array(), "column")


def check_uniqueness(raw: DataFrame, key: str = "review_id") -> DataFrame:
    """Ids occurring more than once, with the number of occurrences after the first."""
    return (raw.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
               .filter(F.col("__n") > 1)
               .select(key, (F.col("__n") - 1).alias("extra_occurrences")))


def _ranges_array() -> Column:
    return _findings_array(_range_failures(), "rule")


def check_ranges(raw: DataFrame) -> DataFrame:
    """One finding (review_id, rule, value) per broken range rule."""
    return _explode_findings(raw, _ranges_array(), "rule")


def _formats_array() -> Column:
    return _findings_array([(c, c, bad) for c, bad in _format_failures()], "column")


def check_date_format(raw: DataFrame) -> DataFrame:
    """One finding (review_id, column, value) per date or timestamp not in ISO 8601 form."""
    return _explode_findings(raw, _formats_array(), "column")


def _rating_sum_count():
    text = trim_spaces("rating")
    r = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("decimal(38,0)"))
    return F.sum(r).alias("__s"), F.count(r).alias("__c")


def _rounded_mean(s: Column, c: Column) -> Column:
    # Mean rounded half up (away from zero) to two decimals in exact integer arithmetic.
    hundredths = F.expr("(200 * abs(__s) + __c) div (2 * __c)")
    return F.when(c > 0, (F.signum(s) * hundredths / F.lit(100)).cast("double"))


def mean_rating(raw: DataFrame) -> DataFrame:
    """Mean of every rating that is an optional sign and digits, to two decimals."""
    s, c = _rating_sum_count()
    return raw.agg(s, c).select(_rounded_mean(F.col("__s"), F.col("__c")).alias("mean_rating"))


def quality_report(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Findings per check (always five rows) and the mean rating.

    The four row-level checks and the mean come from one aggregation over the
    upload; uniqueness adds one grouped pass."""
    s, c = _rating_sum_count()
    row_level = raw.agg(
        F.count_if(_missing_any(RAW_REVIEW_COLUMNS)).alias("completeness"),
        F.sum(F.size(_types_array())).cast("bigint").alias("types"),
        F.sum(F.size(_ranges_array())).cast("bigint").alias("ranges"),
        F.sum(F.size(_formats_array())).cast("bigint").alias("date_format"),
        s, c)
    unique = check_uniqueness(raw).agg(F.count(F.lit(1)).alias("uniqueness"))
    counts = [F.struct(F.lit(name).alias("check"),
                       F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("findings"))
              for name in ("completeness", "types", "ranges", "date_format")]
    report = row_level.select(F.inline(F.array(*counts))).unionByName(
        unique.select(F.lit("uniqueness").alias("check"), F.col("uniqueness").alias("findings")))
    mean = row_level.select(_rounded_mean(F.col("__s"), F.col("__c")).alias("mean_rating"))
    return report, mean


def sample_rows(raw: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for the same seed.

    Rows are ranked by a seeded hash of all their columns (ties by the columns
    themselves) and the first n kept; each task keeps only its own first n."""
    cols = [F.col(c) for c in raw.columns]
    return (raw.orderBy(F.xxhash64(F.lit(seed), *cols), *[c.asc_nulls_first() for c in cols])
               .limit(n))


# SQL stating the expected result (DuckDB) over the raw `reviews` table.
_SQL_TYPE_FAILS = r"""
  (SELECT review_id, 'review_id' AS "column", review_id AS value,
          NOT coalesce(regexp_full_match(trim(review_id, ' '), '[+-]?[0-9]+')
                       AND TRY_CAST(trim(review_id, ' ') AS BIGINT) IS NOT NULL, false) AS bad
   FROM reviews
   UNION ALL
   SELECT review_id, 'rating', rating,
          NOT coalesce(regexp_full_match(trim(rating, ' '), '[+-]?[0-9]+')
                       AND TRY_CAST(trim(rating, ' ') AS INTEGER) IS NOT NULL, false) FROM reviews
   UNION ALL
   SELECT review_id, 'product_price', product_price,
          NOT coalesce(regexp_full_match(trim(product_price, ' '),
                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) FROM reviews
   UNION ALL
   SELECT review_id, 'review_date', review_date,
          NOT coalesce(regexp_full_match(trim(review_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND TRY_CAST(trim(review_date, ' ') AS DATE) IS NOT NULL, false) FROM reviews
   UNION ALL
   SELECT review_id, 'review_timestamp', review_timestamp,
          NOT coalesce(regexp_full_match(trim(review_timestamp, ' '),
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?)?')
               AND TRY_CAST(replace(rtrim(trim(review_timestamp, ' '), 'Z'), 'T', ' ')
                            AS TIMESTAMP) IS NOT NULL, false) FROM reviews)"""

_SQL_RANGE_FAILS = r"""
  (SELECT review_id, 'rating' AS rule, rating AS value,
          coalesce(NOT (CASE WHEN regexp_full_match(trim(rating, ' '), '[+-]?[0-9]+')
                             THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END BETWEEN 1 AND 5),
                   false) AS bad
   FROM reviews
   UNION ALL
   SELECT review_id, 'price', product_price,
          coalesce(NOT (CASE WHEN regexp_full_match(trim(product_price, ' '),
                                  '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                             THEN TRY_CAST(trim(product_price, ' ') AS DOUBLE) END
                        BETWEEN 20 AND 500), false)
   FROM reviews)"""

_SQL_FORMAT_FAILS = r"""
  (SELECT review_id, 'review_date' AS "column", review_date AS value,
          NOT coalesce(regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND TRY_CAST(review_date AS DATE) IS NOT NULL, false) AS bad
   FROM reviews
   UNION ALL
   SELECT review_id, 'review_timestamp', review_timestamp,
          NOT coalesce(regexp_full_match(review_timestamp,
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?)?')
               AND TRY_CAST(replace(rtrim(review_timestamp, 'Z'), 'T', ' ') AS TIMESTAMP)
                   IS NOT NULL, false)
   FROM reviews)"""

_SQL_MISSING = " OR ".join(f"{c} IS NULL OR {c} = ''" for c in RAW_REVIEW_COLUMNS)

CHECK_COMPLETENESS_SQL = f"SELECT * FROM reviews WHERE {_SQL_MISSING}"

CHECK_TYPES_SQL = f'SELECT review_id, "column", value FROM {_SQL_TYPE_FAILS} WHERE bad'

CHECK_UNIQUENESS_SQL = """
SELECT review_id, count(*) - 1 AS extra_occurrences FROM reviews
GROUP BY review_id HAVING count(*) > 1"""

CHECK_RANGES_SQL = f"SELECT review_id, rule, value FROM {_SQL_RANGE_FAILS} WHERE bad"

CHECK_DATE_FORMAT_SQL = f'SELECT review_id, "column", value FROM {_SQL_FORMAT_FAILS} WHERE bad'

MEAN_RATING_SQL = r"""
WITH r AS (
  SELECT CASE WHEN regexp_full_match(trim(rating, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(rating, ' ') AS HUGEINT) END AS r FROM reviews),
a AS (SELECT sum(r) AS s, count(r) AS c FROM r)
SELECT CASE WHEN c > 0 THEN CAST(sign(s) * ((200 * abs(s) + c) // (2 * c)) AS DOUBLE) / 100 END
       AS mean_rating
FROM a"""

REVIEW_QUALITY_REPORT_SQL = f"""
SELECT 'completeness' AS "check", (SELECT count(*) FROM ({CHECK_COMPLETENESS_SQL})) AS findings
UNION ALL SELECT 'types', (SELECT count(*) FROM ({CHECK_TYPES_SQL}))
UNION ALL SELECT 'uniqueness', (SELECT count(*) FROM ({CHECK_UNIQUENESS_SQL}))
UNION ALL SELECT 'ranges', (SELECT count(*) FROM ({CHECK_RANGES_SQL}))
UNION ALL SELECT 'date_format', (SELECT count(*) FROM ({CHECK_DATE_FORMAT_SQL}))"""
