"""Review warehouse jobs over the ``reviews`` source table.

Each job reads the raw upload under ``root``, runs the plan, writes what the
job is meant to write into ``out`` (a fresh folder under the session's
checkpoint root when not given) and returns its result as a DataFrame.
Cleaning fills missing timestamps from ``now``; the pinned default makes
reruns over the same input give the same rows.
"""

from __future__ import annotations

import secrets
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.plans import clustering, generate, recommend
from retailflow.plans import reviews as plan
from retailflow.plans import sharing, terms
from retailflow.sources.catalog import query_catalog
from retailflow.session import PINNED_CLOCK, fresh_folder, run_concurrently
from retailflow.sources.files import replace_parquet, write_parquet
from retailflow.sources.tables import read_table

STAR_TABLES = ("fact_reviews", "dim_product", "dim_user", "dim_date", "reviews_denormalized",
               "star_rejects")


def parsed_reviews(spark: SparkSession, root: str) -> DataFrame:
    return plan.parse_reviews(read_table(spark, root, "reviews"))


def cleaned(spark: SparkSession, root: str, now: datetime | None = PINNED_CLOCK) -> DataFrame:
    return plan.clean_reviews(parsed_reviews(spark, root), now)


def keyed(spark: SparkSession, root: str, now: datetime | None = PINNED_CLOCK) -> DataFrame:
    return plan.assign_surrogate_keys(cleaned(spark, root, now))


def clean_reviews(spark: SparkSession, root: str, now: datetime | None = PINNED_CLOCK,
                  out: str | None = None) -> DataFrame:
    """Clean the raw upload and write the cleaned set to ``out`` as its new current
    version (earlier versions are kept, not deleted)."""
    out = out or fresh_folder(spark, "clean_reviews")
    return spark.read.parquet(replace_parquet(cleaned(spark, root, now), out))


def review_surrogate_keys(spark: SparkSession, root: str,
                          now: datetime | None = PINNED_CLOCK) -> DataFrame:
    return keyed(spark, root, now)


# Cleaned reviews may keep a price or brand that did not parse; the jobs set such rows
# aside from the product dimension (ON_NULL) rather than failing the whole load. A user
# without a name, city or state fails it.
ON_NULL = "drop"


def fact_reviews(spark: SparkSession, root: str, now: datetime | None = PINNED_CLOCK) -> DataFrame:
    return plan.fact_reviews(keyed(spark, root, now))


# Keys from assign_surrogate_keys are unique per row: dimensions skip their
# distinct, the denormalised table reads attributes from the keyed row itself
# (plan.star_rows), and the reports, which only aggregate, read the cleaned rows
# without numbering them at all (plan.report_rows).

def dim_product(spark: SparkSession, root: str, now: datetime | None = PINNED_CLOCK,
                out: str | None = None) -> DataFrame:
    """The product dimension. Reviews without a brand or price are written to the folder
    ``quarantine`` in ``out``."""
    out = (out or fresh_folder(spark, "dim_product")).rstrip("/")
    rows = keyed(spark, root, now)
    write_parquet(plan.star_rejects(rows).filter(F.array_contains("rejected_by", "dim_product")), f"{out}/quarantine")
    return plan.dim_product(rows, ON_NULL, unique_keys=True)


def dim_user(spark: SparkSession, root: str, now: datetime | None = PINNED_CLOCK) -> DataFrame:
    """The user dimension. A cleaned review without a name, city or state fails the job."""
    return plan.dim_user(keyed(spark, root, now), unique_keys=True)


def dim_date(spark: SparkSession, root: str, now: datetime | None = PINNED_CLOCK) -> DataFrame:
    return plan.dim_date(keyed(spark, root, now), ON_NULL, unique_keys=True)


def write_star(keyed_rows: DataFrame, out: str) -> dict[str, str]:
    """Write the fact, the three dimensions, the denormalised table and the rejects
    from one keyed set (its keys computed once)."""
    paths = {name: f"{out.rstrip('/')}/{name}" for name in STAR_TABLES}
    tables = {
        "fact_reviews": plan.fact_reviews(keyed_rows),
        "dim_product": plan.dim_product(keyed_rows, ON_NULL, True),
        "dim_user": plan.dim_user(keyed_rows, unique_keys=True),
        "dim_date": plan.dim_date(keyed_rows, ON_NULL, True),
        "star_rejects": plan.star_rejects(keyed_rows),
        "reviews_denormalized": star_table(keyed_rows),
    }
    run_concurrently(*[lambda n=name, df=df: write_parquet(df, paths[n])
                       for name, df in tables.items()])
    return paths


def star_table(keyed_rows: DataFrame) -> DataFrame:
    """The denormalised review table of keyed rows."""
    return plan.star_rows(keyed_rows).select(*plan.DENORMALIZED_COLUMNS)


def star_rejects(spark: SparkSession, root: str, now: datetime | None = PINNED_CLOCK) -> DataFrame:
    """Keyed reviews kept out of the product or user dimension, with the dimension named."""
    return plan.star_rejects(keyed(spark, root, now))


def build_star_schema(spark: SparkSession, root: str, now: datetime | None = PINNED_CLOCK,
                      out: str | None = None) -> DataFrame:
    """Clean, key once, write the star's five tables and return the denormalised one."""
    out = out or fresh_folder(spark, "star")
    paths = write_star(keyed(spark, root, now), out)
    return spark.read.parquet(paths["reviews_denormalized"])


def rating_distribution(spark: SparkSession, root: str,
                        now: datetime | None = PINNED_CLOCK) -> DataFrame:
    rows = plan.report_rows(cleaned(spark, root, now), ON_NULL)
    return plan.rating_distribution_of(rows.filter("__in_product"))


def product_summary(spark: SparkSession, root: str,
                    now: datetime | None = PINNED_CLOCK) -> DataFrame:
    rows = plan.report_rows(cleaned(spark, root, now), ON_NULL)
    return plan.product_summary_of(rows.filter("__in_product"))


def reviews_over_time(spark: SparkSession, root: str,
                      now: datetime | None = PINNED_CLOCK) -> DataFrame:
    return plan.reviews_over_time_of(plan.report_rows(cleaned(spark, root, now), ON_NULL))


def top_reviewers(spark: SparkSession, root: str, k: int = 20,
                  now: datetime | None = PINNED_CLOCK) -> DataFrame:
    """The ``k`` users with most reviews. Like ``dim_user``, fails on a missing name, city
    or state."""
    users = plan.report_rows(cleaned(spark, root, now)).drop("__in_product")
    return plan.top_reviewers_of(users.filter("__in_user"), k)


def chronological_review_ids(spark: SparkSession, root: str,
                             now: datetime | None = PINNED_CLOCK) -> DataFrame:
    return plan.chronological_ids(cleaned(spark, root, now))


def approx_reviewers_per_product(spark: SparkSession, root: str,
                                 now: datetime | None = PINNED_CLOCK) -> DataFrame:
    return plan.approx_reviewers_per_product(cleaned(spark, root, now))


def shareable_reviews(spark: SparkSession, root: str, k: int = 10, secret: str | None = None,
                      now: datetime | None = PINNED_CLOCK, out: str | None = None) -> DataFrame:
    """Write and return the reviews without names, with places that at least ``k`` reviewers share.

    Exports with the same ``secret`` have the same tokens. Without one the job draws a secret
    that is never stored, so that nobody can link its tokens to people or other exports."""
    out = out or fresh_folder(spark, "shareable_reviews")
    rows = sharing.shareable_reviews(cleaned(spark, root, now), secret or secrets.token_hex(32), k)
    return spark.read.parquet(replace_parquet(rows, out))


def product_review_terms(spark: SparkSession, root: str,
                         now: datetime | None = PINNED_CLOCK) -> DataFrame:
    """The words of each product's reviews, with how typical they are of it."""
    return terms.review_terms(cleaned(spark, root, now))


def recommend_products(spark: SparkSession, root: str, k: int = 10,
                       now: datetime | None = PINNED_CLOCK) -> DataFrame:
    """For every reviewer, products to try next."""
    # Read several times below.
    folder = fresh_folder(spark, "rated_products")
    write_parquet(cleaned(spark, root, now).select(*recommend.REVIEWER, "product_name", "rating"), folder)
    return recommend.recommend_products(spark.read.parquet(folder), k)


def product_feature_scores(spark: SparkSession, root: str,
                           now: datetime | None = PINNED_CLOCK) -> DataFrame:
    return clustering.feature_scores(product_summary(spark, root, now))


def cluster_products(spark: SparkSession, root: str, k: int = 4, seed: int = 42,
                     now: datetime | None = PINNED_CLOCK) -> DataFrame:
    return clustering.cluster_products(product_summary(spark, root, now), k, seed)


def generate_reviews(spark: SparkSession, root: str, seed: int = 0,
                     today=PINNED_CLOCK.date(), n: int | None = None) -> DataFrame:
    """A synthetic review table as large as the real upload (or ``n`` rows), drawing
    products, brands and places from the real ones."""
    raw = read_table(spark, root, "reviews")
    if n is None:
        n = raw.count()
    # Only the listed columns are read, once for each list.
    catalogue = raw.select("product_name", "product_brand").transform(plan.trim_text, ["product_name"]) \
        .transform(plan.require_values, ["product_name", "product_brand"])
    places = raw.select("user_city", "user_state").transform(plan.require_values, ["user_city", "user_state"])
    return generate.generate_reviews(spark, n, catalogue, places, seed, today)


def warehouse_report(spark: SparkSession, star_folder: str, report: str) -> DataFrame:
    """A report run as SQL over the star tables written by ``build_star_schema``."""
    tables = {name: f"{star_folder.rstrip('/')}/{name}" for name in STAR_TABLES[:4]}
    return query_catalog(spark, tables, plan.WAREHOUSE_REPORTS[report])


def warehouse_reports(spark: SparkSession, root: str, now: datetime | None = PINNED_CLOCK,
                      out: str | None = None) -> DataFrame:
    """All four reports as SQL over freshly written star tables, one under another; columns
    that a report lacks are NULL."""
    out = out or fresh_folder(spark, "warehouse_reports")
    build_star_schema(spark, root, now, out)
    rows = spark.createDataFrame([], plan.WAREHOUSE_REPORT_SCHEMA)
    for name in plan.WAREHOUSE_REPORTS:
        report = warehouse_report(spark, out, name).withColumn("report", F.lit(name))
        rows = rows.unionByName(report, allowMissingColumns=True)
    return rows
