"""The review warehouse that is kept up to date load by load.

Under its folder are ``landing`` (the loaded rows as headed CSV, one folder for each load),
``reviews`` (the first copy of every review), the four star tables, and ``state`` (the mark up
to which reviews are loaded). A load that was interrupted is taken up again by the next call:
its range is stored before anything is written, and finished parts are not written twice."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.parsing import parse_iso_timestamp
from retailflow.plans import loads, reviews, warehouse
from retailflow.session import PINNED_CLOCK, fresh_folder, run_concurrently
from retailflow.sources.changes import ChangeTable
from retailflow.sources.files import append_csv, read_csv_raw
from retailflow.sources.fs import completed_attempt, new_attempt
from retailflow.sources.tables import read_table

FIRST_MARK = datetime(2025, 1, 1, tzinfo=timezone.utc)


def refresh_warehouse(spark: SparkSession, source: DataFrame, out: str, until: datetime | None = None,
                      now: datetime | None = PINNED_CLOCK) -> None:
    """Bring the warehouse in ``out`` up to the raw reviews in ``source``, or to those with a
    timestamp of at most ``until``.

    Only rows after the stored mark are read. Rows without a timestamp belong to the first load."""
    store = loads.MarkStore(spark, f"{out}/state")
    mark, pending = store.read()
    at = parse_iso_timestamp("review_timestamp")
    newer = source if mark == loads.EPOCH else source.filter(at > F.lit(mark))
    upper = pending or until
    if upper is None:
        if mark != loads.EPOCH:
            # The source is searched once: its few newer rows are read again for their last timestamp.
            folder = fresh_folder(spark, "newer_reviews")
            newer.select(*reviews.RAW_REVIEW_COLUMNS).write.parquet(folder)
            newer = spark.read.parquet(folder)
        upper = newer.agg(F.max(at)).first()[0]
    if mark != loads.EPOCH and (upper is None or _utc(upper) <= mark):
        return
    upper = _utc(upper or loads.EPOCH)
    store.write(mark, upper)
    load = loads.range_folder("", mark, upper).rsplit("=", 1)[1]

    landing = f"{out}/landing/load={load}"
    landed = completed_attempt(spark, landing)
    if landed is None:
        landed = new_attempt(landing)
        append_csv(newer.filter((at <= F.lit(upper)) | at.isNull()).select(*reviews.RAW_REVIEW_COLUMNS), landed)
    copies = ChangeTable(spark, f"{out}/reviews", warehouse.KEY)
    batch = reviews.parse_reviews(read_csv_raw(spark, landed))
    stored = copies.read(before=load)
    changed = copies.write(load, warehouse.changed_copies(stored, batch))
    run_concurrently(*[lambda name=name, key=key, rows=rows: ChangeTable(spark, f"{out}/{name}", key).write(load, rows)
                       for name, (key, rows) in warehouse.star_changes(changed, now, stored is None).items()])
    store.write(upper)


def _utc(at: datetime) -> datetime:
    return at.astimezone(timezone.utc)


def stored_reviews(spark: SparkSession, out: str, now: datetime | None = PINNED_CLOCK) -> DataFrame:
    """The cleaned reviews that the warehouse in ``out`` holds, with their keys. Like a full
    rebuild, fails on a review whose user has no name, city or state."""
    copies = ChangeTable(spark, f"{out}/reviews", warehouse.KEY).read()
    return reviews.require_users(warehouse.visible_reviews(copies, now))


def read_warehouse_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The current rows of one star table of the warehouse in ``out``."""
    key = {"fact_reviews": "product_id", "dim_product": "product_id", "dim_user": "user_id", "dim_date": "date_id"}[name]
    return ChangeTable(spark, f"{out}/{name}", key).read()


def review_warehouse_refresh(spark: SparkSession, root: str, mark: datetime = FIRST_MARK,
                             now: datetime | None = PINNED_CLOCK, out: str | None = None) -> DataFrame:
    """Build the warehouse from the reviews up to ``mark``, update it with the later ones and
    return its reviews."""
    out = (out or fresh_folder(spark, "review_warehouse")).rstrip("/")
    source = read_table(spark, root, "reviews")
    refresh_warehouse(spark, source, out, mark, now)
    refresh_warehouse(spark, source, out, None, now)
    return stored_reviews(spark, out, now)
