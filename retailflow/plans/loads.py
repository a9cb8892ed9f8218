"""Full and incremental loads of the review source with a high-water mark.

The mark is the largest review timestamp loaded so far. It lives in a small
state folder where every change is a new version (never an in-place rewrite),
so a crash leaves the previous state readable.

Incremental loads are safe to retry. Before writing, a run records the upper
bound of its range as *pending*; it then writes the rows in (mark, upper] into
a folder named after that range, and only then advances the mark. A run that
finds a pending bound reuses it, so a retry after a failure between writing
and advancing rewrites nothing twice: a range whose output is complete is not
written again. Rows with a NULL or unparseable timestamp, and late rows at or
below the mark, are never loaded.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.parsing import parse_iso_date, parse_iso_timestamp
from retailflow.sources.fs import (child_folders, completed_attempt, is_complete, latest_version,
                                   new_attempt, new_version, read_text, write_text)

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def normalize_temporal(df: DataFrame, date_col: str = "review_date",
                       ts_col: str = "review_timestamp") -> DataFrame:
    """Typed date and timestamp (NULL when the text is not ISO); other columns unchanged."""
    return df.withColumns({date_col: parse_iso_date(date_col),
                           ts_col: parse_iso_timestamp(ts_col)})


class MarkStore:
    """The load state under ``path``: the last loaded timestamp and a pending upper bound.

    Each change is a new version folder holding a one-line JSON file and a
    ``_SUCCESS`` marker, written through the Hadoop FileSystem API (no Spark job
    for a one-row state); readers take the newest complete version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> tuple[dt.datetime, dt.datetime | None]:
        """(mark, pending); the epoch and no pending bound when state is missing or empty."""
        version = latest_version(self.spark, self.path)
        if version is None:
            return EPOCH, None
        state = json.loads(read_text(self.spark, f"{version}/state.json") or "{}")
        mark, pending = state.get("last_loaded_micros"), state.get("pending_upper_micros")
        return (EPOCH if mark is None else _from_micros(mark),
                None if pending is None else _from_micros(pending))

    def write(self, mark: dt.datetime, pending: dt.datetime | None = None) -> None:
        version = new_version(self.path)
        state = {"last_loaded_micros": _to_micros(mark),
                 "pending_upper_micros": None if pending is None else _to_micros(pending)}
        write_text(self.spark, f"{version}/state.json", json.dumps(state))
        write_text(self.spark, f"{version}/_SUCCESS", "")


def _to_micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.astimezone()
    delta = ts.astimezone(dt.timezone.utc) - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _from_micros(micros: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=micros)


def read_high_water(spark: SparkSession, state: str) -> dt.datetime:
    """The last loaded timestamp in the state folder, or 1970-01-01 00:00:00 if none."""
    return MarkStore(spark, state).read()[0]


def _max_timestamp(df: DataFrame, ts_col: str):
    return df.agg(F.max(ts_col).alias("m")).first()["m"]


def advance_high_water(batch: DataFrame, store: MarkStore, ts_col: str = "review_timestamp"):
    """Store the batch's largest timestamp as the mark; an empty batch changes nothing."""
    top = _max_timestamp(batch, ts_col)
    if top is not None:
        store.write(top)
    return top


def range_folder(landing: str, lower: dt.datetime, upper: dt.datetime) -> str:
    fmt = "%Y%m%dT%H%M%S%f"
    return (f"{landing.rstrip('/')}/range={lower.astimezone(dt.timezone.utc).strftime(fmt)}"
            f"_{upper.astimezone(dt.timezone.utc).strftime(fmt)}")


def load_increment(source: DataFrame, landing: str, store: MarkStore, parsed_ts: str,
                   shape=lambda df: df, fmt: str = "parquet") -> DataFrame:
    """Land the rows whose ``parsed_ts`` is in (mark, upper] and advance the mark.

    ``source`` must carry ``parsed_ts`` (the typed timestamp); ``shape`` turns the
    selected rows into what is written. Returns the rows landed by this range
    (empty when there is nothing new)."""
    spark = source.sparkSession
    mark, pending = store.read()
    newer = source.filter(F.col(parsed_ts) > F.lit(mark).cast("timestamp"))
    upper = pending if pending is not None else _max_timestamp(newer, parsed_ts)
    if upper is None:
        return shape(newer.limit(0))
    if pending is None:
        store.write(mark, upper)
    rows = shape(newer.filter(F.col(parsed_ts) <= F.lit(upper).cast("timestamp")))
    folder = range_folder(landing, mark, upper)
    done = completed_attempt(spark, folder)
    if done is None:
        done = new_attempt(folder)
        rows.write.format(fmt).save(done)
    store.write(upper, None)
    return spark.read.format(fmt).load(done)


def landed_rows(spark: SparkSession, landing: str) -> DataFrame | None:
    """All rows that incremental loads and backfills put under ``landing``; None if there are none."""
    ranges = [completed_attempt(spark, folder) for folder in child_folders(spark, f"{landing}/increments", "range=")]
    fills = [folder for folder in child_folders(spark, f"{landing}/backfills", "version=") if is_complete(spark, folder)]
    paths = [path for path in ranges if path] + fills
    return spark.read.parquet(*paths) if paths else None


def missed_rows(source: DataFrame, landed: DataFrame | None, mark: dt.datetime,
                ts_col: str = "review_timestamp") -> DataFrame:
    """The rows of ``source`` that no load up to ``mark`` brought in, each as often as it is missing.

    Rows after the mark are left to the next incremental load."""
    due = source.filter(F.col(ts_col).isNull() | (F.col(ts_col) <= F.lit(mark).cast("timestamp")))
    return due if landed is None else due.exceptAll(landed.select(*due.columns))


# SQL stating the expected result (DuckDB) over the raw `reviews` table, for a first run (no stored mark).
_SQL_TYPED = r"""
SELECT review_id, product_name, user_name, rating, review_text, user_city, user_state,
       product_brand, product_price,
       CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(review_date AS DATE) END AS review_date,
       CASE WHEN regexp_full_match(review_timestamp,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?)?')
            THEN TRY_CAST(replace(rtrim(review_timestamp, 'Z'), 'T', ' ') AS TIMESTAMP) END
         AS review_timestamp
FROM reviews"""

REVIEW_FULL_LOAD_SQL = _SQL_TYPED

REVIEW_INCREMENTAL_LOAD_SQL = ("SELECT * FROM (" + _SQL_TYPED
                               + ") WHERE review_timestamp > TIMESTAMP '1970-01-01 00:00:00'")

REVIEW_BRONZE_INGEST_SQL = "SELECT * FROM reviews"

REVIEW_INCREMENTAL_BRONZE_SQL = r"""
SELECT * FROM reviews
WHERE CASE WHEN regexp_full_match(review_timestamp,
               '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?)?')
           THEN TRY_CAST(replace(rtrim(review_timestamp, 'Z'), 'T', ' ') AS TIMESTAMP) END
      > TIMESTAMP '1970-01-01 00:00:00'"""
