"""Load jobs: full and incremental loads to a landing area, bronze landing, CSV uploads.

The source is any DataFrame of the raw review table (by default the ``reviews``
table under ``root``; ``sources.jdbc.read_jdbc`` gives the same from a database).
Outputs go under ``out`` (a fresh folder under the checkpoint root when not given):
``landing/`` for loaded rows and ``state/`` for the high-water mark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from retailflow.functions.parsing import parse_iso_timestamp
from retailflow.plans import loads as plan
from retailflow.session import fresh_folder
from retailflow.sources.files import read_csv_inferred, replace_parquet, write_parquet
from retailflow.sources.jdbc import TableSink
from retailflow.sources.tables import read_table


def _source(spark: SparkSession, root: str, source: DataFrame | None) -> DataFrame:
    return source if source is not None else read_table(spark, root, "reviews")


def review_full_load(spark: SparkSession, root: str, out: str | None = None,
                     source: DataFrame | None = None) -> DataFrame:
    """Snapshot the source whole, type its date and timestamp, replace the landing
    area with a new version and set the mark to the largest timestamp."""
    out = (out or fresh_folder(spark, "review_loads")).rstrip("/")
    rows = plan.normalize_temporal(_source(spark, root, source))
    landed = spark.read.parquet(replace_parquet(rows, f"{out}/landing/full"))
    plan.advance_high_water(landed, plan.MarkStore(spark, f"{out}/state"))
    return landed


def review_incremental_load(spark: SparkSession, root: str, out: str | None = None,
                            source: DataFrame | None = None) -> DataFrame:
    """Append rows newer than the stored mark to the landing area and advance the mark."""
    out = (out or fresh_folder(spark, "review_loads")).rstrip("/")
    rows = plan.normalize_temporal(_source(spark, root, source))
    return plan.load_increment(rows, f"{out}/landing/increments",
                               plan.MarkStore(spark, f"{out}/state"), "review_timestamp")


def review_backfill(spark: SparkSession, root: str, out: str,
                    source: DataFrame | None = None) -> DataFrame:
    """Append the reviews that the incremental loads into ``out`` missed, and return them: those
    without a timestamp, and those that came after newer ones were loaded.

    What to append follows from the landing area itself, and an interrupted append counts as
    none, so running the job again appends no row twice."""
    out = out.rstrip("/")
    rows = plan.normalize_temporal(_source(spark, root, source))
    missed = plan.missed_rows(rows, plan.landed_rows(spark, f"{out}/landing"), plan.read_high_water(spark, f"{out}/state"))
    return spark.read.parquet(replace_parquet(missed, f"{out}/landing/backfills"))


def review_bronze_ingest(spark: SparkSession, root: str, run_id: str | None = None,
                         out: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Land the source unchanged as Parquet under ``out/bronze``, one folder per run id.

    A run never writes into another run's folder; a failed write raises."""
    out = (out or fresh_folder(spark, "bronze")).rstrip("/")
    run_id = run_id or uuid.uuid4().hex
    path = f"{out}/bronze/reviews_run={run_id}"
    write_parquet(_source(spark, root, source), path)
    return spark.read.parquet(path)


def review_incremental_bronze(spark: SparkSession, root: str, out: str | None = None,
                              source: DataFrame | None = None) -> DataFrame:
    """Land only rows newer than the stored mark, unchanged, as Parquet under
    ``out/bronze`` in a folder named after the loaded range, then advance the mark."""
    out = (out or fresh_folder(spark, "bronze")).rstrip("/")
    raw = _source(spark, root, source)
    with_ts = raw.withColumn("__ts", parse_iso_timestamp("review_timestamp"))
    return plan.load_increment(with_ts, f"{out}/bronze/reviews_increments",
                               plan.MarkStore(spark, f"{out}/state"), "__ts",
                               shape=lambda df: df.drop("__ts"))


def csv_to_table(spark: SparkSession, csv_path: str, sink: TableSink,
                 table: str = "reviews", multi_line: bool = True) -> DataFrame:
    """Bulk-load a headed CSV upload into a table, replacing it; column types are
    inferred from the file (one extra pass). Without line breaks in its texts, a large
    file is read by many tasks with ``multi_line=False``."""
    sink.write(read_csv_inferred(spark, csv_path, multi_line), table)
    return sink.read(spark, table)
