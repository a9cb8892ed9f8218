"""File readers and writers: CSV, Parquet and JSON.

CSV is the interchange format of the review uploads, so readers and writers
here keep text exact: no trimming, and an empty string stays distinct from NULL
(NULL is written as ``\\N``, as database dumps do, and the empty string as a
quoted ``""``). A text that is ``\\N`` itself, or that with more backslashes before
it, is written with one more backslash, which readers take off again. Timestamps are
written with microseconds.

Quoted texts may hold line breaks, so a CSV file is read whole by one task. For big
files without such texts, ``multi_line=False`` lets Spark split them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from retailflow.sources.fs import latest_version, new_version

_EXACT_TEXT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
}
# Writers quote an empty string as "" so readers can tell it from NULL.
_WRITE_TEXT = {**_EXACT_TEXT, "emptyValue": '""'}


def _replace_in_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({name: F.regexp_replace(F.col(f"`{name}`"), pattern, replacement)
                           for name in texts}) if texts else df


def _for_csv(df: DataFrame) -> DataFrame:
    return _replace_in_text(df, r"^(\\+N)\z", r"\\$1")


def _read_csv(spark: SparkSession, path: str, multi_line: bool,
              schema: StructType | str | None = None, infer: bool = False) -> DataFrame:
    reader = spark.read.options(**_EXACT_TEXT).option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return _replace_in_text(reader.csv(path, header=True, inferSchema=infer),
                            r"^\\(\\+N)\z", "$1")


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str,
                   multi_line: bool = True) -> DataFrame:
    """A headed CSV file or folder read with a declared schema (no inference scan)."""
    return _read_csv(spark, path, multi_line, schema)


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A headed CSV file, folder or glob with column types inferred from the data.

    Inference costs one extra pass over the input; prefer a declared schema."""
    return _read_csv(spark, path, multi_line, infer=True)


def read_csv_raw(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A headed CSV with every column read as text."""
    return _read_csv(spark, path, multi_line)


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV into a new folder."""
    _for_csv(df).write.mode("errorifexists").options(**_WRITE_TEXT).csv(path, header=True)


def replace_csv(df: DataFrame, out: str) -> str:
    """Replace the CSV content of ``out``: write a new version and return its path.

    Earlier versions are kept, not deleted; ``latest_version`` finds the current one."""
    path = new_version(out)
    write_csv(df, path)
    return path


def append_csv(df: DataFrame, path: str) -> None:
    """Add headed CSV part files to a folder."""
    _for_csv(df).write.mode("append").options(**_WRITE_TEXT).csv(path, header=True)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    """Write Parquet into a new folder (or append with ``mode='append'``)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_parquet(df: DataFrame, out: str) -> str:
    """Replace the Parquet content of ``out``: write a new version and return its path."""
    path = new_version(out)
    write_parquet(df, path)
    return path


def read_latest_parquet(spark: SparkSession, out: str) -> DataFrame:
    """The current (newest complete) version of a replaced Parquet folder."""
    path = latest_version(spark, out)
    if path is None:
        raise FileNotFoundError(f"no complete version under {out}")
    return spark.read.parquet(path)


def read_star(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Read the fact and dimension tables of the review star from Parquet folders."""
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def write_json(df: DataFrame, path: str) -> None:
    """One JSON record per row into a new folder; timestamps keep microseconds."""
    (df.write.mode("errorifexists")
       .option("timestampFormat", _EXACT_TEXT["timestampFormat"])
       .option("ignoreNullFields", "false")
       .json(path))


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read.option("timestampFormat", _EXACT_TEXT["timestampFormat"])
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


PRODUCER_RUN_SCHEMA = ("run_id STRING, producer_timestamps ARRAY<STRING>, ratings ARRAY<STRING>, "
                       "message_sizes ARRAY<STRING>")
CONSUMER_RUN_SCHEMA = "run_id STRING, consumer_timestamps ARRAY<STRING>, time_lags ARRAY<STRING>"


def read_metrics_json(spark: SparkSession, path: str, schema: str = PRODUCER_RUN_SCHEMA) -> DataFrame:
    """Run metric documents (parallel lists of text per run) from JSON files, one
    document per line or per file."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)
