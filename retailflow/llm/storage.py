"""Intermediate tables of the text jobs, kept in the cluster's shared checkpoint folder,
and the small portions in which workers take texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from retailflow.session import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back, so that later
    steps start from files that every executor can reach."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def portions(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of few rows: what a worker makes of long texts is then sent on
    before it adds up."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def with_computed(df: DataFrame, name: str, kind: str, function: Callable, *inputs: str) -> DataFrame:
    """``df`` with one more column of the type ``kind``, which a Python function makes from
    the ``inputs`` of each row. All columns of ``df`` pass through the workers, so select
    what is needed first. A column called ``name`` is replaced."""
    rest, made = df.drop(name), DataType.fromDDL(kind)
    arrow = to_arrow_type(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            rows = zip(*(batch[column].to_pylist() for column in inputs))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([function(*row) for row in rows], arrow)], [*batch.schema.names, name])
    return rest.mapInArrow(run, StructType([*rest.schema, StructField(name, made)]))
