"""Imposing declared column types and non-null rules on a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def breaks_non_null(schema: StructType) -> Column:
    """True for rows with a NULL in a column the schema declares non-nullable."""
    cond = F.lit(False)
    for field in schema.fields:
        if not field.nullable:
            cond = cond | F.col(field.name).isNull()
    return cond


def conform_schema(df: DataFrame, schema: StructType, table: str = "table",
                   on_null: str = "fail") -> DataFrame:
    """Select the schema's columns cast to their declared types.

    ``on_null='fail'`` fails the job on a NULL in a non-nullable column, naming
    the table and column, instead of writing the row. ``on_null='drop'`` keeps
    such rows out of the result; use ``breaks_non_null`` to route them to a
    rejects table."""
    if on_null not in ("fail", "drop"):
        raise ValueError(f"on_null must be 'fail' or 'drop', not {on_null!r}")
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if on_null == "drop":
        return typed.filter(~breaks_non_null(schema))
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if not field.nullable:
            c = F.when(c.isNull(), F.raise_error(
                F.lit(f"NULL in non-nullable column {table}.{field.name}"))
            ).otherwise(c).cast(field.dataType)
        cols.append(c.alias(field.name))
    return typed.select(*cols)
