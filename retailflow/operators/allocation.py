"""Allocating stock to requests in arrival order, one item at a time, in parallel.

A line is accepted when the item's remaining stock covers it, and an accepted
line subtracts its quantity. Each decision depends on every earlier one for
the same item (a rejected line uses no stock, so a later smaller line can still
fit), which no window frame expresses, and one item may have a third of all
lines. So an item's lines are cut into chunks of consecutive arrivals (range
partitions on item and arrival order) and each chunk is summarised, in
parallel, as a function of the stock it starts with:

* when the start covers every prefix of the chunk's demand (``start >= M``),
  every line is accepted and the chunk ends at ``start - T``;
* for a small start (below the table size, normally one more than the
  largest request), the end stock is looked up in a table computed by running
  all those starts through the chunk at once;
* a start in between is rare (it happens where stock runs out); that chunk is
  folded directly once its start is known, and the walk goes on.

Walking an item's chunk summaries in order gives every chunk's start stock;
then all chunks are folded in parallel from their starts. No task holds more
than one chunk, or one item's chunk summaries (bounded by the number of
chunks, not by the number of lines). Items with few lines skip all this: they
are folded in a single streaming pass, many items per task.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, StructField,
                               StructType)

from retailflow.operators.numbering import range_materialize
from retailflow.session import checkpoint_root, fresh_folder, shuffle_partitions

# The per-chunk functions run in Python workers; shipping this module by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECISION_FIELDS = [StructField("accepted", BooleanType()), StructField("remaining", IntegerType())]
# About this many lines per chunk at most; a chunk is folded whole in one task.
CHUNK_ROWS = 1_000_000
# Largest lookup table of small start stocks kept per chunk.
TABLE_LIMIT = 1024


def _known(v) -> bool:
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def fold_lines(quantities: list, start: int) -> tuple[list[bool], list[int], int]:
    """Decide lines in order from ``start`` stock: (accepted, stock after each, end stock)."""
    remaining = start
    accepted, after = [], []
    for q in quantities:
        ok = _known(q) and remaining >= q
        if ok:
            remaining -= int(q)
        accepted.append(ok)
        after.append(remaining)
    return accepted, after, remaining


def summarize_chunk(quantities: list, table_size: int) -> tuple[int, int, list[int]]:
    """(M, T, table): a start of at least M accepts every line and ends at start - T;
    table[s] is the end stock for each start s below ``table_size``."""
    qs = np.array([int(q) for q in quantities if _known(q)], dtype=np.int64)
    total = int(qs.sum()) if qs.size else 0
    prefix_max = int(max(0, np.cumsum(qs).max())) if qs.size else 0
    states = np.arange(table_size, dtype=np.int64)
    for q in qs:
        states = np.where(states >= q, states - q, states)
    return prefix_max, total, states.tolist()


def _walker(key: str):
    """Per item: walk its chunk summaries in order from the opening stock."""
    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__part")
        rows = []
        r = int(pdf["__stock"].iloc[0])
        for part, m, t, table, start, end in zip(pdf["__part"], pdf["__m"], pdf["__t"],
                                                 pdf["__table"], pdf["__start"], pdf["__end"]):
            if _known(end):
                r = int(end)
                rows.append((int(part), int(start), r))
            elif r >= m:
                rows.append((int(part), r, r - int(t)))
                r -= int(t)
            elif 0 <= r < len(table):
                rows.append((int(part), r, int(table[r])))
                r = int(table[r])
            else:
                rows.append((int(part), r, None))
                break
        return pd.DataFrame({key: [pdf[key].iloc[0]] * len(rows),
                             "__part": [p for p, _, _ in rows],
                             "__start": [s for _, s, _ in rows],
                             "__end": pd.array([e for _, _, e in rows], dtype="Int64")})
    return walk


def _ender(key: str, qty: str):
    """Fold one chunk from its start stock and report its end stock."""
    def end(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__local")
        start = int(pdf["__start"].iloc[0])
        _, _, last = fold_lines(pdf[qty].tolist(), start)
        return pd.DataFrame({key: [pdf[key].iloc[0]], "__part": [int(pdf["__part"].iloc[0])],
                             "__start": [start], "__end": [last]})
    return end


def allocate_in_order(lines: DataFrame, key: str, order: str, qty: str, stock: str,
                      chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Decide each line in ``order`` per ``key`` against the running stock.

    ``stock`` holds the key's opening stock on every line (NULL when unknown).
    A line is accepted when the stock is known, its quantity is not NULL and
    the remaining stock covers it; acceptance subtracts the quantity as written
    (zero or negative included). Adds ``accepted`` and ``remaining`` (stock after
    the decision, NULL when unknown) and drops ``stock``.

    Keys with more than ``chunk_rows`` lines (at most n / chunk_rows of them, so
    their list is small) are decided in chunks; all others are folded in one
    streaming pass, one task per group of keys."""
    spark = lines.sparkSession
    passthrough = [c for c in lines.columns if c != stock]
    unknown = (lines.filter(F.col(stock).isNull())
                    .select(*passthrough, F.lit(False).alias("accepted"),
                            F.lit(None).cast("int").alias("remaining")))
    known = lines.filter(F.col(stock).isNotNull())
    hot = (known.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
                .filter(F.col("__n") > chunk_rows).select(key))
    hot_keys = hot.collect()
    if not hot_keys:
        return _fold_streaming(known, key, order, qty, stock).unionByName(unknown)
    hot_df = F.broadcast(spark.createDataFrame(hot_keys, hot.schema))
    cold = _fold_streaming(known.join(hot_df, key, "left_anti"), key, order, qty, stock)
    warm = _fold_chunked(known.join(hot_df, key, "left_semi"), key, order, qty, stock,
                         chunk_rows)
    return cold.unionByName(warm).unionByName(unknown)


def _fold_streaming(lines: DataFrame, key: str, order: str, qty: str,
                    stock: str) -> DataFrame:
    """Hash-partition by key, sort by (key, order) and fold each partition's runs of
    keys in one pass, carrying the stock across Arrow batches."""
    passthrough = [c for c in lines.columns if c != stock]
    out_schema = StructType([f for f in lines.schema.fields if f.name != stock]
                            + DECISION_FIELDS)

    def fold(batches):
        current, remaining = object(), None
        for pdf in batches:
            keys = pdf[key].tolist()
            wanted = pdf[qty].tolist()
            opening = pdf[stock].tolist()
            accepted = [False] * len(keys)
            after = [None] * len(keys)
            for i, k in enumerate(keys):
                if k != current:
                    current, remaining = k, int(opening[i])
                q = wanted[i]
                if _known(q) and remaining >= q:
                    remaining -= int(q)
                    accepted[i] = True
                after[i] = remaining
            out = pdf[passthrough].copy()
            out["accepted"] = accepted
            out["remaining"] = pd.array(after, dtype="Int32")
            yield out

    ordered = (lines.repartition(F.col(key))
                    .sortWithinPartitions(F.col(key).asc(), F.col(order).asc()))
    return ordered.mapInPandas(fold, out_schema)


def _fold_chunked(known: DataFrame, key: str, order: str, qty: str, stock: str,
                  chunk_rows: int) -> DataFrame:
    """Decide the lines of keys with very many lines, chunk by chunk (see module notes)."""
    spark = known.sparkSession
    checkpoint_root(spark)
    passthrough = [c for c in known.columns if c != stock]
    out_schema = StructType([f for f in known.schema.fields if f.name != stock]
                            + DECISION_FIELDS)
    key_type = known.schema[key].dataType
    stats = known.agg(F.count(F.lit(1)).alias("n"),
                      F.max(F.when(F.col(qty) > 0, F.col(qty))).alias("qmax")).first()
    table_size = min(int(stats["qmax"] or 0) + 1, TABLE_LIMIT)
    parts = max(shuffle_partitions(spark), -(-stats["n"] // chunk_rows))
    ranged = range_materialize(known, [F.col(key).asc(), F.col(order).asc()], parts)
    chunk = [key, "__part"]

    # 1. Summarise every chunk as a function of its start stock, stored once.
    summary_schema = StructType([
        StructField(key, key_type), StructField("__part", IntegerType()),
        StructField("__stock", LongType()), StructField("__m", LongType()),
        StructField("__t", LongType()), StructField("__table", ArrayType(LongType()))])

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__local")
        m, t, table = summarize_chunk(pdf[qty].tolist(), table_size)
        return pd.DataFrame({key: [pdf[key].iloc[0]], "__part": [int(pdf["__part"].iloc[0])],
                             "__stock": [int(pdf[stock].iloc[0])], "__m": [m], "__t": [t],
                             "__table": [table]})

    summary_path = fresh_folder(spark, "allocation_summaries")
    ranged.groupBy(*chunk).applyInPandas(summarize, summary_schema).write.parquet(summary_path)
    summaries = spark.read.parquet(summary_path)

    # 2. Walk each item's chunks to find every chunk's start stock; a chunk whose
    #    start falls between its table and its all-accepted bound is folded to find
    #    its end, and the next round walks on from there.
    start_schema = StructType([
        StructField(key, key_type), StructField("__part", IntegerType()),
        StructField("__start", LongType()), StructField("__end", LongType())])
    # Every round resolves at least the first open chunk of each item, so the
    # walk ends after at most as many rounds as an item has stock-out chunks.
    resolved = spark.createDataFrame([], start_schema)
    done = 0
    while True:
        walked = (summaries.join(resolved, chunk, "left")
                  .groupBy(key).applyInPandas(_walker(key), start_schema)
                  .checkpoint(eager=True))
        pending = walked.filter(F.col("__end").isNull())
        if pending.isEmpty():
            resolved = walked
            break
        ends = (ranged.join(pending.select(*chunk, "__start"), chunk)
                .groupBy(*chunk).applyInPandas(_ender(key, qty), start_schema))
        resolved = walked.filter(F.col("__end").isNotNull()).unionByName(ends) \
            .checkpoint(eager=True)
        settled = resolved.count()
        if settled <= done:
            raise RuntimeError("stock allocation walk made no progress")
        done = settled

    # 3. Fold every chunk from its start stock, in parallel.
    def decide(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__local")
        accepted, after, _ = fold_lines(pdf[qty].tolist(), int(pdf["__start"].iloc[0]))
        out = pdf[passthrough].copy()
        out["accepted"] = accepted
        out["remaining"] = pd.array(after, dtype="Int32")
        return out

    return (ranged.join(resolved.select(*chunk, "__start"), chunk)
            .groupBy(*chunk).applyInPandas(decide, out_schema))
