"""Repeated lines: passages of three or more lines that occur in the corpus before.

Every three consecutive lines of a text form a window, and windows overlap. The earliest
occurrence of a window, by document id and then by line, stays. The lines covered by later
occurrences are removed, however many windows cover them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.storage import with_computed

WINDOW = 3

_CUT = "struct<text:string,removed:array<struct<start:int,end:int>>>"


def line_windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, line, window): a hash for every window, by the number of its first line.
    Lines are compared without the white space around them."""
    lines = F.transform(F.split(F.col(text_col), "\n"), lambda line: F.trim(F.translate(line, "\t\r", "  ")))
    starts = F.sequence(F.lit(0), F.size("lines") - WINDOW)
    hashes = F.transform(starts, lambda at: F.xxhash64(F.slice("lines", at + 1, WINDOW)))
    return (docs.select(F.col(id_col).alias("id"), lines.alias("lines"))
            .filter(F.size("lines") >= WINDOW)
            .select("id", F.posexplode(hashes).alias("line", "window")))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, covered): for each document with repeated passages the numbers of the windows
    whose lines go, as (first, end) line numbers.

    A window that overlaps its own first occurrence only covers the lines behind it."""
    windows = line_windows(docs, id_col, text_col)
    first = (windows.groupBy("window")
             .agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("times"))
             .filter("times > 1").select("window", "first"))
    begin = F.when(F.col("id") == F.col("first.id"), F.greatest("line", F.col("first.line") + WINDOW)).otherwise(F.col("line"))
    return (windows.join(first, "window")
            .filter(F.struct("id", "line") != F.col("first"))
            .groupBy("id").agg(F.collect_set(F.struct(begin.alias("first"), (F.col("line") + WINDOW).alias("end")))
                               .alias("covered")))


def cut_lines(text: str, covered) -> tuple[str, list[tuple[int, int]]]:
    """The text without the covered lines, and what was removed as merged (start, end)
    character offsets in the original text."""
    lines = text.split("\n")
    gone = bytearray(len(lines))
    for run in covered:
        gone[run["first"]:run["end"]] = b"\x01" * (run["end"] - run["first"])
    kept, removed, at = [], [], 0
    for line, out in zip(lines, gone):
        end = min(at + len(line) + 1, len(text))
        if not out:
            kept.append(line)
        elif removed and removed[-1][1] == at:
            removed[-1] = (removed[-1][0], end)
        else:
            removed.append((at, end))
        at = end
    return "\n".join(kept), removed


def _cut(text: str | None, covered) -> tuple[str, list[tuple[int, int]]] | None:
    return cut_lines(text, covered) if text and covered else None


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        into: str = "removed") -> DataFrame:
    """``docs`` with repeated passages cut out of the text, and one more column: the
    removed parts as (start, end) offsets into the original text.

    Texts of fewer than three lines, empty texts and nulls stay as they are. Rows that
    repeat an id are one document whose lines are compared with each other. Rows without an
    id stay as they are. An existing column named like ``into`` is replaced."""
    named = docs.filter(F.col(id_col).isNotNull())
    covered = repeated_lines(named, id_col, text_col).toDF("__id", "__covered")
    joined = docs.join(covered, F.col(id_col) == F.col("__id"), "left").drop("__id")
    return (with_computed(joined, "__cut", _CUT, _cut, text_col, "__covered")
            .withColumn(text_col, F.when(F.col("__cut").isNull(), F.col(text_col)).otherwise(F.col("__cut.text")))
            .withColumn(into, F.coalesce("__cut.removed", F.array().cast("array<struct<start:int,end:int>>")))
            .drop("__covered", "__cut"))
