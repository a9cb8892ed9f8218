"""Repeated passages: sentences and lines that the corpus has already had.

A text is cut into units at line ends and behind sentence ends, since copied passages often
begin in the middle of a line. Units are compared by a digest of their words in lower case.
The earliest occurrence of a unit, by document id and place, stays, and all later ones go.
Only units of fewer than ``MIN_WORDS`` words, which occur everywhere ("Yes.", "Thank you."),
are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.storage import with_computed

MIN_WORDS = 4

_CUT = "struct<text:string,removed:array<struct<start:int,end:int>>>"
_DIGESTS = "array<struct<digest:bigint,units:array<int>>>"
_UNIT = re.compile(r"[^\n]*?(?:[.!?](?=\s)[^\S\n]*\n?|\n|\Z)")


def units(text: str) -> list[tuple[int, int]]:
    """(start, end) of every unit; together they are the whole text."""
    return [m.span() for m in _UNIT.finditer(text) if m.end() > m.start()]


def unit_digest(unit: str) -> int | None:
    """A 64-bit digest of a unit's words; None when it has none."""
    words = unit.lower().split()
    if not words:
        return None
    return int.from_bytes(blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=8).digest(),
                          "little", signed=True)


def _digests(text: str | None, min_words: int) -> list[tuple[int, list[int]]]:
    """Each digest of a text with the numbers of its units, so that a sentence repeated all
    over one text is one row. Units of fewer words have none."""
    found: dict[int, list[int]] = {}
    for number, (start, end) in enumerate(units(text or "")):
        unit = text[start:end]
        digest = unit_digest(unit)
        if digest is not None and len(unit.split()) >= min_words:
            found.setdefault(digest, []).append(number)
    return list(found.items())


def cut_units(text: str, repeated: Collection[int]) -> tuple[str, list[tuple[int, int]]]:
    """The text without the units that have the numbers ``repeated``, and the (start, end)
    offsets of what was removed. Units without words go with a removed unit before them."""
    repeated, removed, before = set(repeated), [], False
    for number, (start, end) in enumerate(units(text)):
        goes = number in repeated or before and not text[start:end].strip()
        if goes and before:
            removed[-1] = removed[-1][0], end
        elif goes:
            removed.append((start, end))
        before = goes
    ends = [0, *(end for _, end in removed)]
    return "".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in removed), len(text)])), removed


def _cut(text: str | None, later) -> tuple[str | None, list[tuple[int, int]]]:
    return cut_units(text, [number for copy in later for number in copy["units"]]) if text and later else (text, [])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """One row for each input row: id, ``text`` without repeated passages, ``removed`` (their
    offsets in the original text) and ``repeats_of`` (the ids of the documents that keep the
    passages, sorted). With ``min_words`` 1, every later copy of a unit goes.

    Null texts stay null and empty texts empty. Rows that repeat an id
    each keep the first occurrence of what that id has first.
    Rows without an id are left alone. Other columns of ``docs`` play no part."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = (with_computed(texts.filter("id is not null"), "digests", _DIGESTS, lambda text: _digests(text, min_words), "text")
             .select("id", F.inline("digests")))
    first = (found.groupBy("digest").agg(F.min("id").alias("of"), F.sum(F.size("units")).alias("times"))
             .filter("times > 1").select("digest", "of"))
    copies = F.when(F.col("id") == F.col("of"), F.slice("units", F.lit(2), F.size("units"))).otherwise(F.col("units"))
    later = (found.join(first, "digest").select("id", "of", copies.alias("units")).filter(F.size("units") > 0)
             .groupBy(F.col("id").alias("in")).agg(F.collect_list(F.struct("units", "of")).alias("later")))
    joined = texts.join(later, F.col("id") == F.col("in"), "left").drop("in")
    return (with_computed(joined, "cut", _CUT, _cut, "text", "later")
            .select(F.col("id").alias(id_col), "cut.text", "cut.removed",
                    F.coalesce(F.array_sort(F.array_distinct("later.of")), F.array()).alias("repeats_of")))
