"""Benchmark contamination: passages of test questions and answers inside documents.

Words are lower-cased (A-Z) runs of letters and digits, with every non-ASCII character
counted as a letter. Each run of ``WINDOW`` consecutive words of a benchmark text is a
pattern, and so is a shorter text as a whole. One Aho-Corasick automaton over word numbers
holds all patterns; a document is scanned once, and every word inside any occurrence is a
hit. Words are then mapped back to offsets in the original text.

The automaton is built from at most ``BLOCK_BYTES`` of benchmark text, so that its size on
an executor is bounded; a larger benchmark is scanned block by block, and each block adds
its hits to those found before.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.storage import stored, with_computed

WINDOW = 13
BLOCK_BYTES = 1 << 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                for c in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split()


class Passages:
    """The patterns of one block of benchmark texts. The automaton is built on first use,
    once in each worker."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int = WINDOW):
        self.items, self.window, self._built = list(items), window, None

    def __getstate__(self):
        return {"items": self.items, "window": self.window, "_built": None}

    def _build(self):
        numbers: dict[bytes, int] = {}
        patterns: dict[tuple[int, ...], set[str]] = {}
        for item, text in self.items:
            found = tuple(numbers.setdefault(word, len(numbers) + 1) for word in words(text))
            for at in range(max(1, len(found) - self.window + 1)) if found else ():
                patterns.setdefault(found[at:at + self.window], set()).add(item)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for pattern, owners in patterns.items():
            automaton.add_word(pattern, (len(pattern), owners))
        automaton.make_automaton()
        return numbers, automaton if patterns else None

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, merged runs of hit words (first, end), and the items found."""
        if self._built is None:
            self._built = self._build()
        numbers, automaton = self._built
        found = words(text)
        runs, items = [], set()
        if automaton is None or not found:
            return len(found), runs, items
        for last, (length, owners) in automaton.iter(tuple([numbers.get(word, 0) for word in found])):
            items |= owners
            runs.append((last - length + 1, last + 1))
        return len(found), merged(runs), items


def merged(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join runs that overlap or touch."""
    out: list[list[int]] = []
    for first, end in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return [tuple(run) for run in out]


def offsets(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets in the original text of runs of words."""
    if not runs:
        return []
    at = [match.span() for match in _WORD.finditer(text)]
    return [(at[first][0], at[end - 1][1]) for first, end in runs]


_FOUND = ("struct<n_words:bigint,n_hit:bigint,runs:array<struct<first:int,end:int>>,"
          "items:array<string>,spans:array<struct<start:int,end:int>>>")


def _scanner(passages: Broadcast):
    def scan(text: str | None, before: dict | None) -> tuple:
        n_words, runs, items = passages.value.scan(text)
        if before:
            runs = merged([*runs, *((run["first"], run["end"]) for run in before["runs"])])
            items = items.union(before["items"])
        return n_words, sum(end - first for first, end in runs), runs, sorted(items), offsets(text, runs)
    return scan


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       into: str = "contamination") -> DataFrame:
    """``docs`` with one more column, a struct: ``n_words``, ``n_hit`` (words inside
    benchmark passages), ``items`` (ids of the items found, as sorted strings), ``spans``
    (their places in the text, in characters, end exclusive) and ``contaminated``: whether
    at least a twentieth of the words are hit.

    Null and empty texts have no words and are clean; so is everything when the benchmark
    is empty. Benchmark rows without an id count under the name ''. Rows that repeat an id
    are one item. An existing column named like ``into`` is replaced."""
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text_col).alias("text")).filter("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    spark = docs.sparkSession
    found = docs.withColumn(into, F.lit(None).cast(_FOUND))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        passages = spark.sparkContext.broadcast(Passages((row.item, row.text) for row in rows))
        found = with_computed(found.withColumnRenamed(into, "__before"), into, _FOUND, _scanner(passages),
                              text_col, "__before").drop("__before")
        if block + 1 < blocks:
            found = stored(found, "contamination")
    hit = F.col(into)["n_hit"]
    return found.withColumn(into, F.col(into).dropFields("runs").withField(
        "contaminated", (hit > 0) & (20 * hit >= F.col(into)["n_words"])))
