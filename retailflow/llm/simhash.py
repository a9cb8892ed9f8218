"""SimHash fingerprints, and the search for fingerprints that differ in few bits.

Every pair of neighbouring words votes on 128 bits with the bits of its hash, weighted by
its length in letters, so that pairs of short, frequent words say less. A bit is set when
most of the weight votes for it. Two 32-bit counters share each 64-bit sum, so a text's
votes are 64 plain sums in one aggregation.

Texts that share three quarters of their five-word runs differ in up to 28 bits (half of
them in 14 or more), unrelated texts in more than 35, so ``RADIUS`` lies between.

To find all fingerprints within it, the 128 bits are cut into ``BLOCKS`` blocks, each with a
number of differing bits that it may have. These numbers are chosen so that a pair which has
more in every block is outside the radius. So one table per block, keyed by it, holds every
match when it is asked for the block with every choice of so few bits flipped. Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.session import shuffle_partitions

RADIUS = 28
BITS = 128
# An even number, so that no block lies across the two halves.
BLOCKS = 10
_LANES = 0x0000000100000001


def votes(first: Column, second: Column, weight: Column) -> list[Column]:
    """Sums of the weighted votes, for bits j and j + 32 of either hash in one number."""
    return [F.sum(F.shiftrightunsigned(half, j).bitwiseAND(F.lit(_LANES)) * weight).alias(f"{name}{j}")
            for name, half in (("a", first), ("b", second)) for j in range(32)]


def fingerprint(name: str, total: Column) -> Column:
    """The 64 bits that the sums called ``name`` decide; no votes give no bits."""
    bits = []
    for j in range(32):
        both = F.coalesce(F.col(f"{name}{j}"), F.lit(0))
        for lane, shift in ((both.bitwiseAND(F.lit(0xFFFFFFFF)), j), (F.shiftrightunsigned(both, 32), j + 32)):
            bits.append(F.when(2 * lane > total, F.shiftleft(F.lit(1).cast("bigint"), shift)).otherwise(F.lit(0)))
    return reduce(lambda x, y: x.bitwiseOR(y), bits)


def likeness(a: str, b: str) -> Column:
    """The share of equal bits of two fingerprints (arrays of two 64-bit numbers)."""
    return 1 - sum(F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in (0, 1)) / F.lit(float(BITS))


def as_text(bits: str) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(F.col(bits)[i]), 16, "0") for i in (0, 1)]))


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``bits``, one row for each distinct combination of the keys, which have
    to identify the text. Equal texts have equal fingerprints; null texts, and texts without
    words, have one without bits."""
    words = F.filter(F.split(F.lower(F.col(text_col)), r"\s+"), lambda word: word != "")
    pairs = F.transform("words", lambda word, i: F.struct(
        word.alias("word"), F.coalesce(F.get("words", i + 1), F.lit("")).alias("next")))
    pairs = F.when(F.size("words") > 1, F.slice(pairs, 1, F.size("words") - 1)).otherwise(pairs)
    terms = (texts.select(*keys, words.alias("words")).select(*keys, F.explode_outer(pairs).alias("pair"))
             .select(*keys, F.xxhash64(F.lit(0), "pair.word", "pair.next").alias("first"),
                     F.xxhash64(F.lit(1), "pair.word", "pair.next").alias("second"),
                     F.coalesce(F.length("pair.word") + F.length("pair.next"), F.lit(0)).cast("bigint").alias("weight")))
    total = F.coalesce(F.col("total"), F.lit(0))
    return (terms.groupBy(*keys).agg(F.sum("weight").alias("total"),
                                     *votes(F.col("first"), F.col("second"), F.col("weight")))
            .select(*keys, F.array(fingerprint("a", total), fingerprint("b", total)).alias("bits")))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(part, id, text, next_id, next_text): each document with the next one by descending
    id; after the last comes the first.

    The ids are cut into ranges of similar size. The document that follows a range's last
    one is copied into it, so each range is complete in itself."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    parts = shuffle_partitions(docs.sparkSession)
    cuts = sorted(set(texts.select(F.col("id").cast("double")).approxQuantile(
        "id", [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    part = F.size(F.filter(F.array(*[F.lit(int(c)) for c in cuts]).cast("array<bigint>"), lambda cut: cut < F.col("id")))
    # One row for each range: its first document by descending id.
    heads = texts.groupBy(part.alias("part")).agg(F.max("id").alias("id")).orderBy(F.desc("part")).collect()
    before = {head.id: heads[i - 1].part for i, head in enumerate(heads)}
    rows = texts.select(part.alias("part"), F.lit(0).alias("guest"), "id", "text")
    if heads:
        goes_to = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
        rows = rows.union(texts.filter(F.col("id").isin(*before)).select(
            goes_to[F.col("id")], F.lit(1), "id", "text"))
    order = Window.partitionBy("part").orderBy("guest", F.desc("id"))
    return (rows.select("part", "guest", "id", "text", F.lead("id").over(order).alias("next_id"),
                        F.lead("text").over(order).alias("next_text"))
            .filter("guest = 0").drop("guest"))


def _blocks() -> list[tuple[int, int, int, int]]:
    """(half, first bit, width, bits that may differ) of every block."""
    edges = [i * BITS // BLOCKS for i in range(BLOCKS + 1)]
    return [(a // 64, a % 64, b - a, (RADIUS + 1 + i) // BLOCKS - 1)
            for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def near_fingerprints(prints: DataFrame, searched: Column) -> DataFrame:
    """(id, near): for the rows that ``searched`` selects, how many other rows of ``prints``
    (id, bits) have a fingerprint within RADIUS bits.

    Rows with equal fingerprints are counted together, so copies are not paired. A match is
    counted in the first table that finds it."""
    blocks = _blocks()
    part = lambda number, block: F.shiftrightunsigned(number, block[1]).bitwiseAND(F.lit(2**block[2] - 1))
    key = lambda halves, i: part(F.col(halves[blocks[i][0]]), blocks[i]) + F.lit(i << 32)
    flips = [F.array(*[F.lit(sum(1 << bit for bit in bits)).cast("bigint") for count in range(most + 1)
                       for bits in combinations(range(width), count)]) for _, _, width, most in blocks]
    counted = prints.groupBy(F.col("bits")[0].alias("a"), F.col("bits")[1].alias("b")).agg(F.count("*").alias("rows"))
    table = counted.select("a", "b", "rows", F.explode(F.array(*[key("ab", i) for i in range(BLOCKS)])).alias("key"))
    asked = prints.filter(searched).select(F.col("bits")[0].alias("c"), F.col("bits")[1].alias("d")).distinct()
    asked = asked.select("c", "d", F.explode(F.array(*[F.struct(key("cd", i).alias("own"), flips[i].alias("flips"))
                                                      for i in range(BLOCKS)])).alias("block"))
    asked = asked.select("c", "d", "block.own", F.explode("block.flips").alias("flip")).select(
        "c", "d", F.col("own").bitwiseXOR(F.col("flip")).alias("key"))
    differing = [F.col("a").bitwiseXOR(F.col("c")), F.col("b").bitwiseXOR(F.col("d"))]
    holds = F.array(*[F.bit_count(part(differing[block[0]], block)) <= block[3] for block in blocks])
    # Both sides are many times what Spark expects of them, so neither may be broadcast.
    found = (asked.hint("merge").join(table, "key")
             .filter((F.bit_count(differing[0]) + F.bit_count(differing[1]) <= RADIUS)
                     & (F.array_position(holds, True) == F.shiftright("key", 32) + 1))
             .groupBy("c", "d").agg(F.sum("rows").alias("rows")))
    return (prints.filter(searched).join(found, (F.col("bits")[0] == F.col("c")) & (F.col("bits")[1] == F.col("d")))
            .select("id", (F.col("rows") - 1).alias("near")))
