"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct word shingles, and two documents are linked when their
sets are similar enough. Finding the links without comparing everything:

* Every set is reduced to ``COLLECTIONS`` small hash collections of ``ROWS`` min-hashes.
  A table's key is a *pair* of collections, so 16 collections (48 min-hashes) serve 120
  tables, which would need 720 min-hashes if each table had its own.
* Documents with equal sets are one node, named by its smallest id, so exact copies add
  no pairs, however many there are.
* Documents that share a key are candidates, and their links are confirmed on the full sets.
  Most documents share no collection with another, so keys are made only of collections that
  several documents have.
* Inside a large group of near copies, each document is first checked against one partner
  (``STAR_ROUNDS`` times), which joins most of the group. After that only pairs whose
  documents are still in different components are looked at, all of them. Pairs inside one
  component cannot change the result, so no link is lost by leaving them out.
* Copies of one text with different edits can be many and just not similar enough. So before
  the sets of those last pairs are moved, two small summaries tell most of them apart. A
  parity map has one bit for each of 1,024 classes of shingles: whether the set has an odd
  number of them. Every bit in which two maps differ takes a shingle that only one set has,
  which bounds what they have in common, and is close to the truth for sets of up to some 750
  shingles. For longer texts there is a sketch of one bit from each of 1,024 more min-hashes.

At similarity 0.75 a pair shares a key with a probability of 0.998, at 0.85 of 0.99999. For
lower limits the collections have fewer min-hashes, so that a pair at the limit is found as
surely.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.components import components
from retailflow.llm.shingles import mix, shingle_sets
from retailflow.llm.storage import portions, stored

COLLECTIONS = 16
ROWS = 3
STAR_ROUNDS = 2
TABLES = list(combinations(range(COLLECTIONS), 2))
SKETCH = 1024
# How surely a pair at the limit has to share a key.
LEAST_FOUND = 0.998
# So many standard deviations below the average, a pair at the limit has fewer agreeing bits
# in its sketch once in 100,000 pairs.
DEVIATIONS = 4.25
CLASSES = 1024
# Numbers of the sketch, of 64 bits each, by which likely copies are picked.
BRIEF = 4


def _rows(percent: int) -> int:
    """How many min-hashes, up to ROWS, a collection may have for pairs at the limit to share
    two collections, and so a key, often enough."""
    for rows in range(ROWS, 0, -1):
        same = (percent / 100) ** rows
        other = (1 - same) ** (COLLECTIONS - 1)
        if 1 - other * (1 - same) - COLLECTIONS * same * other >= LEAST_FOUND:
            return rows
    raise ValueError(f"pairs of {percent} percent similarity cannot be found reliably")


def _least_agreeing(percent: int) -> int:
    """How many bits of two sketches agree at least when the sets are similar enough."""
    agree = (1 + percent / 100) / 2
    return int(SKETCH * agree - DEVIATIONS * (SKETCH * agree * (1 - agree)) ** 0.5)


def _functions(seed: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The constants of ``count`` hash functions: x becomes (x ^ a) * b with an odd b."""
    random = np.random.Generator(np.random.PCG64(seed))
    a, b = (random.integers(0, 2**63, count, dtype=np.uint64)[:, None] for _ in range(2))
    return a, b * np.uint64(2) + np.uint64(1)


_FOR_KEYS, _FOR_SKETCH = _functions(7, COLLECTIONS * ROWS), _functions(8, SKETCH)


def _min_hashes(shingles: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    xor, times = functions
    least = np.full(len(xor), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, ((shingles[at:at + 1024] ^ xor) * times).min(axis=1), out=least)
    return least


def _collections(shingles: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """The hash collections of one set: ``rows`` min-hashes each, folded into 32 bits."""
    folded = np.zeros(COLLECTIONS, np.uint64)
    for row in _min_hashes(shingles, _FOR_KEYS).reshape(ROWS, COLLECTIONS)[:rows]:
        folded = mix(folded * np.uint64(31) + row)
    return folded.astype(np.uint32).view(np.int32)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit of each of the SKETCH min-hashes, 64 to a number."""
    bits = mix(_min_hashes(shingles, _FOR_SKETCH)) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def _parities(shingles: np.ndarray) -> np.ndarray:
    """Of each of CLASSES classes of shingles, whether the set has an odd number; 64 bits to
    a number."""
    counts = np.bincount((shingles % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def _lists(rows: list[np.ndarray], kind: type = np.int64) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate(rows) if rows else np.empty(0, kind)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(kind)))


def _signatures(width: int, hashes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sizes, sets, rows = [], [], []
            for shingles in shingle_sets(batch["text"].to_pylist(), width):
                sizes.append(len(shingles))
                # Two independent sums over the distinct shingles name the set.
                sets.append((int(mix(shingles).sum()) - 2**63, int(mix(~shingles).sum()) - 2**63)
                            if len(shingles) else (None, None))
                rows.append(_collections(shingles, hashes) if len(shingles) else np.empty(0, np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array([s[0] for s in sets], pa.int64()),
                 pa.array([s[1] for s in sets], pa.int64()), _lists(rows, np.int32)],
                ["id", "n", "set_a", "set_b", "collections"])
    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = list(shingle_sets(batch["text"].to_pylist(), width))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], _lists(sets), _lists([_sketch(shingles) for shingles in sets]),
                 _lists([_parities(shingles) for shingles in sets])],
                ["id", "shingles", "sketch", "parities"])
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have ``percent`` or more of their union in common."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(one, "a").join(other, "b").filter(100 * common >= percent * union).select("a", "b")


def _alike_in_size(percent: int) -> Column:
    """Sets whose sizes differ too much cannot be similar enough."""
    return 100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")


def _differing(bits: str, other: str, numbers: int) -> Column:
    return sum(F.bit_count(F.col(bits)[i].bitwiseXOR(F.col(other)[i])) for i in range(numbers))


def _agreeing(sketch: str, other: str, numbers: int) -> Column:
    return 64 * numbers - _differing(sketch, other, numbers)


def _may_be_similar(percent: int) -> Column:
    """Whether the sets can be similar enough when every differing parity is a shingle that
    only one of them has. Never false for a pair that is."""
    sizes = F.col("n") + F.col("other_n")
    return (100 + percent) * (sizes - _differing("parities", "other_parities", CLASSES // 64)) >= 2 * percent * sizes


def _with_common(nodes: DataFrame) -> DataFrame:
    """The nodes of which another node has a collection, with a bit in ``common`` for each such
    collection."""
    single = nodes.select("id", F.posexplode("c").alias("place", "collection"))
    several = (single.groupBy("place", "collection").agg(F.count("*").alias("size")).filter("size > 1")
               .select("place", "collection"))
    common = (single.join(several, ["place", "collection"])
              .groupBy("id").agg(F.bit_or(F.expr("shiftleft(1, place)")).alias("common")))
    return nodes.join(common, "id")


def _keys(nodes: DataFrame) -> DataFrame:
    """(id, n, table, key) for every table whose two collections other nodes have too."""
    both = [1 << i | 1 << j for i, j in TABLES]
    keys = F.array(*[F.when(F.col("common").bitwiseAND(both[table]) == both[table],
                            F.xxhash64(F.lit(table), F.col("c")[i], F.col("c")[j])) for table, (i, j) in enumerate(TABLES)])
    return nodes.select("id", "n", F.posexplode(keys).alias("table", "key")).filter(F.col("key").isNotNull())


def _star_pairs(members: DataFrame, salt: int, percent: int) -> DataFrame:
    """One pair for each document at most. Every bucket draws one of its members as its
    centre; a document is paired with the likeliest copy among its buckets' centres."""
    drawn = F.min(F.struct(F.xxhash64(F.lit(salt), "key", "id").alias("drawn"), F.col("id").alias("other"),
                           F.col("n").alias("other_n"), F.col("component").alias("other_component"),
                           F.col("brief").alias("other_brief")))
    centres = members.groupBy("key").agg(drawn.alias("centre")).select("key", "centre.*")
    return (members.join(centres, "key").filter((F.col("component") != F.col("other_component")) & _alike_in_size(percent))
            .groupBy("id").agg(F.max(F.struct(_agreeing("brief", "other_brief", BRIEF).alias("agreeing"), "other")).alias("best"))
            .select(F.col("id").alias("a"), F.col("best.other").alias("b")))


def _remaining_pairs(members: DataFrame, details: DataFrame, percent: int) -> DataFrame:
    """All pairs that share a bucket but no component, and whose summaries (in ``details``)
    allow a link. In every bucket the members outside its most frequent component are paired
    with all others, so a bucket that is one component costs nothing."""
    parts = members.groupBy("key", "component").agg(F.count("*").alias("members"))
    most = (parts.groupBy("key").agg(F.max(F.struct("members", "component")).alias("most"),
                                     F.count("*").alias("parts"))
            .filter("parts > 1").select("key", F.col("most.component").alias("most")))
    mixed = members.drop("brief").join(most, "key").join(details, "id")
    others = mixed.select("key", *[F.col(name).alias(f"other_{name}") for name in ("id", "n", "component", "c", "sketch", "parities")])
    # A pair counts in one table only: that of the first two collections it has in common.
    common = sum(F.when(F.col("c")[i] == F.col("other_c")[i], 1 << i).otherwise(0) for i in range(COLLECTIONS))
    tables = F.array(*[F.lit(1 << i | 1 << j) for i, j in TABLES])
    upto = F.array(*[F.lit((2 << j) - 1) for _, j in TABLES])
    return (mixed.filter("component != most").join(others, "key")
            .filter((F.col("component") != F.col("other_component")) & _alike_in_size(percent)
                    & ((F.col("other_component") == F.col("most")) | (F.col("id") < F.col("other_id")))
                    & _may_be_similar(percent)
                    & (common.bitwiseAND(upto[F.col("table")]) == tables[F.col("table")])
                    & (_agreeing("sketch", "other_sketch", SKETCH // 64) >= _least_agreeing(percent)))
            .select(F.col("id").alias("a"), F.col("other_id").alias("b")))


def _with_components(members: DataFrame, links: DataFrame) -> DataFrame:
    found = components(links).withColumnRenamed("node", "id")
    return (members.drop("component").join(found, "id", "left")
            .withColumn("component", F.coalesce("component", "id")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 75) -> DataFrame:
    """One row for each input row: its id, ``n_shingles`` (the size of its set),
    ``component_id`` (the smallest id that links lead to, itself included) and ``kept``
    (whether it is that one).

    Null and empty texts, and texts of white space, have an empty set and no links. Rows
    that repeat an id are found by their own texts, and links of any of them lead to that id.
    A row without an id gets no component and is kept. A ``percent`` too low for the keys
    (under 43) is refused.
    Other columns of ``docs`` play no part."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(
        _signatures(width, _rows(percent)), "id bigint, n bigint, set_a bigint, set_b bigint, collections array<int>"),
        "signatures")
    nodes = (signed.filter("id is not null and n > 0").groupBy("set_a", "set_b")
             .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("collections").alias("c")))
    nodes = stored(nodes, "nodes")
    keyed = _keys(stored(_with_common(nodes), "candidates"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1").select("key")
    members = stored(keyed.join(shared, "key"), "members")
    wanted = members.select("id").distinct()
    sets = stored(texts.join(wanted, "id", "left_semi").mapInArrow(
        _full_sets(width), "id bigint, shingles array<bigint>, sketch array<bigint>, parities array<bigint>"), "shingle_sets")
    details = sets.select("id", "sketch", "parities").join(nodes.select("id", "c"), "id")
    members = (members.join(sets.select("id", F.slice("sketch", 1, BRIEF).alias("brief")), "id")
               .withColumn("component", F.col("id")))
    links = None
    for salt in range(STAR_ROUNDS + 1):
        pairs = (_star_pairs(members, salt, percent) if salt < STAR_ROUNDS
                 else _remaining_pairs(members, details, percent))
        found = _confirmed(pairs, sets, percent)
        links = stored(found if links is None else links.union(found), "links")
        if salt < STAR_ROUNDS:
            members = stored(_with_components(members, links), "members")

    named = (nodes.join(components(links), F.col("id") == F.col("node"), "left")
             .select("set_a", "set_b", F.coalesce("component", "id").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (signed.join(named, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
