"""Drawing documents so that the sample resembles a target collection.

The features of a text are its runs of a few words, hashed into buckets. A bucket's gain is the
logarithm of how much more of the target's features than of the documents' fall into it, and a
document's weight is the sum of its features' gains. Adding Gumbel noise to the weights and
taking the highest sums draws without replacement, in proportion to the weights' exponentials.

A feature is hashed by its CRC-32. Texts are normalised to words with one space between, and
scanned once for running CRCs (``llm.crc``), from which runs of any number of words follow
without reading them again."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.crc import part_crcs, running_crcs
from retailflow.llm.storage import portions, stored
from retailflow.operators.numbering import dense_index

# Letters and digits of ASCII, in lower case, and all bytes of other characters are kept.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                for c in range(256))
# Bytes of text scanned at once; a longer text is still taken whole.
_BLOCK = 1 << 18


def _blocks(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        text = text or b""
        if block and size + len(text) > _BLOCK:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def feature_buckets(texts: list[bytes | None], width: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of ``texts``, in order: the number of words of each, the bucket of every
    feature, and the number of the text that it is from."""
    for block in _blocks(texts):
        data = np.frombuffer(b" ".join([*block, b""]).translate(_NORMAL), np.uint8)
        # One space stays after every word, which also parts the texts.
        keep = data != 32
        keep[1:] |= keep[:-1].copy()
        data, before = data[keep], np.cumsum(keep)
        ends = np.flatnonzero(data == 32)
        starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
        last = before[np.cumsum([len(text) + 1 for text in block]) - 1]
        words = np.diff(np.searchsorted(ends, last), prepend=0)
        of = np.repeat(np.arange(len(block)), words)
        running = running_crcs(data.tobytes())
        found, owners = [], []
        for more in range(min(width, len(ends))):
            whole = of[:len(of) - more] == of[more:]
            found.append(part_crcs(running, starts[:len(of) - more][whole], ends[more:][whole]) % np.uint32(buckets))
            owners.append(of[more:][whole])
        yield words, np.concatenate(found or [ends]).astype(np.int64), np.concatenate(owners or [ends])


def _counts(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    """(bucket, n): how many features of all ``texts`` are in each bucket that has any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in portions(batches):
            for _, found, _ in feature_buckets(batch["text"].to_pylist(), width, buckets):
                total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])
    return texts.mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def _gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """The gain of every bucket in thousandths, with one feature added to each bucket."""
    buckets = len(source)
    all_target, all_source = float(target.sum() + buckets), float(source.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for t, s in zip(target.tolist(), source.tolist())], np.int64)


def _weights(texts: DataFrame, width: int, gains: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            # Sums of whole numbers are exact in doubles up to 2 ** 53.
            rows = [(words, np.bincount(of, minlength=len(words)), np.bincount(of, gains[found], len(words)))
                    for words, found, of in feature_buckets(batch["text"].to_pylist(), width, len(gains))]
            columns = [pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "n_words", "n_features", "weight"])
    return texts.mapInArrow(run, "id bigint, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 1,
             buckets: int = 10_000, least_words: int = 20, percent: int = 10, seed: int = 2024) -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_features``, ``weight``, ``score`` (the
    weight with noise) and ``rank``, which only the drawn documents have.

    Features are runs of 1 to ``width`` words. Of the documents with ``least_words`` words or
    more, ``percent`` in a hundred are drawn, rounded down. Rank 1 has the highest score; of
    equal scores the smaller id comes first. The noise depends on ``seed`` and the id alone,
    so rows that repeat an id share it, and rows without an id have that of an empty one.

    Null texts and texts without words have no features and the weight 0. With an empty
    ``target`` or no documents the result still has one row for each document. Other columns of
    either table play no part. Only the counts of the buckets pass through Spark's driver."""
    binary = F.col(text_col).cast("binary").alias("text")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), binary)
    totals = []
    for side in (target.select(binary), texts.select("text")):
        total = np.zeros(buckets, np.int64)
        for row in _counts(side, width, buckets).collect():
            total[row.bucket] = row.n
        totals.append(total)
    drawn_from = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
                                           .cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn_from + 0.5) / 4294967296.0)))
    scored = stored(_weights(texts, width, _gains(*totals)).withColumn("score", F.col("weight") + noise), "scores")
    allowed = F.col("n_words") >= least_words
    draw = percent * scored.filter(allowed).count() // 100
    # Documents that cannot be drawn come last.
    ordered = dense_index(scored, [allowed.desc(), F.desc("score"), F.asc("id"), F.asc("weight")], "place")
    return ordered.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                          F.when(F.col("place") < draw, F.col("place") + 1).alias("rank"))
