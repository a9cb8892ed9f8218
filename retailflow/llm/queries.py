"""The text jobs over stored tables: each reads its tables under a folder, applies one
operator to all rows, and returns ids with figures and digests of what it made."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import (bpe, chat, clustering, contamination, credentials, lattice, licences, lines, neardup, passages,
                            resampling, simhash, toxicity)
from retailflow.llm.storage import stored
from retailflow.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.json"


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _sha(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def held_out() -> Column:
    """Documents kept out of training, to test on."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays."""
    return neardup.near_duplicates(_read(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages that earlier documents have."""
    return passages.drop_repeated_passages(_read(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the runs of lines that earlier documents have."""
    return lines.drop_repeated_lines(_read(spark, root, "documents")).select("doc_id", "text", "removed")


def chat_texts(conversations: DataFrame) -> DataFrame:
    """Formatted conversations described by what can be read back from them: the turns, and
    the text under the loss mask."""
    formatted = chat.read_back(chat.format_conversations(conversations))
    turns = F.array_join(F.transform("back.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id", F.size("back.turns").cast("bigint").alias("n_turns"), _sha(turns).alias("turns_sha256"),
        F.length("back.learned").cast("bigint").alias("loss_chars"), _sha(F.col("back.learned")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = contamination.find_contamination(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
    c = F.col("contamination")
    return found.select(
        "doc_id", c["n_words"].alias("n_words"), c["n_hit"].alias("n_hit"),
        F.size(c["items"]).cast("bigint").alias("n_items"), _sha(F.array_join(c["items"], ",")).alias("items_sha256"),
        c["contaminated"].alias("contaminated"), c["spans"].alias("spans"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out third."""
    labels = _read(spark, root, "labels").filter(~held_out())
    scored = toxicity.score_toxicity(_read(spark, root, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "clauses")


def leaked_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, as kind:start:end."""
    found = credentials.find_credentials(_read(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *map(count, credentials.BASE_KINDS), _sha(listed(F.col("base"))).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", "linked"))).alias("spans"))


def licence_texts(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are or contain a known licence text."""
    return licences.find_licences(_read(spark, root, "documents"), licences.known_licences(spark))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    tokens = bpe.encode_documents(_read(spark, root, "documents").select("doc_id", "text"), vocabulary_path())
    return tokens.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        _sha(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha(F.col("decoded")).alias("decoded_sha256"))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How fingerprints respond to edits: each document is compared with itself after its
    last third was overwritten from the next document, and with that next document. For
    every hundredth id ``near`` counts the other documents within the Hamming radius."""
    n, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    pairs = simhash.with_next(_read(spark, root, "documents")).withColumns({
        "text": F.coalesce("text", F.lit("")), "next_text": F.coalesce("next_text", F.lit(""))})
    pairs = pairs.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - third),
                                                F.substring("next_text", F.lit(1), third)))
    sides = pairs.select("part", "id", "next_id", n.cast("bigint").alias("n_chars"), _sha(F.col("edited")).alias("sha"),
                         F.posexplode(F.array("text", "edited")).alias("side", "text"))
    side = lambda number: F.max(F.when(F.col("side") == number, F.col("bits")))
    keys = ["part", "id", "next_id", "n_chars", "sha"]
    prints = stored(simhash.fingerprints(sides, [*keys, "side"]).groupBy(*keys)
                    .agg(side(0).alias("bits"), side(1).alias("edited_bits")).drop("part"), "fingerprints")
    following = prints.groupBy(F.col("id").alias("following")).agg(F.min("bits").alias("next_bits"))
    near = simhash.near_fingerprints(prints.select("id", "bits"), F.col("id") % 100 == 0)
    return (prints.join(following, F.col("next_id") == F.col("following")).join(near, "id", "left")
            .select(F.col("id").alias("doc_id"), "n_chars", F.col("sha").alias("edited_sha256"),
                    simhash.as_text("bits").alias("fingerprint"), simhash.as_text("edited_bits").alias("edited_fingerprint"),
                    simhash.likeness("bits", "edited_bits").alias("near_edited"),
                    simhash.likeness("bits", "next_bits").alias("near_next"), "near"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Which vectors of one label are near copies of each other, and which one of each group stays."""
    return lattice.near_vectors(_read(spark, root, "embeddings"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    return resampling.resample(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The vectors in 16 clusters, with their distances from the middle."""
    return clustering.cluster_vectors(_read(spark, root, "embeddings"))
