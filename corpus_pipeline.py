"""The corpus pipeline: from raw documents to the tokens a model is trained on.

Each stage takes (spark, docs, root), where root holds the tables that it needs besides the
documents, and returns the documents it keeps. The last one returns their tokens. Every
stage's result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import bpe, contamination, lines, neardup, toxicity
from retailflow.llm.queries import held_out, vocabulary_path
from retailflow.llm.storage import stored
from retailflow.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without the documents that are probably toxic."""
    labels = spark.read.parquet(table_path(root, "labels")).filter(~held_out())
    toxic = toxicity.score_toxicity(docs, labels).filter("predicted = 1").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without runs of lines that earlier documents have. A document of which nothing is
    left goes. The number of characters, if there is one, follows the text."""
    cut = lines.drop_repeated_lines(docs, into="__removed")
    left = (F.size("__removed") == 0) | (F.trim(F.regexp_replace("text", r"\s+", " ")) != "")
    kept = cut.filter(left)
    if "n_chars" in docs.columns:
        length = F.when(F.size("__removed") == 0, F.col("n_chars")).otherwise(F.length("text"))
        kept = kept.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = neardup.near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without the documents that carry benchmark passages."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    return (contamination.find_contamination(docs, benchmark, into="__found")
            .filter("not __found.contaminated").select(docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, with the text that they decode to."""
    return bpe.encode_documents(docs, vocabulary_path()).select("doc_id", "source", "token_ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, one after the other, over the documents under ``root``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
