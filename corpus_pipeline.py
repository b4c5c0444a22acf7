"""From raw documents to token ids: the stages that turn a corpus into training data.

Every stage takes (spark, docs, folder) and returns the documents it keeps, with their columns; the last
one returns token ids. ``run`` writes each stage's result to the shared work folder and hands it on, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorflow.llm import bpe, decontaminate, quality, secret_scan, simhash
from tremorflow.llm.queries import tokenizer_file
from tremorflow.llm.tables import corpus_table, small_batches
from tremorflow.session import settle


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality scorer keeps."""
    small_batches(spark)
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    small_batches(spark)
    return simhash.keep_first_of_groups(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not made up of benchmark text to a noticeable part."""
    return decontaminate.drop_contaminated(docs, corpus_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked and lengths counted anew."""
    small_batches(spark)
    masked = secret_scan.redact(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every document."""
    small_batches(spark)
    encoded = bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", drop_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), f"corpus-{name}")
    return docs
