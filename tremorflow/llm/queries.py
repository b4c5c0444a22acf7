"""The corpus jobs over the tables of one folder: (spark, folder) -> DataFrame.

Tokenizer files are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorflow.llm import (bpe, collocations, decontaminate, license_scan, quality, repeated_text, secret_scan, simhash, token_rollup,
                            topk_search, toxicity, vector_dedup, whitening)
from tremorflow.llm.tables import corpus_table
from tremorflow.session import work_path


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every document."""
    docs = corpus_table(spark, folder, "documents")
    return secret_scan.span_digest(secret_scan.find_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the passages that earlier documents hold."""
    return repeated_text.repeat_digest(repeated_text.remove_repeats(corpus_table(spark, folder, "documents")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text every document holds."""
    hits = decontaminate.benchmark_hits(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
    return decontaminate.contamination(hits)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids, and decoded again."""
    docs = corpus_table(spark, folder, "documents")
    return bpe.encoding_digest(bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(corpus_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, and whether to keep it."""
    return quality.score_quality(corpus_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return topk_search.top_k(corpus_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents by source and language, from a ledger that they are committed to."""
    counts = token_rollup.count_tokens(corpus_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    ledger = work_path(spark, "token-ledger")
    token_rollup.commit(spark, ledger, "documents", counts)
    return token_rollup.totals(spark, ledger)


def license_scans(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return license_scan.license_summary(license_scan.scan_licenses(corpus_table(spark, folder, "documents")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, by a network trained on the labelled ones outside the held-out fifth."""
    return toxicity.score_toxicity(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its four leading components, scaled to unit variance."""
    whitened = whitening.whiten(corpus_table(spark, folder, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding, among those with the same label."""
    return vector_dedup.near_duplicate_vectors(corpus_table(spark, folder, "embeddings"))


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most strongly."""
    return collocations.collocations(corpus_table(spark, folder, "documents"))
