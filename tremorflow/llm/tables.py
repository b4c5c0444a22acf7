"""Reading corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows and bytes per Arrow batch handed to Python, so that long texts do not fill a worker's memory.
BATCH_ROWS = 2_000
BATCH_BYTES = 32 << 20


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table; text work over it runs in small Arrow batches."""
    small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches of this session, and free shuffle files when a step has ended."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", True)


def keyed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Only the key and the text, under fixed names, so that other columns can never clash."""
    return docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
