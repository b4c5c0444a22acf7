"""The post archive: an exported CSV with a header, an unnamed index column and multi-line text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Options that read a quoted, multi-line CSV export back exactly; every value stays text.
CSV_READ_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
                    "inferSchema": "false", "mode": "PERMISSIVE",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_posts_csv(spark: SparkSession, path: str, index_column: str = "row_index",
                   min_partitions: int | None = None) -> DataFrame:
    """Load ``row_index``, ``tweet_id`` and ``tweet_text`` from an archive CSV, picked by header name.

    No schema is passed (a schema binds by position); ids stay text, so a 19-digit id or one in
    scientific notation is kept exactly. The export's index column has an empty header, which
    Spark names ``_c0``; it becomes ``row_index``. A multi-line CSV file is not splittable, so the
    rows are spread over the cluster once after the read.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    index = index_column if index_column in raw.columns else "_c0"
    out = raw.select(
        F.col(f"`{index}`").cast("bigint").alias("row_index"),
        F.col("tweet_id").cast("string").alias("tweet_id"),
        F.col("tweet_text").cast("string").alias("tweet_text"),
    )
    if min_partitions:
        out = out.repartition(min_partitions)
    return out
