"""Batch readers for the Parquet tables a deployment keeps in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("feed_lines", "raw_posts", "post_archive", "processed_posts", "accounts", "feed_rules",
          "gazetteer", "geo_places", "lexicon", "account_places")


def table_path(folder: str, name: str) -> str:
    """The Parquet path of a table in a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


# Tables whose rows grow with the feed; a scan of them is spread over the cluster when the files
# give fewer splits than there are cores (a large deployment's many files never trigger this).
GROWING = ("feed_lines", "raw_posts", "post_archive", "processed_posts", "accounts", "account_places")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table ``<folder>/<name>.parquet``; filters and projections reach the scan."""
    df = spark.read.parquet(table_path(folder, name))
    if name in GROWING:
        df = spread(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over all cores when its files yield fewer splits than cores, so parsing
    is not left to one task; otherwise leave the scan as it is."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def scan_raw(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document of a raw store folder, all twelve columns as stored."""
    return spark.read.parquet(path)
