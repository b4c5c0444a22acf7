"""Line streams: an unbounded source of text lines, one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorflow.schemas import FEED_LINE


def read_line_stream(spark: SparkSession, path: str, fmt: str = "text",
                     max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """A streaming DataFrame of ``value STRING``, one row per line of the files landing in ``path``.

    The file source is replayable, so progress recorded in a checkpoint survives a restart.
    ``fmt='socket'`` with host and port options reads a TCP line feed instead (not replayable).
    """
    reader = spark.readStream.format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    if fmt == "socket":
        return reader.load()
    return reader.load(path)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed feed lines with their arrival time (``received_at``, ``value``) from Parquet files."""
    reader = spark.readStream.schema(FEED_LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
