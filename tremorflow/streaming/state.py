"""Streaming state helpers: batch-id keyed tables and the first arrivals of posts.

A micro-batch may be replayed after a failure. Every table written from ``foreachBatch`` is kept
as one folder per batch id, which appears whole or not at all and stays as it is on replay, so a
replay never duplicates rows. A changelog of aggregate updates is read back as the latest row per key.
Which post ids have been seen is kept in Structured Streaming state keyed by post id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorflow.operators.store import path_exists


def write_batch(df: DataFrame, table: str, batch_id: int | str) -> None:
    """Write the rows of one micro-batch, unless an earlier run of the batch has written them.

    Rows are written beside the table and moved in when complete."""
    spark, target, attempt = df.sparkSession, f"{table}/batch_id={batch_id}", f"{table}-attempts/{uuid.uuid4().hex}"
    if path_exists(spark, target):
        return
    df.write.parquet(attempt)
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = to_path(table).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(to_path(table))
    if not files.rename(to_path(attempt), to_path(target)):
        raise OSError(f"could not move {attempt} to {target}")


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The last written row of each key in a changelog of updates."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch_id")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB rather than on the JVM heap (unless configured)."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def mark_unseen(valid: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """A stream of valid lines (post_id, received_at, value) in which each post id that no earlier micro-batch
    held has one more row, without a line. :func:`first_arrivals` reads its micro-batches. ``lines`` may give
    the same lines with more columns, read from the line, which are carried along.

    The state holds the seen ids alone, no lines, and is kept without Python, so each micro-batch costs in
    proportion to its own size."""
    if lines is None:
        lines = valid.select("post_id", "received_at", "value")
    return lines.unionByName(valid.select("post_id").dropDuplicates(["post_id"]), allowMissingColumns=True)


def first_arrivals(batch: DataFrame) -> DataFrame:
    """The earliest line (ties: smaller value) of each post id that is new in a micro-batch of :func:`mark_unseen`."""
    carried = [c for c in batch.columns if c not in ("post_id", "received_at", "value")]
    line = F.struct(F.col("received_at").isNull().alias("undated"), "received_at", "value", *carried)
    return (batch.groupBy("post_id").agg(F.min(F.when(F.col("value").isNotNull(), line)).alias("first"),
                                         F.bool_or(F.col("value").isNull()).alias("unseen"))
            .filter("unseen").select("post_id", *[f"first.{c}" for c in ("received_at", "value", *carried)]))
