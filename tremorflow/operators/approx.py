"""Bounded-memory estimates: distinct counts, heavy hitters, quantiles and per-group samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorflow.functions import envelope as E


def approx_distinct_daily(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per UTC day of creation (HyperLogLog++ sketches, merged per day)."""
    created = E.created_at_ts(F.col("env.data.created_at"))
    return (kept.select(F.to_date(created).alias("day"), F.col("env.data.author_id").alias("author_id"))
            .filter(F.col("day").isNotNull())
            .groupBy("day").agg(F.approx_count_distinct("author_id", rsd).alias("authors")))


def approx_top_k(items: DataFrame, item: str, k: int = 20, max_tracked: int = 10_000) -> DataFrame:
    """The k most frequent values of ``item`` with estimated counts, from a frequent-items sketch
    that tracks at most ``max_tracked`` values: partial sketches are built per task and merged, so
    memory stays bounded however many distinct values there are. The count error is at most about
    3.5 / max_tracked of the total, and a value is exact when fewer values than that exist."""
    top = items.agg(F.expr(f"approx_top_k(`{item}`, {int(k)}, {int(max_tracked)})").alias("_top"))
    return top.select(F.inline("_top")).select(F.col("item").alias(item), F.col("count").alias("est_posts"))


def approx_quantiles(values: DataFrame, group: str, value: str, qs=(0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Per group, the q-quantiles of ``value`` by Spark's bounded-memory percentile sketch; relative
    rank error about 1/accuracy."""
    est = values.groupBy(group).agg(F.percentile_approx(F.col(value), list(qs), accuracy).alias("v"))
    return est.select(group, F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))))


def sample_per_group(df: DataFrame, group: str, item: str, k: int = 100, seed: int = 7) -> DataFrame:
    """Up to k items per group, each k-subset equally likely: items are ranked by a seeded hash
    and the k smallest kept. The row-number filter runs as a group limit before the exchange, so a
    hot group sends at most k rows per task."""
    key = F.xxhash64(F.lit(seed), F.col(group), F.col(item))
    w = Window.partitionBy(group).orderBy(key, F.col(item))
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).select(group, item)
