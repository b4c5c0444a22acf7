"""Exact top-k search by inner product, with histograms that close in on each query's kth score.

Every query is scored against every vector. Instead of sorting scores, each round counts them in a
histogram over the range that still holds the query's kth highest score, and the next round looks only
into the one bucket where it lies. Once buckets are one score wide the kth score is known; a last pass
keeps what reaches it. Queries are taken in blocks of bounded size, so neither a task nor the driver
ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorflow.session import settle

SCALE = 256
BLOCK_QUERIES = 2_048
BUCKETS = 1_024
CHUNK = 1_024
OUT = "query_id bigint, vec_id bigint, score bigint"


def usable_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``v``, the components as whole numbers, of vectors whose components are all finite."""
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(F.col(key).cast("long").alias("id"), whole.alias("v"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing trailing components count as zero."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy()
    if (sizes == width).all():
        return flat.reshape(len(column), width)
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def scored_chunks(batches: Iterable[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray):
    """Vector ids and their scores (queries x vectors); a query's score with itself is -inf."""
    for batch in batches:
        for first in range(0, batch.num_rows, CHUNK):
            part = batch.slice(first, CHUNK)
            own = part["id"].to_numpy()
            scores = queries @ matrix(part["v"], queries.shape[1]).T
            at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
            same = np.flatnonzero(ids[at] == own)
            scores[at[same], same] = -np.inf
            yield own, scores


def count_scores(candidates: DataFrame, block, low: np.ndarray, span: np.ndarray, k: int) -> np.ndarray:
    """Per query, how many scores lie in each bucket of the ``span`` from ``low`` on, over all candidates. Each task leaves out the
    buckets below its own kth highest score, where the overall kth cannot be."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = block.value
        total, width = np.zeros(len(ids) * BUCKETS, np.int64), np.ceil(span / BUCKETS)
        for _, scores in scored_chunks(batches, ids, queries):
            scores -= low[:, None]
            query, vector = np.nonzero((scores >= 0) & (scores < span[:, None]))
            bucket = np.floor(scores[query, vector] / width[query]).astype(np.int64)
            total += np.bincount(query * BUCKETS + bucket, minlength=len(total))
        total = total.reshape(-1, BUCKETS)
        above = np.cumsum(total[:, ::-1], axis=1)[:, ::-1] - total
        query, bucket = np.nonzero((total > 0) & (above < k))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(bucket), pa.array(total[query, bucket])], ["q", "b", "n"])

    counts = np.zeros((len(low), BUCKETS), np.int64)
    found = candidates.mapInArrow(count, "q bigint, b bigint, n bigint").groupBy("q", "b").agg(F.sum("n").alias("n")).toArrow()
    counts[found["q"].to_numpy(), found["b"].to_numpy()] = found["n"].to_numpy()
    return counts


def kth_scores(candidates: DataFrame, block, bound: float, k: int) -> np.ndarray:
    """Each query's kth highest score, or the lowest possible one if it has fewer scores."""
    n = len(block.value[0])
    low, width, want = np.full(n, -bound), np.full(n, 2 * bound + 1), np.full(n, k)
    while (width > 1).any():
        counts = count_scores(candidates, block, low, width, k)
        width = np.ceil(width / BUCKETS)
        reached = np.cumsum(counts[:, ::-1], axis=1) >= want[:, None]
        enough = reached.any(axis=1)
        bucket = np.where(enough, BUCKETS - 1 - reached.argmax(axis=1), 0)
        want = want - np.where(enough, np.where(np.arange(BUCKETS) > bucket[:, None], counts, 0).sum(axis=1), 0)
        low = low + bucket * width
    return low


def reaching(candidates: DataFrame, block, least: np.ndarray, k: int) -> DataFrame:
    """All scores above each query's kth, and of those equal to it the k smallest ids of every task."""
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = block.value
        level: dict[int, list[int]] = {}
        for own, scores in scored_chunks(batches, ids, queries):
            query, vector = np.nonzero(scores > least[:, None])
            yield result_batch(ids[query], own[vector], scores[query, vector])
            for q, v in zip(*(part.tolist() for part in np.nonzero(scores == least[:, None]))):
                level.setdefault(q, []).append(int(own[v]))
                if len(level[q]) > 64 * k:
                    level[q] = sorted(level[q])[:k]
        for q, vectors in level.items():
            vectors = np.array(sorted(vectors)[:k])
            yield result_batch(np.full(len(vectors), ids[q]), vectors, np.full(len(vectors), least[q]))

    return candidates.mapInArrow(keep, OUT)


def result_batch(query: np.ndarray, vector: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query), pa.array(vector), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: F.Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of every query's k best other vectors.

    Queries are the rows for which ``is_query`` holds; candidates are all rows with another id. The score
    is the inner product of components times ``scale``, rounded down; it is exact below 2**53. Ties go
    to the smaller id. Vectors that are null, hold a null or a non-finite component, or have a null id
    take no part. A shorter vector counts as filled up with zeros, and copies of a query row count once."""
    candidates = usable_vectors(vectors, key, vector, scale)
    queries = usable_vectors(vectors.filter(is_query), key, vector, scale).dropDuplicates(["id"])
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    longest, width = candidates.agg(F.max(square), F.max(F.size("v"))).first()
    blocks = -(-queries.count() // BLOCK_QUERIES)
    found = []
    for number in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow().combine_chunks().sort_by("id")
        if not rows.num_rows:
            continue
        block = vectors.sparkSession.sparkContext.broadcast((rows["id"].to_numpy(), matrix(rows["v"].combine_chunks(), width)))
        least = kth_scores(candidates, block, float(np.ceil(longest)), k)
        found.append(settle(reaching(candidates, block, least, k), "top-k"))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
