"""Whitening: embeddings projected on their leading principal components and scaled to unit variance.

Components are rounded down to whole numbers first, so that counts, sums and distances are exact. The
covariance is added up over the cluster, centred before multiplying. Only it, a square of the embedding
width, reaches the driver, where its leading eigenvectors are found: Householder reflections make it
tridiagonal, Sturm counts bisect for the eigenvalues, and inverse iteration gives the vectors, which are
made orthogonal again where eigenvalues lie close together. The projection is then broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorflow.llm.topk_search import matrix
from tremorflow.session import settle

SCALE = 256
COMPONENTS = 4
CHUNK = 4_096
# Eigenvalues closer than this share of the largest count as a cluster.
CLUSTER_GAP = 1e-3


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``key`` and ``x``, the components times ``scale`` rounded down, of vectors whose components are all
    finite. Shorter vectors are filled up with zeros to the longest one's width."""
    v = F.col(f"`{vector}`")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.filter(v.isNotNull() & finite).select(
        F.col(f"`{key}`").alias("key"), F.transform(v, lambda c: F.floor(c.cast("double") * scale)).alias("x"))
    shortest, longest = usable.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest == longest:
        return usable
    return usable.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), F.lit(longest) - F.size("x"))))


def whole_rows(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    flat = batch["x"].flatten().to_numpy()
    return flat.reshape(batch.num_rows, len(flat) // max(batch.num_rows, 1))


def exact_sums(fit: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the sum of each component, exact whatever their size."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = 0, 0
        for batch in batches:
            x = whole_rows(batch)
            # Halves are summed apart, so that no sum of a batch leaves 64 bits.
            high, low = (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)
            sums = sums + high.astype(object) * (1 << 32) + low.astype(object)
            rows += len(x)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(sums)), pa.int32()),
                                              pa.array([rows, *sums], pa.decimal128(38, 0))], ["i", "s"])

    found = {r["i"]: int(r["s"]) for r in fit.mapInArrow(add, "i int, s decimal(38,0)").groupBy("i").agg(F.sum("s").alias("s")).collect()}
    return found.pop(-1, 0), [found[i] for i in sorted(found)]


def scatter(fit: DataFrame, prepare: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over all vectors of the outer product of ``prepare(x)`` with itself.

    Tasks send their partial sums by matrix row, and each row is added up where it arrives, so neither
    a task nor the driver holds more than one matrix."""
    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for first in range(0, batch.num_rows, CHUNK):
                y = prepare(whole_rows(batch.slice(first, CHUNK)))
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total))], ["i", "row"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch["i"].to_pylist(), matrix(batch["row"], width)):
                totals[i] = totals.get(i, 0) + row
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(list(totals.values()))], ["i", "row"])

    schema = "i int, row array<double>"
    rows = fit.mapInArrow(multiply, schema).repartition("i").mapInArrow(add, schema).collect()
    total = np.zeros((width, width))
    for r in rows:
        total[r["i"]] = r["row"]
    return total


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and reflection vectors of the Householder reduction of a symmetric matrix."""
    a, n, reflections = a.copy(), len(a), []
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            part = a[k + 1:, k + 1:]
            p = 2 * (part @ v)
            w = p - (v @ p) * v
            part -= np.outer(v, w) + np.outer(w, v)
            a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_above(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie above each value of ``at`` (Sturm sequence)."""
    tiny = np.finfo(float).tiny * max(1.0, float(np.max(off ** 2, initial=0)))
    above, q = np.zeros(len(at), int), np.ones(len(at))
    for i, d in enumerate(diagonal):
        q = d - at - (off[i - 1] ** 2 / q if i else 0)
        q = np.where(np.abs(q) < tiny, -tiny, q)
        above += q > 0
    return above


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, each bisected to double precision."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.insert(off, 0, 0))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    rank = np.arange(count)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        inside = count_above(diagonal, off, middle) > rank
        low, high = np.where(inside, middle, low), np.where(inside, high, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solves (T - shift) z = right for a tridiagonal T by elimination with row exchanges; a pivot of zero
    counts as a tiny number, as inverse iteration needs."""
    n = len(diagonal)
    least = np.finfo(float).eps * (max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) or 1.0)
    d, right = diagonal - shift, right.copy()
    first, second = np.append(off, 0.0), np.zeros(n)
    for i in range(n - 1):
        below = off[i]
        if abs(below) > abs(d[i]):
            factor = d[i] / below
            d[i], d[i + 1], first[i] = below, first[i] - factor * d[i + 1], d[i + 1]
            second[i], first[i + 1] = first[i + 1], -factor * first[i + 1]
            right[i], right[i + 1] = right[i + 1], right[i] - factor * right[i + 1]
        else:
            d[i] = d[i] if abs(d[i]) > least else least
            factor = below / d[i]
            d[i + 1] -= factor * first[i]
            right[i + 1] -= factor * right[i]
    z = np.zeros(n + 2)
    for i in reversed(range(n)):
        pivot = d[i] if abs(d[i]) > least else least
        z[i] = (right[i] - first[i] * z[i + 1] - second[i] * z[i + 2]) / pivot
    return z[:n]


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size = np.abs(covariance).max(initial=0) or 1.0
    diagonal, off, reflections = tridiagonal(covariance / size)
    values = leading_eigenvalues(diagonal, off, count)
    start, found = np.random.default_rng(7), []
    for k, value in enumerate(values):
        cluster = [found[j] for j in range(k) if values[j] - value <= CLUSTER_GAP * abs(values[0])]
        z = start.standard_normal(len(diagonal))
        for _ in range(4):
            z = solve_shifted(diagonal, off, value, z / np.linalg.norm(z))
            for other in cluster + cluster:
                z -= (other @ z) * other
        found.append(z / np.linalg.norm(z))
    vectors = np.array(found).T
    for k in reversed(range(len(reflections))):
        v = reflections[k]
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    return values * size, vectors


def exact_deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """The sum over components of (n * x - S) squared, per row, as whole numbers of up to 38 digits."""
    most = max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0)))) * n + max(map(abs, sums), default=0)
    if most * most * max(len(sums), 1) >= 1 << 63:
        out = [int(((n * row - np.array(sums, object)) ** 2).sum()) for row in x.astype(object)]
        return pa.array([d if d < 10 ** 38 else None for d in out], pa.decimal128(38, 0))
    return pa.array(((n * x - np.array(sums)) ** 2).sum(axis=1)).cast(pa.decimal128(19, 0)).cast(pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding",
           scale: int = SCALE) -> DataFrame:
    """One row per usable vector and leading component (from 1): ``key``, ``component``, ``n`` (distinct
    vectors), ``deviation`` (sum over components of (n * x - S) squared, exact), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (largest difference
    between the whitened covariance, measured over the distinct vectors, and the identity).

    x are the vector's components times ``scale``, rounded down; every distinct x counts once in the
    covariance, however many rows hold it. Vectors that are null or hold a null or non-finite component
    are left out; shorter ones count as filled up with zeros. Rows with a null or repeated key stay. A
    component without variance has NULL for ``whitened``, and all have NULL for ``explained`` if all
    vectors are equal. An empty table gives an empty result; a deviation of over 38 digits is NULL."""
    whole = whole_vectors(vectors, key, vector, scale)
    schema = (f"`{key}` {whole.schema['key'].dataType.simpleString()}, component int, n bigint, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    fit = settle(whole.select("x").distinct(), "distinct-vectors")
    n, sums = exact_sums(fit)
    if not sums:
        return vectors.sparkSession.createDataFrame([], schema)
    mean, width = np.array([s / n for s in sums]), len(sums)
    covariance = scatter(fit, lambda x: x - mean, width) / n
    values, axes = leading_components(covariance, min(components, width))
    some = values > np.finfo(float).eps * width * max(values[0], 0)
    projection = np.where(some, axes / np.sqrt(np.where(some, values, 1)), np.nan)
    kept = np.where(some, projection, 0)
    measured = scatter(fit, lambda x: (x - mean) @ kept, len(values)) / n
    error = float(np.abs(measured - np.diag(some.astype(float))).max())
    spread = np.trace(covariance)
    shares = values / spread if spread > 0 else np.full(len(values), np.nan)
    shared = vectors.sparkSession.sparkContext.broadcast((mean, projection, sums))

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, projection, sums = shared.value
        k = projection.shape[1]
        for batch in batches:
            for first in range(0, batch.num_rows, CHUNK):
                part = batch.slice(first, CHUNK)
                x, rows = whole_rows(part), np.repeat(np.arange(part.num_rows), k)
                yield pa.RecordBatch.from_arrays(
                    [part["key"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(rows), n)), exact_deviations(x, n, sums).take(pa.array(rows)),
                     pa.array(((x - mean) @ projection).ravel(), from_pandas=True), pa.array(np.tile(shares, len(x)), from_pandas=True),
                     pa.array(np.full(len(rows), error))],
                    [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(project, schema)
