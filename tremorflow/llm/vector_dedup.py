"""Near-duplicate embeddings by lattice hashing.

Vectors are compared by cosine, and only with vectors of the same label. Random projections take each
vector to eight dimensions, where it is decoded to the nearest points of the E8 lattice, the densest
packing there: similar vectors share a point. Several tables use projections of their own, and in each a
vector is filed under its nearest point and the next nearest ones, so that a neighbour just across a
cell's border is met as well. Vectors that meet under a point are compared in full.

Equal vectors travel as one, with their number. Links are counted where they are found and never written
out one by one; a crowded point is cut into pieces that meet in pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorflow.llm.topk_search import matrix
from tremorflow.operators.components import connected_components
from tremorflow.session import bounded_broadcast, settle

LEAST_COSINE = 0.93
TABLES = 3
# Lattice points per table under which a vector is filed.
POINTS = 4
# Width of the lattice's cells. At the least cosine, 96 % of all pairs share a point; above 0.95, 99 %.
CELL = 1.2
SEED = 11
# Vectors of one point that are compared in one piece, and rows of a piece compared at once.
PIECE = 8_192
CHUNK = 256
# Up to this size, meetings are compared together rather than one by one.
SMALL = 64
# Coordinates, in order of their rounding errors, that are rounded the other way: for an even and an odd sum.
EXCHANGES = {0: ((), (0, 1), (0, 2), (1, 2), (0, 3)), 1: ((0,), (1,), (2,), (3,), (0, 1, 2))}


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; rows of zeros stay."""
    largest = np.abs(vectors).max(axis=1, initial=0, keepdims=True)
    scaled = vectors / np.where(largest > 0, largest, 1)
    length = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(length > 0, length, 1)


def near_lattice_points(at: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest E8 points found for every row of eight coordinates, doubled to whole numbers.

    E8 is the whole points with an even sum, and the same points moved by one half in every coordinate.
    In each half the nearest point rounds all coordinates, or all but the one farthest from its rounding
    if the sum would be odd; its neighbours round a few others the other way."""
    rows, points, costs = np.arange(len(at)), [], []
    for shift in (0.0, 0.5):
        near = np.round(at - shift)
        error = at - shift - near
        odd = near.sum(axis=1).astype(np.int64) & 1
        order = np.argsort(-np.abs(error), axis=1, kind="stable")
        turn, extra = np.where(error >= 0, 1.0, -1.0), 1 - 2 * np.abs(error)
        for even_way, odd_way in zip(EXCHANGES[0], EXCHANGES[1]):
            point, cost = near.copy(), (error ** 2).sum(axis=1)
            for parity, way in ((0, even_way), (1, odd_way)):
                chosen = rows[odd == parity]
                for place in way:
                    coordinate = order[chosen, place]
                    point[chosen, coordinate] += turn[chosen, coordinate]
                    cost[chosen] += extra[chosen, coordinate]
            points.append(2 * (point + shift))
            costs.append(cost)
    best = np.argsort(np.stack(costs, axis=1), axis=1, kind="stable")[:, :count]
    return np.take_along_axis(np.stack(points, axis=1), best[:, :, None], axis=1).astype(np.int64)


def lattice_places(unit: np.ndarray, tables: int, points: int, cell: float) -> np.ndarray:
    """For every unit vector the places it is filed under, ``points`` for each table: the table's number
    above 48 bits that stand for the lattice point."""
    rng = np.random.default_rng(SEED)
    offsets, mixer = rng.random((tables, 8)) * 2, rng.integers(1, 1 << 62, 8) | 1
    # Drawn dimension by dimension, so that a vector filled up with zeros keeps its projection.
    projections = rng.standard_normal((unit.shape[1], tables, 8))
    found = []
    for table in range(tables):
        near = near_lattice_points(unit @ projections[:, table] / cell + offsets[table], points)
        mixed = (near * mixer).sum(axis=2).view(np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        found.append((mixed >> np.uint64(16)).astype(np.int64) | table << 48)
    return np.concatenate(found, axis=1)


def with_digests(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``key``, ``label``, ``v`` and ``node``, a 128-bit digest of label and vector; the digest is null for
    rows that can link with nothing."""
    single = vectors.schema[vector].dataType.simpleString() == "array<float>"
    kind = "array<float>" if single else "array<double>"
    source = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("string").alias("label"),
                            F.col(f"`{vector}`").cast(kind).alias("v"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = []
            for label, v in zip(batch["label"].to_pylist(), batch["v"]):
                x = None if label is None or not v.is_valid or v.values.null_count else v.values.to_numpy() + 0.0
                usable = x is not None and x.any() and np.isfinite(x).all()
                nodes.append(hashlib.blake2b(x.tobytes() + label.encode(), digest_size=16).digest() if usable else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nodes, pa.binary())], ["key", "label", "v", "node"])

    return source.mapInArrow(digest, f"key {source.schema['key'].dataType.simpleString()}, label string, v {kind}, node binary")


def with_places(classes: DataFrame, tables: int, points: int, cell: float) -> DataFrame:
    """Adds ``places``, the places under which each vector is filed."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = lattice_places(unit_rows(vector_rows(batch["v"])), tables, points, cell)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(places), pa.list_(pa.int64()))], [*batch.schema.names, "places"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    return classes.mapInArrow(hashed, f"{columns}, places array<bigint>")


def vector_rows(column: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    return matrix(column, int(pc.max(pc.list_value_length(column)).as_py() or 0)).astype(float)


def split_crowded_places(filed: DataFrame, piece: int) -> DataFrame:
    """Adds ``part``, the vector's piece of its place, and ``meeting``: 0 or a piece's number where all of
    its vectors are compared, a negative number where two pieces are compared with each other.

    Any two vectors of a place share one meeting, and no meeting grows with the place."""
    crowded = settle(filed.groupBy("label", "place").count().filter(F.col("count") > piece)
                     .select("label", "place", F.ceil(F.col("count") / (piece // 2)).cast("long").alias("pieces")), "crowded-places")
    one = F.lit(0).cast("long")
    if crowded.isEmpty():
        return filed.withColumn("part", one).withColumn("meeting", one)
    n, own = F.col("pieces"), F.pmod(F.xxhash64("node"), F.col("pieces"))
    meetings = F.transform(F.sequence(one, n - 1), lambda other: F.when(other == own, own).otherwise(
        -1 - F.least(own, other) * n - F.greatest(own, other)))
    return (filed.join(bounded_broadcast(crowded), ["label", "place"], "left")
            .withColumn("part", F.coalesce(own, one))
            .withColumn("meeting", F.explode(F.when(n.isNull(), F.array(one)).otherwise(meetings))).drop("pieces"))


def whole_meetings(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows of whole meetings and where each meeting starts, from batches in which its rows follow each other."""
    held = None
    for batch in batches:
        rows = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
        starts = meeting_starts(rows.select(["label", "place", "meeting"]).combine_chunks())
        # The last meeting may go on in the next batch.
        held = rows.slice(starts[-1])
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]).combine_chunks(), starts[:-1]
    if held is not None:
        yield held.combine_chunks(), np.zeros(1, np.int64)


def meeting_starts(keys: pa.Table) -> np.ndarray:
    """The rows at which a key differs from the row before."""
    change = np.zeros(keys.num_rows, bool)
    change[:1] = True
    for column in keys.columns:
        change[1:] |= pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy()
    return np.flatnonzero(change)


def met_before(places: np.ndarray, a: np.ndarray, b: np.ndarray, at: np.ndarray, points: int) -> np.ndarray:
    """Whether each pair of rows shares a place with a smaller number than the one it meets ``at``."""
    before = np.zeros(len(a), bool)
    for first in range(0, places.shape[1], points):
        for i in range(first, first + points):
            left = np.flatnonzero(~before)
            left = left[places[a[left], i] < at[left]]
            for j in range(first, first + points):
                before[left] |= places[a[left], i] == places[b[left], j]
    return before


def close_pairs(unit: np.ndarray, starts: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one meeting whose cosine is at least ``least``, in bounded numbers.

    All small meetings are compared at once, every row with the next, then with the one after it, and so
    on; a large meeting by matrix products."""
    sizes = np.diff(np.append(starts, len(unit)))
    end = np.repeat(starts + sizes, sizes)
    a, step = np.flatnonzero(np.repeat(sizes <= SMALL, sizes)), 0
    while len(a):
        step += 1
        a = a[a + step < end[a]]
        for first in range(0, len(a), PIECE):
            left = a[first:first + PIECE]
            near = left[np.einsum("ij,ij->i", unit[left], unit[left + step]) >= least]
            if len(near):
                yield near, near + step
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        for first in range(start, start + size - 1, CHUNK):
            left, right = np.nonzero(unit[first:min(first + CHUNK, start + size)] @ unit[first:start + size].T >= least)
            after = right > left
            yield left[after] + first, right[after] + first


def links_of(rows: pa.Table, starts: np.ndarray, least: float, points: int) -> pa.RecordBatch:
    """The links of some meetings: ``a``, the vectors that have any, ``n``, with how many vectors (copies
    included) each is linked that it has not met at a smaller place, and ``b``, so that the edges (a, b)
    join the same vectors as all links do."""
    size, node = rows.num_rows, rows["node"].combine_chunks()
    places = rows["places"].combine_chunks().flatten().to_numpy().reshape(size, -1)
    copies, part, place, across = (rows[name].to_numpy() for name in ("copies", "part", "place", "meeting"))
    counts, label = np.zeros(size, np.int64), np.arange(size)
    for a, b in close_pairs(unit_rows(vector_rows(rows["v"].combine_chunks())), starts, least):
        # Where two pieces meet, pairs within one of them are left to that piece's own meeting.
        apart = (across[a] >= 0) | (part[a] != part[b])
        a, b = a[apart], b[apart]
        new = ~met_before(places, a, b, place[a], points)
        np.add.at(counts, a[new], copies[b[new]])
        np.add.at(counts, b[new], copies[a[new]])
        while (label[a] != label[b]).any():
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            label = label[label]
    linked = np.flatnonzero((counts > 0) | (label != np.arange(size)))
    return pa.RecordBatch.from_arrays([node.take(pa.array(linked)), node.take(pa.array(label[linked])), pa.array(counts[linked])], ["a", "b", "n"])


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE, key: str = "vec_id", vector: str = "embedding",
                           label: str = "label", tables: int = TABLES, points: int = POINTS, cell: float = CELL,
                           piece: int = PIECE) -> DataFrame:
    """``key``, ``n_links`` (other vectors with the same label and a cosine of ``least`` or more),
    ``component_id`` (the smallest key reachable by links, the own included) and ``kept`` (whether that is
    the own key), for every row of ``vectors``.

    Vectors that are null or zero or hold a null or non-finite component, and rows without a label, link
    with nothing. Rows with equal vectors are linked, also if they share a key; a null key is never a
    component's id unless no other is there. A shorter vector counts as filled up with zeros. Every link
    is checked in double precision; more ``tables`` and ``points`` or a wider ``cell`` find more of them."""
    nodes = settle(with_digests(vectors, key, vector, label).select("key", "node"), "vector-nodes")
    distinct = with_digests(vectors, key, vector, label).filter("node is not null").groupBy("node").agg(
        F.min("key").alias("rep"), F.count("*").alias("copies"), F.any_value("label").alias("label"), F.any_value("v").alias("v"))
    classes = settle(with_places(distinct, tables, points, cell), "vector-classes")
    filed = split_crowded_places(classes.select(F.explode("places").alias("place"), "*"), piece)
    together = ["label", "place", "meeting"]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_meetings(batches):
            yield links_of(rows, starts, least, points)

    links = settle(filed.select(*together, "part", "node", "copies", "v", "places").repartition(*together).sortWithinPartitions(*together)
                   .mapInArrow(compare, "a binary, b binary, n bigint"), "vector-links")
    groups = connected_components(links.select("a", "b")).toDF("node", "component")
    firsts = groups.join(classes.select("node", "rep"), "node").groupBy("component").agg(F.min("rep").alias("first"))
    found = (classes.select("node", "rep", "copies")
             .join(links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n")), "node", "left")
             .join(groups.join(firsts, "component").select("node", "first"), "node", "left")
             .select("node", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("first", "rep").alias("component_id")))
    return (nodes.join(found, "node", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                    F.coalesce("component_id", "key").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))
