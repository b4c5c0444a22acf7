"""Group near-duplicate texts by SimHash fingerprints and multi-index hashing.

Fingerprints within a few bits of each other link their texts. The 64 bits are cut into segments, and
the allowed distance is shared out over them: two fingerprints within reach agree on some segment up
to that segment's share. Every fingerprint is therefore filed in one table per segment, under its own
segment value and under each value of a small Hamming ball around it; fingerprints that meet under one
value are compared over all 64 bits. Groups are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorflow.llm.tables import keyed_texts
from tremorflow.operators.components import connected_components
from tremorflow.session import bounded_broadcast, settle

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Rows of a table entry that meet in one comparison; a fuller entry is cut into pieces of this size.
PIECE = 1_024


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: each bit that over half of its shingle hashes set.

    Words are split at ASCII white space and A-Z are lower-cased. Shorter texts are one shingle; a
    text without words has fingerprint 0."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = [0, *ends[:-1].tolist()]
    count = max(1, len(parts) - words + 1)
    stops = (ends[min(words, len(parts)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:count], stops)], dtype="<u8")
    bits = np.zeros(64, np.int64)
    for first in range(0, count, 1 << 16):
        block = hashes[first:first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fp``, the fingerprint as a signed 64-bit number, for every row."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(values.view(np.int64))], ["key", "fp"])

    source = keyed_texts(docs, key, text)
    return source.mapInArrow(sign, f"key {source.schema['key'].dataType.simpleString()}, fp bigint")


def segments(max_distance: int = MAX_DISTANCE, count: int = 3) -> list[tuple[int, int, int]]:
    """(first bit, bits, radius) per segment, with radii whose sum plus ``count`` exceeds the distance,
    so that two fingerprints within the distance always agree on a segment up to its radius."""
    spare = max(0, max_distance + 1 - count)
    cuts = [64 * i // count for i in range(count + 1)]
    return [(lo, hi - lo, spare // count + (i < spare % count)) for i, (lo, hi) in enumerate(zip(cuts, cuts[1:]))]


def ball(bits: int, radius: int) -> list[int]:
    """Every mask of up to ``radius`` set bits."""
    masks = {0}
    for _ in range(radius):
        masks |= {m | 1 << b for m in masks for b in range(bits)}
    return sorted(masks)


def table_entries(prints: DataFrame, max_distance: int) -> DataFrame:
    """One row per fingerprint and table value it is filed under: ``entry``, ``own`` (whether the value
    is the fingerprint's own), ``fp`` and ``rep``."""
    def filed(table: int, low: int, bits: int, radius: int) -> F.Column:
        # The table's number goes above the widest segment value.
        value = F.shiftrightunsigned("fp", low).bitwiseAND(F.lit((1 << bits) - 1)).bitwiseOR(F.lit(table << 60))
        masks = F.array(*[F.lit(mask).cast("long") for mask in ball(bits, radius)])
        return F.transform(masks, lambda mask: F.struct(value.bitwiseXOR(mask).alias("entry"), (mask == 0).alias("own")))

    tables = [filed(number, *segment) for number, segment in enumerate(segments(max_distance))]
    return prints.select(F.explode(F.concat(*tables)).alias("e"), "fp", "rep").select("e.entry", "e.own", "fp", "rep")


def split_full_entries(entries: DataFrame, piece: int = PIECE) -> DataFrame:
    """Adds ``cell``: 0, or for an entry of over ``piece`` rows the pairs of its pieces that a row is in,
    so that any two of its rows share a cell and no cell grows with the entry."""
    full = settle(entries.groupBy("entry").count().filter(F.col("count") > piece)
                  .select("entry", F.ceil(F.col("count") / piece).alias("pieces")), "full-entries")
    if full.isEmpty():
        return entries.withColumn("cell", F.lit(0).cast("long"))
    n, own = F.col("pieces"), F.pmod(F.xxhash64("fp"), "pieces")
    cells = F.transform(F.sequence(F.lit(0).cast("long"), n - 1), lambda other: F.least(own, other) * n + F.greatest(own, other))
    return (entries.join(bounded_broadcast(full), "entry", "left")
            .withColumn("cell", F.explode(F.when(n.isNull(), F.array(F.lit(0).cast("long"))).otherwise(cells))).drop("pieces"))


def compare_entries(batches: Iterable[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links between the rows of each cell, from batches in which a cell's rows follow each other."""
    held = None
    for batch in batches:
        rows = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
        entry, cell = rows["entry"].to_numpy(), rows["cell"].to_numpy()
        # The last cell may go on in the next batch.
        before = np.flatnonzero((entry != entry[-1:]) | (cell != cell[-1:]))
        cut = int(before[-1]) + 1 if len(before) else 0
        held = rows.slice(cut)
        if cut:
            yield links_within(rows.slice(0, cut), max_distance)
    if held is not None:
        yield links_within(held, max_distance)


def links_within(rows: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Links (a, b) that join the same rows as all pairs within the distance do, one per row at most.

    Each row is compared with the next, then with the one after it, and so on to its cell's end."""
    entry, cell, own, rep = (rows[name].to_numpy() for name in ("entry", "cell", "own", "rep"))
    prints = rows["fp"].to_numpy().view(np.uint64)
    at, step, pairs = np.arange(len(entry)), 0, []
    while len(at):
        step += 1
        at = at[:np.searchsorted(at, len(entry) - step)]
        other = at + step
        same = (entry[at] == entry[other]) & (cell[at] == cell[other])
        at, other = at[same], other[same]
        near = (own[at] | own[other]) & (np.bitwise_count(prints[at] ^ prints[other]) <= max_distance)
        if near.any():
            pairs.append(np.stack([at[near], other[near]]))
    label = np.arange(len(entry))
    if pairs:
        a, b = np.concatenate(pairs, axis=1)
        while (label[a] != label[b]).any():
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            label = label[label]
    joined = np.flatnonzero(rep != rep[label])
    return pa.RecordBatch.from_arrays([pa.array(rep[label[joined]]), pa.array(rep[joined])], ["a", "b"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id``, for every row of ``docs``.

    ``component_id`` is the smallest key reachable over fingerprints that differ in at most
    ``max_distance`` bits. Null, empty and blank texts share fingerprint zero. Equal fingerprints are
    one node however many rows hold them. A row with a null key gets its group's id, null if no row of
    the group has a key; repeated rows stay."""
    signed = settle(fingerprints(docs, key, text, words), "fingerprints")
    nodes = settle(signed.groupBy("fp").agg(F.min("key").alias("rep")), "fingerprint-nodes")
    entries = split_full_entries(table_entries(nodes.filter("rep is not null"), max_distance))
    links = (entries.repartition("entry", "cell").sortWithinPartitions("entry", "cell")
             .mapInArrow(lambda batches: compare_entries(batches, max_distance), "a bigint, b bigint"))
    groups = connected_components(links).toDF("rep", "component")
    classes = nodes.join(groups, "rep", "left").select("fp", F.coalesce("component", "rep").alias("component_id"))
    return signed.join(classes, "fp").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                             "component_id")


def keep_first_of_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the row of the smallest key of every near-duplicate group.

    Rows with a null key stay, as nothing can name them. Of several rows that share a key one stays at
    most: the one whose text has the smallest hash."""
    firsts = settle(near_duplicates(docs, key, text).filter(F.col(key) == F.col("component_id")).groupBy(key).count()
                    .select(key, (F.col("count") > 1).alias("repeated")), "group-firsts")
    single = docs.join(firsts.filter("not repeated").select(key), key, "left_semi")
    several = (docs.join(firsts.filter("repeated").select(key), key, "left_semi").groupBy(F.col(key).alias("shared"))
               .agg(F.min_by(F.struct(*docs.columns), F.xxhash64(text)).alias("row")).select("row.*"))
    return single.unionByName(several).unionByName(docs.filter(F.col(key).isNull()))
