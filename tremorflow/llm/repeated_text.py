"""Remove passages that repeat across texts, by a depth-limited radix sort of their suffixes.

Two texts share a passage of ``LENGTH`` bytes exactly when suffixes of theirs agree on that many bytes.
Suffixes are ordered only that deep, in passes from the most significant digit on, and a suffix leaves
as soon as its fate is known:

1. The first digit of a suffix is the rarest-looking short string in its first ``LENGTH`` bytes: the
   one with the smallest hash. Neighbouring suffixes mostly share it, so they travel as one run.
2. The second digit is the whole text of the run. Runs that are equal throughout settle all of their
   suffixes at once: each repeats the run in the text with the smallest key.
3. Only runs that share the first digit but differ somewhere are taken apart. Their suffixes are
   ordered one by one through all ``LENGTH`` bytes. A digit that crowds a block of texts (a common phrase
   in ever new surroundings) is taken apart right there, so that its runs never gather in one group; a
   mark tells the digit's group to take apart the runs that other blocks sent.

Equal groups are found by 64-bit hashes of the strings. Every pass first drops what a block of texts
can settle by itself, so a passage that a third of all texts hold sends one record per block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorflow.llm.blocks import MIX, span_hashes, split_rows, utf8
from tremorflow.llm.tables import keyed_texts
from tremorflow.session import bounded_broadcast, settle

LENGTH = 50
DIGIT_BYTES = 24
# Text whose runs one sorting group holds on average.
GROUP_BYTES = 16 << 20
# Where a block has more different runs with one first digit, they skip the second digit.
CROWD = 64
# A block's byte positions fill the low bits of its suffixes' first digits.
PLACE_BITS = np.uint64(26)
LONGEST = 1 << 26

RECORD = np.dtype([("content", "<u8"), ("digit", "<u4"), ("key", "<i8"), ("row", "<i8"), ("start", "<i4"), ("count", "<i4")])
MESSAGE = "group bigint, open boolean, records binary"
RUN = "key bigint, row bigint, start int, count int, open boolean"


def suffix_runs(body: np.ndarray, offsets: np.ndarray, length: int = LENGTH):
    """Runs of neighbouring suffixes with one first digit: first digit, first suffix, how many, text."""
    size, grams = len(body), length - DIGIT_BYTES + 1
    if size < length:
        return (np.zeros(0, np.int64),) * 4
    padded = np.concatenate([body, np.zeros(DIGIT_BYTES, np.uint8)])
    eight = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    digit = np.zeros(size, np.uint64)
    for at in range(0, DIGIT_BYTES, 8):
        digit += eight[at:at + size]
        digit *= MIX
        digit ^= digit >> np.uint64(31)
    digit *= MIX
    digit &= ~np.uint64(0) << PLACE_BITS
    digit |= np.arange(size, dtype=np.uint64)
    width = 1
    while width < grams:
        step = min(width, grams - width)
        digit = np.minimum(digit[:-step], digit[step:])
        width += step
    # A run also starts at each text's first suffix and behind its last full one.
    edge = np.ones(len(digit) + 1, bool)
    np.not_equal(digit[1:], digit[:-1], out=edge[1:-1])
    edge[offsets[:-1][offsets[:-1] < len(digit)]] = True
    behind = offsets[1:] - length + 1
    edge[behind[(behind >= 0) & (behind < len(digit))]] = True
    starts = np.flatnonzero(edge)
    starts, count = starts[:-1], np.diff(starts)
    text = np.searchsorted(offsets, starts, side="right") - 1
    full = starts + length <= offsets[text + 1]
    starts, count, text = starts[full], count[full], text[full]
    return digit[starts] >> PLACE_BITS, starts, count, text


def block_runs(body: np.ndarray, offsets: np.ndarray, length: int, longest: int = LONGEST):
    """``suffix_runs`` of a block; a single text of over ``longest`` bytes is read in pieces that overlap,
    so that each of its suffixes is in one of them."""
    for at in range(0, len(body), longest - length + 1):
        part = body[at:at + longest]
        digit, starts, count, text = suffix_runs(part, np.clip(offsets - at, 0, len(part)), length)
        yield digit, starts + at, count, text


def settle_copies(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Records in order of content and key, and for each whether a smaller key has the same content."""
    records = records[np.lexsort((records["key"], records["content"]))]
    first = np.ones(len(records), bool)
    first[1:] = records["content"][1:] != records["content"][:-1]
    lowest = records["key"][np.flatnonzero(first)][np.cumsum(first) - 1]
    return records, records["key"] > lowest


def by_digit(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Records in order of their first digit; for each digit where it starts, how many records it has and
    whether they must be taken apart: they are of several texts, or one is a mark (a count of 0)."""
    records = records[np.argsort(records["digit"], kind="stable")]
    first = np.flatnonzero(np.concatenate([[True], records["digit"][1:] != records["digit"][:-1]]))
    differ = np.minimum.reduceat(records["key"], first) != np.maximum.reduceat(records["key"], first)
    return records, first, np.diff(np.append(first, len(records))), differ | (np.minimum.reduceat(records["count"], first) == 0)


def messages(records: np.ndarray, groups: int, crowd: int = CROWD) -> Iterator[tuple[int, bool | None, bytes]]:
    """A block's records by sorting group, and whether they are open: None until the group tells. What the
    block can tell by itself goes to any group, chosen by a key, as blocks share texts but not keys."""
    records, copies = settle_copies(records)
    anywhere = int((records["key"][:1].astype(np.uint64) * MIX >> np.uint64(32))[0] % np.uint64(groups))
    if copies.any():
        yield anywhere, False, records[copies].tobytes()
    records, first, sizes, differ = by_digit(records[~copies])
    full = differ & (sizes > crowd)
    if full.any():
        crowded, marks = np.repeat(full, sizes), records[first[full]]
        yield anywhere, True, records[crowded].tobytes()
        marks["content"], marks["key"], marks["count"] = marks["digit"], 0, 0
        records = np.concatenate([records[~crowded], marks])
    group = records["digit"] % np.uint32(groups)
    order = np.argsort(group, kind="stable")
    records, group = records[order], group[order]
    cuts = np.flatnonzero(np.diff(group)) + 1
    for part, number in zip(np.split(records, cuts), group[np.concatenate([[0], cuts])]):
        # Column by column, like values compress together.
        yield int(number), None, b"".join(np.ascontiguousarray(part[name]).tobytes() for name in RECORD.names)


def unpack(columns: bytes) -> np.ndarray:
    records, at = np.empty(len(columns) // RECORD.itemsize, RECORD), 0
    for name in RECORD.names:
        records[name] = np.frombuffer(columns, RECORD[name], len(records), at)
        at += len(records) * RECORD[name].itemsize
    return records


def message_batch(found: Iterable[tuple[int, bool | None, bytes]]) -> pa.RecordBatch:
    group, opened, records = zip(*found) if (found := list(found)) else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(group, pa.int64()), pa.array(opened, pa.bool_()), pa.array(records, pa.binary())],
                                      ["group", "open", "records"])


def make_records(body: np.ndarray, key: np.ndarray, row: np.ndarray, starts: np.ndarray, count: np.ndarray, local: np.ndarray, length: int,
                 digit: np.ndarray | None) -> np.ndarray:
    """Records of runs; without a first digit, a suffix's own hash stands in for it."""
    records = np.empty(len(starts), RECORD)
    padded = np.concatenate([body, np.zeros(8, np.uint8)])
    records["content"] = span_hashes(padded, starts, count + length - 1)
    records["digit"] = (records["content"] >> np.uint64(32)) if digit is None else digit & np.uint64(0xFFFFFFFF)
    records["key"], records["row"], records["start"], records["count"] = key, row, local, count
    return records


def runs_of_texts(source: DataFrame, groups: int, length: int) -> DataFrame:
    """First pass: the runs of all texts."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            keys, marks = (batch[name].to_numpy(zero_copy_only=False) for name in ("key", "row"))
            for a, b in split_rows(offsets):
                body, cuts = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                for digit, starts, count, text in block_runs(body, cuts, length):
                    if not len(starts):
                        continue
                    records = make_records(body, keys[a:b][text], marks[a:b][text], starts, count, starts - cuts[text], length, digit)
                    yield message_batch(messages(records, groups))

    return source.mapInArrow(cut, MESSAGE)


def single_suffixes(opened: DataFrame, groups: int, length: int) -> DataFrame:
    """Second pass: every suffix of the runs that were left open (columns text, runs), on its own."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            runs = batch["runs"]
            bounds = runs.offsets.to_numpy() - runs.offsets[0].as_py()
            start, count = (runs.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
            text, key, row = np.repeat(np.arange(len(batch)), np.diff(bounds)), batch["key"].to_numpy(), batch["row"].to_numpy()
            for first in range(0, len(start), 1 << 16):
                s, c, t = start[first:first + (1 << 16)], count[first:first + (1 << 16)], text[first:first + (1 << 16)]
                local = np.repeat(s - np.cumsum(c) + c, c) + np.arange(c.sum())
                t = np.repeat(t, c)
                low, high = offsets[t[0]], offsets[t[-1] + 1]
                records = make_records(data[low:high], key[t], row[t], local + offsets[t] - low, np.ones(len(t), np.int64), local, length, None)
                yield message_batch(messages(records, groups, len(records)))

    return opened.mapInArrow(cut, MESSAGE)


def sort_groups(sent: DataFrame) -> DataFrame:
    """Runs whose text a smaller key has too (``open`` false), and runs that share their first digit
    with a different run of another text (``open`` true)."""
    def order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []
        for batch in batches:
            for number, opened, packed in zip(*(batch[name].to_pylist() for name in ("group", "open", "records"))):
                if opened is not None:
                    yield run_batch(np.frombuffer(packed, RECORD), opened)
                    continue
                if number != group and held:
                    yield from sort_group(held)
                    held = []
                group = number
                held.append(packed)
        if held:
            yield from sort_group(held)

    return sent.repartition("group").sortWithinPartitions("group").mapInArrow(order, RUN)


def sort_group(packed: list[bytes]) -> Iterator[pa.RecordBatch]:
    records, copies = settle_copies(np.concatenate([unpack(p) for p in packed]))
    yield run_batch(records[copies], False)
    rest, _, sizes, differ = by_digit(records[~copies])
    yield run_batch(rest[np.repeat(differ, sizes) & (rest["count"] > 0)], True)


def run_batch(records: np.ndarray, opened: bool) -> pa.RecordBatch:
    columns = [pa.array(np.ascontiguousarray(records[name])) for name in ("key", "row", "start", "count")]
    return pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(records), opened))], ["key", "row", "start", "count", "open"])


def tell_rows_apart(source: DataFrame) -> DataFrame:
    """Adds ``row``: a hash of the text where several rows share the key, else 0, which takes no room."""
    shared = settle(source.filter("key is not null").groupBy("key").count().filter("count > 1").select("key", F.lit(True).alias("shared")), "shared-keys")
    if shared.isEmpty():
        return source.withColumn("row", F.lit(0).cast("long"))
    return (source.join(bounded_broadcast(shared), "key", "left")
            .select("key", "text", F.when(F.col("shared"), F.xxhash64("text")).otherwise(F.lit(0).cast("long")).alias("row")))


def by_text(runs: DataFrame) -> DataFrame:
    return runs.groupBy("key", "row").agg(F.sort_array(F.collect_set(F.struct("start", "count"))).alias("runs"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``key``, ``n_bytes``, ``removed`` (start and end of each removed stretch, in UTF-8 bytes) and
    ``kept`` (the other bytes), for every row of ``docs``.

    A byte goes if some string of ``length`` bytes around it also stands in a text with a smaller key,
    judged on the texts as given. Null texts count as empty; texts shorter than ``length`` stay whole,
    and so do rows with a null key. Rows that share a key do not repeat each other."""
    source = keyed_texts(docs, key, text).withColumn("key", F.col("key").cast("long"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // GROUP_BYTES))
    source = tell_rows_apart(source)
    named = source.filter("key is not null")
    runs = settle(sort_groups(runs_of_texts(named, groups, length)), "suffix-runs")
    opened = named.join(by_text(runs.filter("open")), ["key", "row"]).select("key", "row", "text", "runs")
    single = settle(sort_groups(single_suffixes(opened, groups, length)).filter("not open"), "suffixes")
    repeats = by_text(runs.filter("not open").unionByName(single))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for value, found in zip(batch["text"], batch["runs"]):
                body = np.frombuffer((value.as_py() or "").encode(), np.uint8)
                edge = np.zeros(len(body) + 1, np.int64)
                if found.is_valid and len(found):
                    start, count = (found.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                    np.add.at(edge, start, 1)
                    np.add.at(edge, np.minimum(start + count + length - 1, len(body)), -1)
                gone = np.cumsum(edge) > 0
                ends = np.flatnonzero(np.diff(gone, prepend=False))
                removed.append([{"start": int(s), "end": int(e)} for s, e in zip(ends[::2], ends[1::2])])
                kept.append(body[~gone[:-1]].tobytes())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            sizes = pa.array([len(k) + sum(s["end"] - s["start"] for s in r) for k, r in zip(kept, removed)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["key"], sizes, pa.array(removed, span), pa.array(kept, pa.binary())],
                                             ["key", "n_bytes", "removed", "kept"])

    joined = source.join(repeats, ["key", "row"], "left").select("key", "text", "runs")
    return joined.mapInArrow(cut, "key bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary") \
        .withColumnRenamed("key", key)


def repeat_digest(cleaned: DataFrame, key: str = "doc_id") -> DataFrame:
    """Sizes of what was removed, and the digest of the bytes that stay."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return cleaned.select(key, "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))
