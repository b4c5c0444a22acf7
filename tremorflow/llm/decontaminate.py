"""Find benchmark passages inside texts with a prefix-filtered containment join.

A benchmark item is cut into windows of consecutive words. A text can only contain a window if it
holds the window's rarest word, so that one word (the window's prefix in order of rarity over the
whole corpus) is what texts and windows are joined on. Each place where it stands fixes where the
window would have to start; places where the window would leave the text fall out, and the rest are
compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorflow.llm.blocks import span_hashes, split_rows, utf8, words_of
from tremorflow.llm.tables import keyed_texts
from tremorflow.session import settle

WINDOW_WORDS = 13
# A text is contaminated when hit words make up at least one in this many of its words.
HIT_SHARE = 20
# Benchmark text that one pass holds in memory; a larger benchmark takes several passes.
PASS_BYTES = 4 << 20


@dataclass
class Windows:
    """Benchmark words in item order, and the windows over them sorted by their rarest word."""

    words: np.ndarray      # hash of each word
    spelled: list[bytes]   # the word itself
    first: np.ndarray      # each window's first word
    length: np.ndarray
    item: np.ndarray
    rare: np.ndarray       # hash of the window's rarest word
    offset: np.ndarray     # its place in the window
    sieve: np.ndarray      # low 16 bits of hashes that are some window's rarest word


def word_hashes(data: np.ndarray, offsets: np.ndarray):
    folded, starts, ends, first = words_of(data, offsets)
    return folded, starts, ends, first, span_hashes(folded, starts, ends - starts)


def sieve_of(hashes: np.ndarray) -> np.ndarray:
    sieve = np.zeros(1 << 16, bool)
    sieve[(hashes & np.uint64(0xFFFF)).astype(np.int64)] = True
    return sieve


def sift(hashes: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    return np.flatnonzero(sieve[(hashes & np.uint64(0xFFFF)).astype(np.uint16)])


def corpus_counts(source: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each of the given words (sorted hashes) stands in all texts."""
    shared, sieve = source.sparkSession.sparkContext.broadcast(words), sieve_of(words)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known = np.zeros(len(shared.value), np.int64), shared.value
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in split_rows(offsets):
                seen = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])[4]
                seen = seen[sift(seen, sieve)]
                at = np.minimum(np.searchsorted(known, seen), len(known) - 1)
                total += np.bincount(at[known[at] == seen], minlength=len(known))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["word", "n"])

    counts = np.zeros(len(words), np.int64)
    for row in source.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row.word] = row.n
    return counts


def build_windows(items: pa.Table, source: DataFrame, size: int) -> Windows | None:
    """Windows of the items, each with its rarest word over ``source``; None if no item has a word."""
    data, offsets = utf8(items["text"].combine_chunks())
    folded, starts, ends, first, words = word_hashes(data, offsets)
    if not len(words):
        return None
    known, place = np.unique(words, return_inverse=True)
    counts = corpus_counts(source, known)[place]
    n_words = np.diff(first)
    length = np.minimum(n_words, size)
    n_windows = np.where(n_words > 0, n_words - length + 1, 0)
    item = np.repeat(np.arange(len(items)), n_windows)
    begin = first[:-1][item] + np.arange(len(item)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    length = length[item]
    rarest, least = np.zeros(len(item), np.int64), counts[begin]
    for step in range(1, int(length.max())):
        at = np.minimum(begin + step, len(words) - 1)
        better = (step < length) & (counts[at] < least)
        rarest[better], least[better] = step, counts[at[better]]
    rare = words[begin + rarest]
    order = np.argsort(rare, kind="stable")
    text = folded.tobytes()
    return Windows(words, [text[s:e] for s, e in zip(starts, ends)], begin[order], length[order], item[order], rare[order],
                   rarest[order], sieve_of(rare))


def find_windows(data: np.ndarray, offsets: np.ndarray, windows: Windows):
    """Word counts per text, and (start word, window) of every occurrence; words count over all texts."""
    folded, starts, ends, first, words = word_hashes(data, offsets)
    place = sift(words, windows.sieve)
    low = np.searchsorted(windows.rare, words[place], side="left")
    many = np.searchsorted(windows.rare, words[place], side="right") - low
    window = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    place = np.repeat(place, many)
    text = np.searchsorted(first, place, side="right") - 1
    start = place - windows.offset[window]
    fits = (start >= first[text]) & (start + windows.length[window] <= first[text + 1])
    start, window = start[fits], window[fits]
    for step in range(int(windows.length.max())):
        inside = step < windows.length[window]
        at, own = np.minimum(start + step, len(words) - 1), np.minimum(windows.first[window] + step, len(windows.words) - 1)
        same = ~inside | (words[at] == windows.words[own])
        start, window = start[same], window[same]
    body = folded.tobytes()
    exact = [all(body[starts[s + i]:ends[s + i]] == windows.spelled[f + i] for i in range(n))
             for s, f, n in zip(start.tolist(), windows.first[window].tolist(), windows.length[window].tolist())]
    exact = np.array(exact, bool)
    return first, start[exact], window[exact]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                   item_text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """``key``, ``n_words``, ``hits`` (first word and end of each stretch of words that lie in an
    occurrence of a window) and ``items`` (distinct ids of the items found), for every row of ``docs``.

    Words are runs of ASCII letters and digits and all non-ASCII characters, A-Z lower-cased. An item
    of fewer than ``size`` words is one window; one without words is never found. Null texts have no
    words. Items with a null id mark words as hit but add no id; repeated items and rows are harmless."""
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).filter("text is not null")
    passes = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES))
    source = keyed_texts(docs, key, text)
    state = (source.withColumn("n_words", F.lit(0).cast("long")).withColumn("hits", F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)"))
             .withColumn("items", F.expr(f"cast(array() as array<{items.schema['item'].dataType.simpleString()}>)")))
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).toArrow()
        state = add_hits(state, part, build_windows(part, source, size))
        if number + 1 < passes:
            state = settle(state, "benchmark-hits")
    return state.select(F.col("key").alias(key), "n_words", "hits", "items")


def add_hits(state: DataFrame, items: pa.Table, windows: Windows | None) -> DataFrame:
    """``state`` with word counts set, and the stretches and ids of these windows added."""
    shared = state.sparkSession.sparkContext.broadcast((windows, items["item"].combine_chunks()))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, ids = shared.value
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in split_rows(offsets):
                body, cuts = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                if windows is None:
                    first, start, window = words_of(body, cuts)[3], np.zeros(0, int), np.zeros(0, int)
                else:
                    first, start, window = find_windows(body, cuts, windows)
                rows = batch.slice(a, b - a)
                hits, found = rows["hits"].to_pylist(), rows["items"].to_pylist()
                texts = np.searchsorted(first, start, side="right") - 1
                for row, s, w in zip(texts.tolist(), (start - first[texts]).tolist(), window.tolist()):
                    hits[row].append({"start": s, "end": s + int(windows.length[w])})
                    found[row].append(ids[int(windows.item[w])].as_py())
                for row in set(texts.tolist()):
                    hits[row] = merged(hits[row])
                    found[row] = sorted({i for i in found[row] if i is not None})
                columns = {"n_words": pa.array(np.diff(first)), "hits": pa.array(hits, batch.schema.field("hits").type),
                           "items": pa.array(found, batch.schema.field("items").type)}
                yield pa.RecordBatch.from_arrays([columns.get(name, rows[name]) for name in rows.schema.names], rows.schema.names)

    return state.mapInArrow(search, state.schema)


def merged(spans: list[dict]) -> list[dict]:
    """Spans as disjoint stretches in order."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def contamination(hits: DataFrame, key: str = "doc_id", share: int = HIT_SHARE) -> DataFrame:
    """Counts, the digest of the found ids sorted as strings, and whether a text counts as contaminated."""
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return (hits.withColumn("n_hit", n_hit)
            .select(key, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))).alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the texts that hold too much benchmark text; rows with a null key stay.

    Rows that share a key count as one text, which goes if any of them holds too much."""
    tainted = contamination(benchmark_hits(docs, benchmark, key, text), key).filter("contaminated").select(key)
    return docs.join(tainted, key, "left_anti")
