"""Phrases whose words stand together far more often than chance, from a weighted de Bruijn graph.

Texts fall into pieces at punctuation and line ends, and no phrase crosses a piece. The graph's edges are
the longest phrases looked at, five words; an edge joins the two four-word nodes that overlap in it, and
its weight is how often it occurs. Runs of edges without a fork and of equal weight are compacted into
one path. Shorter phrases are never counted in the texts: a phrase is either followed by a word, and then
in a phrase one word longer, or it ends a piece. So its count is the flow out of it plus the piece ends.

Before the graph is built, pieces are cut between words that rarely stand side by side, as no frequent
phrase holds such a pair. Which pairs are frequent travels as a bit table of fixed size; a wrong bit
leaves a piece longer and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorflow.llm.blocks import MIX, span_hashes, utf8, words_of
from tremorflow.session import bounded_broadcast, settle

LONGEST = 5
LEAST_COUNT = 100
TOP = 2_000
NO_LANGUAGE = "und"
BLOCK_BYTES = 2 << 20
# Bits of the table of frequent pairs, as a power of two: 16 MB.
TABLE_BITS = 27
# Rounds of joining neighbouring paths; each leaves about two thirds of a long run's paths.
COMPACTIONS = 3

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"
# A-Z turn to a-z and separators to 0. The byte 0 itself is part of a word, and stands as 255, which no text holds.
FOLDED = np.array([0 if c in PIECE_ENDS + SPACES else c + 32 if 65 <= c <= 90 else c or 255 for c in range(256)], np.uint8)
ENDS_PIECE = np.isin(np.arange(256), list(PIECE_ENDS))


class Words:
    """The words of one block of texts: where they stand, their hashes, and which follow each other."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.folded, self.starts, self.ends, first = words_of(data, offsets, FOLDED)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.language = languages[text]
        stops = np.searchsorted(np.flatnonzero(ENDS_PIECE[data]), self.starts)
        self.joined = (stops[1:] == stops[:-1]) & (text[1:] == text[:-1])

    def pairs(self, seeds: np.ndarray) -> np.ndarray:
        """A hash of each word with the next one and the language, which ``seeds`` stand for."""
        word = span_hashes(self.folded, self.starts, self.ends - self.starts)
        mixed = ((word[:-1] * MIX) ^ (word[1:] + seeds[self.language[1:]])) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(32))

    def phrases(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The text from word ``first`` to word ``last``, with single spaces between words."""
        count = last - first + 1
        word = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        size = self.ends[word] - self.starts[word] + 1
        stop = np.cumsum(size)
        at = np.repeat(self.starts[word] - stop + size, size) + np.arange(stop[-1] if len(stop) else 0)
        joined = self.folded[at]
        joined[joined == 255] = 0
        joined[stop - 1] = 32
        closing = np.concatenate([[0], stop[np.cumsum(count) - 1]])
        keep = np.ones(len(joined), bool)
        keep[closing[1:] - 1] = False
        ends = closing - np.arange(len(closing))
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(joined[keep]))


def word_blocks(batch: pa.RecordBatch) -> Iterator[tuple[Words, pa.Array]]:
    """The words of a batch's texts, in blocks that end where a piece or a text does, and its languages."""
    data, offsets = utf8(batch["text"])
    languages = batch["lang"].dictionary_encode()
    stops = np.union1d(np.flatnonzero(ENDS_PIECE[data]) + 1, offsets)
    first = 0
    while first < len(data):
        last = stops[np.searchsorted(stops, first + BLOCK_BYTES, side="right") - 1]
        last = int(last if last > first else stops[np.searchsorted(stops, first, side="right")])
        words = Words(data[first:last], np.clip(offsets, first, last) - first, languages.indices.to_numpy())
        if len(words.starts):
            yield words, languages.dictionary
        first = last


def language_seeds(languages: pa.Array) -> np.ndarray:
    """A number for every language, the same in every batch."""
    names = np.array([int.from_bytes(name.encode()[:8], "little") for name in languages.to_pylist()], np.uint64)
    return (names + np.uint64(1)) * MIX


def frequent_pair_table(texts: DataFrame, least: int, bits: int) -> np.ndarray:
    """A bit table in which the bit of every pair of neighbouring words that occurs ``least`` times or more is set."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, languages in word_blocks(batch):
                pairs, n = np.unique(words.pairs(language_seeds(languages))[words.joined], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])

    place, bit = F.shiftrightunsigned("pair", 64 - bits), F.expr("shiftleft(1L, cast(place % 64 as int))")
    frequent = texts.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    found = frequent.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("slot")).agg(F.bit_or(bit).alias("set")).toArrow()
    table = np.zeros(1 << bits - 6, np.uint64)
    table[found["slot"].to_numpy()] = found["set"].to_numpy().view(np.uint64)
    return table


def edges_and_ends(texts: DataFrame, table: np.ndarray, bits: int, longest: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n``: how often every phrase of ``longest`` words occurs, and
    how often pieces end with every shorter phrase, the longest that the piece allows."""
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for batch in batches:
            for words, languages in word_blocks(batch):
                place = words.pairs(language_seeds(languages)) >> np.uint64(64 - bits)
                together = words.joined & ((frequent[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)) == 1)
                at = np.arange(len(words.starts))
                begins = np.maximum.accumulate(np.where(np.append(True, ~together), at, 0))
                last_of_edge = at[at - begins >= longest - 1]
                last_of_piece = at[np.append(~together, True)]
                first_of_end = np.maximum(begins[last_of_piece], last_of_piece - longest + 2)
                first = np.concatenate([last_of_edge - longest + 1, first_of_end])
                last = np.concatenate([last_of_edge, last_of_piece])
                rows = pa.table({"lang": languages.take(pa.array(words.language[last])), "phrase": words.phrases(first, last),
                                 "words": pa.array((last - first + 1).astype(np.int32))})
                counted = rows.group_by(["lang", "phrase", "words"]).aggregate([([], "count_all")])
                yield from counted.rename_columns(["lang", "phrase", "words", "n"]).to_batches()

    return (texts.mapInArrow(cut, "lang string, phrase string, words int, n bigint")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")))


def starting(phrase: str, words: int) -> F.Column:
    """The first words of a phrase."""
    return F.substring_index(phrase, " ", words)


def ending(phrase: str, words: int) -> F.Column:
    """The last words of a phrase."""
    return F.substring_index(phrase, " ", -words)


def compact_paths(edges: DataFrame, longest: int, rounds: int = COMPACTIONS) -> DataFrame:
    """``lang``, ``path`` and ``n``: the edges, with runs of them joined into longer paths.

    Two paths are joined at a node where one ends and one begins, no other touches it, and both have the
    same weight. In each round a node joins its paths only if its hash is smaller than those of the paths'
    other ends, so that no path is taken twice."""
    node = longest - 1
    paths = edges.select("lang", F.col("phrase").alias("path"), "n")
    for number in range(rounds):
        begins = F.struct(starting("path", node).alias("node"), F.lit(True).alias("begins"))
        ends = F.struct(ending("path", node).alias("node"), F.lit(False).alias("begins"))
        touching = paths.select("lang", "path", "n", F.inline(F.array(begins, ends)))
        into, out = F.when(~F.col("begins"), F.struct("path", "n")), F.when(F.col("begins"), F.struct("path", "n"))
        nodes = touching.groupBy("lang", "node").agg(F.count(into).alias("ins"), F.count(out).alias("outs"), F.max(into).alias("a"), F.max(out).alias("b"))
        order = [F.xxhash64(F.lit(number), c) for c in (F.col("node"), starting("a.path", node), ending("b.path", node))]
        joined = settle(nodes.filter("ins = 1 and outs = 1 and a.n = b.n").filter((order[0] < order[1]) & (order[0] < order[2])), "joined-paths")
        longer = joined.select("lang", F.concat("a.path", F.substring("b.path", F.length("node") + 1, F.length("b.path"))).alias("path"), F.col("a.n").alias("n"))
        taken = joined.select("lang", F.explode(F.array("a.path", "b.path")).alias("path"))
        paths = settle(paths.join(taken, ["lang", "path"], "left_anti").unionByName(longer), "paths")
    return paths


def phrase_counts(paths: DataFrame, single: DataFrame, ends: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``f`` of every phrase of up to ``longest`` words that occurs ``least``
    times or more, and of every single word, from compacted paths, ``single`` edges and piece ends."""
    words = F.split("path", " ")
    steps = F.sequence(F.lit(1), F.size(words) - longest + 1)
    level = paths.select("lang", F.explode(F.transform(steps, lambda i: F.array_join(F.slice(words, i, longest), " "))).alias("phrase"), F.col("n").alias("f")).unionByName(single)
    levels = [level]
    for size in range(longest - 1, 0, -1):
        flow = level.select("lang", starting("phrase", size).alias("phrase"), "f")
        stop = ends.filter(F.col("words") >= size).select("lang", ending("phrase", size).alias("phrase"), F.col("n").alias("f"))
        level = settle(flow.unionByName(stop).groupBy("lang", "phrase").agg(F.sum("f").alias("f")), f"phrases-{size}")
        levels.append(level)
    found = None
    for size, level in zip(range(longest, 0, -1), levels):
        kept = level.filter(F.col("f") >= least) if size > 1 else level
        kept = kept.withColumn("words", F.lit(size))
        found = kept if found is None else found.unionByName(kept)
    return found


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, top: int = TOP, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """The phrases of two to ``longest`` words that stand together most strongly, per language: ``lang``,
    ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l`` and ``r`` (the counts of its two parts where it
    holds together worst), ``n`` (all words of the language) and ``score``, 1000 * a * n / (l * r) rounded down.

    Only phrases that occur ``least`` times count, and a phrase that occurs only inside one longer phrase is
    left to that. Each language gives its ``top`` phrases; ties go to the more frequent phrase, then to the
    first in byte order. A-Z are lower-cased. A null text is empty, a null language is 'und'; repeated rows
    count each time. Texts without frequent phrases and empty tables give no rows."""
    texts = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))
    table = frequent_pair_table(texts, least, TABLE_BITS)
    graph = settle(edges_and_ends(texts, table, TABLE_BITS, longest), "phrase-graph")
    edges = graph.filter(F.col("words") == longest)
    # Runs of rare edges are never reported, so these stay single.
    rare = edges.filter(F.col("n") < least).select("lang", "phrase", F.col("n").alias("f"))
    paths = compact_paths(edges.filter(F.col("n") >= least), longest)
    counts = phrase_counts(paths, rare, graph.filter(F.col("words") < longest), longest, least)
    totals = counts.filter("words = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = settle(counts.filter(F.col("f") >= least), "frequent-phrases")
    phrases = frequent.filter("words > 1")

    inner = phrases.filter("words > 2").select("lang", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"), "f").distinct()
    whole = phrases.join(inner, ["lang", "phrase", "f"], "left_anti")
    cuts = whole.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "*", F.expr("substring_index(phrase, ' ', cut)").alias("left"), F.expr("substring_index(phrase, ' ', cut - words)").alias("right"))
    parts = frequent.select("lang", "phrase", "f")
    exact = {name: F.col(name).cast("decimal(38,0)") for name in "alrn"}
    scored = (cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
              .join(bounded_broadcast(totals), "lang")
              .withColumn("score", F.call_function("div", exact["a"] * exact["n"] * 1000, exact["l"] * exact["r"])))
    worst = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("w"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (worst.select("lang", "phrase", "a", "w.l", "w.r", "n", "w.score").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"))
