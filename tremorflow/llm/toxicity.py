"""Score texts for toxicity with a small recurrent network, trained here on labelled texts.

The network reads windows of words. Each word enters with a learned vector for the whole word and with
those of all short character strings in it, so that unseen forms and compounds still show what they hold. A gated recurrent layer reads
the window in both directions, attention picks out the words that matter, and one output scores the
window. All overlapping windows of a text are scored; a logistic model over their mean and highest score
gives the text's score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorflow.llm.blocks import MIX, span_hashes, split_rows, utf8, words_of
from tremorflow.llm.tables import keyed_texts
from tremorflow.session import settle

WINDOW, STRIDE = 32, 16
WORDS, GRAMS = 1 << 13, 1 << 13
# Lengths of the character strings that a word is read by.
GRAM_CHARS = (2, 3, 4)
WIDTH, UNITS = 8, 8
# Labelled texts of each class, and windows of these, that training uses at most (about; chosen by hash).
TRAIN_TEXTS = 4_000
TRAIN_WINDOWS = 60_000
# A window of more bytes is scored, but not learned from, so that what the driver receives stays bounded.
WINDOW_BYTES = 1_024
BATCH, RATE = 256, 0.01
# Passes over the windows: one is enough for this many steps; small samples get more. Further passes teach texts by heart.
STEPS, MOST_PASSES = 200, 4


class Spellings(NamedTuple):
    """Distinct words: each one's place in the word table, and the places of its character strings in theirs.

    Word i has the strings ``grams[cuts[i]:cuts[i + 1]]``."""
    word: np.ndarray
    grams: np.ndarray
    cuts: np.ndarray

    def take(self, chosen: np.ndarray) -> Spellings:
        sizes = np.diff(self.cuts)[chosen]
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        return Spellings(self.word[chosen], self.grams[np.repeat(self.cuts[chosen] - cuts[:-1], sizes) + np.arange(cuts[-1])], cuts)


def spell(body: np.ndarray, cuts: np.ndarray) -> tuple[Spellings, np.ndarray, np.ndarray]:
    """The distinct words of a block of texts, which of them each word is, and each text's first word."""
    folded, starts, ends, first = words_of(body, cuts)
    hashes, at, which = np.unique(span_hashes(folded, starts, ends - starts), return_index=True, return_inverse=True)
    starts, sizes = starts[at], (ends - starts)[at]
    place = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    opens = folded[place] & 0xC0 != 0x80  # the first byte of a character
    char, word = place[opens], np.repeat(np.arange(len(at)), sizes)[opens]
    behind = np.cumsum(np.bincount(word, minlength=len(at)))
    grams, owner = [], []
    for n in GRAM_CHARS:
        # A word of fewer characters is one string.
        stop = np.arange(len(char)) + n
        inside = stop < behind[word]
        end = np.where(inside, char[np.minimum(stop, len(char) - 1)], (starts + sizes)[word])
        kept = (stop <= behind[word]) | (char == starts[word])
        grams.append(span_hashes(folded, char[kept], (end - char)[kept]) >> np.uint64(51))
        owner.append(word[kept])
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    spellings = Spellings((hashes >> np.uint64(51)).astype(np.uint16), np.concatenate(grams)[order].astype(np.uint16),
                          np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(at)))]))
    return spellings, which, first


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text of every window. The last window of a text ends with its last word."""
    n = np.diff(first)
    count = np.where(n > 0, np.maximum(-(-(n - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(n)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return first[text] + np.minimum(number * STRIDE, np.maximum(n[text] - WINDOW, 0)), np.minimum(n[text], WINDOW), text


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Parameters, scores and gradients. Arrays over words are (direction, unit, window)."""

    def __init__(self, seed: int = 0):
        draw = lambda *shape, scale: np.random.default_rng([seed, *shape]).normal(0, scale, shape).astype(np.float32)
        self.p = {"word": draw(WORDS, WIDTH, scale=0.1), "gram": draw(GRAMS, WIDTH, scale=0.1),
                  "enter": draw(2 * WIDTH, 6 * UNITS, scale=0.3), "shift": np.zeros(6 * UNITS, np.float32),
                  "recur": draw(2, 3 * UNITS, UNITS, scale=0.3), "attend": draw(2 * UNITS, scale=0.1),
                  "out": draw(2 * UNITS, scale=0.3), "level": np.zeros(1, np.float32)}

    def vectors(self, words: Spellings) -> np.ndarray:
        grams = np.add.reduceat(self.p["gram"][words.grams], words.cuts[:-1]) / self.spread(words)
        return np.hstack([self.p["word"][words.word], grams])

    def spread(self, words: Spellings) -> np.ndarray:
        """What the sum of a word's string vectors is divided by, so that long words weigh like short ones."""
        return np.sqrt(np.diff(words.cuts))[:, None].astype(np.float32)

    def inputs(self, words: Spellings) -> np.ndarray:
        """What each distinct word adds to the gates of both directions: (words, 2 x 3 units)."""
        return self.vectors(words) @ self.p["enter"] + self.p["shift"]

    def read(self, inputs: np.ndarray, start: np.ndarray, length: np.ndarray, keep: bool = False):
        """Window scores before the logistic function; with ``keep`` also what the gradient needs."""
        recur, u = self.p["recur"], UNITS
        state = np.zeros((2, u, len(start)), np.float32)
        states = np.empty((WINDOW, 2, u, len(start)), np.float32)
        steps = []
        for t in range(WINDOW):
            places = [np.minimum(start + s, len(inputs) - 1) for s in (t, WINDOW - 1 - t)]
            x = np.stack([inputs[places[d], d * 3 * u:(d + 1) * 3 * u].T for d in (0, 1)])
            inside = np.stack([t < length, WINDOW - 1 - t < length])[:, None]
            h = recur @ state
            gates = sigmoid(x[:, :2 * u] + h[:, :2 * u])
            z, r = gates[:, :u], gates[:, u:]
            new = np.tanh(x[:, 2 * u:] + r * h[:, 2 * u:])
            before, state = state, (new + z * (state - new)) * inside
            states[t, 0], states[WINDOW - 1 - t, 1] = state[0], state[1]
            if keep:
                steps.append((before, z, r, new, h[:, 2 * u:], inside, places))
        joined = states.reshape(WINDOW, 2 * u, -1)
        weight = np.einsum("u,tuw->tw", self.p["attend"], joined)
        weight = np.exp(weight - weight.max(axis=0)) * (np.arange(WINDOW)[:, None] < length)
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tw,tuw->uw", weight, joined)
        score = self.p["out"] @ pooled + self.p["level"]
        return (score, steps, joined, weight, pooled) if keep else score

    def gradient(self, words: Spellings, which: np.ndarray, start: np.ndarray, length: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy over windows. Every one of ``words`` occurs in ``which``."""
        p, u = self.p, UNITS
        score, steps, joined, weight, pooled = self.read(self.inputs(words)[which], start, length, keep=True)
        error = (sigmoid(score) - target) / len(target)
        grad = {"out": pooled @ error, "level": np.array([error.sum()]), "recur": np.zeros_like(p["recur"])}
        to_pooled = p["out"][:, None] * error
        to_weight = np.einsum("uw,tuw->tw", to_pooled, joined)
        to_attend = weight * (to_weight - (weight * to_weight).sum(axis=0))
        grad["attend"] = np.einsum("tw,tuw->u", to_attend, joined)
        to_states = (weight[:, None] * to_pooled + to_attend[:, None] * p["attend"][:, None]).reshape(WINDOW, 2, u, -1)
        to_inputs = np.zeros((len(which), 6 * u), np.float32)
        back = np.zeros_like(steps[0][0])
        for t in range(WINDOW - 1, -1, -1):
            before, z, r, new, h, inside, places = steps[t]
            back = (back + np.stack([to_states[t, 0], to_states[WINDOW - 1 - t, 1]])) * inside
            to_new = back * (1 - z) * (1 - new * new)
            gates = np.concatenate([back * (before - new) * z * (1 - z), to_new * h * r * (1 - r)], axis=1)
            to_h = np.concatenate([gates, to_new * r], axis=1)
            grad["recur"] += to_h @ before.transpose(0, 2, 1)
            back = back * z + p["recur"].transpose(0, 2, 1) @ to_h
            to_x = np.concatenate([gates, to_new], axis=1)
            for d in (0, 1):
                # Windows of a batch do not overlap in place, so each place gets one addition.
                to_inputs[places[d], d * 3 * u:(d + 1) * 3 * u] += (to_x[d] * inside[d]).T
        counts = np.bincount(which)
        to_inputs = np.add.reduceat(to_inputs[np.argsort(which, kind="stable")], np.cumsum(counts) - counts)
        grad["enter"], grad["shift"] = self.vectors(words).T @ to_inputs, to_inputs.sum(axis=0)
        to_vectors = to_inputs @ p["enter"].T
        grad["word"], grad["gram"] = np.zeros_like(p["word"]), np.zeros_like(p["gram"])
        np.add.at(grad["word"], words.word, to_vectors[:, :WIDTH])
        np.add.at(grad["gram"], words.grams, np.repeat(to_vectors[:, WIDTH:] / self.spread(words), np.diff(words.cuts), axis=0))
        return grad


def train_network(words: Spellings, which: np.ndarray, first: np.ndarray, toxic: np.ndarray, seed: int = 0) -> Network:
    """The network, trained on all windows of some texts; a window counts as toxic if its text does."""
    network, random = Network(seed), np.random.default_rng(seed)
    start, length, text = windows(first)
    moment = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in network.p.items()}
    step = 0
    for _ in range(min(MOST_PASSES, -(-STEPS * BATCH // len(start))) if len(start) else 0):
        for chosen in np.array_split(random.permutation(len(start)), -(-len(start) // BATCH)):
            # The batch's words are laid out window by window, each with room for a full window.
            place = np.minimum(start[chosen][:, None] + np.arange(WINDOW), len(which) - 1).ravel()
            present, batch = np.unique(which[place], return_inverse=True)
            grads = network.gradient(words.take(present), batch, np.arange(len(chosen)) * WINDOW, length[chosen], toxic[text[chosen]].astype(np.float32))
            step += 1
            for name, g in grads.items():
                m, v = moment[name]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                network.p[name] -= (RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return network


def fit_weights(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The weights of a text's mean and highest window score, and a constant. Without texts of both classes
    nothing can be told apart, and the weights give every text a score of 0."""
    if len(np.unique(toxic)) < 2:
        return np.array([0.0, 0.0, -np.inf])
    features, model = np.hstack([features, np.ones((len(toxic), 1))]), np.zeros(3)
    for _ in range(30):  # Newton steps
        guess = sigmoid(features @ model)
        curve = (features * (guess * (1 - guess) + 1e-6)[:, None]).T @ features + 1e-2 * np.eye(3)
        model -= np.linalg.solve(curve, features.T @ (guess - toxic) + 1e-2 * model)
    return model


def text_features(network: Network, words: Spellings, which: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean and highest window score of every text; zeros for a text without words."""
    start, length, text = windows(first)
    out = np.zeros((len(first) - 1, 2))
    if len(start):
        inputs, scores, at = network.inputs(words), np.empty(len(start)), 0
        while at < len(start):
            # A stretch of windows over neighbouring words, so that their inputs are laid out once.
            stop = min(at + 2_048, len(start))
            low, high = start[at], start[stop - 1] + length[stop - 1]
            scores[at:stop] = sigmoid(network.read(inputs[which[low:high]], start[at:stop] - low, length[at:stop]))
            at = stop
        begins = np.flatnonzero(np.diff(text, prepend=-1))
        out[text[begins]] = np.stack([np.add.reduceat(scores, begins) / np.diff(np.append(begins, len(text))),
                                      np.maximum.reduceat(scores, begins)], axis=1)
    return out


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, limit: int) -> DataFrame:
    """``key``, ``text`` and ``toxic`` of at most about ``limit`` labelled texts of each class, chosen by a hash of their keys."""
    rows = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    step = F.when(F.col("toxic") == 1, -(-counts.get(1, 1) // limit)).otherwise(-(-counts.get(0, 1) // limit))
    # The sample's size is bounded, so its keys can go to every executor.
    return settle(keyed_texts(docs, key, text).join(F.broadcast(rows.filter(F.pmod(F.xxhash64("key"), step) == 0)), "key"), "toxicity-sample")


def windows_to_learn(sample: DataFrame, most: int) -> DataFrame:
    """``toxic`` and ``text`` of about ``most`` windows of the sample, or of all if there are fewer."""
    def blocks(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in split_rows(offsets):
                folded, starts, ends, first = words_of(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                start, length, text = windows(first)
                yield batch.slice(a, b - a), folded, starts[start], ends[start + length - 1] - starts[start], text

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([sum(len(found[-1]) for found in blocks(batches))])], ["n"])

    source = sample.select("toxic", "text", F.xxhash64("key").alias("salt"))
    total = source.mapInArrow(count, "n bigint").agg(F.sum("n")).first()[0] or 1
    share = min(1.0, most / total)

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, folded, at, size, text in blocks(batches):
            draw = (span_hashes(folded, at, size) ^ rows["salt"].to_numpy().view(np.uint64)[text]) * MIX
            kept = np.flatnonzero(((draw >> np.uint64(11)) < share * 2 ** 53) & (size <= WINDOW_BYTES))
            found = [folded[a:a + n].tobytes().replace(b"\0", b" ") for a, n in zip(at[kept].tolist(), size[kept].tolist())]
            yield pa.RecordBatch.from_arrays([rows["toxic"].take(pa.array(text[kept])), pa.array(found, pa.binary()).cast(pa.string())], ["toxic", "text"])

    return source.mapInArrow(choose, "toxic int, text string")


def train_on(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, limit: int = TRAIN_TEXTS) -> tuple[Network, np.ndarray]:
    """The network and its weights, from at most about ``limit`` labelled texts of each class. The driver gets a
    bounded number of short windows; the texts themselves are read where they lie."""
    sample = labelled_sample(docs, labels, key, text, label, limit)
    found = windows_to_learn(sample, TRAIN_WINDOWS).toArrow()
    network = train_network(*spell(*utf8(found["text"].cast(pa.large_string()).combine_chunks())), found["toxic"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in spelled_blocks(batch):
                mean, highest = text_features(shared.value, *block).T
                yield pa.RecordBatch.from_arrays([rows["toxic"], pa.array(mean), pa.array(highest)], ["toxic", "mean", "highest"])

    scores = sample.select("toxic", "text").mapInArrow(features, "toxic int, mean double, highest double").toArrow()
    return network, fit_weights(np.stack([scores["mean"].to_numpy(), scores["highest"].to_numpy()], axis=1), scores["toxic"].to_numpy())


def spelled_blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, tuple[Spellings, np.ndarray, np.ndarray]]]:
    """The batch in blocks of bounded size, with the words of each."""
    data, offsets = utf8(batch["text"])
    for a, b in split_rows(offsets):
        yield batch.slice(a, b - a), spell(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   held_out: F.Column | None = None) -> DataFrame:
    """``key``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 for a score of at least 0.5), for every row.

    ``held_out`` is a condition on ``key``; labels of rows for which it holds are not learned from (by
    default, of every fifth row by checksum). Only the text enters a score. Null and empty texts get the
    score of a text without any window. Labels other than 0 and 1, and null keys, teach nothing; without
    labels of both kinds every text scores 0."""
    apart = held_out if held_out is not None else F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0
    network = docs.sparkSession.sparkContext.broadcast(train_on(docs, labels.filter(~apart), key, text, label))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, model = network.value
        for batch in batches:
            for rows, block in spelled_blocks(batch):
                yield pa.RecordBatch.from_arrays([rows["key"], pa.array(sigmoid(text_features(net, *block) @ model[:2] + model[2]))], ["key", "score"])

    source = keyed_texts(docs, key, text)
    scored = source.mapInArrow(score, f"key {source.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)
    return scored.select(key, F.coalesce(apart, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
