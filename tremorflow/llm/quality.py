"""Score text quality without hand labels: heuristics vote, their accuracies are estimated, and what
they agree on trains a scorer.

Each heuristic labeller looks for one fault or virtue of a text and votes only if it finds it. Expectation
maximisation over the patterns of votes estimates how often each labeller is right and how likely each
pattern means a good text. Those likelihoods are the training labels of a linear model over hashed
three-character shapes, which scores every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorflow.llm.blocks import span_hashes, split_rows, utf8, words_of
from tremorflow.llm.tables import keyed_texts

# Texts that train the scorer: about this many, chosen by a hash of their keys.
TRAIN_TEXTS = 6_000
FEATURES = 1_024
# Fewer words say too little for any vote.
LEAST_WORDS = 5

# Labellers that call a text bad above the given share.
FAULTS = {
    "marks": 0.03,        # bytes that are neither letters, digits, white space nor punctuation
    "capitals": 0.50,     # capitals among ASCII letters
    "repeats": 0.20,      # words equal to the word before
    "bare_marks": 0.10,   # words without a letter or digit
    "mark_ends": 0.50,    # words that end with neither a letter nor a digit
}
# Labellers that call a text good if its shares lie within bounds.
VIRTUES = {
    "varied": {"repeats": (0, 0.05), "marks": (0, 0.01)},
    "sentences": {"repeats": (0, 0.05), "mark_ends": (0.02, 0.35), "capitals": (0, 0.30)},
}
LABELLERS = [*FAULTS, *VIRTUES]
# A labeller's vote never counts for the opposite of what it says.
LEAST_ACCURACY = 0.51

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
UNSPACED = np.where(SPACES, 0, np.arange(256)).astype(np.uint8)
ORDINARY = np.array([c >= 128 or chr(c).isalnum() or chr(c) in " \t\n\r\v\f.,;:!?'\"()-" for c in range(256)])
LETTERS = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
# Shapes: a small letter, a capital, a digit, white space; every other sign stands for itself.
SHAPES = np.array([97 if c >= 128 or chr(c).islower() else 65 if chr(c).isupper() else 57 if chr(c).isdigit() else 32 if SPACES[c] else c
                   for c in range(256)], np.uint8)
REPEATED = 1


def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def between(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """How many flags are set between neighbouring cuts."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[cuts])


def measure(body: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's shares in the order of FAULTS and its number of words; the hashed shape at every byte."""
    folded, starts, ends, first = words_of(body, cuts, UNSPACED)
    words = span_hashes(folded, starts, ends - starts)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[first[:-1][first[:-1] < len(words)]] = False
    n_words = np.diff(first)
    upper, lower = (body >= 65) & (body <= 90), (body >= 97) & (body <= 122)
    letters = np.concatenate([[0], np.cumsum(LETTERS[body])])
    capitals = between(upper, cuts)
    measures = np.stack([
        share(between(~ORDINARY[body], cuts), np.diff(cuts)), share(capitals, capitals + between(lower, cuts)),
        share(between(again, first), n_words), share(between(letters[ends] == letters[starts], first), n_words),
        share(between(~LETTERS[body[ends - 1]], first), n_words), n_words], axis=1)
    shape = np.zeros(len(body) + 2, np.uint32)
    shape[:-2] = SHAPES[body]
    inside = np.zeros(len(body) + 1, np.int8)
    inside[starts[again]], inside[ends[again]] = 1, -1
    shape[:-2][np.cumsum(inside[:-1]) > 0] = REPEATED
    hashed = (shape[:-2] | shape[1:-1] << 8 | shape[2:] << 16) * np.uint32(0x9E3779B1) >> np.uint32(22)
    return measures, hashed.astype(np.int16)


def votes(measures: np.ndarray) -> np.ndarray:
    """Which labellers vote on each text, as a number with one bit per labeller."""
    column = dict(zip(FAULTS, measures.T))
    cast = [column[name] > limit for name, limit in FAULTS.items()]
    for bounds in VIRTUES.values():
        cast.append(np.all([(low <= column[name]) & (column[name] <= high) for name, (low, high) in bounds.items()], axis=0))
    enough = measures[:, len(FAULTS)] >= LEAST_WORDS
    return (np.stack(cast, axis=1) & enough[:, None]) @ (1 << np.arange(len(LABELLERS)))


def pattern_likelihoods(counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each pattern of votes means a bad text, by expectation maximisation.

    A labeller's accuracy is the share of its votes that are right, so a single vote makes its call just
    that likely; its silence says nothing. Accuracies start from what most votes say."""
    cast = (np.arange(len(counts))[:, None] >> np.arange(len(LABELLERS)) & 1).astype(float)
    calls_bad = np.arange(len(LABELLERS)) < len(FAULTS)
    likely = 1 / (1 + np.exp(-2 * cast @ np.where(calls_bad, 2, -1)))
    for _ in range(rounds):
        bad, good = (counts * likely) @ cast, (counts * (1 - likely)) @ cast
        right = np.maximum((np.where(calls_bad, bad, good) + 9) / (bad + good + 10), LEAST_ACCURACY)
        share = ((counts * likely).sum() + 1) / (counts.sum() + 10)
        # An accuracy already holds how common bad texts are, so each vote adds only what it says beyond that.
        common = np.log(share / (1 - share))
        odds = common + cast @ (np.where(calls_bad, 1, -1) * np.log(right / (1 - right)) - common)
        likely = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return likely


def shape_shares(hashed: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Square roots of how often each hashed shape stands in each text, as shares."""
    rows = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    counts = np.bincount(rows * FEATURES + hashed, minlength=(len(cuts) - 1) * FEATURES).reshape(-1, FEATURES)
    return np.sqrt(counts / np.maximum(np.diff(cuts), 1)[:, None]).astype(np.float32)


def fit(features: np.ndarray, target: np.ndarray, rounds: int = 300, rate: float = 2.0, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft labels, both classes weighted alike; the last weight is the constant."""
    features = np.hstack([features, np.ones((len(features), 1), np.float32)])
    weight = np.where(target > 0.5, 0.5 / max((target > 0.5).sum(), 1), 0.5 / max((target <= 0.5).sum(), 1)).astype(np.float32)
    model, speed = np.zeros(features.shape[1], np.float32), np.zeros(features.shape[1], np.float32)
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(features @ model, -30, 30)))
        speed = 0.9 * speed - rate * (features.T @ (weight * (guess - target)) + decay * model)
        model = model + speed
    return model


def measured(source: DataFrame, output: str, rows) -> DataFrame:
    """Apply ``rows(keys, measures, hashed shapes, cuts)`` -> arrays to blocks of texts."""
    names = [column.split()[0] for column in output.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in split_rows(offsets):
                cuts = offsets[a:b + 1] - offsets[a]
                yield pa.RecordBatch.from_arrays(rows(batch["key"].slice(a, b - a), *measure(data[offsets[a]:offsets[b]], cuts), cuts), names)

    return source.mapInArrow(run, output)


def score_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", train_texts: int = TRAIN_TEXTS) -> DataFrame:
    """``key``, ``quality`` (0 to 1), ``keep`` (quality of at least 0.5) and ``p_votes`` (how likely the
    votes alone mean a good text), for every row of ``docs``.

    Vote statistics cover all texts; the scorer learns from about ``train_texts`` of them. Null and empty
    texts get no votes and are scored like ordinary text without features. Repeated rows and null keys are scored like others."""
    source = keyed_texts(docs, key, text)
    kind = source.schema["key"].dataType.simpleString()
    voted = measured(source, f"key {kind}, votes bigint", lambda keys, measures, hashed, cuts: [keys, pa.array(votes(measures))])
    counts = np.zeros(1 << len(LABELLERS))
    for row in voted.groupBy("votes").count().collect():
        counts[row["votes"]] = row["count"]
    bad = pattern_likelihoods(counts)
    step = max(1, int(counts.sum() // train_texts))
    sample = measured(source.filter(F.pmod(F.xxhash64("key"), F.lit(step)) == 0), f"votes bigint, shares binary",
                      lambda keys, measures, hashed, cuts: [pa.array(votes(measures)), pa.array([r.tobytes() for r in shape_shares(hashed, cuts)], pa.binary())]).toArrow()
    shares = np.frombuffer(b"".join(sample["shares"].to_pylist()), np.float32).reshape(-1, FEATURES)
    model = fit(shares, bad[sample["votes"].to_numpy()].astype(np.float32))

    def score(keys, measures, hashed, cuts):
        rows = [shape_shares(hashed[cuts[a]:cuts[b]], cuts[a:b + 1] - cuts[a]) @ model[:-1] for a, b in split_rows(np.arange(len(cuts)), 1_000)]
        good = 1 / (1 + np.exp(np.clip(np.concatenate(rows) + model[-1], -30, 30)))
        return [keys, pa.array(good.astype(np.float64)), pa.array(1 - bad[votes(measures)])]

    return measured(source, f"key {kind}, quality double, p_votes double", score).select(
        F.col("key").alias(key), "quality", (F.col("quality") >= 0.5).alias("keep"), "p_votes")


def keep_good(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the texts that score below 0.5; rows with a null key stay.

    Rows that share a key count as one text: they go only if none of them scores 0.5."""
    poor = score_quality(docs, key, text).groupBy(key).agg(F.bool_or("keep").alias("keep")).filter("not keep").select(key)
    return docs.join(poor, key, "left_anti")
