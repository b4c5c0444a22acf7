"""Find secrets in texts: credentials by their form, and random strings by how badly they tokenize.

A byte-pair vocabulary spells ordinary words with few tokens. Keys and passwords are random, so they
need a token for every one to two characters. Long unbroken strings with so low a number of
characters per token are reported, unless their form marks them as a digest or an identifier. A string
that holds words, such as a path, is also judged part by part.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorflow.llm.tables import keyed_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = ("passw", "secret", "token", "key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

# Long unbroken strings worth a token test; one with neither a digit nor mixed case is a word.
LEAST_CHARS = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST_CHARS)
MAX_CHARS_PER_TOKEN = 2.0
IDENTIFIER = (r"(?<![A-Za-z0-9])(?:(?:sha\d+|md5)[-=_][A-Za-z0-9+/]+=*|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
              r"|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})(?![A-Za-z0-9])")
WORD = r"(?:[A-Z]?[a-z]+(?:[_-][A-Z]?[a-z]+)*|[A-Z]+(?:[_-][A-Z]+)*|[0-9]+(?:[_-][0-9]+)*)"
PATH_WORD = re.compile(rf"(?<![^=/]){WORD}(?![^=/])")
# Where a string is taken apart, step by step, as long as it does not look random: at digests and identifiers,
# at words between = or /, at every = or /, and the same with _ and -, which random strings hold too.
CUTS = (re.compile(IDENTIFIER, re.IGNORECASE), PATH_WORD, re.compile("[=/]+"),
        re.compile(r"(?<![^=/_-])(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?![^=/_-])"), re.compile("[=/_-]+"))

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(lines: bytes):
    """The tiktoken encoding of a rank file: lines of a base64 token and its rank."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def looks_random(value: str, encoding, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> bool:
    """Whether a string is neither a number, nor words, nor a path of them, and tokenizes like noise."""
    if value.upper() == value.lower() or not any(c.isdigit() for c in value) and value in (value.lower(), value.upper(), value.title()):
        return False
    if value.count("/") > 1 and 2 * len(PATH_WORD.sub("", value).replace("/", "")) < len(value):
        return False
    return len(value) <= max_chars_per_token * len(encoding.encode_ordinary(value))


def random_parts(value: str, encoding, step: int = 0) -> Iterator[tuple[int, int]]:
    """Start and end of the longest parts of a string that look random, in order."""
    at, edges = 0, "=/" if step < 3 else "=/_-"
    for end, following in [*(m.span() for m in CUTS[step].finditer(value)), (len(value), len(value))]:
        part = value[at:end]
        if step:
            at += len(part) - len(part.lstrip(edges))
            part = part.strip(edges)
        if len(part) >= LEAST_CHARS:
            if looks_random(part, encoding):
                yield at, at + len(part)
            elif step + 1 < len(CUTS):
                yield from ((at + a, at + b) for a, b in random_parts(part, encoding, step + 1))
        at = following


def secret_spans(text: str, encoding) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of every secret, in order; offsets are code points."""
    found = []
    folded = text.lower()
    if any(word in folded for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known, at, reach = sorted(found), 0, 0
    for m in CANDIDATE.finditer(text):
        # Both go forward: ``reach`` is the furthest end of the known spans that start before this candidate's end.
        while at < len(known) and known[at][0] < m.end():
            reach = max(reach, known[at][2])
            at += 1
        if reach <= m.start():
            found += [(m.start() + a, 3, m.start() + b) for a, b in random_parts(m.group(), encoding)]
    return sorted(found)


def find_secrets(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans``: an array of (kind, start, end) per row of ``docs``, in text order.

    ``vocabulary`` is the path of a tiktoken rank file. Kinds: ``assign`` (a named credential and its
    value), ``access`` (a cloud access key), ``hex`` (a long hexadecimal string) and ``random`` (found
    by the token test, never overlapping the others). A null or empty text has no spans; repeated
    rows and null keys are kept as they are."""
    ranks = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in secret_spans(t.as_py() or "", encoding)]
                     for t in batch["text"]]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(spans, kind)], ["key", "spans"])

    source = keyed_texts(docs, key, text)
    schema = f"key {source.schema['key'].dataType.simpleString()}, spans array<struct<kind:string,start:bigint,end:bigint>>"
    return source.mapInArrow(scan, schema).withColumnRenamed("key", key)


def redact(docs: DataFrame, vocabulary: str, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and columns stay.

    A text without secrets, and a null text, is left as it is."""
    ranks = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def clean(value: str | None, encoding) -> str | None:
        parts, last = [], 0
        for start, _, end in secret_spans(value, encoding) if value else ():
            if start >= last:
                parts += [value[last:start], mask]
            last = max(last, end)
        return "".join([*parts, value[last:]]) if parts else value

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in batches:
            at = batch.schema.get_field_index(text)
            cleaned = pa.array([clean(t.as_py(), encoding) for t in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([cleaned if i == at else c for i, c in enumerate(batch.columns)],
                                             names=batch.schema.names)

    return docs.mapInArrow(scan, docs.schema)


def span_digest(scanned: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts of each form-based kind, their spans' digest, and all spans as text, per row."""
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return scanned.select(
        key, *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(text(F.filter("spans", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"), count("random").alias("n_random"))
