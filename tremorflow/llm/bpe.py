"""Encode texts with a word-end byte-pair vocabulary, and decode them again.

Merging pairs is the costly part, so it is done on short fragments and each fragment is done once. White
space always ends a word. Inside a word, two neighbouring bytes that never stand next to each other in
any vocabulary entry can never be merged across, so the word is cut there for certain. Fragments are
encoded independently and their ids joined.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tremorflow.llm.tables import keyed_texts

# White space as Unicode defines it; control characters 1C to 1F do not belong to it.
SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Strings kept per worker with their ids; beyond it the memory starts afresh.
REMEMBERED = 400_000


class WordPairEncoder:
    """Encodes and decodes with the vocabulary, merges, normalizer and word pattern of a tokenizer file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self.end = model["end_of_word_suffix"]
        self.normalizer = Tokenizer.from_str(definition).normalizer
        pattern = next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(pattern)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special_cut = regex.compile("(" + "|".join(regex.escape(t) for t in self.special) + ")") if self.special else None
        vocabulary, merges = model["vocab"], [tuple(m) for m in model["merges"]]
        self.last = models.BPE(vocabulary, merges, end_of_word_suffix=self.end)
        self.inner = models.BPE(vocabulary, merges)
        self.byte_symbols = byte_symbols()
        self.joins, self.end_joins = set(), set()
        for token in vocabulary:
            body = token.removesuffix(self.end)
            pairs = [a + b for a, b in zip(body, body[1:])]
            if body is not token and pairs:
                self.end_joins.add(pairs.pop())
            self.joins.update(pairs)
        self.tokens = np.empty(max([*vocabulary.values(), *self.special.values()]) + 1, object)
        for token, number in [*vocabulary.items(), *self.special.items()]:
            self.tokens[number] = token
        self.fragments: dict[tuple[str, bool], list[int]] = {}
        self.chunks: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        chunks, parts = self.chunks, []
        for chunk in SPACE.split(text):
            ids = chunks.get(chunk)
            if ids is None:
                if len(chunks) >= REMEMBERED:
                    chunks.clear()
                ids = self.encode_chunk(chunk)
                if len(chunk) < 64:
                    chunks[chunk] = ids
            parts.append(ids)
        return b"".join(parts)

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of a string without white space."""
        ids: list[int] = []
        for word in self.words(chunk):
            ids += self.encode_word(word if word.isascii() and word.isprintable() else "".join(map(self.byte_symbols.__getitem__, word.encode())))
        return array("I", ids).tobytes()

    def words(self, chunk: str) -> Iterator[str]:
        """The normalized words of a string without white space; special tokens stay as they are."""
        body = chunk[:-1]
        if body.isalpha() and chunk.isascii():
            # A plain word, alone or with one mark or digit behind it, which is a word of its own.
            return iter([chunk.lower()] if chunk.isalpha() else [body.lower(), chunk[-1]])
        return self.pattern_words(chunk)

    def pattern_words(self, chunk: str) -> Iterator[str]:
        for part in self.special_cut.split(chunk) if self.special_cut else [chunk]:
            if part in self.special:
                yield part
            elif part:
                yield from self.word.findall(self.normalizer.normalize_str(part))

    def encode_word(self, symbols: str) -> list[int]:
        """Ids of one special token, or of one word, cut at every pair of symbols that no vocabulary entry holds."""
        if symbols in self.special:
            return [self.special[symbols]]
        ids, first, end = [], 0, len(symbols)
        for cut in range(1, end):
            if symbols[cut - 1:cut + 1] not in (self.end_joins if cut == end - 1 else self.joins):
                ids += self.encode_fragment(symbols[first:cut], False)
                first = cut
        return ids + self.encode_fragment(symbols[first:], True)

    def encode_fragment(self, symbols: str, last: bool) -> list[int]:
        found = self.fragments.get((symbols, last))
        if found is None:
            if len(self.fragments) >= REMEMBERED:
                self.fragments.clear()
            found = [t.id for t in (self.last if last else self.inner).tokenize(symbols)]
            if len(symbols) < 64:
                self.fragments[symbols, last] = found
        return found

    def decode(self, ids: bytes) -> str:
        """The vocabulary entries of the ids, with a space between them."""
        return " ".join(self.tokens[np.frombuffer(ids, dtype="<u4")])


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the other bytes for characters from U+0100 on, in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded``, for every row of ``docs``.

    ``tokenizer`` is the path of a tokenizer definition with a byte-level, word-end vocabulary. Strings
    that spell a special token become that token. Null and empty texts have no ids; repeated rows and
    null keys are kept as they are."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordPairEncoder(definition.value)
        for batch in batches:
            ids = [encoder.encode(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                                             ["key", "ids", "decoded"])

    source = keyed_texts(docs, key, text)
    return source.mapInArrow(run, f"key {source.schema['key'].dataType.simpleString()}, ids binary, decoded string").withColumnRenamed("key", key)


def encoding_digest(encoded: DataFrame, key: str = "doc_id") -> DataFrame:
    """The number of tokens, and digests of the ids and of the decoded text."""
    return encoded.select(key, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
