"""Find licences named or quoted in texts, with ordered signatures over lower-case words.

A signature is a regular expression with a label, a priority and a gate word. Only texts that hold some
gate word are matched, and only against the signatures of the gate words they hold. A finding that lies
inside another one of the same or a higher priority is dropped: "apache license version 2 0" does not
also count as a bare "apache license". Everything runs as built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that are counted wherever they stand, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
PRIORITIES = (1, 2, 3)
CONFIDENCE = {3: 1.0, 2: 0.8, 1: 0.5}


class Signature(NamedTuple):
    label: str
    priority: int
    gate: str
    pattern: str
    phrase: bool = False


def signatures(path: str | Path = Path(__file__).with_name("license_rules.txt")) -> list[Signature]:
    """The signatures of a rule file: tab-separated label, priority, gate word and expression."""
    rows = [line.split("\t") for line in Path(path).read_text(encoding="utf-8").splitlines() if line and line[0] != "#"]
    return [Signature(label, int(priority), gate, pattern) for label, priority, gate, pattern in rows]


def places(joined: F.Column, rule: F.Column) -> F.Column:
    """Where a rule matches: words from ``start`` up to ``end``."""
    marked = F.split(F.regexp_replace(joined, rule.pattern, F.lit("\u0001$0\u0002")), " ")
    starts = F.filter(F.transform(marked, lambda w, i: F.when(w.contains("\u0001"), i)), lambda i: i.isNotNull())
    ends = F.filter(F.transform(marked, lambda w, i: F.when(w.contains("\u0002"), i + 1)), lambda i: i.isNotNull())
    return F.zip_with(starts, ends, lambda start, end: F.struct(
        start.alias("start"), (-end).alias("minus_end"), (-rule.priority).alias("minus_priority"), rule.label.alias("label"),
        rule.phrase.alias("phrase")))


def once(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use(value)`` with the value worked out once, however often it is read for each element of an array."""
    return F.get(F.transform(F.array(value), use), 0)


def furthest_end(found: F.Column, priority: int) -> F.Column:
    """For each finding, the furthest end up to it of findings that have at least this priority.

    Each step looks twice as far back as the one before, so the work grows with the findings, not their square."""
    ends = F.transform(found, lambda d: F.when(d.minus_priority <= -priority, -d.minus_end).otherwise(0))

    def look_back(steps: int) -> Callable[[F.Column], F.Column]:
        return lambda seen: F.when(F.size(seen) > steps, F.transform(seen, lambda end, i: F.greatest(end, F.get(seen, i - steps)))).otherwise(seen)

    for power in range(28):
        ends = once(ends, look_back(1 << power))
    return ends


def outermost(found: F.Column) -> F.Column:
    """Sorted findings without those that lie inside another one of the same or a higher priority."""
    def outside(ends: F.Column, all_found: F.Column) -> F.Column:
        before = lambda d, i: F.coalesce(F.get(F.element_at(ends, -d.minus_priority), i - 1), F.lit(0))
        return F.filter(all_found, lambda d, i: before(d, i) < -d.minus_end)

    return once(found, lambda f: once(F.array(*[furthest_end(f, p) for p in PRIORITIES]), lambda ends: outside(ends, f)))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: list[Signature] | None = None) -> DataFrame:
    """``key``, ``n_words``, ``phrases`` and ``findings`` (start and end word, label, priority), per row.

    ``phrases`` holds every place of the fixed phrases; ``findings`` the signatures' matches that no
    other match contains. Words are runs of ASCII letters and digits and all non-ASCII characters, A-Z
    lower-cased. Null and empty texts have no words and no findings; repeated rows and null keys stay."""
    every = [Signature(label, 1, phrase.split()[0], phrase, True) for phrase, label in PHRASES.items()]
    every += signatures() if rules is None else rules
    table = F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(r.priority).alias("priority"), F.lit(r.gate).alias("gate"),
                               F.lit(f"(?<![^ ])(?:{r.pattern})(?![^ ])").alias("pattern"), F.lit(r.phrase).alias("phrase")) for r in every])
    gates = F.array(*[F.lit(gate) for gate in sorted({r.gate for r in every})])
    words = F.filter(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), CAPITALS, SMALL), BETWEEN_WORDS), lambda w: w != "")
    none = F.expr("cast(array() as array<struct<start:int,minus_end:int,minus_priority:int,label:string,phrase:boolean>>)")
    gated = F.filter(table, lambda r: F.array_contains(F.col("held"), r.gate))
    found = F.when(F.size("held") > 0, F.array_sort(F.flatten(F.transform(gated, lambda r: places(F.col("joined"), r))))).otherwise(none)
    state = (docs.select(F.col(key).alias("key"), words.alias("words"))
             .select("key", F.size("words").cast("long").alias("n_words"), F.array_intersect("words", gates).alias("held"), "words")
             .select("key", "n_words", "held", F.when(F.size("held") > 0, F.array_join("words", " ")).alias("joined"))
             .select("key", "n_words", found.alias("found"))
             .select("key", "n_words", F.filter("found", lambda d: d.phrase).alias("phrases"), F.filter("found", lambda d: ~d.phrase).alias("found")))
    result = lambda d: F.struct(d.start.alias("start"), (-d.minus_end).alias("end"), d.label.alias("label"), (-d.minus_priority).alias("priority"))
    return state.select(F.col("key").alias(key), "n_words", F.transform("phrases", result).alias("phrases"),
                        F.transform(F.when(F.size("found") > 1, outermost(F.col("found"))).otherwise(F.col("found")), result).alias("findings"))


def license_summary(scanned: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts and places of the fixed phrases, labels, and the confidence of the best finding."""
    labels = lambda *found: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(f, lambda d: d.label) for f in found]))), ",")
    starts = F.transform("phrases", lambda d: d.start.cast("long"))
    sure = F.create_map(*[F.lit(x) for pair in CONFIDENCE.items() for x in pair])
    best = F.array_max(F.transform(F.concat("phrases", "findings"), lambda d: d.priority))
    return scanned.select(key, "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                          F.array_max(starts).alias("last_word"), labels("phrases").alias("base_labels"), labels("phrases", "findings").alias("labels"),
                          F.coalesce(F.element_at(sure, best), F.lit(0.0)).alias("score"))
