"""Entity mentions in post text: names from a lexicon (GPE, ORG), dates and times from patterns.

Names are found by joining the text's token n-grams to the lexicon (broadcast after a size
check), then resolving overlaps per post: the longest occurrence wins, then the earliest. Dates
and times are regular-expression mentions evaluated per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorflow.functions import text as T
from tremorflow.session import BROADCAST_ROW_LIMIT

MENTION = "struct<start:int,len:int,label:string,text:string>"


def lexicon_terms(lexicon: DataFrame) -> DataFrame:
    """Distinct (term, label) with the term's word count; copies collapse."""
    return (lexicon.select("term", "label").dropDuplicates()
            .withColumn("n", F.size(F.split("term", " "))))


def _lexicon_lookup(lexicon: DataFrame) -> tuple[DataFrame, int]:
    """The (term, label) lookup, broadcast when its size is within bounds, and the longest term's
    word count; one small job reads both figures."""
    terms = lexicon_terms(lexicon)
    # Bounds read from the table as it is (copies included), in one pass without a shuffle.
    stats = lexicon.agg(F.max(F.size(F.split("term", " "))).alias("max_n"), F.count("*").alias("rows")).first()
    lookup = terms.select(F.col("term").alias("_gram"), F.col("label").alias("_label"))
    if (stats["rows"] or 0) <= BROADCAST_ROW_LIMIT:
        lookup = F.broadcast(lookup)
    return lookup, max(int(stats["max_n"] or 0), 1)


def _resolve_overlaps(cands: Column) -> Column:
    """Keep the longest occurrences first, then the earliest; drop any that overlap a kept one.
    The result is ordered by start. Lists of one mention (the common case) skip the search."""
    ranked = F.array_sort(cands, lambda a, b: (
        F.when(a["len"] > b["len"], -1).when(a["len"] < b["len"], 1)
        .when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1)
        .when(a["label"] < b["label"], -1).when(a["label"] > b["label"], 1).otherwise(0)))
    empty = F.filter(ranked, lambda x: F.lit(False))
    # The same span under two labels is one occurrence per label, not an overlap.
    kept = F.aggregate(ranked, empty, lambda acc, c: F.when(
        F.exists(acc, lambda k: (k["start"] < c["start"] + c["len"]) & (c["start"] < k["start"] + k["len"])
                 & ~((k["start"] == c["start"]) & (k["len"] == c["len"]))),
        acc).otherwise(F.concat(acc, F.array(c))))
    return F.when(F.size(cands) <= 1, cands).otherwise(F.array_sort(kept))


def with_lexicon_mentions(df: DataFrame, key: str, text: str, lexicon: DataFrame) -> DataFrame:
    """``df`` with ``mentions``: the lexicon terms its text names, as (start, len, label, text)
    ordered by start; an empty array when none. ``key`` must be unique per row.

    A term occurs where its space-separated words equal consecutive tokens, case included. Token
    n-grams are generated per token position in generated code, joined to the broadcast lexicon and
    filtered in the same stage; each row also sends one marker row so that rows without a mention
    survive. Grouping by ``key`` then needs no exchange when ``df`` is already partitioned by it,
    and the input is computed once, not joined back to itself.
    """
    lookup, max_n = _lexicon_lookup(lexicon)
    cols = df.columns
    base = df.select(F.struct(*[F.col(f"`{c}`") for c in cols]).alias("_row"), F.col(key).alias("_key"),
                     T.case_tokens(F.col(text)).alias("_toks"))
    pos = base.select("_row", "_key", "_toks", F.posexplode_outer("_toks").alias("_i", "_t"))
    i = F.coalesce(F.col("_i"), F.lit(0))
    marker = F.when(i == 0, F.struct(F.lit(-1).alias("start"), F.lit(0).alias("len"),
                                     F.lit(None).cast("string").alias("gram")))
    grams = [F.struct(i.cast("int").alias("start"), F.lit(n).alias("len"),
                      F.array_join(F.slice("_toks", i + 1, F.lit(n)), " ").alias("gram"))
             for n in range(1, max_n + 1)]
    exploded = pos.select("_row", "_key", F.size("_toks").alias("_sz"),
                          F.explode(F.array(marker, *grams)).alias("_g")).filter(
        F.col("_g").isNotNull() & ((F.col("_g.len") == 0) | (F.col("_g.start") + F.col("_g.len") <= F.col("_sz"))))
    hits = exploded.join(lookup, F.col("_g.gram") == F.col("_gram"), "left").filter(
        (F.col("_g.len") == 0) | F.col("_label").isNotNull())
    found = F.when(F.col("_label").isNotNull(), F.struct(
        F.col("_g.start").alias("start"), F.col("_g.len").alias("len"), F.col("_label").alias("label"),
        F.col("_g.gram").alias("text")))
    grouped = hits.groupBy("_key").agg(F.first("_row").alias("_row"),
                                       F.collect_list(found).alias("_c"))
    return grouped.select("_row.*", _resolve_overlaps(F.col("_c")).cast(f"array<{MENTION}>").alias("mentions"))


def location_of(mentions: Column) -> Column:
    """GPE mention texts in text order joined with ', ', repeats kept; '' when there is none."""
    return F.array_join(F.transform(F.filter(mentions, lambda m: m["label"] == "GPE"), lambda m: m["text"]), ", ")


def entity_rows(df: DataFrame, keys: list[str], text: str, lexicon: DataFrame) -> DataFrame:
    """The long entity table: ``keys``, label, ord, text; ord counts from 0 by position within each
    row and label. Names, dates and times come from one pass over ``df``."""
    with_names = with_lexicon_mentions(df, keys[0], text, lexicon)
    names = F.transform(F.col("mentions"), lambda m, i: F.struct(
        m["label"].alias("label"),
        F.size(F.filter(F.slice(F.col("mentions"), 1, i), lambda p: p["label"] == m["label"])).cast("int").alias("ord"),
        m["text"].alias("text")))

    def pattern_rows(mentions: Column, label: str) -> Column:
        return F.transform(mentions, lambda t, i: F.struct(F.lit(label).alias("label"), i.cast("int").alias("ord"),
                                                           t.alias("text")))

    t = F.col(text)
    every = F.concat(names, F.coalesce(pattern_rows(T.date_mentions(t), "DATE"), F.array().cast("array<struct<label:string,ord:int,text:string>>")),
                     F.coalesce(pattern_rows(T.time_mentions(t), "TIME"), F.array().cast("array<struct<label:string,ord:int,text:string>>")))
    return with_names.select(*keys, F.inline(every))
