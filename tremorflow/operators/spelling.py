"""Names that a text comes closest to, misspelt or not, by an index of deletions.

Two names within two edits of each other have a form in common that leaves at most two characters out of
each. So all such forms are looked up instead of comparing every text with every name; what meets is then
compared in full.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorflow.session import settle

MOST_EDITS = 2
# A text may differ from a name by one edit for every so many of its characters.
CHARACTERS_PER_EDIT = 4


def accented() -> dict[str, str]:
    """Every character that is a letter with marks on it, and the letter alone."""
    found = {}
    for c in map(chr, range(128, sys.maxunicode + 1)):
        base, *marks = unicodedata.normalize("NFD", c)
        if marks and all(unicodedata.combining(m) for m in marks):
            found[c] = base
    return found


ACCENTED = accented()


def plain_name(name: Column) -> Column:
    """A name for comparison: lower case, no accents, no outer white space, single spaces within."""
    lower = F.translate(F.lower(name), "".join(ACCENTED), "".join(ACCENTED.values()))
    return F.trim(F.regexp_replace(F.regexp_replace(lower, r"\p{Mn}+", ""), r"(?U)\s+", " "))


def shortened(name: Column, edits: int = MOST_EDITS) -> Column:
    """The name and all forms of it that lack up to ``edits`` characters."""
    def without_one(form: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(form)), lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form))))

    forms = level = F.array(name)
    for _ in range(edits):
        level = F.array_distinct(F.flatten(F.transform(level, lambda form: F.when(F.length(form) > 0, without_one(form)).otherwise(F.array(form)))))
        forms = F.concat(forms, level)
    return F.array_distinct(forms)


def closest_names(texts: DataFrame, names: DataFrame, preferred: list[Column]) -> DataFrame:
    """``text``, ``edits`` and the columns of ``names`` of the name that each text comes closest to.

    ``texts`` has a column ``text`` and ``names`` a column ``name``, both as :func:`plain_name` gives them. Of
    names that are equally close the one with the greatest ``preferred`` values is taken. Texts that are too
    far from every name are left out."""
    allowed = F.least(F.lit(MOST_EDITS), F.floor(F.length("text") / CHARACTERS_PER_EDIT).cast("int"))
    best = settle(names.filter(F.col("name") != "").groupBy("name").agg(F.max(F.struct(F.struct(*preferred).alias("order"), F.struct(*names.columns).alias("row"))).alias("best")), "names")
    longest = best.agg(F.max(F.length("name"))).first()[0] or 0
    # Texts much longer than any name fit none, and would have very many forms.
    asked = settle(texts.select("text").filter((F.col("text") != "") & (F.length("text") <= longest + MOST_EDITS)).distinct(), "asked")
    met = (asked.select("text", F.explode(shortened(F.col("text"))).alias("form"))
           .join(best.select("name", F.explode(shortened(F.col("name"))).alias("form")), "form").select("text", "name").distinct())
    near = met.withColumn("edits", F.levenshtein("text", "name")).filter(F.col("edits") <= allowed).join(best, "name")
    closest = near.groupBy("text").agg(F.max(F.struct((-F.col("edits")).alias("closeness"), "best")).alias("found"))
    return closest.select("text", (-F.col("found.closeness")).alias("edits"), "found.best.row.*")
