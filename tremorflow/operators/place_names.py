"""Place names that the lexicon lacks, learnt from how texts speak of the places it knows.

A use of a phrase is what stands around it: the two words before it and the word after it, with the
signs between. A surrounding is trusted as far as the phrases found in it are known places, and a
phrase is as sure as the surroundings it is used in. Everything is counted over (phrase, surrounding)
pairs, so posts meet no other posts and only counts are shuffled.

A part of the known places is held out: the job treats them as unknown, and how many of them it finds
again tells how well it finds names that nobody knows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorflow.functions.text import DATE_PATTERN, TIME_PATTERN, TOKEN_PATTERN, case_tokens
from tremorflow.operators.entities import with_lexicon_mentions
from tremorflow.session import bounded_broadcast, settle

LONGEST_NAME = 4
# Phrases at least this sure are taken for place names.
SURE_ENOUGH = 0.45
# Terms found in fewer posts say little about how well names are found.
FEWEST_POSTS = 5


def is_held_out(term: Column) -> Column:
    """About an eighth of all terms, by their digest."""
    return F.md5(F.encode(term, "UTF-8")).substr(1, 1).isin("0", "1")


def known_places(lexicon: DataFrame) -> DataFrame:
    """Distinct place terms with ``held_out``."""
    return (lexicon.filter((F.col("label") == "GPE") & F.col("term").isNotNull())
            .select("term", is_held_out(F.col("term")).alias("held_out")).distinct())


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Columns worked out once per row; a plain select would repeat them wherever they are used."""
    return df.select(F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def phrase_uses(posts: DataFrame, places: DataFrame) -> DataFrame:
    """``phrase``, ``before``, ``after`` and ``uses`` for every phrase of up to four words that stand
    next to each other, over ``posts`` (id, text). Dates, times and numbers read as 0, and a name from
    ``places`` beside the phrase as @."""
    plain = F.regexp_replace(F.regexp_replace("text", DATE_PATTERN, "0"), TIME_PATTERN, "0")
    plain = F.regexp_replace(plain, r"\p{N}(?:[\p{N}.,:]*\p{N})?", "0")
    lookup = places.select("term", F.lit("GPE").alias("label"))
    named = with_lexicon_mentions(posts.select("id", plain.alias("text")), "id", "text", lookup)
    words = _once(named, words=case_tokens(F.col("text")), mentions=F.col("mentions"),
                  gaps=F.split("text", TOKEN_PATTERN, -1)).filter(F.size("words") > 0)

    def gap(i: Column) -> Column:
        return F.substring(F.trim(F.get("gaps", i)), 1, 2)

    def word(i: Column) -> Column:
        return F.lower(F.get("words", i))

    def words_before(i: Column) -> Column:
        return F.when(i == 0, "^").otherwise(F.concat(F.coalesce(word(i - 2), F.lit("^")), F.lit(" "), word(i - 1), gap(i)))

    def before(i: Column) -> Column:
        name = F.get(F.filter("mentions", lambda m: m["start"] + m["len"] == i), F.lit(0))
        return F.coalesce(F.concat(words_before(name["start"]), F.lit("@"), gap(i)), words_before(i))

    def after(i: Column) -> Column:
        return F.when(i == F.size("words"), "$").otherwise(
            F.concat(gap(i), F.when(F.exists("mentions", lambda m: m["start"] == i), "@").otherwise(word(i))))

    places_between = F.sequence(F.lit(0), F.size("words"))
    around = _once(words, words=F.col("words"), gaps=F.col("gaps"), before=F.transform(places_between, before),
                   after=F.transform(places_between, after))

    def phrases_from(i: Column) -> Column:
        def phrase(n: int) -> Column:
            together = F.forall(F.slice("gaps", i + 2, F.lit(n - 1)), lambda g: g == " ") if n > 1 else F.lit(True)
            wanted = (i + n <= F.size("words")) & together & ~F.array_contains(F.slice("words", i + 1, F.lit(n)), "0")
            return F.when(wanted, F.struct(F.array_join(F.slice("words", i + 1, F.lit(n)), " ").alias("phrase"),
                                           F.get("before", i).alias("before"), F.get("after", i + n).alias("after")))
        return F.array_compact(F.array(*[phrase(n) for n in range(1, LONGEST_NAME + 1)]))

    starts = F.sequence(F.lit(0), F.size("words") - 1)
    found = around.select(F.inline(F.flatten(F.transform(starts, phrases_from))))
    return found.groupBy("phrase", "before", "after").agg(F.count("*").alias("uses"))


def _trust(uses: DataFrame, *around: str) -> DataFrame:
    """How many different phrases a surrounding holds and how many are known places; surroundings
    that never hold a known place are left out, as they say nothing for a phrase."""
    name = "_".join(around)
    return (uses.select("phrase", "known", *around).distinct().groupBy(*around)
            .agg(F.count("*").alias(f"{name}_all"), F.count_if("known").alias(f"{name}_known"))
            .filter(F.col(f"{name}_known") > 0))


def discover(posts: DataFrame, lexicon: DataFrame, sure: float = SURE_ENOUGH) -> DataFrame:
    """``phrase``, ``posts`` (distinct posts that hold it), ``held_out`` and ``score`` (0 to 1) for every
    phrase taken for a place name that is no term of ``lexicon``, held-out places excepted.

    ``posts`` has a unique ``id`` and a ``text``; NULL texts hold nothing. Without a known place in the
    texts nothing can be learnt, and no phrase is returned."""
    posts = posts.filter("id is not null and text is not null").select("id", "text")
    terms = (lexicon.filter("term is not null").groupBy(F.col("term").alias("phrase"))
             .agg(F.max(F.col("label") == "GPE").alias("place")).withColumn("held_out", F.col("place") & is_held_out(F.col("phrase"))))
    learnt = known_places(lexicon).filter("not held_out")
    uses = settle(phrase_uses(posts, learnt).join(bounded_broadcast(terms), "phrase", "left").select(
        "phrase", "before", "after", "uses", F.coalesce(F.col("place") & ~F.col("held_out"), F.lit(False)).alias("known"),
        F.coalesce("held_out", F.lit(False)).alias("held_out"), F.col("place").isNotNull().alias("listed")), "phrase-uses")

    # Both sides alone tell about pairs of them that are too rare to tell by themselves.
    side = F.sqrt(F.col("before_known") / (F.col("before_all") + 1) * F.col("after_known") / (F.col("after_all") + 1))
    trust = (F.coalesce("before_after_known", F.lit(0)) + 2 * side) / (F.coalesce("before_after_all", F.lit(0)) + 2)
    open_uses = uses.filter("held_out or not listed")
    scored = (open_uses.join(bounded_broadcast(_trust(uses, "before")), "before", "left").join(bounded_broadcast(_trust(uses, "after")), "after", "left")
              .join(_trust(uses, "before", "after"), ["before", "after"], "left")
              .groupBy("phrase", "held_out").agg((F.sum(F.coalesce(trust, F.lit(0.0)) * F.col("uses")) / F.sum("uses")).alias("score"))
              .filter(F.col("score") >= sure))
    names = settle(scored, "place-names")
    return names.join(_posts_with(posts, names), "phrase").select("phrase", "posts", "held_out", "score")


def _posts_with(posts: DataFrame, names: DataFrame) -> DataFrame:
    """The number of posts whose consecutive words hold each phrase, whatever signs stand between them."""
    words = _once(posts, words=case_tokens(F.col("text"))).filter(F.size("words") > 0)
    grams = F.flatten(F.transform(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.array(*[
        F.when(i + n <= F.size("words"), F.array_join(F.slice("words", i + 1, F.lit(n)), " ")) for n in range(1, LONGEST_NAME + 1)])))
    return (words.select(F.explode(F.array_distinct(grams)).alias("phrase"))
            .join(bounded_broadcast(names.select("phrase")), "phrase").groupBy("phrase").agg(F.count("*").alias("posts")))


def quality(found: DataFrame, posts: DataFrame, lexicon: DataFrame, fewest: int = FEWEST_POSTS) -> dict[str, float | int | None]:
    """``recall``: the share of held-out places in ``fewest`` posts or more that were found.
    ``precision``: the share of found phrases that are places of the lexicon when case is ignored, which
    is a lower bound, as really new names count against it. None where there is nothing to measure."""
    held = known_places(lexicon).filter("held_out").select(F.col("term").alias("phrase"))
    seen = _posts_with(posts.filter("text is not null"), held).filter(F.col("posts") >= fewest)
    recall = seen.join(found.select("phrase", F.lit(1).alias("hit")), "phrase", "left").agg(
        F.count("*").alias("terms"), F.count("hit").alias("hits")).first()
    listed = known_places(lexicon).select(F.lower("term").alias("plain"), F.lit(1).alias("hit")).distinct()
    precision = found.select(F.lower("phrase").alias("plain")).join(listed, "plain", "left").agg(
        F.count("*").alias("phrases"), F.count("hit").alias("hits")).first()
    return {"held_out_terms": recall["terms"], "recall": recall["hits"] / recall["terms"] if recall["terms"] else None,
            "phrases": precision["phrases"], "precision": precision["hits"] / precision["phrases"] if precision["phrases"] else None}
