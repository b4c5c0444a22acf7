"""Which collected posts report an earthquake, and which only use its words.

Nobody labels posts, so clear cases teach the rest: words of witnesses and notices mark reports, words
of drills, films, weather and the like mark other topics, and posts that name no earthquake at all are
other topics too. A linear model over hashed words learns from these and judges every post, also in
wordings and languages that the lists below lack.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorflow.functions.text import MAGNITUDE_PATTERN
from tremorflow.operators import classify
from tremorflow.session import settle

# Beginnings of words that witnesses and notices use.
REPORT_WORDS = """feel felt aftershock epicent depth shook shaking sintió sintio sentí sacudi sacudió réplica tembló epicentro tremeu sentiu scossa
avvertit guncang mengguncang bergetar terasa secousse ressenti hissed salland barusan""".split()
# Beginnings of words of drills, shows, lessons, memories and the weather.
OTHER_WORDS = """drill rehears movie film documentar trailer concert novel anniversar explain quiz weather forecast simulacr películ documental
conciert aniversari pronóstic explicad simulado simulasi latihan chuva cuaca konser esercitazion pioggia météo exercice tatbikat belgesel""".split()
# The same in scripts that put no spaces between words.
REPORT_SIGNS = "揺れ 震度 震源 余震 震感".split()
OTHER_SIGNS = "訓練 映画 天気 予報 演習 电影".split()


def _pattern(words: list[str], signs: list[str]) -> str:
    return r"(?i)(?<![\p{L}\p{N}])(?:" + "|".join(words) + r")\p{L}*|" + "|".join(signs)


REPORT_PATTERN = _pattern(REPORT_WORDS, REPORT_SIGNS) + "|" + MAGNITUDE_PATTERN.replace("(?i)", "")
# "Tremor or earthquake?" asks about words and reports nothing.
_QUAKE = "(?:earthquake|quake|tremor|temblor|terremoto|sismo|gempa)"
OTHER_PATTERN = _pattern(OTHER_WORDS, OTHER_SIGNS) + rf"|{_QUAKE} (?:or|o|ou|atau) (?:an? |una? |um )?{_QUAKE}\s*\?"


def clear_case(text: Column, names_quake: Column) -> Column:
    """1 for a clear report, 0 for a clear other topic, NULL for posts that the model has to judge.
    A word of another topic outweighs those of a report: drills and films borrow their words."""
    return (F.when(text.rlike(OTHER_PATTERN), 0).when(text.rlike(REPORT_PATTERN), 1)
            .when(~names_quake, 0))


def readable(text: Column) -> Column:
    """The text as the model reads it: no links or accounts, numbers as 0, unspaced scripts sign by sign."""
    plain = F.regexp_replace(text, r"https?://\S+|(?:\bRT )?@\w+:?", " ")
    plain = F.regexp_replace(plain, r"\p{N}+", "0")
    return F.regexp_replace(plain, r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}])", "$1 ")


def _set_aside(text: Column) -> Column:
    """A fifth of the texts, never used for learning; equal texts stay together."""
    return F.pmod(F.xxhash64(text), F.lit(5)) == 0


def judge(posts: DataFrame) -> tuple[DataFrame, dict[str, float | int | None]]:
    """``id``, ``score`` (0 to 1) and ``relevant`` (score of 0.5 or more) for every row of ``posts``
    (id, text, names_quake), and how well the model does on texts set aside.

    Those texts are judged without the very words that made them clear cases, so the measure tells about
    posts that the word lists don't reach: ``accuracy`` over ``texts``, and ``others_found``, the share of
    other topics recognised. NULL and blank texts score 0. Equal texts get equal scores. If the posts lack
    clear cases of either kind, clear reports score 1 and all others 0, and nothing is measured."""
    blank = F.coalesce(F.trim(F.regexp_replace("text", r"\s+", " ")) == "", F.lit(True))
    # One row per text: what is posted a thousand times teaches no more than once.
    clear = settle(posts.filter(~blank).groupBy("text").agg(F.max(F.coalesce("names_quake", F.lit(False))).alias("names_quake"))
                   .select("text", clear_case(F.col("text"), F.col("names_quake")).alias("label"), _set_aside(F.col("text")).alias("aside"))
                   .filter("label is not null"), "clear-cases")
    known = {r["label"] for r in clear.filter("not aside").select("label").distinct().collect()}
    if len(known) < 2:
        score = F.when(~blank & F.coalesce(clear_case(F.col("text"), F.lit(True)) == 1, F.lit(False)), 1.0).otherwise(0.0)
        return _verdicts(posts.select("id", score.alias("score"))), {"texts": 0, "accuracy": None, "others_found": None}

    model = classify.train(clear.filter("not aside").select(readable(F.col("text")).alias("text"), "label"))
    report = F.get(vector_to_array("probability"), F.lit(1))
    hidden = F.regexp_replace(F.regexp_replace("text", OTHER_PATTERN, " "), REPORT_PATTERN, " ")
    aside = model.transform(clear.filter("aside").select(readable(hidden).alias("text"), F.col("label").alias("truth")))
    right = (report >= 0.5).cast("int") == F.col("truth")
    measured = aside.agg(F.count("*").alias("texts"), F.avg(right.cast("double")).alias("accuracy"),
                         F.avg(F.when(F.col("truth") == 0, right.cast("double"))).alias("others_found")).first().asDict()
    judged = model.transform(posts.select("id", blank.alias("blank"), readable(F.coalesce("text", F.lit(""))).alias("text")))
    return _verdicts(judged.select("id", F.when(F.col("blank"), 0.0).otherwise(report).alias("score"))), measured


def _verdicts(scored: DataFrame) -> DataFrame:
    return scored.select("id", "score", (F.col("score") >= 0.5).alias("relevant"))
