"""Post ids that an archive lost or keeps as rounded numbers, found again among known posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorflow.functions.envelope import created_at_ts

# A number as a spreadsheet writes a long id: 1.55000001062E+18.
ROUNDED = r"^\s*\d+(?:\.(\d+))?[eE]\+?(\d{1,2})\s*$"


def is_rounded(tweet_id: Column) -> Column:
    return F.coalesce(tweet_id.rlike(ROUNDED), F.lit(False))


def is_damaged(tweet_id: Column) -> Column:
    """Whether an id is missing, blank or a rounded number."""
    return F.coalesce(F.trim(F.regexp_replace(tweet_id, r"(?U)\s+", "")), F.lit("")).eqNullSafe("") | is_rounded(tweet_id)


def find_ids(archive: DataFrame, known: DataFrame) -> DataFrame:
    """For every damaged archive row ``row_index``, ``tweet_id`` as given, ``candidates``, the number of known
    posts that fit it, and ``found_id``, the id of that post if there is exactly one.

    A known post (``id``, ``text``, ``created``) fits if it has the same text and was created in the same
    second; its id must lie within one unit of a rounded number's last digit. Posts known several times
    count once."""
    second = lambda created: F.floor(F.unix_micros(created) / 1_000_000)
    posts = (known.filter(F.col("id").rlike(r"^\d+$")).select("id", "text", second(F.col("created")).alias("second"))
             .filter("text is not null and second is not null").distinct())
    rounded, digits = F.col("tweet_id"), F.length(F.regexp_extract("tweet_id", ROUNDED, 1))
    damaged = archive.filter(is_damaged(rounded)).select(
        "row_index", "tweet_id", F.col("tweet_text").alias("text"), second(created_at_ts(F.col("created_at"))).alias("second"),
        F.when(is_rounded(rounded), F.trim(rounded).try_cast("decimal(38,0)")).alias("near"),
        F.when(is_rounded(rounded), F.pow(F.lit(10.0), F.regexp_extract("tweet_id", ROUNDED, 2).try_cast("int") - digits)).alias("unit"))
    fits = ~is_rounded(rounded) | (F.abs(F.col("id").try_cast("decimal(38,0)") - F.col("near")) <= F.col("unit").cast("decimal(38,9)"))
    fitting = (damaged.join(posts, ["text", "second"]).filter(fits)
               .groupBy("row_index").agg(F.count("*").alias("candidates"), F.min("id").alias("id")))
    return damaged.select("row_index", "tweet_id").join(fitting, "row_index", "left").select(
        "row_index", "tweet_id", F.coalesce("candidates", F.lit(0).cast("bigint")).alias("candidates"), F.when(F.col("candidates") == 1, F.col("id")).alias("found_id"))


def repaired(archive: DataFrame, found: DataFrame) -> DataFrame:
    """The whole archive with the found ids in place and all else unchanged."""
    ids = found.filter("found_id is not null").select("row_index", "found_id")
    return archive.join(ids, "row_index", "left").withColumn("tweet_id", F.coalesce("found_id", "tweet_id")).select(*archive.columns)
