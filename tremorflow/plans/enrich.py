"""Enrichment jobs: entities, location, coordinates, date, time, magnitude, label and the
processed record, over the post archive or the rule-matched feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorflow.functions import envelope as E

from tremorflow.functions import text as T
from tremorflow.operators import enrich as EN
from tremorflow.operators.entities import entity_rows, location_of, with_lexicon_mentions
from tremorflow.operators.geocode import gazetteer_ambiguity as _ambiguity
from tremorflow.operators.geocode import geocode
from tremorflow.plans.feed import kept_posts
from tremorflow.session import use_utc, work_path
from tremorflow.sources.tables import read_table


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "post_archive").select("row_index", "tweet_id", "tweet_text")


def _firsts(spark: SparkSession, folder: str) -> DataFrame:
    return EN.archive_first_rows(_archive(spark, folder))


def _lex(spark, folder):
    return read_table(spark, folder, "lexicon")


def _gaz(spark, folder):
    return read_table(spark, folder, "gazetteer")


def extract_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Place, organisation, date and time mentions of every archive row with an id, in text order per label."""
    rows = _archive(spark, folder).filter(~EN.is_blank(F.col("tweet_id")))
    ents = entity_rows(rows.withColumnRenamed("tweet_id", "id"), ["row_index", "id"], "tweet_text",
                       _lex(spark, folder))
    return ents.select("row_index", "id", "label", "ord", "text")


def location_string(spark: SparkSession, folder: str) -> DataFrame:
    """Each archive post's place mentions joined into one location string, repeats kept."""
    named = with_lexicon_mentions(_firsts(spark, folder), "tweet_id", "tweet_text", _lex(spark, folder))
    return named.select(F.col("tweet_id").alias("id"), location_of(F.col("mentions")).alias("location"))


def geocode_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Each archive post's location string resolved to one gazetteer place and its coordinates, or nothing."""
    located = location_string(spark, folder)
    return geocode(located, "location", _gaz(spark, folder)).select(
        "id", F.col("place_id").cast("bigint"), "lat", "lng")


def event_date(spark: SparkSession, folder: str) -> DataFrame:
    """The date each archive post names in its last date mention."""
    return _firsts(spark, folder).select(F.col("tweet_id").alias("id"),
                                         T.event_date(F.col("tweet_text")).alias("event_date"))


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """The time of day each archive post names in its last time mention."""
    return _firsts(spark, folder).select(F.col("tweet_id").alias("id"),
                                         T.event_time(F.col("tweet_text")).alias("event_time"))


def magnitude(spark: SparkSession, folder: str) -> DataFrame:
    """The earthquake magnitude each archive post states."""
    return _firsts(spark, folder).select(F.col("tweet_id").alias("id"),
                                         T.magnitude(F.col("tweet_text")).alias("magnitude"))


def placeholder_label(spark: SparkSession, folder: str, seed: int = EN.LABEL_SEED) -> DataFrame:
    """A stable, meaningless label 0 to 3 per archive post id (the project's placeholder prediction)."""
    ids = _archive(spark, folder).filter(~EN.is_blank(F.col("tweet_id"))).select(
        F.col("tweet_id").alias("id")).distinct()
    return ids.select("id", T.placeholder_label(F.col("id"), seed).alias("label"))


def archive_enriched(spark: SparkSession, folder: str, keep=("row_index",)) -> DataFrame:
    """The archive's first row per id, enriched (before validation)."""
    return EN.enrich(_firsts(spark, folder), "tweet_id", "tweet_text", _lex(spark, folder),
                     _gaz(spark, folder), keep=keep)


def enrich_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One processed record per archive post id, with its location string, before validation or insert."""
    return archive_enriched(spark, folder, keep=()).select(
        "ml_tweet_id", "ml_translated_text", "location", "ml_geo_lat", "ml_geo_lng", "ml_magnitude",
        "ml_date", "ml_time", "ml_label")


def to_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted archive records typed for the processed table."""
    return EN.processed_rows(archive_enriched(spark, folder, keep=()))


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows the processed table would refuse, written to a rejects table and read back."""
    target = f"{work_path(spark, 'split_rejects')}/rejects"
    EN.archive_rejects(_archive(spark, folder), _lex(spark, folder), _gaz(spark, folder)) \
        .write.parquet(target)
    return spark.read.parquet(target)


def feed_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-matched feed posts enriched, with rule_ids, created time and author carried along."""
    kept = kept_posts(spark, folder).select(
        "post_id", F.col("env.data.text").alias("text"), "rule_ids",
        E.created_at_ts(F.col("env.data.created_at")).alias("tweet_created_at"),
        F.col("env.data.author_id").alias("author_id"))
    return EN.enrich(kept, "post_id", "text", _lex(spark, folder), _gaz(spark, folder),
                     keep=("rule_ids", "tweet_created_at", "author_id"))


def quake_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Which earthquakes are being reported, where and when: every rule-matched feed post as a
    typed processed record; rows the processed table would refuse are left out."""
    return EN.processed_rows(feed_enriched(spark, folder))


def gazetteer_ambiguity(spark: SparkSession, folder: str) -> DataFrame:
    """Names several gazetteer rows share, and the row a bare mention of the name resolves to."""
    return _ambiguity(_gaz(spark, folder))


def unknown_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Location strings that found no gazetteer place, by how many posts named them."""
    named = with_lexicon_mentions(_firsts(spark, folder), "tweet_id", "tweet_text", _lex(spark, folder))
    located = named.select("tweet_id", location_of(F.col("mentions")).alias("location"))
    coded = geocode(located, "location", _gaz(spark, folder))
    misses = coded.filter((F.col("location") != "") & F.col("place_id").isNull())
    return misses.groupBy("location").agg(F.countDistinct("tweet_id").alias("posts")).select(
        "location", "posts", F.get(F.split("location", ", "), 0).alias("first_part"))


def gazetteer_coordinate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Gazetteer rows whose coordinates cannot be right (missing, unreadable, latitude beyond 90 or
    longitude beyond 180, as when the two are swapped), with how many archive posts geocode to each:
    the rows to fix first."""
    gaz = _gaz(spark, folder)
    lat, lng = F.col("lat").try_cast("double"), F.col("lng").try_cast("double")
    problem = (F.when(F.col("lat").isNull() | F.col("lng").isNull(), F.lit("missing"))
               .when(lat.isNull() | lng.isNull(), F.lit("unreadable"))
               .when(F.abs(lat) > 90, F.lit("lat_out_of_range"))
               .when(F.abs(lng) > 180, F.lit("lng_out_of_range")))
    flagged = gaz.select("place_id", "name", "lat", "lng", problem.alias("problem")).filter(F.col("problem").isNotNull())
    uses = geocode_locations(spark, folder).filter(F.col("place_id").isNotNull()).groupBy("place_id").agg(
        F.count("*").alias("posts"))
    return flagged.join(uses, "place_id", "left").select(
        "place_id", "name", "lat", "lng", "problem", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))
