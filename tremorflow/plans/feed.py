"""Collection jobs over the landed feed: parsing, rejects, flat posts, documents and rule tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorflow.operators import feed as FD
from tremorflow.operators import rules as R
from tremorflow.session import bounded_broadcast, use_utc, work_path
from tremorflow.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "feed_lines").select("received_at", "value")


def feed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid envelopes, earliest line per post id."""
    return FD.feed_posts(_lines(spark, folder))


def kept_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed posts kept by the rule set, with their ``rule_ids``."""
    return R.match_rules(feed_posts(spark, folder), read_table(spark, folder, "feed_rules"))


def drop_blank_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines without the empty keep-alive lines."""
    return FD.drop_blank_lines(_lines(spark, folder))


def parse_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank feed line with its post id, whether it is a valid post, and why not."""
    return FD.parse_envelopes(_lines(spark, folder))


def quarantine_feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Bad lines with their reason, written to a quarantine table and read back."""
    target = f"{work_path(spark, 'quarantine')}/quarantine"
    FD.quarantine_rejects(_lines(spark, folder)).write.parquet(target)
    return spark.read.parquet(target)


def flatten_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven-field flat post of every valid feed line."""
    return FD.flatten(FD.valid_envelopes(_lines(spark, folder)))


def first_user(spark: SparkSession, folder: str) -> DataFrame:
    """The first included user's id and username for every valid feed line."""
    return FD.first_user_fields(FD.valid_envelopes(_lines(spark, folder)))


def first_place(spark: SparkSession, folder: str) -> DataFrame:
    """The first included place's country, name and type for every valid feed line."""
    return FD.first_place_fields(FD.valid_envelopes(_lines(spark, folder)))


def place_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """The first included place's point or bounding box for every valid feed line."""
    return FD.place_geometry_fields(FD.valid_envelopes(_lines(spark, folder)))


def to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flat posts as one-line JSON documents, and whether each reads back unchanged."""
    return FD.document_round_trip(FD.flatten(FD.valid_envelopes(_lines(spark, folder))))


def select_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Valid feed lines reduced to the chosen optional post, user and place fields."""
    return FD.select_fields(FD.valid_envelopes(_lines(spark, folder)))


def match_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed post some rule keeps, once, with the ids of the rules it satisfies."""
    return kept_posts(spark, folder).select(F.col("post_id").alias("id"), "rule_ids")


def has_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """For each feed post and keyword rule: whether the text holds every word of the rule."""
    return R.keyword_rule_flags(feed_posts(spark, folder), read_table(spark, folder, "feed_rules"))


def has_any_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each feed post carries a hashtag of the hashtag rule."""
    return R.has_any_hashtag(feed_posts(spark, folder), read_table(spark, folder, "feed_rules"))


def has_any_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each feed post is annotated with a topic of the topic rule."""
    return R.has_any_topic(feed_posts(spark, folder), read_table(spark, folder, "feed_rules"))


def from_any_author(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each feed post's author is on the author allow-list."""
    return R.from_any_author(feed_posts(spark, folder), read_table(spark, folder, "feed_rules"))


def is_original(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each feed post is an original rather than a retweet."""
    return R.is_original(feed_posts(spark, folder))


def rule_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts each rule keeps over the whole feed, and their share of all kept posts."""
    return R.rule_match_counts(kept_posts(spark, folder), read_table(spark, folder, "feed_rules"))


def attach_author(spark: SparkSession, folder: str) -> DataFrame:
    """Each post with the account its author id names; posts without an account are kept."""
    posts = feed_posts(spark, folder).select(F.col("post_id").alias("id"),
                                             F.col("env.data.author_id").alias("author_id"))
    # Accounts grow with the feed: broadcast while small, else a shuffle join whose hot author
    # partitions adaptive execution splits.
    accounts = bounded_broadcast(read_table(spark, folder, "accounts").select(
        F.col("id").alias("author_id"), "username", "name", "verified", "followers_count"))
    return posts.join(accounts, "author_id", "left").select(
        "id", "author_id", "username", "name", "verified", "followers_count")


def attach_place(spark: SparkSession, folder: str) -> DataFrame:
    """Each post with the place record its geotag's place id names; posts without one are kept."""
    posts = feed_posts(spark, folder).select(F.col("post_id").alias("id"),
                                             F.col("env.data.geo.place_id").alias("place_id"))
    places = bounded_broadcast(read_table(spark, folder, "geo_places").select(
        F.col("id").alias("place_id"), "full_name", "country", "place_type", "geo"))
    return posts.join(places, "place_id", "left").select(
        "id", "place_id", "full_name", "country", "place_type",
        F.col("geo").cast("struct<type:string,coordinates:array<double>,bbox:array<double>>").alias("geo"))
