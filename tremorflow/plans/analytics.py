"""Report jobs over the feed, the stores and the enriched posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorflow.functions import text as T
from tremorflow.operators import analytics as A
from tremorflow.operators import approx as AP
from tremorflow.operators import enrich as EN
from tremorflow.operators import feed as FD
from tremorflow.operators import graph as G
from tremorflow.operators import rules as R
from tremorflow.operators.geocode import geocode
from tremorflow.operators.entities import location_of, with_lexicon_mentions
from tremorflow.plans.enrich import feed_enriched
from tremorflow.plans.feed import feed_posts, kept_posts
from tremorflow.session import bounded_broadcast, use_utc
from tremorflow.sources.tables import read_table


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct feed posts per lower-cased hashtag, and how many of them are retweets."""
    return A.hashtag_counts(feed_posts(spark, folder))


def language_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-matched posts per rule and declared language, with each language's share of the rule."""
    return A.language_by_rule(kept_posts(spark, folder))


def rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Posts kept by both rules of each pair a < b, and the pair's Jaccard index: which rules are redundant."""
    return A.rule_overlap(kept_posts(spark, folder))


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: posts, rule-matched posts, retweets, first and last post time, and username."""
    posts = R.all_posts_with_rule_ids(feed_posts(spark, folder), read_table(spark, folder, "feed_rules"))
    return A.author_activity(posts, read_table(spark, folder, "accounts"))


def retweet_amplification(spark: SparkSession, folder: str) -> DataFrame:
    """How often each post is retweeted within the feed, by how many authors, and whether it is itself in the feed."""
    return A.retweet_amplification(feed_posts(spark, folder))


def duplicate_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Texts shared by two or more posts after light normalisation: copy-paste and bot floods."""
    return A.duplicate_text_groups(feed_posts(spark, folder))


def feed_health_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Feed health per arrival hour: lines, blanks, rejects by reason, valid lines, repeats and late posts."""
    use_utc(spark)
    lines = read_table(spark, folder, "feed_lines").select("received_at", "value")
    return A.feed_health_by_hour(FD.parse_lines(lines, keep_blank=True))


def processed_summary_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Processed rows per named event date: coverage of coordinates, magnitude and time, and label spread."""
    return A.processed_summary_by_date(read_table(spark, folder, "processed_posts"))


def archive_store_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Where each post id is held (archive, raw store, processed table) and whether the held texts agree."""
    archive = read_table(spark, folder, "post_archive")
    return A.archive_store_reconcile(EN.archive_first_rows(archive), read_table(spark, folder, "raw_posts"),
                                     read_table(spark, folder, "processed_posts"))


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted quake reports with rule ids, place id, creation time and author."""
    return EN.accepted(feed_enriched(spark, folder))


def top_reported_places(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k gazetteer places named by the most quake reports, ranked, ties to the lower place id."""
    per = (feed_enriched(spark, folder).filter(F.col("place_id").isNotNull())
           .groupBy("place_id").agg(F.countDistinct("ml_tweet_id").alias("posts")))
    top = per.orderBy(F.col("posts").desc(), F.col("place_id").asc()).limit(k)
    gaz = read_table(spark, folder, "gazetteer").select("place_id", "name", "country")
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("posts").desc(), F.col("place_id").asc())))
    return ranked.join(gaz, "place_id", "left").select(
        F.col("rank").cast("int"), F.col("place_id").cast("bigint"), "name", "country", "posts")


def reports_by_place_day(spark: SparkSession, folder: str) -> DataFrame:
    """Quake reports per geocoded place and day of posting, with distinct authors and the magnitude range."""
    use_utc(spark)
    r = feed_enriched(spark, folder).filter(F.col("place_id").isNotNull() & F.col("tweet_created_at").isNotNull())
    return (r.groupBy(F.col("place_id").cast("bigint").alias("place_id"), F.to_date("tweet_created_at").alias("day"))
            .agg(F.countDistinct("ml_tweet_id").alias("reports"), F.countDistinct("author_id").alias("authors"),
                 F.min("ml_magnitude").alias("min_magnitude"), F.max("ml_magnitude").alias("max_magnitude")))


def geotag_vs_text_location(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle distance between each post's own geotag and the place its text names."""
    posts = feed_posts(spark, folder)
    places = bounded_broadcast(read_table(spark, folder, "geo_places"))
    pts = A.geotag_point(posts, places).filter(F.col("g_lat").isNotNull())
    with_text = pts.select("post_id", "g_lat", "g_lng", F.col("env.data.text").alias("text"))
    named = with_lexicon_mentions(with_text, "post_id", "text", read_table(spark, folder, "lexicon"))
    coded = geocode(named.withColumn("location", location_of(F.col("mentions"))), "location",
                    read_table(spark, folder, "gazetteer"))
    return A.distance_rows(coded)


def place_containment_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Every ancestor of every place through any number of containment links, with the fewest links."""
    return G.containment_closure(read_table(spark, folder, "geo_places"))


def reports_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Geotagged rule-matched posts rolled up the place hierarchy to their country place."""
    places = read_table(spark, folder, "geo_places")
    closure = G.containment_closure(places)
    country = G.country_of_places(places, closure)
    kept = kept_posts(spark, folder).select("post_id", F.col("env.data.geo.place_id").alias("place_id")) \
        .filter(F.col("place_id").isNotNull())
    names = places.select(F.col("id").alias("country_place_id"), F.col("name").alias("country"))
    return (kept.join(bounded_broadcast(country), "place_id", "left")
            .groupBy("country_place_id").agg(F.countDistinct("post_id").alias("posts"))
            .join(names, "country_place_id", "left").select("country_place_id", "country", "posts"))


def reply_thread_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's thread root and depth, following reply, quote and retweet references inside the feed."""
    return G.thread_roots(feed_posts(spark, folder))


def approx_distinct_authors_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct authors of rule-matched posts per UTC day, with bounded memory."""
    use_utc(spark)
    return AP.approx_distinct_daily(kept_posts(spark, folder))


def approx_top_hashtags(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The most used hashtags (k = 20) with their post counts."""
    posts = feed_posts(spark, folder)
    tags = posts.select("post_id", F.explode(F.array_distinct(T.hashtags(F.col("env.data.text")))).alias("hashtag"))
    return AP.approx_top_k(tags, "hashtag", k).select("hashtag", F.col("est_posts").cast("bigint"))


def approx_magnitude_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of reported magnitudes per rule, from a bounded-memory sketch."""
    r = _reports(spark, folder).filter(F.col("ml_magnitude").isNotNull())
    vals = r.select(F.explode("rule_ids").alias("rule_id"), F.col("ml_magnitude").cast("double").alias("m"))
    q = AP.approx_quantiles(vals, "rule_id", "m")
    return q.select("rule_id", F.col("q").cast("double"), F.col("value").cast("decimal(3,1)").alias("value"))


def sample_posts_per_rule(spark: SparkSession, folder: str, k: int = 100, seed: int = 7) -> DataFrame:
    """A seeded random sample of up to k rule-matched posts per rule, for human review."""
    kept = kept_posts(spark, folder).select(F.col("post_id").alias("id"), F.explode("rule_ids").alias("rule_id"))
    return AP.sample_per_group(kept, "rule_id", "id", k, seed).select("rule_id", "id")
