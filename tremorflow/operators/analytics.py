"""Reports over collected and enriched posts. Feed posts are already one row per post id, so
"distinct posts" counts are plain counts with map-side partial aggregation, which also keeps a hot
author or hashtag from landing whole in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorflow.functions import envelope as E
from tremorflow.functions import text as T
from tremorflow.functions.geo import haversine_km
from tremorflow.session import bounded_broadcast


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Distinct posts per lower-cased hashtag, and how many of them are retweets."""
    tags = posts.select("post_id", E.is_retweet(F.col("env")).alias("rt"),
                        F.explode(F.array_distinct(T.hashtags(F.col("env.data.text")))).alias("hashtag"))
    return tags.groupBy("hashtag").agg(F.count("*").alias("posts"),
                                       F.count(F.when(F.col("rt"), 1)).alias("retweet_posts"))


def language_by_rule(kept: DataFrame) -> DataFrame:
    """Posts per (rule, language) and their share of the rule's posts."""
    per = (kept.select("post_id", F.col("env.data.lang").alias("lang"), F.explode("rule_ids").alias("rule_id"))
           .groupBy("rule_id", "lang").agg(F.count("*").alias("posts")))
    w = Window.partitionBy("rule_id")
    return per.select("rule_id", "lang", "posts", (F.col("posts") / F.sum("posts").over(w)).alias("share"))


def rule_overlap(kept: DataFrame) -> DataFrame:
    """Posts per pair of rules a < b that both hold, and their Jaccard index. Pairs are formed
    within one post's rule ids, which the rule set bounds."""
    ids = kept.select("post_id", "rule_ids")
    pairs = ids.select("post_id", F.explode(F.flatten(F.transform(
        "rule_ids", lambda a: F.transform(F.filter("rule_ids", lambda b: b > a),
                                          lambda b: F.struct(a.alias("rule_a"), b.alias("rule_b")))))).alias("p"))
    both = pairs.groupBy("p.rule_a", "p.rule_b").agg(F.count("*").alias("posts"))
    per_rule = ids.select(F.explode("rule_ids").alias("rule_id")).groupBy("rule_id").agg(F.count("*").alias("n"))
    a = per_rule.select(F.col("rule_id").alias("rule_a"), F.col("n").alias("n_a"))
    b = per_rule.select(F.col("rule_id").alias("rule_b"), F.col("n").alias("n_b"))
    return (both.join(a, "rule_a").join(b, "rule_b")
            .select("rule_a", "rule_b", "posts",
                    (F.col("posts") / (F.col("n_a") + F.col("n_b") - F.col("posts"))).alias("jaccard")))


def author_activity(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per author: posts, rule-matched posts, retweets, first and last creation time, username.
    ``posts`` carries ``rule_ids`` for every post (empty when no rule keeps it), so the feed is
    read and parsed once. One author may hold a large share of the posts: every measure is a
    count, minimum or maximum with map-side partial aggregation."""
    created = E.created_at_ts(F.col("env.data.created_at"))
    per = (posts.filter(F.col("env.data.author_id").isNotNull())
           .groupBy(F.col("env.data.author_id").alias("author_id"))
           .agg(F.count("*").alias("posts"), F.count(F.when(F.size("rule_ids") > 0, 1)).alias("matched"),
                F.count(F.when(E.is_retweet(F.col("env")), 1)).alias("retweets"),
                F.min(created).alias("first_post"), F.max(created).alias("last_post")))
    names = bounded_broadcast(accounts.select(F.col("id").alias("author_id"), "username"))
    return per.join(names, "author_id", "left").select(
        "author_id", "username", "posts", "matched", "retweets", "first_post", "last_post")


def retweet_amplification(posts: DataFrame) -> DataFrame:
    """Per retweeted post id: distinct retweeting posts and authors, and whether it is itself a
    feed post. One pass: each post emits a marker for its own id and one row per retweet it makes."""
    own = F.array(F.struct(F.col("post_id").alias("original_id"), F.lit(True).alias("is_post"),
                           F.lit(None).cast("string").alias("by_post"), F.lit(None).cast("string").alias("by_author")))
    rts = F.transform(
        F.filter("env.data.referenced_tweets", lambda r: (r["type"] == "retweeted") & r["id"].isNotNull()),
        lambda r: F.struct(r["id"].alias("original_id"), F.lit(False).alias("is_post"),
                           F.col("post_id").alias("by_post"), F.col("env.data.author_id").alias("by_author")))
    empty = F.array().cast("array<struct<original_id:string,is_post:boolean,by_post:string,by_author:string>>")
    rows = posts.select(F.inline(F.concat(own, F.coalesce(rts, empty))))
    per = rows.groupBy("original_id").agg(F.countDistinct("by_post").alias("retweets"),
                                          F.countDistinct("by_author").alias("retweeters"),
                                          F.bool_or("is_post").alias("in_feed"))
    return per.filter(F.col("retweets") > 0)


def duplicate_text_groups(posts: DataFrame) -> DataFrame:
    """Normalised texts shared by two or more posts: bot floods and copy-paste."""
    normed = posts.filter(F.col("env.data.text").isNotNull()).select(
        "post_id", F.col("env.data.author_id").alias("author_id"),
        T.normalize_text(F.col("env.data.text")).alias("norm_text"))
    return (normed.groupBy("norm_text").agg(F.count("*").alias("posts"),
                                            F.countDistinct("author_id").alias("authors"),
                                            F.min("post_id").alias("first_id"))
            .filter(F.col("posts") >= 2))


def feed_health_by_hour(parsed: DataFrame) -> DataFrame:
    """Per arrival hour: lines, blanks, rejects by reason, valid lines, repeats and late first arrivals.

    ``parsed`` holds every line (blank ones included) with valid, reason, post_id and env. Lines
    are first aggregated per (hour, post id) with map-side combining, so copies of one line
    collapse before any shuffle; each post's first arrival is then found over those few rows per
    post. Repeats in an hour are its valid lines minus the first arrivals it holds."""
    v = F.col("valid")
    created = E.created_at_ts(F.col("env.data.created_at"))
    key = F.when(v, F.col("post_id"))
    per_post_hour = (parsed.groupBy(F.date_trunc("hour", "received_at").alias("hour"), key.alias("key"))
                     .agg(F.count("*").alias("lines"),
                          F.count(F.when(F.col("value") == "", 1)).alias("blank"),
                          F.count(F.when(F.col("reason") == "corrupt", 1)).alias("corrupt"),
                          F.count(F.when(F.col("reason") == "no_data", 1)).alias("no_data"),
                          F.count(F.when(F.col("reason") == "no_id", 1)).alias("no_id"),
                          F.count(F.when(v, 1)).alias("valid"),
                          F.min(F.when(v, F.struct("received_at", "value", created.alias("created")))).alias("first")))
    overall = F.min("first").over(Window.partitionBy("key"))
    marked = per_post_hour.withColumn("_is_first", F.col("key").isNotNull() & (F.col("first") == overall))
    late = F.col("_is_first") & (
        F.unix_micros(F.col("first.received_at")) - F.unix_micros(F.col("first.created")) > 3600 * 1_000_000)
    return (marked.groupBy("hour").agg(
        F.sum("lines").alias("lines"), F.sum("blank").alias("blank"), F.sum("corrupt").alias("corrupt"),
        F.sum("no_data").alias("no_data"), F.sum("no_id").alias("no_id"), F.sum("valid").alias("valid"),
        (F.sum("valid") - F.count(F.when(F.col("_is_first"), 1))).alias("repeats"),
        F.count(F.when(late, 1)).alias("late"))
        .select("hour", *[F.col(c).cast("bigint") for c in
                          ("lines", "blank", "corrupt", "no_data", "no_id", "valid", "repeats", "late")]))


def processed_summary_by_date(processed: DataFrame) -> DataFrame:
    """Per ml_date: rows, coverage counts and rows per label."""
    lab = F.col("ml_label")
    return processed.groupBy("ml_date").agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("ml_geo_lat").isNotNull() & F.col("ml_geo_lng").isNotNull(), 1)).alias("with_coordinates"),
        F.count("ml_magnitude").alias("with_magnitude"),
        F.count("ml_time").alias("with_time"),
        *[F.count(F.when(lab == i, 1)).alias(f"label_{i}") for i in range(4)])


def archive_store_reconcile(archive_firsts: DataFrame, raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Where each post id is held and whether the held texts agree."""
    a = archive_firsts.select(F.col("tweet_id").alias("id"), F.col("tweet_text").alias("t_a"), F.lit(True).alias("in_archive"))
    r = raw.select("id", F.col("tweet_text").alias("t_r"), F.lit(True).alias("in_raw"))
    p = processed.select(F.col("ml_tweet_id").alias("id"), F.col("ml_translated_text").alias("t_p"),
                         F.lit(True).alias("in_processed"))
    j = a.join(r, "id", "full").join(p, "id", "full")
    flags = [F.coalesce(F.col(c), F.lit(False)) for c in ("in_archive", "in_raw", "in_processed")]
    texts = [(flags[0], F.col("t_a")), (flags[1], F.col("t_r")), (flags[2], F.col("t_p"))]
    n_present = sum(f.cast("int") for f in flags)
    any_null = F.lit(False)
    for f, t in texts:
        any_null = any_null | (f & t.isNull())
    present = F.array_compact(F.array(*[F.when(f, t) for f, t in texts]))
    agrees = (F.when((n_present < 2) | any_null, F.lit(None).cast("boolean"))
              .otherwise(F.size(F.array_distinct(present)) == 1))
    return j.select("id", flags[0].alias("in_archive"), flags[1].alias("in_raw"), flags[2].alias("in_processed"),
                    agrees.alias("text_agrees"))


def geotag_point(posts: DataFrame, places: DataFrame) -> DataFrame:
    """post_id with the post's own geotag as (g_lng, g_lat): data.geo coordinates, else the centre of
    the place's box, else the place's point."""
    own = F.col("env.data.geo.coordinates.coordinates")
    base = posts.select("post_id", F.col("env.data.geo.place_id").alias("place_id"), own.alias("own"), "env")
    pl = places.select(F.col("id").alias("place_id"), F.col("geo").alias("pgeo"))
    j = base.join(pl, "place_id", "left")
    bbox = F.col("pgeo.bbox")
    box_ok = F.size(bbox) == 4
    pt = F.col("pgeo.coordinates")
    lng = F.coalesce(F.when(F.size("own") >= 2, F.get("own", 0)),
                     F.when(box_ok, (F.get(bbox, 0) + F.get(bbox, 2)) / 2),
                     F.when(F.size(pt) >= 2, F.get(pt, 0)))
    lat = F.coalesce(F.when(F.size("own") >= 2, F.get("own", 1)),
                     F.when(box_ok, (F.get(bbox, 1) + F.get(bbox, 3)) / 2),
                     F.when(F.size(pt) >= 2, F.get(pt, 1)))
    return j.select("post_id", "env", lng.alias("g_lng"), lat.alias("g_lat"))


def distance_rows(df: DataFrame) -> DataFrame:
    """id, distance_km and far (over 100 km) for rows with both a geotag and a text point."""
    d = haversine_km(F.col("g_lat"), F.col("g_lng"), F.col("lat").cast("double"), F.col("lng").cast("double"))
    return df.filter(F.col("g_lat").isNotNull() & F.col("g_lng").isNotNull() & F.col("lat").isNotNull()
                     & F.col("lng").isNotNull()).select(
        F.col("post_id").alias("id"), d.alias("distance_km"), (d > 100).alias("far"))
