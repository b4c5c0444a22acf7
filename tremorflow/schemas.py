"""Schemas of the feed envelope, the flat post, the raw store and the processed table."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType, ShortType, StringType,
    StructField, StructType, TimestampType,
)


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


PUBLIC_METRICS = StructType([StructField(n, LongType()) for n in
                             ("retweet_count", "reply_count", "like_count", "quote_count")])
USER_METRICS = StructType([StructField(n, LongType()) for n in
                           ("followers_count", "following_count", "tweet_count", "listed_count")])

PLACE_GEO = StructType([
    StructField("type", StringType()),
    StructField("bbox", ArrayType(DoubleType())),
    StructField("coordinates", ArrayType(DoubleType())),
])

USER = StructType(_s("id", "name", "username", "created_at") + [
    StructField("protected", BooleanType()),
    StructField("verified", BooleanType()),
] + _s("description", "profile_image_url") + [
    StructField("public_metrics", USER_METRICS),
    StructField("location", StringType()),
] + _s("entities", "pinned_tweet_id", "url", "withheld"))  # nested values are kept as JSON text

PLACE = StructType(_s("id", "full_name", "name", "country", "country_code", "place_type") + [
    StructField("geo", PLACE_GEO),
    StructField("contained_within", ArrayType(StringType())),
])

POST = StructType(_s("id", "text", "author_id", "created_at", "lang", "conversation_id") + [
    StructField("possibly_sensitive", BooleanType()),
    StructField("source", StringType()),
    StructField("public_metrics", PUBLIC_METRICS),
    StructField("edit_history_tweet_ids", ArrayType(StringType())),
    StructField("geo", StructType([
        StructField("place_id", StringType()),
        StructField("coordinates", StructType([
            StructField("type", StringType()),
            StructField("coordinates", ArrayType(DoubleType())),
        ])),
    ])),
    StructField("referenced_tweets", ArrayType(StructType(_s("type", "id")))),
    StructField("context_annotations", ArrayType(StructType([
        StructField("domain", StructType(_s("id", "name"))),
        StructField("entity", StructType(_s("id", "name"))),
    ]))),
] + _s("attachments", "entities", "organic_metrics", "promoted_metrics", "withheld"))

# One feed line: the post, the users and places the feed includes with it.
ENVELOPE = StructType([
    StructField("data", POST),
    StructField("includes", StructType([
        StructField("users", ArrayType(USER)),
        StructField("places", ArrayType(PLACE)),
    ])),
])

# The eleven fields of a flat post, in the raw store's order.
FLAT_POST = StructType(
    _s("id", "tweet_text", "tweet_author_id")
    + [StructField("tweet_created_at", TimestampType())]
    + _s("tweet_lang", "user_id", "user_username", "place_country", "place_city")
    + [StructField("place_geo", ArrayType(DoubleType())), StructField("place_place_type", StringType())]
)
FLAT_COLUMNS = [f.name for f in FLAT_POST.fields]

RAW_POSTS = StructType(FLAT_POST.fields + [StructField("doc", StringType())])
RAW_COLUMNS = [f.name for f in RAW_POSTS.fields]

PROCESSED = StructType([
    StructField("ml_tweet_id", StringType()),
    StructField("ml_translated_text", StringType()),
    StructField("ml_geo_lat", DecimalType(7, 5)),
    StructField("ml_geo_lng", DecimalType(8, 5)),
    StructField("ml_magnitude", DecimalType(3, 1)),
    StructField("ml_date", DateType()),
    StructField("ml_time", StringType()),
    StructField("ml_label", ShortType()),
])
PROCESSED_COLUMNS = [f.name for f in PROCESSED.fields]

FEED_LINE = StructType([StructField("received_at", TimestampType()), StructField("value", StringType())])

RULES = StructType([
    StructField("rule_id", IntegerType()),
    StructField("clause", IntegerType()),
    StructField("kind", StringType()),
    StructField("term", StringType()),
    StructField("exclude_retweets", BooleanType()),
])

# The optional fields a collector may ask the feed for, by the feed's own names.
POST_FIELDS = ("geo", "lang", "attachments", "context_annotations", "conversation_id", "created_at", "entities",
               "organic_metrics", "promoted_metrics", "possibly_sensitive", "referenced_tweets", "public_metrics",
               "source", "withheld")
USER_FIELDS = ("created_at", "description", "entities", "location", "pinned_tweet_id", "profile_image_url",
               "protected", "url", "username", "verified", "withheld")
PLACE_FIELDS = ("contained_within", "country", "country_code", "full_name", "geo", "id", "name", "place_type")
# What the feed sends with every post, user and place, asked for or not.
ALWAYS = {"post": ("id", "text", "author_id"), "user": ("id", "name", "username"), "place": ("id", "full_name")}
