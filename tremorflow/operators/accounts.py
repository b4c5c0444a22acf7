"""The account table, kept current from the profiles that the feed includes with its posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorflow.functions.envelope import created_at_ts
from tremorflow.operators.spelling import closest_names, plain_name

ACCOUNT_COLUMNS = ("id", "username", "name", "created_at", "description", "location", "verified", "followers_count")


def newest_profiles(posts: DataFrame) -> DataFrame:
    """The newest profile of every user in ``posts`` (post_id, received_at, env), mentioned users included:
    the one on the line received last, ties to the greater post id, then to the earlier place in the list.

    Profiles without an id, a username or a name do not count. A user who is on a large share of all
    lines is reduced within each task before the shuffle."""
    users = posts.select("post_id", "received_at", F.posexplode("env.includes.users").alias("at", "u"))
    named = [F.coalesce(F.col(f"u.{c}"), F.lit("")) != "" for c in ("id", "username", "name")]
    profile = F.struct("u.username", "u.name", created_at_ts(F.col("u.created_at")).alias("created_at"), "u.description", "u.location",
                       "u.verified", F.col("u.public_metrics.followers_count").alias("followers_count"))
    newest = F.max(F.struct("received_at", "post_id", (-F.col("at")).alias("at"), profile.alias("profile")))
    return users.filter(named[0] & named[1] & named[2]).groupBy("u.id").agg(newest.alias("newest")).select("id", "newest.profile.*")


def refreshed(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """The account table with every column of the accounts in ``profiles`` taken from there, and with the
    accounts that it lacks. ``profiles`` holds one row per id."""
    found = profiles.select(F.col("id").alias("_id"), F.struct(*ACCOUNT_COLUMNS).alias("_new"))
    joined = accounts.join(found, accounts["id"] == found["_id"], "full_outer")
    return joined.select(*[F.when(F.col("_id").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in ACCOUNT_COLUMNS])


def missing_homes(accounts: DataFrame, homes: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``account_id``, ``place_id`` and ``edits``: the place that comes closest to what an account gives as its
    location, up to the first comma, for accounts without a home place that the gazetteer holds.

    Of equally close names the place with most inhabitants is taken, then the one with the lowest id."""
    settled = homes.join(gazetteer.select("place_id"), "place_id", "left_semi").select(F.col("account_id").alias("id"))
    typed = accounts.join(settled, "id", "left_anti").select("id", plain_name(F.substring_index("location", ",", 1)).alias("text"))
    names = gazetteer.select(plain_name(F.col("name")).alias("name"), "place_id", "population")
    preferred = [F.coalesce("population", F.lit(-1 << 62)).alias("population"), (-F.col("place_id")).alias("low_id")]
    found = closest_names(typed, names, preferred)
    return typed.join(found, "text").select(F.col("id").alias("account_id"), "place_id", "edits")


def with_homes(homes: DataFrame, found: DataFrame) -> DataFrame:
    """The table of home places with ``found`` in it, one row per account; all other rows stay."""
    new = found.select("account_id", "place_id")
    return homes.select("account_id", "place_id").join(new, "account_id", "left_anti").unionByName(new)
