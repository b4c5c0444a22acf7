"""Feed parsing and rule matching: hand-built lines, both rule plans, and the reference SQL."""

import json

import pytest
from pyspark.sql import functions as F

from tremorflow.operators import feed as FD
from tremorflow.operators import rules as R
from tremorflow.plans import feed
from tremorflow.sources.tables import read_table



def _env(pid, text, author="1", users=None, refs=None, topics=None, places=None, created="2023-01-17T04:49:57.000Z"):
    data = {"id": pid, "text": text, "author_id": author, "created_at": created, "lang": "en"}
    if refs:
        data["referenced_tweets"] = [{"type": t, "id": i} for t, i in refs]
    if topics:
        data["context_annotations"] = [{"domain": {"id": "1", "name": "d"}, "entity": {"id": "2", "name": n}} for n in topics]
    inc = {"users": users if users is not None else [{"id": author, "username": "someone"}]}
    if places is not None:
        inc["places"] = places
    return json.dumps({"data": data, "includes": inc}, ensure_ascii=False)


# Made-up feed lines for these tests, including deliberately broken ones.
LINES = [
    "",
    "   ",
    "{x",
    "{'data': {'id': '1'}}",
    '{"errors":[{"title":"operational-disconnect"}]}',
    '{"data":"x"}',
    '{"data":{"text":"no id"}}',
    '{"data":{"id":""}}',
    _env("10", "¡SISMO! fuerte"),
    _env("11", "bumi bergetar, gempa di sini"),
    _env("12", "gempa kecil"),
    _env("13", "old earthquakes of X"),
    _env("14", "RT @a: earthquake now", refs=[("retweeted", "10")]),
    _env("15", "rain", refs=[("retweeted", "10")], topics=["WEATHER"]),
    _env("16", "rain", topics=["Local News"]),
    _env("17", "quiet day", author="9", users=[{"id": "8", "username": "x"}, {"id": "9", "username": "QuakeBot"}]),
    _env("18", "#Earthquake!", refs=[("replied_to", "10")]),
    _env("19", None),
]
RULES = [(1, 0, "token", "earthquake", True), (3, 0, "token", "gempa", True), (3, 1, "token", "bumi", True),
         (6, 0, "token", "sismo", True), (7, 0, "hashtag", "earthquake", True), (8, 0, "topic", "Weather", False),
         (8, 0, "topic", "LocalNews", False), (9, 0, "author", "QUAKEBOT", True), (9, 0, "author", "quakebot", True)]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(LINES)], "n int, value string").select(
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("n")).alias("received_at"), "value")


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "rule_id int, clause int, kind string, term string, exclude_retweets boolean")


def test_reasons(lines):
    got = [r["reason"] for r in FD.parse_envelopes(lines).orderBy("received_at").collect()]
    assert got == ["corrupt", "corrupt", "corrupt", "no_data", "no_data", "no_id", "no_id"] + [None] * 10
    assert FD.drop_blank_lines(lines).count() == len(LINES) - 1


def test_match_rules_both_plans(lines, rules):
    posts = FD.feed_posts(lines)
    expr = {r["post_id"]: r["rule_ids"] for r in R.match_rules(posts, rules).collect()}
    join = {r["post_id"]: r["rule_ids"] for r in R.match_rules_join(posts, rules).collect()}
    assert expr == join == {"10": [6], "11": [3], "15": [8], "17": [9], "18": [1, 7]}


def test_flatten_and_documents(spark, lines):
    place = {"id": "p", "name": "Town", "country": "C", "place_type": "city",
             "geo": {"type": "Feature", "bbox": [1.0, 2.0, 3.0, 4.0]}}
    extra = spark.createDataFrame([(_env("30", 'say "hi"\n\\ ok 🌍', places=[place]),)], "value string").select(
        F.current_timestamp().alias("received_at"), "value")
    flat = FD.flatten(FD.valid_envelopes(lines.unionByName(extra)))
    row = flat.filter("id = '30'").first()
    assert (row["place_city"], row["place_geo"], row["user_username"]) == ("Town", [1.0, 2.0, 3.0, 4.0], "someone")
    rt = FD.document_round_trip(flat)
    assert rt.filter(~F.col("round_trip_ok")).count() == 0
    doc = json.loads(rt.filter("id = '30'").first()["doc"])
    assert sorted(doc) == sorted(c for c in flat.columns if c != "received_at") and doc["place_country"] == "C"


def test_match_rules_plans_agree_on_tables(spark, medium):
    posts = feed.feed_posts(spark, medium)
    rules = read_table(spark, medium, "feed_rules")
    a = {r["post_id"]: r["rule_ids"] for r in R.match_rules(posts, rules).collect()}
    b = {r["post_id"]: r["rule_ids"] for r in R.match_rules_join(posts, rules).collect()}
    assert a == b and len(a) > 0


def test_rule_sets_missing_a_kind(spark, lines):
    posts = FD.feed_posts(lines)
    only_topics = spark.createDataFrame([(8, 0, "topic", "Weather", False)],
                                        "rule_id int, clause int, kind string, term string, exclude_retweets boolean")
    assert R.keyword_rule_flags(posts, only_topics).count() == 0
    assert R.has_any_hashtag(posts, only_topics).filter("holds").count() == 0
    assert {r["post_id"] for r in R.match_rules(posts, only_topics).collect()} == {"15"}
