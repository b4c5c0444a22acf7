"""Rule matching on generated posts and rule sets: both plans agree with a direct evaluation."""

import datetime as dt
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tremorflow.operators import feed as FD
from tremorflow.operators import rules as R

WORDS = ["earthquake", "Earthquake", "earthquakes", "sismo", "SISMO!", "gempa", "bumi", "#sismo", "#Gempa",
         "rain", "today", "¡temblor!", "#EARTHQUAKE"]
TOPICS = ["Weather", "weather", "Local News", "LocalNews", "Sports"]
AUTHORS = ["QuakeBot", "quakebot", "quake", "Someone"]
TERMS = {"token": ["earthquake", "sismo", "gempa", "bumi", "temblor"], "hashtag": ["sismo", "gempa", "earthquake"],
         "topic": ["weather", "localnews"], "author": ["quakebot", "QUAKEBOT"]}

post = st.fixed_dictionaries({
    "words": st.lists(st.sampled_from(WORDS), max_size=6),
    "topics": st.lists(st.sampled_from(TOPICS), max_size=2),
    "author": st.sampled_from(AUTHORS),
    "rt": st.booleans(),
})
rule = st.tuples(st.sampled_from(list(TERMS)), st.integers(0, 1), st.booleans()).flatmap(
    lambda t: st.tuples(st.just(t[0]), st.just(t[1]), st.sampled_from(TERMS[t[0]]), st.just(t[2])))


def _envelope(i, p):
    data = {"id": str(i), "text": " ".join(p["words"]), "author_id": "7"}
    if p["rt"]:
        data["referenced_tweets"] = [{"type": "retweeted", "id": "0"}]
    if p["topics"]:
        data["context_annotations"] = [{"entity": {"name": n}} for n in p["topics"]]
    return json.dumps({"data": data, "includes": {"users": [{"id": "7", "username": p["author"]}]}})


def _direct(p, rules):
    text = " ".join(p["words"]).lower()
    feats = {"token": set(re.findall(r"\w+", text)), "hashtag": set(re.findall(r"#(\w+)", text)),
             "topic": {t.lower() for t in p["topics"]}, "author": {p["author"].lower()}}
    out = []
    for rid in sorted({r[0] for r in rules}):
        rows = [r for r in rules if r[0] == rid]
        clauses = {r[1] for r in rows}
        ok = all(any(r[3].lower() in feats[r[2]] for r in rows if r[1] == c) for c in clauses)
        if ok and any(r[4] for r in rows) and p["rt"]:
            ok = False
        if ok:
            out.append(rid)
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(post, min_size=1, max_size=8), st.lists(st.tuples(st.integers(1, 3), rule), min_size=1, max_size=5))
def test_generated_rules(spark, posts, rule_specs):
    rules = [(rid, clause, kind, term, ex) for rid, (kind, clause, term, ex) in rule_specs]
    lines = spark.createDataFrame([(i, _envelope(i, p)) for i, p in enumerate(posts)], "n int, value string").select(
        F.timestamp_seconds(F.col("n").cast("bigint")).alias("received_at"), "value")
    rdf = spark.createDataFrame(rules, "rule_id int, clause int, kind string, term string, exclude_retweets boolean")
    feed_posts = FD.feed_posts(lines)
    a = {r["post_id"]: r["rule_ids"] for r in R.match_rules(feed_posts, rdf).collect()}
    b = {r["post_id"]: r["rule_ids"] for r in R.match_rules_join(feed_posts, rdf).collect()}
    want = {str(i): _direct(p, rules) for i, p in enumerate(posts)}
    want = {k: v for k, v in want.items() if v}
    assert a == b == want


def _posts(spark, lines):
    rows = [(dt.datetime(2024, 1, 1, 0, i), line) for i, line in enumerate(lines)]
    return FD.feed_posts(spark.createDataFrame(rows, "received_at timestamp, value string"))


def _line(post_id, text, user):
    return json.dumps({"data": {"id": post_id, "text": text, "author_id": "7"}, "includes": {"users": [{"id": "7", "username": user}]}})


def test_rule_sets_of_any_size_give_the_same_answers(spark):
    posts = _posts(spark, [_line("1", "strong quake", "Late_Author"), _line("2", "quake", "nobody"), _line("3", "calm", "user5")])
    terms = [(1, 0, "author", f"user{i}", False) for i in range(6000)] + [(1, 0, "author", "late_author", False)]
    words = [(2, 0, "token", f"word{i}", False) for i in range(6000)] + [(2, 0, "token", "quake", False), (3, 0, "token", "calm", False)]
    large = spark.createDataFrame(terms + words, "rule_id int, clause int, kind string, term string, exclude_retweets boolean")
    assert {r["post_id"]: r["rule_ids"] for r in R.match_rules(posts, large).collect()} == {"1": [1, 2], "2": [2], "3": [1, 3]}
    assert {r["id"]: r["holds"] for r in R.from_any_author(posts, large).collect()} == {"1": True, "2": False, "3": True}
    flags = {(r["id"], r["rule_id"]): r["holds"] for r in R.keyword_rule_flags(posts, large).collect()}
    assert flags == {("1", 2): True, ("2", 2): True, ("3", 2): False, ("1", 3): False, ("2", 3): False, ("3", 3): True}


def test_a_clause_of_unknown_kind_never_holds_in_either_plan(spark):
    posts = _posts(spark, [_line("1", "quake", "a")])
    rules = spark.createDataFrame([(1, 0, "token", "quake", False), (1, 1, "planet", "mars", False), (2, 0, "token", "quake", False)],
                                  "rule_id int, clause int, kind string, term string, exclude_retweets boolean")
    for matched in (R.match_rules_expr(posts, R.collect_rule_set(rules)), R.match_rules_join(posts, rules)):
        assert [r["rule_ids"] for r in matched.collect()] == [[2]]
