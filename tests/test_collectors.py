"""Collectors that keep running, against the same rules applied to all lines at once.

Feed lines here are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tremorflow.functions.envelope import full_record
from tremorflow.operators import rules as R
from tremorflow.schemas import FEED_LINE, PLACE_FIELDS, POST_FIELDS, RULES, USER_FIELDS
from tremorflow.session import work_path
from tremorflow.streaming import collectors as C

AT = dt.datetime(2024, 5, 1)


def line(post_id, minutes, text="quake", **data):
    return AT + dt.timedelta(minutes=minutes), json.dumps({"data": {"id": post_id, "text": text} | data}, ensure_ascii=False)


def land(spark, folder, *lines):
    spark.createDataFrame(list(lines), FEED_LINE).coalesce(1).write.mode("append").parquet(folder)


def token_rules(spark, *terms):
    return spark.createDataFrame([(i, 0, "token", t, False) for i, t in terms], RULES)


def test_full_record_keeps_every_field(spark):
    place = {f: f"p {f}" for f in PLACE_FIELDS} | {"contained_within": ["x", "y"], "geo": {"bbox": [1.5, 2], "type": "Feature", "properties": {}}}
    user = {f: f"u {f}" for f in USER_FIELDS} | {"id": "5", "name": "N", "created_at": "2020-01-02T03:04:05.000Z", "protected": False, "verified": True,
                                                 "entities": {"url": {"urls": [{"end": 3}]}}}
    post = {f: f"d {f}" for f in POST_FIELDS} | {"id": "1", "text": 'é "q"\n', "author_id": "5", "created_at": "soon", "possibly_sensitive": True,
                                                 "public_metrics": {"like_count": 3}, "referenced_tweets": [{"type": "quoted", "id": "9"}], "source": None}
    value = json.dumps({"data": post, "includes": {"users": [user, {"id": "6"}], "places": [place]}}, ensure_ascii=False)
    bare = json.dumps({"data": {"id": "2"}, "includes": {"users": "none", "places": []}})
    full, empty = [r["r"] for r in spark.createDataFrame([(value,), (bare,)], "value string").select(full_record(F.col("value")).alias("r")).collect()]
    assert len(full) == 38 and (full["id"], full["text"], full["author_id"]) == ("1", 'é "q"\n', "5")
    assert (full["post_created_at"], full["post_source"], full["post_lang"], full["post_possibly_sensitive"]) == (None, None, "d lang", True)
    assert full["user_created_at"] == dt.datetime(2020, 1, 2, 3, 4, 5) and (full["user_protected"], full["user_verified"]) == (False, True)
    assert full["place_contained_within"] == ["x", "y"] and full["place_name"] == "p name" and full["user_username"] == "u username"
    for name, source in (("post_public_metrics", post["public_metrics"]), ("post_referenced_tweets", post["referenced_tweets"]),
                         ("user_entities", user["entities"]), ("place_geo", place["geo"])):
        assert json.loads(full[name]) == source
    assert empty["id"] == "2" and set(empty) == {"2", None}


def test_full_record_parses_a_line_once(spark):
    """Not once for every field, which took most of the collector's time."""
    assert str(full_record(F.col("value"))).count("from_json(value,") == 1


def test_full_records_do_not_depend_on_landing_order(spark):
    work = work_path(spark, "test-full")
    feed, table, checkpoint = f"{work}/feed", f"{work}/table", f"{work}/checkpoint"
    rules = token_rules(spark, (1, "quake"))
    land(spark, feed, line("a", 5, lang="late"), line("b", 5), (AT, "{broken"), (AT, ""))
    query = C.collect_full_records(spark, feed, rules, table, checkpoint, poll="1 second")
    query.processAllAvailable()
    assert {r["id"] for r in C.full_records(spark, table).collect()} == {"a", "b"} and query.isActive
    land(spark, feed, line("a", 1, lang="early"), line("b", 1, text="calm"), line("c", 9))
    query.processAllAvailable()
    query.stop()
    land(spark, feed, line("c", 20, lang="again"), line("d", -9_999))
    for _ in range(2):
        C.collect_full_records(spark, feed, rules, table, checkpoint, stop_when_idle=True).awaitTermination()
        found = {r["id"]: r["post_lang"] for r in C.full_records(spark, table).collect()}
        assert found == {"a": "early", "c": None, "d": None}
    assert [(r["value"], r["reason"]) for r in spark.read.parquet(f"{table}-quarantine").collect()] == [("{broken", "corrupt")]


@pytest.mark.parametrize("inline", [True, False])
def test_lines_are_judged_by_the_rules_of_their_time(spark, monkeypatch, inline):
    if not inline:
        monkeypatch.setattr(R, "collect_rule_set", lambda rules: None)
    work = work_path(spark, "test-rules")
    feed, table, checkpoint, rules, log = (f"{work}/{n}" for n in ("feed", "table", "checkpoint", "rules", "log"))

    def change(*rows):
        C.log_rule_changes(spark.createDataFrame([(r, AT + dt.timedelta(minutes=m), on) for r, m, on in rows], C.RULE_CHANGE), log)

    token_rules(spark, (1, "quake"), (2, "storm")).write.parquet(rules)
    change((1, 0, True), (2, 0, True), (1, 10, False))
    land(spark, feed, line("a", 5), line("a", 7), line("b", 10), line("c", 12, text="quake storm"), line("e", -1))
    query = C.collect_under_changing_rules(spark, feed, rules, log, table, checkpoint, poll="1 second")
    query.processAllAvailable()
    token_rules(spark, (3, "calm")).write.mode("append").parquet(rules)
    change((1, 20, True), (3, 25, True), (2, 30, False), (2, 30, True))
    land(spark, feed, line("b", 21), line("d", 24, text="calm"), line("d", 26, text="calm quake"), line("f", 31, text="storm"), line("a", 2, text="storm"))
    query.processAllAvailable()
    query.stop()
    C.collect_under_changing_rules(spark, feed, rules, log, table, checkpoint, stop_when_idle=True).awaitTermination()
    found = {r["id"]: (r["received_at"] - AT, r["rule_ids"]) for r in C.posts_kept_in_time(spark, table).collect()}
    assert found == {i: (dt.timedelta(minutes=m), ids) for i, m, ids in (("a", 2, [2]), ("b", 21, [1]), ("c", 12, [2]), ("d", 26, [1, 3]))}
