"""Jobs that change stored tables: filled gaps, refreshed accounts, recovered relay lines, replaced exports.

Lines and accounts here are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tremorflow.functions.dict_text import read_dict
from tremorflow.operators import accounts as AC
from tremorflow.operators import enrich as EN
from tremorflow.operators import feed as FD
from tremorflow.operators import relay as RL
from tremorflow.operators import store as S
from tremorflow.plans import store
from tremorflow.schemas import PROCESSED, RAW_POSTS
from tremorflow.session import work_path
from tremorflow.sources.tables import read_table

from . import brute

AT = dt.datetime(2024, 5, 1)
values = st.recursive(st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(),
                      lambda inner: st.lists(inner, max_size=4), max_leaves=8)


@settings(max_examples=400, deadline=None)
@given(st.dictionaries(st.text(), values, max_size=6))
def test_printed_dictionaries_read_back(found):
    assert read_dict(str(found)) == found
    assert read_dict(ascii(found)) == found
    assert found == {} or read_dict(str(found)[:-1]) is None


@pytest.mark.parametrize("text", ["", "{", "{'a': 1", "{'a': 1} x", "{'a': 1}{'b': 2}", "{'a' 1}", "{'a': }", "{'a': 1 'b': 2}", "{'a': open('x')}", "{'a': 1 + 1}",
                                  "{'a'}", "['a']", "'a'", "{'a': (1, 2)}", "{'a': b'x'}", "{'a': nan}", "{'a': '\\x1'}", "{'a': 'it's'}", "{[1]: 2}", "{'a': 'x' 'y'}",
                                  "{'a': " + "[" * 9_000 + "]" * 9_000 + "}", "{'a': __import__('os')}", "{'a': '''x'''}", "{,}"])
def test_other_text_is_not_read(text):
    assert read_dict(text) is None


def test_text_in_dict_notation_comes_back_exactly():
    assert read_dict(r"""{'id': "it's", "b": 'say "x"\n\t\\ \'q\' \x41 é \U0001F631 😱', 'c': [1, -2.5, 1e3,],}""") == {
        "id": "it's", "b": 'say "x"\n\t\\ \'q\' A é 😱 😱', "c": [1, -2.5, 1000.0]}
    assert read_dict(str({"a": "x'\n" * 50_000})) == {"a": "x'\n" * 50_000}


def relay_line(post_id, text="Temblor", **fields):
    return str({"id": post_id, "tweet_text": text, "tweet_created_at": "2024-05-01T10:00:00.000Z", "place_geo": None} | fields)


def test_relay_lines_are_appended_once(spark):
    work = work_path(spark, "test-relay")
    kept = {"id": "7", **dict.fromkeys([f.name for f in RAW_POSTS][1:-1]), "doc": "{}"}
    path = S.copy_table(spark.createDataFrame([kept], RAW_POSTS), f"{work}/raw")
    good = [(2, relay_line("1", "later")), (1, relay_line("1", 'it\'s "now" 😳\n', place_geo=[1, 2.5])), (1, relay_line("2", "é", tweet_created_at="soon", user_id=5)),
            (1, relay_line("7")), (3, '{"id": "3", "tweet_text": None}')]
    bad = [(1, relay_line("4")[:-20]), (1, relay_line("")), (1, relay_line(9)), (1, "{'id': None}"), (1, "junk")]
    valid = [(1, json.dumps({"data": {"id": "5", "text": "x"}})), (1, ""), (1, '{"id": "6"}')]
    lines = spark.createDataFrame([(AT + dt.timedelta(hours=h), v) for h, v in good + bad + valid], "received_at timestamp, value string")
    found = {r["id"]: r for r in RL.recover(spark, lines, path, work).collect()}
    assert set(found) == {"1", "2", "3"} and spark.read.parquet(path).count() == 4
    assert (found["1"]["tweet_text"], found["1"]["place_geo"], found["1"]["tweet_created_at"]) == ('it\'s "now" 😳\n', [1.0, 2.5], AT.replace(hour=10))
    assert found["2"]["tweet_created_at"] is None and found["2"]["user_id"] is None and found["3"]["tweet_text"] is None
    assert json.loads(found["1"]["doc"])["tweet_text"] == 'it\'s "now" 😳\n'
    assert {r["value"] for r in spark.read.parquet(f"{work}/quarantine").collect()} == {v for _, v in bad} | {'{"id": "6"}'}
    assert RL.recover(spark, lines, path, work).count() == 0


def test_relay_lines_of_the_feed(spark, medium):
    stored = {r["id"] for r in read_table(spark, medium, "raw_posts").select("id").collect()}
    want = {}
    for r in sorted(read_table(spark, medium, "feed_lines").collect(), key=lambda r: (r["received_at"], r["value"])):
        found = read_dict(r["value"]) if r["value"].startswith("{'") else None
        if found and found["id"] not in stored:
            want.setdefault(found["id"], found["tweet_text"])
    assert {r["id"]: r["tweet_text"] for r in store.recover_relay_lines(spark, medium).collect()} == want and want


def user(i, **fields):
    return {"id": str(i), "username": f"u{i}", "name": f"n{i}"} | fields


def feed_line(post_id, hours, *users):
    return AT + dt.timedelta(hours=hours), json.dumps({"data": {"id": post_id, "text": "x"}, "includes": {"users": list(users)}})


def test_newest_profiles_win_and_stay(spark):
    schema = "id string, username string, name string, created_at timestamp, description string, location string, verified boolean, followers_count bigint"
    accounts = spark.createDataFrame([("1", "old", "old", AT, "kept?", "x", True, 5), ("9", "same", "same", None, None, None, None, None)], schema)
    lines = [feed_line("10", 1, user(1, username="first", public_metrics={"followers_count": 1})),
             feed_line("11", 5, user(1, username="newest", created_at="2020-01-02T03:04:05.000Z", verified=False), user(2), user(2, name="second")),
             feed_line("10", 9, user(1, username="late redelivery")), feed_line("12", 5, user(2, name="greater post")),
             feed_line("13", 9, user(2, name=""), user(3, username=None), {"id": "4"}), feed_line("14", 1)]
    posts = FD.feed_posts(spark.createDataFrame(lines, "received_at timestamp, value string"))
    once = AC.refreshed(accounts, AC.newest_profiles(posts))
    found = {r["id"]: tuple(r)[1:] for r in once.collect()}
    assert found == {"1": ("newest", "n1", dt.datetime(2020, 1, 2, 3, 4, 5), None, None, False, None), "2": ("u2", "greater post", *[None] * 5),
                     "9": ("same", "same", *[None] * 5)}
    assert {r["id"]: tuple(r)[1:] for r in AC.refreshed(once, AC.newest_profiles(posts)).collect()} == found


def test_refreshed_accounts_of_the_feed(spark, small):
    before = {r["id"]: r for r in read_table(spark, small, "accounts").collect()}
    newest, seen = {}, set()
    for r in sorted((r for r in FD.parse_envelopes(read_table(spark, small, "feed_lines")).collect() if r["valid"]), key=lambda r: (r["received_at"], r["value"])):
        if r["post_id"] not in seen:
            seen.add(r["post_id"])
            for at, u in enumerate((json.loads(r["value"]).get("includes") or {}).get("users") or []):
                if u.get("id") and u.get("username") and u.get("name"):
                    newest[u["id"]] = max(newest.get(u["id"], ()), (r["received_at"], r["post_id"], -at, u["username"], u["name"]))
    after = {r["id"]: r for r in store.refresh_accounts(spark, small).collect()}
    assert set(after) == set(before) | set(newest)
    for i, r in after.items():
        assert (r["username"], r["name"]) == newest[i][3:] if i in newest else r == before[i]


def test_gaps_are_filled_from_the_stored_text(spark, medium):
    lexicon = spark.createDataFrame([("Dago", "GPE"), ("Far", "GPE")], "term string, label string")
    gazetteer = spark.createDataFrame([(1, "Dago", None, "Land", 5, "10.5", "20.25"), (2, "Far", None, "Land", 5, "100.5", "20")],
                                      "place_id bigint, name string, region string, country string, population bigint, lat string, lng string")
    text, d = "M4.56 near Dago on 2024-02-03 at 7:05 am", Decimal
    rows = [("1", text, None, None, None, None, None, None), ("2", text, d("1.00000"), None, d("2.0"), dt.date(2020, 1, 1), "01:02:03", 3),
            ("3", None, None, None, None, None, None, None), ("4", "Far M1", None, None, None, None, None, 1), ("5", "", None, None, None, None, None, 1),
            ("6", "M9 Dago", d("1.00000"), d("2.00000"), d("3.0"), dt.date(2020, 1, 1), "01:02:03", 0)]
    once = EN.fill_gaps(spark.createDataFrame(rows, PROCESSED), lexicon, gazetteer)
    found = {r[0]: tuple(r) for r in once.collect()}
    assert found == {"1": ("1", text, d("10.5"), d("20.25"), d("4.6"), dt.date(2024, 2, 3), "07:05:00", brute.label("1")), "2": rows[1],
                     "3": (*rows[2][:-1], brute.label("3")), "4": ("4", "Far M1", None, None, d("1.0"), None, None, 1), "5": rows[4], "6": rows[5]}
    assert {r[0]: tuple(r) for r in EN.fill_gaps(once, lexicon, gazetteer).collect()} == found
    stored, filled = read_table(spark, medium, "processed_posts").collect(), {r[0]: r for r in store.fill_processed_gaps(spark, medium).collect()}
    assert len(filled) == len(stored)
    for r in stored:
        assert all(old is None or old == new for old, new in zip(r, filled[r[0]]))
        assert r["ml_magnitude"] is not None or filled[r[0]]["ml_magnitude"] == brute.magnitude(r["ml_translated_text"])


def test_a_second_export_and_a_purge_take_the_place_of_the_first(spark, small):
    work = work_path(spark, "test-replace")
    for n in (3, 2):
        S.export_csv(spark.range(n), f"{work}/export")
        assert S.read_csv_export(spark, f"{work}/export").count() == n
    path = S.copy_table(read_table(spark, small, "raw_posts"), f"{work}/raw")
    before = spark.read.parquet(path).count()
    purged = {r["id"] for r in S.purge_missing(spark, path, "tweet_raw", work).collect()}
    left = {r["id"] for r in spark.read.parquet(path).collect()}
    assert purged and not purged & left and len(purged) + len(left) == before


def test_damaged_archive_ids_are_found_once(spark):
    work, when = work_path(spark, "test-ids"), "2024-05-01 10:00:00+00:00"
    rows = [(0, None, "a", when), (1, "  ", "a", when), (2, "1.55E+18", "b", when), (3, "1.550000001E+18", "b", when), (4, "1550000000000000009", "a", when),
            (5, "", "twice", when), (6, "", None, when), (7, "", "a", None), (8, "", "a", "2024-05-01 10:00:01+00:00"), (9, "1E+3", "small", when)]
    path = S.copy_table(spark.createDataFrame(rows, "row_index bigint, tweet_id string, tweet_text string, created_at string"), f"{work}/archive")
    at = AT.replace(hour=10)
    posts = [("1550000000000000001", "a", at), ("1550000000000000001", "a", at.replace(microsecond=900_000)), ("1550000000990000000", "b", at), ("1570000000000000000", "b", at),
             ("11", "twice", at), ("12", "twice", at), ("13", None, at), ("x14", "a", at), ("2000", "small", at), ("2001", "small", at)]
    known = spark.createDataFrame(posts, "id string, text string, created timestamp")
    found = {r[0]: tuple(r)[2:] for r in store.repair_archive(spark, path, known, work).collect()}
    a, b = "1550000000000000001", "1550000000990000000"
    assert found == {0: (1, a), 1: (1, a), 2: (1, b), 3: (1, b), 5: (2, None), 6: (0, None), 7: (0, None), 8: (0, None), 9: (1, "2000")}
    after = {r[0]: tuple(r)[1:] for r in spark.read.parquet(path).collect()}
    assert after == {r[0]: (found.get(r[0], (0, None))[1] or r[1], *r[2:]) for r in rows}
    assert store.repair_archive(spark, path, known, work).filter("found_id is not null").count() == 0
