"""Input that is damaged or extreme, and graphs that are deep: nothing is lost, cut off or made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tremorflow.functions import envelope as E
from tremorflow.operators import feed as FD
from tremorflow.operators import graph as G
from tremorflow.operators import store as S
from tremorflow.operators.components import connected_components
from tremorflow.operators.geocode import geocode


def _lines(spark, *lines):
    return spark.createDataFrame([(dt.datetime(2024, 1, 1), line) for line in lines], "received_at timestamp, value string")


def test_text_behind_an_object_makes_a_line_corrupt(spark):
    # Damaged on purpose.
    good, two, tail = '{"data":{"id":"1","text":"a"}}', '{"data":{"id":"2"}} {"data":{"id":"3"}}', '{"data":{"id":"4"}} junk'
    got = {r["value"]: r["reason"] for r in FD.parse_envelopes(_lines(spark, good, two, tail, "[1]", '"x"')).collect()}
    assert got == {good: None, two: "corrupt", tail: "corrupt", "[1]": "corrupt", '"x"': "corrupt"}


def test_a_damaged_document_is_never_listed_as_lacking_a_key(spark):
    store = spark.createDataFrame([("1", '{"id":"1"} junk'), ("2", '{"id":"2"}'), ("3", '{"id":"3","k":null}')], "id string, doc string")
    assert [r["id"] for r in S.missing_attribute(store, "k").collect()] == ["2"]
    assert S.search_raw(store, "doc", "junk").count() == 1


def test_creation_times_need_a_date_and_a_time(spark):
    rows = spark.createDataFrame([("12:30:00",), ("2023",), ("2023-05-01T12:30:00Z",)], "t string").select(E.created_at_ts(F.col("t")).alias("t"))
    assert [r["t"] is None for r in rows.collect()] == [True, True, False]


def test_a_huge_coordinate_stays_a_value_that_no_table_accepts(spark):
    gazetteer = spark.createDataFrame([(1, "Far", None, None, 5, "99999999", "1.5")],
                                      "place_id bigint, name string, region string, country string, population bigint, lat string, lng string")
    row = geocode(spark.createDataFrame([("Far",)], "location string"), "location", gazetteer).first()
    assert row["lat"] > 1_000_000 and float(row["lng"]) == 1.5


def test_deep_place_chains_are_followed_to_the_end(spark):
    places = spark.createDataFrame([(str(i), [str(i + 1)] if i < 70 else []) for i in range(71)], "id string, contained_within array<string>")
    assert G.containment_closure(places).filter("id = '0'").count() == 70


def test_a_tail_into_a_reference_cycle(spark):
    parents = {**{str(i): str(i + 1) for i in range(100, 140)}, "140": "141", "141": "142", "142": "140", "7": None, "8": "7"}
    lines = [json.dumps({"data": {"id": k, "text": "t", "referenced_tweets": [{"type": "replied_to", "id": v}] if v else []}}) for k, v in parents.items()]
    got = {r["id"]: (r["root_id"], r["depth"]) for r in G.thread_roots(FD.feed_posts(_lines(spark, *lines))).collect()}
    assert got["8"] == ("7", 1) and got["7"] == ("7", 0)
    assert got["100"] == ("140", 43) and got["141"] == ("140", 3)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(200, 200), (5, None)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 130)}, 200: 200}


def test_every_field_of_the_feed_can_be_chosen(spark):
    line = json.dumps({"data": {"id": "1", "text": "t", "entities": {"urls": []}}, "includes": {"users": [{"id": "7", "username": "u", "verified": True}]}})
    valid = FD.valid_envelopes(_lines(spark, line))
    row = FD.select_fields(valid).first()
    assert row["post"]["text"] == "t" and row["users"][0]["verified"] and json.loads(row["post"]["entities"]) == {"urls": []}
    try:
        FD.select_fields(valid, post_fields=("colour",))
    except ValueError as error:
        assert "colour" in str(error)
    else:
        raise AssertionError("an unknown field must be refused")


def test_only_whole_envelopes_are_valid(spark):
    """Each of these made-up lines is judged by what it is as a whole."""
    good = '{"data":{"id":"1","text":"x"}}'
    lines = {good: None, f" {good} ": None, good + ',"x":5': "corrupt", f"{good},{good}": "corrupt", good + "x": "corrupt", f"{good} {good}": "corrupt", f"[{good}]": "corrupt",
             "5": "corrupt", "null": "corrupt", '"x"': "corrupt", "{}": "no_data", '{"data":5}': "no_data", '{"data":[]}': "no_data", '{"data":{"id":""}}': "no_id",
             '{"data":{"id":"1"},"includes":"none"}': None, '{"data":{"id":"1","public_metrics":7},"includes":{"users":[5,{"id":"u"}]}}': None, "{'data':{'id':'1'}}": "corrupt",
             '{"data":{"id":"1"}': "corrupt", '{"data":{"id":NaN}}': "corrupt"}
    found = {r["value"]: r["reason"] for r in FD.parse_lines(spark.createDataFrame([(v,) for v in lines], "value string")).collect()}
    assert found == lines
