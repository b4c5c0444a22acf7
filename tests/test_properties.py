"""Properties: partitioning changes nothing, plans stay in the JVM without cartesian products, and
the text parsers agree with the single-machine versions on generated input."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tremorflow.functions import text as T
from tremorflow.operators import feed as FD
from tremorflow.operators import rules as R
from tremorflow.plans import enrich
from tremorflow.sources.tables import read_table

from . import brute

BAD_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, small):
    for df in (enrich.quake_reports(spark, small), enrich.enrich_posts(spark, small),
               enrich.extract_entities(spark, small), enrich.geocode_locations(spark, small)):
        plan = _plan(df)
        assert not any(op in plan for op in BAD_OPERATORS), plan


def test_rule_matching_needs_one_exchange(spark, small):
    posts = FD.feed_posts(read_table(spark, small, "feed_lines"))
    plan = _plan(R.match_rules(posts, read_table(spark, small, "feed_rules")))
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_repartitioning_changes_nothing(spark, small):
    lines = read_table(spark, small, "feed_lines")
    rules = read_table(spark, small, "feed_rules")
    a = sorted(map(tuple, R.match_rules(FD.feed_posts(lines), rules).select("post_id", "rule_ids").collect()),
               key=str)
    shuffled = lines.repartition(13, F.rand(seed=3))
    b = sorted(map(tuple, R.match_rules(FD.feed_posts(shuffled), rules).select("post_id", "rule_ids").collect()),
               key=str)
    assert a == b


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 40), st.integers(0, 40), st.integers(0, 2100), st.sampled_from(["/", "-"]))
def test_date_parser_matches_reference(spark, a, b, y, sep):
    mention = f"{y:04d}-{a}-{b}" if sep == "-" else f"{a}/{b}/{y % 100:02d}"
    got = spark.createDataFrame([(mention,)], "m string").select(T.parse_date_mention(F.col("m"))).first()[0]
    assert got == brute.parse_date(mention)


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 30), st.integers(0, 70), st.one_of(st.none(), st.integers(0, 70)),
       st.sampled_from(["", " AM", " pm", "PM", " UTC", " +0900"]))
def test_time_parser_matches_reference(spark, h, m, s, tail):
    mention = f"{h}:{m:02d}" + (f":{s:02d}" if s is not None else "") + tail
    got = spark.createDataFrame([(mention,)], "m string").select(T.parse_time_mention(F.col("m"))).first()[0]
    assert got == brute.parse_time(mention)


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="mMagnitudeMw 0123456789.,xé!", max_size=24))
def test_magnitude_matches_reference(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(T.magnitude(F.col("t"))).first()[0]
    assert got == brute.magnitude(text)


def test_two_digit_years():
    assert brute.parse_date("1/17/69") == dt.date(1969, 1, 17)


NAMES = ["Mentone", "Texas", "Chile", "Tokyo", "New Town"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(NAMES), st.one_of(st.none(), st.sampled_from(NAMES)),
                          st.one_of(st.none(), st.sampled_from(NAMES)), st.one_of(st.none(), st.integers(0, 5)),
                          st.booleans()), min_size=1, max_size=8),
       st.lists(st.lists(st.sampled_from(NAMES), min_size=0, max_size=3), min_size=1, max_size=6))
def test_geocode_matches_reference(spark, places, locations):
    from tremorflow.operators.geocode import geocode

    gaz_rows = [(i + 1, n, r, c, p, "1.234565" if has else None, "-2.5") for i, (n, r, c, p, has) in enumerate(places)]
    gaz = spark.createDataFrame(gaz_rows, "place_id bigint, name string, region string, country string, "
                                          "population bigint, lat string, lng string")
    locs = [", ".join(parts) for parts in locations]
    df = spark.createDataFrame([(str(i), l) for i, l in enumerate(locs)], "id string, location string")
    got = {r["id"]: (r["place_id"], r["lat"], r["lng"]) for r in geocode(df, "location", gaz).collect()}
    ref_gaz = [dict(zip(["place_id", "name", "region", "country", "population", "lat", "lng"], g)) for g in gaz_rows]
    assert got == {str(i): brute.geocode(l, ref_gaz) for i, l in enumerate(locs)}
