"""Reports without reference SQL: checked against exact or brute-force computations."""

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from tremorflow.operators import approx as AP
from tremorflow.operators import classify as C
from tremorflow.operators import graph as G
from tremorflow.plans import analytics, enrich, feed
from tremorflow.streaming.jobs import burst_alerts


def test_top_places_and_place_days_agree_with_reports(spark, medium):
    kept = enrich.feed_enriched(spark, medium)
    per_place = defaultdict(int)
    for r in kept.filter(F.col("place_id").isNotNull()).collect():
        per_place[r["place_id"]] += 1
    top = analytics.top_reported_places(spark, medium, k=5).orderBy("rank").collect()
    want = sorted(per_place.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert [(r["place_id"], r["posts"]) for r in top] == want
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    days = analytics.reports_by_place_day(spark, medium)
    with_time = kept.filter(F.col("place_id").isNotNull() & F.col("tweet_created_at").isNotNull()).count()
    assert days.agg(F.sum("reports")).first()[0] == with_time


def test_approx_bounds(spark, medium):
    kept = feed.kept_posts(spark, medium)
    exact = {r["day"]: r["n"] for r in kept.select(
        F.to_date(F.col("env.data.created_at").try_cast("timestamp")).alias("day"),
        F.col("env.data.author_id").alias("a")).filter("day IS NOT NULL").groupBy("day").agg(
        F.countDistinct("a").alias("n")).collect()}
    est = {r["day"]: r["authors"] for r in analytics.approx_distinct_authors_daily(spark, medium).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    counts = {r["hashtag"]: r["posts"] for r in analytics.hashtag_counts(spark, medium).collect()}
    top = analytics.approx_top_hashtags(spark, medium).collect()
    assert len(top) == min(20, len(counts))
    for r in top:
        assert r["est_posts"] == counts[r["hashtag"]]


def test_quantiles_rank_rule(spark, medium):
    rows = analytics.approx_magnitude_quantiles(spark, medium).collect()
    reports = enrich.feed_enriched(spark, medium).filter(F.col("ml_magnitude").isNotNull())
    reports = reports.join(enrich.quake_reports(spark, medium).select("ml_tweet_id"), "ml_tweet_id", "left_semi")
    values = defaultdict(list)
    for r in reports.select(F.explode("rule_ids").alias("rule_id"), "ml_magnitude").collect():
        values[r["rule_id"]].append(r["ml_magnitude"])
    assert rows
    for r in rows:
        vs = values[r["rule_id"]]
        n, q, v = len(vs), r["q"], r["value"]
        assert v in vs
        assert sum(x < v for x in vs) <= math.ceil((q + 0.01) * n)
        assert sum(x <= v for x in vs) >= math.floor((q - 0.01) * n)


def test_sample_per_group(spark):
    df = spark.createDataFrame([(g, f"{g}-{i}") for g in range(3) for i in range(g * 60)], "g int, item string")
    s1 = AP.sample_per_group(df, "g", "item", k=50, seed=3).collect()
    s2 = AP.sample_per_group(df.repartition(7), "g", "item", k=50, seed=3).collect()
    assert sorted(map(tuple, s1)) == sorted(map(tuple, s2))
    per = defaultdict(set)
    for r in s1:
        per[r["g"]].add(r["item"])
    assert {g: len(v) for g, v in per.items()} == {1: 50, 2: 50}
    assert all(i.startswith(f"{g}-") for g, v in per.items() for i in v)


def test_burst_alerts_against_brute_force(spark):
    base = dt.datetime(2024, 1, 1)
    counts = {i: 2 for i in range(0, 300)}
    counts[200] = 12
    counts[301] = 11
    counts[302] = 3
    df = spark.createDataFrame([(base + dt.timedelta(minutes=10 * i), c) for i, c in counts.items()],
                               "window_start timestamp, posts bigint")
    got = {(r["window_start"], r["posts"], round(r["baseline"], 6)) for r in burst_alerts(df).collect()}
    want = set()
    for i, c in counts.items():
        b = sum(counts.get(j, 0) for j in range(i - 144, i)) / 144
        if c >= 10 and c >= 5 * b:
            want.add((base + dt.timedelta(minutes=10 * i), c, round(b, 6)))
    assert got == want and len(want) == 2


def test_classifier_held_out_accuracy(spark):
    # Made-up texts whose label follows from one word, so a working pipeline must learn it.
    words = ["alpha", "bravo", "charlie", "delta"]
    rows = [(f"{words[i % 4]} filler text number {i}", i % 4) for i in range(400)]
    df = spark.createDataFrame(rows, "text string, label int")
    train, test = df.randomSplit([0.75, 0.25], seed=5)
    model = C.train(train, num_features=1 << 10, max_iter=30)
    assert C.accuracy(model, test) > 0.9


def test_thread_roots_with_cycle(spark):
    # Made-up references: a chain 3 -> 2 -> 1, a cycle a -> b -> a, and a parent outside the feed.
    refs = {"1": None, "2": ("replied_to", "1"), "3": ("quoted", "2"), "a": ("replied_to", "b"),
            "b": ("replied_to", "a"), "x": ("retweeted", "zz"), "t": ("replied_to", "u"), "u": ("quoted", "b")}
    rows = [(k, [{"type": v[0], "id": v[1]}] if v else None) for k, v in refs.items()]
    posts = spark.createDataFrame(rows, "post_id string, refs array<struct<type:string,id:string>>").select(
        "post_id", F.struct(F.struct(F.col("refs").alias("referenced_tweets")).alias("data")).alias("env"))
    got = {r["id"]: (r["root_id"], r["depth"]) for r in G.thread_roots(posts).collect()}
    assert got["1"] == ("1", 0) and got["2"] == ("1", 1) and got["3"] == ("1", 2) and got["x"] == ("x", 0)
    # a <-> b is a cycle of two; t -> u -> b enters it after two links.
    assert got["a"] == ("a", 2) and got["b"] == ("a", 2) and got["u"] == ("a", 3) and got["t"] == ("a", 4)


def test_gazetteer_coordinate_audit(spark, medium):
    from tremorflow.sources.tables import read_table

    gaz = read_table(spark, medium, "gazetteer").toPandas()

    def problem(r):
        if r.lat is None or r.lng is None:
            return "missing"
        try:
            la, ln = float(r.lat), float(r.lng)
        except ValueError:
            return "unreadable"
        if abs(la) > 90:
            return "lat_out_of_range"
        if abs(ln) > 180:
            return "lng_out_of_range"
        return None

    want = {r.place_id: problem(r) for r in gaz.itertuples() if problem(r)}
    got = {r["place_id"]: (r["problem"], r["posts"]) for r in enrich.gazetteer_coordinate_audit(spark, medium).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    uses = defaultdict(int)
    for r in enrich.geocode_locations(spark, medium).collect():
        if r["place_id"] is not None:
            uses[r["place_id"]] += 1
    assert all(posts == uses.get(pid, 0) for pid, (_, posts) in got.items())
