"""New place names and the relevance of posts, against plain versions and readers' judgements. All texts are made up for the tests."""

import hashlib
import re

import pytest

from tremorflow.operators import place_names as PN
from tremorflow.operators import relevance as RL

WORD = re.compile(r"[^\W]+")
FRAMES = ["Fuerte temblor en {}, se sintió", "earthquake near {} on 3/3/23", "Anyone else feel that in {}??", "gempa di {} 08:00"]


def held_out(name):
    return hashlib.md5(name.encode()).hexdigest()[0] in "01"


@pytest.fixture(scope="module")
def names():
    made = [a + b + c for a in ("Ka", "Mo", "Ri", "Tsu", "Vel") for b in ("dra", "lo", "pen", "quo") for c in ("", "mi", "sta")]
    return made[:-3], made[-3:]


def test_finds_held_out_and_new_places(spark, names):
    listed, new = names
    texts = [f.format(n) for n in listed + new + ["New Dago"] for f in FRAMES]
    texts += ["dinner was fine", "nothing to see near here", None, "", "?!", "word " * 1_000, "12 34"]
    posts = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)] + [(None, "earthquake near Nowhere on 1/1/22")], "id string, text string")
    lexicon = spark.createDataFrame([(n, "GPE") for n in listed] * 2 + [("USX", "ORG"), (None, "GPE")], "term string, label string")
    found = {r["phrase"]: r for r in PN.discover(posts, lexicon).collect()}
    assert {n for n in listed if held_out(n)} | set(new) | {"New Dago"} == set(found)
    assert all(r["held_out"] == (n in listed) and 0 <= r["score"] <= 1 for n, r in found.items())
    for name, row in found.items():
        assert row["posts"] == sum(f" {name} " in f" {' '.join(WORD.findall(t or ''))} " for t in texts)
    measured = PN.quality(PN.discover(posts, lexicon), posts, lexicon)
    assert measured["phrases"] == len(found) and measured["held_out_terms"] == 0 and measured["recall"] is None


def test_nothing_known_nothing_found(spark):
    posts = spark.createDataFrame([("1", "earthquake near Dago on 3/3/23")], "id string, text string")
    lexicon = spark.createDataFrame([], "term string, label string")
    assert PN.discover(posts, lexicon).count() == 0
    assert PN.discover(posts.limit(0), spark.createDataFrame([("Dago", "GPE")], "term string, label string")).count() == 0


def test_relevance_of_unlisted_wordings(spark):
    reports = ["Strong earthquake felt in {}", "Earthquake! the walls in {} shook", "M4.1 earthquake near {}", "earthquake in {} right now, felt it"]
    others = ["Earthquake drill in {} tomorrow", "New earthquake film shot in {}", "Rain in {} tomorrow", "Earthquake documentary about {} tomorrow"]
    places = [f"Place{chr(97 + i)}" for i in range(20)]
    texts = [t.format(p) for t in reports + others for p in places]
    asked = {"a": ("earthquake in Placea right now the walls", True), "b": ("tomorrow in Placeb", False), "c": (None, False), "d": (" \n ", False), "e": ("x " * 20_000, None)}
    rows = [(str(i), t, "arthquake" in t) for i, t in enumerate(texts)] + [(k, t, True) for k, (t, _) in asked.items()] + [("again", asked["a"][0], None)]
    judged, measured = RL.judge(spark.createDataFrame(rows, "id string, text string, names_quake boolean"))
    got = {r["id"]: r for r in judged.collect()}
    assert len(got) == len(rows) and all(r["relevant"] == (r["score"] >= 0.5) and 0 <= r["score"] <= 1 for r in got.values())
    assert all(got[k]["relevant"] == want for k, (_, want) in asked.items() if want is not None)
    assert got["c"]["score"] == got["d"]["score"] == 0 and got["again"]["score"] == got["a"]["score"]
    assert measured["texts"] > 10 and measured["accuracy"] > 0.8


def test_relevance_without_clear_cases(spark):
    posts = spark.createDataFrame([("1", "earthquake felt", True), ("2", "earthquake", True), ("3", None, None)], "id string, text string, names_quake boolean")
    judged, measured = RL.judge(posts)
    assert {r["id"]: (r["score"], r["relevant"]) for r in judged.collect()} == {"1": (1.0, True), "2": (0.0, False), "3": (0.0, False)}
    assert measured["accuracy"] is None
    assert RL.judge(posts.limit(0))[0].count() == 0
