"""Enrichment: entity mentions, location strings, geocoding, validation and typing, checked on
hand-written rows and against the single-machine versions over whole tables."""

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tremorflow.operators import enrich as EN
from tremorflow.operators.entities import entity_rows, location_of, with_lexicon_mentions
from tremorflow.operators.geocode import geocode, gazetteer_ambiguity
from tremorflow.plans import enrich as P
from tremorflow.sources.tables import read_table

from . import brute

# Made-up lexicon and gazetteer rows for these tests; the numbers are not geographic data.
LEXICON = [("Mentone", "GPE"), ("Texas", "GPE"), ("California", "GPE"), ("New Mexico", "GPE"), ("Mexico", "GPE"),
           ("Tokyo", "GPE"), ("USGS", "ORG"), ("Mentone", "GPE"), ("Atlantis", "GPE"), ("Puerto New", "GPE")]
GAZETTEER = [
    (1, "Mentone", "Texas", "United States", 20, "31.705125", "-103.599345"),
    (2, "Mentone", "California", "United States", 9000, "34.07", "-117.13"),
    (3, "Texas", None, "United States", 29000000, "31.0", "-99.0"),
    (11, "New Mexico", None, "United States", 2000000, "34.5", "-106.0"),
    (12, "Mexico", None, "Mexico", 126000000, "23.6", "-102.0"),
    (13, "Atlantis", None, None, 0, None, None),
    (14, "Tokyo", None, "Japan", None, "135.68", "1039.76"),
]
GOLDEN = ("USGS reports a M2.4 earthquake, 39 km W of Mentone, Texas on 1/17/23 @ 4:49:57 UTC. "
          "Details: https://example.invalid/")


@pytest.fixture(scope="module")
def lex(spark):
    return spark.createDataFrame(LEXICON, "term string, label string")


@pytest.fixture(scope="module")
def gaz(spark):
    return spark.createDataFrame(GAZETTEER, "place_id bigint, name string, region string, country string, "
                                            "population bigint, lat string, lng string")


def _posts(spark, texts):
    return spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, text string")


def test_golden_post(spark, lex, gaz):
    row = EN.enrich(_posts(spark, [GOLDEN]), "id", "text", lex, gaz).first()
    assert row["location"] == "Mentone, Texas"
    assert (row["place_id"], row["ml_geo_lat"], row["ml_geo_lng"]) == (1, Decimal("31.70513"), Decimal("-103.59935"))
    assert row["ml_magnitude"] == Decimal("2.4")
    assert row["ml_date"] == dt.date(2023, 1, 17)
    assert row["ml_time"] == "04:49:57"


def test_mentions_longest_then_earliest(spark, lex):
    texts = ["Quake in New Mexico and Mexico", "Texas then Texas", "nothing here", None, "new mexico lowercase",
             "Puerto New Mexico"]
    rows = with_lexicon_mentions(_posts(spark, texts), "id", "text", lex).select(
        "id", location_of(F.col("mentions")).alias("loc")).collect()
    got = {r["id"]: r["loc"] for r in rows}
    assert got == {"0": "New Mexico, Mexico", "1": "Texas, Texas", "2": "", "3": "", "4": "", "5": "Puerto New, Mexico"}
    lexicon = {}
    for term, lab in LEXICON:
        lexicon.setdefault(term, set()).add(lab)
    for i, t in enumerate(texts):
        assert got[str(i)] == brute.location(t, lexicon)


def test_geocode_rules(spark, gaz):
    locs = ["Mentone", "Mentone, Texas", "Mentone, California", "Atlantis", "", "Nowhere, Texas", "Texas", None]
    df = spark.createDataFrame([(str(i), l) for i, l in enumerate(locs)], "id string, location string")
    got = {r["id"]: r["place_id"] for r in geocode(df, "location", gaz).collect()}
    assert got == {"0": 2, "1": 1, "2": 2, "3": None, "4": None, "5": None, "6": 3, "7": None}


def test_rejects_and_types(spark, lex, gaz):
    posts = spark.createDataFrame([("1", "quake in Tokyo"), ("", "x"), (None, "y"), ("4", "")], "id string, text string")
    judged = {r["ml_tweet_id"]: r["reject_reason"]
              for r in EN.with_reject_reason(EN.enrich(posts, "id", "text", lex, gaz)).collect()}
    assert judged == {"1": "lat_overflow", "": "null_id", None: "null_id", "4": None}
    typed = EN.to_processed(spark.createDataFrame(
        [("7", "t", Decimal("88.0003"), None, None, None, None, None)],
        "ml_tweet_id string, ml_translated_text string, ml_geo_lat decimal(12,5), ml_geo_lng decimal(12,5), "
        "ml_magnitude decimal(3,1), ml_date date, ml_time string, ml_label smallint")).first()
    assert typed["ml_geo_lat"] == Decimal("88.00030") and typed["ml_geo_lng"] is None and typed["ml_label"] is None
    assert EN.to_processed(EN.enrich(posts, "id", "text", lex, gaz)).filter(F.col("ml_tweet_id").isNull()).count() == 2


def test_gazetteer_ambiguity(spark, gaz):
    rows = {r["name"]: (r["candidates"], r["with_coordinates"], r["chosen_place_id"]) for r in gazetteer_ambiguity(gaz).collect()}
    assert rows == {"Mentone": (2, 2, 2)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archive_enrichment_matches_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    archive = read_table(spark, d, "post_archive").toPandas()
    lexicon = {}
    for r in read_table(spark, d, "lexicon").collect():
        lexicon.setdefault(r["term"], set()).add(r["label"])
    gaz = [r.asDict() for r in read_table(spark, d, "gazetteer").collect()]
    firsts = (archive[archive.tweet_id.notna() & (archive.tweet_id != "")]
              .sort_values("row_index").drop_duplicates("tweet_id"))
    got = {r["ml_tweet_id"]: r for r in P.enrich_posts(spark, d).collect()}
    assert set(got) == set(firsts.tweet_id)
    for _, row in firsts.iterrows():
        text = None if pd.isna(row.tweet_text) else row.tweet_text
        r = got[row.tweet_id]
        loc = brute.location(text, lexicon) if text is not None else ""
        assert r["location"] == loc, (row.tweet_id, text)
        pid, lat, lng = brute.geocode(loc, gaz)
        assert (r["ml_geo_lat"], r["ml_geo_lng"]) == (lat, lng), (row.tweet_id, loc)
        assert r["ml_magnitude"] == brute.magnitude(text)
        assert r["ml_label"] == brute.label(row.tweet_id)


def test_entity_rows_ord_per_label(spark, lex):
    df = spark.createDataFrame([(0, "a", "USGS: Texas 1/2/23, Mexico 3/4/23 at 4:49 PM")],
                               "row_index bigint, id string, text string")
    rows = sorted((r["label"], r["ord"], r["text"]) for r in entity_rows(df, ["row_index", "id"], "text", lex).collect())
    assert rows == [("DATE", 0, "1/2/23"), ("DATE", 1, "3/4/23"), ("GPE", 0, "Texas"), ("GPE", 1, "Mexico"),
                    ("ORG", 0, "USGS"), ("TIME", 0, "4:49 PM")]


def test_split_rejects_law(spark, medium):
    """Accepted plus rejected plus later repeats equal the archive's rows."""
    archive = read_table(spark, medium, "post_archive")
    rejects = P.split_rejects(spark, medium).count()
    accepted = P.to_processed(spark, medium).count()
    blank = archive.filter(F.col("tweet_id").isNull() | (F.col("tweet_id") == "")).count()
    distinct_ids = archive.filter(F.col("tweet_id") != "").select("tweet_id").distinct().count()
    repeats = archive.count() - blank - distinct_ids
    assert accepted + rejects + repeats == archive.count()


def test_ready_entity_table_gives_the_same_records(spark, small):
    """Enriching from the entity table equals enriching from the text directly."""
    from tremorflow.sources.tables import read_table

    archive = read_table(spark, small, "post_archive")
    firsts = EN.archive_first_rows(archive)
    lex, gaz = read_table(spark, small, "lexicon"), read_table(spark, small, "gazetteer")
    ents = entity_rows(firsts.withColumnRenamed("tweet_id", "id"), ["id"], "tweet_text", lex)
    direct = EN.enrich(firsts, "tweet_id", "tweet_text", lex, gaz).collect()
    via = EN.enrich_from_entities(firsts, "tweet_id", "tweet_text", ents, gaz).collect()
    assert sorted(map(tuple, direct), key=str) == sorted(map(tuple, via), key=str)
