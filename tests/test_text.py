"""Text rules on hand-written cases: dates, times, magnitudes, tokens and labels."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tremorflow.functions import text as T

from . import brute


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("on 1/17/23 at noon", dt.date(2023, 1, 17)),
    ("1/2/23", dt.date(2023, 1, 2)),
    ("17/1/23", dt.date(2023, 1, 17)),
    ("1/17/99", dt.date(1999, 1, 17)),
    ("1/17/68", dt.date(2068, 1, 17)),
    ("2023-11-07 18:15", dt.date(2023, 11, 7)),
    ("Sep 25, 2023", dt.date(2023, 9, 25)),
    ("12 June 2024 pukul", dt.date(2024, 6, 12)),
    ("SEPTEMBER 3, 2022", dt.date(2022, 9, 3)),
    ("2/30/24", None),
    ("31/31/31", None),
    ("1/17/23 then today", None),  # the last mention wins even though it does not parse
    ("today, not 1/17/23", dt.date(2023, 1, 17)),
    ("no date here", None),
    (None, None),
])
def test_event_date(spark, text, expected):
    assert _one(spark, T.event_date, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("4:49 PM", "16:49:00"),
    ("at 4:49:57 +0900", "04:49:57"),
    ("4:49:57 UTC", "04:49:57"),
    ("12:05 am", "00:05:00"),
    ("12:05 PM", "12:05:00"),
    ("11:31 PM UTC", "23:31:00"),
    ("06:16 WIB", "06:16:00"),
    ("25:61", None),
    ("99:99 UTC", None),
    ("this morning", None),
    ("4:49 then midnight", None),
    ("0:30 AM", None),
    ("2022-01-10 20:26", "20:26:00"),
    (None, None),
])
def test_event_time(spark, text, expected):
    assert _one(spark, T.event_time, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("USGS reports a M2.4 earthquake", Decimal("2.4")),
    ("M 2.4", Decimal("2.4")),
    ("mag 2.4", Decimal("2.4")),
    ("Magnitude 2.45 quake", Decimal("2.5")),
    ("magnitud 2,4", Decimal("2.0")),
    ("Mw2.4", None),
    ("M  2.4", None),
    ("summit 3.1", None),
    ("M100", None),
    ("(M3.0) and M4.0", Decimal("3.0")),
    ("no number", None),
])
def test_magnitude(spark, text, expected):
    got = _one(spark, T.magnitude, text)
    assert got == expected
    assert brute.magnitude(text) == expected


def test_tokens_and_hashtags(spark):
    row = spark.createDataFrame([("¡SISMO! #Sismo and #EARTHQUAKE earthquakes a_b ##x",)], "t string").select(
        T.tokens(F.col("t")).alias("tok"), T.hashtags(F.col("t")).alias("tag")).first()
    assert row["tok"] == ["sismo", "sismo", "and", "earthquake", "earthquakes", "a_b", "x"]
    assert row["tag"] == ["sismo", "earthquake", "x"]


def test_placeholder_label_matches_md5_rule(spark):
    ids = ["1550000000000000000", "1", "x", "1615000000000000123"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r["id"]: r["l"] for r in df.select("id", T.placeholder_label(F.col("id")).alias("l")).collect()}
    assert got == {i: brute.label(i) for i in ids}


def test_normalize_text(spark):
    got = _one(spark, T.normalize_text, "RT @Quake_Bot1:  Big  QUAKE https://t.example/x now\n ")
    assert got == "big quake now"


def test_mentions_are_taken_apart_once(spark):
    """Each group of a pattern is extracted once, however often the date or time is built from it."""
    groups = [str(parse(F.col("m"))).lower().count("regexp_extract(") for parse in (T.parse_date_mention, T.parse_time_mention)]
    assert groups == [4 * 3, 4]
