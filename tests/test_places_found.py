"""Misspelt home places and epicentres against plain versions of the same rules. Names are made up for the tests."""

import math
import unicodedata
from decimal import Decimal

import pytest
from tremorflow.operators.store import copy_table
from tremorflow.plans.store import settle_accounts
from tremorflow.session import work_path
from tremorflow.sources.tables import read_table


def plain(name):
    name = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    return " ".join(unicodedata.normalize("NFC", name).split())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(location, places):
    text = plain((location or "").split(",")[0])
    if not text:
        return None
    near = []
    for place_id, name, population in places:
        if abs(len(name) - len(text)) <= 2 and (n := edits(text, name)) <= min(2, len(text) // 4):
            near.append((n, -(population if population is not None else -1), place_id))
    return min(near, default=None)


def test_misspelt_homes_match_comparing_all_names(spark, medium):
    work = work_path(spark, "test-homes")
    gazetteer, accounts, homes = (read_table(spark, medium, n) for n in ("gazetteer", "accounts", "account_places"))
    damaged = [(r["id"], (r["location"][:2] + r["location"][3:]) if r["location"] and len(r["location"]) > 7 else r["location"])
               for r in accounts.select("id", "location").collect()]
    damaged += [("x1", "  ÑANDÚ   x"), ("x2", " , Dago"), ("x3", None), ("x4", "a" * 5_000)]
    path = copy_table(homes, f"{work}/homes")
    found = {r["account_id"]: (r["edits"], r["place_id"]) for r in settle_accounts(
        spark, spark.createDataFrame(damaged, "id string, location string"), gazetteer, path, work).collect()}
    rows = gazetteer.collect()
    places, known = [(r["place_id"], plain(r["name"]), r["population"]) for r in rows], {r["place_id"] for r in rows}
    settled = {r["account_id"] for r in homes.collect() if r["place_id"] in known}
    want = {i: (best[0], best[2]) for i, location in damaged if i not in settled and (best := closest(location, places))}
    assert found == want and len(want) > 10 and max(n for n, _ in want.values()) > 0
    after = {r["account_id"]: r["place_id"] for r in spark.read.parquet(path).collect()}
    assert after == {r["account_id"]: r["place_id"] for r in homes.collect()} | {i: p for i, (_, p) in want.items()}
    assert settle_accounts(spark, spark.createDataFrame(damaged, "id string, location string"), gazetteer, path, work).count() == 0
