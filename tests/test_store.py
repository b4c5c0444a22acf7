"""Stores: keyed appends and inserts, search, missing keys, purge, export, count and truncate."""

import json
import uuid

import pytest
from pyspark.sql import functions as F

from tremorflow.operators import feed as FD
from tremorflow.operators import store as S
from tremorflow.plans import store as P
from tremorflow.plans.enrich import split_rejects
from tremorflow.schemas import PROCESSED, RAW_COLUMNS, RAW_POSTS
from tremorflow.session import work_path
from tremorflow.sources.tables import read_table


def _doc(pid, **kv):
    base = {"id": pid, "tweet_text": kv.pop("tweet_text", "t")}
    base.update(kv)
    return json.dumps(base)


@pytest.fixture()
def raw(spark):
    rows = [
        ("1", "xabcx", None, None, None, None, None, None, None, None, None, _doc("1", tweet_text="xabcx", tweet_raw=None)),
        ("2", "ABC", None, None, None, None, None, None, None, None, None, _doc("2", tweet_text="ABC")),
        ("3", None, None, None, None, None, None, None, None, None, None, _doc("3", tweet_text=None)),
        ("4", "50% off a\\b", None, None, None, None, None, None, None, None, None, _doc("4", tweet_text="50% off a\\b", nested={"k": "deep"})),
        ("5", "broken", None, None, None, None, None, None, None, None, None, '{"id": "5", "tweet_text": "bro'),
        ("6", "' OR 1=1 --", None, None, None, None, None, None, None, None, None, "{'id': '6'}"),
    ]
    return spark.createDataFrame(rows, RAW_POSTS)


def test_search_semantics(raw):
    def ids(attr, v):
        return sorted(r["id"] for r in S.search_raw(raw, attr, v).collect())

    assert ids("tweet_text", "a_c") == ["1"]
    assert ids("tweet_text", "abc") == ["1"]
    assert ids("tweet_text", "") == ["1", "2", "4", "5", "6"]
    assert ids("tweet_text", "50%") == ["4"]
    assert ids("tweet_text", "a\\b") == ["4"]
    assert ids("tweet_text", "' OR 1=1 --") == ["6"]
    assert ids("nested.k", "dee") == ["4"]
    assert ids("tweet_raw", "") == []


def test_missing_attribute_and_audit(raw):
    assert sorted(r["id"] for r in S.missing_attribute(raw, "tweet_raw").collect()) == ["2", "3", "4"]
    audit = {r["key"]: (r["present"], r["null_valued"], r["missing"]) for r in S.key_audit(raw).collect()}
    assert audit["tweet_raw"] == (1, 1, 3) and audit["tweet_text"] == (4, 1, 0) and audit[None] == (2, 0, 0)


def test_purge_reports_then_deletes(spark, raw):
    work = work_path(spark, "test-purge")
    store = S.copy_table(raw, f"{work}/store")
    purged = S.purge_missing(spark, store, "tweet_raw", work)
    assert sorted(r["id"] for r in purged.collect()) == ["2", "3", "4"]
    assert sorted(r["id"] for r in spark.read.parquet(store).collect()) == ["1", "5", "6"]


def test_append_raw_twice_appends_nothing(spark, small):
    work = work_path(spark, "test-append")
    store = f"{work}/store"
    lines = read_table(spark, small, "feed_lines")
    docs = FD.with_documents(FD.flatten(FD.valid_envelopes(lines)))
    first = S.append_raw(spark, store, docs, f"{work}/a1").count()
    again = S.append_raw(spark, store, docs, f"{work}/a2").count()
    stored = spark.read.parquet(store)
    assert first > 0 and again == 0
    assert stored.count() == stored.select("id").distinct().count() == first


def test_insert_processed_first_write_wins(spark):
    work = work_path(spark, "test-insert")
    table = f"{work}/processed"
    def mk(rows):
        return spark.createDataFrame(rows, "row_index bigint, " + ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in PROCESSED.fields))
    S.copy_table(mk([(0, "1", "stored", None, None, None, None, None, 1)]).drop("row_index"), table)
    cands = mk([(5, "1", "new text", None, None, None, None, None, 2), (9, "2", "later", None, None, None, None, None, 0),
                (3, "2", "earlier", None, None, None, None, None, 3)])
    S.insert_processed(spark, table, cands, f"{work}/i1")
    S.insert_processed(spark, table, cands, f"{work}/i2")
    got = {r["ml_tweet_id"]: r["ml_translated_text"] for r in spark.read.parquet(table).collect()}
    assert got == {"1": "stored", "2": "earlier"}


def test_enrich_archive_law(spark, small):
    """Every distinct non-blank archive id ends up inserted, rejected or already stored, once."""
    inserted = {r["ml_tweet_id"] for r in P.enrich_archive(spark, small).collect()}
    rejected = {r["tweet_id"] for r in split_rejects(spark, small).filter("tweet_id <> ''").collect()}
    stored = {r["ml_tweet_id"] for r in read_table(spark, small, "processed_posts").collect()}
    archive = {r["tweet_id"] for r in read_table(spark, small, "post_archive").filter("tweet_id <> ''").collect()}
    assert not (inserted & stored) and not (inserted & rejected)
    assert archive <= inserted | rejected | stored


def test_exports_round_trip(spark, small):
    back = P.export_raw_csv(spark, small)
    raw = read_table(spark, small, "raw_posts")
    assert back.count() == raw.count() and back.columns == RAW_COLUMNS
    b = {r["id"]: r for r in back.collect()}
    for r in raw.limit(50).collect():
        assert (b[r["id"]]["tweet_text"] or "") == (r["tweet_text"] or "")
        assert b[r["id"]]["doc"] == r["doc"]
    proc = P.export_processed_csv(spark, small)
    assert proc.count() == read_table(spark, small, "processed_posts").count()
    lat = [r["ml_geo_lat"] for r in proc.collect() if r["ml_geo_lat"]]
    assert all(len(v.split(".")[1]) == 5 for v in lat)


def test_tables_count_truncate(spark, small):
    assert P.count_rows(spark, small).first()["rows"] == read_table(spark, small, "processed_posts").count()
    assert P.truncate_table(spark, small).count() == 0
    cols = [(r["position"], r["column_name"], r["data_type"]) for r in P.ensure_raw_table(spark, small).collect()]
    assert [c[1] for c in cols] == RAW_COLUMNS and cols[0] == (1, "id", "string")
    db = f"t_{uuid.uuid4().hex[:8]}"
    S.ensure_table(spark, db, "p", PROCESSED, db_location=f"{work_path(spark, 'test-db')}/db")
    spark.createDataFrame([("1", None, None, None, None, None, None, 1)], PROCESSED).write.insertInto(f"{db}.p")
    S.ensure_table(spark, db, "p", PROCESSED)
    assert spark.table(f"{db}.p").count() == 1
    assert S.truncate_table(spark, f"{db}.p", f"{work_path(spark, 'test-db')}/emptied").count() == 0
    spark.createDataFrame([("2", None, None, None, None, None, None, 1)], PROCESSED).write.insertInto(f"{db}.p")
    assert spark.table(f"{db}.p").count() == 1


def test_collect_batch_twice_appends_nothing(spark, small):
    """A second backfill of the same lines appends nothing, and line order does not matter."""
    work = work_path(spark, "test-collect-twice")
    store = f"{work}/store"
    raw = read_table(spark, small, "raw_posts").select(*RAW_COLUMNS)
    S.copy_table(raw, store)
    lines = read_table(spark, small, "feed_lines")
    rules = read_table(spark, small, "feed_rules")
    first = P.collect_batch(spark, lines, rules, store, f"{work}/a")
    n_first = first.count()
    again = P.collect_batch(spark, lines.orderBy(F.rand(seed=1)), rules, store, f"{work}/b").count()
    assert n_first > 0 and again == 0
    other = f"{work}/store2"
    S.copy_table(raw, other)
    shuffled = P.collect_batch(spark, lines.repartition(5, F.rand(seed=2)), rules, other, f"{work}/c")
    assert sorted(map(tuple, first.select("id", "doc").collect())) == sorted(map(tuple, shuffled.select("id", "doc").collect()))
