"""Micro-batch steps of the stream jobs, driven by hand: first batch counted, repeats and replays
ignored, late posts kept, and a real file stream stopped and restarted."""

import json

import pytest
from pyspark.sql import functions as F

from tremorflow.operators import feed as FD
from tremorflow.operators import rules as R
from tremorflow.session import work_path
from tremorflow.sources.lines import read_feed_stream
from tremorflow.streaming import jobs as J
from tremorflow.streaming.state import first_arrivals, mark_unseen, use_rocksdb_state


def _line(pid, text, created="2023-01-17T04:49:57.000Z"):
    # Made-up envelope for the test.
    return json.dumps({"data": {"id": pid, "text": text, "author_id": "1", "created_at": created},
                       "includes": {"users": [{"id": "1", "username": "someone"}]}})


def _batch(spark, rows):
    return spark.createDataFrame(rows, "received_at string, value string").select(
        F.col("received_at").cast("timestamp").alias("received_at"), "value")


def _rules(spark):
    return spark.createDataFrame([(1, 0, "token", "earthquake", True)],
                                 "rule_id int, clause int, kind string, term string, exclude_retweets boolean")


def test_ingest_first_batch_repeat_and_late_post(spark):
    work = work_path(spark, "test-ingest-steps")
    store = f"{work}/store"
    b0 = _batch(spark, [("2023-01-17 05:00:00", _line("1", "a")), ("2023-01-17 05:00:01", _line("2", "b")),
                        ("2023-01-17 05:00:02", _line("3", "c")), ("2023-01-17 05:00:03", "")])
    b1 = _batch(spark, [("2023-01-17 05:10:00", _line("2", "b")),
                        ("2023-01-20 09:00:00", _line("4", "late", created="2023-01-17T01:00:00.000Z"))])
    J.ingest_step(spark, b0, 0, store, work)
    J.ingest_step(spark, b1, 1, store, work)
    J.ingest_step(spark, b1, 1, store, work)  # a replayed batch
    ids = sorted(r["id"] for r in spark.read.parquet(store).collect())
    assert ids == ["1", "2", "3", "4"]


def test_collector_step_survives_replay(spark):
    work = work_path(spark, "test-collect-steps")
    store = f"{work}/store"
    rules = _rules(spark)
    rows = R.collect_rule_set(rules)
    firsts = _batch(spark, [("2023-01-17 05:00:00", _line("1", "earthquake here")),
                            ("2023-01-17 05:00:02", _line("2", "quiet")),
                            ("2023-01-17 05:00:02", _line("3", "earthquake"))])
    for _ in range(2):
        J.collect_step(spark, firsts, 0, rules, rows, store, work)
    assert sorted(r["id"] for r in spark.read.parquet(store).collect()) == ["1", "3"]


def test_first_arrival_judges_earliest_line(spark):
    """Lines land in arrival order, one file per delivery, as the feed writes them."""
    work = work_path(spark, "test-first-arrival")
    src = f"{work}/landing"
    store = f"{work}/store"
    rules = _rules(spark)
    # Post 2 first arrives without a keyword and is not kept, even though a later line has one.
    _batch(spark, [("2023-01-17 05:00:03", _line("1", "earthquake here")), ("2023-01-17 05:00:01", "{bad"),
                   ("2023-01-17 05:00:02", _line("2", "quiet")), ("2023-01-17 05:00:04", _line("2", "earthquake")),
                   ("2023-01-17 05:00:00", _line("3", "earthquake"))]).coalesce(1).write.mode("append").parquet(src)
    J.collect_stream(spark, src, rules, store, work, f"{work}/checkpoint")
    _batch(spark, [("2023-01-17 05:30:00", _line("2", "earthquake now")),
                   ("2023-01-17 05:30:01", _line("1", "earthquake here"))]).coalesce(1).write.mode("append").parquet(src)
    J.collect_stream(spark, src, rules, store, work, f"{work}/checkpoint")
    assert sorted(r["id"] for r in spark.read.parquet(store).collect()) == ["1", "3"]
    quarantined = spark.read.parquet(f"{work}/quarantine").collect()
    assert [(r["value"], r["reason"]) for r in quarantined] == [("{bad", "corrupt")]


def test_seen_posts_are_kept_as_bare_ids(spark):
    """The state has one key per post and no Python function per post; each post comes once, on its earliest line."""
    work = work_path(spark, "test-seen-posts")
    use_rocksdb_state(spark)
    found = []

    def run(*rows):
        _batch(spark, rows).write.mode("append").parquet(f"{work}/landing")
        valid = FD.valid_envelopes(read_feed_stream(spark, f"{work}/landing"))
        query = (mark_unseen(valid).writeStream.option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True)
                 .foreachBatch(lambda batch, _: found.append(sorted((r["post_id"], r["value"]) for r in first_arrivals(batch).collect()))).start())
        query.awaitTermination()
        return [(state["operatorName"], state["numRowsTotal"]) for state in query.recentProgress[0]["stateOperators"]]

    assert run(("2023-01-17 05:00:02", _line("1", "later")), ("2023-01-17 05:00:01", _line("1", "b")),
               ("2023-01-17 05:00:01", _line("1", "a")), ("2023-01-17 05:00:03", _line("2", "c"))) == [("dedupe", 2)]
    assert run(("2023-01-17 05:00:00", _line("1", "again")), ("2023-01-17 06:00:00", _line("3", "d"))) == [("dedupe", 3)]
    assert found == [[("1", _line("1", "a")), ("2", _line("2", "c"))], [("3", _line("3", "d"))]]


def test_file_stream_restart(spark, tmp_path):
    work = work_path(spark, "test-file-stream")
    src = f"{work}/landing"
    store = f"{work}/store"
    rules = _rules(spark)
    first = _batch(spark, [("2023-01-17 05:00:00", _line("1", "earthquake")), ("2023-01-17 05:00:01", "")])
    first.coalesce(1).write.mode("append").parquet(src)
    J.collect_stream(spark, src, rules, store, work, f"{work}/checkpoint")
    second = _batch(spark, [("2023-01-17 06:00:00", _line("1", "earthquake")), ("2023-01-17 06:00:01", _line("5", "earthquake"))])
    second.coalesce(1).write.mode("append").parquet(src)
    J.collect_stream(spark, src, rules, store, work, f"{work}/checkpoint")
    J.collect_stream(spark, src, rules, store, work, f"{work}/checkpoint")
    assert sorted(r["id"] for r in spark.read.parquet(store).collect()) == ["1", "5"]


def test_session_merge_with_bridging_late_report(spark):
    """Two sessions 50 minutes apart; a late report between them merges them into one."""
    work = work_path(spark, "test-sessions")
    log = f"{work}/sessions"
    gap = 30 * 60 * 1_000_000

    def reports(rows):
        return spark.createDataFrame(rows, "place_id bigint, created string, ml_magnitude decimal(3,1)").select(
            "place_id", F.col("created").cast("timestamp").alias("created"), "ml_magnitude")

    from decimal import Decimal
    J.merge_sessions(spark, log, reports([(1, "2024-01-01 00:00:00", Decimal("2.0")),
                                          (1, "2024-01-01 00:20:00", None),
                                          (1, "2024-01-01 01:10:00", Decimal("3.5")),
                                          (2, "2024-01-01 00:00:00", None)]), 0, gap)
    before = J._live_sessions(spark.read.parquet(log)).filter("place_id = 1").count()
    J.merge_sessions(spark, log, reports([(1, "2024-01-01 00:45:00", Decimal("1.0"))]), 1, gap)
    J.merge_sessions(spark, log, reports([(1, "2024-01-01 00:45:00", Decimal("1.0"))]), 1, gap)  # replayed
    live = sorted((r["place_id"], str(r["session_start"]), str(r["session_end"]), r["reports"], r["max_magnitude"])
                  for r in J._live_sessions(spark.read.parquet(log)).collect())
    assert before == 2
    assert live == [(1, "2024-01-01 00:00:00", "2024-01-01 01:10:00", 4, Decimal("3.5")),
                    (2, "2024-01-01 00:00:00", "2024-01-01 00:00:00", 1, None)]


def _feed_of_a_burst(spark, name):
    """Six posts of one account within ten minutes, one delivered twice and one off topic, as a landed feed."""
    work = work_path(spark, name)
    posts = [(f"2023-01-17 05:0{i}:00", _line(str(i), "quiet" if i == 5 else "earthquake", created=f"2023-01-17T05:0{i}:00.000Z")) for i in range(6)]
    _batch(spark, [*posts, ("2023-01-17 05:09:00", _line("1", "earthquake again"))]).write.parquet(f"{work}/feed")
    return f"{work}/feed", work, f"{work}/checkpoint"


def _parse_no_line_again(monkeypatch):
    def again(firsts):
        raise AssertionError("the line was parsed in the stream already")

    monkeypatch.setattr(J, "_reparsed", again)


def test_author_alerts_parse_no_line_again(spark, monkeypatch):
    _parse_no_line_again(monkeypatch)
    found = J.author_rate_alerts(spark, *_feed_of_a_burst(spark, "test-authors")).collect()
    assert [(r["author_id"], str(r["window_start"]), r["posts"]) for r in found] == [("1", "2023-01-17 05:00:00", 6)]


def test_sessions_parse_no_line_again(spark, monkeypatch):
    _parse_no_line_again(monkeypatch)
    source, work, checkpoint = _feed_of_a_burst(spark, "test-session-stream")
    _batch(spark, [("2023-01-17 06:00:00", _line(str(i), "earthquake in Arki M4.5", created=f"2023-01-17T0{i}:30:00.000Z")) for i in (7, 8)]) \
        .write.mode("append").parquet(source)
    lexicon = spark.createDataFrame([("Arki", "GPE")], "term string, label string")
    gazetteer = spark.createDataFrame([(3, "Arki", "1.5", "2.5")], "place_id bigint, name string, lat string, lng string").selectExpr(
        "*", "string(null) region", "string(null) country", "bigint(null) population")
    found = J.event_sessions(spark, source, _rules(spark), lexicon, gazetteer, work, checkpoint).collect()
    assert sorted((r["place_id"], str(r["session_start"]), r["reports"], str(r["max_magnitude"])) for r in found) == [
        (3, "2023-01-17 07:30:00", 1, "4.5"), (3, "2023-01-17 08:30:00", 1, "4.5")]


def test_window_counts_parse_no_line_again(spark, monkeypatch):
    _parse_no_line_again(monkeypatch)
    source, work, checkpoint = _feed_of_a_burst(spark, "test-window-counts")
    found = J.window_counts(spark, source, _rules(spark), work, checkpoint).collect()
    assert [(str(r["window_start"]), r["posts"]) for r in found] == [("2023-01-17 05:00:00", 5)]


@pytest.mark.parametrize("inline", [True, False])
def test_rule_counts_parse_no_line_again(spark, monkeypatch, inline):
    """Large rule sets are joined to the micro-batch, which does need the parsed lines; the counts are the same."""
    if inline:
        _parse_no_line_again(monkeypatch)
    else:
        monkeypatch.setattr(R, "collect_rule_set", lambda rules: None)
    source, work, checkpoint = _feed_of_a_burst(spark, "test-rule-counts")
    found = J.rule_counts_windowed(spark, source, _rules(spark), work, checkpoint).collect()
    assert [(str(r["window_start"]), r["rule_id"], r["posts"]) for r in found] == [("2023-01-17 05:00:00", 1, 5)]
