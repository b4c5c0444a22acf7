"""Streaming jobs. Each reads a folder of landed feed files (``received_at``, ``value``) as a
stream, records progress in a checkpoint folder and runs until the available files are consumed
(``availableNow``); started again with the same checkpoint it resumes where it stopped.

Stateless steps (parsing, rule expressions) run in the stream itself. Steps that need joins to
growing tables or per-post windows run inside ``foreachBatch`` against batch-id keyed tables, so a
replayed batch never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorflow.functions import envelope as E
from tremorflow.operators import enrich as EN
from tremorflow.operators import feed as FD
from tremorflow.operators import rules as R
from tremorflow.operators import store as S
from tremorflow.sources.lines import read_feed_stream, read_line_stream
from tremorflow.streaming.state import first_arrivals, latest_per_key, mark_unseen, use_rocksdb_state, write_batch


def _run(stream: DataFrame, checkpoint: str, *, batch_fn=None, mode: str = "append", trigger: dict | None = None) -> None:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _quarantine_stream(spark: SparkSession, source: str, work: str, checkpoint: str, max_files_per_trigger: int) -> None:
    """Bad lines of the stream, with their reason, appended to a quarantine table (its own query)."""
    rejects = FD.quarantine_rejects(read_feed_stream(spark, source, max_files_per_trigger))
    query = (rejects.writeStream.format("parquet").option("path", f"{work}/quarantine")
             .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start())
    query.awaitTermination()


def _run_on_first_arrivals(spark: SparkSession, source: str, checkpoint: str, step, max_files_per_trigger: int | None,
                           facts: tuple = (), rule_rows: list | None = None) -> None:
    """Run ``step`` on every micro-batch of first valid lines: each post id comes once over the whole stream.

    ``facts`` are columns over the parsed line (``env``, and ``rule_ids`` if ``rule_rows`` are given) that come
    with it, so that a step need not parse the line again."""
    use_rocksdb_state(spark)
    valid = FD.valid_envelopes(read_feed_stream(spark, source, max_files_per_trigger))
    judged = valid if rule_rows is None else R.with_rule_ids(valid, rule_rows)
    lines = judged.select("post_id", "received_at", "value", *facts)
    _run(mark_unseen(valid, lines), checkpoint, batch_fn=lambda batch, batch_id: step(first_arrivals(batch), batch_id))


def _run_on_kept_posts(spark: SparkSession, source: str, rules: DataFrame, checkpoint: str, step,
                       max_files_per_trigger: int | None, *facts: Column) -> None:
    """Run ``step`` on every micro-batch of the posts that some rule keeps, judged on their first lines: post_id,
    received_at, ``rule_ids`` and ``facts``. Large rule sets are joined to the micro-batch."""
    rows = R.collect_rule_set(rules)
    facts = ("rule_ids", *facts)

    def batch_fn(firsts: DataFrame, batch_id: int) -> None:
        if rows is None:
            kept = R.match_rules_join(_reparsed(firsts), rules).select("post_id", "received_at", *facts)
        else:
            kept = firsts.filter(F.size("rule_ids") > 0).drop("value")
        step(kept, batch_id)

    _run_on_first_arrivals(spark, source, checkpoint, batch_fn, max_files_per_trigger, () if rows is None else facts, rows)


def _text() -> Column:
    return F.col("env.data.text").alias("text")


def _created() -> Column:
    return E.created_at_ts(F.col("env.data.created_at")).alias("created")


def _reparsed(firsts: DataFrame) -> DataFrame:
    """First-arrival lines of one micro-batch with their envelopes parsed again."""
    return FD.valid_envelopes(firsts.select("received_at", "value"))


def collect_step(spark: SparkSession, firsts: DataFrame, batch_id: int, rules: DataFrame, rows: list | None,
                 store_path: str, work: str) -> None:
    """One micro-batch of first arrivals: keep rule-matching posts, flatten them and append ids the
    raw store lacks. Running it again for the same batch changes nothing."""
    posts = _reparsed(firsts)
    kept = R.match_rules_expr(posts, rows) if rows is not None else R.match_rules_join(posts, rules)
    docs = FD.with_documents(FD.flatten(kept))
    S.append_raw(spark, store_path, docs, f"{work}/appended/batch_id={batch_id}")


def collect_stream(spark: SparkSession, source: str, rules: DataFrame, store_path: str, work: str,
                   checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """The live collector: quarantine bad lines, keep rule-matching posts judged on each id's first
    arrival, flatten them to documents and append ids the raw store lacks."""
    rows = R.collect_rule_set(rules)
    _quarantine_stream(spark, source, work, checkpoint, max_files_per_trigger)

    def batch_fn(firsts: DataFrame, batch_id: int) -> None:
        collect_step(spark, firsts, batch_id, rules, rows, store_path, work)

    _run_on_first_arrivals(spark, source, f"{checkpoint}/collect", batch_fn, max_files_per_trigger)


def ingest_step(spark: SparkSession, batch: DataFrame, batch_id: int, store_path: str, work: str) -> None:
    """One micro-batch of flat post documents appended to the raw store; replay-safe."""
    docs = FD.with_documents(FD.flatten(FD.valid_envelopes(batch)))
    S.append_raw(spark, store_path, docs, f"{work}/appended/batch_id={batch_id}")


def ingest_stream(spark: SparkSession, source: str, store_path: str, work: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Append each micro-batch of flat post documents to the raw store; an id already stored, or
    seen again in a later batch, is not appended twice. Every batch counts, the first included."""

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        ingest_step(spark, batch, batch_id, store_path, work)

    _run(read_feed_stream(spark, source, max_files_per_trigger), checkpoint, batch_fn=batch_fn)


def enrich_stream(spark: SparkSession, source: str, rules: DataFrame, lexicon: DataFrame,
                  gazetteer: DataFrame, table_path: str, work: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, seed: int = EN.LABEL_SEED) -> None:
    """Enrich rule-matched posts as they stream in; write rejects aside and insert new ids into the
    processed table, first write winning."""
    def step(kept: DataFrame, batch_id: int) -> None:
        texts = kept.select("post_id", "received_at", "text")
        enriched = S.stage(EN.with_reject_reason(EN.enrich(texts, "post_id", "text", lexicon, gazetteer, seed,
                                                           keep=("received_at",))),
                           f"{work}/enriched/batch_id={batch_id}")
        write_batch(enriched.filter(F.col("reject_reason").isNotNull()).select(
            "ml_tweet_id", F.col("reject_reason").alias("reason")), f"{work}/rejects", batch_id)
        good = EN.to_processed(enriched.filter(F.col("reject_reason").isNull()), keep=("received_at",))
        S.insert_processed(spark, table_path, good, f"{work}/inserted/batch_id={batch_id}", order="received_at")

    _run_on_kept_posts(spark, source, rules, checkpoint, step, max_files_per_trigger, _text())


def _changelog_sink(table: str):
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)
    return batch_fn


def _counts_step(work: str, count):
    """Write ``count(posts)`` of each micro-batch under its batch id.

    As no post comes twice, the counts of the micro-batches add up. No watermark is involved, so a wrong
    date in one post cannot shut out the posts after it."""
    return lambda posts, batch_id: write_batch(count(posts), f"{work}/counts", batch_id)


def _summed_counts(spark: SparkSession, work: str, *keys: str) -> DataFrame:
    return spark.read.parquet(f"{work}/counts").groupBy(*keys).agg(F.sum("posts").alias("posts"))


def _window_start() -> Column:
    return F.window("created", "10 minutes")["start"].alias("window_start")


def rule_counts_windowed(spark: SparkSession, source: str, rules: DataFrame, work: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct matched posts per rule and ten-minute window of creation time, admitting a post only
    when its first line arrived at most one hour after its creation."""
    def count(posts: DataFrame) -> DataFrame:
        on_time = posts.filter(F.col("received_at") <= F.col("created") + F.expr("INTERVAL 1 HOUR"))
        return (on_time.select("created", F.explode("rule_ids").alias("rule_id"))
                .groupBy(_window_start(), "rule_id").agg(F.count("*").alias("posts")))

    _run_on_kept_posts(spark, source, rules, checkpoint, _counts_step(work, count), max_files_per_trigger, _created())
    return _summed_counts(spark, work, "window_start", "rule_id")


def first_delivery(spark: SparkSession, source: str, work: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Per post id over the whole stream: first arrival, deliveries, creation time of the earliest
    line, lag in whole seconds and whether it came more than an hour late. Per-id state lives in
    the streaming aggregation; updates go to a changelog."""
    use_rocksdb_state(spark)
    valid = FD.valid_envelopes(read_feed_stream(spark, source, max_files_per_trigger))
    per = valid.groupBy("post_id").agg(
        F.min(F.struct("received_at", "value", F.col("env.data.created_at").alias("created_text"))).alias("first"),
        F.count("*").alias("deliveries"))
    _run(per, checkpoint, batch_fn=_changelog_sink(f"{work}/changes"), mode="update")
    latest = latest_per_key(spark.read.parquet(f"{work}/changes"), ["post_id"])
    created = E.created_at_ts(F.col("first.created_text"))
    lag = F.floor((F.unix_micros(F.col("first.received_at")) - F.unix_micros(created)) / 1_000_000)
    return latest.select(F.col("post_id").alias("id"), F.col("first.received_at").alias("first_received"),
                         "deliveries", created.alias("created_at"), lag.cast("bigint").alias("lag_seconds"),
                         (lag > 3600).alias("late"))


def author_rate_alerts(spark: SparkSession, source: str, work: str, checkpoint: str, threshold: int = 5,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Authors with at least ``threshold`` distinct posts in a ten-minute window of creation time, each
    post judged on its earliest line."""
    def count(posts: DataFrame) -> DataFrame:
        return (posts.filter("created is not null and author_id is not null")
                .groupBy("author_id", _window_start()).agg(F.count("*").alias("posts")))

    _run_on_first_arrivals(spark, source, checkpoint, _counts_step(work, count), max_files_per_trigger,
                           (F.col("env.data.author_id").alias("author_id"), _created()))
    return _summed_counts(spark, work, "author_id", "window_start").filter(F.col("posts") >= threshold)


def window_counts(spark: SparkSession, source: str, rules: DataFrame, work: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Rule-matched posts per ten-minute window of creation time, each post counted once."""
    def count(posts: DataFrame) -> DataFrame:
        return posts.filter("created is not null").groupBy(_window_start()).agg(F.count("*").alias("posts"))

    _run_on_kept_posts(spark, source, rules, checkpoint, _counts_step(work, count), max_files_per_trigger, _created())
    return _summed_counts(spark, work, "window_start")


def burst_alerts(counts: DataFrame, windows_back: int = 144, min_posts: int = 10, factor: float = 5.0) -> DataFrame:
    """Windows whose count c is at least ``min_posts`` and ``factor`` times the mean count of the
    ``windows_back`` windows just before (empty windows count 0).

    Each window's count is sent forward to the windows it is a baseline for and summed there, so no
    single task ever sees the whole timeline."""
    step = 600
    sec = F.unix_seconds("window_start")
    ahead = counts.select(F.explode(F.sequence(sec + step, sec + step * windows_back, F.lit(step))).alias("t"),
                          F.col("posts").alias("c"))
    base = ahead.groupBy("t").agg(F.sum("c").alias("s"))
    cur = counts.select(sec.alias("t"), "window_start", "posts")
    j = cur.join(base, "t", "left").select(
        "window_start", "posts", (F.coalesce("s", F.lit(0)) / F.lit(float(windows_back))).alias("baseline"))
    return j.filter((F.col("posts") >= min_posts) & (F.col("posts") >= F.col("baseline") * factor))


SESSION_LOG = "place_id bigint, session_start timestamp, session_end timestamp, reports bigint, " \
              "max_magnitude decimal(3,1), live boolean, prio int"


def _live_sessions(log: DataFrame) -> DataFrame:
    """The current sessions in a session changelog: the last record per (place, start), live ones."""
    w = Window.partitionBy("place_id", "session_start").orderBy(F.col("batch_id").desc(), F.col("prio").desc())
    return (log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").filter(F.col("live"))
            .drop("_rn", "batch_id", "live", "prio"))


def merge_sessions(spark: SparkSession, log_path: str, reports: DataFrame, batch_id: int, gap_us: int) -> None:
    """Fold one batch of reports (place_id, created, ml_magnitude) into the session changelog.

    Only sessions within the gap of a new report can change. They are found with a time-binned
    equi-join (bins one gap wide) rather than a range product, merged with the new reports by
    interval union per place, and replaced in the changelog: a deletion record for each affected
    session and a live record for each merged one. Later batches read only records before their
    own batch id, so a replay finds the same records."""
    new = reports.select("place_id", F.unix_micros("created").alias("t"), "ml_magnitude")
    if new.isEmpty():
        write_batch(spark.createDataFrame([], SESSION_LOG), log_path, batch_id)
        return
    # Reports less than a gap apart share a session, so each place sends one row per stretch of a gap.
    items = (new.groupBy("place_id", F.floor(F.col("t") / gap_us).alias("bin"))
             .agg(F.min("t").alias("s"), F.max("t").alias("e"), F.count("*").alias("n"), F.max("ml_magnitude").alias("m")).drop("bin"))
    affected = None
    if S.path_exists(spark, log_path):
        log = spark.read.parquet(log_path).filter(F.col("batch_id") < batch_id)
        lo, hi = new.agg(F.min("t"), F.max("t")).first()
        near = log.filter((F.unix_micros("session_end") >= lo - gap_us) & (F.unix_micros("session_start") <= hi + gap_us))
        current = _live_sessions(near.join(new.select("place_id").distinct(), "place_id", "left_semi"))
        cur = current.select("place_id", "session_start", "session_end", "reports", "max_magnitude",
                             F.unix_micros("session_start").alias("s"), F.unix_micros("session_end").alias("e"))
        binned = cur.select("*", F.explode(F.sequence(F.floor((F.col("s") - gap_us) / gap_us),
                                                      F.floor((F.col("e") + gap_us) / gap_us))).alias("bin"))
        hits = new.select("place_id", "t", F.floor(F.col("t") / gap_us).alias("bin"))
        affected = (binned.join(hits, ["place_id", "bin"])
                    .filter((F.col("t") >= F.col("s") - gap_us) & (F.col("t") <= F.col("e") + gap_us))
                    .select("place_id", "session_start", "session_end", "reports", "max_magnitude", "s", "e")
                    .dropDuplicates(["place_id", "session_start"]))
        items = items.unionByName(affected.select("place_id", "s", "e", F.col("reports").alias("n"),
                                                  F.col("max_magnitude").alias("m")))
    order = Window.partitionBy("place_id").orderBy("s", "e")
    prior_end = F.max("e").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = items.withColumn("_new", F.when(prior_end.isNull() | (F.col("s") - prior_end > gap_us), 1).otherwise(0))
    grouped = starts.withColumn("_grp", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = grouped.groupBy("place_id", "_grp").agg(
        F.timestamp_micros(F.min("s")).alias("session_start"), F.timestamp_micros(F.max("e")).alias("session_end"),
        F.sum("n").alias("reports"), F.max("m").alias("max_magnitude"))
    records = merged.select("place_id", "session_start", "session_end", "reports", "max_magnitude",
                            F.lit(True).alias("live"), F.lit(1).alias("prio"))
    if affected is not None:
        records = records.unionByName(affected.select(
            "place_id", "session_start", "session_end", "reports", "max_magnitude",
            F.lit(False).alias("live"), F.lit(0).alias("prio")))
    write_batch(records.select(*[F.col(c.split(" ")[0]) for c in SESSION_LOG.split(", ")]), log_path, batch_id)


def event_sessions(spark: SparkSession, source: str, rules: DataFrame, lexicon: DataFrame, gazetteer: DataFrame,
                   work: str, checkpoint: str, gap_minutes: int = 30, max_files_per_trigger: int | None = None,
                   seed: int = EN.LABEL_SEED) -> DataFrame:
    """Sessions of quake reports per geocoded place, split by gaps over ``gap_minutes``.

    Each batch's first-arrival reports are merged into a session changelog (see
    :func:`merge_sessions`), so a late report that bridges two sessions merges them, and a batch
    costs in proportion to the sessions near its reports. The live sessions of the changelog are
    the result."""
    gap_us = gap_minutes * 60 * 1_000_000

    def step(kept: DataFrame, batch_id: int) -> None:
        posts = kept.select("post_id", "text", "created")
        reports = EN.accepted(EN.enrich(posts, "post_id", "text", lexicon, gazetteer, seed, keep=("created",))) \
            .filter(F.col("place_id").isNotNull() & F.col("created").isNotNull()) \
            .select(F.col("place_id").cast("bigint").alias("place_id"), "created", "ml_magnitude")
        staged = S.stage(reports, f"{work}/reports/batch_id={batch_id}")
        merge_sessions(spark, f"{work}/sessions", staged, batch_id, gap_us)

    _run_on_kept_posts(spark, source, rules, checkpoint, step, max_files_per_trigger, _text(), _created())
    return _live_sessions(spark.read.parquet(f"{work}/sessions")).select(
        F.col("place_id").cast("bigint"), "session_start", "session_end", "reports", "max_magnitude")


def stream_lines(spark: SparkSession, source: str, checkpoint: str, sink: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read text files of lines as a stream into a Parquet sink (exactly once through the sink's
    log); the sink read back holds one row per line, blank and repeated lines included."""
    stream = read_line_stream(spark, source, "text", max_files_per_trigger)
    query = (stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(sink)


__all__ = ["collect_stream", "ingest_stream", "enrich_stream", "rule_counts_windowed", "first_delivery",
           "author_rate_alerts", "window_counts", "burst_alerts", "event_sessions", "stream_lines"]
