"""Collectors that keep running: they take up feed files as these land, until they are stopped.

Each returns its streaming query at once; ``stop()`` ends it, and a later start with the same checkpoint
goes on where it stopped. With ``stop_when_idle`` it ends by itself when the landed files are used up.

What a post's row looks like depends on its earliest line, and lines may land in any order. So every
micro-batch writes the earliest line that it holds of each post, under its batch id, and the table's
reader takes the earliest over all batches. Rows therefore depend neither on batch borders nor on when
files land, and a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorflow.functions.envelope import full_record
from tremorflow.operators import feed as FD
from tremorflow.operators import rules as R
from tremorflow.session import bounded_broadcast
from tremorflow.sources.lines import read_feed_stream
from tremorflow.streaming.state import write_batch

POLL = "10 seconds"
RULE_CHANGE = "rule_id int, changed_at timestamp, in_force boolean"


def start(spark: SparkSession, source: str, checkpoint: str, step: Callable[[DataFrame, int], None], stop_when_idle: bool,
          poll: str, max_files_per_trigger: int | None) -> StreamingQuery:
    """Run ``step`` on every micro-batch of feed lines."""
    trigger = {"availableNow": True} if stop_when_idle else {"processingTime": poll}
    return (read_feed_stream(spark, source, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(step).trigger(**trigger).start())


def collect_full_records(spark: SparkSession, source: str, rules: DataFrame, table: str, checkpoint: str, *, stop_when_idle: bool = False,
                         poll: str = POLL, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Collect every post, author and place field of the posts that some rule keeps into ``table``, and bad
    lines with their reason into the quarantine beside it. :func:`full_records` reads the table."""
    def step(lines: DataFrame, batch_id: int) -> None:
        write_batch(FD.quarantine_rejects(lines), f"{table}-quarantine", batch_id)
        judged = R.all_posts_with_rule_ids(FD.feed_posts(lines), rules)
        kept = F.size("rule_ids") > 0
        # Posts that no rule keeps leave a mark, in case a later batch holds a later line that one would.
        write_batch(judged.select("post_id", "received_at", "value", F.when(kept, full_record(F.col("value"))).alias("record")), table, batch_id)

    return start(spark, source, checkpoint, step, stop_when_idle, poll, max_files_per_trigger)


def full_records(spark: SparkSession, table: str) -> DataFrame:
    """One row per collected post, from its earliest line (ties: smaller value)."""
    first = F.min_by("record", F.struct("received_at", "value")).alias("record")
    return spark.read.parquet(table).groupBy("post_id").agg(first).filter("record is not null").select("record.*")


def log_rule_changes(changes: DataFrame, log: str) -> None:
    """Append changes (``rule_id``, ``changed_at``, ``in_force``) to the log that running collectors read.

    The log only grows, as a replay needs the rules of its lines' time. To change a rule's terms, end it
    and add another one."""
    changes.select("rule_id", "changed_at", "in_force").write.mode("append").parquet(log)


def times_in_force(changes: DataFrame) -> DataFrame:
    """``rule_id``, ``since`` and ``until`` of every stretch of time in which a rule is in force; ``until``
    is NULL if it still is. Of several changes at one instant the one that ends the rule counts."""
    settled = changes.groupBy("rule_id", "changed_at").agg(F.bool_and("in_force").alias("in_force"))
    until = F.lead("changed_at").over(Window.partitionBy("rule_id").orderBy("changed_at"))
    return settled.withColumn("until", until).filter("in_force").select("rule_id", F.col("changed_at").alias("since"), "until")


def judge_by_time(lines: DataFrame, rules: DataFrame, changes: DataFrame) -> DataFrame:
    """``id``, ``received_at``, ``value`` and ``rule_ids`` of the earliest line of each post that gets it kept.
    Every line is judged on its own, by the rules in force when it was received."""
    # The rules are matched per line, so each line stands for a post of its own.
    own = F.sha2(F.concat_ws("|", F.unix_micros("received_at"), "value"), 256)
    judged = R.all_posts_with_rule_ids(FD.valid_envelopes(lines).withColumn("id", F.col("post_id")).withColumn("post_id", own), rules)
    holding = judged.select("id", "received_at", "value", F.explode("rule_ids").alias("rule_id"))
    in_force = holding.join(bounded_broadcast(times_in_force(changes)), "rule_id").filter(
        (F.col("received_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("received_at") < F.col("until"))))
    kept = in_force.groupBy("id", "received_at", "value").agg(F.array_sort(F.collect_set("rule_id")).alias("rule_ids"))
    return earliest_kept(kept)


def earliest_kept(kept: DataFrame) -> DataFrame:
    """The earliest line (ties: smaller value) of each id."""
    return kept.groupBy("id").agg(F.min(F.struct("received_at", "value", "rule_ids")).alias("first")).select("id", "first.*")


def collect_under_changing_rules(spark: SparkSession, source: str, rules: str, log: str, table: str, checkpoint: str, *,
                                 stop_when_idle: bool = False, poll: str = POLL, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Collect posts by rules that are added and ended while the stream runs. ``rules`` and ``log`` are the
    paths of the rule terms and of the log of changes; both are read anew for every micro-batch.
    :func:`posts_kept_in_time` reads the table."""
    def step(lines: DataFrame, batch_id: int) -> None:
        write_batch(judge_by_time(lines, spark.read.parquet(rules), spark.read.schema(RULE_CHANGE).parquet(log)), table, batch_id)

    return start(spark, source, checkpoint, step, stop_when_idle, poll, max_files_per_trigger)


def posts_kept_in_time(spark: SparkSession, table: str) -> DataFrame:
    """``id``, ``received_at`` and ``rule_ids`` of every kept post, from the earliest line that got it kept."""
    return earliest_kept(spark.read.parquet(table)).select("id", "received_at", "rule_ids")
