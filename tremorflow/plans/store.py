"""Store jobs: collecting into the raw store, loading the processed table, search, purge, export,
count and truncate. Each run works on its own copy of the target under the checkpoint root."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorflow.operators import accounts as AC
from tremorflow.operators import enrich as EN
from tremorflow.operators import feed as FD
from tremorflow.operators import relay as RL
from tremorflow.operators import repair as RP
from tremorflow.operators import rules as R
from tremorflow.operators import store as S
from tremorflow.plans.enrich import archive_enriched
from tremorflow.schemas import PROCESSED, RAW_COLUMNS, RAW_POSTS
from tremorflow.session import use_utc, work_path
from tremorflow.sources.tables import read_table


def _raw_copy(spark: SparkSession, folder: str, work: str) -> str:
    return S.copy_table(read_table(spark, folder, "raw_posts").select(*RAW_COLUMNS), f"{work}/raw_store")


def _processed_copy(spark: SparkSession, folder: str, work: str) -> str:
    return S.copy_table(read_table(spark, folder, "processed_posts"), f"{work}/processed")


def collect_batch(spark: SparkSession, lines: DataFrame, rules: DataFrame, store_path: str,
                  work: str) -> DataFrame:
    """Backfill: parse landed lines, quarantine the bad ones, keep posts any rule keeps (judged on
    each id's earliest line), flatten them to documents and append the ids the store lacks."""
    parsed = FD.parse_lines(lines)
    parsed.filter(~F.col("valid")).select("received_at", "value", "reason") \
        .write.mode("append").parquet(f"{work}/quarantine")
    posts = FD.earliest_per_post(parsed.filter(F.col("valid")).select("received_at", "value", "post_id", "env"))
    kept = R.match_rules(posts, rules)
    docs = FD.with_documents(FD.flatten(kept))
    return S.append_raw(spark, store_path, docs, f"{work}/appended-{uuid.uuid4().hex[:8]}").select(*RAW_COLUMNS)


def collect_feed_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a copy of the raw store from the landed feed; returns the appended documents."""
    use_utc(spark)
    work = work_path(spark, "collect_feed_batch")
    store = _raw_copy(spark, folder, work)
    return collect_batch(spark, read_table(spark, folder, "feed_lines"), read_table(spark, folder, "feed_rules"),
                         store, work)


def append_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Flat post documents of every valid feed line appended to a copy of the raw store."""
    use_utc(spark)
    work = work_path(spark, "append_raw")
    store = _raw_copy(spark, folder, work)
    docs = FD.with_documents(FD.flatten(FD.valid_envelopes(read_table(spark, folder, "feed_lines"))))
    return S.append_raw(spark, store, docs, f"{work}/appended")


def _archive_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return EN.processed_rows(archive_enriched(spark, folder, keep=("row_index",)), keep=("row_index",))


def insert_processed(spark: SparkSession, folder: str) -> DataFrame:
    """The processed table's full content after inserting the archive's new ids into a copy."""
    use_utc(spark)
    work = work_path(spark, "insert_processed")
    table = _processed_copy(spark, folder, work)
    S.insert_processed(spark, table, _archive_candidates(spark, folder), f"{work}/inserted")
    return spark.read.parquet(table)


def enrich_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Batch enrichment of the archive: rejects written aside, new ids inserted, first write wins.
    The archive is enriched once into a staging table; rejects and inserts both read it. Returns
    the inserted rows."""
    use_utc(spark)
    work = work_path(spark, "enrich_archive")
    table = _processed_copy(spark, folder, work)
    archive = read_table(spark, folder, "post_archive").select("row_index", "tweet_id", "tweet_text")
    judged = S.stage(EN.with_reject_reason(archive_enriched(spark, folder, keep=("row_index",))), f"{work}/judged")
    blank = archive.filter(EN.is_blank(F.col("tweet_id"))).select(
        "row_index", "tweet_id", F.lit("null_id").alias("reason"))
    bad = judged.filter(F.col("reject_reason").isNotNull()).select(
        "row_index", F.col("ml_tweet_id").alias("tweet_id"), F.col("reject_reason").alias("reason"))
    blank.unionByName(bad).write.parquet(f"{work}/rejects")
    good = EN.to_processed(judged.filter(F.col("reject_reason").isNull()), keep=("row_index",))
    return S.insert_processed(spark, table, good, f"{work}/inserted")


def enrich_raw_store(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the collected posts of the raw store and insert those not yet processed."""
    use_utc(spark)
    work = work_path(spark, "enrich_raw_store")
    table = _processed_copy(spark, folder, work)
    raw = read_table(spark, folder, "raw_posts").select("id", "tweet_text")
    judged = S.stage(EN.with_reject_reason(EN.enrich(raw, "id", "tweet_text", read_table(spark, folder, "lexicon"),
                                                     read_table(spark, folder, "gazetteer"))), f"{work}/judged")
    judged.filter(F.col("reject_reason").isNotNull()).select(
        F.col("ml_tweet_id").alias("tweet_id"), F.col("reject_reason").alias("reason")) \
        .write.parquet(f"{work}/rejects")
    good = EN.to_processed(judged.filter(F.col("reject_reason").isNull()))
    return S.insert_processed(spark, table, good, f"{work}/inserted")


def fill_processed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Fill empty values of a copy of the processed table from the stored texts; returns the whole table."""
    use_utc(spark)
    table = _processed_copy(spark, folder, work_path(spark, "fill_processed_gaps"))
    filled = EN.fill_gaps(spark.read.parquet(table), read_table(spark, folder, "lexicon"), read_table(spark, folder, "gazetteer"))
    return S.replace_table(filled, table)


def refresh_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Bring a copy of the account table up to the newest profiles in the feed; returns the whole table."""
    use_utc(spark)
    table = S.copy_table(read_table(spark, folder, "accounts"), f"{work_path(spark, 'refresh_accounts')}/accounts")
    profiles = AC.newest_profiles(FD.feed_posts(read_table(spark, folder, "feed_lines")))
    return S.replace_table(AC.refreshed(spark.read.parquet(table), profiles), table)


def settle_accounts(spark: SparkSession, accounts: DataFrame, gazetteer: DataFrame, homes_path: str, work: str) -> DataFrame:
    """Find home places for accounts that have none and write them into the table at ``homes_path``; returns
    the accounts settled, with the edits between location and name."""
    homes = spark.read.parquet(homes_path)
    found = S.stage(AC.missing_homes(accounts, homes, gazetteer), f"{work}/found-homes")
    S.replace_table(AC.with_homes(homes, found), homes_path)
    return found


def repair_archive_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Give the damaged ids in a copy of the archive their real ones back; returns what was found for each."""
    use_utc(spark)
    work = work_path(spark, "repair_archive_ids")
    path = S.copy_table(read_table(spark, folder, "post_archive"), f"{work}/post_archive")
    return repair_archive(spark, path, known_posts(spark, folder), work)


def known_posts(spark: SparkSession, folder: str) -> DataFrame:
    """``id``, ``text`` and ``created`` of every post in the raw store and in the feed."""
    fields = ["id", F.col("tweet_text").alias("text"), F.col("tweet_created_at").alias("created")]
    flat = FD.flatten(FD.valid_envelopes(read_table(spark, folder, "feed_lines")))
    return read_table(spark, folder, "raw_posts").select(*fields).unionByName(flat.select(*fields))


def repair_archive(spark: SparkSession, path: str, known: DataFrame, work: str) -> DataFrame:
    """Write the archive at ``path`` anew with the ids that can be found, and return what was found."""
    archive = spark.read.parquet(path)
    found = S.stage(RP.find_ids(archive, known), f"{work}/found-ids")
    S.replace_table(RP.repaired(archive, found), path)
    return found


def recover_relay_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that the feed holds in dict notation, appended to a copy of the raw store; returns the new rows."""
    use_utc(spark)
    work = work_path(spark, "recover_relay_lines")
    return RL.recover(spark, read_table(spark, folder, "feed_lines"), _raw_copy(spark, folder, work), work)


def scan_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document of the raw store, as stored."""
    return read_table(spark, folder, "raw_posts").select(*RAW_COLUMNS)


def search_raw(spark: SparkSession, folder: str, attribute: str = "tweet_text", value: str = "sismo") -> DataFrame:
    """Stored documents whose attribute equals, or contains as a LIKE pattern, the given value."""
    return S.search_raw(scan_raw(spark, folder), attribute, value)


def missing_attribute(spark: SparkSession, folder: str, key: str = "place_geo") -> DataFrame:
    """Ids of stored documents in which the given key is undefined (a key set to null is defined)."""
    return S.missing_attribute(scan_raw(spark, folder), key)


def purge_missing(spark: SparkSession, folder: str, key: str = "tweet_raw") -> DataFrame:
    """Take the documents lacking the given key out of a copy of the raw store; returns their ids."""
    work = work_path(spark, "purge_missing")
    return S.purge_missing(spark, _raw_copy(spark, folder, work), key, work)


def raw_store_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How often each top-level document key is present, null or missing: schema drift in the store."""
    return S.key_audit(read_table(spark, folder, "raw_posts"))


def export_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the raw store as CSV and return it read back."""
    use_utc(spark)
    target = f"{work_path(spark, 'export_raw_csv')}/export"
    S.export_csv(scan_raw(spark, folder), target)
    return S.read_csv_export(spark, target)


def export_processed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the processed table as CSV and return it read back."""
    target = f"{work_path(spark, 'export_processed_csv')}/export"
    S.export_csv(read_table(spark, folder, "processed_posts"), target)
    return S.read_csv_export(spark, target)


def count_rows(spark: SparkSession, folder: str, table: str = "processed_posts") -> DataFrame:
    """The row count of a named table."""
    return S.count_rows(read_table(spark, folder, table))


def _fresh_database(spark: SparkSession, name: str) -> tuple[str, str]:
    work = work_path(spark, name)
    return f"tremorflow_{uuid.uuid4().hex[:10]}", work


def ensure_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the raw store's database and table if absent (twice, to show it is idempotent)."""
    db, work = _fresh_database(spark, "ensure_raw_table")
    schema = read_table(spark, folder, "raw_posts").select(*RAW_COLUMNS).schema
    S.ensure_table(spark, db, "raw_posts", schema, db_location=f"{work}/db")
    return S.ensure_table(spark, db, "raw_posts", RAW_POSTS, db_location=f"{work}/db")


def ensure_processed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the processed table if absent (twice, to show it is idempotent)."""
    db, work = _fresh_database(spark, "ensure_processed_table")
    schema = read_table(spark, folder, "processed_posts").select(*[c.name for c in PROCESSED.fields]).schema
    S.ensure_table(spark, db, "processed_posts", schema, db_location=f"{work}/db")
    return S.ensure_table(spark, db, "processed_posts", PROCESSED, db_location=f"{work}/db")


def truncate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate a catalog copy of the processed table; the empty table is returned."""
    db, work = _fresh_database(spark, "truncate_table")
    S.ensure_table(spark, db, "processed_posts", PROCESSED, db_location=f"{work}/db")
    read_table(spark, folder, "processed_posts").select(*[c.name for c in PROCESSED.fields]) \
        .write.insertInto(f"`{db}`.`processed_posts`")
    return S.truncate_table(spark, f"`{db}`.`processed_posts`", f"{work}/emptied")

