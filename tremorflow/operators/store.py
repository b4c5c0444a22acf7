"""The two stores as Parquet tables: the raw document store and the keyed processed table.

Keys are kept by the writers: new rows are anti-joined against the stored ids before an append,
so appending the same input twice appends nothing. The stored side is never shuffled: its ids are
semi-joined against the (size-checked, broadcast) batch ids first. Every write goes through a
staging folder, so a returned result never re-reads a table it has just changed.

No step deletes files. What shrinks or replaces a table or an export writes it anew beside the old one,
moves that aside and takes its place; what was moved aside stays until its owner removes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorflow.functions.envelope import is_strict_json
from tremorflow.schemas import PROCESSED, PROCESSED_COLUMNS, RAW_COLUMNS, RAW_POSTS


# A batch of new keys is broadcast to the stored side only up to this many keys.
BATCH_BROADCAST_LIMIT = 1_000_000


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def put_in_place(spark: SparkSession, new: str, path: str) -> None:
    """Move the folder ``new`` to ``path``. What is there already is moved aside first, to a name that
    starts with ``path``, and kept: between the two moves both folders are whole."""
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    moves = [(new, path)]
    if files.exists(to_path(path)):
        moves.insert(0, (path, f"{path}-replaced-{uuid.uuid4().hex[:12]}"))
    for source, target in moves:
        if not files.rename(to_path(source), to_path(target)):
            raise OSError(f"could not move {source} to {target}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the whole content of the Parquet table at ``path``, and return it read back. ``df`` may
    read the table itself."""
    new = f"{path}-new-{uuid.uuid4().hex[:12]}"
    df.write.parquet(new)
    put_in_place(df.sparkSession, new, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_store(spark: SparkSession, path: str, schema) -> DataFrame:
    """A store folder, or an empty table of ``schema`` when the folder does not exist yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def new_keys(batch: DataFrame, key: str, stored: DataFrame, stored_key: str) -> DataFrame:
    """Rows of ``batch`` whose key is not stored.

    The batch's smallest and largest keys bound a range filter that reaches the stored side's
    Parquet scan, so row groups outside the range are skipped by their statistics (stores are
    written sorted by key, and post ids grow with time, so a batch of recent posts skips most of
    the history). The remaining stored ids are semi-joined against the batch keys (broadcast when
    the batch is bounded) before the anti-join, so the stored side is never shuffled whole."""
    keys = batch.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull())
    lo, hi, n = keys.agg(F.min("_k"), F.max("_k"), F.count("*")).first()
    if lo is None:
        return batch
    keys = keys.distinct()
    batch_keys = F.broadcast(keys) if n <= BATCH_BROADCAST_LIMIT else keys
    candidates = stored.select(F.col(stored_key).alias("_k")).filter(F.col("_k").between(F.lit(lo), F.lit(hi)))
    present = candidates.join(batch_keys, "_k", "left_semi")
    return batch.join(present.distinct(), batch[key] == present["_k"], "left_anti")


def first_per_key(df: DataFrame, key: str, order: list) -> DataFrame:
    """One row per key: the first by ``order`` (a group limit, pruned before the exchange)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder whose name starts with ``path`` and return it read back: a cut in the lineage."""
    path = f"{path}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_raw(spark: SparkSession, store_path: str, docs: DataFrame, staging: str) -> DataFrame:
    """Append flat post documents to the raw store, one per id not already stored; the earliest
    ``received_at`` wins, ties to the smaller doc. Returns the appended rows."""
    stored = read_store(spark, store_path, RAW_POSTS)
    order = [F.col("received_at").asc_nulls_last(), F.col("doc").asc()] if "received_at" in docs.columns \
        else [F.col("doc").asc()]
    # The candidates are written once, so the key checks below do not recompute their lineage.
    firsts = stage(first_per_key(docs.filter(F.col("id").isNotNull()), "id", order), f"{staging}/_candidates")
    fresh = new_keys(firsts, "id", stored, "id").select(*RAW_COLUMNS).sortWithinPartitions("id")
    appended = stage(fresh, f"{staging}/rows")
    appended.write.mode("append").parquet(store_path)
    return appended


def insert_processed(spark: SparkSession, table_path: str, candidates: DataFrame, staging: str,
                     order: str = "row_index") -> DataFrame:
    """Insert candidate processed rows whose id is not stored; the first by ``order`` wins.
    Stored rows never change. Returns the inserted rows."""
    stored = read_store(spark, table_path, PROCESSED)
    ordering = [F.col(order).asc_nulls_last()] if order in candidates.columns else []
    ordering += [F.col(c).asc_nulls_last() for c in PROCESSED_COLUMNS[1:]]
    firsts = stage(first_per_key(candidates.filter(F.col("ml_tweet_id").isNotNull()), "ml_tweet_id", ordering),
                   f"{staging}/_candidates")
    fresh = new_keys(firsts, "ml_tweet_id", stored, "ml_tweet_id").select(*PROCESSED_COLUMNS) \
        .sortWithinPartitions("ml_tweet_id")
    inserted = stage(fresh, f"{staging}/rows")
    inserted.write.mode("append").parquet(table_path)
    return inserted


def copy_table(df: DataFrame, path: str) -> str:
    """Write ``df`` to the new folder ``path`` and return the path."""
    df.write.parquet(path)
    return path


def _like_escape(value: str) -> str:
    """A LIKE pattern where only '%' and '_' are wildcards; backslashes match themselves."""
    return value.replace("\\", "\\\\")


def attribute_value(store: DataFrame, attribute: str) -> F.Column:
    """The text of a stored attribute: a column, else a dotted path into ``doc``."""
    if attribute in store.columns:
        dtype = store.schema[attribute].dataType.simpleString()
        c = F.col(attribute)
        if dtype.startswith("array"):
            return F.to_json(c)
        return c.cast("string")
    return F.get_json_object(F.col("doc"), "$." + attribute)


def search_raw(store: DataFrame, attribute: str, value: str) -> DataFrame:
    """Documents whose attribute equals ``value`` or matches '%value%' ('%' and '_' wildcards,
    case-sensitive). The value is data, never code."""
    v = attribute_value(store, attribute)
    pattern = "%" + _like_escape(value) + "%"
    return store.filter(v.isNotNull() & ((v == F.lit(value)) | v.like(pattern)))


def json_object_keys_strict(doc: F.Column) -> F.Column:
    """Top-level keys of a strict JSON object; NULL for anything else (dict notation included)."""
    return F.when(is_strict_json(doc), F.json_object_keys(doc))


def missing_attribute(store: DataFrame, key: str) -> DataFrame:
    """Ids of documents that parse as a JSON object without ``key`` (a key set to null is defined)."""
    return store.filter(lacks_key(key)).select("id")


def lacks_key(key: str) -> F.Column:
    """Whether ``doc`` is a JSON object without ``key``; false for what is not a JSON object."""
    return F.coalesce(~F.array_contains(json_object_keys_strict(F.col("doc")), key), F.lit(False))


def purge_missing(spark: SparkSession, store_path: str, key: str, work: str) -> DataFrame:
    """Take the documents lacking ``key`` out of the raw store and return their ids, which are recorded first."""
    store = spark.read.parquet(store_path)
    ids = stage(missing_attribute(store, key), f"{work}/purged_ids")
    replace_table(store.filter(~lacks_key(key)), store_path)
    return ids


def key_audit(store: DataFrame) -> DataFrame:
    """How often each top-level document key is present, null or missing; a last row with key NULL
    counts the documents that are not JSON objects."""
    keys = json_object_keys_strict(F.col("doc"))
    docs = store.select(keys.alias("keys"), F.from_json("doc", "map<string,string>").alias("m"))
    objects = docs.filter(F.col("keys").isNotNull())
    n = objects.agg(F.count("*")).scalar()
    per_key = (objects.select(F.explode("m").alias("key", "v"))
               .groupBy("key").agg(F.count("*").alias("present"),
                                   F.count(F.when(F.col("v").isNull(), 1)).alias("null_valued")))
    audited = per_key.select("key", "present", "null_valued", (n - F.col("present")).alias("missing"))
    bad = docs.filter(F.col("keys").isNull()).agg(F.count("*").alias("present")).select(
        F.lit(None).cast("string").alias("key"), "present", F.lit(0).cast("bigint").alias("null_valued"),
        F.lit(0).cast("bigint").alias("missing"))
    return audited.unionByName(bad)


# CSV export: quoted where needed, quotes doubled, one header line per part.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV parts with a header, in place of any earlier export in ``folder``.
    Arrays are written as JSON text, timestamps as ISO-8601 UTC text, decimals at full scale."""
    cols = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        c = F.col(f.name)
        if t.startswith("array") or t.startswith("struct") or t.startswith("map"):
            c = F.to_json(c)
        elif t == "timestamp":
            c = F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        elif t == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    new = f"{folder}-new-{uuid.uuid4().hex[:12]}"
    df.select(*cols).write.options(**CSV_OPTIONS).csv(new)
    put_in_place(df.sparkSession, new, folder)


def read_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """A CSV export read back with the options it was written with, every value as text."""
    return spark.read.options(**CSV_OPTIONS, inferSchema="false").csv(folder)


def ensure_table(spark: SparkSession, database: str, table: str, schema, location: str | None = None,
                 db_location: str | None = None) -> DataFrame:
    """Create the database and the Parquet table if absent; an existing table is left untouched.
    Returns position, column_name, data_type of the table's columns."""
    db_loc = f" LOCATION '{db_location}'" if db_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{db_loc}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({cols}) USING parquet{loc}")
    return describe_columns(spark, f"`{database}`.`{table}`")


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """position, column_name and data_type of a catalog table's columns."""
    fields = spark.table(name).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def count_rows(df: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats and NULLs included."""
    return df.agg(F.count("*").cast("bigint").alias("rows"))


def truncate_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Empty a catalog table, keeping the table and its schema, by pointing it to the new folder ``location``."""
    spark.table(name).limit(0).write.parquet(location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


__all__ = ["append_raw", "insert_processed", "search_raw", "missing_attribute", "purge_missing",
           "replace_table", "export_csv", "read_csv_export", "ensure_table", "count_rows", "truncate_table", "key_audit"]
