"""Posts in dict notation: lines that a relay wrote by printing dictionaries, which are not JSON.

Only lines that the feed parser calls corrupt come here, so the reader, which runs in Python, sees a small
part of the feed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorflow.functions.dict_text import read_dict
from tremorflow.functions.envelope import created_at_ts
from tremorflow.operators.feed import quarantine_rejects, with_documents
from tremorflow.operators.store import append_raw
from tremorflow.schemas import FLAT_COLUMNS

TEXTS = [c for c in FLAT_COLUMNS if c != "place_geo"]
READ = ", ".join(f"{c} string" for c in TEXTS) + ", place_geo array<double>"


def flat_fields(line: str) -> dict | None:
    """The flat post's fields of a line, or None if it is not a whole dictionary with an id. A value of
    another type than the field's counts as missing."""
    found = read_dict(line)
    if not found or not isinstance(found.get("id"), str) or not found["id"]:
        return None
    fields = {c: found[c] if isinstance(found.get(c), str) else None for c in TEXTS}
    geo = found.get("place_geo")
    usable = isinstance(geo, list) and all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in geo)
    return fields | {"place_geo": [float(x) for x in geo] if usable else None}


def relayed_posts(rejects: DataFrame) -> DataFrame:
    """Rejected lines with ``post``, the flat post that a line in dict notation holds, NULL for others."""
    schema = f"received_at timestamp, value string, reason string, post struct<{READ.replace(' ', ':').replace(',:', ',')}>"

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([(c, pa.string()) for c in TEXTS] + [("place_geo", pa.list_(pa.float64()))])
        for batch in batches:
            posts = [flat_fields(line) if reason == "corrupt" else None for line, reason in zip(batch["value"].to_pylist(), batch["reason"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(posts, kind)], ["received_at", "value", "reason", "post"])

    return rejects.select("received_at", "value", "reason").mapInArrow(read, schema)


def recover(spark: SparkSession, lines: DataFrame, store_path: str, work: str) -> DataFrame:
    """Append the posts in dict notation whose ids the raw store lacks, each from its earliest line (ties:
    smaller value), and return them. Lines that stay unreadable go to the quarantine under ``work``."""
    judged = relayed_posts(quarantine_rejects(lines))
    judged.filter("post is null").drop("post").write.mode("append").parquet(f"{work}/quarantine")
    firsts = (judged.filter("post is not null").groupBy("post.id")
              .agg(F.min(F.struct("received_at", "value", "post")).alias("first")).select("first.received_at", "first.post.*"))
    flat = firsts.withColumn("tweet_created_at", created_at_ts(F.col("tweet_created_at"))).select("received_at", *FLAT_COLUMNS)
    return append_raw(spark, store_path, with_documents(flat), f"{work}/recovered")
