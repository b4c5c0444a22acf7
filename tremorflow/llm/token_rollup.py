"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are never recounted. A ledger keeps, under each batch's id, the signed changes in the texts' counts
(+1 for each that came, -1 for each that went, both for a revised one) and their sums; totals are the sum of
these sums. A batch that is committed again, after a crash or by two jobs at once, counts once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorflow.llm.secret_scan import load_encoding
from tremorflow.operators.store import path_exists
from tremorflow.streaming.state import write_batch

GROUP = ("source", "lang", "tokenizer")
COUNTS = "key bigint, source string, lang string, tokenizer string, n_tokens bigint"
ROW = ("key", *GROUP, "n_tokens")
CHANGES = f"{COUNTS}, sign bigint"
SUMS = "source string, lang string, tokenizer string, docs bigint, tokens bigint"


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", source: str = "source",
                 lang: str = "lang") -> DataFrame:
    """``key``, ``source``, ``lang``, ``tokenizer`` (the vocabulary's file name) and ``n_tokens`` of every row.

    ``vocabulary`` is the path of a tiktoken rank file. Null and empty texts have no tokens."""
    ranks, name = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes()), Path(vocabulary).name

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in batches:
            n = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["source"], batch["lang"], pa.array([name] * len(n), pa.string()),
                                              pa.array(n, pa.int64())], ["key", *GROUP, "n_tokens"])

    columns = {"key": F.col(key).cast("long"), "source": F.col(source), "lang": F.col(lang), "text": F.col(text)}
    return docs.select(*[column.alias(name) for name, column in columns.items()]).mapInArrow(count, COUNTS)


def commit(spark: SparkSession, ledger: str, batch: str, counts: DataFrame, gone: DataFrame | None = None) -> None:
    """Take new and revised ``counts`` (as :func:`count_tokens` gives them) and the texts whose ``key`` is in
    ``gone`` into the ledger folder.

    What was counted for these keys before is looked up in the ledger, so a caller needs only the new state.
    A batch appears whole or not at all, and its first commit stands: committing it again changes nothing,
    whatever it holds then. Rows with a null key can only be added."""
    changes = f"{ledger}/changes"
    if not path_exists(spark, f"{changes}/batch_id={batch}"):
        new = counts.select(*ROW, F.lit(1).cast("long").alias("sign"))
        if path_exists(spark, changes):
            keys = new.select("key") if gone is None else new.select("key").unionByName(gone.select(F.col("key").cast("long")))
            stored = spark.read.schema(CHANGES).parquet(changes).join(keys.distinct(), "key", "left_semi")
            new = new.unionByName(stored.select(*ROW, (-F.col("sign")).alias("sign")))
        # Rows that stay as they were cancel out, however often they are repeated.
        write_batch(new.groupBy(*ROW).agg(F.sum("sign").alias("sign")).filter("sign <> 0"), changes, batch)
    written = spark.read.schema(CHANGES).parquet(f"{changes}/batch_id={batch}")
    write_batch(written.groupBy(*GROUP).agg(F.sum("sign").alias("docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens")), f"{ledger}/sums", batch)


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """``docs`` and ``tokens`` per source, language and tokenizer, from the batches' sums alone; groups that
    emptied are left out. A null source or language is a group of its own."""
    return (spark.read.schema(SUMS).parquet(f"{ledger}/sums").groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
            .filter("docs <> 0 or tokens <> 0"))
