"""The pipeline from documents to token ids, from start to end. All texts are made up for the test."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tremorflow.llm import decontaminate


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    draw, folder = random.Random(2), str(tmp_path_factory.mktemp("corpus"))
    vocabulary = "stone river light ground wave tower seven morning people house garden letter winter market window".split()
    sentence = lambda: " ".join(draw.choice(vocabulary) for _ in range(draw.randint(6, 14))).capitalize() + "."
    clean = {i: " ".join(sentence() for _ in range(12)) for i in range(150)}
    passage = " ".join(f"answer{i}" for i in range(40))
    special = {200: clean[3], 201: clean[4] + " Once more.", 202: passage, 203: clean[5][:300] + ' password = "hunter2hunter2"', 204: "@@@@ #### $$$$ ~~~~ |||| " * 40, 205: None}
    docs = [(i, t, "en", "web", None if t is None else len(t), "extra") for i, t in (clean | special).items()]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint, row string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, clean


def test_pipeline_from_start_to_end(spark, tables):
    folder, clean = tables
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(clean) <= set(found) and not {200, 202, 204} & set(found)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in clean.items():
        ids = np.frombuffer(found[i]["ids"], "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids and len(ids) == found[i]["n_tokens"]
    assert "hunter2hunter2" not in tokenizer.decode(np.frombuffer(found[203]["ids"], "<u4").tolist(), skip_special_tokens=False)


def test_filtering_stages_keep_columns(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    for stage in (corpus_pipeline.drop_poor_texts, corpus_pipeline.drop_benchmark_texts):
        kept = stage(spark, docs, tables[0])
        assert kept.columns == docs.columns and kept.count() < docs.count()
        assert stage(spark, docs.limit(0), tables[0]).count() == 0


def test_rows_that_share_a_key_go_together(spark, tables):
    """A benchmark passage taints all rows of its key; rows without a key stay."""
    passage, clean = " ".join(f"answer{i}" for i in range(40)), "stone river light"
    docs = spark.createDataFrame([(1, passage), (1, clean), (2, clean), (None, passage), (None, clean), (3, None)], "doc_id bigint, text string")
    kept = decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables[0]}/benchmark.parquet"))
    assert sorted(((r["doc_id"] or 0), r["text"]) for r in kept.filter("text is not null").collect()) == [(0, passage), (0, clean), (2, clean)] and kept.count() == 4
