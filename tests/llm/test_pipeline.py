"""The corpus pipeline, stage by stage, on documents made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tests.llm.texts import odd_texts, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label int, node string"


def corpus(spark, path, texts):
    rows = [(i, t, "aa" if i % 5 else None, None, None if t is None else len(t), 9, "x")
            for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int("idiot" in (t or ""))) for i, t in enumerate(texts) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return docs


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    rng = random.Random(14)
    clean = [prose(rng, 80) for _ in range(40)]
    copies = [clean[0]] * 3
    toxic = [f"{prose(rng, 10)} you idiot {prose(rng, 10)}" for _ in range(30)]
    texts = [*clean, *copies, *toxic, *odd_texts(rng)]
    docs = corpus(spark, str(tmp_path), texts)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path)).checkpoint()
        kept[name] = {r.doc_id for r in result.select("doc_id").collect()}
        assert set(range(len(clean))) <= kept[name], name
        if name != "packing":
            assert result.schema.names == docs.schema.names and result.dtypes == docs.dtypes
            docs = result
    assert not kept["toxicity"] & set(range(43, 73))
    # Null, empty and blank texts, and those whose words the labelled language doesn't have.
    assert kept["toxicity"] - kept["language identification"] == {73, 74, 75, 76, 77, 78, 80, 83, 84}
    assert not kept["SimHash near-duplicates"] & {40, 41, 42}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == result.count()


def test_empty_tables_pass_through(spark, tmp_path):
    corpus(spark, str(tmp_path), [None, None])
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        assert not result.collect()


def test_one_row_of_each_repeated_id_stays(spark):
    rng = random.Random(16)
    texts = [prose(rng, 40) for _ in range(4)]
    rows = [(i, t, "aa", None, 1, 0, None) for i, t in zip((0, 0, 1, 2, None, None), [texts[0], *texts[:2], texts[1], *texts[2:]])]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    # Document 2 is a copy of document 1; rows without an id stay.
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [0, 1, None, None]
