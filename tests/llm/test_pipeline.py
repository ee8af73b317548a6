"""The corpus pipeline from documents to packed sequences, and each stage's decisions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Invented documents: clean ones, copies, a benchmark passage, a shared line, junk, and rows without an id."""
    rng = np.random.default_rng(5)
    syllables = ["ka", "ro", "mi", "tes", "lu", "van", "dor", "pe"]
    words = lambda n: " ".join("".join(rng.choice(syllables, 3)) for _ in range(n))
    rows = [(i, words(80)) for i in range(40)]
    passage = words(30)
    rows += [
        (100, rows[3][1]),  # a copy
        (5, rows[5][1]),  # a row that comes twice
        (101, words(60) + " " + passage),
        (102, "a b c"),  # too short
        (103, None),
        (None, words(80)),
        (None, words(80)),
    ]
    notice = "all rights are reserved by the owner of this page"
    rows += [(200 + i, f"{words(70)}\n{notice}") for i in range(4)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("n_chars", F.length("text").cast("bigint"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_clean_documents_and_drop_the_others(spark, corpus):
    docs = source = spark.read.parquet(f"{corpus}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus).cache()
        assert docs.columns == source.columns
        left[name] = sorted((-1 if r.doc_id is None else r.doc_id) for r in docs.select("doc_id").collect())
    clean = [-1, -1, *range(40), 200, 201, 202, 203]
    assert left["quality rules"] == left["line dedup"] == sorted([*clean, 5, 100, 101])
    assert left["near dedup"] == sorted([*clean, 101])
    assert left["decontamination"] == clean
    assert [r.doc_id for r in docs.where("text LIKE '%rights are reserved%'").collect()] == [203]


def test_the_packed_corpus_holds_every_document_left(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    rows = packed.orderBy("sequence_id", "offset").collect()
    assert sorted(r.doc_id for r in rows if r.doc_id is not None) == [*range(40), 200, 201, 202, 203]
    assert sum(r.doc_id is None for r in rows) == 2
    filled = {}
    for r in rows:
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
