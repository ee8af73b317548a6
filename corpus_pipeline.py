"""From raw documents to packed training sequences, in stages that each write their result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.decontamination import benchmark_overlap
from carestar.llm.line_dedup import drop_shared_lines
from carestar.llm.near_dedup import near_duplicates
from carestar.llm.packing import pack_documents
from carestar.llm.quality import judge_quality, train_label_models
from carestar.session import materialize, new_run_dir


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, written so that it stays; ids can be null or come twice."""
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()), new_run_dir(docs.sparkSession, "numbered"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that fail the text rules, and those that the models find poor or toxic."""
    quality, toxicity = train_label_models(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = _numbered(docs)
    good = judge_quality(rows, quality, toxicity=toxicity, id_col="_row").where("kept").select(F.col("doc_id").alias("_row"))
    return rows.join(good, "_row", "left_semi").select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines that three documents or more share out of all but one."""
    cleaned = drop_shared_lines(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its word shingles: the one with the smallest id."""
    rows = _numbered(docs)
    groups = near_duplicates(rows, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents of which a twentieth or more repeats benchmark items."""
    found = benchmark_overlap(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where("not contaminated").select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of what is left in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents of ``sf_dir``; each reads what the one before has written."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}-{name.replace(' ', '-')}")
    return docs
