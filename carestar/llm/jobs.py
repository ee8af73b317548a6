"""Runnable jobs over a data folder: ``job(spark, data_folder) -> DataFrame``."""

from __future__ import annotations

import os

import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.decontamination import benchmark_overlap
from carestar.llm.html_extraction import extract_main_text
from carestar.llm.line_dedup import drop_shared_lines
from carestar.llm.near_dedup import near_duplicates
from carestar.llm.neighbours import nearest_neighbours
from carestar.llm.packing import pack_documents
from carestar.llm.phrases import collocations
from carestar.llm.quality import judge_quality, train_label_models
from carestar.llm.substring_dedup import drop_repeated_passages
from carestar.llm.token_counts import count_tokens, zipf_scores
from carestar.llm.url_filters import judge_urls
from carestar.llm.warc import read_archives, write_archives
from carestar.session import new_run_dir

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, and which one of each to keep."""
    return near_duplicates(_table(spark, folder, "documents"), percent=85)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host, path, deciding rule and verdict."""
    judged = judge_urls(_table(spark, folder, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        "contaminated",
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses, and the digest of the text that is left."""
    kept = drop_shared_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of each document, to budget a training run."""
    model = sentencepiece.SentencePieceProcessor(model_file=_tokenizer("piece_bpe_32k.model"))
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return count_tokens(_table(spark, folder, "documents"), zipf_scores([model.id_to_piece(i) for i in ids]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    return extract_main_text(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether it is good enough to keep."""
    docs = _table(spark, folder, "documents")
    quality, toxicity = train_label_models(docs, _table(spark, folder, "labels"))
    return judge_quality(docs, quality, toxicity=toxicity)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and lists the records as read back."""
    target = new_run_dir(spark, "archives")
    write_archives(_table(spark, folder, "pages"), target)
    return read_archives(spark, target).drop("url", "payload")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier documents, and the digest of what is left."""
    kept = drop_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, to sample how well the embeddings group texts."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("id") % 50 == 0)


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of each language that are more than their words, to find boilerplate and terms."""
    return collocations(_table(spark, folder, "documents"))
