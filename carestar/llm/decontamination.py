"""Finding benchmark passages in training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.text import fold_ascii, let
from carestar.session import materialize, new_run_dir

WINDOW_WORDS = 13
BROADCAST_WINDOWS = 1_000_000
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased; none for null."""
    return F.array_remove(F.split(fold_ascii(F.coalesce(text.cast("string"), F.lit(""))), _SEPARATORS, -1), "")


def _windows(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Distinct windows of the benchmark: hash, length in words, text and the items that hold it."""
    words = normal_words(F.col(text_col))
    length = lambda w: F.least(F.size(w), F.lit(WINDOW_WORDS))
    each = let(
        words,
        lambda w: F.when(
            F.size(w) > 0,
            F.transform(
                F.sequence(F.lit(1), F.size(w) - length(w) + 1), lambda i: F.slice(w, i, length(w))
            ),
        ),
    )
    return (
        benchmark.select(F.col(item_col).cast("string").alias("item"), F.explode(each).alias("w"))
        .groupBy("w")
        .agg(F.collect_set("item").alias("items"))
        .select(F.xxhash64("w").alias("hash"), F.size("w").alias("length"), F.array_join("w", " ").alias("window"), "items")
    )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` plus ``n_words``, ``n_hit``, ``items``, ``hit_spans`` and ``contaminated``.

    A window is 13 consecutive words of a benchmark item, or all words of a
    shorter one. Words of a document inside any occurrence of a window are
    hit; ``hit_spans`` lists the occurrences as (first word, words), ``items``
    the ids of the items with occurring windows, as sorted strings. A document
    is contaminated if at least a twentieth of its words is hit.

    The hashes of all document windows are matched with those of the
    benchmark; each match is then compared word by word. The benchmark's
    windows are broadcast up to ``BROADCAST_WINDOWS`` of them (16 bytes each)
    and joined by shuffle beyond.

    Null texts have no words. Rows without an id are never contaminated. An
    empty benchmark hits nothing. Columns of ``docs`` with the new names are
    replaced.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "benchmark-windows")
    windows = materialize(_windows(benchmark, item_col, item_text_col), f"{run}/windows")
    # At most WINDOW_WORDS lengths exist.
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    hashes = windows.select("hash", "length").distinct()
    if windows.count() <= BROADCAST_WINDOWS:
        hashes = F.broadcast(hashes)

    doc, words = F.col(id_col), normal_words(F.col(text_col))
    version = F.xxhash64(F.col(text_col).cast("string"))
    starts = lambda w, n: F.when(F.size(w) >= n, F.sequence(F.lit(1), F.size(w) - n + 1)).otherwise(F.array().cast("array<int>"))
    found = None
    for n in lengths:
        scanned = docs.where(doc.isNotNull()).select(
            doc.alias("_doc"),
            version.alias("_version"),
            F.posexplode(let(words, lambda w: F.transform(starts(w, n), lambda i: F.xxhash64(F.slice(w, i, n))))).alias("at", "hash"),
        )
        matches = scanned.join(hashes.where(F.col("length") == n), "hash")
        found = matches if found is None else found.union(matches)
    if found is None:
        found = docs.select(doc.alias("_doc"), version.alias("_version"), F.lit(0).alias("at"), F.lit(0).cast("bigint").alias("hash"), F.lit(0).alias("length")).where("false")
    hits = (
        found.groupBy("_doc", "_version", "hash", "length")
        .agg(F.collect_set("at").alias("ats"))
        .join(windows, ["hash", "length"])
        .groupBy("_doc", "_version")
        .agg(F.collect_list(F.struct("window", "length", "ats", "items")).alias("_hits"))
    )

    same = lambda w, h: F.filter(h.ats, lambda i: F.array_join(F.slice(w, i + 1, h.length), " ") == h.window)
    checked = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.filter(
                F.transform(
                    F.coalesce(F.col("_hits"), F.array().cast(hits.schema["_hits"].dataType)),
                    lambda h: F.struct(same(w, h).alias("ats"), h.length.alias("length"), h["items"].alias("items")),
                ),
                lambda h: F.size(h.ats) > 0,
            ).alias("found"),
        ),
    )
    spans = F.array_sort(
        F.array_distinct(
            F.flatten(
                F.transform("_checked.found", lambda h: F.transform(h.ats, lambda i: F.struct(i.alias("start"), h.length.alias("words"))))
            )
        )
    )
    end = lambda s: s.start + s.words
    covered = F.aggregate(
        "hit_spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc.end, end(s)).alias("end"),
            (acc.n + F.greatest(F.lit(0), end(s) - F.greatest(acc.end, s.start))).alias("n"),
        ),
        lambda acc: acc.n,
    )
    return (
        docs.join(hits, (doc == F.col("_doc")) & version.eqNullSafe(F.col("_version")), "left")
        .withColumn("_checked", checked)
        .withColumn("n_words", F.col("_checked.n_words"))
        .withColumn("items", F.array_sort(F.array_distinct(F.flatten("_checked.found.items"))))
        .withColumn("hit_spans", spans)
        .withColumn("n_hit", covered)
        .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
        .drop("_doc", "_version", "_hits", "_checked")
    )
