"""Removal of lines that many documents share, such as menus and licence notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.text import fold_ascii

_SPACE = " \t\n\x0b\x0c\r"


def _without(lines: Column, dropped: Column) -> Column:
    """The lines whose positions (from 0, sorted) aren't in ``dropped``, as the runs between those positions."""
    start = lambda i: F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
    runs = F.transform(
        F.concat(dropped, F.array(F.size(lines))), lambda end, i: F.slice(lines, start(i) + 1, end - start(i))
    )
    return F.flatten(runs)


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the lines found in ``min_docs`` documents or more, plus ``n_lines`` and ``n_dropped``.

    Lines are compared without ASCII white space at their ends and with A-Z
    lower-cased; those shorter than ``min_chars`` then always stay. A shared
    line stays in the document with the largest id that holds it, and goes
    everywhere else, repeats included. ``n_lines`` counts before dropping.

    A null text is an empty one: one empty line. Rows without an id neither
    count as documents nor lose lines; rows that share an id count as one
    document. Columns of ``docs`` named n_lines or n_dropped are replaced.
    """
    doc, text = F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = docs.where(doc.isNotNull()).select(
        doc.alias("_doc"), F.xxhash64(text).alias("_version"), F.posexplode(F.split(text, "\n", -1)).alias("_at", "line")
    )
    key = fold_ascii(F.trim("line", F.lit(_SPACE)))
    # Two seeds make a 128-bit key: even among 10^12 lines two different ones don't meet.
    keyed = (
        lines.where(F.length("line") >= min_chars)
        .withColumn("line", key)
        .where(F.length("line") >= min_chars)
        .select("_doc", "_version", "_at", F.xxhash64(F.lit(1), "line").alias("k1"), F.xxhash64(F.lit(2), "line").alias("k2"))
    )
    shared = (
        keyed.groupBy("k1", "k2", "_doc")
        .agg(F.lit(1).alias("one"))
        .groupBy("k1", "k2")
        .agg(F.count("one").alias("holders"), F.max("_doc").alias("keeper"))
        .where(F.col("holders") >= min_docs)
    )
    dropped = (
        keyed.join(shared, ["k1", "k2"])
        .where("_doc < keeper")
        .groupBy("_doc", "_version")
        .agg(F.sort_array(F.collect_set("_at")).alias("_dropped"))
    )
    split = F.split(text, "\n", -1)
    return (
        docs.join(dropped, (doc == F.col("_doc")) & (F.xxhash64(text) == F.col("_version")), "left")
        .withColumns(
            {
                "n_lines": F.size(split).cast("bigint"),
                "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("bigint"),
                text_col: F.when(F.col("_dropped").isNull(), text).otherwise(
                    F.array_join(_without(split, F.col("_dropped")), "\n")
                ),
            }
        )
        .drop("_doc", "_version", "_dropped")
    )
