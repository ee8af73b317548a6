"""Removal of word passages that already occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.text import map_rows
from carestar.session import materialize, new_run_dir

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def run_hashes(h: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hashes, modulo 2^64, of the word runs [start, end): the same for equal runs anywhere."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * _powers(base, len(h))[:-1], dtype=np.uint64)])
    inverse = _powers(pow(base, -1, 1 << 64), len(h))
    return (sums[ends] - sums[starts]) * inverse[starts]


def fragments(h: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first window, one past the last window) of the runs of windows with their anchor at one place.

    A window's anchor is the least hash among its runs of 8 words (all of it,
    if it is shorter), so equal windows have equal anchors in any text. No two
    windows of a run are equal, as each has the anchor at another distance.
    """
    gram = min(8, window)
    n = len(h) - gram + 1
    grams = run_hashes(h, np.arange(n), np.arange(n) + gram, _BASES[0])
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(_BASES[1])
    least = np.lib.stride_tricks.sliding_window_view(grams, window - gram + 1).argmin(axis=1)
    least += np.arange(len(least))
    starts = np.flatnonzero(np.diff(least, prepend=-1))
    return grams[least[starts]], starts, np.append(starts[1:], len(least))


def _repeated_windows(docs: DataFrame, window: int, run: str) -> DataFrame:
    """(doc, start, stop): runs of window starts whose windows also start earlier in the corpus."""

    def cut(ids: list, texts: list) -> Iterator[tuple]:
        for doc, text in zip(ids, texts):
            words = text.split()
            if len(words) >= window:
                h = _word_hashes(words)
                anchors, starts, stops = fragments(h, window)
                whole = run_hashes(h, starts, stops + window - 1, _BASES[1])
                again = np.ones(len(starts), bool)
                again[np.unique(whole, return_index=True)[1]] = False
                # Repeats within a text are settled here; any key does for them, so they don't crowd one anchor.
                anchors = np.where(again, anchors + whole * (starts + 1).astype(np.uint64), anchors)
                columns = (anchors.view(np.int64), whole.view(np.int64), starts, stops, again)
                yield from zip([doc] * len(starts), *(c.tolist() for c in columns))

    def expand(ids: list, texts: list, spans: list) -> Iterator[tuple]:
        for doc, text, held in zip(ids, texts, spans):
            h = _word_hashes(text.split())
            at = np.concatenate([np.arange(s["start"], s["stop"]) for s in held])
            keys = [run_hashes(h, at, at + window, b).view(np.int64).tolist() for b in _BASES]
            yield from zip(*keys, [doc] * len(at), at.tolist())

    cuts = map_rows(docs, cut, "doc bigint, anchor bigint, whole bigint, start int, stop int, again boolean")
    anchor = Window.partitionBy("anchor")
    marked = (
        cuts.withColumn("before", F.lag(F.struct("whole", "doc", "start")).over(anchor.orderBy("whole", "doc", "start")))
        .withColumn("open", F.min("whole").over(anchor) != F.max("whole").over(anchor))
        .withColumn("again", F.col("again") | F.coalesce(F.col("before.whole") == F.col("whole"), F.lit(False)))
        # A row that is there twice is no repeat of itself.
        .where("(again or open) and not before <=> struct(whole, doc, start)")
        .select("doc", "start", "stop", "again")
    )
    marked = materialize(marked, f"{run}/fragments")
    # Fragments that differ can still share windows; only the first of equal ones needs a look.
    spans = marked.where("not again").groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    windows = map_rows(docs.join(spans, "doc"), expand, "k1 bigint, k2 bigint, doc bigint, start int")
    earlier = Window.partitionBy("k1", "k2").orderBy("doc", "start")
    again = windows.withColumn("place", F.rank().over(earlier)).where("place > 1")
    return marked.where("again").select("doc", "start", "stop").union(
        again.select("doc", "start", (F.col("start") + 1).alias("stop"))
    )


def drop_repeated_passages(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without words in passages seen earlier, plus ``n_words`` and ``n_removed``.

    Words are what ASCII white space separates, compared as they are. A word
    goes if a run of ``window`` words that covers it also starts earlier: in a
    document with a smaller id, or further up in the same one. Repeats are
    judged on the input. The words that stay are joined by one space.

    Texts are cut into runs of windows with a common anchor. Equal runs meet
    as one row each, whatever their length; only runs that share an anchor but
    differ are compared window by window, by 128-bit hashes.

    Null texts have no words. Rows without an id lose nothing and don't count
    as earlier. Ids must be unique; whole-row copies are fine. Columns of
    ``docs`` named n_words or n_removed are replaced.
    """
    run = new_run_dir(docs.sparkSession, "passages")
    doc = F.col(id_col).cast("bigint")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    source = docs.select(doc.alias("doc"), text.alias("text")).where("doc is not null")
    removed = (
        _repeated_windows(source, window, run)
        .groupBy(F.col("doc").alias("_doc"))
        .agg(F.collect_set(F.struct("start", "stop")).alias("_spans"))
    )

    @F.pandas_udf("text string, n_words bigint, n_removed bigint")
    def keep(texts, spans):
        import pandas as pd

        out = []
        for t, held in zip(texts, spans):
            words = t.split()
            gone = np.zeros(len(words) + 1, np.int64)
            for s in held if held is not None else ():
                gone[s["start"]] += 1
                gone[s["stop"] + window - 1] -= 1
            left = np.flatnonzero(np.cumsum(gone)[:-1] == 0) if held is not None else range(len(words))
            kept = b" ".join(words if len(left) == len(words) else [words[i] for i in left])
            out.append((kept.decode(), len(words), len(words) - len(left)))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    return (
        docs.join(removed, doc == F.col("_doc"), "left")
        .withColumn("_kept", keep(text, F.col("_spans")))
        .withColumns({"n_words": F.col("_kept.n_words"), "n_removed": F.col("_kept.n_removed"), text_col: F.col("_kept.text")})
        .drop("_doc", "_spans", "_kept")
    )
