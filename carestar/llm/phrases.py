"""Phrases whose words meet far more often than chance, by sorting suffixes of the texts.

Each word starts a suffix, of which the first ``LONGEST`` words matter. Suffixes
are dealt by range, so those that start alike lie together however many there
are. Each group is split by a three-way quicksort over words: the part equal to
the pivot is a phrase, its size the phrase's count, and parts too small to hold
a frequent phrase are dropped. A phrase that crosses the border of two groups
is counted in both, and the counts are added up.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.text import map_rows
from carestar.session import materialize, new_run_dir

LONGEST = 5
GROUP_BYTES = 12 << 20
MOST_GROUPS = 100_000
HELD_SUFFIXES = 100_000
SAMPLED_SUFFIXES = 200_000
STOPS = ".,;:!?\n\v\f\r"
_FOLD = bytes.maketrans((string.ascii_uppercase + STOPS).encode(), string.ascii_lowercase.encode() + b"." * len(STOPS))
_GAP = [b"."] * (LONGEST - 1)


def suffixes(text: bytes) -> Iterator[bytes]:
    """For each word, it and the next four, joined by spaces; a full stop stands for each word beyond the piece's end."""
    words = text.translate(_FOLD).replace(b".", b" . . . . ").split() + _GAP
    return (b" ".join(s) for s in zip(*(words[i:] for i in range(LONGEST))) if s[0] != b".")


def _borders(source: DataFrame, size: int) -> dict[str, list[bytes]]:
    """For each language, the suffixes at which to cut its range into groups, from a sample of the texts' suffixes.

    They only even out the groups; counts don't depend on them.
    """
    groups = min(MOST_GROUPS, LONGEST * size // GROUP_BYTES)
    if groups < 2:
        return {}

    def thin(langs: list, texts: list) -> Iterator[tuple]:
        for lang, text in zip(langs, texts):
            yield from ((lang, s) for i, s in enumerate(suffixes(text)) if i % 16 == 0)

    sample = source.sample(min(1.0, 16 * 6 * SAMPLED_SUFFIXES / size), seed=1)
    found = defaultdict(list)
    for lang, suffix in map_rows(sample, thin, "lang string, suffix binary").limit(2 * SAMPLED_SUFFIXES).collect():
        found[lang].append(bytes(suffix))
    step = max(1, sum(map(len, found.values())) // groups)
    return {lang: sorted(set(sorted(some)[step::step])) for lang, some in found.items()}


def _deal(borders: dict[str, list[bytes]]):
    """Texts to the suffixes of each group: their words, all joined by spaces, and how often each occurs."""

    def blocks(lang: str, counts: Counter) -> Iterator[tuple]:
        each, times = np.array(list(counts), object), np.fromiter(counts.values(), np.int64, len(counts))
        group = np.fromiter(map(bisect_right, repeat(borders.get(lang, [])), counts), np.int64, len(counts))
        order = np.argsort(group, kind="stable")
        starts = np.flatnonzero(np.diff(group[order], prepend=-1))
        for rows in np.split(order, starts[1:]) if len(order) else ():
            yield lang, int(group[rows[0]]), b" ".join(each[rows]), times[rows].tobytes()
        counts.clear()

    def run(langs: list, texts: list) -> Iterator[tuple]:
        found: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(langs, texts):
            ahead = suffixes(text)
            while some := list(islice(ahead, HELD_SUFFIXES)):  # a text can be longer than what is held
                found[lang].update(some)
                if len(found[lang]) >= HELD_SUFFIXES:
                    yield from blocks(lang, found[lang])
        for lang, counts in found.items():
            yield from blocks(lang, counts)

    return run


def frequent_prefixes(words: np.ndarray, weights: np.ndarray, minimum: int, stop: int) -> Iterator[tuple[int, int, int]]:
    """(row, length, count) of each sequence of leading words with a count of ``minimum`` or more.

    ``words`` has a row of word numbers for each suffix, ``weights`` how often
    it occurs; ``stop`` is the number that ends a piece. ``row`` is any row that starts so.
    """
    open_ = [(np.arange(len(words)), 0)]
    while open_:
        rows, depth = open_.pop()
        if depth == words.shape[1] or weights[rows].sum() < minimum:
            continue
        column = words[rows, depth]
        pivot = column[len(rows) // 2]
        equal = rows[column == pivot]
        count = int(weights[equal].sum())
        if pivot != stop and count >= minimum:
            yield int(equal[0]), depth + 1, count
            open_.append((equal, depth + 1))
        open_ += [(rows[column < pivot], depth), (rows[column > pivot], depth)]


def _phrase_counts(minimum: int, borders: dict[str, list[bytes]]):
    """Counts of a group's phrases: the frequent ones, all that its borders start with, and of all words ('')."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lang, group = (k.as_py() for k in key)
        weights = np.frombuffer(b"".join(table["times"].to_pylist()), np.int64)
        coded = pc.split_pattern(table["suffixes"].cast(pa.string()), " ").combine_chunks().flatten().dictionary_encode()
        words = coded.indices.to_numpy().reshape(-1, LONGEST)
        number = lambda word: pc.index(coded.dictionary, word).as_py()
        phrase = lambda codes: " ".join(coded.dictionary[int(c)].as_py() for c in codes)
        counts = {phrase(words[row, :size]): n for row, size, n in frequent_prefixes(words, weights, minimum, number("."))}
        cuts = borders.get(lang, [])
        for border in cuts[max(group - 1, 0) : group + 1]:
            start, same = border.decode().split(" "), np.ones(len(words), bool)
            for depth, word in enumerate(start):
                if word == ".":
                    break
                same &= words[:, depth] == number(word)
                counts[" ".join(start[: depth + 1])] = int(weights[same].sum())
        out = [(lang, "", 0, int(weights.sum())), *((lang, p, p.count(" ") + 1, n) for p, n in counts.items())]
        types = {"lang": pa.string(), "phrase": pa.string(), "size": pa.int32(), "n": pa.int64()}
        return pa.table({k: pa.array(c, t) for (k, t), c in zip(types.items(), zip(*out))})

    return run


def count_phrases(docs: DataFrame, minimum: int = 100, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """lang, phrase, size, n: each phrase of up to five words that occurs ``minimum`` times or more in a language.

    The row with size 0 counts all words of the language. Texts are
    lower-cased (A-Z) and phrases don't cross ``STOPS``. A null text has no
    words; a null language is ``und``.
    """
    source = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    borders = _borders(source, size)
    return (
        map_rows(source, _deal(borders), "lang string, part bigint, suffixes binary, times binary")
        .groupBy("lang", "part")
        .applyInArrow(_phrase_counts(minimum, borders), "lang string, phrase string, size int, n bigint")
        .groupBy("lang", "phrase", "size")
        .agg(F.sum("n").alias("n"))
        .where((F.col("n") >= minimum) | (F.col("size") == 0))
    )


def collocations(
    docs: DataFrame, minimum: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Each language's ``top`` phrases of two to five words by how far their count exceeds chance.

    Returns lang, rank, phrase, a, l, r, n, score. A phrase with count ``a`` is
    cut in two parts with counts ``l`` and ``r``; with ``n`` words in all, the
    score is ``1000 a n / (l r)``, rounded down, at the cut where it is lowest
    (then the earliest). A phrase that occurs only within one longer phrase is
    left out. Ties in score go by ``a``, then by phrase. Languages without a
    phrase that occurs ``minimum`` times have no row. See ``count_phrases`` for
    what a phrase is.
    """
    counts = materialize(count_phrases(docs, minimum, text_col, lang_col), new_run_dir(docs.sparkSession, "phrases"))
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    count_of = lambda key, name: counts.where("size > 0").select("lang", F.col("phrase").alias(key), F.col("n").alias(name))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cut = (
        phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .select("lang", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
        .join(count_of("first", "l"), ["lang", "first"])
        .join(count_of("rest", "r"), ["lang", "rest"])
        .join(counts.where("size = 0").select("lang", "n"), "lang")
        .withColumns({"above": exact("a") * F.lit(1000) * exact("n"), "below": exact("l") * exact("r")})
        .withColumn("score", F.expr("above div below"))
    )
    lowest = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # Anything between a phrase and a longer one with the same count has that count too, so one word more is enough to look at.
    inner = F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1)))
    within = phrases.where("size > 2").select("lang", inner.alias("phrase"), F.col("n").alias("a")).distinct()
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        lowest.join(within, ["lang", "phrase", "a"], "left_anti")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
