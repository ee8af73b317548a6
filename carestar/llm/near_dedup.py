"""Near-duplicate documents by sketched word shingles, with every link confirmed on the full texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.components import connected_components
from carestar.llm.text import map_rows
from carestar.session import materialize, new_run_dir

COORDINATES = 128
MAX_MISS = 1e-6
LEADERS, LATER_LEADERS = 2, 256
PARITY_BITS = 1024
_MEMBER = ("band", "doc", "n_shingles", "n_common", "bands", "parity")
_GOLDEN = 0x9E3779B97F4A7C15
_BITS = (1 << 64) - 1


def _mixed(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finisher: every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words; a shorter text is one shingle."""
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = (total + h[i : i + n]) * np.uint64(0xD6E8FEB86659FD93 + 2 * i)
    return np.unique(_mixed(total))


def similarity_sketch(hashes: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """A fast similarity sketch: two sets agree in each coordinate with their Jaccard similarity as chance.

    In round r each element is thrown into one of ``size`` bins; an empty bin
    takes the smallest value thrown into it. Large sets fill all bins in one
    or two rounds. After ``size`` rounds, round size + b throws everything
    into bin b, so that even a set of one element fills every coordinate.
    """
    out = np.zeros(size, np.uint64)
    empty = np.ones(size, bool)
    for r in range(2 * size):
        # Rounds differ by the added constant, so equal values mean equal element and round.
        thrown = _mixed(hashes + np.uint64((r + 1) * _GOLDEN & _BITS))
        if r < size:
            thrown.sort()
            bins = ((thrown >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.diff(bins, prepend=-1))
            first = first[empty[bins[first]]]
            out[bins[first]] = thrown[first]
            empty[bins[first]] = False
        elif empty[r - size]:
            out[r - size] = thrown.min()
            empty[r - size] = False
        if not empty.any():
            break
    return out


def band_rows(percent: int) -> int:
    """Most coordinates a band can have while a pair at the threshold shares no band with a chance under MAX_MISS."""
    return max(
        (r for r in range(1, COORDINATES + 1) if (1 - (percent / 100) ** r) ** (COORDINATES // r) < MAX_MISS),
        default=1,
    )


def _sketches(docs: DataFrame, percent: int, size: int) -> DataFrame:
    rows = band_rows(percent)
    bands = COORDINATES // rows

    def sketch(ids: list, texts: list) -> Iterator[tuple]:
        weights = _mixed(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        salt = _mixed(np.arange(bands, dtype=np.uint64))
        for doc, text in zip(ids, texts):
            words = (text or b"").lower().split()  # bytes: only A-Z and ASCII white space count
            hashes = shingle_hashes(words, size)
            if not len(hashes):
                yield doc, 0, b"", []
                continue
            parts = similarity_sketch(hashes)[: bands * rows].reshape(bands, rows)
            keys = _mixed((parts * weights).sum(axis=1, dtype=np.uint64) + salt)
            yield doc, len(hashes), hashlib.blake2b(b" ".join(words), digest_size=16).digest(), keys.view(np.int64).tolist()

    return map_rows(docs, sketch, "doc bigint, n_shingles bigint, digest binary, bands array<bigint>")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def shingles(text: bytes) -> set:
        words = text.lower().split()
        return set(zip(*(words[i:] for i in range(size)))) if len(words) >= size else {tuple(words)}

    def similar(a: list, b: list, text_a: list, text_b: list) -> Iterator[tuple]:
        held, right = None, set()
        for x, y, s, t in zip(a, b, text_a, text_b):
            if t != held:  # rows come sorted by b, so its set is mostly at hand
                held, right = t, shingles(t)
            left = shingles(s)
            common = len(left & right)
            if 100 * common >= percent * (len(left) + len(right) - common):
                yield x, y

    return map_rows(both.select("a", "b", "text_a", "text_b"), similar, "a bigint, b bigint")


def _rare_shingles(texts: DataFrame, percent: int, size: int) -> DataFrame:
    """(band, doc, n_shingles, n_common, bands, parity): so many of each text's rarest shingles that similar texts share one.

    Of n shingles, similar texts share at least n * percent / 100; so they
    meet among the others plus one, in any order that is the same for all.
    With the rarest first, large groups meet in few of them. Shingles of a
    single text can't link it and are left out; ``n_common`` counts the others. ``bands`` holds all of a text's bands.
    ``parity`` has a bit per bucket of shingles, set if their number is odd:
    two sets differ in at least as many shingles as their parities do in bits.
    """

    def explode(docs: list, held: list) -> Iterator[tuple]:
        for doc, text in zip(docs, held):
            hashes = shingle_hashes(text.lower().split(), size).view(np.int64).tolist()
            for h in hashes:
                yield h, doc, len(hashes)

    def parities(docs: list, held: list) -> Iterator[tuple]:
        for doc, text in zip(docs, held):
            buckets = shingle_hashes(text.lower().split(), size) >> np.uint64(64 - PARITY_BITS.bit_length() + 1)
            odd = np.bincount(buckets.astype(np.int64), minlength=PARITY_BITS).astype(np.uint8) & 1
            yield doc, np.packbits(odd).view(np.int64).tolist()

    rows = map_rows(texts, explode, "band bigint, doc bigint, n_shingles bigint").distinct()
    known = rows.groupBy("band").agg(F.count(F.lit(1)).alias("holders"))
    text = Window.partitionBy("doc")
    rare = (
        rows.join(known, "band")
        .withColumn("place", F.row_number().over(text.orderBy("holders", "band")))
        .withColumn("n_common", F.count(F.when(F.col("holders") > 1, 1)).over(text))
        .where(f"place <= n_shingles - ceil(n_shingles * {percent} / 100) + 1 and holders > 1")
    )
    shortest = rare.groupBy("band").agg(F.min("n_shingles").alias("least"))
    return (
        rare.join(shortest, "band")
        .where(f"n_common * {100 + percent} >= {percent} * (n_shingles + least)")
        .withColumn("bands", F.collect_list("band").over(text))
        .join(map_rows(texts, parities, "doc bigint, parity array<bigint>").dropDuplicates(["doc"]), "doc")
        .select(*_MEMBER)
    )


def _open_rows(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of bands in which more than one component meets, with the band's size and its largest component."""
    now = rows.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select(
        *_MEMBER, F.coalesce("component", "doc").alias("component")
    )
    met = (
        now.groupBy("band", "component")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("band")
        .agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main"))
        .where("n > main.n")
        .select("band", "n", F.col("main.component").alias("main"))
    )
    return now.join(met, "band")


def near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest linked doc_id) and kept.

    Two documents are linked if the Jaccard similarity of their sets of word
    shingles is at least ``percent`` / 100. A-Z are lower-cased; ASCII white
    space separates words; a text shorter than a shingle is one shingle.

    Equal texts are merged first. The rest meet in bands of their sketches;
    a link is missed with a chance under ``MAX_MISS``. A band's members are
    compared with its ``LEADERS`` best connected ones, which settles small
    bands and joins most of a large group at a cost in proportion to its size.
    What isn't settled then meets again in its rarest shingles, an exact
    filter, where those outside a group's main component are compared with
    all others, until no two components are left that could be linked.

    Texts that are null or without words have no shingles and link with
    nothing. Rows without an id get a null component and are kept. Rows that
    share an id count as one document. Other columns don't matter.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "near-duplicates")
    source = docs.select(
        F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).cast("string").cast("binary").alias("text")
    )
    sketches = materialize(_sketches(source, percent, shingle_words), f"{run}/sketches")
    originals = (
        sketches.where("n_shingles > 0 and doc is not null")
        .groupBy("digest")
        .agg(F.min(F.struct("doc", "n_shingles", "bands")).alias("o"))
    )
    banded = originals.select("o.doc", "o.n_shingles", F.explode("o.bands").alias("band"))
    met = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    every = {"n_common": F.col("n_shingles"), "bands": F.array("band"), "parity": F.array().cast("array<bigint>")}
    rows = materialize(banded.join(met, "band").withColumns(every), f"{run}/met")
    texts = materialize(source.join(rows.select("doc").distinct(), "doc", "left_semi"), f"{run}/texts")

    links = spark.createDataFrame([], "a bigint, b bigint")
    groups = spark.createDataFrame([], "node bigint, component bigint")
    step = 0
    while True:
        step += 1
        live = materialize(_open_rows(rows, groups), f"{run}/live-{step}")
        if step == 2 and not live.isEmpty():
            left = texts.join(live.select("doc").distinct(), "doc", "left_semi")
            rare = materialize(_rare_shingles(left, percent, shingle_words), f"{run}/rare")
            live = materialize(_open_rows(rare, groups), f"{run}/live-rare")
        if live.isEmpty():
            break
        ties = live.groupBy("doc").agg(F.sum("n").alias("ties"))
        if step == 1:
            best, most = [F.desc("ties"), "doc"], LEADERS
        else:  # of two open components, one at least lies outside the band's main one
            best, most = [F.col("n_shingles") - F.col("n_common"), "doc"], LATER_LEADERS
        leaders = (
            live.where(F.lit(step == 1) | (F.col("component") != F.col("main")))
            .join(ties, "doc")
            .withColumn("place", F.row_number().over(Window.partitionBy("band").orderBy(*best)))
            .where(F.col("place") <= most)
            .select("band", F.struct(*_MEMBER[1:], "component").alias("leader"))
        )
        first_met = F.array_min(F.array_intersect("bands", "leader.bands")) == F.col("band")
        differing = F.aggregate(
            F.zip_with("parity", "leader.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x
        )
        total = F.col("n_shingles") + F.col("leader.n_shingles")
        near = (
            live.join(leaders, "band")
            .where("doc != leader.doc and component != leader.component")
            .where(first_met if step > 1 else F.lit(True))
            .where(F.least("n_common", "leader.n_common") * (100 + percent) >= total * percent)
            .where(differing * (100 + percent) <= total * (100 - percent))
            .select(F.greatest("doc", "leader.doc").alias("a"), F.least("doc", "leader.doc").alias("b"))
            .distinct()
        )
        found = materialize(_confirmed(near, texts, percent, shingle_words), f"{run}/links-{step}")
        links = links.union(found)
        groups = connected_components(links)
        # These have met everyone in their band.
        led = leaders.select("band", F.col("leader.doc").alias("doc"))
        rows = live.join(led, ["band", "doc"], "left_anti").select(*_MEMBER)

    merged = originals.select("digest", F.col("o.doc").alias("original")).join(
        groups.withColumnRenamed("node", "original"), "original", "left"
    )
    component = F.when(F.col("n_shingles") == 0, F.col("doc")).otherwise(F.coalesce("component", "original"))
    return (
        sketches.join(merged, "digest", "left")
        .select(F.col("doc").alias("doc_id"), "n_shingles", F.when(F.col("doc").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
