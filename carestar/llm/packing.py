"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.text import map_rows
from carestar.session import materialize, new_run_dir

# The split of byte-level BPE vocabularies: contractions, then words, numbers and marks with one space before.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 0


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer in ``path`` (a tokenizers JSON file), on an encoder four times as fast.

    Such files write each byte as a printable character: itself where it is
    printable Latin-1, else one from U+0100 on, in order.
    """
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    markers = {t["content"]: t["id"] for t in file.get("added_tokens", ())}
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in piece): i for piece, i in file["model"]["vocab"].items() if piece not in markers and all(c in byte for c in piece)}
    return tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=markers)


def token_pieces(docs: DataFrame, tokenizer: str, length: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids): each document's tokens and a closing 0, in pieces that fit."""

    def cut(ids: list, texts: list) -> Iterator[tuple]:
        encoder = byte_level_encoder(tokenizer)
        for doc, text in zip(ids, texts):
            tokens = array("I", encoder.encode(text or "", allowed_special="all"))
            tokens.append(END_OF_TEXT)
            start, stop = 0, len(tokens) % length or length
            for piece in range(-(-len(tokens) // length)):
                data = memoryview(tokens)[start:stop]
                yield doc, piece, start, stop - start, zlib.crc32(np.asarray(data, "<u4").tobytes())
                start, stop = stop, stop + length

    source = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return map_rows(source, cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def _exact_fill(free: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``: the combination that can be used most often."""
    if gap == 0:
        return []
    if free[gap]:
        return [gap]

    def pair(total: int) -> list[int] | None:
        if total < 2:
            return None
        half = np.arange(1, total // 2 + 1)
        uses = np.minimum(free[half], free[total - half])
        if total % 2 == 0:
            uses[-1] = free[total // 2] // 2
        best = int(uses.argmax())
        return [int(half[best]), total - int(half[best])] if uses[best] > 0 else None

    if found := pair(gap):
        return found
    for third in np.flatnonzero(free[: gap - 1])[::-1].tolist():
        free[third] -= 1
        found = pair(gap - third)
        free[third] += 1
        if found:
            return [third, *found]
    return None


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, pieces, first sequence, offset, pieces per sequence).

    Pieces of a length are told apart by rank only. From the longest down,
    each length is combined with one, two or three others that fill a sequence
    exactly, as often as their counts allow; what is left goes where the least
    room remains. Each step uses up a length or a set of equal sequences, so
    the plan's size depends on ``capacity`` and not on the number of pieces.
    """
    free = np.zeros(capacity + 1, np.int64)
    for n, count in counts.items():
        free[n] = count
    used = np.zeros(capacity + 1, np.int64)
    plan, sequences = [], 0

    def put(n: int, first: int, times: int, offset: int, each: int = 1) -> None:
        plan.append((n, int(used[n]), times * each, first, offset, each))
        used[n] += times * each
        free[n] -= times * each

    left = []
    for n in range(capacity, 0, -1):
        while free[n]:
            free[n] -= 1
            others = _exact_fill(free, capacity - n)
            free[n] += 1
            if others is None:
                break
            parts = [n, *others]
            times = min(int(free[x]) // parts.count(x) for x in parts)
            offset = 0
            for x in parts:
                put(x, sequences, times, offset)
                offset += x
            sequences += times
        if free[n]:
            left.append((n, int(free[n])))
            free[n] = 0

    rooms: dict[int, list[tuple[int, int]]] = {}  # room -> runs of sequences (first, how many) with that much left
    for n, count in left:
        free[n] = count
        while free[n]:
            room = min((r for r in rooms if r >= n), default=None)
            if room is None:
                each = min(capacity // n, int(free[n]))
                first, many, room = sequences, int(free[n]) // each, capacity
                sequences += many
            else:
                first, many = rooms[room].pop()
                each = min(room // n, int(free[n]))
                fit = min(many, int(free[n]) // each)
                if fit < many:
                    rooms[room].append((first + fit, many - fit))
                if not rooms[room]:
                    del rooms[room]
                many = fit
            put(n, first, many, capacity - room, each)
            if room - n * each:
                rooms.setdefault(room - n * each, []).append((first, many))
    return plan


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Documents are tokenized by the byte-level BPE file ``tokenizer`` (a path
    that all executors can read) and closed by id 0. Longer ones are cut into
    pieces of ``length``, the first taking the rest. Pieces then fill
    sequences of ``length`` without gaps, in as few sequences as the plan
    finds. Only the counts per length, ``length`` numbers at most, reach the
    driver; pieces find their place by their rank among those of their length.

    A null text is empty: one closing id. Null and repeated ids are packed like
    others. Other columns don't matter.
    """
    run = new_run_dir(docs.sparkSession, "packing")
    pieces = materialize(token_pieces(docs, tokenizer, length, id_col, text_col), f"{run}/pieces")
    # Half the documents can have one length: parts keep the ranking of a length out of a single task.
    parts = pieces.count() // 500_000 + 16
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts))
    pieces = pieces.withColumn("part", part)
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    offsets = sizes.select("length", "part", before.alias("before"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(packing_plan(counts, length)), np.int64).reshape(-1, 6)
    keys = plan[:, 0] << 48 | plan[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(lengths, ranks):
        import pandas as pd

        n, rank = lengths.to_numpy(np.int64), ranks.to_numpy(np.int64)
        found = plan[np.searchsorted(keys, n << 48 | rank, side="right") - 1]
        nth = rank - found[:, 1]
        return pd.DataFrame({"sequence_id": found[:, 3] + nth // found[:, 5], "offset": found[:, 4] + nth % found[:, 5] * n})

    local = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    return (
        pieces.withColumn("rank", local)
        .join(offsets, ["length", "part"])
        .withColumn("at", place("length", F.col("rank") + F.col("before") - 1))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
    )
