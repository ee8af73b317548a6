"""Repairs the order of turns in conversations at the least cost.

A sound conversation is ``system``, which may be missing, then ``user`` and
``assistant`` by turns, ending with ``assistant``; or it is empty. Each turn is
kept (K), given the role ``user`` or ``assistant`` (R), or deleted (D); turns
without text may be inserted (I). Which edits are cheapest depends only on the
sequence of roles and faults. These sequences are compressed by Re-Pair: the
commonest pair of neighbours becomes a new symbol, again and again. For every
symbol one matrix holds the cheapest edits between two states, so
conversations that have a symbol in common share its work.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.text import map_rows
from carestar.session import materialize, new_run_dir

COST = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3
#: Which state follows on a role's initial. States: 0 nothing yet, 1 system, 2 user, 3 assistant.
_NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: A turn that must go, then role initials (o for any other) of whole turns, then of truncated ones.
SYMBOLS = "xsuaoSUAO"

Edits = str | tuple  # a rope: text, or two ropes in a row
Matrix = list[dict[int, tuple[int, Edits]]]


def flat(edits: Edits) -> str:
    parts, open_ = [], [edits]
    while open_:
        part = open_.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            open_ += reversed(part)
    return "".join(parts)


def _cheaper(new: tuple[int, Edits], old: tuple[int, Edits] | None) -> bool:
    """Whether ``new`` costs less, or as much with edits that come first in ASCII order."""
    return old is None or new[0] < old[0] or (new[0] == old[0] and flat(new[1]) < flat(old[1]))


def chain(first: Matrix, then: Matrix) -> Matrix:
    """The cheapest edits through both parts, for each pair of states."""
    out: Matrix = [{} for _ in first]
    for start, row in enumerate(first):
        for middle, (cost, edits) in row.items():
            for end, (more, rest) in then[middle].items():
                path = cost + more, (edits, rest) if edits and rest else edits or rest
                if _cheaper(path, out[start].get(end)):
                    out[start][end] = path
    return out


def _inserts() -> Matrix:
    """Any number of inserted turns; more than two never help."""
    none: Matrix = [{s: (0, "")} for s in range(4)]
    one: Matrix = [{s: (0, "")} | {_NEXT[r][s]: (COST["I"], "I") for r in "ua" if s in _NEXT[r]} for s in range(4)]
    return chain(chain(none, one), one)


INSERTS = _inserts()


def symbol_matrix(symbol: str) -> Matrix:
    """The ways to treat one turn, with inserts before it."""
    edits: Matrix = [{s: (COST["D"], "D")} for s in range(4)]
    if symbol != "x":
        extra = TRUNCATED_COST * symbol.isupper()
        ways = [("R", "u"), ("R", "a"), ("K", symbol.lower())]
        for edit, role in ways:
            for state, end in _NEXT.get(role, {}).items():
                path = COST[edit] + extra, edit
                if _cheaper(path, edits[state].get(end)):
                    edits[state][end] = path
    return chain(INSERTS, edits)


def grammar(sequences: list[str]) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """Re-Pair: the sequences in symbol numbers, and the pair that each number from ``len(SYMBOLS)`` on stands for.

    It stops when no pair makes up a thousandth of what is left, or none occurs twice.
    """
    text = "\n".join(sequences)
    numbers = np.array([SYMBOLS.find(c) for c in text], np.int64)  # -1 between sequences
    rules: list[tuple[int, int]] = []
    while len(numbers) > 1:
        left, right = numbers[:-1], numbers[1:]
        inside = np.flatnonzero((left >= 0) & (right >= 0))
        pairs, counts = np.unique(left[inside] << 32 | right[inside], return_counts=True)
        if not len(pairs) or counts.max() < max(2, len(numbers) / 1000):
            break
        pair = int(pairs[counts.argmax()])
        at = inside[left[inside] << 32 | right[inside] == pair]
        # Of overlapping places, as in aaa, every second one counts.
        runs = at - np.arange(len(at))
        at = at[(at - at[np.searchsorted(runs, runs)]) % 2 == 0]
        numbers[at] = len(SYMBOLS) + len(rules)
        numbers = np.delete(numbers, at + 1)
        rules.append((pair >> 32, pair & 0xFFFFFFFF))
    return [part[part >= 0] for part in np.split(numbers, np.flatnonzero(numbers < 0))], rules


def cheapest_edits(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and edits that make each sequence of ``SYMBOLS`` sound."""
    different = sorted(set(sequences))
    compressed, rules = grammar(different)
    matrices = [symbol_matrix(s) for s in SYMBOLS]
    for left, right in rules:
        matrices.append(chain(matrices[left], matrices[right]))
    found = {}
    for sequence, numbers in zip(different, compressed):
        parts = [*(matrices[n] for n in numbers), INSERTS]
        while len(parts) > 1:  # neighbours first, so that long edits are joined few times
            parts = [chain(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        ends = [parts[0][0][end] for end in (0, 3) if end in parts[0][0]]
        found[sequence] = min((cost, flat(edits)) for cost, edits in ends)
    return [found[s] for s in sequences]


def _turns(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and the digest that orders turns with the same number and role."""
    value = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    turns = rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"), value("role"), value("text"))
    return turns.withColumn("digest", F.md5(F.col("text").cast("binary")))


_ORDER = ["conv_id", "turn", "role", "digest"]
_COUNTS = "blank bigint, duplicate bigint, truncated bigint, illegal bigint"


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns that follow each other in a task, as one row per conversation."""
    task, number, held = TaskContext.get().partitionId(), 0, None
    schema = None

    def row() -> pa.RecordBatch:
        held["symbols"] = "".join(held["symbols"])
        return pa.RecordBatch.from_pylist([held], schema=schema)

    for batch in batches:
        ids = batch.schema.field("conv_id").type
        schema = pa.schema(
            [("conv_id", ids), ("task", pa.int64()), ("number", pa.int64()), ("symbols", pa.string())]
            + [(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "turns", "first_turn", "last_turn")]
            + [("first_role", pa.string()), ("last_role", pa.string())]
        )
        for conv, turn, role, fault, copies in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "fault", "copies"))):
            if held is None or held["conv_id"] != conv:
                if held:
                    yield row()
                number += 1
                held = dict.fromkeys(schema.names, 0) | {"conv_id": conv, "task": task, "number": number, "symbols": []}
                held |= {"first_role": role, "last_role": None, "first_turn": None, "last_turn": None}
            same = copies - 1  # further copies of the same turn
            held["illegal"] += (held["last_role"] is not None and held["last_role"] + role not in ("su", "ua", "au")) + same
            held["last_role"] = role
            if turn is not None and turn != held["last_turn"]:
                held["turns"] += 1
                held["first_turn"] = turn if held["first_turn"] is None else held["first_turn"]
                held["last_turn"] = turn
            if fault:
                held[fault] += 1
            held["blank" if fault == "blank" else "duplicate"] += same
            letter = role if role in ("s", "u", "a") else "o"
            symbol = "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
            held["symbols"].append(symbol + "x" * same)
    if held:
        yield row()


def _solve(ids: list, stretches: list) -> Iterator[tuple]:
    sums = []
    for parts in stretches:
        total = {c: sum(p[c] for p in parts) for c in ("blank", "duplicate", "truncated", "illegal", "turns")}
        for before, after in zip(parts, parts[1:]):
            total["illegal"] += before["last_role"] + after["first_role"] not in ("su", "ua", "au")
        known = [p for p in parts if p["turns"]]
        total["turns"] -= sum(a["last_turn"] == b["first_turn"] for a, b in zip(known, known[1:]))
        total["gaps"] = known[-1]["last_turn"] - known[0]["first_turn"] + 1 - total["turns"] if known else 0
        sums.append(total)
    edits = cheapest_edits(["".join(p["symbols"] for p in parts) for parts in stretches])
    for conv, total, (cost, audit) in zip(ids, sums, edits):
        yield conv, total["gaps"], total["blank"], total["duplicate"], total["truncated"], total["illegal"], cost, audit


def plan_repairs(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.

    ``rows`` are turns (conv_id, turn, role, text) in any order; other columns
    don't matter. They are taken by turn number, nulls first, then role. A null
    role or text counts as one space; a null conv_id is a conversation. Of a
    turn's faults the first counts: ``blank`` text, ``duplicate`` of a turn
    before it, ``truncated`` text, which doesn't end in ``.``, ``!`` or ``?``.
    Blank and duplicate turns must go. ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours whose roles can't follow each other. ``audit`` has a
    letter for each edit; of equally cheap repairs it is the first in ASCII order.

    Turns are dealt by range, so a long conversation is read by several tasks.
    """
    spoken = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    fault = F.when(spoken == "", "blank").when(~F.substring(spoken, -1, 1).isin(*".!?"), "truncated")
    # Copies of a turn are added up before they are sent anywhere.
    turns = _turns(rows).withColumn("fault", fault).groupBy("conv_id", "turn", "role", "digest", "fault").agg(F.count(F.lit(1)).alias("copies"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    repeated = (F.row_number().over(same) > 1) & ~F.col("fault").eqNullSafe("blank")
    ordered = (
        turns.withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault")))
        .repartitionByRange(*_ORDER)
        .sortWithinPartitions(*_ORDER)
        .select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), "fault", "copies")
    )
    ids = rows.schema["conv_id"].dataType.simpleString()
    columns = f"{_COUNTS}, turns bigint, first_turn bigint, last_turn bigint, first_role string, last_role string"
    stretches = ordered.mapInArrow(_stretches, f"conv_id {ids}, task bigint, number bigint, symbols string, {columns}")
    # One row for each task that has turns of the conversation.
    whole = stretches.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(*[c for c in stretches.columns if c != "conv_id"]))).alias("stretches")
    )
    return map_rows(whole, _solve, f"conv_id {ids}, gaps bigint, {_COUNTS}, cost bigint, audit string")


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), role, text.

    A conversation's turns lie in one partition, in order: they are one text.
    They pass through its task one by one, whatever their number.
    """
    orders = plans.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    both = _turns(rows).withColumn("kind", F.lit(1)).unionByName(orders.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions(_ORDER[0], "kind", *_ORDER[1:])
    now: dict = {}

    def apply(ids: list, kinds: list, roles: list, texts: list) -> Iterator[tuple]:
        for conv, kind, role, text in zip(ids, kinds, roles, texts):
            if kind == 0:
                now.update(edits=text, at=0, place=0, last="")
            else:
                edit = now["edits"][now["at"]]
                now["at"] += 1
                if edit != "D":
                    yield put(conv, role if edit == "K" else None, text)
            while now["edits"][now["at"] : now["at"] + 1] == "I":
                now["at"] += 1
                yield put(conv, None, "")

    def put(conv: object, role: str | None, text: str) -> tuple:
        role = role or ("assistant" if now["last"] == "u" else "user")
        now.update(last=role[:1], place=now["place"] + 1)
        return conv, now["place"] - 1, role, text

    ids = rows.schema["conv_id"].dataType.simpleString()
    return map_rows(ordered.select("conv_id", "kind", "role", "text"), apply, f"conv_id {ids}, place bigint, role string, text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and SHA-256 of its lines ``role:text``, to compare repairs without their texts.

    ``turns`` come straight from ``repaired_turns``, so each conversation is in order in one partition.
    """
    ids = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running, kind = None, None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([running.hexdigest()])], ["conv_id", "sha256"])
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for now, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if running:
                        yield row()
                    conv, running = now, hashlib.sha256()
                running.update(("\n" * (place > 0) + f"{role}:{text}").encode())
        if running:
            yield row()

    return turns.mapInArrow(digest, f"conv_id {ids}, sha256 string")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """``plan_repairs`` with the digest of what each conversation becomes, as ``repaired_sha256``."""
    plans = materialize(plan_repairs(rows), new_run_dir(rows.sparkSession, "repairs"))
    digests = conversation_digests(repaired_turns(rows, plans)).withColumnRenamed("conv_id", "_id")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        *plans.columns, F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    )
