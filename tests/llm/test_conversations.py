"""Conversation repair against a search over all edits, on turns made up for the test."""

import hashlib
import heapq
import random

import pytest

from carestar.llm.conversations import SYMBOLS, cheapest_edits, grammar, plan_repairs, repair_conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def search(symbols):
    """Cheapest edits by trying all, cheapest and then first in order first."""
    open_ = [(0, "", 0, "")]
    while True:
        cost, edits, at, last = heapq.heappop(open_)
        if at == len(symbols) and last in ("", "a"):
            return cost, edits
        ways = [("I", 3, at, r) for r in "ua"]
        if at < len(symbols):
            now = symbols[at]
            heapq.heappush(open_, (cost + 4, edits + "D", at + 1, last))
            if now != "x":
                extra = 3 * now.isupper()
                ways += [("K", extra, at + 1, now.lower()), *(("R", 3 + extra, at + 1, r) for r in "ua")]
        for edit, price, then, role in ways:
            if role in FOLLOWS[last]:
                heapq.heappush(open_, (cost + price, edits + edit, then, role))


def test_cheapest_edits_equal_a_search():
    rng = random.Random(4)
    sequences = ["", *("".join(rng.choices(SYMBOLS, k=rng.randint(1, 7))) for _ in range(400))]
    assert cheapest_edits(sequences) == [search(s) for s in sequences]


def test_grammar_spells_the_sequences():
    sequences = ["uauaua", "suaua", "xxxxx", "", "uaUA" * 50]
    compressed, rules = grammar(sequences)
    spell = lambda n: SYMBOLS[n] if n < len(SYMBOLS) else "".join(map(spell, rules[n - len(SYMBOLS)]))
    assert ["".join(map(spell, numbers)) for numbers in compressed] == sequences
    assert rules and len(compressed[-1]) < 50


def test_repaired_conversations(spark):
    # Invented turns: sound, all kinds of faults, nulls, a repeated row, and a long conversation in many pieces.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One."), (2, 3, "user", "Two and"), (2, 4, "assistant", "Three."),
        (3, 0, "user", " \n"), (3, 0, None, None),
        (None, None, "user", "Who?"), (None, 5, "assistant", "You."), (None, 5, "assistant", "You."),
    ]
    long = [(4, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000)]
    table = spark.createDataFrame([(*r, 7) for r in rows + long], "conv_id bigint, turn bigint, role string, text string, audit int")
    got = {r.conv_id: r for r in repair_conversations(table.repartition(5)).collect()}
    sha = lambda lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got[1][1:] == (0, 0, 0, 0, 0, 0, "KKK", sha(["system:Be kind.", "user:Hello?", "assistant:Hi."]))
    assert got[2][1:] == (2, 0, 0, 1, 1, 4, "KDK", sha(["user:One.", "assistant:Three."]))
    assert got[3][1:] == (0, 2, 0, 0, 1, 8, "DD", sha([]))
    assert got[None][1:] == (0, 0, 1, 0, 1, 4, "KKD", sha(["user:Who?", "assistant:You."]))
    assert got[4][1:] == (0, 0, 0, 0, 0, 0, "K" * 3000, sha(f"{r}:{t}" for _, _, r, t in long))


@pytest.mark.parametrize("copies", [1, 40])
def test_copies_of_a_turn_are_duplicates(spark, copies):
    turn = spark.createDataFrame([(1, 2, "user", "Made up.")] * (copies + 1), "conv_id int, turn int, role string, text string")
    row = plan_repairs(turn).first()
    assert (row.duplicate, row.illegal, row.cost, row.audit) == (copies, copies, 4 * copies + 3, "K" + "D" * copies + "I")
    assert plan_repairs(turn.limit(0)).count() == 0
