"""Repair of conversations against every possible repair of short ones."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from ledgerlens.llm import conversations as conv

WELL_FORMED = re.compile(r"(s?(ua)+)?")


def _repairs(turns: str, most: int) -> list[tuple[int, str]]:
    """Cost and edits of every well-formed result that costs at most ``most``."""
    found = []

    def go(at, roles, cost, edits):
        if cost > most:
            return
        if at == len(turns):
            if WELL_FORMED.fullmatch(roles):
                found.append((cost, edits))
        else:
            turn = turns[at]
            go(at + 1, roles, cost + 3, edits + "D")
            if turn != "-":
                more = turn.isupper()
                go(at + 1, roles + turn.lower(), cost + more, edits + "K")
                for role in "ua":
                    go(at + 1, roles + role, cost + 2 + more, edits + "R")
        for role in "ua":
            go(at, roles + role, cost + 2, edits + "I")

    go(0, "", 0, "")
    return found


@pytest.mark.parametrize("length", range(5))
def test_cheapest_edits_of_all_short_conversations(length):
    draw = random.Random(length)
    cases = ["".join(c) for c in itertools.product("suaxSUAX-", repeat=length)]
    for turns in draw.sample(cases, min(len(cases), 150)):
        cost, edits = conv.cheapest_edits(turns)
        assert (cost, edits) == min(_repairs(turns, cost)), turns


def test_long_conversation_equals_forward_costs():
    draw = random.Random(5)
    turns = "".join(draw.choice("suaxUA-") for _ in range(3000))
    costs = {conv.START: (0, "")}
    for turn in ["", *turns]:
        after = {}
        for state, edit, cost, to in conv.MOVES[turn] if turn else ():
            if state in costs:
                option = (costs[state][0] + cost, costs[state][1] + edit)
                after[to] = min(after.get(to, option), option)
        costs = after or costs
        for _ in range(3):
            for state, edit, cost, to in conv.MOVES[""]:
                if state in costs:
                    option = (costs[state][0] + cost, costs[state][1] + edit)
                    costs[to] = min(costs.get(to, option), option)
    assert conv.cheapest_edits(turns) == min(costs[s] for s in conv.ENDS if s in costs)


# Chat turns made up for the tests.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi."),
    (2, 0, "user", "One."), (2, 1, "user", "Two and"), (2, 4, "assistant", " \n"), (2, 4, "user", "One."),
    (3, None, None, None), (3, 5, "assistant", None),
    (4, 2, None, "Who said this?"), (4, 3, "assistant", "You did.\n"), (4, None, "user", "No turn number."),
]


def _rows(spark, turns):
    frame = spark.createDataFrame(turns, "id long, turn int, role string, text string")
    rows = conv.repair_conversations(frame.repartition(5), "id", "turn", "role", "text").collect()
    return {r.conversation: r for r in rows}


def test_faults_edits_and_repaired_turns(spark):
    got = _rows(spark, TURNS)
    assert set(got) == {1, 2, 3, 4}

    def line(*turns):
        return hashlib.sha256("\n".join(turns).encode()).hexdigest()

    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", line("system:Be kind.", "user:Hello!", "assistant:Hi."))
    assert (got[2].gaps, got[2].blank, got[2].duplicate, got[2].truncated, got[2].illegal) == (2, 1, 1, 1, 1)
    # Two turns must go; the truncated one becomes the answer.
    assert (got[2].cost, got[2].audit) == (9, "KRDD") and got[2].repaired_sha256 == line("user:One.", "assistant:Two and")
    assert tuple(got[3])[1:] == (0, 2, 0, 0, 1, 6, "DD", line())
    assert (got[4].gaps, got[4].cost, got[4].illegal) == (0, 3, 2) and got[4].audit == "KDK"
    assert got[4].repaired_sha256 == line("user:No turn number.", "assistant:You did.\n")


def test_repeated_rows_and_empty_table(spark):
    once, twice = _rows(spark, TURNS[:3]), _rows(spark, TURNS[:3] * 2)
    assert once[1].repaired_sha256 == twice[1].repaired_sha256 and twice[1].duplicate == 3
    assert _rows(spark, []) == {}


def test_a_long_conversation_over_many_batches(spark):
    turns = [(9, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(25_000)]
    got = _rows(spark, turns[:20_001] + turns[20_002:])[9]
    assert (got.gaps, got.illegal, got.cost) == (1, 1, 2) and got.audit.count("I") == 1
    text = "\n".join(f"{r}:{'' if i == 20_001 else t}" for _, i, r, t in turns)
    assert got.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
