"""Repairing the structure of conversations with the fewest edits.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn.  Turns without words and repeated turns
must go; other turns are kept, given another role or deleted, and missing turns
are inserted empty.  The cheapest edits are a shortest path through a lattice
whose nodes say how many turns are behind and which role was last.  It is
searched from both ends at once (bidirectional Dijkstra) until no cheaper or
equally cheap meeting can follow; among equal paths the one with the
alphabetically first string of edits is taken.

Rows are sorted by conversation and stream through the tasks.  The search needs
a letter and a digest of each turn; texts pass by one at a time, so a very long
conversation needs little memory.
"""

from __future__ import annotations

import hashlib
import heapq
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import written

# Tasks get these functions with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# What came last: nothing, a system turn, a user turn or an assistant turn.  A conversation may end on ENDS.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES, ENDS = 4, (START, ASSISTANT)
# The role that follows each of them, apart from a system turn at the start.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
ADJACENT = {"su", "ua", "au"}

# Turns as letters: the initial of the role (``x`` if unknown), upper case if truncated, or ``-`` if they must go.
MUST_GO, UNKNOWN = "-", "x"


def after_keeping(initial: str, state: int) -> int | None:
    """The state after a turn that keeps its role, or None if it cannot stand there."""
    if initial == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if initial == {USER: "u", ASSISTANT: "a"}[NEXT[state]] else None


def _moves_of(turn: str) -> list[tuple[int, str, int, int]]:
    """Edits of a turn, or insertions before it for an empty string, as (state, edit, cost, next state)."""
    if not turn:
        return [(state, INSERT, COST[INSERT], NEXT[state]) for state in range(STATES)]
    moves = [(state, DELETE, COST[DELETE], state) for state in range(STATES)]
    if turn != MUST_GO:
        more = TRUNCATED_COST if turn.isupper() else 0
        moves += [(state, REROLE, COST[REROLE] + more, NEXT[state]) for state in range(STATES)]
        kept = [(state, after_keeping(turn.lower(), state)) for state in range(STATES)]
        moves += [(state, KEEP, COST[KEEP] + more, after) for state, after in kept if after is not None]
    return moves


MOVES = {turn: _moves_of(turn) for turn in ("", MUST_GO, *"suax", *"SUAX")}


def _forward(turns: str, node: int) -> list[tuple[str, int, int]]:
    """(edit, cost, node) for each way on from ``node``."""
    at, state = divmod(node, STATES)
    ways = [(edit, cost, at * STATES + to) for start, edit, cost, to in MOVES[""] if start == state]
    if at < len(turns):
        ways += [(edit, cost, (at + 1) * STATES + to) for start, edit, cost, to in MOVES[turns[at]] if start == state]
    return ways


def _backward(turns: str, node: int) -> list[tuple[str, int, int]]:
    """(edit, cost, node) for each way that leads to ``node``."""
    at, state = divmod(node, STATES)
    ways = [(edit, cost, at * STATES + start) for start, edit, cost, to in MOVES[""] if to == state]
    if at:
        ways += [(edit, cost, (at - 1) * STATES + start) for start, edit, cost, to in MOVES[turns[at - 1]] if to == state]
    return ways


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of several, the alphabetically first."""
    ends = {len(turns) * STATES + state for state in ENDS}
    costs = ({START: 0}, dict.fromkeys(ends, 0))
    heaps = ([(0, START)], [(0, node) for node in sorted(ends)])
    settled = (set(), set(ends))
    best = float("inf")
    expanded = set()
    # The search goes on while a meeting could still be as cheap as the best one.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = 0 if heaps[0][0] <= heaps[1][0] else 1
        cost, node = heapq.heappop(heaps[side])
        if (side, node) in expanded:
            continue
        expanded.add((side, node))
        settled[side].add(node)
        if node in costs[1 - side]:
            best = min(best, cost + costs[1 - side][node])
        for _, step, to in (_backward if side else _forward)(turns, node):
            if cost + step < costs[side].get(to, float("inf")):
                costs[side][to] = cost + step
                heapq.heappush(heaps[side], (cost + step, to))

    from_start, to_end = costs
    # Nodes of the first half from which a best meeting can be reached.
    meets = [node for node in settled[0] if any(to in settled[1] and from_start[node] + step + to_end[to] == best
                                                for _, step, to in _forward(turns, node))]
    useful = set(meets)
    while meets:
        node = meets.pop()
        for _, step, before in _backward(turns, node):
            if before in settled[0] and before not in useful and from_start[before] + step == from_start[node]:
                useful.add(before)
                meets.append(before)

    # Each edit leads to one node, so the first letter that stays on a best path is always right.
    node, cost, edits = START, 0, []
    while node not in ends or cost < best:
        edit, step, node = min(
            (edit, step, to) for edit, step, to in _forward(turns, node)
            if (to in settled[1] and cost + step + to_end[to] == best) or (to in useful and cost + step == from_start[to]))
        edits.append(edit)
        cost += step
    return best, "".join(edits)


_FAULTS = ("blank", "duplicate", "truncated")
_REPAIRS = pa.schema([("conversation", pa.int64()), ("gaps", pa.int64()), *[(f, pa.int64()) for f in _FAULTS],
                      ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])


class _Conversation:
    """Faults and letters of one conversation, collected turn by turn."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.letters, self.seen, self.faults = [], set(), dict.fromkeys(_FAULTS, 0)
        self.first = self.last = self.initial = None
        self.numbers = self.illegal = 0

    def add(self, number, role, blank, truncated, digest) -> None:
        initial = role[:1]
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last, self.numbers = number, self.numbers + 1
        if self.initial is not None and self.initial + initial not in ADJACENT:
            self.illegal += 1
        self.initial = initial
        fault = "blank" if blank else "duplicate" if digest in self.seen else "truncated" if truncated else None
        self.seen.add(digest)
        if fault:
            self.faults[fault] += 1
        letter = initial if initial in ("s", "u", "a") else UNKNOWN
        self.letters.append(MUST_GO if fault in ("blank", "duplicate") else letter.upper() if fault else letter)

    def repair(self, known: dict[str, tuple[int, str]]) -> dict:
        """The row of this conversation; ``known`` holds the repairs of short ones, of which many are alike."""
        turns = "".join(self.letters)
        cost, audit = known.get(turns) or cheapest_edits(turns)
        if len(turns) <= 16 and len(known) < 100_000:
            known[turns] = cost, audit
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return {"conversation": self.conversation, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost, "audit": audit}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of each batch as tuples."""
    for batch in batches:
        yield list(zip(*[column.to_pylist() for column in batch.columns]))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, known = None, {}
    for rows in _rows(batches):
        repairs = []
        for conversation, *turn in rows:
            if current is None or conversation != current.conversation:
                if current:
                    repairs.append(current.repair(known))
                current = _Conversation(conversation)
            current.add(*turn)
        yield pa.RecordBatch.from_pylist(repairs, _REPAIRS)
    if current:
        yield pa.RecordBatch.from_pylist([current.repair(known)], _REPAIRS)


def _turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns under fixed names, with the ``digest`` that orders turns of the same number."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), role.alias("role"),
                        text.alias("text"), F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text)).alias("digest"))


def plan_repairs(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Faults and cheapest edits of every conversation (integer ids).

    Columns: ``conversation``, ``gaps`` (missing numbers between the first and the last turn), ``blank``, ``duplicate`` and
    ``truncated`` turns (the first that applies), ``illegal`` (neighbours whose roles cannot follow each other), ``cost`` and
    ``audit`` (the edits in order: K keep, R give another role, D delete, I insert an empty turn).

    Turns are ordered by number, those without one first and those that share one by role and then
    in an order that depends on their texts alone.  A missing text is blank, and a missing role cannot be kept.  An empty table gives no rows.
    """
    last_character = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    faults = _turns(turns, conversation, turn, role, text).select(
        "conversation", "turn", "role", (last_character == "").alias("blank"),
        (~last_character.isin(".", "!", "?")).alias("truncated"), "digest")
    return (faults.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "digest")
            .mapInArrow(_plan, "conversation long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                               "audit string"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns from rows that hold the edits of a conversation, each followed by the rows of its turns."""
    schema = pa.schema([("conversation", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    current, audit, at, state, place = None, "", 0, START, 0
    for rows in _rows(batches):
        repaired = []

        def put(role: str, text: str) -> None:
            nonlocal place
            repaired.append({"conversation": current, "place": place, "role": role, "text": text})
            place += 1

        def insert() -> None:
            nonlocal at, state
            while audit[at:at + 1] == INSERT:
                at, state = at + 1, NEXT[state]
                put(ROLES[state], "")

        for conversation, edits, role, text in rows:
            if edits is not None:
                current, audit, at, state, place = conversation, edits, 0, START, 0
            else:
                edit, at = audit[at], at + 1
                if edit == KEEP:
                    state = after_keeping(role[:1], state)
                    put(role, text)
                elif edit == REROLE:
                    state = NEXT[state]
                    put(ROLES[state], text)
            # Insertions stand behind the turn before them.
            insert()
        yield pa.RecordBatch.from_pylist(repaired, schema)


def repaired_turns(turns: DataFrame, repairs: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns after the edits of ``plan_repairs``: ``conversation``, ``place`` (from 0), ``role`` and ``text``.

    Rows of a conversation stay together and in order.  Conversations without turns have no rows.
    """
    rows = _turns(turns, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    headers = repairs.select("conversation", "audit")
    return (headers.unionByName(rows, allowMissingColumns=True).repartition("conversation")
            .sortWithinPartitions("conversation", F.col("audit").isNull(), "turn", "role", "digest")
            .select("conversation", "audit", "role", "text")
            .mapInArrow(_apply, "conversation long, place long, role string, text string"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, current, digest = ["conversation", "digest"], None, None
    for rows in _rows(batches):
        done = []
        for conversation, place, role, text in rows:
            if place == 0:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], names)


def repair_conversations(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``plan_repairs`` with ``repaired_sha256``: the digest of the repaired ``role:text`` lines, of an empty text if none are left."""
    repairs = written(plan_repairs(turns, conversation, turn, role, text))
    digests = (repaired_turns(turns, repairs, conversation, turn, role, text)
               .mapInArrow(_digest, "conversation long, digest string"))
    return (repairs.join(digests, "conversation", "left")
            .withColumn("repaired_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))).drop("digest"))
