"""Cheapest repairs of conversations whose turns got lost, repeated, cut or mislabelled.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn, or nothing at all. Every turn is kept, given another role or deleted,
and empty turns may be inserted anywhere; each edit has a cost. Among the cheapest
repairs, the one whose audit (the edits' initials) comes first in ASCII order is taken.

The search is depth-first branch-and-bound over an explicit stack. What the turns from
some point on cost at least is known beforehand, from the same problem with its end left
open. The incumbent, the best repair so far, cuts off whatever cannot beat it. A table
keeps, for every point and state, the least cost at which it was reached: edits are
tried in ASCII order, so a later way there that is not cheaper is worse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: States, by what a conversation has so far: nothing, a system turn, a user turn last, an assistant turn last.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
#: The state after keeping a turn with this role initial.
KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
#: The state after a turn with the role that is due: user, but assistant after a user turn.
DUE = (ASKED, ASKED, ANSWERED, ASKED)
LEGAL_PAIRS = {"su", "ua", "au"}

_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
_OUTER_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"

SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)
#: Formatted characters or conversations after which a batch of results is handed on.
BATCH_CHARS, BATCH_ROWS = 16_000_000, 2_000


def faults(turns: Sequence[tuple[str, str]]) -> list[str]:
    """The first fault of every turn (role, text): blank, duplicate of an earlier one, truncated, or '' for none."""
    found, seen = [], set()
    for turn in turns:
        if not _VISIBLE.search(turn[1]):
            found.append("blank")
        elif turn in seen:
            found.append("duplicate")
        else:
            found.append("" if turn[1].rstrip(_OUTER_SPACE)[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def _choices(state: int, initial: str, fault: str) -> Iterator[tuple[str, int, int]]:
    """Initial, cost and next state of what can be done with a turn."""
    yield "D", DELETE, state
    if fault not in ("blank", "duplicate"):
        left = TRUNCATED if fault else 0
        if (state, initial) in KEPT:
            yield "K", left, KEPT[state, initial]
        yield "R", left + REROLE, DUE[state]


def _least_costs(turns: Sequence[tuple[str, str]]) -> list[list[int]]:
    """For every turn and state, what the rest costs at least: its cheapest repair if it could end anywhere."""
    least = [[0] * len(DUE)]
    for initial, fault in reversed(turns):
        costs = [min(cost + least[-1][then] for _, cost, then in _choices(s, initial, fault)) for s in range(len(DUE))]
        least.append([min(costs[s], INSERT + costs[DUE[s]]) for s in range(len(DUE))])
    return least[::-1]


def cheapest(turns: Sequence[tuple[str, str]]) -> tuple[int, str]:
    """Cost and audit of the best repair of ``turns``, given as role initials and faults."""
    least = _least_costs(turns)
    # An open end costs one insertion more at most, so some repair is cheaper than this.
    incumbent = (least[0][EMPTY] + INSERT + 1, "")
    reached: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [(0, EMPTY, 0, 0, "")]
    while stack:
        at, state, cost, depth, edit = stack.pop()
        if cost + least[at][state] >= incumbent[0] or cost >= reached.get((at, state), incumbent[0]):
            continue
        reached[at, state] = cost
        path[max(0, depth - 1) :] = edit
        if at == len(turns) and state in (EMPTY, ANSWERED):
            incumbent = (cost, "".join(path))
            continue
        edits = [("I", cost + INSERT, DUE[state], at)]
        if at < len(turns):
            edits += [(name, cost + more, then, at + 1) for name, more, then in _choices(state, *turns[at])]
        stack += [(next_at, then, total, depth + 1, name) for name, total, then, next_at in sorted(edits, reverse=True)]
    return incumbent


def repaired(turns: Sequence[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """``turns`` (role, text) after the edits of ``audit``."""
    out, state, rest = [], EMPTY, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit == "K":
            state = KEPT[state, role[:1]]
        else:
            state = DUE[state]
            role = "user" if state == ASKED else "assistant"
        out.append((role, text))
    return out


def _row(conv_id: int, rows: list[tuple]) -> tuple:
    numbers = {turn for _, turn, _, _ in rows if turn is not None}
    turns = [(role or "", text or "") for _, _, role, text in rows]
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    cost, audit = cheapest(list(zip(initials, found, strict=True)))
    return (
        conv_id,
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *map(found.count, ("blank", "duplicate", "truncated")),
        sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:], strict=False)),
        cost,
        audit,
        [{"role": role, "text": text} for role, text in repaired(turns, audit)],
    )


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each run of equal conv_id, which may span batches."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    done, chars = [], 0

    def handed_on() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), SCHEMA, strict=True)], schema=SCHEMA)

    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        whole = list(group)
        done.append(_row(conv_id, whole))
        chars += sum(len(text or "") for *_, text in whole)
        if chars > BATCH_CHARS or len(done) >= BATCH_ROWS:
            yield handed_on()
            done, chars = [], 0
    if done:
        yield handed_on()


def repair(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and repaired turns of every conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are in order
    of ``turn``, nulls first, equal ones by role and text. Returns ``conv_id``; ``gaps``,
    the numbers missing between the first and last turn; how many turns are ``blank``,
    ``duplicate`` and ``truncated``, and how many neighbours have an ``illegal`` order of
    roles; ``cost`` and ``audit`` of the repair; and ``repaired``, an array of role and text.

    Null roles and texts are empty. Rows without conv_id are left out, an empty table gives
    an empty result, and other columns are ignored. A conversation is a single row of
    the result, so one task reads it whole.
    """
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    ordered = rows.filter("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kinds = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return ordered.mapInArrow(_repairs, f"conv_id long, {kinds}, audit string, repaired array<struct<role:string,text:string>>")
