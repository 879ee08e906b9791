"""Repair of conversations whose turns don't alternate, by the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an assistant's
turn.  Edits are found by iterative deepening: a depth-first search tries edits in alphabetical order under a
cost bound, which rises until a path fits.  States that failed keep what they need at least, so no later search
enters them without that much left.  The first path that fits is the cheapest, and the first in the alphabet
among equals.

Rows stream through a task in order.  A conversation of any length is searched some turns at a time and only
its unsettled turns are held, so memory stays bounded.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
SLACK = DELETE_COST + INSERT_COST  # what it costs at most to go on from one state as if from another

# States of a repaired conversation: nothing yet, after the system's, a user's and an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
FOLLOWING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the turn that an added or changed role takes

TURNS_AT_ONCE = 16
EDITS = "conv_id long, turn long, role string, fault string, edit string, cost long, new_role string, text string"
SUMMARY = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
             audit string, repaired_sha256 string"""


def repair(df: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order, one row each.

    ``df`` has columns ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored.  A turn is at fault if it is
    ``blank``, else a ``duplicate`` of an earlier role and text, else ``truncated`` (no ``.``, ``!`` or ``?`` at its end).
    ``edit`` is K (keep), R (new role), D (delete; the only choice for blank turns and duplicates) or I (an empty
    turn put in).  ``new_role`` and ``text`` are those after repair, ``new_role`` null for deleted turns.

    Turns come by ``turn``, nulls first; equal ones by role and text.  A null role or text counts as one blank; null
    ids form one conversation.  Rows of a conversation stay together and in order in the result's partitions.
    """
    rows = df.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    # the window needs no second shuffle, as rows already lie together by conversation
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    ordered = rows.withColumn("repeated", earlier > 1).sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")
    return ordered.mapInArrow(lambda batches: in_batches(all_edits(read_rows(batches)), EDITS_SCHEMA), EDITS)


def summaries(edits: DataFrame) -> DataFrame:
    """One row for each conversation in the result of ``repair``: faults, missing turn numbers (``gaps``), neighbours
    whose roles don't follow each other (``illegal``), cost, the edits' letters, and a digest of the repaired turns."""
    return edits.mapInArrow(lambda batches: in_batches(map(summary, by_conversation(read_rows(batches))), SUMMARY_SCHEMA), SUMMARY)


EDITS_SCHEMA = pa.schema([(c, pa.int64() if kind.strip(",") == "long" else pa.string())
                          for c, kind in zip(EDITS.split()[::2], EDITS.split()[1::2])])
SUMMARY_SCHEMA = pa.schema([(c, pa.int64() if kind.strip(",") == "long" else pa.string())
                            for c, kind in zip(SUMMARY.split()[::2], SUMMARY.split()[1::2])])


def read_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 1024).columns))


def by_conversation(rows: Iterable[tuple]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    return groupby(rows, key=lambda row: row[0])


def in_batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``most`` characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 50 + len(row[-1])
        if size > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def fault(text: str, repeated: bool) -> str | None:
    end = text.rstrip("\t\n\v\f\r ")
    if not end:
        return "blank"
    if repeated:
        return "duplicate"
    return None if end[-1] in ".!?" else "truncated"


def all_edits(rows: Iterable[tuple]) -> Iterator[tuple]:
    for conversation, turns in by_conversation(rows):
        held: list[tuple] = []  # turns whose edits aren't settled
        seen = 0  # how many of them the paths cover
        state, paths = START, {START: (0, "")}
        for _, turn, role, text, repeated in turns:
            if len(held) - seen == TURNS_AT_ONCE:
                paths = continued(paths, pattern(held[seen:]), (START, SYSTEM, USER, ASSISTANT))
                settled = os.path.commonprefix([path for _, path in paths.values()])
                paths = {s: (cost, path[len(settled):]) for s, (cost, path) in paths.items()}
                done = len(settled) - settled.count(INSERT)
                state = yield from applied(conversation, held[:done], settled, state)
                held = held[done:]
                seen = len(held)
            held.append((turn, role, text, fault(text, repeated)))
        last = continued(paths, pattern(held[seen:]), (START, ASSISTANT))
        _, path = min(last.values())
        yield from applied(conversation, held, path, state)


def pattern(turns: list[tuple]) -> tuple[tuple[str, str | None], ...]:
    """All that the search needs of turns: the role's first letter and the fault."""
    return tuple((role[:1], found) for _, role, _, found in turns)


def continued(paths: dict[int, tuple[int, str]], turns: tuple, goals: tuple[int, ...]) -> dict[int, tuple[int, str]]:
    """The cheapest path to each goal state over some more turns, given those to the states before them."""
    reached: dict[int, tuple[int, str]] = {}
    least = min(cost for cost, _ in paths.values()) + sum(DELETE_COST for _ in turns) + 2 * INSERT_COST
    for goal in reversed(goals):
        for start, (cost, path) in paths.items():
            # a path dearer than another by more than SLACK can't be part of the cheapest whole
            found = cheapest(turns, start, goal, least + SLACK - cost)
            if found:
                total = (cost + found[0], path + found[1])
                reached[goal] = min(reached.get(goal, total), total)
                least = min(least, total[0])
    return reached


@lru_cache(maxsize=100_000)
def cheapest(turns: tuple, start: int, goal: int, limit: int) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from one state to another, or None if they cost more than ``limit``."""
    rest = [0]
    for letter, found in reversed(turns):
        least = DELETE_COST if found in ("blank", "duplicate") else TRUNCATED_COST if found else 0
        rest.append(rest[-1] + max(least, 0 if letter in ("s", "u", "a") else REROLE_COST))
    rest.reverse()
    needed: dict[tuple[int, int], int] = {}  # what failed states need at least

    def edits(at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        after = FOLLOWING[state]
        if at == len(turns):
            yield INSERT, INSERT_COST, at, after
            return
        letter, found = turns[at]
        yield DELETE, DELETE_COST, at + 1, state
        yield INSERT, INSERT_COST, at, after
        if found not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if found else 0
            if (state, letter) in NEXT:
                yield KEEP, extra, at + 1, NEXT[state, letter]
            yield REROLE, REROLE_COST + extra, at + 1, after

    def search(at: int, state: int, left: int) -> str | None:
        if at == len(turns) and state == goal:
            return ""
        least = limit + 1
        for letter, cost, to, new in edits(at, state):
            if cost + needed.get((to, new), rest[to]) <= left:
                path = search(to, new, left - cost)
                if path is not None:
                    return letter + path
            least = min(least, cost + needed.get((to, new), rest[to]))
        needed[at, state] = max(least, left + 1)
        return None

    bound = rest[0]
    while bound <= limit:
        path = search(0, start, bound)
        if path is not None:
            return bound, path
        bound = needed[0, start]
    return None


def applied(conversation: int | None, turns: list[tuple], path: str, state: int) -> Iterator[tuple]:
    """The rows of the edits in ``path``; returns the state after them."""
    rows = iter(turns)
    for edit in path:
        if edit == INSERT:
            state = FOLLOWING[state]
            yield conversation, None, None, None, edit, INSERT_COST, ROLES[state], ""
            continue
        turn, role, text, found = next(rows)
        if edit == DELETE:
            yield conversation, turn, role, found, edit, DELETE_COST, None, text
            continue
        cost = (TRUNCATED_COST if found else 0) + (REROLE_COST if edit == REROLE else 0)
        state = NEXT[state, role[:1]] if edit == KEEP else FOLLOWING[state]
        yield conversation, turn, role, found, edit, cost, role if edit == KEEP else ROLES[state], text
    return state


def summary(group: tuple[int | None, Iterator[tuple]]) -> tuple:
    conversation, edits = group
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    first = last = before = None
    distinct = illegal = total = 0
    letters, digest, gap = [], hashlib.sha256(), ""
    for _, turn, role, found, edit, cost, new_role, text in edits:
        letters.append(edit)
        total += cost
        if edit != INSERT:
            if found:
                faults[found] += 1
            illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            if turn is not None:
                first = turn if first is None else first
                distinct += turn != last
                last = turn
        if edit != DELETE:
            digest.update(f"{gap}{new_role}:{text}".encode())
            gap = "\n"
    gaps = last - first + 1 - distinct if distinct else 0
    return conversation, gaps, *faults.values(), illegal, total, "".join(letters), digest.hexdigest()
