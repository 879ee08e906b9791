"""Repairs agree with a plain cheapest-path search over whole conversations, made up for the test."""

import hashlib
import heapq
import random

from tripwire.llm import conversations

AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def cheapest(turns):
    """Cost, letters and repaired turns; of equally cheap paths the first in the alphabet leaves the heap first."""
    heap, seen = [(0, "", 0, 0, ())], set()
    while heap:
        cost, path, at, state, kept = heapq.heappop(heap)
        if at == len(turns) and state in (0, 3):
            return cost, path, "\n".join(kept)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        changed = 3 if state == 2 else 2
        role = "assistant" if state == 2 else "user"
        heapq.heappush(heap, (cost + 3, path + "I", at, changed, (*kept, f"{role}:")))
        if at < len(turns):
            was, text, fault = turns[at]
            heapq.heappush(heap, (cost + 4, path + "D", at + 1, state, kept))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                if (state, was[:1]) in AFTER:
                    heapq.heappush(heap, (cost + extra, path + "K", at + 1, AFTER[state, was[:1]], (*kept, f"{was}:{text}")))
                heapq.heappush(heap, (cost + 3 + extra, path + "R", at + 1, changed, (*kept, f"{role}:{text}")))
    raise AssertionError("every conversation can be repaired")


def expected(rows):
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    turns, seen = [], set()
    for _, role, text in rows:
        end = text.strip("\t\n\v\f\r ")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, path, repaired = cheapest(turns)
    faults = [sum(f == kind for _, _, f in turns) for kind in ("blank", "duplicate", "truncated")]
    return (gaps, *faults, illegal, cost, path, hashlib.sha256(repaired.encode()).hexdigest())


def test_repairs(spark):
    draw = random.Random(8)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "And so", "Why?", "No!\n", " ", "", None, "é", "end.\xa0"]
    groups = {i: [(draw.choice([None, n, n, n + 1]), draw.choice(roles[:draw.choice([4, 8])]), draw.choice(texts) if draw.random() < 0.4 else f"{n}.")
                  for n in range(draw.choice([1, 2, 3, 5, 8, 40]))] for i in range(300)}
    groups[None] = [(0, "user", "Hello."), (1, "user", "Hello?")]
    groups[-1] = [(n, "user" if n % 3 else "assistant", f"{n}.") for n in range(3000)]
    df = spark.createDataFrame([(i, *r, "x") for i, rows in groups.items() for r in rows],
                               "conv_id long, turn long, role string, text string, fault string").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in conversations.summaries(conversations.repair(df)).collect()}
    assert found == {i: expected(rows) for i, rows in groups.items()}


def test_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.summaries(conversations.repair(empty)).collect() == []
