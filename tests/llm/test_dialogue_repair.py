"""Repaired conversations against a search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from reviewlens.llm.dialogue_repair import repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}


def cheapest(rows, faults):
    """The first of the cheapest edits and what they leave, by trying edits in order of cost."""
    open_to, done = [(0, "", 0, "", ())], set()
    while open_to:
        cost, audit, i, last, kept = heapq.heappop(open_to)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, kept
        if (i, last) in done:
            continue
        done.add((i, last))
        wanted = FOLLOWS[last][-1]
        heapq.heappush(open_to, (cost + 2, audit + "I", i, wanted, kept + (FULL[wanted] + ":",)))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(open_to, (cost + 3, audit + "D", i + 1, last, kept))
            if faults[i] not in ("blank", "duplicate"):
                cost += faults[i] == "truncated"
                if role[:1] and role[:1] in FOLLOWS[last]:
                    heapq.heappush(open_to, (cost, audit + "K", i + 1, role[:1], kept + (f"{role}:{text}",)))
                heapq.heappush(open_to, (cost + 2, audit + "R", i + 1, wanted, kept + (f"{FULL[wanted]}:{text}",)))


def expected(turns):
    rows = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    cost, audit, kept = cheapest([r[1:] for r in rows], faults)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest()


def made_up(seed: int) -> dict:
    """Made-up conversations with every fault, odd roles and missing values."""
    draw = random.Random(seed)
    found = {}
    for conv in range(120):
        roles = draw.choice([["user", "assistant"], ["system"], ["system", "user", "assistant", "tool", "", None]])
        n = draw.choice([1, 2, 5, 9])
        found[conv] = [(draw.choice([i, i, i + 2, None]), draw.choice(roles), draw.choice(["Yes.", "No", "", " \n", f"{i}?", f"{i}", None])) for i in range(n)]
    found[None] = [(0, "user", "hello."), (1, "user", "hello.")]
    found[1000] = [(i, "system", f"{i}.") for i in range(40)]
    found[1001] = [(i, "user", "") for i in range(40)]
    found[1002] = [(i, "user" if i % 2 else "assistant", f"{i}.") for i in range(41)]
    return found


@pytest.mark.parametrize("chunk", [1 << 16, 7])
def test_edits_are_the_cheapest(spark, chunk):
    turns = made_up(chunk)
    rows = [(conv, *turn, "other") for conv, t in turns.items() for turn in t]
    random.Random(0).shuffle(rows)
    got = repair_report(spark.createDataFrame(rows, SCHEMA), chunk=chunk)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {conv: expected(t) for conv, t in turns.items()}


def test_conversations_without_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repaired_turns(nothing).count() == 0
    known = spark.createDataFrame([(1,), (1,), (None,)], "conv_id long")
    rows = {r[0]: tuple(r)[1:] for r in repair_report(nothing, known).collect()}
    zeros = (0,) * 6 + ("", hashlib.sha256().hexdigest())
    assert rows == {1: zeros, None: zeros}


def test_repaired_turns_hold_the_texts(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "Hi.", ""), (1, 5, "assistant", "Well", "")], SCHEMA)
    kept = [(r.role, r.text) for r in repaired_turns(turns).where("edit != 'D'").collect()]
    assert kept == [("user", "Hi."), ("assistant", "Well")]
