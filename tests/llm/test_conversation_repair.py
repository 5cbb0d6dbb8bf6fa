"""Conversation repair against a search over all edits. All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from folio.llm.conversation_repair import KINDS, hash_conversations, plan_edits, repair_conversations

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost and edits of the first of the cheapest repairs of (initial, must go, cut off), by a search from the start."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, last, kept = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, edits, kept
        heapq.heappush(heap, (cost + 3, edits + "I", i, FOLLOWS[last], (*kept, (None, FOLLOWS[last]))))
        if i < len(turns):
            initial, must_go, cut_off = turns[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last, kept))
            if not must_go:
                heapq.heappush(heap, (cost + 3 + 3 * cut_off, edits + "R", i + 1, FOLLOWS[last], (*kept, (i, FOLLOWS[last]))))
                if initial == FOLLOWS[last] or (initial == "s" and last == ""):
                    heapq.heappush(heap, (cost + 3 * cut_off, edits + "K", i + 1, initial, (*kept, (i, "K"))))


def test_plans_are_cheapest_and_first():
    rng = random.Random(1)
    for _ in range(3000):
        turns = "".join(rng.choices(KINDS, weights=[2, 5, 5, 1, 1, 2, 2, 1, 1, 1, 1, 1], k=rng.randint(0, 12)))
        cost, plan = plan_edits(turns)
        asked = [("suax"[KINDS.index(c) % 4], KINDS.index(c) >= 8, 4 <= KINDS.index(c) < 8) for c in turns]
        assert (cost, plan.translate(str.maketrans("uaUA", "IIRR"))) == cheapest(asked)[:2]


def plain_repair(rows):
    """The report and the repaired lines of one conversation, row by row."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        role, text = role or "", text or ""
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {r[0] for r in rows if r[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, audit, kept = cheapest(turns)
    names = {"u": "user", "a": "assistant"}
    lines = [f"{rows[i][1] if who == 'K' else names[who]}:{rows[i][2]}" if i is not None else f"{names[who]}:" for i, who in kept]
    return (gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture()
def made_up():
    rng = random.Random(3)
    texts = ["Yes.", "No! ", "Why?\n", "because", "", " \t", None, "É.", "So. ", "a\nb."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]

    def rows(n):
        return [(rng.choice([None, *range(n)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"{rng.random()}.") for _ in range(n)]

    return {i: rows(rng.randint(1, 14)) for i in range(120)} | {900: rows(9000)}


def test_conversations_match_a_plain_repair(spark, made_up):
    table = [(i, *row, "x") for i, rows in made_up.items() for row in rows] + [(None, 1, "user", "Lost.", "x")]
    frame = spark.createDataFrame(table, "conv_id long, turn long, role string, text string, place string").repartition(5)
    turns, report = repair_conversations(frame)
    hashes = {r["conv_id"]: r["repaired_sha256"] for r in hash_conversations(turns).collect()}
    got = {r["conv_id"]: (*r[1:], hashes.get(r["conv_id"], hashlib.sha256().hexdigest())) for r in report.collect()}
    assert got == {i: plain_repair(rows) for i, rows in made_up.items()}


def test_repaired_turns_are_in_pairs(spark):
    rows = [("x", 1, "assistant", "Hello."), ("x", 2, "user", "Hi"), ("x", 3, "user", "Hi"), ("y", 0, "system", "Be brief."), ("z", 5, "user", "")]
    turns, report = repair_conversations(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"))
    found = [tuple(r) for r in turns.orderBy("conv_id", "place", "step").select("conv_id", "edit", "role", "text").collect()]
    assert found == [("x", "I", "user", ""), ("x", "K", "assistant", "Hello.")]
    assert {r["conv_id"]: (r["cost"], r["audit"]) for r in report.collect()} == {"x": (11, "IKDD"), "y": (4, "D"), "z": (4, "D")}
    none = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert [t.count() for t in none] == [0, 0]
