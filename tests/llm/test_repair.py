"""Repair of conversations against a plain search over all edits; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tablewise.llm.repair import repair_conversations, transcript_digests
from tablewise.llm.turn_edits import CLOSING, cheapest_edits, costs

SCHEMA = "conv_id long, turn long, role string, text string, cost long, audit string, place long"
AFTER = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def search(turns):
    """Cost, edits and turns of the cheapest repair, from turns (role, text, fault), by Dijkstra's algorithm."""
    heap, seen = [(0, "", 0, ())], set()
    while True:
        cost, edits, k, made = heapq.heappop(heap)
        state = made[-1][0][:1] if made else ""
        if (k, state) in seen:
            continue
        seen.add((k, state))
        if k == len(turns) and state in ("", "a"):
            return cost, edits, list(made)
        heapq.heappush(heap, (cost + 2, edits + "I", k, (*made, (AFTER[state], ""))))
        if k == len(turns):
            continue
        role, text, fault = turns[k]
        heapq.heappush(heap, (cost + 3, edits + "D", k + 1, made))
        if fault in (None, "truncated"):
            cost += fault == "truncated"
            heapq.heappush(heap, (cost + 2, edits + "R", k + 1, (*made, (AFTER[state], text))))
            if role[:1] == AFTER[state][:1] or (state == "" and role[:1] == "s"):
                heapq.heappush(heap, (cost, edits + "K", k + 1, (*made, (role, text))))


def expected(rows):
    rows = sorted(((t is not None, t or 0), r or "", x or "") for t, r, x in rows)
    numbers = {t for (known, t), _, _ in rows if known}
    seen, turns = set(), []
    for _, role, text in rows:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        turns.append((role, text, "blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated"))
        seen.add((role, text))
    cost, edits, made = search(turns)
    faults = [sum(f == name for *_, f in turns) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, *_), (b, *_) in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults, illegal, cost, edits), made


def test_runs_cost_what_single_turns_cost():
    r = random.Random(5)
    for _ in range(300):
        symbols = [s for _ in range(4) for s in [r.randrange(16)] * r.randint(0, 9)]
        edits, _ = cheapest_edits(symbols)
        turns = [("suax"[s // 4], str(k), (None, "blank", "duplicate", "truncated")[s % 4]) for k, s in enumerate(symbols)]
        assert search(turns)[:2] == (min(a + b for a, b in zip(costs(symbols)[0], CLOSING)), edits)


def test_repairs_equal_a_plain_search_however_conversations_are_cut(spark):
    r = random.Random(6)
    conversations = defaultdict(list)
    for conv in [None, *range(60)]:
        for k in range(r.choice([1, 3, 6, 30])):
            for _ in range(r.choice([0, 1, 1, 1, 2])):
                conversations[conv].append((r.choice([None, k, k, k, k]), r.choice(["user", "user", "assistant", "assistant", "system", "tool", "", None]),
                                            r.choice([f"text {k}.", f"text {k}", "Again!", "", " \n", None, "é? \t"])))
    turns = spark.createDataFrame([(c, *t, 9, "clash", 9) for c, ts in conversations.items() for t in ts], SCHEMA)
    want = {c: expected(ts) for c, ts in conversations.items()}
    for piece in (4096, 4):
        faults, repaired = repair_conversations(turns, piece)
        assert {row.conv_id: tuple(row)[1:] for row in faults.collect()} == {c: w for c, (w, _) in want.items()}
        made = defaultdict(list)
        for row in repaired.orderBy("place").collect():
            made[row.conv_id].append((row.role, row.text))
        assert made == {c: m for c, (_, m) in want.items() if m}
    digests = {row.conv_id: row.sha256 for row in transcript_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(f"{a}:{b}" for a, b in m).encode()).hexdigest() for c, m in made.items()}


def test_a_conversation_that_fills_the_table_and_an_empty_table(spark):
    long = spark.range(20_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                      F.concat(F.lit("Turn "), F.col("id"), F.lit(".")).alias("text"))
    faults, repaired = repair_conversations(long, 1000)
    assert [tuple(r) for r in faults.collect()] == [(1, 0, 0, 0, 0, 0, 0, "K" * 20_000)]
    assert repaired.count() == 20_000
    faults, repaired = repair_conversations(long.limit(0))
    assert (faults.count(), repaired.count(), transcript_digests(repaired).count()) == (0, 0, 0)
