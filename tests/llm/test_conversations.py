"""Repair of conversations against a search over all edits. The turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tallystar.llm import conversations

FOLLOWING = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
NAMES = {"u": "user", "a": "assistant"}


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        spoken = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not spoken else "duplicate" if (role, text) in seen else "" if spoken[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append(fault)
    return found


def cheapest(turns):
    """Cost, audit and turns of the cheapest repair, found by trying edits in order of their cost."""
    found, done = faults(turns), set()
    waiting = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, last, kept = heapq.heappop(waiting)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, list(kept)
        follow = lambda role, price, letter, step, text: (last, role[:1]) in FOLLOWING and heapq.heappush(
            waiting, (cost + price, audit + letter, at + step, role[:1], (*kept, (role, text)))
        )
        for name in NAMES.values():
            follow(name, 3, "I", 0, "")
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(waiting, (cost + 4, audit + "D", at + 1, last, kept))
            if found[at] in ("", "truncated"):
                ending = 3 if found[at] else 0
                follow(role, ending, "K", 1, text)
                for name in NAMES.values():
                    follow(name, 3 + ending, "R", 1, text)


def report(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    return {r.conv_id: r for r in conversations.repair_report(table).collect()}


def test_random_conversations_match_a_full_search(spark):
    random = np.random.default_rng(5)
    pick = lambda values: values[int(random.integers(len(values)))]
    rows = []
    for conv_id in range(150):
        for turn in range(int(random.integers(1, 9))):
            if random.random() > 0.1:
                rows.append((conv_id, turn, pick(["user", "assistant", "user", "assistant", "system", "tool"]), pick(["Yes.", "no", "Why?", " \n", "Go!", "é"])))
    got = report(spark, rows)
    talks = defaultdict(list)
    for conv_id, turn, role, text in rows:
        talks[conv_id].append((turn, role, text))
    assert set(got) == set(talks)
    for conv_id, talk in talks.items():
        turns = [t[1:] for t in talk]
        numbers = [t[0] for t in talk]
        cost, audit, kept = cheapest(turns)
        count = Counter(faults(turns))
        illegal = sum((a[0][0] + b[0][0]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
        gaps = numbers[-1] - numbers[0] + 1 - len(numbers)
        want = (conv_id, gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, audit, digest)
        assert tuple(got[conv_id]) == want, turns


def test_nulls_repeated_turns_and_long_conversations(spark):
    long = [(3, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(25_000)]
    odd = [(1, None, None, None), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (None, 2, "user", "x" * 300_000 + ".")]
    got = report(spark, [*odd, *long, (4, None, "tool", "")])
    assert tuple(got[1])[1:-1] == (0, 1, 1, 0, 2, 11, "DKDI")
    assert got[None].audit == "KI" and got[None].cost == 3
    assert got[3].audit == "K" * 25_000 and got[3].cost == got[3].gaps == got[3].illegal == 0
    assert tuple(got[4])[1:] == (0, 1, 0, 0, 0, 4, "D", hashlib.sha256(b"").hexdigest())


def test_an_empty_table_gives_no_rows(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(table).count() == 0


def test_repaired_turns_stay_in_order(spark):
    table = spark.createDataFrame([(1, 2, "user", "So."), (1, 1, "tool", "Hm.")], "conv_id long, turn long, role string, text string")
    repaired = conversations.repair_conversations(table, conversations.plan_repairs(table))
    assert [tuple(r) for r in repaired.collect()] == [(1, 1, "user", "Hm."), (1, 2, "assistant", "So.")]
    assert repaired.where(F.col("place") > 2).count() == 0
