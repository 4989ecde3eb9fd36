"""Conversation repair against a search over all edits, on made-up, deliberately broken conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from surveycat.llm import turn_repair as tr

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Cost, letters and result of the best edits, by a search that always extends the cheapest and then the least letters."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, letters, at, last, out = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, letters, out
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in set(NEXT[last]) - {"s"}:
            heapq.heappush(queue, (cost + 3, letters + "I", at, role, (*out, (FULL[role], ""))))
        if at < len(rows):
            role, text, must_go, broken = rows[at]
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, last, out))
            for given in NEXT[last] if not must_go else "":
                if role[:1] == given:
                    heapq.heappush(queue, (cost + 3 * broken, letters + "K", at + 1, given, (*out, (role, text))))
                if given != "s":
                    heapq.heappush(queue, (cost + 3 + 3 * broken, letters + "R", at + 1, given, (*out, (FULL[given], text))))
    raise AssertionError


def expected(turns):
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, rows, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        rows.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {t for t, *_ in turns if t is not None}
    pairs = zip(rows, rows[1:], strict=False)
    cost, audit, out = cheapest(rows)
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
            "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs), "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()}


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(4)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None, ""], ["a.", "b!", "c", " ", None, "d? \n", "e.", "f"]
    made = {key: [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.")
                  for _ in range(rng.randrange(1, 14))] for key in [*range(150), None]}
    made[900] = [(i, rng.choice(roles[:4]), f"{i % 150}" + rng.choice(["", "."])) for i in range(900)]  # longer than a partition
    made[901] = [(5, "user", "again.")] * 300
    return made


def test_repair_equals_search(spark, conversations):
    rows = [(key, *turn, "x") for key, turns in conversations.items() for turn in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        repaired = tr.repair_conversations(frame)
        assert repaired.filter("conv_id = 900").count() > 1
        got = {r["conv_id"]: r.asDict() for r in tr.repair_report(repaired).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert got.keys() == conversations.keys()
    for key, turns in conversations.items():
        assert got[key] == {"conv_id": key, **expected(turns)}, turns


def test_repaired_turns_are_legal(spark, conversations):
    rows = [(str(key), *turn) for key, turns in conversations.items() if key not in (900, None) for turn in turns]
    repaired = tr.repair_conversations(spark.createDataFrame(rows, "name string, turn int, role string, text string"), "name")
    orders = {r["name"]: "" for r in repaired.collect()}
    for row in repaired.orderBy("part").collect():
        orders[row["name"]] += "".join(t["role"][0] for t in row["turns"])
    assert len(orders) == len(conversations) - 2 and all(re.fullmatch("(s?(ua)+)?", order) for order in orders.values())


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert tr.repair_report(tr.repair_conversations(empty)).count() == 0
