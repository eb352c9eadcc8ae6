"""Repaired conversations against a plain search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from wharf.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(turns: list[tuple[str, str]]) -> dict:
    """``turns`` are (role, text) in order; every way of editing them is compared, cheapest first and then by its letters."""
    faults, seen = [], set()
    for role, text in turns:
        shown = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    best: dict[str, tuple] = {}
    # By what stands last ("" at the start): cost, audit and repaired turns so far.
    ways = {"": (0, "", ())}

    def better(ways, state, way):
        if state not in ways or way[:2] < ways[state][:2]:
            ways[state] = way

    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    for i in range(len(turns) + 1):
        for _ in range(4):
            for state, (cost, audit, out) in list(ways.items()):
                to = follows[state]
                better(ways, to, (cost + 3, audit + "I", (*out, (names[to], ""))))
        if i == len(turns):
            break
        (role, text), fault, after = turns[i], faults[i], {}
        for state, (cost, audit, out) in ways.items():
            better(after, state, (cost + 4, audit + "D", out))
            if fault in ("", "truncated"):
                extra, to = 3 * (fault == "truncated"), follows[state]
                if role[:1] == to or (state == "" and role[:1] == "s"):
                    better(after, role[:1], (cost + extra, audit + "K", (*out, (role, text))))
                if role[:1] != to:
                    better(after, to, (cost + extra + 3, audit + "R", (*out, (names[to], text))))
        ways = after
    cost, audit, out = min((ways[s] for s in ("", "a") if s in ways), key=lambda w: w[:2])
    initials = [r[:1] for r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    counts = {f: faults.count(f) for f in ("blank", "duplicate", "truncated")}
    return {**counts, "illegal": illegal, "cost": cost, "audit": audit, "repaired": list(out)}


def check(found, rows):
    by_conversation: dict = {}
    for conv, turn, role, text in rows:
        by_conversation.setdefault(conv, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    assert len(found) == len(by_conversation)
    for r in found:
        turns = sorted(by_conversation[r["conv_id"]])
        got = {c: r[c] for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")}
        got["repaired"] = [tuple(t) for t in r["repaired"]]
        assert got == plain_repair([t[2:] for t in turns]), turns
        numbers = {t[1] for t in turns if t[0]}
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def made_up(rng: random.Random, conversations_: int, longest: int) -> list[tuple]:
    texts = ["Yes.", "No!", "why", "Why?", "", " \n", None, "end. ", "ä."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    return [
        (conv if conv else None, rng.choice([i, i, i, i + 3, None]), rng.choice(roles), rng.choice(texts))
        for conv in range(conversations_)
        for i in range(rng.randint(1, longest))
    ]


@pytest.mark.parametrize("longest", [3, 9, 60])
def test_same_repairs_as_plain_search(spark, longest):
    rows = made_up(random.Random(longest), 400 if longest < 60 else 40, longest)
    check(repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect(), rows)


def test_conversations_over_several_batches(spark):
    rows = made_up(random.Random(5), 30, 40)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        check(repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect(), rows)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_given_conversations_and_empty_table(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    check(repair_conversations(table.withColumn("key", F.lit("clash"))).collect(), [tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()])
    assert repair_conversations(table.limit(0)).count() == 0
