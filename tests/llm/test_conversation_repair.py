"""The chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from tarmac.llm import conversation_repair
from tarmac.llm.conversation_repair import conversation_hashes, repair_plan, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        filled = (text or "").strip(" \t\n\v\f\r")
        found.append("blank" if not filled else "duplicate" if (role, text) in seen else "truncated" if filled[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def plain(turns):
    """The cheapest repair by a search over all edits, with their texts compared as a whole."""
    found, done = faults(turns), set()
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in ("", "a"):
            return cost, audit, out
        due = DUE[state]
        heapq.heappush(heap, (cost + 3, audit + "I", i, due, out + (f"{NAMES[due]}:",)))
        if i < len(turns):
            _, role, text = turns[i]
            cut = 3 * (found[i] == "truncated")
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state, out))
            if found[i] not in ("blank", "duplicate"):
                heapq.heappush(heap, (cost + 3 + cut, audit + "R", i + 1, due, out + (f"{NAMES[due]}:{text}",)))
                initial = (role or "")[:1]
                if initial == due or (initial, state) == ("s", ""):
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, initial, out + (f"{role}:{text}",)))


def made_up(seed, n):
    pick = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    texts = ["Yes.", "No?", "cut off", "", " \n", None] + [f"Text {i}." for i in range(n)]
    return sorted(
        ((pick.choice([None, *range(n)]), pick.choice(roles), pick.choice(texts)) for _ in range(n)),
        key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""),
    )


@pytest.mark.parametrize("bits", [1, 16])
def test_repairs_match_a_search_over_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", bits)
    conversations = {i: made_up(i, 1 + i % 13) for i in range(60)}
    conversations[None] = [(0, "user", "Hi."), (1, "assistant", "Hello."), (1, "assistant", "Hello.")]
    conversations[100] = [(None, None, None)] * 3
    conversations[101] = [(7, "system", "x" * 300_000 + ".")]
    rows = [(c, *t) for c, turns in conversations.items() for t in turns]
    random.Random(0).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).withColumn("copy", F.lit("clash")).withColumn("block", F.lit(1))
    edited, reports = repair_plan(table)
    hashes = {r["conv_id"]: r["sha256"] for r in conversation_hashes(repaired_turns(table, edited)).collect()}
    reports = {r["conv_id"]: r for r in reports.collect()}
    assert reports.keys() == conversations.keys()
    for c, turns in conversations.items():
        cost, audit, out = plain(turns)
        numbers = {t for t, _, _ in turns if t is not None}
        initials = [(r or "x")[0] for _, r, _ in turns]
        found = faults(turns)
        assert reports[c].asDict() == {
            "conv_id": c, "cost": cost, "audit": audit,
            "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            **{kind: found.count(kind) for kind in ("blank", "duplicate", "truncated")},
        }
        assert hashes.get(c) == (hashlib.sha256("\n".join(out).encode()).hexdigest() if out else None)


def test_an_empty_table(spark):
    edited, reports = repair_plan(spark.createDataFrame([], SCHEMA))
    assert reports.count() == 0
    assert conversation_hashes(repaired_turns(spark.createDataFrame([], SCHEMA), edited)).count() == 0
