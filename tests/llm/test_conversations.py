"""Conversation repair against a search through all edits. The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tripyard.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, edits string"
PATTERN = re.compile("(s?(ua)+)?")
BEGUN = re.compile("(s?(ua)*u?)?")


def faults_of(turns: list[tuple]) -> list[str | None]:
    out, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns: list[tuple], faults: list[str | None]) -> tuple[int, str, list[str]]:
    """Cost, letters and result of the best repair, from a queue of all beginnings."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, letters, i, roles, result = heapq.heappop(queue)
        if i == len(turns) and PATTERN.fullmatch(roles):
            return cost, letters, list(result)
        if (i, roles[-2:]) in done:
            continue
        done.add((i, roles[-2:]))
        for role in ("user", "assistant"):
            if BEGUN.fullmatch(roles + role[0]):
                heapq.heappush(queue, (cost + 2, letters + "I", i, roles + role[0], (*result, f"{role}:")))
        if i == len(turns):
            continue
        _, own, text = turns[i]
        heapq.heappush(queue, (cost + 3, letters + "D", i + 1, roles, result))
        if faults[i] not in ("blank", "duplicate"):
            more = faults[i] == "truncated"
            for letter, role, price in (("K", own, 0), ("R", "user", 2), ("R", "assistant", 2)):
                if role and BEGUN.fullmatch(roles + role[0]):
                    heapq.heappush(queue, (cost + price + more, letters + letter, i + 1, roles + role[0], (*result, f"{role}:{text}")))
    raise AssertionError("deleting every turn is always possible")


def expected(turns: list[tuple]) -> tuple:
    turns = sorted(((t, r or " ", x or " ") if x != "" and r != "" else (t, " " if r is None else r, " " if x is None else x) for t, r, x in turns),
                   key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).hexdigest()))
    faults = faults_of(turns)
    cost, letters, result = cheapest(turns, faults)
    numbers = {t for t, _, _ in turns if t is not None}
    roles = [r[:1] for _, r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, letters, hashlib.sha256("\n".join(result).encode()).hexdigest())


def made_up_conversations(n: int) -> dict[int | None, list[tuple]]:
    rng = random.Random(7)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why", "Why?\n", "", " ", None, "ok.\t", "so"] + [f"Line {i}." for i in range(9)]
    out = {}
    for conversation in [None, *range(n)]:
        alternate = rng.random() < 0.5
        turns = rng.choice([1, 2, 3, 5, 8, 40])
        out[conversation] = [
            (None if rng.random() < 0.1 else rng.randrange(turns * 2), roles[i % 2] if alternate and rng.random() < 0.8 else rng.choice(roles), rng.choice(texts)) for i in range(turns)
        ]
    return out


@pytest.mark.parametrize("block_bits", [1, 10])
def test_repair_equals_a_full_search(spark, monkeypatch, block_bits):
    """With two turns to a block, nearly every conversation spans several; repeated rows, NULLs and ties are among them."""
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    made = made_up_conversations(250)
    rows = [(c, *turn, "own") for c, turns in made.items() for turn in turns]
    got = conversations.summarise(conversations.repair(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    assert {r["conv_id"]: tuple(r)[1:] for r in got} == {c: expected(turns) for c, turns in made.items()} and len(got) == len(made)


def test_repaired_turns_carry_their_texts(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", ""), (1, 3, "user", "Bye.")]
    edits = conversations.repair(spark.createDataFrame([(*r, None) for r in rows], SCHEMA)).collect()
    assert [(r["edit"], r["role"], r["text"]) for r in edits] == [
        ("K", "system", "Be kind."), ("I", "user", ""), ("K", "assistant", "Hello."), ("D", None, None), ("K", "user", "Bye."), ("I", "assistant", "")
    ]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.summarise(conversations.repair(none)).count() == 0
