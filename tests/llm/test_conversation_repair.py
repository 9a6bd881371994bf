"""Conversation repair against trying every list of edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from actibin.llm import conversation_repair


def apply(edits: str, turns: list[tuple[str, str]]) -> list[tuple[str, str]] | None:
    """The turns after the edits; None if these do not fit them."""
    out, left = [], list(turns)
    for edit in edits:
        needed = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if edit == "I":
            out.append((needed, ""))
            continue
        if not left:
            return None
        role, text = left.pop(0)
        if edit != "D":
            out.append((role if edit == "K" else needed, text))
    return None if left else out


def best_repair(turns: list[tuple[str, str]], faults: list[str | None]) -> tuple[int, str]:
    found = []
    for size in range(len(turns), len(turns) + 3):
        for edits in map("".join, itertools.product("DIKR", repeat=size)):
            out = apply(edits, turns)
            if out is None or not re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
                continue
            done = edits.replace("I", "")
            if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(done, faults, strict=True)):
                continue
            late = sum(e != "D" and f == "truncated" for e, f in zip(done, faults, strict=True))
            found.append((3 * (edits.count("I") + edits.count("R") + late) + 4 * edits.count("D"), edits))
    return min(found)


def faults_of(turns: list[tuple[str, str]]) -> list[str | None]:
    out, seen = [], set()
    for turn in turns:
        text = turn[1].strip(" \t\n\x0b\f\r")
        out.append("blank" if not text else "duplicate" if turn in seen else None if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


def made_up(pick: random.Random) -> list[tuple[int | None, str | None, str | None]]:
    """A made-up conversation with faults of every kind."""
    places = sorted(pick.choices([*range(7), 2000, 5000], k=pick.randint(1, 4)))
    turns = {(n, pick.choice(["user", "assistant", "system", "assistant", "tool", None]), pick.choice(["Yes.", "No!", "Well", " ", "", None, "Why? \n"]))
             for n in places}
    turns = sorted(turns, key=lambda t: (t[0], t[1] or "", t[2] or ""))
    return turns + turns[-1:] * pick.choice([0, 0, 0, 1])


def test_repairs_equal_the_best_of_all_edits(spark):
    pick = random.Random(4)
    conversations = {k: made_up(pick) for k in range(120)} | {None: [(None, "user", "Hello."), (3, "assistant", "Hello.")]}
    rows = [(k, *t, "x") for k, turns in conversations.items() for t in turns]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(4)
    got = {r.conv_id: r for r in conversation_repair.repair_digests(table).collect()}
    assert got.keys() == conversations.keys()
    repaired = {}
    for r in conversation_repair.repair(table).orderBy("turn").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv_id, turns in conversations.items():
        said = [(role or "", text or "") for _, role, text in turns]
        faults, numbers = faults_of(said), {n for n, *_ in turns} - {None}
        cost, audit = best_repair(said, faults)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(said))
        out = apply(audit, said)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        assert tuple(got[conv_id]) == (
            conv_id, max(numbers) - min(numbers) + 1 - len(numbers), *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, digest), (conv_id, turns)
        assert repaired.get(conv_id, []) == out


def test_blocks_do_not_change_the_repair(spark, monkeypatch):
    pick = random.Random(9)
    rows = [(1, n, pick.choice(["user", "assistant"]), f"Turn {n}{pick.choice('.!?-')}") for n in range(700)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = conversation_repair.repair_digests(table).collect()
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", 16)
    assert conversation_repair.repair_digests(table).collect() == whole
    assert conversation_repair.repair_digests(table.limit(0)).count() == 0
