"""Repair conversations whose turns are missing, repeated, cut off or in the wrong role.

A sound conversation may begin with a system turn, then user and assistant take turns,
and the assistant has the last word.  Edits turn a damaged one into a sound one: keep a
turn, give it the other role, delete it or insert an empty one.  The cheapest edits
are wanted and, of equally cheap ones, those whose initials come first in the alphabet.

They are found as Knuth's lightest derivation.  An item says that the edits so far cover
some turns and leave the conversation in some state; its weight is their cost and then their
initials, the audit.  An agenda hands out items from the lightest on.  As no deduction ever
makes an item lighter, an item is final when it is first handed out.

A long conversation is cut into blocks of turns.  Within each block the lightest way from
every state to every other is derived on its own; a way so far and a way through the next
block are then the two premises from which the whole is deduced.  So the work on a single
huge conversation is spread out too, and only small rows are chained per conversation.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..shipping import ship_package

BLOCK_TURNS = 1024
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# States, by what came last: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = "-sua"
_NEXT = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
_ROLE = {USER: "user", ASSISTANT: "assistant"}

FAULTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]
REPORT = ", ".join(f"{c} long" for c in [*FAULTS, "cost"]) + ", audit string"
BLANKS = " \t\n\x0b\f\r"

Way = tuple[int, str]


@functools.lru_cache(1 << 16)
def lightest_ways(turns: str, entry: str) -> dict[str, Way]:
    """Cost and audit of the lightest way through some turns, by the state it ends in.

    A turn is the initial of its role, in upper case if it is cut off; ``x`` must go.
    """
    agenda, final = [(0, "", 0, entry)], {}
    while agenda:
        cost, audit, at, state = heapq.heappop(agenda)
        if (at, state) in final:
            continue
        final[at, state] = cost, audit
        onward = _NEXT[state]
        heapq.heappush(agenda, (cost + INSERT, audit + "I", at, onward))
        if at == len(turns):
            continue
        heapq.heappush(agenda, (cost + DELETE, audit + "D", at + 1, state))
        turn = turns[at]
        if turn == "x":
            continue
        fault = TRUNCATED if turn.isupper() else 0
        heapq.heappush(agenda, (cost + fault + RELABEL, audit + "R", at + 1, onward))
        role = turn.lower()
        if role == onward or (role == SYSTEM and state == START):
            heapq.heappush(agenda, (cost + fault, audit + "K", at + 1, role))
    return {state: way for (at, state), way in final.items() if at == len(turns)}


def _ordered(rows: DataFrame) -> DataFrame:
    """Rows with what their order and copies are told by: ``_head`` and ``_key``.  Turns come
    in order, null first; those of one turn by role and text, copies side by side."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).withColumns(
        {"_head": F.substring("text", 1, 40), "_key": F.hex(F.concat(F.unhex(F.hex(F.xxhash64("role", "text"))),
                                                                     F.unhex(F.hex(F.xxhash64("text", F.lit("again"), "role")))))})


_ORDER = ["turn", "role", "_head", "_key"]


def _block(turn: Column) -> Column:
    return F.coalesce(F.floor(turn / BLOCK_TURNS).cast("long"), F.lit(-(1 << 62)))


def _through_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns (conv_id, block, turn, initial, fault) to one row per block: its counts
    and the lightest ways through it."""
    now, turns, roles, faults, numbers = None, [], [], [], set()

    def finished() -> dict:
        codes = "".join(turns)
        ways = {entry: lightest_ways(codes, entry) for entry in _NEXT}
        known = numbers - {None}
        return {
            "conv_id": now[0], "block": now[1], "first": roles[0], "last": roles[-1], "low": min(known, default=None),
            "high": max(known, default=None), "turns": len(known), **{f: faults.count(f) for f in FAULTS[1:4]},
            "illegal": _illegal(roles), "ways": [(a, b, *way) for a, found in ways.items() for b, way in found.items()]}

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [r | {"ways": "\n".join(f"{a}{b}{cost} {audit}" for a, b, cost, audit in r["ways"])} for r in rows], _BLOCKS)

    for batch in batches:
        done = []
        for conv_id, block, turn, role, fault in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if (conv_id, block) != now:
                if turns:
                    done.append(finished())
                now, turns, roles, faults, numbers = (conv_id, block), [], [], [], set()
            roles.append(role)
            faults.append(fault)
            numbers.add(turn)
            code = role if role in ("s", "u", "a") else "o"
            turns.append("x" if fault in ("blank", "duplicate") else code.upper() if fault else code)
        yield batch_of(done)
    if turns:
        yield batch_of([finished()])


def _illegal(roles: list[str]) -> int:
    """How many neighbouring roles may not follow each other."""
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))


_COUNTS = ["low", "high", "turns", *FAULTS[1:]]
_BLOCKS = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("first", pa.string()), ("last", pa.string()),
                     *[(c, pa.int64()) for c in _COUNTS], ("ways", pa.string())])


def _through_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted blocks to one report per conversation."""
    now, ways, counts, last = None, {}, {}, None

    def finished() -> dict:
        cost, audit = min(ways[end] for end in (START, ASSISTANT) if end in ways)
        gaps = counts["high"] - counts["low"] + 1 - counts["turns"] if counts["turns"] else 0
        return {"conv_id": now[0], "gaps": gaps, **{f: counts[f] for f in FAULTS[1:]}, "cost": cost, "audit": audit}

    schema = pa.schema([(c, pa.int64()) for c in ["conv_id", *FAULTS, "cost"]] + [("audit", pa.string())])
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if now != (row["conv_id"],):
                if now:
                    done.append(finished())
                now, ways, last = (row["conv_id"],), {START: (0, "")}, None
                counts = {"low": None, "high": None} | dict.fromkeys(_COUNTS[2:], 0)
            onward: dict[str, Way] = {}
            for line in row["ways"].split("\n"):
                entry, end, (cost, _, audit) = line[0], line[1], line[2:].partition(" ")
                if entry in ways:
                    way = ways[entry][0] + int(cost), ways[entry][1] + audit
                    onward[end] = min(way, onward.get(end, way))
            ways = onward
            for name in _COUNTS[2:]:
                counts[name] += row[name]
            counts["illegal"] += _illegal([last, row["first"]]) if last is not None else 0
            for name, least in (("low", min), ("high", max)):
                counts[name] = least((n for n in (counts[name], row[name]) if n is not None), default=None)
            last = row["last"]
        yield pa.RecordBatch.from_pylist(done, schema)
    if now:
        yield pa.RecordBatch.from_pylist([finished()], schema)


def diagnose(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation (conv_id, turn, role, text), and its cheapest repair.

    Returns per conv_id: ``gaps``, the turn numbers missing between the least and the
    greatest; the turns that are ``blank``, a ``duplicate`` of an earlier one in role and text, or
    ``truncated``, not ending in ``.``, ``!`` or ``?``, each counted by the first of these that holds;
    ``illegal``, neighbouring roles that may not follow each other; ``cost`` and ``audit`` of the
    repair.  A null role or text counts as empty.
    """
    ship_package(conversations.sparkSession)
    stripped = F.btrim("text", F.lit(BLANKS))
    turns = _ordered(conversations).select(
        "conv_id", *_ORDER, (stripped == "").alias("blank"), F.right(stripped, F.lit(1)).isin(".", "!", "?").alias("ended"))
    turns = turns.withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "_key").orderBy("turn")) > 1)
    fault = F.when(F.col("blank"), "blank").when(F.col("copy"), "duplicate").when(~F.col("ended"), "truncated")
    turns = turns.select(
        "conv_id", _block(F.col("turn")).alias("block"), *_ORDER, F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    turns = turns.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", *_ORDER)
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    blocks = turns.select("conv_id", "block", "turn", "initial", "fault").mapInArrow(
        _through_blocks, f"conv_id long, block long, first string, last string, {counts}, ways string")
    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(
        _through_conversations, f"conv_id long, {REPORT}")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple[str, str]]]]:
    """The repaired turns (role, text) from sorted rows, a few at a time, with the report of
    their conversation.  Each conversation's report comes before its turns."""
    report, audit, at, state = None, "", 0, START

    def inserted() -> list[tuple[str, str]]:
        nonlocal at, state
        found = []
        while audit[at : at + 1] == "I":
            at, state = at + 1, _NEXT[state]
            found.append((_ROLE[state], ""))
        return found

    for batch in batches:
        columns = [batch.column(k).to_pylist() for k in range(4)]
        for conv_id, role, text, found in zip(*columns, strict=True):
            if found is not None:
                report, audit, at, state = (conv_id, found), found["audit"], 0, START
                yield report, inserted()
                continue
            edit, at = audit[at], at + 1
            lines = []
            if edit != "D":
                state = role[:1] if edit == "K" else _NEXT[state]
                lines.append((role if edit == "K" else _ROLE[state], text))
            yield report, lines + inserted()


def _with_reports(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """Turns in order, each conversation's report before them: conv_id, role, text, report."""
    names = [*FAULTS, "cost", "audit"]
    turns = _ordered(conversations).withColumn("report", F.lit(None).cast(f"struct<{REPORT.replace(' ', ':').replace(',:', ',')}>"))
    heads = reports.select("conv_id", F.struct(*names).alias("report"))
    both = turns.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", F.col("report").isNull(), *_ORDER).select("conv_id", "role", "text", "report")


def repair(conversations: DataFrame) -> DataFrame:
    """The repaired turns of all conversations: conv_id, turn (from 0), role, text."""
    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, place, rows = None, 0, []
        schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        for report, lines in _repaired(batches):
            if report is not now:
                now, place = report, 0
            for role, text in lines:
                rows.append({"conv_id": report[0], "turn": place, "role": role, "text": text})
                place += 1
            if len(rows) > 1000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    return _with_reports(conversations, diagnose(conversations)).mapInArrow(turns, "conv_id long, turn long, role string, text string")


def repair_digests(conversations: DataFrame) -> DataFrame:
    """The reports of :func:`diagnose` with ``repaired_sha256``, the digest of the repaired
    turns as lines ``role:text`` joined by line ends.  Turns are hashed as they pass by."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.int64()) for c in ["conv_id", *FAULTS, "cost"]] + [("audit", pa.string()), ("repaired_sha256", pa.string())])
        now, mark, rows, begun = None, None, [], False
        for report, lines in _repaired(batches):
            if report is not now:
                if now:
                    rows.append({"conv_id": now[0], **now[1], "repaired_sha256": mark.hexdigest()})
                if len(rows) > 1000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
                now, mark, begun = report, hashlib.sha256(), False
            for role, text in lines:
                mark.update(f"{chr(10) * begun}{role}:{text}".encode())
                begun = True
        if now:
            rows.append({"conv_id": now[0], **now[1], "repaired_sha256": mark.hexdigest()})
        yield pa.RecordBatch.from_pylist(rows, schema)

    return _with_reports(conversations, diagnose(conversations)).mapInArrow(digests, f"conv_id long, {REPORT}, repaired_sha256 string")
