"""Repair conversations whose turns were lost, repeated, cut off or given the wrong role.

A sound conversation is empty, or one system turn at most followed by pairs of
a user and an assistant turn.  Any other is brought into that form by the
cheapest edits: each turn is kept, given another role or deleted, and empty
turns are inserted where one is missing.

The cheapest edits are a lightest derivation, found with Knuth's agenda.  An
item says what it costs to repair the last turns of a conversation, given the
role before them.  Every edit derives one item from another, and never makes
it cheaper, so the first derivation taken from the agenda for an item is its
best one, and the search ends with the item for the whole conversation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # what edits cost, and what a cut-off turn costs unless it is deleted

# The role before a turn, as its initial; "" is the start of the conversation.
FOLLOWS = {"s": [""], "u": ["", "s", "a"], "a": ["u"]}
ROLES = {"u": "user", "a": "assistant"}

BLANKS = " \t\n\v\f\r"


class Turn(NamedTuple):
    """What an edit needs to know of a turn."""

    initial: str
    must_go: bool = False
    cut_off: bool = False


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The least cost of a repair and its edits: ``K``\\ eep, ``R``\\ elabel, ``D``\\ elete or ``I``\\ nsert.

    Of equally cheap repairs, the one whose edits come first in the alphabet.
    All edits that derive an item have different letters, so the letter alone
    settles ties.  Items of equal cost leave the agenda by the number of
    turns they cover, as keeping a turn costs nothing.
    """
    agenda: list[tuple[int, int, str, str, str]] = [(0, 0, "", "", ""), (0, 0, "", "a", "")]
    best: dict[tuple[int, str], tuple[str, str]] = {}
    goal = (len(turns), "")
    while goal not in best:
        cost, covered, edit, before, after = heapq.heappop(agenda)
        if (covered, before) in best:
            continue
        best[covered, before] = edit, after
        for role in FOLLOWS.get(before, []) if before in ROLES else []:
            heapq.heappush(agenda, (cost + INSERT, covered, "I", role, before))
        if covered == len(turns):
            continue
        turn = turns[-1 - covered]
        heapq.heappush(agenda, (cost + DELETE, covered + 1, "D", before, before))
        if turn.must_go:
            continue
        cost += CUT_OFF * turn.cut_off
        for role in FOLLOWS.get(before, []):
            if turn.initial == before:
                heapq.heappush(agenda, (cost, covered + 1, "K", role, before))
            elif before in ROLES:
                heapq.heappush(agenda, (cost + RELABEL, covered + 1, "R", role, before))
    edits, item = [], goal
    while best[item][0]:
        edit, after = best[item]
        edits.append(edit)
        item = item[0] - (edit != "I"), after
    return cost, "".join(edits)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """Roles and texts after the edits."""
    repaired, rest, before = [], iter(turns), ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        before = role[:1] if edit == "K" else "a" if before == "u" else "u"
        repaired.append((role if edit == "K" else ROLES[before], text))
    return repaired


REPAIR = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long",
          "audit": "string", "repaired": "array<struct<role:string,text:string>>"}


def _repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """The values of ``REPAIR`` for one conversation."""
    seen: set[tuple[str, str]] = set()
    faults, blank, duplicate, truncated = [], 0, 0, 0
    for role, text in turns:
        said = text.rstrip(BLANKS)
        repeated = (role, text) in seen
        seen.add((role, text))
        must_go, cut_off = not said or repeated, bool(said) and not repeated and said[-1] not in ".!?"
        blank, duplicate, truncated = blank + (not said), duplicate + (bool(said) and repeated), truncated + cut_off
        faults.append(Turn(role[:1], must_go, cut_off))
    known = {n for n in numbers if n is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in zip(faults, faults[1:]))
    cost, audit = cheapest_edits(faults)
    return gaps, blank, duplicate, truncated, illegal, cost, audit, apply_edits(turns, audit)


def repair_conversations(turns: DataFrame, most_bytes: int = 4_000_000) -> DataFrame:
    """One row for each ``conv_id`` with the faults found, the edits made and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Returns ``conv_id``, ``gaps`` (numbers missing between the
    first and the last turn), ``blank``, ``duplicate`` and ``truncated``
    (turns by their first fault: nothing said, said before by the same role,
    or not ending in ``.``, ``!`` or ``?``), ``illegal`` (turns that can't
    follow the one before), ``cost``, ``audit`` (the edits' letters) and
    ``repaired``, an array of roles and texts.

    Turns are ordered by ``turn``, nulls first, and ties by role and text.
    Null roles and texts are empty, repeated rows are repeated turns, and
    rows without a ``conv_id`` form one conversation.  An empty table gives
    an empty result.  Each task reads its conversations one after the other,
    so one conversation has to fit in its memory, not all of them; results
    leave it in batches of about ``most_bytes``.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ordered = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *text).repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    out = ", ".join(f"{name}: {kind}" for name, kind in REPAIR.items())
    schema = turns.select("conv_id", F.lit(None).cast(f"struct<{out}>").alias("r")).select("conv_id", "r.*").schema
    repaired = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, numbers, said = None, [], []
        for batch in batches:
            for conv_id, number, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if numbers and conv_id != current:
                    yield current, *_repair(numbers, said)
                    numbers, said = [], []
                current = conv_id
                numbers.append(number)
                said.append((role, text))
        if numbers:
            yield current, *_repair(numbers, said)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, kinds = None, [pa.int64()] * 6 + [pa.string(), repaired]

        def rows(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found))
            said = [[{"role": role, "text": text} for role, text in turns] for turns in columns[-1]]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], ids), *(
                pa.array(c, k) for c, k in zip([*columns[1:-1], said], kinds))], schema.names)

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal ids
            for batch in batches:
                ids = batch.schema.field(0).type
                yield batch

        found, size = [], 0
        for row in conversations(typed()):
            found.append(row)
            size += 100 + sum(len(text) for _, text in row[-1])
            if size > most_bytes:
                yield rows(found)
                found, size = [], 0
        if found:
            yield rows(found)

    return ordered.mapInArrow(work, schema)
