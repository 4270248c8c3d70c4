"""The trie of conversations and their repair, compared with plain versions on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from keyflow.llm.prefix_trie import build_prefix_trie
from keyflow.llm.turn_repair import Turn, cheapest_edits, repair_conversations

TURNS = "conv_id long, turn long, role string, text string"
TRIE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def in_order(rows):
    """Role and text of each conversation's turns, nulls as empty texts."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: tuple(t[2:] for t in sorted(turns)) for c, turns in conversations.items()}


def plain_trie(conversations):
    """The expected rows, from every beginning of every conversation."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = Counter(beginning[:-1] for beginning in members if beginning)
    leaves, saved = Counter(), Counter()
    for beginning, ids in members.items():
        words = len(beginning[-1][1].split()) if beginning else 0
        for depth in range(len(beginning) + 1):
            leaves[beginning[:depth]] += beginning not in children
            saved[beginning[:depth]] += (len(ids) - 1) * words
    return Counter((
        min(ids), len(b), min(members[b[:-1]]) if b else None, len(ids), children[b], leaves[b], saved[b],
        hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(b)).encode()).hexdigest(),
    ) for b, ids in members.items())


def made_up_turns():
    """Conversations that share beginnings: most have the same first turn, some end inside others, one is very long."""
    rng = random.Random(3)
    rows = []
    for conv_id in range(300):
        length = 150 if conv_id % 50 == 7 else rng.randrange(1, 6)
        for turn in range(length):
            said = "good morning to all" if turn == 0 and conv_id % 3 else f"{rng.choice('ab')} word{'s' * (turn % 3)}"
            rows.append((conv_id, turn, "user" if turn % 2 == 0 else "assistant", said if length < 100 else "on and on"))
    return rows + rows[:9] + [(7, None, None, None), (8, 2, "user", ""), (9, 1, None, "x")]


@pytest.mark.parametrize("merge_small_tasks", ["true", "false"])
def test_trie_equals_all_beginnings(spark, merge_small_tasks):
    rows = made_up_turns()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge_small_tasks)
    try:
        turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as depth", "'x' as path")  # names that the trie uses
        nodes = build_prefix_trie(turns, spark.range(303).withColumnRenamed("id", "conv_id"))
        assert nodes.columns == TRIE
        got = Counter(tuple(row) for row in nodes.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == plain_trie(in_order(rows) | {300: (), 301: (), 302: ()})


def test_trie_of_nothing_and_of_silence(spark):
    none = spark.createDataFrame([], TURNS)
    assert build_prefix_trie(none).count() == 0
    assert [tuple(row)[:7] for row in build_prefix_trie(none, spark.range(1).withColumnRenamed("id", "conv_id")).collect()] == [
        (0, 0, None, 1, 0, 1, 0)]


def plain_edits(turns):
    """The cheapest edits by recursion over the turns and at most two inserted turns between them."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @cache
    def best(at, role, inserted=0):
        found = [(0, "")] if at == len(turns) and role in ("", "a") else []
        def add(cost, edit, rest):
            if rest is not None:
                found.append((cost + rest[0], edit + rest[1]))
        for new in "ua":
            if inserted < 2 and (role, new) in after:
                add(3, "I", best(at, new, inserted + 1))
        if at < len(turns):
            initial, must_go, cut_off = turns[at]
            add(4, "D", best(at + 1, role))
            if not must_go:
                if (role, initial) in after:
                    add(3 * cut_off, "K", best(at + 1, initial))
                for new in "ua":
                    if (role, new) in after:
                        add(3 + 3 * cut_off, "R", best(at + 1, new))
        return min(found, default=None)

    return best(0, "")


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(5)
    for _ in range(2000):
        turns = tuple(Turn(rng.choice(["s", "u", "u", "a", "a", "t", ""]), rng.random() < 0.2, rng.random() < 0.2)
                      for _ in range(rng.randrange(9)))
        assert cheapest_edits(list(turns)) == plain_edits(turns), turns


def test_edits_of_a_very_long_conversation():
    cost, edits = cheapest_edits([Turn("u"), Turn("a")] * 20_000 + [Turn("u")])
    assert (cost, edits) == (3, "K" * 40_001 + "I")


def test_repaired_conversations(spark):
    rows = [  # made up: turns that were lost, repeated, cut off or given the wrong role
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Good day!"),
        (2, 0, "system", "Be kind."), (2, 3, "user", "Are you there?"), (2, 3, "user", "Are you there?"), (2, 4, "assistant", "I thi"),
        (3, 0, "user", " \t"), (3, 1, None, None),
        (4, None, "assistant", "So it is."), (4, None, "user", "Is it?"),
        (None, 5, "tool", "Done."), (None, 6, "assistant", "Fine."),
    ]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'mine' as audit", "0 as cost")
    got = {row["conv_id"]: tuple(row)[1:-1] + ([tuple(t) for t in row["repaired"]],) for row in repair_conversations(turns).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", [("user", "Hello."), ("assistant", "Good day!")]),
        2: (2, 0, 1, 1, 1, 7, "KKDK", [("system", "Be kind."), ("user", "Are you there?"), ("assistant", "I thi")]),
        3: (0, 2, 0, 0, 1, 8, "DD", []),
        4: (0, 0, 0, 0, 0, 6, "IKKI", [("user", ""), ("assistant", "So it is."), ("user", "Is it?"), ("assistant", "")]),
        None: (0, 0, 0, 0, 1, 3, "RK", [("user", "Done."), ("assistant", "Fine.")]),
    }
    assert repair_conversations(turns.limit(0)).count() == 0
