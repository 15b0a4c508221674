"""The prefix tree of conversations against one built turn by turn."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tillscope.llm import prefix_trie

TURNS = "conv_id long, turns array<struct<role: string, text: string>>"


def plain_tree(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        inside = members[node]
        own = (len(inside) - 1) * len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(map(str, sorted(c for c in inside if len(conversations[c]) == len(node))))
        rows.append((
            min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children[node]),
            leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("turns_per_range", [7, 100_000])
def test_tree_equals_one_built_turn_by_turn(spark, monkeypatch, turns_per_range):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_RANGE", turns_per_range)
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", 3)
    rng = np.random.default_rng(2)
    # Made-up chat turns: few different ones, so that many conversations share openings; a third of all are equal.
    lines = [("user", "hello there"), ("assistant", "hello there"), ("user", ""), ("user", "a  b\tc ")]
    conversations = {int(i) - 20: tuple(lines[k] for k in rng.integers(0, 4, rng.integers(0, 7))) for i in range(200)}
    conversations |= {1000 + i: (lines[0], lines[1], lines[3]) for i in range(100)}
    conversations[5000] = (lines[1],) * 3000
    table = spark.createDataFrame([(c, list(t)) for c, t in conversations.items()] + [(None, [lines[0]])], TURNS)
    found = [tuple(r) for r in prefix_trie.prefix_tree(table).collect()]
    assert sorted(found, key=str) == sorted(plain_tree(conversations), key=str)


def test_no_conversations(spark):
    assert prefix_trie.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


def test_turns_are_ordered_and_filled(spark):
    rows = [(1, 2, "user", None), (1, None, None, "first"), (1, 1, "b", "y"), (1, 1, "b", "x"), (1, 1, "b", "x"), (None, 0, "a", "z")]
    table = spark.createDataFrame([(*r, "more") for r in rows], "conv_id long, turn int, role string, text string, turns string")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_trie.gather_turns(table).collect()}
    assert found == {None: [("a", "z")], 1: [("", "first"), ("b", "x"), ("b", "x"), ("b", "y"), ("user", "")]}
