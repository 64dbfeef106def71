"""The prefix trie against one built turn by turn, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from trafficlens.llm import prefixes


def made_up_turns() -> dict[int, list[tuple]]:
    """Conversations with common starts of any length, copies, one long one, and some without turns."""
    rng = random.Random(4)
    trunk = [("user" if i % 2 == 0 else "assistant", f"turn {i}" * rng.randint(0, 3)) for i in range(30)]
    found = {}
    for i in range(5, 80):
        common = trunk[: rng.choice([0, 1, 1, 2, 5, 8, 9, 16, 21, 30])]
        found[i] = common + [(rng.choice(["user", None]), rng.choice(["a", "b", "", None])) for _ in range(rng.choice([0, 0, 1, 2, 4]))]
    return {**found, 3: trunk[:2] * 700, 200: [], 201: []}


def expected_nodes(conversations: dict[int, list[tuple]]) -> dict[tuple, tuple]:
    members = {}
    for conv_id, turns in conversations.items():
        clean = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(clean) + 1):
            members.setdefault(clean[:depth], []).append((conv_id, len(clean)))
    children, leaves, saved = {}, dict.fromkeys(members, 0), {}
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] = saved.get(node, 0) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] = saved.get(node[:-1], 0) + saved[node]
    least = lambda node: min(members[node])[0]
    ends = lambda node: ",".join(str(i) for i, n in sorted(members[node]) if n == len(node))
    return {
        (least(node), len(node)): (least(node[:-1]) if node else None, len(members[node]), children.get(node, 0), leaves[node], saved[node], hashlib.sha256(ends(node).encode()).hexdigest())
        for node in members
    }


@pytest.mark.parametrize("block", [1, 8])
def test_trie_as_built_turn_by_turn(spark, block):
    conversations = made_up_turns()
    rows = [(i, None if n == 0 else 3 * n, role, text, -1) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth long").repartition(3)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefixes.trie(turns, ids, block).collect()
    assert len({tuple(r)[:2] for r in found}) == len(found)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected_nodes(conversations)


def test_trie_of_nothing_and_of_conversations_without_turns(spark):
    turns = spark.createDataFrame([(None, 1, "user", "no id")], "conv_id long, turn long, role string, text string")
    assert prefixes.trie(turns).count() == 0
    ids = spark.createDataFrame([(2,), (10,), (None,)], "conv_id long")
    assert [tuple(r) for r in prefixes.trie(turns, ids).collect()] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,10").hexdigest())]
