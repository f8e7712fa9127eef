"""The prefix tree against one built with dictionaries, and its rollup against plain sums."""

import hashlib
import random

import numpy as np
import pytest

from shelfcast.llm.prefix_tree import prefix_nodes, subtree_totals


def expected(conversations):
    """Rows of the tree of {conv_id: [(role, text), ...]}."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) if below else 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(i for i in ids if len(conversations[i]) == len(node)))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children.get(node, [])),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("branch", [1, 4, 10_000])
def test_same_as_dictionaries(spark, branch):
    rng = random.Random(branch)
    said = ["", "hi", "hi ", "grüß", "no"]  # made-up turns
    conversations = {i: [(rng.choice(["user", "assistant"]), rng.choice(said)) for _ in range(rng.choice([0, 1, 2, 5]))] for i in range(120)}
    conversations |= {i: [("user", "hello")] * 3 + [("user", str(i % 7))] for i in range(200, 260)}
    conversations[300] = [("user", "a")] * 500
    rows = [(i, t, role or None, text or None, "x") for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows = [(i, None if t == 0 else t, *rest) for i, t, *rest in rows] + [(None, 1, "user", "no id", "x")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id int")
    found = prefix_nodes(turns, ids, branch=branch)
    assert sorted(map(tuple, found.collect()), key=str) == expected(conversations)


def test_no_conversations(spark):
    assert prefix_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_totals_of_random_forests():
    rng = np.random.default_rng(3)
    for _ in range(300):
        n = int(rng.integers(0, 60))
        parent, depth = np.full(n, -1), np.zeros(n, int)
        for i in range(1, n):
            if rng.random() < 0.9:
                parent[i] = rng.integers(max(0, i - rng.integers(1, 9)), i)
                depth[i] = depth[parent[i]] + 1
        weights = rng.integers(-5, 9, (n, 2))
        want = weights.copy()
        for i in range(n - 1, -1, -1):
            if parent[i] >= 0:
                want[parent[i]] += want[i]
        mixed = rng.permutation(n)
        place = np.argsort(mixed)
        moved = np.where(parent[mixed] >= 0, place[parent[mixed]], -1)
        assert (subtree_totals(moved, depth[mixed], weights[mixed]) == want[mixed]).all()
