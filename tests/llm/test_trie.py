from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from emberline.llm.trie import conversation_trie, find_closes, gather_turns, range_minima


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """A node per distinct beginning, by its definition."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                 sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_turns", [1, 7, 1 << 20])
def test_matches_the_plain_definition(spark, shard_turns):
    """Made-up turns from a small set, so that many conversations begin alike."""
    rng = random.Random(shard_turns)
    turn = lambda: (rng.choice(["user", "model", ""]), rng.choice(["", "hi", "öh 😀", "yes"]))
    conversations = {c * 37 - 500: [turn() for _ in range(rng.choice([0, 1, 2, 3, 6]))] for c in range(300)}
    conversations[7] = [("user", "x")] * 300
    conversations |= {c: [("user", "hot"), ("model", "reply")] for c in range(20_000, 22_500)}
    df = spark.createDataFrame(list(conversations.items()), "conv_id long, turns array<struct<role:string,text:string>>")
    got = conversation_trie(df.repartition(5), shard_turns).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, 2, "user", "b", 0), (1, None, None, "a", 1), (1, 3, "user", None, 2), (2, 1, "", "a", 3), (2, 1, "", "a", 4),
            (None, 1, "user", "x", 5)]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, turns int")
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(df).collect()}
    assert turns == {1: [("", "a"), ("user", "b"), ("user", "")], 2: [("", "a"), ("", "a")]}
    assert set(map(tuple, conversation_trie(gather_turns(df)).collect())) == plain_trie(turns)
    bare = spark.createDataFrame([(5, None), (None, []), (3, [])], "conv_id long, turns array<struct<role:string,text:string>>")
    assert set(map(tuple, conversation_trie(bare).collect())) == plain_trie({3: [], 5: []})
    assert conversation_trie(bare.where("false")).collect() == []


def test_long_trees():
    rng = np.random.default_rng(0)
    for n in (1, 2, 40, 3000):
        parents, steps, path = [], [], []
        for i in range(n):  # a random tree: close some nodes, open one
            for _ in range(rng.integers(0, len(path)) if len(path) > 1 and rng.random() < 0.3 else 0):
                steps.append(-1)
                path.pop()
            path.append(i)
            steps.append(1)
        excess = np.cumsum(steps + [-1] * len(path)).astype(np.int32)
        opens = np.flatnonzero(np.diff(np.concatenate([[0], excess])) == 1)
        want = [next(q for q in range(p + 1, len(excess)) if excess[q] < excess[p]) for p in opens]
        assert find_closes(excess, opens).tolist() == want
    values = rng.integers(0, 1000, 500)
    starts = rng.integers(0, 499, 300)
    stops = starts + 1 + (rng.random(300) * (500 - starts - 1)).astype(int)
    assert range_minima(values, starts, stops).tolist() == [values[a:b].min() for a, b in zip(starts, stops)]
