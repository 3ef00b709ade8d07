"""The trie of conversations against one built by hand."""

import random
from hashlib import sha256

import numpy as np
import pytest

from churnscope.llm import conversation_trie as trie, storing


def by_hand(conversations):
    """Expected rows from lists of (role, text) per conversation."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        inner = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(conversations[c]) == len(path)))
        rows.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                  sum(len(p) == len(path) + 1 for p in below), sum(p not in inner for p in below),
                  sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("seed", range(4))
def test_trie_of_random_conversations(spark, monkeypatch, seed):
    monkeypatch.setattr(trie, "SHARD_NODES", 20)  # many shards with common nodes
    if seed % 2:
        monkeypatch.setattr(storing.join_frequent, "__defaults__", (5,))  # common keys apart from rare ones
    chosen = random.Random(seed)
    # Made-up turns; few different ones, so that openings are shared, and some conversations without any.
    conversations = {c: [(chosen.choice(["user", "assistant"]), chosen.choice(["", "é", "hello"])) for _ in range(chosen.choice([0, 1, 2, 3, 9]))]
                     for c in chosen.sample(range(20_000), 150)}
    for c in range(30_000, 30_060):  # copies of one conversation
        conversations[c] = conversations[min(conversations)] + [("user", "again")] * 5
    rows = [(c, None if i == 0 else i * 3, *(x or None for x in t), "x") for c, turns in conversations.items() for i, t in enumerate(turns)]
    chosen.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations] * 2 + [(None,)], "conv_id long")
    got = list(map(tuple, trie.build_trie(turns.repartition(3), ids).collect()))
    assert len(got) == len(set(got)) and set(got) == by_hand(conversations)


def test_few_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.build_trie(none).count() == 0
    silent = trie.build_trie(none, spark.createDataFrame([(7,), (12,)], "conv_id long")).collect()
    assert list(map(tuple, silent)) == [(7, 0, None, 2, 0, 1, 0, sha256(b"7,12").hexdigest())]
    rows = [(1, 1, "user", "a"), (1, 1, "user", "a"), (None, 1, "user", "b")]  # a repeated turn, and one without a conversation
    got = trie.build_trie(spark.createDataFrame(rows, none.schema)).collect()
    assert sorted(r.depth for r in got) == [0, 1, 2] and {r.n_convs for r in got} == {1}


def test_close_brackets_are_found():
    chosen = random.Random(1)
    brackets, depth = [1], 1
    while depth or len(brackets) < 200_000:
        up = depth <= 1 and len(brackets) < 200_000 or chosen.random() < (0.5 if len(brackets) < 200_000 else 0)
        brackets.append(int(up))
        depth += 1 if up else -1
    stack, closes = [], {}
    for i, bracket in enumerate(brackets):
        if bracket:
            stack.append(i)
        else:
            closes[stack.pop()] = i
    tree = trie.Parentheses(np.array(brackets, np.uint8))
    for at in [0, *chosen.sample(sorted(closes), 2000)]:
        assert tree.find_close(at) == closes[at]
        if closes[at] - at < 2000:
            assert tree.leaves(at, closes[at]) == sum(a and not b for a, b in zip(brackets[at:closes[at]], brackets[at + 1:closes[at] + 1]))
