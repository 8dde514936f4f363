"""The prefix trie against one made of dictionaries."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from helpdesk_lake.llm.conversation_trie import pack, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, key string"


def plain_nodes(conversations):
    """Every node from a mapping of conversation id to its (role, text) turns."""
    members, ending = defaultdict(list), defaultdict(list)
    for cid, turns in conversations.items():
        ending[tuple(turns)].append(cid)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(cid)
    out = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = lambda x: sum(len(other) == len(x) + 1 and other[: len(x)] == x for other in members)
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ended = ",".join(map(str, sorted(ending.get(node, []))))
        out.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children(node),
            sum(children(other) == 0 for other in below), saved, hashlib.sha256(ended.encode()).hexdigest(),
        ))
    return out


def made_up(seed, count):
    """Conversations that often begin alike, some equal, some without turns; all text is made up for the test."""
    draw = random.Random(seed)
    return {i: [(draw.choice("ua"), draw.choice(["", "é", "hi there"])) for _ in range(draw.choice([0, 1, 3, 5]))] for i in range(count)}


@pytest.mark.parametrize(("most", "turns"), [(20_000, 200_000), (2, 7), (10, 1)])
def test_nodes_equal_a_plain_trie(spark, most, turns):
    """Whatever fits a shard, and however many nodes stand above all shards."""
    conversations = made_up(most, 80)
    rows = [(c, i, role or None, text or None, "x") for c, ts in conversations.items() for i, (role, text) in enumerate(ts)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_nodes(spark.createDataFrame(rows, SCHEMA), ids, most, turns).collect()
    want = plain_nodes(conversations)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_odd_turns(spark):
    """Null order first, null role and text as empty, repeated turns, a long text and a null id."""
    rows = [(7, 0, "u", "b", "x"), (7, None, None, "a" * 50_000, "x"), (7, 1, None, None, None), (7, 1, None, None, None), (None, 0, "u", "z", None)]
    got = {tuple(r) for r in prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == plain_nodes({7: [("", "a" * 50_000), ("u", "b"), ("", ""), ("", "")]})
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).isEmpty()
    turnless = prefix_nodes(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(3,), (12,)], "conv_id long"))
    assert {tuple(r) for r in turnless.collect()} == plain_nodes({3: [], 12: []})


def test_packed_arrays_lead_to_every_sequence():
    draw = np.random.default_rng(0)
    sequences = [draw.integers(0, 50, size) for size in draw.integers(1, 6, 500)]
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sequences])])
    trie, levels = pack(np.concatenate(sequences), starts)
    prefixes = {tuple(s[:d]) for s in sequences for d in range(1, len(s) + 1)}
    assert len({int(n) for _, nodes in levels for n in nodes}) == len(prefixes) == int((trie.check[1:] >= 0).sum())
    with pytest.raises(KeyError):
        trie.step(np.array([0]), np.array([51]))
