"""The prefix trie against one built turn by turn.  Conversations are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from brewlake.llm.prefix_trie import prefix_nodes, turn_keys
from tests.conftest import rows_of

SCHEMA = "conv_id long, turn long, role string, text string, key string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Nodes of {conv_id: turns} by listing every prefix of every conversation."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, convs in members.items():
        below = [p for p in members if p[:len(node)] == node]
        parents = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(p) == len(node) + 1 for p in below), sum(p not in parents for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("turns_per_shard", [1, 7, 100_000])
def test_nodes_equal_the_plain_trie(spark, turns_per_shard):
    rng = random.Random(turns_per_shard)
    conversations = {}
    for c in rng.sample(range(1000), 60):
        # A third are copies of one conversation, so a leaf spans many shards.
        turns = [("user", "ä"), ("", "b")] if c % 3 == 0 else [
            (rng.choice(["user", ""]), rng.choice(["", "a", "bb"])) for _ in range(rng.randint(0, 4))]
        conversations[c] = turns
    rows = [(c, t, role or None, text or None, "kept") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_nodes(turn_keys(spark.createDataFrame(rows, SCHEMA)), every, turns_per_shard)
    assert rows_of(found) == rows_of(spark.createDataFrame(plain_trie(conversations), found.schema))


def test_order_of_turns_with_one_number(spark):
    rows = [(1, 1, "user", "z", None), (1, None, "user", "first", None), (1, 1, "user", "b", None), (1, 1, "assistant", "q", None),
            (1, 1, "user", "b", None), (2, 1, None, None, None), (None, 1, "user", "no conversation", None)]
    found = turn_keys(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes = {(r.conv_id, r.position): r.n_bytes for r in found}
    assert sizes == {(1, 1): 5, (1, 2): 1, (1, 3): 1, (1, 4): 1, (1, 5): 1, (2, 1): 0}
    keys = {r.position: r.key for r in found if r.conv_id == 1}
    assert keys[3] == keys[4] and len(set(keys.values())) == 4
    assert prefix_nodes(turn_keys(spark.createDataFrame([], SCHEMA))).collect() == []


def test_one_very_long_conversation(spark):
    rows = [(1, t, "user", "a", None) for t in range(20_000)] + [(2, t, "user", "a", None) for t in range(10_000)]
    found = prefix_nodes(turn_keys(spark.createDataFrame(rows, SCHEMA)), turns_per_shard=15_000)
    assert found.count() == 20_001 and found.where("n_convs = 2").count() == 10_001
    assert found.where("depth = 0").first().saved_tokens == 10_000
