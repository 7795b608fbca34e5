"""The conversation trie against a plain dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from matchscope.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = {x for x in below if len(x) == len(node) + 1}
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _found(spark, conversations, **kwargs):
    turns = [(c, i, *turn, "own") for c, said in conversations.items() for i, turn in enumerate(said)]
    random.Random(1).shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    return sorted(map(tuple, prefix_trie.prefix_trie(spark.createDataFrame(turns, SCHEMA), ids).select(COLUMNS).collect()), key=str)


@pytest.mark.parametrize("shard", [10, 60, 50_000])
def test_trie_against_all_prefixes(spark, monkeypatch, shard):
    """Chat turns are made up.  A third of the conversations are equal and fill several shards."""
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    rng = random.Random(shard)
    said = [("user", "hi"), ("bot", "hi"), ("user", "é?"), ("user", "")]
    conversations = {c: [rng.choice(said) for _ in range(rng.choice([0, 1, 2, 3, 4, 9]))] for c in range(80)}
    conversations |= {c: [said[0], said[1], said[2]] for c in range(80, 120)}
    assert _found(spark, conversations) == _plain(conversations)


def test_nulls_ties_and_repeated_rows(spark):
    """Chat turns are made up."""
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, "", ""), (2, 6, "user", "a"), (None, 0, "user", "lost")]
    found = prefix_trie.prefix_trie(spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)).select(COLUMNS).collect()
    turn = ("user", "a")
    assert sorted(map(tuple, found), key=str) == _plain({1: [("", ""), turn, turn], 2: [("", ""), turn]})


def test_long_conversation_and_none(spark):
    found = _found(spark, {7: [("user", str(i)) for i in range(5000)]})
    assert len(found) == 5001 and {row[5] for row in found} == {1}
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
