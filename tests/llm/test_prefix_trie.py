"""The prefix trie against plain dictionaries of tuples."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from botwatch.llm import prefix_trie, tables

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string"


def brute_force(conversations):
    """Nodes and ends from {conv_id: [(role, text), ...]}, by following every prefix."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    nodes, ends = [], []
    for seq, convs in members.items():
        below = [s for s in members if s[:len(seq)] == seq]
        inner = {s[:-1] for s in members if s}
        nodes.append((len(seq), min(convs), min(members[seq[:-1]]) if seq else None, len(convs),
                      sum(len(s) == len(seq) + 1 for s in below), sum(s not in inner for s in below),
                      sum((len(members[s]) - 1) * len(s[-1][1]) for s in below if s)))
        ends += [(len(seq), min(convs), c) for c in convs if len(conversations[c]) == len(seq)]
    return sorted(nodes), sorted(ends)


def _same(spark, conversations):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    nodes, ends = prefix_trie.trie(spark.createDataFrame(rows, TURNS).repartition(3), ids)
    expected = brute_force(conversations)
    assert {r[:2]: tuple(r) for r in nodes.collect()} == {r[:2]: r for r in expected[0]}
    assert nodes.count() == len(expected[0])
    assert sorted(map(tuple, ends.collect())) == expected[1]


def _made_up(seed, count, depth):
    """Conversations that branch off each other anywhere, copies and empty ones among them."""
    rng, out = random.Random(seed), {}
    for c in range(count):
        head = rng.choice(list(out.values())) if out and rng.random() < 0.9 else []
        turns = head[:rng.randrange(len(head) + 2)]
        turns += [(rng.choice("ua"), "x" * rng.randrange(4)) for _ in range(rng.randrange(depth))]
        out[rng.randrange(10 ** 6) - 1000] = turns
    return out


@pytest.mark.parametrize("broadcast_rows", [10 ** 6, 3])
def test_branching_conversations(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(tables.looked_up, "__defaults__", ("inner", broadcast_rows))
    _same(spark, _made_up(5, 60, 4))


def test_long_chains_of_copies(spark):
    turns = [("u", str(i)) for i in range(120)]
    _same(spark, {1: turns, 2: turns, 5: turns[:70], 9: turns[:70] + [("a", "end")], 4: []})


def test_odd_turns_and_empty_tables(spark):
    rows = [(1, 0, None, None, ""), (2, None, "", "", ""), (2, 1, "u", "hé", ""), (None, 0, "u", "z", ""),
            (3, 0, "u", "t" * 100_000, ""), (3, 0, "u", "t" * 100_000, "")]
    turns = spark.createDataFrame(rows, TURNS)
    nodes, ends = prefix_trie.trie(turns)
    assert sorted(map(tuple, nodes.drop("parent_conv_id").collect())) == [
        (0, 1, 3, 2, 2, 0), (1, 1, 2, 1, 1, 0), (1, 3, 1, 1, 1, 0), (2, 2, 1, 0, 1, 0), (2, 3, 1, 0, 1, 0)]
    assert ends.where(F.col("member") == 1).first()[:2] == (1, 1)
    assert [t.count() for t in prefix_trie.trie(turns.where("false"))] == [0, 0]
