"""The tree of shared beginnings against plain Python over the same conversations, which are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from glyphkit.llm.prefix_tree import ended_digests, prefix_tree, turn_sequences

SCHEMA = "conv_id long, turn long, role string, text string, key string, turns int"


def conversations() -> list[tuple]:
    draw = random.Random(4)
    rows = [(c, t, draw.choice(("user", None)), draw.choice(("a", "é", "", None))) for c in range(150) for t in range(draw.randrange(1, 7))]
    rows += [(1000 + c, t, "user", "same") for c in range(90) for t in range(3)]
    rows += [(2000, t, "user", "long " * (t % 3)) for t in range(700)] + [(2001, None, "x", "first"), (2001, 0, "x", "then"), (2001, 0, "w", "ties")]
    return [*rows, rows[0], rows[0], (None, 0, "user", "nobody's")]


def plain(sequences: dict[int, list[tuple]]) -> list[tuple]:
    members = defaultdict(list)
    for conv in sorted(sequences):
        for d in range(len(sequences[conv]) + 1):
            members[tuple(sequences[conv][:d])].append(conv)
    below, leaves, saved = defaultdict(list), {}, {}
    for node in members:
        if node:
            below[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[b] for b in below[node]) or 1
        saved[node] = sum(saved[b] for b in below[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    return [(m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(below[node]), leaves[node], saved[node],
             [c for c in m if len(sequences[c]) == len(node)]) for node, m in members.items()]


@pytest.mark.parametrize("run_turns", [3, 40, 10_000])
def test_prefix_tree(spark, run_turns):
    rows = conversations()
    table = spark.createDataFrame([(*r, "k", 1) for r in rows], SCHEMA).repartition(3)
    grouped = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            grouped[conv].append((turn is not None, turn or 0, role or "", text or ""))
    want = plain({conv: [t[2:] for t in sorted(turns)] for conv, turns in grouped.items()})
    nodes, ends = prefix_tree(turn_sequences(table), run_turns)
    assert sorted(map(tuple, nodes.collect()), key=str) == sorted((w[:-1] for w in want), key=str)
    ended = defaultdict(list)
    for r in ends.orderBy("conv_id", "depth", "part").collect():
        ended[r.conv_id, r.depth] += r.ended
    assert ended == {w[:2]: w[-1] for w in want if w[-1]}
    digests = {(r.conv_id, r.depth): r.sha256 for r in ended_digests(ends).collect()}
    assert digests == {node: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for node, ids in ended.items()}


def test_prefix_tree_without_turns(spark):
    sequences = turn_sequences(spark.createDataFrame([(1, 0, "user", "a", "k", 1)], SCHEMA))
    nodes, ends = prefix_tree(sequences.limit(0))
    assert nodes.count() == 0 and ends.count() == 0
    empty = sequences.selectExpr("9L as conv_id", "slice(turns, 1, 0) as turns")
    nodes, ends = prefix_tree(empty.unionByName(sequences))
    assert sorted(map(tuple, nodes.collect())) == [(1, 0, None, 2, 1, 1, 0), (1, 1, 1, 1, 0, 1, 0)]
    assert sorted((r.conv_id, r.depth, r.ended) for r in ends.collect()) == [(1, 0, [9]), (1, 1, [1])]
