"""The trie of conversation openings against one that is built turn by turn; all turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stallsight.llm import prefix_trie as trie
from stallsight.llm import tree_totals


def turn_by_turn(turns, conversations):
    talks = {c: [] for c in conversations}
    for c, turn, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        talks[c].append((role or "", text or ""))
    members, kids = defaultdict(list), defaultdict(set)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(c)
            if d:
                kids[tuple(talk[:d - 1])].add(tuple(talk[:d]))
    rows = {}
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in ids if len(talks[c]) == len(node))))
        rows[min(ids), len(node)] = (min(members[node[:-1]]) if node else None, len(ids), len(kids[node]), sum(not kids[n] for n in below),
                                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest())
    return rows


def test_nodes_and_totals(spark, monkeypatch):
    monkeypatch.setattr(trie, "BLOCK", 3)
    draw = random.Random(5)
    turns = [(c, k if c % 7 else k - 2, draw.choice(("user", None)), draw.choice(("é", "ab", None))) for c in range(-3, 90) for k in range(draw.randint(1, 7))]
    turns += [(200, k, "user", "again") for k in range(40)] + [(201, k, "user", "again") for k in range(33)]
    turns += [(300, None, "user", "b"), (300, None, "user", "a"), (300, 1, "user", "a"), (300, 1, "user", "a"), (None, 1, "user", "a")]
    ids = {t[0] for t in turns} - {None} | {500, 501}
    frame = spark.createDataFrame([(*t, 9) for t in turns], "conv_id long, turn long, role string, text string, depth int").repartition(3)
    every = spark.createDataFrame([(i,) for i in [*ids, 500]], "conv_id long")
    got = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in trie.prefix_trie(frame, every).collect()}
    assert got == turn_by_turn(turns, ids)
    assert trie.prefix_trie(frame.where("false")).count() == 0


@pytest.mark.parametrize("small", [50, 10_000])
def test_totals_of_a_long_chain_and_a_wide_star(spark, monkeypatch, small):
    monkeypatch.setattr(tree_totals, "SMALL_TREE", small)
    # Node 0 has 300 childless children and a chain of 300 nodes below it.
    chain = [(0, 0, None, None)] + [(0, d, 0, d - 1) for d in range(1, 301)] + [(i, 1, 0, 0) for i in range(1, 301)]
    nodes = spark.createDataFrame(chain, "item long, depth long, up long, up_depth long").withColumn("n_nodes", F.lit(1).cast("long"))
    got = {(r["item"], r["depth"]): r["n_nodes"] for r in tree_totals.subtree_totals(nodes, ["n_nodes"]).collect()}
    assert got == {(i, d): 601 if d == 0 else 301 - d if i == 0 else 1 for i, d, _, _ in chain}
