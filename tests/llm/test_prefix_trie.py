"""The prefix trie against a plain one, on conversations made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from gridlake.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, path string"


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1].split()) if node else 0
    return sorted((
        min(inside), len(node), min(members[node[:-1]]) if node else -1, len(inside), children[node], leaves[node],
        saved[node], hashlib.sha256(",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
                                    .encode()).hexdigest()) for node, inside in members.items())


def nodes(result):
    return sorted(tuple(-1 if x is None else x for x in row) for row in result.collect())


@pytest.mark.parametrize("block", [prefix_trie.BLOCK, 25, 2])
def test_nodes_match_a_plain_trie_in_blocks_of_any_size(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    random.seed(block)
    # A third are copies of one conversation, many share a first turn, and some have no turn.
    made = {i: [("user", random.choice(["hello there", "hi", ""])) for _ in range(random.randrange(7))]
            for i in range(60)} | {i: [("user", "hello there"), ("assistant", "a b  c")] for i in range(60, 90)}
    made[90] = [("user", "hi")] * 300
    rows = [(c, n, role, text, "clash") for c, turns in made.items() for n, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    assert nodes(prefix_trie.prefix_nodes(spark.createDataFrame(rows, TURNS), ids)) == plain_trie(made)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, None, "x", None), (1, 0, "user", None, None), (2, 5, "", "x", None), (2, 5, "", "x", None),
            (None, 1, "user", "x", None)]
    assert nodes(prefix_trie.prefix_nodes(spark.createDataFrame(rows, TURNS))) == plain_trie(
        {1: [("", "x"), ("user", "")], 2: [("", "x"), ("", "x")]})
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], TURNS)).count() == 0
