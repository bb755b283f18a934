"""The conversation trie against a walk over all prefixes of small made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerframe.llm import conversation_trie
from ledgerframe.llm.conversation_trie import prefix_trie


def brute_force(conversations):
    """Rows of all nodes, from a dict of conversations to their (role, text) turns."""
    members, nodes = defaultdict(list), []
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(number)
    subtree = defaultdict(lambda: [0, 0])
    children = defaultdict(int)
    for node, ids in members.items():
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            subtree[node[:depth]][0] += node not in children
            subtree[node[:depth]][1] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        nodes.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], *subtree[node],
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=repr)


def run(spark, conversations):
    """The operator's rows for the same conversations, with turn numbers that leave gaps, in any order of rows."""
    rows = [(i, 3 * k if k else None, role or None, text or None, 0) for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(8).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", 0)], "conv_id long, turn long, role string, text string, depth int")
    got = prefix_trie(turns, spark.createDataFrame([(i,) for i in conversations], "conv_id long"))
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted(map(tuple, got.collect()), key=repr)


def made_up(rng, count):
    """Made-up chats over few different turns, so that openings and whole conversations repeat; ids of any sign."""
    texts = [("user", "hi"), ("assistant", "hello"), ("user", ""), ("", "é日"), ("user:", "a"), ("user", ":a")]
    return {i: [rng.choice(texts) for _ in range(rng.choice([0, 1, 2, 3, 6]))] for i in rng.sample(range(-500, 5000), count)}


def test_nodes_equal_brute_force(spark):
    conversations = made_up(random.Random(9), 400)
    assert run(spark, conversations) == brute_force(conversations)


def test_hot_conversation_and_opening_span_shards(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SAMPLED", 3)
    rng = random.Random(10)
    conversations = made_up(rng, 100)
    conversations |= {i: [("user", "hot"), ("assistant", "answer")] for i in range(9000, 9400)}
    conversations |= {i: [("user", "hot"), ("assistant", "answer"), ("user", str(i % 90)), ("assistant", "x" * (i % 7))] for i in range(8000, 8400)}
    conversations[7000] = [("user", str(k)) for k in range(700)]
    assert run(spark, conversations) == brute_force(conversations)


@pytest.mark.parametrize("conversations", [{}, {5: []}, {5: [("user", "a")], 4: []}])
def test_few_conversations(spark, conversations):
    assert run(spark, conversations) == brute_force(conversations)
