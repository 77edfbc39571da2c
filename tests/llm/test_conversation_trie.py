"""The trie of conversations against a count of every beginning. All turns are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from mentionlens.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def described(conversations):
    """Every distinct beginning of the given turn sequences, counted one by one."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        leaves = sum(n not in children for n in below)
        rows.append((min(own), len(node), parent, len(own), len(children[node]) if node in children else 0, leaves, saved, sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("size", [conversation_trie.CONTAINER, 7, 1])
def test_nodes_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(conversation_trie, "CONTAINER", size)
    rnd, conversations = random.Random(6), {}
    for conv_id in range(-3, 150):
        shared = [("system", "Be brief.")] * 3 if conv_id % 3 else []
        turns = [(rnd.choice(["user", ""]), rnd.choice(["Hello", "", "ß 😀"])) for _ in range(rnd.randrange(5))]
        conversations[conv_id] = (*shared, *turns)
    conversations |= {1000 + 7 * k: conversations[1] for k in range(60)}
    rows = [(c, None if k == 0 else k, role or None, text or None, "clash") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "clash")], SCHEMA)
    found = conversation_trie.describe_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == described(conversations)


def test_no_conversations(spark):
    assert conversation_trie.describe_trie(spark.createDataFrame([], SCHEMA)).count() == 0
