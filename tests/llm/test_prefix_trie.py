"""The trie of conversations against a plain one that keeps every prefix in a dictionary."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from freshet.llm import prefix_trie as tries
from freshet.llm.prefix_trie import name_conversations, prefix_trie, with_ending_digests

TURNS = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """Rows of ``COLUMNS`` from a dictionary of turn lists by id."""
    members = defaultdict(list)
    for i in sorted(conversations):
        for depth in range(len(conversations[i]) + 1):
            members[tuple(conversations[i][:depth])].append(i)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    rows = []
    for node in sorted(members, key=len, reverse=True):
        n = len(members[node])
        leaves[node] = leaves[node] or 1
        saved[node] += (n - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        ends = ",".join(str(i) for i in members[node] if len(conversations[i]) == len(node))
        rows.append((members[node][0], len(node), members[node[:-1]][0] if node else None, n, children[node], leaves[node],
                     saved[node], hashlib.sha256(ends.encode()).hexdigest()))
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return rows


def found_trie(spark, conversations, more_ids=()):
    rows = [(i, turn, *x) for i, turns in conversations.items() for turn, x in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turnless = [(i,) for i in [*more_ids, *(i for i, turns in conversations.items() if not turns)]]
    named = name_conversations(spark.createDataFrame(rows, TURNS), spark.createDataFrame(turnless, "conv_id long"))
    return [tuple(r) for r in with_ending_digests(prefix_trie(named), named).select(COLUMNS).collect()]


def key(row):
    return tuple(-1 if x is None else x for x in row)


def made_up_conversations():
    """Made-up chats: long shared beginnings, copies, and some that end where others go on."""
    rng = random.Random(3)
    trunk = [(rng.choice(["user", "assistant"]), "x y z " * rng.randrange(3)) for _ in range(40)]
    found = {i: trunk[:rng.randrange(41)] + [("user", f"{rng.randrange(3)} a")] * rng.randrange(4) for i in range(0, 240, 2)}
    return found | {1000 + i: trunk[:7] for i in range(30)}


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(tries, "ID_RANGE", 7)
    conversations = made_up_conversations()
    conversations[5] = []
    assert sorted(found_trie(spark, conversations, [5, 5, 1000]), key=key) == sorted(plain_trie(conversations), key=key)


@pytest.mark.parametrize("conversations", [{}, {3: []}, {3: [("user", "a")]}, {3: [("", "a b")], 4: [("", "a b")], 5: []}])
def test_few_conversations(spark, conversations):
    expected = plain_trie(conversations) if conversations else []
    assert sorted(found_trie(spark, conversations), key=key) == sorted(expected, key=key)


def test_odd_rows(spark):
    rows = spark.createDataFrame([
        (1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (2, 0, "", "first"), (None, 0, "user", "lost"),
        (3, 5, "user" * 9, "w " * 50_000)], TURNS).selectExpr("*", "1 node", "2 depth", "'x' string", "3 words")
    named = name_conversations(rows)
    found = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(named).collect()}
    assert found == {(1, 0): 3, (1, 1): 2, (1, 2): 1, (1, 3): 1, (3, 1): 1}
