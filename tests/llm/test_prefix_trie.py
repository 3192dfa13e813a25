"""The trie of conversations against one built from plain Python tuples."""

import hashlib
import random

import numpy as np
import pytest

from ledgerflow.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain(conversations):
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    parents = {n[:-1] for n in members if n}
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if n not in parents]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(1 for n in below if len(n) == len(node) + 1), len(leaves),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(n=300):
    """Made-up conversations over few turns, so that many begin alike; some are copies, one is long."""
    rng = random.Random(5)
    turns = [("user", "hi there"), ("user", ""), ("", "hi there"), ("assistant", "one two\tthree \x0b four"), ("userhi", " there")]
    out = {i * 7 - 100: [rng.choice(turns) for _ in range(rng.randrange(6))] for i in range(n)}
    out.update({5000 + i: [turns[0], turns[3], turns[0]] for i in range(100)})
    out[9999] = [turns[0]] * 150
    return out


@pytest.mark.parametrize("shard_rows", [1 << 16, 200])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(trie, "SHARD_ROWS", shard_rows)
    conversations = made_up()
    rows = [(c, i or None, r or None, t or None, "kept") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    all_ = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = trie.prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "lost", "")], SCHEMA).repartition(7), all_)
    assert sorted(map(tuple, found.collect()), key=str) == plain(conversations)


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, 0, "user", "a b", ""), (1, 0, "user", "a b", ""), (2, 0, "user", "a b", "")]
    found = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert {(r["conv_id"], r["depth"], r["n_convs"], r["saved_tokens"]) for r in found.collect()} == {(1, 0, 2, 2), (1, 1, 2, 2), (1, 2, 1, 0)}
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_a_bijection_and_reject_other_keys():
    keys = np.random.default_rng(2).integers(0, 2**63, (5000, 2), np.uint64)
    keys[:100, 0] = 0
    slots = trie.Slots(keys)
    assert sorted(slots.find(keys)) == list(range(5000))
    assert (slots.find(keys[:, ::-1]) == -1).all()
