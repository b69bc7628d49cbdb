"""The tree of conversation beginnings against one built from plain tuples."""

import hashlib
import random

import pytest

from demandkit.llm.conversation_tree import CODE, DoubleArray, conversation_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(rows):
    """The expected rows, from every beginning of every conversation."""
    talks = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks.setdefault(conv, [])
            if (turn, role, text) != (None, None, None):
                talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: tuple(t[2:] for t in sorted(turns)) for conv, turns in talks.items()}
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
    found = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = [other for other in below if not any(len(x) == len(other) + 1 and x[: len(other)] == other for x in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(talks[c]) == len(node)))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(other) == len(node) + 1 for other in below)
        found.append((min(convs), len(node), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("task_turns", [15, 200_000])
def test_equals_brute_force(spark, task_turns):
    """With 15 turns a task, most beginnings are shared by several tasks."""
    rng = random.Random(7)
    # Invented turns: few different ones, so conversations often agree; some are repeated whole.
    says = [("user", "hello"), ("user", "héllo"), ("assistant", "yes"), (None, "yes"), ("assistant", None)]
    rows = []
    for conv in range(120):
        for turn in range(rng.choice((0, 1, 2, 3, 5, 8))):
            rows.append((conv * 37, turn if rng.random() < 0.95 else None, *rng.choice(says[: 2 + conv % 4]), "clash"))
        rows.append((conv * 37, None, None, None, "clash"))
    rows += [(5, 1, "user", "twice", "x")] * 2 + [(None, 1, "user", "nobody", "x"), (6, 0, "user", "long " * 50_000, "x")]
    got = conversation_tree(spark.createDataFrame(rows, SCHEMA), task_turns).select(COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows)


def test_members_of_one_hot_conversation_are_all_listed(spark):
    rows = spark.range(3000).selectExpr("id AS conv_id", "0L AS turn", "'user' AS role", "'same' AS text")
    root, node = conversation_tree(rows).orderBy("depth").collect()
    assert (root.n_convs, node.n_convs, node.saved_tokens) == (3000, 3000, 4 * 2999)
    assert node.ends_sha256 == hashlib.sha256(",".join(map(str, range(3000))).encode()).hexdigest()


def test_empty_table(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_double_array_holds_exactly_its_sequences():
    rng = random.Random(9)
    codes = [i.to_bytes(CODE, "big") for i in range(30)]
    sequences = sorted({b"".join(rng.choices(codes, k=rng.randint(1, 5))) for _ in range(300)})
    trie = DoubleArray(sequences)
    beginnings = {s[:n] for s in sequences for n in range(0, len(s) + 1, CODE)}
    assert len(set(trie.slots)) == len(trie.slots) == len(beginnings)
    assert all(len(trie.walk(s)) == len(s) // CODE + 1 for s in sequences)
    other = b"".join(rng.choices(codes, k=6))
    assert len(trie.walk(other)) == max(len(b) for b in beginnings if other.startswith(b)) // CODE + 1
