"""The prefix trie against a plain one, also when many runs share nodes."""

from __future__ import annotations

import hashlib
import random

import pytest

from starload.llm import prefix_trie
from starload.llm.radix_tree import Full, Indexed, Node, Sorted, insert

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(said):
    """``said`` maps each conversation to its turns (role, text) in order."""
    members = {}
    for conv_id, turns in said.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    inner, out = {n[:-1] for n in members if n}, []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if n not in inner]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(said[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def conversations(rng):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", ""), ("", "é😀"), ("user", "long " * 50)]
    said = {i * 40_000 - 200_000: [rng.choice(turns[:rng.randint(1, 5)]) for _ in range(rng.randint(0, 6))] for i in range(60)}
    said |= {i: [turns[0], turns[1]] for i in range(20)}  # copies
    said[99] = [rng.choice(turns) for _ in range(150)]
    return said


@pytest.mark.parametrize("run_turns", [1, 20, 100_000])
def test_equals_the_plain_trie(spark, monkeypatch, run_turns):
    monkeypatch.setattr(prefix_trie, "RUN_TURNS", run_turns)
    said = conversations(random.Random(run_turns))
    rows = [(c, None if i == 0 else i, role or None, text or None, "clash") for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", "clash"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(3)
    found = prefix_trie.build_trie(turns, spark.createDataFrame([(c,) for c in [*said, None]], "conv_id long"))
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=repr) == plain(said)


def test_equal_turn_numbers_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    twice = spark.createDataFrame([(c, 0, "user", t) for c in (1, 2) for t in ("a", "b", "b")], schema)
    assert [tuple(r)[3:6] for r in prefix_trie.build_trie(twice).orderBy("depth").collect()] == [(2, 1, 1)] * 3 + [(2, 0, 1)]
    assert prefix_trie.build_trie(spark.createDataFrame([], schema)).count() == 0


def test_layouts_grow_with_their_children():
    rng = random.Random(5)
    for size, layout in ((16, Sorted), (17, Indexed), (48, Indexed), (49, Full), (256, Full)):
        root, keys = Node(b""), [bytes([b]) + rng.randbytes(3) for b in rng.sample(range(256), size)]
        for value, key in enumerate(keys):
            insert(root, key, value)
        assert isinstance(root.children, layout) and [b for b, _ in root.children.items()] == sorted(k[0] for k in keys)
        for value, key in enumerate(keys):
            child = root.children.get(key[0])
            assert (child.path, child.value) == (key[1:], value)
    absent = next(b for b in range(256) if b not in {k[0] for k in keys[:16]})
    assert Sorted().get(absent) is None and Indexed().get(absent) is None
