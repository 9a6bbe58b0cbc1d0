"""Shared openings of conversations against plain counting; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from campaign_lake.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, name int"


def expected(talks: dict) -> set:
    """Rows of all openings; `talks` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for c, turns in talks.items():
        turns = tuple((r or "", t or "") for r, t in turns)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    low = lambda ids: min(ids, key=lambda c: (c is not None, c or 0))
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        children[path[:-1]] += bool(path)
    for path, own in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(own) - 1) * len(path[-1][1].encode()) if path else 0
    rows = set()
    for path, own in members.items():
        ends = sorted(c for c in own if c is not None and len(talks[c]) == len(path))
        text = ",".join(map(str, ([-(1 << 63)] if None in own and len(talks[None]) == len(path) else []) + ends))
        rows.add((low(own), len(path), low(members[path[:-1]]) if path else None, len(own), children[path], leaves[path],
                  saved[path], hashlib.sha256(text.encode()).hexdigest()))
    return rows


def conversations(seed: int) -> dict:
    rng = random.Random(seed)
    said = [("user", "Hi"), ("assistant", "Hello é"), ("user", ""), (None, None), ("system", "x" * 5_000), ("user", "Hi there")]
    talks = {c: [rng.choice(said[:rng.choice((1, 2, 6))]) for _ in range(rng.randint(0, 7))] for c in range(400)}
    talks |= {c: talks[3] for c in range(400, 600)}  # one conversation many times
    talks |= {600: said[:1] * 90, 601: said[:1] * 90 + said[1:2], None: [("user", "no id")], -5: []}
    return talks


@pytest.mark.parametrize("tree_bytes", [1, 3_000, 1 << 26])
def test_openings(spark, tree_bytes):
    talks = conversations(tree_bytes)
    rows = [(c, d, r, t, "clash", 1) for c, turns in talks.items() for d, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    listed = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = trie.shared_openings(spark.createDataFrame(rows, SCHEMA).repartition(5), listed, tree_bytes=tree_bytes).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == expected(talks)


def test_no_conversations(spark):
    assert trie.shared_openings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tree_keeps_every_string_whatever_its_layout():
    rng, sizes = random.Random(2), set()
    for n in (3, 10, 40, 200, 3_000):
        keys = {rng.randbytes(rng.choice((1, 2, 3))) * trie.WIDTH for _ in range(n)}
        root = trie.Node(b"", 0)
        for key in rng.sample(sorted(keys), len(keys)):
            trie.insert(root, key, key)
        found, todo = set(), [root]
        while todo:
            node = todo.pop()
            sizes.add(node.size)
            found |= {node.value} - {None}
            assert len(node.branches()) <= node.size
            todo += node.branches()
        assert found == keys
    assert sizes == {4, 16, 48, 256}
