"""The tree of conversations against all beginnings listed one by one."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tripsense.llm import prefix_trie as trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, node int"


def brute_force(rows):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in rows:
        path = tuple((r or "", t or "") for r, t in turns or ())
        ends[path].append(conv_id)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
    out = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p and q for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode().split()) for p in below if p)
        text = ",".join(map(str, sorted(i for i in ends[path] if i is not None)))
        out.append((len(path), min((i for i in ids if i is not None), default=None), len(ids), len(children), len(leaves),
                    saved, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=repr)


def found(frame):
    nodes, ends = trie.prefix_trie(frame)
    none = hashlib.sha256(b"").hexdigest()
    joined = nodes.join(trie.ends_digest(ends), "node", "left").fillna(none, ["ends_sha256"])
    return sorted((tuple(r) for r in joined.select(
        "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()), key=repr)


@pytest.mark.parametrize("limit", [0, 40, 1 << 14])
def test_matches_all_beginnings(spark, monkeypatch, limit):
    monkeypatch.setattr(trie, "PASS_TURNS", limit)
    rng = random.Random(2)  # made-up chat turns
    turns = [("user", "hello there"), ("assistant", "hello there"), ("user", "  one\ttwo three "), ("user", None), (None, "é x")]
    rows = [(i, [rng.choice(turns) for _ in range(rng.randint(0, 5))]) for i in range(50)]
    rows += [(100, []), (101, None), (102, rows[0][1]), (102, rows[0][1]), (None, rows[1][1]), (None, [("a", "bc")]),
             (103, [("ab", "c")]), (104, [turns[0]] * 12), (105, [turns[0]] * 11 + [turns[1]])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    assert found(frame) == brute_force(rows)


def test_long_conversations_take_few_passes():
    assert trie._passes({3: 10**6, 5: 10**5, 400: 2, 900: 1}) == [(6, 900), *((d, d) for d in range(5, -1, -1))]
    assert trie._passes({0: 4}) == [(0, 0)] and trie._passes({}) == []


def test_empty_table(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []
