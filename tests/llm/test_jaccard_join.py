"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tripsense.llm import jaccard_join
from tripsense.llm.components import component_roots, local_stars
from tripsense.llm.jaccard_join import similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size=5):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= 75 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        ids[g] = min((x for x in (ids.get(g), doc_id) if x is not None), default=None)
    return sorted(((d, len(s), ids[g] if s else d) for (d, _), s, g in zip(rows, sets, group, strict=True)), key=repr)


@pytest.mark.parametrize("part", [1 << 20, 300])
def test_matches_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", part)
    rng = random.Random(5)  # made-up texts: copies with more and more words changed
    vocabulary = [f"w{i}" for i in range(500)]
    rows, next_id = [], 0
    for length in (6, 9, 30, 60, 200):
        for _ in range(4):
            base = rng.choices(vocabulary, k=length)
            for changes in (0, 0, 1, 1, 2, 2, 3, 4, 6):
                words = list(base)
                for _ in range(changes * length // 60 + (changes > 0)):
                    words[rng.randrange(length)] = rng.choice(vocabulary)
                rows.append((next_id, " ".join(words) if changes != 1 else "  ".join(words).upper()))
                next_id += 1
    rng.shuffle(rows)
    rows += [(-1, None), (-2, ""), (-3, " \n"), (-4, "one two"), (-5, "One  Two"), (-6, "one two three"),
             (None, rows[0][1]), (None, "nobody else has this"), (rows[3][0], rows[3][1]), (900, "É é ñ a b c")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, node int")
    got = sorted((tuple(r) for r in similar_documents(docs).collect()), key=repr)
    assert got == brute_force(rows)


def test_large_group_of_near_copies(spark):
    """2,000 copies with words changed, half of them of a text that is not quite similar enough to the other's."""
    rng = random.Random(9)  # made-up texts
    base = [f"w{i}" for i in range(80)]
    other = base[:68] + [f"v{i}" for i in range(12)]
    rows = []
    for i in range(2000):
        words = list(other if i % 2 else base)
        words[rng.randrange(60)] = f"x{i}"
        rows.append((i, " ".join(words)))
    sets = [shingles(text) for _, text in rows]
    place = {s: i for i, s in enumerate(set().union(*sets))}
    holds = np.zeros((len(rows), len(place)), np.float32)
    for i, members in enumerate(sets):
        holds[i, [place[s] for s in members]] = 1
    shared, sizes = (holds @ holds.T).astype(int), holds.sum(1).astype(int)
    linked = 100 * shared >= 75 * (sizes[:, None] + sizes - shared)
    first, before = np.arange(len(rows)), None
    while before is None or (first != before).any():
        before, first = first, np.where(linked, first, len(rows)).min(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert len(set(first.tolist())) == 2
    assert {r.doc_id: r.component_id for r in similar_documents(docs).collect()} == dict(enumerate(first.tolist()))


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    roots = component_roots(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in roots.collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_chained_groups_are_handed_on_as_one_star():
    """Each further link of a chain would cost the search for components another step over all links."""
    n = 40
    rows = pa.table({"shingle": np.repeat(np.arange(n), 2), "size": np.full(2 * n, 9),
                     "root": np.stack([np.arange(n), np.arange(n) + 1], 1).ravel()})
    chained = jaccard_join._chained(75)(rows)
    assert sorted(zip(*(chained[c].to_pylist() for c in "ab"), strict=True)) == [(i, 0) for i in range(1, n + 1)]


def test_local_stars_keep_the_components():
    rng = random.Random(3)
    for size in (0, 1, 30, 80):
        a, b = (np.array([rng.randrange(-50, 50) for _ in range(size)], np.int64) for _ in range(2))
        root = {int(x): int(x) for x in (*a, *b)}
        for _ in root:
            for x, y in zip(a.tolist(), b.tolist(), strict=True):
                root[x] = root[y] = min(root[x], root[y])
        nodes, roots = local_stars(a, b)
        assert dict(zip(nodes.tolist(), roots.tolist(), strict=True)) == {x: r for x, r in root.items() if x != r}


def test_shared_shingles_travel_in_few_bytes():
    rng = random.Random(7)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(300)) for _ in range(200)]
    rows = pa.Table.from_batches(jaccard_join._shared_rows(5, 75, 4)([pa.RecordBatch.from_pydict({"text": texts})]))
    assert rows["hashes"].null_count == 0
    size = sum(len(b) for c in ("hashes", "nodes") for b in rows[c].to_pylist())
    assert size < 11 * sum(rows["entries"].to_pylist())
