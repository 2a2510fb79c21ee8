"""Fingerprints against hashes taken one by one, classes against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from tripsense.llm import simhash
from tripsense.llm.simhash import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_fingerprint(text, size=4):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(rows, distance):
    prints = [slow_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((d for (d, _), h in zip(rows, group, strict=True) if h == g and d is not None), default=None)
             for g in set(group)}
    return sorted(((d, p, first[g]) for (d, _), p, g in zip(rows, prints, group, strict=True)), key=repr)


@pytest.mark.parametrize(("parts", "part"), [(3, 1 << 12), (2, 1 << 12), (3, 5)])
def test_matches_all_pairs(spark, monkeypatch, parts, part):
    monkeypatch.setattr(simhash, "PART", part)
    rng = random.Random(8)  # made-up texts: copies with more and more words changed
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for length in (3, 12, 60, 400):
        for _ in range(5):
            base = rng.choices(vocabulary, k=length)
            for changes in (0, 0, 1, 1, 2, 3, 5, 9, 20):
                words = list(base)
                for _ in range(changes):
                    words[rng.randrange(length)] = rng.choice(vocabulary)
                rows.append((len(rows), " ".join(words) if changes else "  ".join(words).upper()))
    rng.shuffle(rows)
    rows += [(-1, None), (-2, ""), (-3, " \n"), (-4, "Été une"), (None, rows[0][1]), (None, "of no other"),
             (rows[3][0], rows[3][1]), (900, "more " * 40_000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, fingerprint int")
    got = [(r[0], r[1] % (1 << 64), r[2]) for r in near_duplicates(docs, parts=parts).collect()]
    assert sorted(got, key=repr) == brute_force(rows, 4)


def test_segments_leave_no_gap():
    for parts in (2, 3, 4, 5):
        cut = simhash.segments(parts, 4)
        assert sum(width for _, width, _ in cut) == 64 and sum(radius + 1 for *_, radius in cut) == 5


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
