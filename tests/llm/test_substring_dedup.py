"""Passage removal against a direct count of word windows."""

from __future__ import annotations

import random
import re

from tripsense.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size):
    smallest = {}
    words = [WORD.findall(text or "") for _, text in rows]
    key = [float("inf") if i is None else i for i, _ in rows]
    for k, w in zip(key, words, strict=True):
        for i in range(len(w) - size + 1):
            window = tuple(w[i : i + size])
            smallest[window] = min(smallest.get(window, k), k)
    out = []
    for (doc_id, _), k, w in zip(rows, key, words, strict=True):
        gone = {j for i in range(len(w) - size + 1) if smallest[tuple(w[i : i + size])] < k
                for j in range(i, i + size)}
        out.append((doc_id, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out, key=repr)


def test_matches_direct_count(spark):
    rng = random.Random(3)  # made-up texts: few words, so that passages repeat
    passage = " ".join(rng.choices("abcdefgh", k=9))
    rows = [(i, " ".join(rng.choices("abcde", k=rng.randint(0, 40)))) for i in range(60)]
    rows += [(100 + i, f"x{i} {passage}\n\ty{i}") for i in range(20)]
    rows += [(5, rows[5][1]), (5, rows[5][1] + " z"), (None, passage), (None, None), (200, None), (201, ""),
             (202, " \n "), (203, "é ü   " + passage + " 💡"), (-4, passage)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, bucket string")
    for size in (4, 7):
        got = sorted((tuple(r) for r in remove_repeated_passages(docs, size).collect()), key=repr)
        assert got == brute_force(rows, size)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).collect() == []
