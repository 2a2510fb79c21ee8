"""Benchmark overlap against a search for every window in every text."""

from __future__ import annotations

import random
import re

import pytest

from tripsense.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(rows, items, size):
    out = []
    for doc_id, text in rows:
        w, hit, ids = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            for k in range(max(1, len(v) - size + 1) if v else 0):
                window = v[k : k + size]
                for i in range(len(w) - len(window) + 1):
                    if w[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        ids.add(item_id)
        out.append((doc_id, len(w), len(hit), tuple(sorted(x for x in ids if x is not None))))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_words", [decontamination.BLOCK_WORDS, 30])
def test_matches_search(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    rng = random.Random(2)  # made-up texts and items
    items = [(f"i{k}", " ".join(rng.choices("abcd", k=rng.randint(0, 12)))) for k in range(25)]
    items += [("i3", "repeated id A b"), (None, "a b a"), ("none", None), ("É1", "Élan, vital; x-y"), ("i3", "repeated id A b")]
    rows = [(i, " ".join(rng.choices("abcdef", k=rng.randint(0, 60)))) for i in range(50)]
    rows += [(60, None), (61, ""), (62, "...!"), (63, "the Élan  VITAL x y z"), (None, "repeated id a b"), (63, "Repeated-ID a B!")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, items int")
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = decontamination.benchmark_overlap(docs, bench, size=5).collect()
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], tuple(sorted(r["items"]))) for r in got), key=repr) \
        == brute_force(rows, items, 5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([("i", "a b c")], "item_id string, text string")
    assert decontamination.benchmark_overlap(none, bench).collect() == []
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert decontamination.benchmark_overlap(docs, bench.limit(0)).first()["n_hit"] == 0
