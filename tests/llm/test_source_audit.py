"""Divergence of sources against a direct calculation with whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tripsense.llm import blocks, source_audit
from tripsense.llm.source_audit import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCALE = 10**9


def brute_force(rows, min_docs, top):
    holders, counts, groups = defaultdict(set), defaultdict(Counter), defaultdict(set)
    for doc_id, text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        for term in TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")):
            holders[lang, term].add(doc_id)
            counts[lang, source][term] += 1
    out = []
    for lang, sources in groups.items():
        kept = [t for (one, t), docs in holders.items() if one == lang and len(docs) >= min_docs]
        total = {s: sum(counts[lang, s][t] for t in kept) for s in sources}
        whole = sum(total.values())

        def share(n, of, kept=kept):
            return 1 + SCALE * (n + 1) // (of + len(kept))

        for s in sources:
            pairs, terms = [], []
            for other in sources - {s}:
                gaps = ((share(counts[lang, s][t], total[s]), share(counts[lang, other][t], total[other])) for t in kept)
                pairs.append((-sum((p - q) ** 2 // q for p, q in gaps), other.encode()))
            for t in kept:
                p, q = share(counts[lang, s][t], total[s]), share(sum(counts[lang, o][t] for o in sources), whole)
                if counts[lang, s][t] and p > q:
                    terms.append((-((p - q) ** 2 // q), t.encode()))
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_matches_direct_calculation(spark, monkeypatch, small):
    if small:  # many hand-overs between tasks, many blocks
        for size in ("BATCH_CHUNKS", "BUCKET_BYTES", "BLOCK_TERMS", "BLOCK_SHARES"):
            monkeypatch.setattr(source_audit, size, 300 if size == "BUCKET_BYTES" else 8)
        monkeypatch.setattr(blocks, "DIRECT", 4)
    rng = random.Random(4)  # made-up texts
    words = ["Haus", "haus,", "house", "(House)", "rock-n-rock", "été", "ÉTÉ", "x1y", "42", "l'eau", "日本", "a b", "!"]
    rows = [(i, " \n".join(rng.choices(words[i % 3 :], k=rng.randint(0, 9))), rng.choice(["de", "en", None]),
             rng.choice(["a", "b", "c", None])) for i in range(80)]
    rows += [(200, None, "fr", "a"), (201, "", "fr", "b"), (202, "seul", "fr", "b"), (203, "only one source", "it", "a"),
             (3, rows[3][1], "de", "a"), (None, "haus haus", "de", "b"), (None, "neu", "de", "b"), (204, "neu " * 999, "de", "é")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, term int")
    got = sorted(tuple(r) for r in source_divergence(docs, 3, 4).collect())
    assert got == brute_force(rows, 3, 4)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert source_divergence(docs).collect() == []
