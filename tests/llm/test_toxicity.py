"""Nearest examples against all cosines, and held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tripsense.llm import queries, toxicity


def tf_idf(texts, labels):
    """Weighted vectors from the definition: word counts, rarity, and how surely a word speaks for toxic texts."""
    share, counts = sum(labels) / len(labels), [Counter(t.lower().split()) for t in texts]
    holders = Counter(w for c in counts for w in c)
    distinct = {(t, y): Counter(t.lower().split()) for t, y in zip(texts, labels, strict=True)}
    value = {}
    for word, df in holders.items():
        n = sum(word in c for c in distinct.values())
        p = sum(y for (_, y), c in distinct.items() if word in c) / n
        lower = (p + 1.92 / n - 1.96 * math.sqrt(p * (1 - p) / n + 0.9604 / n**2)) / (1 + 3.8416 / n)
        if lower > share + toxicity.FAINT:
            value[word] = math.log(1 + len(texts) / df) * (lower - share) ** toxicity.EMPHASIS

    def vector(text):
        weights = {w: (1 + math.log(c)) * value[w] for w, c in Counter(text.lower().split()).items() if w in value}
        norm = math.sqrt(toxicity.REST**2 + sum(x * x for x in weights.values()))
        return {w: x / norm for w, x in weights.items()}

    return value, vector


def test_search_finds_the_closest_of_all_examples(spark):
    rng = random.Random(8)  # made-up words stand in for toxic ones
    bad = [f"bad{i}" for i in range(12)]
    texts = [" ".join(rng.choices(bad, k=rng.randint(1, 9)) + ["plain", f"once{i}"]) for i in range(100)]
    texts += [f"plain words {rng.choice(bad) if i % 9 == 0 else i}" for i in range(600)]
    labels = [1] * 100 + [0] * 600
    rows = [(i, t, y) for i, (t, y) in enumerate(zip(texts, labels, strict=True))] + [(None, None, 1), (5, "plain", None)]
    index = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    value, vector = tf_idf(texts, labels)
    assert len(index.terms) == len(value) > 12
    examples = [vector(t) for t in texts]
    for _ in range(40):
        text = " ".join(rng.choices([*bad, "once7", "plain"], k=rng.randint(1, 6)))
        i, term, count = toxicity._term_counts(pa.array([text]), index.terms)
        _, cosine = index.nearest(term, index.vectors(i, term, count, 1))
        mine = vector(text)
        every = sorted((sum(x * e.get(w, 0) for w, x in mine.items()) for e in examples), reverse=True)
        assert np.allclose(cosine, [c for c in every[: toxicity.NEIGHBOURS] if c > 5e-10], atol=1e-8)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = queries.toxicity_scores(spark, folder).where("held_out")
    known = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert np.mean([r.predicted for r in known if r.toxic]) > 0.93
    assert sum(r.predicted for r in known if not r.toxic) <= 7


def test_odd_texts_and_no_examples(spark):
    index = toxicity.fit(spark.createDataFrame([], "doc_id long, text string, label int"))
    docs = spark.createDataFrame([(1, None, 1.0), (None, "", 2.0), (3, "word", 3.0)], "doc_id long, text string, score double")
    assert [r.score for r in toxicity.score_toxicity(docs, index).collect()] == [0.0, 0.0, 0.0]
