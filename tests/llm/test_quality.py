"""Line chain against a sum over all labellings, and held-out accuracy."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from tripsense.llm import quality, queries


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    sizes, stay = [1, 4, 0, 6, 2], np.array([0.7, -0.4])
    first = np.append(0, np.cumsum(sizes))
    scores = rng.normal(size=first[-1]) * 3
    good, pairs = quality.chain_marginals(scores, first, stay)
    expected, expected_pairs = [], np.zeros(2)
    for a, n in zip(first, sizes, strict=False):
        total, ones, both = 0.0, np.zeros(n), np.zeros(2)
        for labels in itertools.product((0, 1), repeat=n):
            same = np.array([sum(x == y == v for x, y in itertools.pairwise(labels)) for v in (0, 1)])
            weight = np.exp(np.dot(labels, scores[a : a + n]) + same @ stay)
            total, ones, both = total + weight, ones + weight * np.array(labels), both + weight * same
        if n:
            expected += (ones / total).tolist()
            expected_pairs += both / total
    assert np.allclose(good, expected) and np.allclose(pairs, expected_pairs)


def test_held_out_accuracy(spark, sf_dir):
    scores = queries.quality_scores(spark, sf_dir).where("held_out")
    known = scores.join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").collect()
    bad = [r for r in known if r.quality == 0]
    assert np.mean([r.predicted == r.quality for r in known]) > 0.95
    assert np.mean([r.predicted == 0 for r in bad]) > 0.7


def test_odd_texts_and_few_examples(spark):
    model = quality.fit(spark.createDataFrame([("a\nb", 1), (None, 0)], "text string, label int"))
    assert model.score(pa.array([None, "", "\n \n", "x" * 100_000])).tolist() == [1.0, 1.0, 0.5, 0.5]
    docs = spark.createDataFrame([(None, None, 1.0), (1, "a", 2.0)], "doc_id long, text string, quality_score double")
    assert quality.score_quality(docs, model).count() == 2
    assert quality.score_quality(docs.limit(0), model).collect() == []
