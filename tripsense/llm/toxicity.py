"""Toxicity from the nearest labelled examples, by exact TF-IDF cosine.

The weight of a word grows with its rarity and with how surely it speaks for toxic examples; words that
do not speak for them weigh nothing. Examples lie in an inverted index in blocks; each word's postings keep
its largest weight per block, which bounds the cosine of every example there. A search takes blocks from the
highest bound down and stops when no block can beat the neighbours it has, so the neighbours are exact. They
vote with their cosine, against a small vote for what examples without any weighty word are labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsense.llm.tokens import ALPHANUMERIC, slices, words_of

#: Labelled documents in the index at most.
MAX_EXAMPLES = 20_000
#: Power to which the certainty of a word counts; more lets words seen once or twice matter less.
EMPHASIS = 3
#: Excess from which a word is indexed; below, its share in a cosine is under a thousand-millionth.
FAINT = 0.01
#: Weight of all other words of a text together, so that a text with only faint signs is close to nothing.
REST = 2.0
BLOCK = 64
NEIGHBOURS = 15
#: Weight of the examples without terms in every vote.
PRIOR_VOTE = 0.25


def _term_counts(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and number of occurrences, for each pair that occurs."""
    words = words_of(texts, ALPHANUMERIC)
    if not len(words.hashes) or not len(terms):
        return (np.zeros(0, np.int64),) * 3
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    known = terms[at] == words.hashes
    pairs, counts = np.unique(words.text_of_word()[known] * len(terms) + at[known], return_counts=True)
    return pairs // len(terms), pairs % len(terms), counts


def _ranges(bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of some of the ranges that ``bounds`` separates, and the place of each one's range in ``which``."""
    sizes = bounds[which + 1] - bounds[which]
    of = np.repeat(np.arange(len(which)), sizes)
    return np.arange(len(of)) + (bounds[which] - np.cumsum(sizes) + sizes)[of], of


@dataclass
class ExampleIndex:
    """Unit vectors of the examples, ordered in blocks.

    ``posted[t]`` to ``posted[t + 1]`` are the ``blocks`` that hold term ``t``, with its largest weight in each;
    ``runs[b]`` to ``runs[b + 1]`` are the postings of such a block: ``examples`` and weights.
    """

    terms: np.ndarray
    value: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    posted: np.ndarray
    blocks: np.ndarray
    most: np.ndarray
    runs: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    without: float

    def vectors(self, text: np.ndarray, term: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
        weight = (1 + np.log(np.maximum(count, 1))) * self.value[term]
        norm = np.sqrt(REST**2 + np.bincount(text, weights=weight**2, minlength=n))
        return weight / np.maximum(norm[text], 1e-12)

    def nearest(self, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the closest examples that share a term; earlier ones first among equals."""
        held, of = _ranges(self.posted, term)
        bounds = np.bincount(self.blocks[held], self.most[held] * weight[of], 1)
        least = bounds.max()  # the most promising block shows what a neighbour must reach
        for _ in range(2):
            open_ = bounds[self.blocks[held]] >= max(least - 1e-9, 1e-12)
            at, run = _ranges(self.runs, held[open_])
            cosine = np.round(np.bincount(self.examples[at], self.weights[at] * weight[of[open_]][run], 1), 9)
            best = np.flatnonzero(cosine > 0)
            if len(best) > NEIGHBOURS:
                edge = np.partition(cosine[best], -NEIGHBOURS)[-NEIGHBOURS]
                best = best[cosine[best] >= edge]
            least = cosine[best].min() if len(best) >= NEIGHBOURS else 0.0
        best = best[np.lexsort((best, -cosine[best]))][:NEIGHBOURS]
        return best, cosine[best]

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """Score of each text and the ids of the examples that spoke for it, closest first."""
        scores, evidence = np.full(len(texts), self.without), [[] for _ in range(len(texts))]
        text, term, count = _term_counts(texts, self.terms)
        weight = self.vectors(text, term, count, len(texts))
        for i, part in zip(np.unique(text), np.split(np.arange(len(text)), np.flatnonzero(np.diff(text)) + 1),
                           strict=False):
            near, cosine = self.nearest(term[part], weight[part])
            votes = cosine.sum() + PRIOR_VOTE
            scores[i] = (cosine @ self.labels[near] + PRIOR_VOTE * self.without) / votes
            evidence[i] = self.ids[near].tolist()
        return np.clip(scores, 0, 1), evidence


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each example's distinct words with its label."""
    for batch in batches:
        for at, part in slices(batch.column(0)):
            words = words_of(part, ALPHANUMERIC)
            labels = batch.column(1).slice(at, len(part)).to_numpy()
            pairs = np.unique(np.stack([words.text_of_word(), words.hashes.view(np.int64)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[1]), pa.array(labels[pairs[0]], pa.int32())],
                                             names=["word", "label"])


def _example_terms(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(2)):
                text, term, count = _term_counts(part, terms)
                bounds = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(at, len(part)) for i in (0, 1, 3)),
                     pa.ListArray.from_arrays(bounds, pa.array(term)), pa.ListArray.from_arrays(bounds, pa.array(count))],
                    names=["id", "label", "text_key", "terms", "counts"])
    return run


def fit(examples: DataFrame, limit: int = MAX_EXAMPLES) -> ExampleIndex:
    """Index ``doc_id``, ``text`` and ``label`` (1 toxic): at most ``limit`` rows, chosen by a hash of the row.

    A word speaks for toxic examples by as much as the share of them among its examples surely exceeds that
    among all (lower end of the 95 % interval); equal texts count once. Rows with a null text or label teach
    nothing. Without examples of both labels, every document scores the share of toxic ones (0 without any).
    """
    known = (
        examples.select(F.col("doc_id").cast("long").alias("id"), F.col("label").cast("int").alias("label"), "text",
                        F.xxhash64("text").alias("text_key"))
        .where("text is not null and label is not null")
        .orderBy("text_key", "id", "label").limit(limit).persist()
    )
    share = known.agg(F.avg("label")).first()[0] or 0.0
    words = known.dropDuplicates(["text", "label"]).select("text", "label").mapInArrow(
        _distinct_words, "word long, label int").groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("t"))
    p, n = F.col("t") / F.col("n"), F.col("n")
    lower = (p + 1.92 / n - 1.96 * F.sqrt(p * (1 - p) / n + 0.9604 / (n * n))) / (1 + 3.8416 / n)
    telling = words.select("word", (lower - share).alias("excess")).where(F.col("excess") > FAINT).toPandas()
    terms = telling["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(terms)
    terms, excess = terms[order], telling["excess"].to_numpy(float)[order]
    rows = known.mapInArrow(
        _example_terms(terms), "id long, label int, text_key long, terms array<long>, counts array<long>").collect()
    known.unpersist()
    bare = [r["label"] for r in rows if not r["terms"]]
    rows = sorted((r for r in rows if r["terms"]), key=lambda r: (r["terms"], r["text_key"]))
    sizes = np.array([len(r["terms"]) for r in rows], np.int64)
    columns = np.array([t for r in rows for t in r["terms"]], np.int64)
    counts = np.array([c for r in rows for c in r["counts"]], np.int64)
    rarity = np.log(1 + (len(rows) + len(bare)) / np.maximum(np.bincount(columns, minlength=len(terms)), 1))
    index = ExampleIndex(
        terms, rarity * excess**EMPHASIS, np.array([r["id"] if r["id"] is not None else -1 for r in rows], np.int64),
        np.array([r["label"] for r in rows], float), *[np.zeros(0)] * 6,
        float(np.mean(bare)) if bare else float(share))
    owner = np.repeat(np.arange(len(rows)), sizes)
    order = np.lexsort((owner, columns))
    index.examples, index.weights = owner[order], index.vectors(owner, columns, counts, len(rows))[order]
    term, block = columns[order], owner[order] // BLOCK
    new = np.ones(len(order), bool)
    new[1:] = (term[1:] != term[:-1]) | (block[1:] != block[:-1])
    starts = np.flatnonzero(new)
    index.posted, index.blocks = np.searchsorted(term[starts], np.arange(len(terms) + 1)), block[starts]
    index.most = np.maximum.reduceat(index.weights, starts) if len(starts) else np.zeros(0)
    index.runs = np.append(starts, len(order))
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """Toxicity of every whole text: ``doc_id``, ``score`` from 0 to 1 and ``evidence``.

    ``evidence`` lists the ids of the labelled examples closest to the text, -1 for an example without id.
    Texts without any weighty word, null and empty ones included, score what the examples without one show.
    Other columns are ignored; every input row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(1)):
                scores, evidence = shared.value.score(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(scores),
                     pa.array(evidence, pa.list_(pa.int64()))], names=["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double, evidence array<long>")
