"""Document quality from a linear-chain conditional random field over lines.

Every line with text is good or bad. Its own character make-up, that of its neighbours and the
labels next to it speak for one or the other; forward and backward sums over the whole chain give
each line's probability of being good, and a document scores the mean over its lines, weighted by
their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsense.llm.tokens import SPACED, Words, WordRule, slices, words_of

#: Labelled documents that the model learns from at most.
MAX_EXAMPLES = 4000
#: Lines of one stretch in training; longer documents teach in several stretches.
STRETCH = 64

_LINES = WordRule.of(b"\n", fold_case=False)


def _class(members: str) -> np.ndarray:
    found = np.zeros(256, np.uint8)
    found[[ord(c) for c in members]] = 1
    return found


_CHARACTER = np.ones(256, np.uint8)
_CHARACTER[0x80:0xC0] = 0  # later bytes of a character beyond ASCII
_CLASSES = [
    _class("abcdefghijklmnopqrstuvwxyz"), _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _class("0123456789"),
    _class("#*$%&|<>{}[]\\^~=_@"), _class("!?"), _class(".,;:'\"()-"), _class(" \t\r\x0b\x0c"),
]
N_OWN = len(_CLASSES) + 4


def _repeated(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which entries equal an earlier one of the same text."""
    order = np.lexsort((np.arange(len(hashes)), hashes, text))
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    return again


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """Features of every line with its neighbours' features, the lines' lengths, and the lines."""
    lines = words_of(texts, _LINES)
    n = len(lines.hashes)
    if not n:
        return np.zeros((0, 3 * N_OWN + 1)), np.zeros(0), lines

    def total(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[lines.buffer], dtype=np.int64)])
        return sums[lines.ends] - sums[lines.starts]

    length = np.maximum(total(_CHARACTER), 1)
    text = lines.text_of_word()
    words = words_of(texts, SPACED)
    first = np.searchsorted(words.starts, lines.starts)
    n_words = np.searchsorted(words.starts, lines.ends) - first
    again = np.concatenate([[0], np.cumsum(_repeated(words.hashes, words.text_of_word()))])
    same = np.zeros(len(words.hashes) + 1, np.int64)
    same[2:] = np.cumsum(words.hashes[1:] == words.hashes[:-1]) if len(words.hashes) > 1 else 0
    own = np.stack([
        *(np.sqrt(total(c) / length) for c in _CLASSES), _repeated(lines.hashes, text).astype(float),
        (again[first + n_words] - again[first]) / np.maximum(n_words, 1),
        np.sqrt((same[first + n_words] - same[first]) / np.maximum(n_words, 1)), np.log1p(length) / 8,
    ], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    inner = text[1:] == text[:-1]
    before[1:][inner], after[:-1][inner] = own[:-1][inner], own[1:][inner]
    return np.hstack([own, before, after, np.ones((n, 1))]), length.astype(float), lines


def chain_marginals(scores: np.ndarray, first: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected numbers of bad-bad and good-good neighbours.

    ``scores`` speak for good, ``stay`` for keeping the label (bad, good); chain i is
    ``scores[first[i]:first[i + 1]]``. All chains advance together, place by place.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    starts, ends = first[:-1][order], first[1:][order]
    active = np.searchsorted(-np.sort(sizes)[::-1], -np.arange(int(sizes.max(initial=0))), "left")
    own = np.stack([np.zeros(len(scores)), scores], 1)
    own = np.exp(own - own.max(1, keepdims=True))
    move = np.exp(np.array([[stay[0], 0.0], [0.0, stay[1]]]) - max(stay.max(), 0))
    ahead, behind = own.copy(), np.ones_like(own)
    if len(active):
        ahead[starts[: active[0]]] /= ahead[starts[: active[0]]].sum(1, keepdims=True)
    pairs = np.zeros(2)
    for t in range(1, len(active)):
        at = starts[: active[t]] + t
        step = (ahead[at - 1] @ move) * own[at]
        ahead[at] = step / step.sum(1, keepdims=True)
        at = ends[: active[t]] - 1 - t
        step = ((own[at + 1] * behind[at + 1]) @ move.T)
        behind[at] = step / step.sum(1, keepdims=True)
    both = ahead * behind
    good = both[:, 1] / both.sum(1)
    inner = np.ones(len(scores), bool)
    inner[first[1:][sizes > 0] - 1] = False
    left = np.flatnonzero(inner)
    if len(left):
        joint = ahead[left][:, :, None] * move * (own[left + 1] * behind[left + 1])[:, None, :]
        joint /= joint.sum((1, 2), keepdims=True)
        pairs = joint[:, [0, 1], [0, 1]].sum(0)
    return good, pairs


@dataclass
class LineModel:
    """Weights of the line features, of keeping a label, and the share of good examples."""

    weights: np.ndarray
    stay: np.ndarray
    prior: float

    def score(self, texts: pa.Array) -> np.ndarray:
        features, length, lines = line_features(texts)
        good, _ = chain_marginals(features @ self.weights, lines.first, self.stay)
        sums = np.concatenate([np.zeros((2, 1)), np.cumsum(np.stack([good * length, length]), axis=1)], 1)
        part = np.diff(sums[:, lines.first], axis=1)
        return np.where(part[1] > 0, np.clip(part[0] / np.maximum(part[1], 1), 0, 1), self.prior)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of the examples in stretches: features and the label."""
    for batch in batches:
        for at, part in slices(batch.column(0)):
            features, _, lines = line_features(part)
            labels = batch.column(1).slice(at, len(part)).to_pylist()
            rows = [
                {"label": labels[i], "features": features[a : min(a + STRETCH, lines.first[i + 1])]
                 .astype(np.float32).tobytes()}
                for i in range(len(part)) for a in range(lines.first[i], lines.first[i + 1], STRETCH)
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("label", pa.int32()), ("features", pa.binary())]))


def fit(examples: DataFrame, limit: int = MAX_EXAMPLES, rounds: int = 300) -> LineModel:
    """Learn from ``text`` and ``label`` (1 good, 0 bad): at most ``limit`` rows, chosen by a hash of the row.

    Every line of an example carries the label of its document. Rows with a null text or label teach
    nothing. Without examples of both labels, every document scores the share of good ones (1 without any).
    """
    known = examples.select("text", F.col("label").cast("int").alias("label")).where("text is not null and label is not null")
    chosen = known.orderBy(F.xxhash64("text"), "label").limit(limit)
    rows = chosen.mapInArrow(_describe, "label int, features binary").collect()
    labels = np.array([r["label"] for r in rows], float)
    width = 3 * N_OWN + 1
    if len(set(labels.tolist())) < 2:
        return LineModel(np.zeros(width), np.zeros(2), float(labels.mean()) if len(rows) else 1.0)
    stretches = [np.frombuffer(r["features"], np.float32).reshape(-1, width) for r in rows]
    first = np.append(0, np.cumsum([len(s) for s in stretches]))
    x = np.concatenate(stretches).astype(float)
    scale = np.maximum(x.std(0), 1e-3)
    scale[-1] = 1.0  # the constant
    x /= scale
    y = np.repeat(labels, np.diff(first))
    inner = np.diff(first) - 1
    seen = np.array([(inner * (1 - labels)).sum(), (inner * labels).sum()])
    theta, mean, spread = np.zeros(width + 2), np.zeros(width + 2), np.zeros(width + 2)
    for step in range(1, rounds + 1):
        good, pairs = chain_marginals(x @ theta[:width], first, theta[width:])
        slope = np.concatenate([x.T @ (y - good), seen - pairs]) / len(x) - 1e-4 * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:width] / scale, theta[width:], float(labels.mean()))


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Quality of every whole text: the columns of ``docs`` and ``quality_score`` from 0 to 1.

    Blank lines do not count. Null texts and texts without a line score the share of good examples.
    An input column named ``quality_score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score(part) for _, part in slices(texts))]))

    return docs.withColumn("quality_score", score("text"))
