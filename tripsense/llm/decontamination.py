"""Benchmark passages in documents: an exact containment join on windows of words.

The windows of all benchmark items are few beside the documents, so each window waits under one word.
A document that contains a window contains all of its words, so the join needs a single common word,
and the rarest one over all documents brings the fewest candidates. The word's place in the window
fixes where the window would lie in the document; places that would stick out at either end are
dropped, and what is left must match the whole window.

Benchmarks larger than one block are taken in blocks, each a pass over the rows; a block's size is
the bound on what is sent to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsense.llm.tokens import (
    ALPHANUMERIC,
    Words,
    range_hashes,
    slices,
    window_hashes,
    words_of,
)

#: Benchmark words sent to the executors at once.
BLOCK_WORDS = 2_000_000


@dataclass
class _Block:
    """Words and windows of some items; windows ascend by the word that they wait under."""

    items: np.ndarray
    vocabulary: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray
    owner: np.ndarray
    first: np.ndarray
    waits: np.ndarray | None = None
    place: np.ndarray | None = None

    def wait_under_rarest(self, words: Words, counts: np.ndarray) -> None:
        known = np.searchsorted(self.vocabulary, words.hashes)
        rarity = counts[known]
        place = np.zeros(len(self.first), np.int64)
        least = np.full(len(self.first), np.iinfo(np.int64).max)
        for k in range(int(self.sizes.max(initial=0))):
            inside = k < self.sizes
            rare = np.where(inside, rarity[np.minimum(self.first + k, len(rarity) - 1)], least)
            place, least = np.where(rare < least, k, place), np.minimum(rare, least)
        waits = words.hashes[self.first + place]
        order = np.argsort(waits, kind="stable")
        self.waits, self.place = waits[order], place[order]
        self.hashes, self.sizes, self.owner = self.hashes[order], self.sizes[order], self.owner[order]


def _block(rows: list, size: int) -> tuple[_Block, Words]:
    words = words_of(pa.array([r["text"] for r in rows], pa.string()), ALPHANUMERIC)
    hashes, first = window_hashes(words, size)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = range_hashes(words.hashes, words.first[short], words.first[short + 1])
    return _Block(
        np.array([r["item_id"] for r in rows], object), np.unique(words.hashes), np.concatenate([hashes, whole]),
        np.concatenate([np.full(len(hashes), size), counts[short]]),
        np.concatenate([words.text_of_word()[first], short]), np.concatenate([first, words.first[short]]),
    ), words


def _blocks(benchmark: DataFrame) -> Iterator[list]:
    held, rows = 0, []
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    for row in items.toLocalIterator():
        rows.append(row)
        held += len(row["text"]) // 2
        if held >= BLOCK_WORDS:
            yield rows
            held, rows = 0, []
    if rows:
        yield rows


class _Lookup:
    """Positions in ascending hashes; most absent values are told from one bit."""

    def __init__(self, known: np.ndarray) -> None:
        self.known = known
        self.mask = np.uint64((1 << max(12, int(len(known) * 16).bit_length())) - 1)
        self.maybe = np.zeros(int(self.mask) + 1, bool)
        self.maybe[known & self.mask] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which values are known, and the range of their equals."""
        at = np.flatnonzero(self.maybe[values & self.mask])
        low = np.searchsorted(self.known, values[at])
        high = np.searchsorted(self.known, values[at], "right")
        found = high > low
        return at[found], low[found], high[found]


def _count_words(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Lookup(vocabulary.value)
        counts = np.zeros(len(vocabulary.value), np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                _, low, _ = lookup.find(words_of(part, ALPHANUMERIC).hashes)
                counts += np.bincount(low, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["word", "n"])

    return run


def _find(shared):
    """Add the places and items that one block's windows have in each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        lookup = _Lookup(block.waits)
        for batch in batches:
            for at, part in slices(batch.column(1)):
                words = words_of(part, ALPHANUMERIC)
                where, low, high = lookup.find(words.hashes)
                window = np.repeat(low, high - low) + np.arange((high - low).sum()) - np.repeat(
                    np.cumsum(high - low) - (high - low), high - low)
                where = np.repeat(where, high - low)
                text = words.text_of_word()[where] if len(where) else where
                start = where - block.place[window]
                end = start + block.sizes[window]
                fits = (start >= words.first[text]) & (end <= words.first[text + 1])
                window, text, start, end = (x[fits] for x in (window, text, start, end))
                same = range_hashes(words.hashes, start, end) == block.hashes[window]
                window, text, start, end = (x[same] for x in (window, text, start, end))
                spans, items = batch.column(2).slice(at, len(part)).to_pylist(), \
                    batch.column(3).slice(at, len(part)).to_pylist()
                order = np.argsort(text, kind="stable")
                for i, group in zip(np.unique(text), np.split(order, np.flatnonzero(np.diff(text[order])) + 1),
                                    strict=False):
                    both = np.stack([start[group], end[group]], 1) - words.first[i]
                    spans[i] = (spans[i] or []) + np.unique(both, axis=0).ravel().tolist()
                    items[i] = (items[i] or []) + block.items[np.unique(block.owner[window[group]])].tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), part, pa.array(spans, pa.list_(pa.int64())),
                     pa.array(items, pa.list_(pa.string()))], names=["doc_id", "text", "spans", "items"])

    return run


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, part in slices(batch.column(1)):
            counts = words_of(part, ALPHANUMERIC).counts()
            hits = []
            for n, spans in zip(counts.tolist(), batch.column(2).slice(at, len(part)).to_pylist(), strict=True):
                if not spans:
                    hits.append(0)
                    continue
                edges = np.zeros(n + 1, np.int64)
                np.add.at(edges, spans[::2], 1)
                np.add.at(edges, spans[1::2], -1)
                hits.append(int((np.cumsum(edges) > 0).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(part)), part, pa.array(counts, pa.int64()), pa.array(hits, pa.int64()),
                 batch.column(3).slice(at, len(part))], names=["doc_id", "text", "n_words", "n_hit", "items"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    Takes ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of ``benchmark``; other columns
    are ignored. Words are runs of ASCII letters and digits and of characters beyond ASCII, without regard
    to ASCII case. ``size`` consecutive words of an item form a window; a shorter item is one window; null
    texts and texts without words have none. Returns one row per input document: ``doc_id``, ``text``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window) and ``items`` (distinct ids, as text,
    of items with occurring windows, null ids left out; empty where there are none).
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = texts.withColumns({"spans": F.lit(None).cast("array<long>"), "items": F.lit(None).cast("array<string>")})
    find = None
    for rows in _blocks(benchmark):
        block, words = _block(rows, size)
        if not len(block.hashes):
            continue
        counted = texts.select("text").mapInArrow(_count_words(context.broadcast(block.vocabulary)), "word long, n long")
        counts = np.zeros(len(block.vocabulary), np.int64)
        for row in counted.groupBy("word").agg(F.sum("n").alias("n")).collect():
            counts[row["word"]] = row["n"]
        block.wait_under_rarest(words, counts)
        if find:
            found = found.mapInArrow(find, "doc_id long, text string, spans array<long>, items array<string>")
        find = _find(context.broadcast(block))
    items = F.filter(F.array_distinct(F.coalesce("items", F.array())), lambda i: i.isNotNull())

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The last block's search and the summary in one step, so that a task needs one Python process less."""
        return _summarise(find(batches) if find else batches)

    return found.mapInArrow(finish, "doc_id long, text string, n_words long, n_hit long, items array<string>") \
        .withColumn("items", items)
