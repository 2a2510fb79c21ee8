"""Removal of word passages that already occur in an earlier document.

Every run of ``size`` consecutive words is a window with a Rabin-Karp hash. A window is repeated
when a document with a smaller id holds the same words; the words under a document's repeated
windows form maximal intervals, which are removed.

How the work is dealt out: tasks hash the windows of a batch of documents and keep one entry per
distinct window and batch, that of the smallest document id; other documents of the batch with the
same window are known to repeat it. The remaining entries meet by hash range, so a passage found in
a third of all documents brings one entry per batch, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsense.llm import packed
from tripsense.llm.tokens import SPACED, joined_words, slices, window_hashes, words_of

#: Windows that a task gathers before it sends them on.
BATCH_WINDOWS = 1 << 20

#: Documents without an id compare as the largest id.
NO_ID = (1 << 63) - 1

_EXCHANGE = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), ("entries", pa.int64()),
                       ("hashes", pa.binary()), ("owners", pa.binary())])
_REPEATS = pa.schema([("owner", pa.int64()), ("repeats", pa.binary())])
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                     ("text", pa.string())])


def _later_copies(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by hash; which entries have a smaller owner of the same hash; and one smallest of each hash."""
    order = np.argsort(hashes)
    starts = packed.group_starts(hashes[order])
    if not len(starts):
        return order, np.zeros(0, bool), np.zeros(0, bool)
    least = np.repeat(np.minimum.reduceat(owners[order], starts), np.diff(starts, append=len(order)))
    later = owners[order] > least
    ahead = np.flatnonzero(~later)
    first = np.zeros(len(order), bool)
    first[ahead[packed.group_starts(hashes[order][ahead])]] = True
    return order, later, first


def _exchange_rows(size: int, buckets: int):
    def rows(hashes: list[np.ndarray], owners: list[np.ndarray]) -> pa.RecordBatch:
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        order, later, first = _later_copies(hashes, owners)
        out = []
        for known, chosen in ((False, first), (True, later)):
            h, o = hashes[order][chosen], owners[order][chosen]
            bounds = packed.bucket_bounds(h, buckets)
            if known:  # these need no partner: deal them out evenly, whatever their hash
                bounds = np.linspace(0, len(h), buckets + 1).astype(int)
            out += [
                {"bucket": b, "known": known, "entries": to - at, "hashes": packed.pack_sorted(h[at:to]),
                 "owners": packed.pack(o[at:to].view(np.uint64))}
                for b, (at, to) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if to > at
            ]
        return pa.RecordBatch.from_pylist(out, _EXCHANGE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, owners, held = [], [], 0
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for at, part in slices(batch.column(1)):
                words = words_of(part, SPACED)
                found, where = window_hashes(words, size)
                hashes.append(found)
                owners.append(ids[at : at + len(part)][words.text_of_word()[where]])
                held += len(found)
                if held >= BATCH_WINDOWS:
                    yield rows(hashes, owners)
                    hashes, owners, held = [], [], 0
        if held:
            yield rows(hashes, owners)

    return run


def _repeats_of_bucket(buckets: int):
    """Windows of this hash range that a document repeats, with the document, dealt out by document."""

    def run(table: pa.Table) -> pa.Table:
        hashes, owners, known = [], [], []
        for is_known, n, h, o in zip(*(table[c].to_pylist() for c in ("known", "entries", "hashes", "owners")), strict=True):
            hashes.append(packed.unpack_sorted(h, n))
            owners.append(packed.unpack(o, n).view(np.int64))
            known.append(np.full(n, is_known))
        hashes, owners, known = map(np.concatenate, (hashes, owners, known))
        order, later, _ = _later_copies(hashes[~known], owners[~known])
        return pa.Table.from_batches([packed.dealt(
            np.concatenate([owners[known], owners[~known][order][later]]),
            np.concatenate([hashes[known], hashes[~known][order][later]]), buckets)])

    return run


def _repeats_of_documents(table: pa.Table) -> pa.Table:
    owners, hashes = packed.gathered(table)
    starts = packed.group_starts(owners)
    offsets = np.append(starts, len(owners)) * 8
    repeats = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts),
                                               [None, pa.py_buffer(offsets), pa.py_buffer(hashes)])
    return pa.Table.from_arrays([pa.array(owners[starts], pa.int64()), repeats.cast(pa.binary())], schema=_REPEATS)


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(1)):
                words = words_of(part, SPACED)
                hashes, where = window_hashes(words, size)
                bounds = np.searchsorted(where, words.first)
                covered = np.zeros(len(words.hashes) + 1, np.int64)
                for i, repeats in enumerate(batch.column(2).slice(at, len(part))):
                    if repeats.is_valid:
                        own = slice(bounds[i], bounds[i + 1])
                        known = np.frombuffer(repeats.as_py(), np.uint64)
                        hit = where[own][np.isin(hashes[own], known)]
                        np.add.at(covered, hit, 1)
                        np.add.at(covered, hit + size, -1)
                keep = np.cumsum(covered)[:-1] == 0
                kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(words.counts(), pa.int64()),
                     pa.array(words.counts() - np.diff(kept), pa.int64()), joined_words(words, keep)],
                    schema=_RESULT)

    return run


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """Cut every passage of ``size`` or more words that an earlier document holds too.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space. Windows
    are judged on the input texts. Only a strictly smaller id counts as earlier, so rows that repeat
    one id keep their shared passages. A null id compares as the largest. Null and empty texts, and
    texts of fewer than ``size`` words, lose nothing; a null text gives an empty one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    buckets = packed.bucket_count(texts, "text")
    repeats = (
        texts.mapInArrow(_exchange_rows(size, buckets),
                         "bucket int, known boolean, entries long, hashes binary, owners binary")
        .groupBy("bucket")
        .applyInArrow(_repeats_of_bucket(buckets), packed.DEALT_SQL)
        .groupBy("deal")
        .applyInArrow(_repeats_of_documents, "owner long, repeats binary")
    )
    return (
        texts.join(repeats, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("owner"), "left")
        .select("doc_id", "text", "repeats")
        .mapInArrow(_cut(size), "doc_id long, n_words long, n_removed long, text string")
    )
