"""Compact binary form of sorted hashes and their owners, for rows that carry many at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that carry packed pairs.
DEALT = pa.schema([("deal", pa.int32()), ("entries", pa.int64()), ("keys", pa.binary()), ("data", pa.binary())])
DEALT_SQL = "deal int, entries long, keys binary, data binary"

#: Bytes of text whose window hashes one bucket of an exchange receives.
BUCKET_BYTES = 1 << 24


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers by byte position, so that bytes which vary little cost little."""
    planes = values.astype(np.uint64, copy=False).view(np.uint8).reshape(-1, 8).T
    return pa.compress(np.ascontiguousarray(planes), codec="zstd", asbytes=True)


def unpack(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * count, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Compress ascending integers as differences."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes, count: int) -> np.ndarray:
    return np.cumsum(unpack(data, count), dtype=np.uint64)


def bucket_count(docs: DataFrame, text: str) -> int:
    """Buckets in proportion to the volume of text, so that each stays within one task's memory."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 + size // BUCKET_BYTES


def bucket_bounds(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of ``buckets`` equal ranges of the hash space begins in ascending hashes."""
    edges = np.array([i * (1 << 64) // buckets for i in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


def dealt(keys: np.ndarray, values: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pairs of a node or document and a value, packed in one row per bucket of the former."""
    bucket = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
    bucket = (bucket % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((keys, bucket))
    keys, values, bucket = keys[order], values[order], bucket[order]
    starts = group_starts(bucket)
    rows = [
        {"deal": int(bucket[a]), "entries": int(b - a), "keys": pack(np.diff(keys[a:b], prepend=0).view(np.uint64)),
         "data": pack(values[a:b].view(np.uint64))}
        for a, b in zip(starts, np.append(starts[1:], len(keys)), strict=True)
    ]
    return pa.RecordBatch.from_pylist(rows, DEALT)


def gathered(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of one bucket, ordered by key."""
    keys, values = [], []
    for n, k, v in zip(*(table[c].to_pylist() for c in ("entries", "keys", "data")), strict=True):
        keys.append(np.cumsum(unpack(k, n).view(np.int64)))
        values.append(unpack(v, n))
    keys, values = np.concatenate(keys), np.concatenate(values)
    order = np.argsort(keys, kind="stable")
    return keys[order], values[order]


def group_starts(ordered: np.ndarray) -> np.ndarray:
    """Positions in ascending values where a new value begins."""
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(new)
