"""Words of many texts and 64-bit hashes of runs of words, computed on whole Arrow columns.

Texts stay in the UTF-8 buffer of their column: word boundaries, word hashes and the Rabin-Karp
hashes of all runs of consecutive words come from a few numpy passes over that buffer, with no
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer single text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class WordRule:
    """Which bytes form words, and the byte each is compared as."""

    is_word: np.ndarray
    compared_as: np.ndarray

    @staticmethod
    def of(separators: bytes, fold_case: bool) -> WordRule:
        """Words are the longest runs without a separator; ``fold_case`` compares A-Z as a-z."""
        is_word = np.ones(256, bool)
        is_word[list(separators)] = False
        compared = np.arange(256, dtype=np.uint8)
        if fold_case:
            compared[ord("A") : ord("Z") + 1] += 32
        return WordRule(is_word, compared)


SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Words between ASCII white space, compared exactly or without regard to ASCII case.
SPACED = WordRule.of(SPACES, fold_case=False)
SPACED_FOLDED = WordRule.of(SPACES, fold_case=True)
#: Runs of ASCII letters, digits and any character beyond ASCII, without regard to ASCII case.
ALPHANUMERIC = WordRule.of(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)


@dataclass
class Words:
    """Words of consecutive texts: ``hashes[first[i]:first[i + 1]]`` belong to text ``i``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    buffer: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


class _Powers:
    """Powers of the hash base and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up, self.down = (
                np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]).cumprod(dtype=np.uint64)
                for b in (_BASE, _INVERSE)
            )
        return self.up[:n], self.down[:n]


_powers = _Powers()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of SplitMix64)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each pair, from one running sum."""
    up, down = _powers.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return buffer[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a column with at most ``limit`` bytes (or one text), and their positions."""
    _, offsets = text_buffer(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def words_of(texts: pa.Array, rule: WordRule) -> Words:
    """Find and hash the words of every text."""
    buffer, offsets = text_buffer(texts)
    inside = np.zeros(len(buffer) + 2, bool)
    inside[1:-1] = rule.is_word[buffer]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(buffer))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    values = rule.compared_as[buffer].astype(np.uint64) + np.uint64(1)
    return Words(range_hashes(values, starts, ends), np.searchsorted(starts, offsets), starts, ends, buffer)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within one text, and the position of its first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = words.text_of_word()
    at = np.flatnonzero(owner[:n] == owner[size - 1 :])
    return range_hashes(words.hashes, at, at + size), at


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct window hashes of each text, joined, and the bounds of each text's part.

    A text with some words, but fewer than ``size``, has its whole word sequence as its only
    member; a text without words has none.
    """
    hashes, at = window_hashes(words, size)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = range_hashes(words.hashes, words.first[short], words.first[short + 1])
    owner = np.concatenate([words.text_of_word()[at], short])
    hashes = np.concatenate([hashes, whole])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def joined_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    starts, ends = words.starts[keep], words.ends[keep]
    sizes = ends - starts + 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    source = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)
    out = words.buffer[np.minimum(source, len(words.buffer) - 1)] if len(source) else np.zeros(0, np.uint8)
    out[bounds[1:] - 1] = 0x20
    kept_before = np.concatenate([[0], np.cumsum(keep)])[words.first]
    last = kept_before[1:][np.diff(kept_before) > 0] - 1
    solid = np.ones(len(out), bool)
    solid[bounds[last + 1] - 1] = False
    offsets = bounds[kept_before] - np.concatenate([[0], np.cumsum(np.diff(kept_before) > 0)])
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out[solid])
    ).cast(pa.string())
