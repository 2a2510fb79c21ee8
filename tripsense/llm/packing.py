"""Training sequences without padding: documents cut into pieces of power-of-two length.

Each document becomes token ids, is cut into whole sequences and then into the binary parts of what
remains, and every piece is a sequence of its own. Sequences of one length form a bucket, from which
batches are drawn; no sequence crosses documents and none needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsense.llm.tokens import range_hashes, slices, text_buffer

#: Distinct parts of texts whose ids a worker remembers.
REMEMBERED = 1 << 19
#: Bytes of text encoded at once; more text has fewer distinct parts for its size.
ENCODED_BYTES = 1 << 20
#: Parts given to the tokenizer at once; it returns far more than their ids.
ENCODED_PARTS = 1 << 12


_LETTER, _DIGIT, _MARK, _SPACE, _OTHER = 1, 2, 4, 8, 16


def _kinds() -> tuple[bytes, bytes]:
    """The kind of every byte, and the kinds before which byte-level BPE always splits after that byte."""
    kind = np.zeros(256, np.uint8)
    kind[0x21:0x7F] = _MARK
    kind[ord("|")] = _OTHER  # special tokens such as <|endoftext|> hold it after a letter
    kind[list(b"0123456789")] = _DIGIT
    kind[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = _LETTER
    kind[0x20] = _SPACE
    before = np.zeros(256, np.uint8)
    before[0x21:0x7F] = _SPACE
    before[kind == _LETTER] |= _DIGIT | _MARK
    before[kind == _DIGIT] |= _LETTER | _MARK
    return kind.tobytes(), before.tobytes()


_KIND, _SPLITS_BEFORE = _kinds()
_SOLID = np.frombuffer(_SPLITS_BEFORE, np.uint8) > 0
# First bytes of two-byte characters from U+00C0 on, none of which is white space.
_TWO_BYTE_SOLID = np.zeros(256, bool)
_TWO_BYTE_SOLID[0xC3:0xE0] = True


def _splits(buffer: np.ndarray) -> np.ndarray:
    """Bytes that surely open a new part of the text, whatever else surrounds them."""
    data = buffer.tobytes()
    kind, before = (np.frombuffer(data.translate(table), np.uint8) for table in (_KIND, _SPLITS_BEFORE))
    found = np.zeros(len(buffer), bool)
    found[1:] = kind[1:] & before[:-1]
    space = np.flatnonzero(buffer[2:] == 0x20) + 2
    found[space] |= (buffer[space - 1] >= 0x80) & _TWO_BYTE_SOLID[buffer[space - 2]]
    after_line = np.flatnonzero(buffer[1:-1] == 0x0A) + 2
    found[after_line] = _SOLID[buffer[after_line - 2]] & _SOLID[buffer[after_line]]
    return found


class PartEncoder:
    """Encodes texts part by part, each distinct part once.

    Byte-level BPE first splits a text, among others before a single space, between ASCII letters, digits
    and marks, and after a single line break. Ids never cross such a split, so the ids of the parts
    add up to the ids of the text.
    """

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer
        # The vocabulary writes every byte as one character.
        vocabulary = tokenizer.get_vocab()
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.id_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts, and how many each has; parts that stay apart when joined are encoded as one text."""
        joined = b"".join(parts)
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        starts = np.append(0, ends[:-1])
        alone = starts[~_splits(np.frombuffer(joined, np.uint8))[starts]].tolist()
        texts = [joined[a:b].decode() for a, b in zip(alone, [*alone[1:], len(joined)], strict=True)]
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.array([i for e in encoded for i in e.ids], np.uint32)
        reached = np.cumsum(self.id_bytes[ids])
        last = np.minimum(np.searchsorted(reached, ends), len(ids) - 1)
        if (reached[last] != ends).any():
            raise ValueError("the tokenizer is not a byte-level BPE")
        return ids, np.diff(last, prepend=-1)

    def _learn(self, hashes: np.ndarray, parts: list[bytes]) -> None:
        found = [self._encode(parts[at : at + ENCODED_PARTS]) for at in range(0, len(parts), ENCODED_PARTS)]
        new_sizes = np.concatenate([sizes for _, sizes in found])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(new_sizes) - new_sizes])[order]
        self.sizes = np.concatenate([self.sizes, new_sizes])[order]
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, joined, and the bounds of each text's part."""
        buffer, offsets = text_buffer(texts)
        if not len(buffer):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cut = _splits(buffer)
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(buffer))
        hashes = range_hashes(buffer.astype(np.uint64) + np.uint64(1), starts, ends)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = np.ones(len(distinct), bool)
        if len(self.known) > REMEMBERED:
            self._forget()
        if len(self.known):
            new = self.known[np.minimum(np.searchsorted(self.known, distinct), len(self.known) - 1)] != distinct
        if new.any():
            data, at = buffer.tobytes(), first[new]
            self._learn(distinct[new], [data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
        part = np.searchsorted(self.known, distinct)[which]
        sizes = self.sizes[part]
        bounds = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.arange(bounds[-1]) + np.repeat(self.starts[part] - bounds[:-1], sizes)]
        return ids, bounds[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> PartEncoder:
    # Spark runs a task per core; threads of the tokenizer would only add memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return PartEncoder(Tokenizer.from_file(path))


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Whole sequences first, then the binary parts of the rest from large to small."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def _pieces(file_name: str, end_id: int, longest: int):
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers serve several jobs; what earlier ones left in the pool would add to the tokenizer's memory.
        pa.default_memory_pool().release_unused()
        encode = _encoder(SparkFiles.get(file_name))
        for batch in batches:
            for at, part in slices(batch.column(1), ENCODED_BYTES):
                ids, bounds = encode(part)
                tokens = np.diff(bounds) + 1
                own = np.insert(ids, bounds[1:], end_id).astype("<u4")
                lengths = [piece_lengths(n, longest) for n in tokens.tolist()]
                doc = np.repeat(np.arange(len(part)), [len(x) for x in lengths])
                length = np.fromiter((n for x in lengths for n in x), np.int64, len(doc))
                ends = np.cumsum(length)
                first = np.cumsum(tokens) - tokens
                blobs = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(doc), [None, pa.py_buffer(np.append(0, ends) * 4), pa.py_buffer(own)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)).take(pa.array(doc)), pa.array(ends - length - first[doc]),
                     pa.array(length), pa.array(tokens[doc]), blobs.cast(pa.binary())], schema=schema)

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut every document into sequences of power-of-two length, at most ``longest`` (a power of two).

    Takes ``doc_id`` and ``text`` (other columns are ignored). A document is the ids that the byte-level
    BPE in ``tokenizer_file`` gives its text, without special tokens around it, then ``end_id``; a null
    text counts as empty and gives the end id alone. Returns one row per piece, each a sequence of its own:
    ``doc_id``, ``start`` (ids of the document before it), ``length``, ``doc_tokens``, ``ids`` (binary,
    little-endian unsigned 32-bit), ``sequence_id`` (unique) and ``offset`` (always 0). ``length`` names the
    bucket. Rows that repeat a document are packed each on their own. The file travels to the executors.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest sequence must be a power of two")
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    file_name = tokenizer_file.rstrip("/").rsplit("/", 1)[-1]
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_pieces(file_name, end_id, longest),
                    "doc_id long, start long, length long, doc_tokens long, ids binary")
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    )
