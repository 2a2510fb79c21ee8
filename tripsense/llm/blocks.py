"""Arrow tables that travel between tasks as compressed blocks of columns, dealt out by a hash of one column.

Rows about single words are short and many. Sorted by that hash, cut into buckets and compressed by column,
they take a fraction of the space that a row each would take in an exchange.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tripsense.llm.packed import group_starts
from tripsense.llm.tokens import SPACED, words_of

SCHEMA = "bucket long, data binary"
#: Buckets that one table is cut into at most; more are reached in two steps.
DIRECT = 1 << 10


def width(buckets: int) -> int:
    """Neighbouring buckets that share a block in the first step."""
    return 1 if buckets <= DIRECT else math.isqrt(buckets)


def deal(table: pa.Table, key: str, buckets: int, width: int = 1) -> pa.Table:
    """One block for each bucket (or ``width`` of them) that holds rows; the words of ``key`` have no spaces."""
    hashes = words_of(table[key].combine_chunks(), SPACED).hashes
    order = np.argsort(hashes)
    table = table.take(pa.array(order))
    bucket = ((hashes[order] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64) // width
    starts, data = group_starts(bucket), []
    for low, high in zip(starts, np.append(starts[1:], len(bucket)), strict=True):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(table.slice(low, high - low).combine_chunks())
        data.append(sink.getvalue().to_pybytes())
    return pa.table({"bucket": pa.array(bucket[starts]), "data": pa.array(data, pa.binary())})


def gather(blocks: pa.Table) -> pa.Table:
    """The rows of all blocks."""
    return pa.concat_tables([pa.ipc.open_stream(b.as_buffer()).read_all() for b in blocks["data"]]).unify_dictionaries()


def by_bucket(blocks: DataFrame, key: str, buckets: int) -> GroupedData:
    """Blocks dealt with ``width(buckets)``, grouped by single bucket."""
    wide = width(buckets)
    if wide > 1:
        blocks = blocks.groupBy("bucket", F.pmod(F.xxhash64("data"), F.lit(wide))).applyInArrow(
            lambda table: deal(gather(table), key, buckets), SCHEMA)
    return blocks.groupBy("bucket")
