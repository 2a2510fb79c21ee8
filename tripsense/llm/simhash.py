"""Near-duplicate documents by SimHash fingerprints, with multi-index hashing.

Every fingerprint is cut into a few segments. Two fingerprints that differ in few bits differ in very few
within at least one segment, so it is enough to look up each segment's close neighbours in a table of
segments, and to compare whole fingerprints only there:

* Of two segments that differ, both turn into the same value once each gives up the bits that only it has
  set. So a segment is filed under every value that it takes by clearing a few of its bits.
* Equal fingerprints are one entry from the start, and a group of entries under one value hands on at most
  one link per entry, so large groups of copies never become lists of pairs.
* Values under which very many entries meet are cut into parts that are compared two by two in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsense.llm.components import component_roots
from tripsense.session import new_work_dir

#: Seed of the shingle hashes.
SEED = 42
#: Fingerprints up to which three segments are used; beyond, two longer ones keep the groups small.
THREE_SEGMENTS = 1 << 24
#: Entries under one value that a task compares at once.
PART = 1 << 12
#: Entries in one bucket of the exchange.
BUCKET_ENTRIES = 1 << 19
#: A fingerprint that more than this part of all documents share is looked up without an exchange.
FREQUENT = 1000


def fingerprint(text: bytes, shingle: int) -> int:
    """A bit is set if over half of the text's word shingles have it set in their XXH64 hash."""
    words = text.lower().split()  # of bytes: only A-Z change, and only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes)[: max(1, len(words) - shingle + 1)].tolist(), ends[min(shingle, len(words)) - 1 :].tolist()
    count, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for low in range(0, len(starts), 1 << 14):
        part = slice(low, low + (1 << 14))
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part], strict=True)], np.uint64)
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * count > len(starts), bitorder="little").view(np.uint64)[0])


def _describe(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch.column(1).cast(pa.binary())], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])
    return run


def segments(parts: int, distance: int) -> list[tuple[int, int, int]]:
    """First bit, width and radius of each segment.

    With radii r, fingerprints that pass every segment's radius differ in at least sum(r + 1) bits. The radii are
    as equal as this sum being ``distance + 1`` allows.
    """
    edges = [64 * i // parts for i in range(parts + 1)]
    radius, more = divmod(distance + 1, parts)
    return [(low, high - low, radius - 1 + (i < more)) for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))]


def _file(parts: int, distance: int):
    """Every fingerprint under the values of its segments with up to ``radius`` bits cleared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for number, (low, width, radius) in enumerate(segments(parts, distance)):
                segment = (prints >> np.uint64(low)) & np.uint64((1 << width) - 1)
                for cleared in range(radius + 1):
                    for bits in combinations(range(width), cleared):
                        mask = np.uint64(sum(1 << b for b in bits))
                        has = (segment & mask) == mask
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(((segment[has] ^ mask) | np.uint64(number << 60)).view(np.int64)),
                             pa.array(prints[has].view(np.int64))], ["value", "fingerprint"])
    return run


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked positions the same label, the smallest of their group."""
    while len(a):
        x, y = labels[a], labels[b]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]
    return labels


def _link(distance: int):
    """Compare all fingerprints of a group; one link from each to the first one it is connected with."""

    def run(table: pa.Table) -> pa.Table:
        group, prints = table["cell"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((prints, group))
        group, prints = group[order], prints[order]
        labels, i, step, held, found = np.arange(len(group)), np.arange(len(group)), 0, 0, []
        while len(i):
            step += 1
            i = i[i + step < len(group)]
            i = i[group[i] == group[i + step]]
            near = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= distance]
            near = near[labels[near] != labels[near + step]]
            found.append(np.stack([near, near + step]))
            held += len(near)
            if held > len(group) or not len(i):
                labels, held, found = _joined(labels, *np.concatenate(found, 1)), 0, []
        links = np.unique(np.stack([prints, prints[labels]])[:, labels != np.arange(len(labels))], axis=1).view(np.int64)
        return pa.table({"a": links[0], "b": links[1]})

    return run


def _filed_apart(filed: DataFrame, entries: int) -> DataFrame:
    """Deal the entries into ``bucket`` and ``cell``; every two entries under one value share some cell."""
    crowded = filed.groupBy("value").count().where(F.col("count") > PART).select(
        "value", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    dealt = filed.join(crowded, "value", "left").fillna(1, ["parts"]).select(
        "value", "fingerprint", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    cell = F.xxhash64("value", F.least("part", "other"), F.greatest("part", "other"))
    return dealt.select(cell.alias("cell"), "fingerprint").withColumn(
        "bucket", F.pmod("cell", F.lit(1 + entries // BUCKET_ENTRIES)))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, parts: int | None = None) -> DataFrame:
    """Classes of documents connected by fingerprints that differ in at most ``distance`` bits.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one row per input row: ``doc_id``,
    ``fingerprint`` (64 bits as a long) and ``component_id``, the smallest id reachable by links. The
    fingerprint covers all runs of ``shingle`` words, repeats included and without regard to ASCII case; a
    text with fewer words is one run. Null texts and texts without words have the fingerprint 0 and link like
    any other. Null ids never name a class unless all of its ids are null. ``parts`` sets the number of
    segments, by default three or two according to the number of fingerprints; it never changes the result.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near-duplicates")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _describe(shingle), "doc_id long, fingerprint long").write.parquet(f"{work}/documents")
    described = spark.read.parquet(f"{work}/documents")
    described.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).write.parquet(
        f"{work}/fingerprints")
    prints = spark.read.parquet(f"{work}/fingerprints")
    n_prints, n_docs = prints.count(), described.count()

    parts = parts or (3 if n_prints <= THREE_SEGMENTS else 2)
    prints.select("fingerprint").mapInArrow(_file(parts, distance), "value long, fingerprint long").write.parquet(
        f"{work}/filed")
    filed = spark.read.parquet(f"{work}/filed")
    links = _filed_apart(filed, filed.count()).groupBy("bucket").applyInArrow(_link(distance), "a long, b long")
    roots = component_roots(links)

    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    classes = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select(
        "fingerprint", "component_id", (F.col("n") * FREQUENT > n_docs).alias("frequent"))
    classes.write.parquet(f"{work}/classes")
    classes = spark.read.parquet(f"{work}/classes")
    # Fewer than FREQUENT fingerprints can be frequent, so these are safe to send to every task.
    frequent = described.join(F.broadcast(classes.where("frequent")), "fingerprint")
    others = described.join(F.broadcast(classes.where("frequent")), "fingerprint", "left_anti").join(classes, "fingerprint")
    return frequent.unionByName(others).select("doc_id", "fingerprint", "component_id")
