"""Exact similarity join of documents on their word shingles, down to connected classes.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. The steps:

1. Documents with equal sets form one node, whatever their number.
2. Linked sets share most of their smallest shingle hashes. Only nodes with enough of these found in
   another node go on; ordinary documents end here.
3. Nodes that agree on a minimum hash are compared with the smallest node of that hash, which ties
   large groups of near copies together with one comparison per member.
4. Groups that share one of their rarest shingles at sizes within the threshold form a cluster, and no
   link leaves a cluster. The sets of a cluster meet in tiles, large clusters in tiles of neighbouring
   size bands. There a bitmap of each set bounds every overlap from above by counting bits, sorted sets
   that could still reach the threshold are intersected exactly, and linked groups are tied at once. A
   tile hands on only the links that tied groups together, fewer than it has sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsense.functions.bitmaps import with_membership
from tripsense.llm import packed
from tripsense.llm.components import component_roots, local_stars
from tripsense.llm.tokens import SPACED_FOLDED, mixed, range_hashes, shingle_sets, slices, words_of
from tripsense.session import new_work_dir

#: Shingles that a task gathers before it sends them on.
BATCH_SHINGLES = 1 << 20
#: Part of a set examined in step 2 beyond what the threshold asks for; more examines more shingles
#: and lets fewer unlinked documents through.
EXTRA = 0.15
#: Bits of shingle and of set hashes that travel in step 2. Fewer shingle bits only let more documents through;
#: two linked sets that agree in all of these set bits are as rare as unequal sets with one 64-bit hash.
SHINGLE_BITS, NODE_BITS = np.uint64((1 << 64) - (1 << 20)), (1 << 40) - 1
#: Bits in which the texts chosen in step 2 are looked up before any text moves.
CHOSEN_BITS = (1 << 26) - 1
#: Minimum hashes per set in step 3.
MINIMA = 3
#: Sets whose shingles are counted to order all shingles from rare to common.
SAMPLE_SETS = 20_000
#: Shingles that one part of a tile holds.
TILE_SHINGLES = 1 << 20


def _least_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of each size shares with any set that it links to."""
    return -(-percent * sizes // 100)


def _set_parts(batch: pa.RecordBatch, column: int, shingle: int):
    """For each slice of a batch: position, sets, bounds, sizes and a hash of each whole set."""
    for at, part in slices(batch.column(column)):
        hashes, bounds = shingle_sets(words_of(part, SPACED_FOLDED), shingle)
        nodes = range_hashes(hashes, bounds[:-1], bounds[1:]).view(np.int64)
        yield at, len(part), hashes, bounds, np.diff(bounds), nodes


def _describe(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, n, _, _, sizes, nodes in _set_parts(batch, 2, shingle):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), batch.column(1).slice(at, n), pa.array(sizes, pa.int64()),
                     pa.array(nodes)], names=["doc_id", "text_key", "n_shingles", "node"])
    return run


def _heads(hashes, bounds, sizes, lengths):
    """Positions of the first ``lengths`` members of each sorted set, and the set of each."""
    owner = np.repeat(np.arange(len(sizes)), lengths)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return hashes[bounds[:-1][owner] + offset], owner


def _shared_rows(shingle: int, percent: int, buckets: int):
    """Entries (hash, node) for step 2: per batch and hash, the smallest and the largest node.

    Nodes between them share the hash for certain; they are only counted.
    """
    schema = pa.schema([("bucket", pa.int32()), ("entries", pa.int64()), ("hashes", pa.binary()),
                        ("nodes", pa.binary()), ("counts", pa.binary())])

    def rows(hashes, nodes) -> pa.RecordBatch:
        hashes, nodes = np.concatenate(hashes), np.concatenate(nodes)
        order = np.lexsort((nodes, hashes))
        hashes, nodes = hashes[order], nodes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (nodes[1:] != nodes[:-1])
        hashes, nodes = hashes[new], nodes[new]
        starts = packed.group_starts(hashes)
        edge = np.zeros(len(hashes), bool)
        edge[starts] = edge[np.append(starts[1:], len(hashes)) - 1] = True
        certain, counts = np.unique(nodes[~edge], return_counts=True)
        hashes, nodes = hashes[edge] & SHINGLE_BITS, nodes[edge] & NODE_BITS
        certain = certain & NODE_BITS
        bounds, parts = packed.bucket_bounds(hashes, buckets), np.linspace(0, len(certain), buckets + 1).astype(int)
        out = []
        for b in range(buckets):
            e, c = slice(bounds[b], bounds[b + 1]), slice(parts[b], parts[b + 1])
            if e.stop > e.start:
                out.append({"bucket": b, "entries": e.stop - e.start, "hashes": packed.pack_sorted(hashes[e]),
                            "nodes": packed.pack(nodes[e].view(np.uint64)), "counts": None})
            if c.stop > c.start:
                out.append({"bucket": b, "entries": c.stop - c.start, "hashes": None,
                            "nodes": packed.pack(certain[c].view(np.uint64)),
                            "counts": packed.pack(counts[c].astype(np.uint64))})
        return pa.RecordBatch.from_pylist(out, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, hashes, nodes = 0, [], []
        for batch in batches:
            for _, _, members, bounds, sizes, ids in _set_parts(batch, 0, shingle):
                lengths = np.minimum(sizes, sizes - _least_overlap(sizes, percent) + 1 + (EXTRA * sizes).astype(int))
                head, owner = _heads(members, bounds, sizes, lengths)
                hashes.append(head)
                nodes.append(ids[owner])
                held += len(head)
                if held >= BATCH_SHINGLES:
                    yield rows(hashes, nodes)
                    held, hashes, nodes = 0, [], []
        if held:
            yield rows(hashes, nodes)

    return run


def _count_shared(buckets: int):
    """How many of its entries in this hash range each node shares with another, dealt out by node."""

    def run(table: pa.Table) -> pa.Table:
        hashes, nodes, sure, counts = [], [], [], []
        for row in table.to_pylist():
            ids = packed.unpack(row["nodes"], row["entries"]).view(np.int64)
            if row["hashes"] is None:
                sure.append(ids)
                counts.append(packed.unpack(row["counts"], row["entries"]))
            else:
                hashes.append(packed.unpack_sorted(row["hashes"], row["entries"]))
                nodes.append(ids)
        if hashes:
            hashes, nodes = np.concatenate(hashes), np.concatenate(nodes)
            order = np.argsort(hashes)
            hashes, nodes = hashes[order], nodes[order]
            starts = packed.group_starts(hashes)
            lengths = np.diff(starts, append=len(hashes))
            several = np.minimum.reduceat(nodes, starts) != np.maximum.reduceat(nodes, starts)
            ids, times = np.unique(nodes[np.repeat(several, lengths)], return_counts=True)
            sure.append(ids)
            counts.append(times.astype(np.uint64))
        return pa.Table.from_batches([packed.dealt(np.concatenate(sure), np.concatenate(counts), buckets)])

    return run


def _sum_shared(table: pa.Table) -> pa.Table:
    nodes, counts = packed.gathered(table)
    starts = packed.group_starts(nodes)
    return pa.table({"node": nodes[starts], "shared": np.add.reduceat(counts.astype(np.int64), starts)}
                    if len(starts) else {"node": nodes, "shared": counts.astype(np.int64)})


def _sets(shingle: int):
    """Each text's sorted set, its minimum hashes under several orders, and its bitmap."""
    seeds = mixed(np.arange(1, MINIMA + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, n, hashes, bounds, sizes, nodes in _set_parts(batch, 0, shingle):
                full = np.flatnonzero(sizes)
                starts = bounds[:-1][full]
                minima = np.stack([np.minimum.reduceat(mixed(hashes ^ s), starts) + s for s in seeds], 1) \
                    if len(full) else np.zeros((0, MINIMA), np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[full]), pa.array(sizes[full], pa.int64()),
                     pa.ListArray.from_arrays(np.append(starts, len(hashes)).astype(np.int32),
                                              pa.array(hashes.view(np.int64))),
                     pa.ListArray.from_arrays(np.arange(0, minima.size + 1, MINIMA, dtype=np.int32),
                                              pa.array(minima.ravel().view(np.int64)))],
                    names=["node", "size", "shingles", "minima"])
    return run


def _rare_heads(percent: int, common: dict[int, int], buckets: int):
    """The rarest shingles of each set, as many as any linked set must share one of, once per size and root."""
    known = np.array(sorted(common), np.int64)
    times = np.array([common[k] for k in known.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots, sizes = (batch.column(i).to_numpy() for i in range(2))
            members, bounds = batch.column(2).flatten().to_numpy(), np.append(0, np.cumsum(sizes))
            owner = np.repeat(np.arange(len(sizes)), sizes)
            rank = np.zeros(len(members), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, members), len(known) - 1)
                rank = np.where(known[at] == members, times[at], 0)
            members = members[np.lexsort((members, rank, owner))]
            head, whose = _heads(members, bounds, sizes, sizes - _least_overlap(sizes, percent) + 1)
            rows = np.stack([head, sizes[whose], roots[whose]])[:, np.lexsort((roots[whose], sizes[whose], head))]
            new = np.ones(rows.shape[1], bool)
            new[1:] = (rows[:, 1:] != rows[:, :-1]).any(0)
            head, size, root = rows[:, new]
            tile = mixed(head.view(np.uint64)) % np.uint64(buckets)
            yield pa.RecordBatch.from_arrays([pa.array(tile).cast(pa.int32()), *map(pa.array, (head, size, root))],
                                             names=["tile", "shingle", "size", "root"])
    return run


def _chained(percent: int):
    """Chain the groups that share a shingle from size to size, as far as neighbouring sizes can link.

    All sizes between those of two linked sets can link with both, so a chain never breaks between them. What is
    handed on ties the same groups together by one link each.
    """

    def run(table: pa.Table) -> pa.Table:
        shingle, size, root = (table[c].to_numpy() for c in ("shingle", "size", "root"))
        order = np.lexsort((size, shingle))
        shingle, size, root = shingle[order], size[order], root[order]
        near = (shingle[1:] == shingle[:-1]) & (100 * size[:-1] >= percent * size[1:]) & (root[1:] != root[:-1])
        a, b = local_stars(root[1:][near], root[:-1][near])
        return pa.table({"a": a, "b": b})

    return run


def _size_banded(members: DataFrame, percent: int) -> DataFrame:
    """Deal the members of each cluster into tiles, so that every two that can link share one.

    A cluster of ordinary size is one tile. A larger one is cut into bands of sizes, of which only neighbours
    can link, and each band into parts; every two parts that can link are a tile.
    """
    volume = members.groupBy("cluster").agg(F.sum("size").alias("volume"))
    band = F.floor(F.ln("size") / F.lit(math.log(100.5 / percent)))
    banded = members.join(volume, "cluster").withColumn("band", F.when(F.col("volume") > TILE_SHINGLES, band).otherwise(0))
    by_band = Window.partitionBy("cluster").orderBy("band")
    parts = banded.groupBy("cluster", "band").agg(F.ceil(F.sum("size") / TILE_SHINGLES).alias("parts"))
    for name, near in (("below", F.lag), ("above", F.lead)):
        next_to = F.abs(near("band").over(by_band) - F.col("band")) == 1
        parts = parts.withColumn(name, F.when(next_to, near("parts").over(by_band)).otherwise(0))

    def others(count: str, low: Column, low_part, high: Column, high_part) -> Column:
        places = F.filter(F.sequence(F.lit(0).cast("long"), F.col(count)), lambda p: p < F.col(count))
        return F.transform(places, lambda p: F.xxhash64("cluster", low, low_part(p), high, high_part(p)))

    own, band = F.col("part"), F.col("band")
    return banded.join(parts, ["cluster", "band"]).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts"))).select(
        "node", "root", F.explode(F.concat(
            others("parts", band, lambda p: F.least(own, p), band, lambda p: F.greatest(own, p)),
            others("above", band, lambda p: own, band + 1, lambda p: p),
            others("below", band - 1, lambda p: p, band, lambda p: own),
        )).alias("tile"))


def _bitmaps(members: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One bit for the hash of each member, in maps of about eight bits a member."""
    words = 1 + int(sizes.mean()) // 8
    maps = np.zeros((len(sizes), 64 * words), bool)
    maps[np.repeat(np.arange(len(sizes)), sizes), mixed(members) % np.uint64(64 * words)] = True
    return np.packbits(maps, axis=1).view(np.uint64)


def _new_links(roots: np.ndarray, members: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple]:
    """Links that tie groups of one tile together; the sorted sets lie in ``members`` in order of size.

    The bits that only one of two maps has stand for members that are not shared, which bounds the overlap from
    above. Only sets of different groups that can still reach the threshold are intersected.
    """
    maps, bounds, links = _bitmaps(members, sizes), np.append(0, np.cumsum(sizes)), []
    bits, (_, group) = np.bitwise_count(maps).sum(1, dtype=np.int64), np.unique(roots, return_inverse=True)
    ends = np.searchsorted(sizes, 100 * sizes // percent, "right")
    for i in range(len(roots) - 1):
        other = np.arange(i + 1, ends[i])
        other = other[group[other] != group[i]]
        common = np.bitwise_count(maps[other] & maps[i]).sum(1, dtype=np.int64)
        most = np.minimum(sizes[i] - (bits[i] - common), sizes[other] - (bits[other] - common))
        needed = -(-percent * (sizes[i] + sizes[other]) // (100 + percent))
        other, needed = other[most >= needed], needed[most >= needed]
        if len(other):
            mine = members[bounds[i] : bounds[i + 1]]
            theirs, whose = _heads(members, np.append(bounds[other], 0), sizes[other], sizes[other])
            held = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
            other = other[np.bincount(whose, held, len(other)) >= needed]
            for j in other[np.unique(group[other], return_index=True)[1]]:
                links.append((roots[i], roots[j]))
                group[group == group[j]] = group[i]
    return links


def _link_tiles(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("tile", "ascending"), ("size", "ascending")])).combine_chunks()
        tile, root, size = (table[c].to_numpy() for c in ("tile", "root", "size"))
        lists = table["shingles"].combine_chunks()
        members, offsets = lists.flatten().to_numpy().view(np.uint64), np.append(0, np.cumsum(size))
        starts, links = packed.group_starts(tile), []
        for low, high in zip(starts, np.append(starts[1:], len(tile)), strict=True):
            if (root[low:high] != root[low]).any():
                links += _new_links(root[low:high], members[offsets[low] : offsets[high]], size[low:high], percent)
        a, b = local_stars(*np.array(links, np.int64).reshape(-1, 2).T)
        return pa.table({"a": a, "b": b})

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs whose sets reach the threshold, by exact intersection."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("both"))
        .where(F.expr(f"100 * shared >= {percent} * (both - shared)"))
        .select("a", "b")
    )


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 75) -> DataFrame:
    """Classes of documents connected by a Jaccard similarity of at least ``percent`` per cent.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one row per input row:
    ``doc_id``, ``n_shingles`` (distinct runs of ``shingle`` words, without regard to ASCII case) and
    ``component_id``, the smallest id reachable by links. A text with fewer words has its whole word
    sequence as its only shingle. Null texts and texts without words have none and link with nothing:
    they keep their own id. Rows that repeat a text always share a class. Null ids never name a class
    unless all of its ids are null.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "similar-documents")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    texts.mapInArrow(_describe(shingle), "doc_id long, text_key long, n_shingles long, node long").write.parquet(
        f"{work}/documents")
    described = spark.read.parquet(f"{work}/documents")
    nodes = described.where("n_shingles > 0").groupBy("node", "n_shingles").agg(
        F.min(F.struct("text_key", "doc_id")).alias("one"))

    buckets = packed.bucket_count(texts, "text")
    needed = F.lit(1) + F.floor(F.lit(EXTRA) * F.ceil(F.col("n_shingles") * percent / 100)).cast("long")
    chosen = (
        texts.select("text").mapInArrow(_shared_rows(shingle, percent, buckets),
                                        "bucket int, entries long, hashes binary, nodes binary, counts binary")
        .groupBy("bucket").applyInArrow(_count_shared(buckets), packed.DEALT_SQL)
        .groupBy("deal").applyInArrow(_sum_shared, "node long, shared long")
        .withColumnRenamed("node", "short").join(nodes.withColumn("short", F.col("node").bitwiseAND(NODE_BITS)), "short")
        .where(F.col("shared") >= needed).select("one.text_key", F.col("one.doc_id").alias("one_id"))
    )
    chosen.write.parquet(f"{work}/chosen")
    chosen = spark.read.parquet(f"{work}/chosen")
    likely = with_membership(texts, chosen, F.col("text_key").bitwiseAND(CHOSEN_BITS), "likely").where("likely").drop("likely")
    (
        likely.join(chosen, (likely["text_key"] == chosen["text_key"]) & likely["doc_id"].eqNullSafe(chosen["one_id"]),
                   "left_semi")
        .select("text").mapInArrow(_sets(shingle), "node long, size long, shingles array<long>, minima array<long>")
        .dropDuplicates(["node"]).write.parquet(f"{work}/sets")
    )
    sets = spark.read.parquet(f"{work}/sets")

    minima = sets.select("node", F.explode("minima").alias("minimum"))
    leaders = minima.groupBy("minimum").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = minima.join(leaders, "minimum").where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    _verified(stars, sets, percent).write.parquet(f"{work}/stars")
    stars = spark.read.parquet(f"{work}/stars")
    roots = component_roots(stars)
    n_sets = sets.count()
    sampled = sets.sample(min(1.0, SAMPLE_SETS / max(n_sets, 1)), seed=1)
    often = sampled.select(F.explode("shingles").alias("s")).groupBy("s").count().where(
        F.col("count") > max(5, min(n_sets, SAMPLE_SETS) // 1000))
    common = {r["s"]: r["count"] for r in often.collect()}
    tiles = 1 + (sets.agg(F.sum("size")).first()[0] or 0) // BATCH_SHINGLES
    rooted = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    chains = rooted.select("root", "size", "shingles").mapInArrow(
        _rare_heads(percent, common, int(tiles)), "tile int, shingle long, size long, root long",
    ).groupBy("tile").applyInArrow(_chained(percent), "a long, b long")
    clusters = component_roots(chains).select(F.col("root").alias("cluster"), F.col("node").alias("root"))
    _size_banded(rooted.select("node", "root", "size").join(clusters, "root"), percent).write.parquet(f"{work}/tiles")
    dealt = spark.read.parquet(f"{work}/tiles")
    links = sets.select("node", "size", "shingles").join(dealt, "node").drop("node").groupBy(
        F.pmod("tile", F.lit(int(tiles)))).applyInArrow(_link_tiles(percent), "a long, b long")
    tied = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).where("a <> b")
    roots = component_roots(tied.unionByName(links))

    rows = described.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = rows.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(classes, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))
