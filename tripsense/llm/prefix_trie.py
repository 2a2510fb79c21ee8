"""The tree of shared beginnings of conversations, built from its deepest turns upwards.

At every depth, the conversations that end there meet the nodes found below, from which the last turn was
stripped. Equal sequences of turns fall together and form the nodes of that depth, with all figures of their
subtrees already summed. The nodes lose their last turn and go on to the next depth.

Depths that only few conversations reach are peeled together within tasks, so the number of passes does not
follow the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsense.session import new_work_dir

#: Turns that may lie in depths which are peeled in one pass.
PASS_TURNS = 1 << 14

#: A step of a path stands for all turns up to its own: their digest, and the words of the last one.
_PATH = "array<struct<digest binary, words long>>"
_STEP = pa.list_(pa.struct([("digest", pa.binary()), ("words", pa.int64())]))
_FIGURES = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = f"path {_PATH}, {', '.join(f'{c} long' for c in _FIGURES)}"


class Trie(NamedTuple):
    """``nodes`` by ``node`` and ``parent``, and the ``conv_id`` of the conversations that end in each ``node``."""

    nodes: DataFrame
    ends: DataFrame


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all beginnings of each conversation, each made from the one before."""
    for batch in batches:
        paths = []
        for turns in batch.column(1):
            digest, path = b"", []
            for turn in turns.as_py() or ():
                role, text = ((turn[k] or "").encode() for k in ("role", "text")) if turn else (b"", b"")
                digest = hashlib.blake2b(digest + len(role).to_bytes(8) + role + text, digest_size=16).digest()
                path.append({"digest": digest, "words": len(text.split())})
            paths.append(path)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, _STEP)], ["conv_id", "path"])


def _merged(rows: DataFrame) -> DataFrame:
    """One node for each path among ended conversations and stripped children, with the figures of its subtree."""
    last_words = F.coalesce(F.try_element_at("path", F.lit(-1))["words"], F.lit(0))
    sums = rows.groupBy("path").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _FIGURES[1:]))
    return sums.select(
        "path", "conv_id", "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * last_words).alias("saved_tokens"))


def _peel(low: int):
    """The same for all depths from ``low`` on, of rows that agree in their first ``low`` turns."""

    def run(table: pa.Table) -> pa.Table:
        depths = defaultdict(lambda: defaultdict(list))
        for path, *figures in zip(*(table[c].to_pylist() for c in ("path", *_FIGURES)), strict=True):
            depths[len(path)][path[-1]["digest"] if path else b""].append((path, *figures))
        nodes = []
        for depth in range(max(depths), low - 1, -1):
            for rows in depths[depth].values():
                paths, ids, convs, children, leaves, saved = zip(*rows, strict=True)
                path, first = paths[0], min((i for i in ids if i is not None), default=None)
                total = sum(saved) + (sum(convs) - 1) * (path[-1]["words"] if path else 0)
                node = (path, first, sum(convs), sum(children), max(1, sum(leaves)), total)
                nodes.append(node)
                if depth > low:
                    rest = path[:-1]
                    depths[depth - 1][rest[-1]["digest"] if rest else b""].append((rest, first, node[2], 1, node[4], total))
        columns = list(zip(*nodes, strict=True))
        return pa.table([pa.array(columns[0], _STEP), *(pa.array(c, pa.int64()) for c in columns[1:])],
                        names=["path", *_FIGURES])

    return run


def _passes(lengths: dict[int, int]) -> list[tuple[int, int]]:
    """First and last depth of each pass, deepest first, from the number of conversations of each length."""
    passes, reached, turns = [], 0, 0
    for depth in range(max(lengths, default=-1), -1, -1):
        reached += lengths.get(depth, 0)
        turns += reached
        if passes and turns <= PASS_TURNS:
            passes[-1] = (depth, passes[-1][1])
        else:
            passes.append((depth, depth))
            turns = reached
    return passes


def prefix_trie(conversations: DataFrame) -> Trie:
    """Nodes for all distinct beginnings of conversations, and what sharing them saves.

    Takes one row per conversation: ``conv_id`` (an integer) and ``turns``, an array of structs with ``role``
    and ``text`` in order; other columns are ignored. Null roles, texts and turns count as empty, a null array
    as a conversation without turns. Each distinct sequence of first turns is a node, from the root of no
    turns. ``nodes`` holds per node:

    * ``node``, ``parent``: digests of its turns and of its parent's; empty, and null as parent, for the root;
    * ``depth``, ``conv_id``: its number of turns and the smallest id among its conversations;
    * ``n_convs``, ``n_children``: conversations that begin with it, and nodes one turn longer;
    * ``n_leaves``, ``saved_tokens``: nodes without children in its subtree, and the words that need no second
      reading there, as each node's last text is read once for all its conversations.

    Rows that repeat a ``conv_id`` are conversations of their own. Null ids count, but never name a node.
    Without conversations there are no nodes.
    """
    spark, work = conversations.sparkSession, new_work_dir(conversations.sparkSession, "prefix-trie")
    conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turns").mapInArrow(
        _paths, f"conv_id long, path {_PATH}").withColumn("depth", F.size("path")).write.parquet(f"{work}/paths")
    paths = spark.read.parquet(f"{work}/paths")
    ended = paths.select("depth", "path", "conv_id", F.lit(1).cast("long").alias("n_convs"),
                         *(F.lit(0).cast("long").alias(c) for c in _FIGURES[2:]))
    # One number per length of a conversation, not per conversation.
    lengths = {r["depth"]: r["count"] for r in paths.groupBy("depth").count().toLocalIterator()}

    found = []
    for low, high in _passes(lengths):
        rows = ended.where(F.col("depth").between(low, high)).drop("depth")
        if found:
            children = spark.read.parquet(found[-1]).where(F.size("path") == high + 1)
            rows = rows.unionByName(children.select(
                F.slice("path", 1, high).alias("path"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"),
                "n_leaves", "saved_tokens"))
        if low == high:
            nodes = _merged(rows)
        else:
            start = F.get("path", F.lit(low - 1))["digest"]
            nodes = rows.groupBy(start.alias("start")).applyInArrow(_peel(low), _NODE)
        found.append(f"{work}/nodes/{low}")
        nodes.write.parquet(found[-1])

    all_nodes = spark.read.schema(_NODE).parquet(*found) if found else spark.createDataFrame([], _NODE)
    digest = F.coalesce(F.try_element_at("path", F.lit(-1))["digest"], F.lit(b""))
    above = F.when(F.size("path") > 0, F.coalesce(F.get("path", F.size("path") - 2)["digest"], F.lit(b"")))
    nodes = all_nodes.select(digest.alias("node"), above.alias("parent"), F.size("path").cast("long").alias("depth"), *_FIGURES)
    return Trie(nodes, paths.select(digest.alias("node"), "conv_id"))


def ends_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end in each node.

    The ids of a node pass through one task in order, without being held there. Null ids are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row():
            return pa.RecordBatch.from_pydict({"node": [at], "ends_sha256": [state.hexdigest()]})

        at, state = None, None
        for batch in batches:
            for node, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node != at:
                    if state:
                        yield row()
                    at, state = node, hashlib.sha256(str(conv_id).encode())
                else:
                    state.update(f",{conv_id}".encode())
        if state:
            yield row()

    ordered = ends.where("conv_id IS NOT NULL").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(run, "node binary, ends_sha256 string")
