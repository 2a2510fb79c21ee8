"""How far the wording of each source departs from the other sources of its language.

Most of a corpus repeats a limited stock of whitespace-separated chunks ("house", "house,", "House."). So
every text is only split at white space, and its chunks are counted. Each distinct chunk is then taken apart
into terms once, and its terms are joined back to the counts, which by then are few compared with the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsense.llm.blocks import SCHEMA, by_bucket, deal, gather, width
from tripsense.llm.packed import group_starts
from tripsense.llm.tokens import SPACED, WordRule, Words, slices, words_of
from tripsense.session import new_work_dir

#: Runs of letters and of characters beyond ASCII.
TERMS = WordRule.of(bytes(b for b in range(128) if not chr(b).isalpha()), fold_case=True)
#: Chunks that a task counts before it sends them on.
BATCH_CHUNKS = 1 << 20
#: Bytes of text whose chunks one task merges.
BUCKET_BYTES = 1 << 24
#: Terms that one task compares, and shares that it holds at once for that.
BLOCK_TERMS, BLOCK_SHARES = 1 << 17, 1 << 19
#: Shares are whole numbers of this part, so that sums do not depend on their order.
SCALE = 1_000_000_000


def _strings(words: Words, at: np.ndarray, rule: WordRule) -> pa.Array:
    """The text of the words at some positions, as it is compared."""
    starts, sizes = words.starts[at], (words.ends - words.starts)[at]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = rule.compared_as[words.buffer][np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(starts, len(values)).astype(np.int32), pa.array(values))


def _first_of_runs(values: np.ndarray, starts: np.ndarray, most: int) -> pa.Array:
    """The first ``most`` values of each run."""
    sizes = np.diff(starts, append=len(values))
    values = values[np.arange(len(values)) - np.repeat(starts, sizes) < most]
    return _lists(values, np.cumsum(np.minimum(sizes, most)) - np.minimum(sizes, most))


def _changes(*ordered: np.ndarray) -> np.ndarray:
    """Positions where any of several columns, sorted together, takes a new value."""
    new = np.ones(len(ordered[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in ordered], axis=0)
    return np.flatnonzero(new)


def _summed(rows: np.ndarray, sources: np.ndarray, docs: np.ndarray, counts: np.ndarray, min_docs: int) -> list[pa.Array]:
    """Uses per row number, from entries sorted by row, source and document."""
    by_source, by_row = _changes(rows, sources), group_starts(rows)
    starts = np.searchsorted(by_source, by_row)
    return [_lists(sources[by_source], starts), _lists(np.add.reduceat(counts, by_source), starts),
            _first_of_runs(docs, by_row, min_docs)]


def _count_chunks(min_docs: int, buckets: int):
    """Uses of each chunk per language, from ``doc_id``, ``lang``, ``source`` (a number) and ``text``."""

    def counted(held: list) -> Iterator[pa.RecordBatch]:
        docs, langs, sources, sizes, hashes, names, texts = zip(*held, strict=True)
        docs, sources, sizes, hashes = (np.concatenate(c) for c in (docs, sources, sizes, hashes))
        langs = pa.concat_arrays(langs).dictionary_encode()
        lang = langs.indices.to_numpy()
        owner = np.repeat(np.arange(len(docs)), sizes)
        order = np.lexsort((owner, sources[owner], lang[owner], hashes))
        hashes, owner = hashes[order], owner[order]
        once = _changes(hashes, owner)
        counts = np.diff(once, append=len(hashes))
        hashes, owner = hashes[once], owner[once]
        starts = _changes(hashes, lang[owner])
        row = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(hashes)))
        names, first = np.unique(np.concatenate(names), return_index=True)
        chunk = pa.concat_arrays(texts).take(pa.array(first[np.searchsorted(names, hashes[starts])]))
        uses = _summed(row, sources[owner], docs[owner], counts, min_docs)
        table = pa.table([langs.dictionary.take(pa.array(lang[owner[starts]])), chunk, *uses],
                         ["lang", "chunk", "sources", "ns", "holders"])
        return deal(table, "chunk", buckets, width(buckets)).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at, part in slices(batch.column(3)):
                words = words_of(part, SPACED)
                names, first = np.unique(words.hashes, return_index=True)
                doc, lang, source = (batch.column(i).slice(at, len(part)) for i in range(3))
                held.append((doc.to_numpy(), lang, source.to_numpy(), words.counts(), words.hashes, names,
                             _strings(words, first, SPACED)))
                size += len(words.hashes)
                if size >= BATCH_CHUNKS:
                    yield from counted(held)
                    held, size = [], 0
        if size:
            yield from counted(held)

    return run


def _merged(table: pa.Table, min_docs: int) -> pa.Table:
    """One row per language and term, with the uses of all rows that hold it."""
    lang, term, sources, ns, holders = (table[c].combine_chunks() for c in ("lang", "term", "sources", "ns", "holders"))
    lang, term = lang.dictionary_encode(), term.dictionary_encode()
    keys, row = np.unique(lang.indices.to_numpy().astype(np.int64) * len(term.dictionary) + term.indices.to_numpy(),
                          return_inverse=True)
    at, source = row[pc.list_parent_indices(sources).to_numpy()], sources.flatten().to_numpy()
    order = np.lexsort((source, at))
    at, source, n = at[order], source[order], ns.flatten().to_numpy()[order]
    by_source = _changes(at, source)
    whose, doc = row[pc.list_parent_indices(holders).to_numpy()], holders.flatten().to_numpy()
    order = np.lexsort((doc, whose))
    whose, doc = whose[order], doc[order]
    once = _changes(whose, doc)
    starts = group_starts(at[by_source])
    return pa.table({
        "lang": lang.dictionary.take(pa.array(keys // len(term.dictionary))),
        "term": term.dictionary.take(pa.array(keys % len(term.dictionary))),
        "sources": _lists(source[by_source], starts), "ns": _lists(np.add.reduceat(n, by_source), starts),
        "holders": _first_of_runs(doc[once], group_starts(whose[once]), min_docs)})


def _chunks_to_terms(min_docs: int, buckets: int):
    """Take each distinct chunk apart once and join its terms to the uses of the chunk."""

    def run(blocks: pa.Table) -> pa.Table:
        table = gather(blocks)
        chunk = table["chunk"].combine_chunks().dictionary_encode()
        words, place = words_of(chunk.dictionary, TERMS), chunk.indices.to_numpy()
        sizes = words.counts()[place]
        row = np.repeat(np.arange(len(place)), sizes)
        if not len(row):
            return pa.table({"bucket": pa.array([], pa.int64()), "data": pa.array([], pa.binary())})
        at = words.first[place[row]] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        terms = _strings(words, np.arange(len(words.hashes)), TERMS).take(pa.array(at))
        uses = table.drop_columns("chunk").take(pa.array(row)).append_column("term", terms)
        return deal(_merged(uses, min_docs), "term", buckets, width(buckets))

    return run


def _kept_terms(min_docs: int):
    def run(blocks: pa.Table) -> pa.Table:
        table = _merged(gather(blocks), min_docs)
        return table.filter(pc.greater_equal(pc.list_value_length(table["holders"]), min_docs)).drop_columns("holders")

    return run


def _share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + SCALE * (n + 1) // total``, by long division, as the product can exceed 64 bits."""
    share, rest = np.divmod(n + 1, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + more
    return share + 1


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare(top: int):
    """Gaps between the sources of a language over one block of terms, and each source's ``top`` terms there."""

    def run(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
        names = np.array(groups["source"].to_pylist(), object)
        codes = groups["code"].to_numpy()
        order = np.argsort(codes)
        names, codes, total = names[order], codes[order], groups["total"].to_numpy()[order]
        sums, found = np.zeros((len(names), len(names)), np.int64), []
        if terms.num_rows:
            terms = terms.take(pc.sort_indices(terms, [("term", "ascending")])).combine_chunks()
            texts, sources, ns = (terms[c].combine_chunks() for c in ("term", "sources", "ns"))
            at, column, n = (pc.list_parent_indices(sources).to_numpy(), np.searchsorted(codes, sources.flatten().to_numpy()),
                             ns.flatten().to_numpy())
            share, absent = _share(n, total[column]), _share(np.zeros_like(total), total)
            whole = _share(np.add.reduceat(n, group_starts(at)), groups["total_lang"].to_numpy()[:1])[at]
            step = max(1, BLOCK_SHARES // len(names))
            for low in range(0, len(texts), step):
                rows = slice(*np.searchsorted(at, [low, low + step]))
                p = np.tile(absent, (min(step, len(texts) - low), 1))
                p[at[rows] - low, column[rows]] = share[rows]
                for i in range(len(names)):
                    sums[i] += _gap(p[:, i : i + 1], p).sum(0)
            more = np.flatnonzero(share > whole)
            gap = _gap(share[more], whole[more])
            best = np.lexsort((at[more], -gap, column[more]))
            starts = group_starts(column[more][best])
            rank = np.arange(len(best)) - np.repeat(starts, np.diff(starts, append=len(best)))
            best = best[rank < top]
            found = [(names[column[more][best]], "term", texts.take(pa.array(at[more][best])), gap[best])]
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        found.append((names[a], "pair", pa.array(names[b], pa.string()), sums[a, b]))
        return pa.concat_tables(pa.table({
            "lang": pa.array([key[0].as_py()] * len(value), pa.string()), "source": pa.array(source, pa.string()),
            "part": pa.array([part] * len(value), pa.string()), "item": item, "value": value,
        }) for source, part, item, value in found)

    return run


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Rank, for every source of a language, the other sources by distance and its own terms by prominence.

    Takes ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. A language keeps the terms
    that occur in at least ``min_docs`` of its documents. The share of a kept term in a group of texts is
    ``1 + floor(10**9 * (count + 1) / (all counts + kept terms))``, and the gap between shares p and q is
    ``floor((p - q)**2 / q)``. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: ``item`` is another source of the language, ``value`` the gap summed over all kept terms;
    * part ``term``: ``item`` is a term with a larger share in the source than in the whole language, ``value``
      its gap to the latter; only the ``top`` first.

    Ties are ranked by ``item``. Null texts, languages and sources count as empty ones. Rows that share a
    ``doc_id`` are one document, as are all rows without one. Sources without a kept term are compared like
    any other. An empty table gives no rows.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "source-audit")
    code = F.xxhash64("source")
    read = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("doc_id"),
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    buckets = 1 + (read.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    chunks = read.select("doc_id", "lang", code.alias("source"), "text").mapInArrow(_count_chunks(min_docs, buckets), SCHEMA)
    terms = by_bucket(chunks, "chunk", buckets).applyInArrow(_chunks_to_terms(min_docs, buckets), SCHEMA)
    by_bucket(terms, "term", buckets).applyInArrow(
        _kept_terms(min_docs), "lang string, term string, sources array<long>, ns array<long>").write.parquet(f"{work}/terms")
    kept = spark.read.parquet(f"{work}/terms")

    totals = kept.select("lang", F.explode(F.arrays_zip("sources", "ns")).alias("use")).groupBy(
        "lang", F.col("use.sources").alias("code")).agg(F.sum("use.ns").alias("total"))
    langs = totals.groupBy("lang").agg(F.sum("total").alias("total_lang")).join(
        kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang")
    groups = read.select("lang", "source", code.alias("code")).distinct().join(totals, ["lang", "code"], "left").join(
        langs, "lang", "left").fillna(0, ["total", "total_lang", "kept"])
    blocks = 1 + kept.count() // BLOCK_TERMS
    # Every block of terms is compared with the totals of all sources, of which the result has all pairs anyway.
    everywhere = groups.select("lang", "source", "code", (F.col("total") + F.col("kept")).alias("total"),
                               (F.col("total_lang") + F.col("kept")).alias("total_lang"),
                               F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    found = (
        kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks))).groupBy("lang", "block")
        .cogroup(everywhere.groupBy("lang", "block"))
        .applyInArrow(_compare(top), "lang string, source string, part string, item string, value long")
        .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    )
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(by_value)).where((F.col("part") == "pair") | (F.col("rank") <= top))
