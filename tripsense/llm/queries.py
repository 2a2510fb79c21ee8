"""The corpus operators over a folder of tables, each with its production parameters.

Every function takes ``(spark, data_dir)``, reads the whole ``documents`` (or ``pages``) table of the
folder and returns one row per document, page or piece, with digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsense.llm import quality, toxicity
from tripsense.llm.decontamination import benchmark_overlap
from tripsense.llm.jaccard_join import similar_documents
from tripsense.llm.line_dedup import remove_repeated_lines
from tripsense.llm.packing import pack_documents
from tripsense.llm.quality_rules import apply_rules
from tripsense.llm.simhash import near_duplicates
from tripsense.llm.source_audit import source_divergence
from tripsense.llm.substring_dedup import remove_repeated_passages
from tripsense.llm.surrogates import replace_personal_data
from tripsense.llm.warc import read_archive, write_archive
from tripsense.session import new_work_dir
from tripsense.sources.inputs import read_input

#: Scores from which a document counts as good, and as toxic.
GOOD_FROM = 0.3
TOXIC_FROM = 0.5


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by id, from which no model learns."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Texts of at most ``limit`` labelled documents that are not held out, chosen by a hash of the id.

    The limit bounds what is sent to every executor, so the documents stay where they are.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three lines or eight words that occurred earlier are deleted; what is left of each document, as a digest."""
    return remove_repeated_lines(read_input(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_deleted", F.sha2("text", 256).alias("text_sha256"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and the verdict of the quality rules."""
    return apply_rules(read_input(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to a web archive and read back through its index."""
    folder = new_work_dir(spark, "archive")
    write_archive(read_input(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of ten benchmark words, and the items they come from."""
    found = benchmark_overlap(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def surrogate_texts(spark: SparkSession, data_dir: str, key: str = "tripsense") -> DataFrame:
    """Every document with its personal data replaced by surrogates; ``key`` is the secret behind them."""
    return replace_personal_data(read_input(spark, data_dir, "documents"), key)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents that are not held out."""
    docs, labels = (read_input(spark, data_dir, t) for t in ("documents", "labels"))
    index = toxicity.fit(labelled(docs, labels, "toxic", toxicity.MAX_EXAMPLES))
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into sequences of power-of-two length up to 2048 tokens, ids as a check sum."""
    return pack_documents(read_input(spark, data_dir, "documents"), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by a Jaccard similarity of 0.75 or more over shingles of five words."""
    return similar_documents(read_input(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled documents that are not held out."""
    docs, labels = (read_input(spark, data_dir, t) for t in ("documents", "labels"))
    model = quality.fit(labelled(docs, labels, "quality", quality.MAX_EXAMPLES))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 13 or more words that an earlier document holds are removed; the kept words as a digest."""
    return remove_repeated_passages(read_input(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by SimHash fingerprints over runs of four words that differ in at most four bits."""
    return near_duplicates(read_input(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source uses most beyond the others."""
    return source_divergence(read_input(spark, data_dir, "documents"))
