"""A training corpus from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, works on every row that the stage before it kept, and returns a
DataFrame, which is written as Parquet before the next stage reads it. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsense.llm import quality
from tripsense.llm.decontamination import benchmark_overlap
from tripsense.llm.jaccard_join import similar_documents
from tripsense.llm.line_dedup import remove_repeated_lines
from tripsense.llm.packing import pack_documents
from tripsense.llm.queries import GOOD_FROM, labelled, tokenizer_file
from tripsense.session import new_work_dir
from tripsense.sources.inputs import read_input

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the line model does not reject."""
    examples = labelled(docs, read_input(spark, sf_dir, "labels"), "quality", quality.MAX_EXAMPLES)
    scored = quality.score_quality(docs.select(*COLUMNS), quality.fit(examples))
    return scored.where(F.col("quality_score") >= GOOD_FROM).select(*COLUMNS)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that occurred earlier, and documents of which nothing is left."""
    rest = remove_repeated_lines(docs.select(*COLUMNS)).where((F.col("n_deleted") == 0) | (F.trim("text") != ""))
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every class of similar ones."""
    first = similar_documents(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    kept = first.select(F.col("doc_id").alias("first_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi").select(*COLUMNS) \
        .dropDuplicates(["doc_id", "text"])


def not_in_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    found = benchmark_overlap(docs, read_input(spark, sf_dir, "benchmark")).where("n_hit > 0")
    hits = found.select(F.col("doc_id").alias("hit_id"), F.xxhash64("text").alias("hit_key"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.xxhash64("text") == F.col("hit_key"))
    return docs.join(hits, same, "left_anti").select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two length, up to 2048."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", new_lines),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", not_in_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; what each one kept lies in the shared work folder."""
    folder = new_work_dir(spark, "corpus")
    docs = read_input(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
