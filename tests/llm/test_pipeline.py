"""The stages in order: what each one decides takes effect, and clean documents stay."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    line = "Shared text {} runs over the same line in two of the documents"
    passage = "\n".join(line.format(i) for i in "abc")
    item = spark.read.parquet(f"{sf_dir}/benchmark.parquet").first()["text"]
    unique = [" ".join(f"{w}{i}" for i in range(60)) for w in ("north", "south", "east", "west")]
    made = spark.createDataFrame(  # made-up documents beside the table's own
        [(-9, unique[0]), (-8, unique[0] + " end"), (-7, f"{unique[1]}\n{passage}"), (-6, f"{unique[2]}\n{passage}"),
         (-5, f"{unique[3]} {item}")], "doc_id long, text string",
    ).selectExpr("doc_id", "text", "'en' AS lang", "'made' AS source", "length(text) AS n_chars")
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["quality classifier"](spark, docs, sf_dir)
    assert kept.columns == docs.columns and 0.7 * docs.count() < kept.count() < docs.count()
    lines = {r.doc_id: r.text for r in stages["line dedup"](spark, made, sf_dir).collect()}
    assert lines[-7] == f"{unique[1]}\n{passage}" and lines[-6] == unique[2] and len(lines) == 5
    one = stages["n-gram Jaccard join"](spark, made, sf_dir)
    assert sorted(r.doc_id for r in one.collect()) == [-9, -7, -6, -5]
    clean = stages["benchmark decontamination"](spark, made, sf_dir)
    assert sorted(r.doc_id for r in clean.collect()) == [-9, -8, -7, -6]
    assert stages["packing"](spark, made, sf_dir).groupBy("doc_id").count().count() == 5
