"""The whole corpus pipeline on the documents table: each stage's decisions reach the packed result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_packs_what_its_stages_keep(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf001)
    folder = os.path.dirname(os.path.dirname(packed.inputFiles()[0]))
    stages = {name: spark.read.parquet(f"{folder}/{name}") for name, _ in corpus_pipeline.STAGES}
    assert all(stages[name].columns == docs.columns for name, _ in corpus_pipeline.STAGES[:-1])
    ids = {name: {r["doc_id"] for r in rows.select("doc_id").distinct().collect()} for name, rows in stages.items()}
    assert ids["quality"] > ids["toxicity"] > ids["near_copies"] >= ids["mix"] == ids["pack"]

    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    clean = {r["doc_id"] for r in labels.where("quality = 1 and toxic = 0").collect()} & {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert len(clean & ids["toxicity"]) > 0.97 * len(clean)
    assert len({r["doc_id"] for r in labels.where("toxic = 1").collect()} & ids["toxicity"]) <= 2
    assert stages["near_copies"].groupBy("text").count().where("count > 1 and trim(text) != ''").isEmpty()
    # Every copy of a document that the mix holds is packed from its first token on.
    assert packed.where("start = 0").count() == stages["mix"].count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
