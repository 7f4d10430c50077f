"""A training corpus from raw documents: filter, remove near copies, mix sources, pack into sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textpulse.llm.mixing import mix_documents
from textpulse.llm.ngram_join import keep_one_per_group
from textpulse.llm.packing import TOKENIZER_FILE, pack_documents, read_tokenizer
from textpulse.llm.quality import keep_good_documents
from textpulse.llm.toxicity import drop_toxic_documents
from textpulse.sources.tables import new_output_dir, read_table, write_parquet


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return drop_toxic_documents(docs, read_table(spark, sf_dir, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity of at least 0.8."""
    return keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned so that the sources reach their target weights."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their places in sequences of 2048 tokens."""
    return pack_documents(docs, read_tokenizer(TOKENIZER_FILE))


STAGES = [("quality", quality), ("toxicity", toxicity), ("near_copies", near_copies), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each stage's result is stored and read by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_output_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
