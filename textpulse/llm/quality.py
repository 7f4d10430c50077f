"""Quality of documents: boosted trees over statistics of each text.

The statistics look at the whole text: its length, kinds of characters, repeated words and lines,
and line shapes. They know nothing of languages or sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm.boosting import Trees, fit_trees
from textpulse.llm.labelled import id_remainder, training_sample

# Labelled documents that the driver sees, as statistics only.
SAMPLE_ROWS = 20_000
GOOD = 0.7

_KINDS = np.zeros(256, np.int64)
for _kind, _characters in enumerate((b" \t\n\r\v\f", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b"!?", b"|<>{}[]\\/=_", b"#$%&*+@^~`"), 1):
    _KINDS[list(_characters)] = _kind
N_STATISTICS = 18


def character_shares(text: str) -> np.ndarray:
    """Shares of a text's bytes: others, white space, A-Z, digits, stops, marks, brackets and lines, signs."""
    return np.bincount(_KINDS[np.frombuffer(text.encode("utf-8"), np.uint8)], minlength=8) / max(len(text), 1)


def statistics(text: str | None) -> list[float]:
    """Numbers that describe one text; all 0 for a text without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * N_STATISTICS
    lines = [line for line in text.split("\n") if line.strip()]
    n = len(words)
    again = sum(a == b for a, b in zip(words, words[1:], strict=False)) / n
    return [
        np.log1p(n), len(text) / n, len(set(words)) / n, len(set(words)) / n ** 0.7, again,
        sum(map(str.isupper, words)) / n, sum(map(str.isalpha, words)) / n, max(map(len, words)),
        len(set(lines)) / len(lines), np.log1p(n / len(lines)), *character_shares(text)]


def statistics_table(docs: DataFrame, *also: str) -> DataFrame:
    """doc_id, the columns ``also``, and the statistics of each text as an array."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(x=[statistics(t) for t in batch["text"]])

    kept = docs.select("doc_id", *also, "text")
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.drop("text").schema)
    return kept.mapInPandas(describe, f"{types}, x array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, usable, rows: int = SAMPLE_ROWS) -> Trees | None:
    """Learn ``labels.quality``; None without any label."""
    found = statistics_table(training_sample(docs, labels, "quality", usable, rows), "label").toPandas().sort_values("doc_id")
    if found.empty:
        return None
    return fit_trees(np.stack(found["x"]), found["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: Trees | None) -> DataFrame:
    """``docs`` with a column ``score``: the probability of good quality, 1 without a model.

    Null and blank texts are scored as texts without words. A column named score is replaced.
    """
    if model is None:
        return docs.withColumn("score", F.lit(1.0))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for text in texts:
            yield pd.Series(sent.value.probability(np.array([statistics(t) for t in text]).reshape(-1, N_STATISTICS)))

    return docs.withColumn("score", score("text"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, good: float = GOOD) -> DataFrame:
    """The documents whose quality score reaches ``good``; rows and columns are as they were."""
    scored = score_quality(docs.withColumnRenamed("score", "_score"), fit_quality(docs, labels, F.lit(True)))
    return scored.where(F.col("score") >= good).drop("score").withColumnRenamed("_score", "score")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labelled ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
