"""Toxicity of documents: boosted trees over dense features, with calibrated probabilities.

A lexicon of words and word beginnings that mark toxic texts is learnt from the labelled sample.
Each text is then described by how densely it uses the lexicon, how near second-person words stand
to it, and its rates of capitals, punctuation and obfuscated words. The sample is cut in two halves
for the lexicon: a text's features never come from a lexicon that has seen the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm.boosting import Trees, fit_trees
from textpulse.llm.labelled import fold_of, id_remainder, training_sample
from textpulse.llm.quality import character_shares
from textpulse.sources.tables import new_output_dir, write_parquet

# Labelled documents to learn from. They bound the lexicon too, which keeps every term that qualifies.
SAMPLE_ROWS = 20_000
TOXIC = 0.5
# A term needs this many toxic documents; its share is drawn to the average by so many documents.
LEAST_TOXIC, SMOOTHING = 3, 4
BEGINNINGS = (4, 5, 6)
NEAR_WORDS = 5
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split())
# Characters that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$", "oieastas")

_WORD = re.compile(r"[^\W_]+")
# A sign or digit inside a word, and single letters set apart by signs.
_INSIDE = re.compile(r"(?<=[^\W\d_])[013457@$*]+(?=[^\W\d_])")
_APART = re.compile(r"(?<![^\W_])(?:[^\W\d_][.\-_*]){2,}[^\W\d_](?![^\W_])")


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    trees: Trees
    scores: np.ndarray
    calibrated: np.ndarray

    def probability(self, texts: pd.Series, weights: Weights) -> np.ndarray:
        rows = np.array([features(t, weights) for t in texts]).reshape(-1, N_FEATURES)
        return np.interp(self.trees.log_odds(rows), self.scores, self.calibrated)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising share of label 1 by score: neighbours are pooled while a share falls (pool adjacent violators)."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []
    for score, label in zip(scores[order], labels[order], strict=True):
        blocks.append([label, 1.0, score, score])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, _, end = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2], end]
    ends = np.array([[x for b in blocks for x in b[2:]], [b[0] / b[1] for b in blocks for _ in range(2)]])
    return ends[0], ends[1]


def disguised_words(text: str) -> list[str]:
    """Words written with signs or digits between their letters, in plain lower case."""
    inside = [w for w in text.split() if _INSIDE.search(w)] if _INSIDE.search(text) else []
    found = ["".join(_WORD.findall(w.lower().translate(DISGUISES))) for w in inside]
    return found + ["".join(filter(str.isalpha, w.lower())) for w in _APART.findall(text)]


def terms(text: str) -> set[str]:
    """Distinct words of a text, also disguised ones as written plainly, and their beginnings ending in ``*``."""
    words = set(_WORD.findall(text.lower())) | set(disguised_words(text))
    return words | {f"{w[:n]}*" for w in words for n in BEGINNINGS if len(w) > n}


class Weights(dict):
    """Weight of each word in a lexicon, by the word itself or its beginning; remembered up to a fixed number of words."""

    LIMIT = 300_000

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = max(self.lexicon.get(t, 0.0) for t in (word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)))
        return value


N_FEATURES = 12


def features(text: str | None, weights: Weights) -> list[float]:
    """Dense features of one text; all 0 for a text without words."""
    words = _WORD.findall(text.lower()) if text else []
    if not words:
        return [0.0] * N_FEATURES
    n, shares = len(words), character_shares(text)
    known = np.fromiter(map(weights.__getitem__, words), float, n)
    marked = np.flatnonzero(known)
    strong = np.count_nonzero(known >= 0.8)
    disguised = disguised_words(text)
    hidden = max(map(weights.__getitem__, disguised), default=0.0)
    persons = np.flatnonzero(np.fromiter(map(SECOND_PERSON.__contains__, words), bool, n))
    # Second-person words with a marked word at most NEAR_WORDS away.
    near = np.searchsorted(marked, persons + NEAR_WORDS, "right") - np.searchsorted(marked, persons - NEAR_WORDS)
    return [
        strong / n, min(strong, 5), known.sum() / n, min(len(marked), 20), known.max(), hidden,
        np.count_nonzero(near) / n, len(persons) / n, shares[2], shares[4], shares[7], len(disguised) / n]


def _lexicons(sample: DataFrame) -> list[dict[str, float]]:
    """Toxic share of marked terms: learnt from all of the sample, and from each half of it."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start:start + 200]
                found = [sorted(terms(t)) for t in part["text"]]
                yield pd.DataFrame({"term": [x for f in found for x in f]} | {
                    c: np.repeat(part[c].to_numpy(), [len(f) for f in found]) for c in ("half", "label")})

    totals = {(r["half"], r["label"]): r["n"] for r in sample.groupBy("half", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    count = lambda half, label: F.count(F.when((F.col("half") == half) & (F.col("label") == label), 1)).alias(f"n{half}{label}")
    toxic = F.col("n01") + F.col("n11")
    rows = (sample.select("half", "label", "text").mapInPandas(split, "term string, half int, label int").groupBy("term")
            .agg(count(0, 0), count(0, 1), count(1, 0), count(1, 1)).where((toxic >= LEAST_TOXIC) & (toxic > F.col("n00") + F.col("n10")))
            .toPandas())

    def share(halves: tuple[int, ...]) -> dict[str, float]:
        average = sum(totals.get((h, 1), 0) for h in halves) / max(sum(totals.get((h, y), 0) for h in halves for y in (0, 1)), 1)
        bad, good = (sum(rows[f"n{h}{y}"] for h in halves) for y in (1, 0))
        value = (bad + SMOOTHING * average) / (bad + good + SMOOTHING)
        return dict(zip(rows["term"], np.where((bad >= LEAST_TOXIC * len(halves) / 2) & (bad > good), value, 0.0).tolist(), strict=True))

    return [share((0, 1)), share((0,)), share((1,))]


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable, rows: int = SAMPLE_ROWS) -> ToxicityModel | None:
    """Learn ``labels.toxic``; None without any label. The calibration uses scores of trees that have not seen the row."""
    spark = docs.sparkSession
    sample = training_sample(docs, labels, "toxic", usable, rows).withColumn("half", id_remainder(F.col("doc_id"), 7919).cast("int") % 2)
    sample = write_parquet(sample.withColumn("label", F.col("label").cast("int")), new_output_dir(spark, "toxicity-sample"))
    every, first, second = _lexicons(sample)
    sent = spark.sparkContext.broadcast((second, first))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = [Weights(lexicon) for lexicon in sent.value]
        for batch in batches:
            yield batch[["doc_id", "label"]].assign(x=[features(t, weights[h]) for t, h in zip(batch["text"], batch["half"], strict=True)])

    found = sample.mapInPandas(describe, "doc_id long, label int, x array<double>").toPandas().sort_values("doc_id")
    if found.empty:
        return None
    x, y = np.stack(found["x"]), found["label"].to_numpy(float)
    fold, unseen = np.array([fold_of(i, 7907) % 3 for i in found["doc_id"]]), np.zeros(len(y))
    for k in range(3):
        unseen[fold == k] = fit_trees(x[fold != k], y[fold != k]).log_odds(x[fold == k])
    return ToxicityModel({t: w for t, w in every.items() if w > 0}, fit_trees(x, y), *isotonic(unseen, y))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with a column ``score``: the probability that a text is toxic, 0 without a model.

    Null and blank texts are scored as texts without words. A column named score is replaced.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = Weights(sent.value.lexicon)
        for text in texts:
            yield pd.Series(sent.value.probability(text, weights))

    return docs.withColumn("score", score("text"))


def drop_toxic_documents(docs: DataFrame, labels: DataFrame, toxic: float = TOXIC) -> DataFrame:
    """The documents whose toxicity stays below ``toxic``; rows and columns are as they were."""
    scored = score_toxicity(docs.withColumnRenamed("score", "_score"), fit_toxicity(docs, labels, F.lit(True)))
    return scored.where(F.col("score") < toxic).drop("score").withColumnRenamed("_score", "score")


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labelled ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
