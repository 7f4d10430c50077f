"""Topic models: online LDA over a frozen dictionary, topic-term tables and inferred mixtures.

Documents become term-count vectors through a ``CountVectorizerModel`` built from a given
dictionary (terms in id order), so a saved model scores new texts with exactly its training
dictionary and ignores unknown tokens. Topic-term weights are the columns of the fitted
topic matrix normalised to sum to one; the matrix has one row per dictionary term (model-sized).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOPIC_SEED = 42
# Share of the documents in each online update; 1.0 makes each of the iterations a full pass.
BATCH_SHARE = 1.0


def dictionary_stage(terms: list[str], input_col: str = "tokens", output_col: str = "counts") -> CountVectorizerModel:
    """Term counts over a fixed dictionary (position in ``terms`` = term id)."""
    if not terms:
        raise ValueError("empty topic dictionary")
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col)


def online_lda(k: int, decay: float = 0.51, max_iter: int = 10, features: str = "counts") -> LDA:
    return LDA(k=k, optimizer="online", maxIter=max_iter, learningDecay=decay, seed=TOPIC_SEED,
               subsamplingRate=BATCH_SHARE, featuresCol=features, topicDistributionCol="mixture",
               optimizeDocConcentration=True)


def fit_lda(docs: DataFrame, terms: list[str] | CountVectorizerModel, k: int, decay: float = 0.51, max_iter: int = 10) -> PipelineModel:
    """Fit dictionary counts + online LDA on ``docs`` (a ``tokens`` array column).

    Models that share a dictionary can share its :func:`dictionary_stage`, which takes long to make from many terms.
    """
    counter = dictionary_stage(terms) if isinstance(terms, list) else terms
    # Every iteration reads the counts again and adds up one topic matrix per partition.
    counted = counter.transform(docs).select("counts").coalesce(docs.sparkSession.sparkContext.defaultParallelism).persist()
    lda = online_lda(k, decay, max_iter).fit(counted)
    counted.unpersist()
    return PipelineModel([counter, lda])


def lda_of(model: PipelineModel) -> LocalLDAModel:
    return model.stages[-1]


def topic_terms(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(topic, term_id, term, weight) for every topic and dictionary term; weights sum to 1 per topic."""
    terms = model.stages[0].vocabulary
    mat = lda_of(model).topicsMatrix().toArray()  # terms x k
    shares = mat / mat.sum(axis=0, keepdims=True)
    n, k = shares.shape
    return spark.createDataFrame(pa.table({
        "topic": np.repeat(np.arange(k, dtype="int32"), n), "term_id": np.tile(np.arange(n, dtype="int32"), k),
        "term": pa.chunked_array([pa.array(terms, pa.string())] * k), "weight": shares.T.ravel()}))


def leading_terms(lda: LocalLDAModel, terms: list[str], n: int) -> list[tuple[int, int, str]]:
    """(topic, rank, term) of the n heaviest terms per topic; ``terms`` ascend, and so do ties."""
    topics = lda.topicsMatrix().toArray()
    shares = topics / topics.sum(axis=0, keepdims=True)
    return [(t, r, terms[i]) for t, row in enumerate(shares.T) for r, i in enumerate(np.argsort(-row, kind="stable")[:n], 1)]


def top_terms(table: DataFrame, n: int, group: tuple[str, ...] = ()) -> DataFrame:
    """The n heaviest terms per topic (ties by term), rank dense from 1."""
    w = Window.partitionBy(*group, "topic").orderBy(F.col("weight").desc(), F.col("term"))
    return table.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def mixtures(model: PipelineModel, docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``mixture`` (array<double>) and ``best_topic`` (first largest weight)."""
    scored = model.transform(docs)
    mix = scored.select(*keep, vector_to_array("mixture").alias("mixture"))
    # A text without known terms says nothing new: it keeps the model's prior.
    prior = lda_of(model).estimatedDocConcentration().toArray()
    known = F.exists("mixture", lambda w: w > 0)
    mix = mix.withColumn("mixture", F.when(known, F.col("mixture")).otherwise(F.array(*[F.lit(float(p)) for p in prior / prior.sum()])))
    best = (F.array_position("mixture", F.array_max("mixture")) - 1).cast("int")
    return mix.withColumn("best_topic", best)


def fit_scores(model: PipelineModel, docs: DataFrame) -> tuple[float, float]:
    """(log likelihood, perplexity = exp(-log likelihood / tokens)) of the model on ``docs``."""
    ll, tokens = log_likelihood(lda_of(model), model.stages[0].transform(docs))
    return ll, float(np.exp(-ll / tokens)) if tokens > 0 else float("nan")


def _digamma(x: np.ndarray) -> np.ndarray:
    z = x + 8.0
    q = 1.0 / (z * z)
    return np.log(z) - 0.5 / z - q * (1 / 12 - q * (1 / 120 - q * (1 / 252 - q / 240))) - sum(1.0 / (x + i) for i in range(8))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    z = x + 8.0
    q = 1.0 / (z * z)
    series = (1 / 12 - q * (1 / 360 - q * (1 / 1260 - q / 1680))) / z
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + series - sum(np.log(x + i) for i in range(8))


def log_likelihood(lda: LocalLDAModel, counted: DataFrame) -> tuple[float, float]:
    """(variational bound on the log likelihood of the documents, their number of tokens).

    The bound is that of ``LocalLDAModel.logLikelihood``, which works through the whole dictionary for
    every document. Here a document costs as much as it has terms.
    """
    topics = lda.topicsMatrix().toArray()  # terms x k
    n, k = topics.shape
    alpha, eta = lda.estimatedDocConcentration().toArray(), 1.0 / k
    log_beta = _digamma(topics) - _digamma(topics.sum(axis=0))
    shared = counted.sparkSession.sparkContext.broadcast(log_beta)

    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            if docs.empty:
                continue
            ids, counts = np.concatenate(docs["ids"].to_list()), np.concatenate(docs["n"].to_list())
            row = np.repeat(np.arange(len(docs)), docs["ids"].map(len))
            # The mixture is gamma scaled to 1, and gamma sums to the prior's sum and the tokens.
            total = alpha.sum() + np.bincount(row, counts, len(docs))
            gamma = np.stack(docs["mixture"].to_list()) * total[:, None]
            log_theta = _digamma(gamma) - _digamma(total)[:, None]
            joint = log_theta[row] + shared.value[ids]
            top = joint.max(axis=1)
            words = counts @ (top + np.log(np.exp(joint - top[:, None]).sum(axis=1)))
            prior = ((alpha - gamma) * log_theta + _log_gamma(gamma) - _log_gamma(alpha)).sum()
            yield pd.DataFrame({"bound": [words + prior + (_log_gamma(alpha.sum()) - _log_gamma(total)).sum()], "tokens": [counts.sum()]})

    parts = F.unwrap_udt("counts")
    docs = lda.transform(counted).select(parts["indices"].alias("ids"), parts["values"].alias("n"), vector_to_array("mixture").alias("mixture"))
    sums = docs.where(F.size("ids") > 0).mapInPandas(bounds, "bound double, tokens double").agg(F.sum("bound"), F.sum("tokens")).first()
    shared.unpersist()
    of_topics = ((eta - topics) * log_beta + _log_gamma(topics) - _log_gamma(np.float64(eta))).sum() + (
        _log_gamma(np.float64(eta * n)) - _log_gamma(topics.sum(axis=0))).sum()
    return float((sums[0] or 0.0) + of_topics), float(sums[1] or 0.0)
