"""Text classifiers as Spark ML pipelines over the tf-idf features of the corpus.

The feature pipeline is built from fitted relational statistics, not re-derived by ML
estimators: the vocabulary (the ``size`` most frequent train terms, bounded) and its smoothed
idf values come from the tall term tables of :mod:`textpulse.operators.features`. They are then
frozen into JVM transformers,

    terms --CountVectorizerModel(vocabulary)--> tf --ElementwiseProduct(idf + 1)--> raw
          --Normalizer(p=2)--> features

so scoring new posts applies the training vocabulary and never refits it, and the whole chain
(features and classifier) is saved and loaded as one ``PipelineModel``. Only the
vocabulary and idf vector pass through the driver; their size is bounded by the vocabulary size.

Class probabilities come back as arrays; predictions are the first position of the largest
probability, so ties go to the alphabetically smallest label (labels are indexed in sorted order).
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    OneVsRest,
    OneVsRestModel,
)
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions import text as tx
from textpulse.operators.forests import SparseForest
from textpulse.operators.metrics import CLASSES
from textpulse.operators.sampling import SEED

MODEL_SEED = int(SEED)
# Spark adds up the results of so few partitions without a shuffle.
FEW_PARTS = 4
# Rows per partition of the input of iterative fits, as long as there are cores for more partitions.
ROWS_PER_PART = 50_000
# Rows that the overlapping fits of one-vs-rest classifiers cache together.
ROWS_OF_OVERLAPPING_FITS = 2_000_000


def packed(train: DataFrame, n: int) -> DataFrame:
    """The ``n`` training rows in few partitions, never more than cores.

    In every iteration of a fit each partition sends sums as large as the model, so partitions beyond
    the cores add to the shuffle and save no time.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    return train.coalesce(min(cores, max(FEW_PARTS, n // ROWS_PER_PART)))


def with_classifier_terms(df: DataFrame, text_col: str, keep: list, out: str = "terms") -> DataFrame:
    """``keep`` columns plus the classifier's terms: accent-folded word tokens and their bigrams.

    Folding is an Arrow-batched Python function, so it is projected first; the token and bigram
    expressions then run on the JVM over that column.
    """
    folded = df.select(*keep, tx.strip_accents(F.col(text_col)).alias("_folded"))
    kept = folded.columns[:-1]
    tokens = folded.select(*kept, tx.word_tokens("_folded").alias("_tokens"))
    return tokens.select(*kept, tx.with_bigrams("_tokens").alias(out))


def tfidf_stages(vocab: DataFrame, n_docs: int, input_col: str = "terms",
                 output_col: str = "features") -> list[Transformer]:
    """Frozen transformers computing L2-normalised ``tf * (ln((1+N)/(1+df)) + 1)``.

    ``vocab`` has (term, term_index, df) with dense indices 0..V-1 (bounded by the vocabulary size).
    """
    rows = vocab.select("term", "term_index", "df").orderBy("term_index").collect()
    terms = [r["term"] for r in rows]
    idf = [math.log((1.0 + n_docs) / (1.0 + r["df"])) + 1.0 for r in rows]
    if not terms:
        raise ValueError("empty vocabulary: no training terms")
    return weighting_stages(terms, idf, input_col, output_col)


def weighting_stages(terms: list[str], idf: list[float], input_col: str = "terms", output_col: str = "features") -> list[Transformer]:
    """Frozen transformers computing the L2-normalised products of term counts and the given weights."""
    return [CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol="_tf"), *scaling_stages(idf, output_col)]


def scaling_stages(idf: Sequence[float], output_col: str) -> list[Transformer]:
    """L2-normalised products of the term counts in ``_tf`` and the given weights."""
    scale = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_raw")
    return [scale, Normalizer(p=2.0, inputCol="_raw", outputCol=output_col)]


def with_label_index(df: DataFrame, classes: tuple[str, ...] = CLASSES, input_col: str = "class_label",
                     output_col: str = "label") -> DataFrame:
    """Rows with a known label, plus its index in sorted class order as a nominal ML column.

    The column carries the full class list as metadata, so every classifier sizes its output for
    all classes even when a class is missing from the training rows, and the fitted pipeline does
    not need a label column when it scores new rows.
    """
    labels = sorted(classes)
    meta = {"ml_attr": {"type": "nominal", "name": output_col, "vals": labels}}
    pos = F.array_position(F.array(*[F.lit(c) for c in labels]), F.col(input_col))
    return df.filter(pos > 0).withColumn(output_col, (pos - 1).cast("double").alias(output_col, metadata=meta))


def logistic_regression(n_train: int, c: float = 1.0, max_iter: int = 1000,
                        family: str = "multinomial") -> LogisticRegression:
    """L2-regularised logistic regression with strength C as in ``C * sum(loss) + ||w||^2 / 2``.

    Spark minimises ``mean(loss) + reg * ||w||^2 / 2``, the same optimum when reg = 1 / (C * n).
    """
    return LogisticRegression(family=family, maxIter=max_iter, regParam=1.0 / (c * max(n_train, 1)),
                              elasticNetParam=0.0, standardization=False, tol=1e-4)


def one_vs_rest(n_train: int, c: float = 1.0, max_iter: int = 500) -> OneVsRest:
    """One binary logistic regression per class (the liblinear-style setting)."""
    return OneVsRest(classifier=logistic_regression(n_train, c, max_iter, family="binomial"), parallelism=4)


def linear_svm(n_train: int, c: float = 1.0, max_iter: int = 50) -> OneVsRest:
    """One hinge-loss linear classifier per class (one-vs-rest), L2 strength as for the regression.

    Every fit caches its own copy of the rows, so fewer fits overlap when there are many rows.
    """
    svc = LinearSVC(maxIter=max_iter, regParam=1.0 / (c * max(n_train, 1)), standardization=False, tol=1e-4)
    overlapping = min(len(CLASSES), max(2, ROWS_OF_OVERLAPPING_FITS // max(n_train, 1)))
    return OneVsRest(classifier=svc, parallelism=overlapping)


def random_forest(n_trees: int = 100, max_depth: int = 10, id_col: str = "tweet_id") -> SparseForest:
    """Random forest whose memory grows with the terms of the texts, not with the vocabulary."""
    return SparseForest(n_trees, max_depth, MODEL_SEED, id_col)


def boosted_trees(rounds: int, parallelism: int, depth: int = 4) -> OneVsRest:
    """Gradient-boosted trees, one series per class. Each round adds a tree that corrects the sum of those before."""
    trees = GBTClassifier(maxIter=rounds, stepSize=0.1, maxDepth=depth, minInstancesPerNode=5, seed=MODEL_SEED)
    return OneVsRest(classifier=trees, parallelism=parallelism)


def naive_bayes() -> NaiveBayes:
    """Multinomial naive Bayes with add-one smoothing (features must be non-negative)."""
    return NaiveBayes(modelType="multinomial", smoothing=1.0)


def softmax_network(n_inputs: int, n_classes: int, epochs: int = 10) -> MultilayerPerceptronClassifier:
    """A single softmax layer from the inputs to the classes (no hidden layer)."""
    return MultilayerPerceptronClassifier(layers=[n_inputs, n_classes], maxIter=epochs, seed=MODEL_SEED,
                                          solver="l-bfgs", blockSize=128)


def fit_text_classifier(train: DataFrame, feature_stages: list[Transformer], estimator,
                        classes: tuple[str, ...] = CLASSES) -> PipelineModel:
    """Fit ``estimator`` on (terms, class_label) rows behind the frozen feature stages."""
    pipeline = Pipeline(stages=[*feature_stages, estimator])
    return pipeline.fit(with_label_index(train, classes))


def probabilities(scored: DataFrame, prob_col: str = "probability") -> Column:
    return vector_to_array(F.col(prob_col))


def labelled_prediction(probs: Column, classes: tuple[str, ...] = CLASSES) -> tuple[Column, Column]:
    """(label, probability) of the first largest probability; labels in sorted order."""
    labels = F.array(*[F.lit(c) for c in sorted(classes)])
    best = F.array_max(probs)
    pos = F.array_position(probs, best)
    return F.element_at(labels, pos.cast("int")), best


def predictions(model: PipelineModel, docs: DataFrame, keep: list[str],
                classes: tuple[str, ...] = CLASSES) -> DataFrame:
    """Score docs: ``keep`` columns, ``probs`` (array, sorted labels), predicted_label, probability."""
    base = model.transform(docs)
    first = base.select(*keep, vector_to_array(base["probability"]).alias("probs"))
    label, p = labelled_prediction(F.col("probs"), classes)
    return first.select(*first.columns, label.alias("predicted_label"), p.alias("probability"))


def boosted_predictions(model: OneVsRestModel, docs: DataFrame, keep: list, classes: tuple[str, ...]) -> DataFrame:
    """``keep`` columns, predicted_label and its probability; the chances of the classes are scaled to a sum of 1."""
    scored = docs
    for i, trees in enumerate(model.models):
        scored = trees.copy().setRawPredictionCol("_raw").setProbabilityCol(f"_chance_{i}").setPredictionCol("_own").transform(scored).drop("_raw", "_own")
    chances = F.array(*[F.get(vector_to_array(F.col(f"_chance_{i}")), F.lit(1)) for i in range(len(model.models))])
    total = F.aggregate("chances", F.lit(0.0), lambda a, b: a + b)
    label, chance = labelled_prediction(F.col("chances"), classes)
    named = scored.select(*keep, chances.alias("chances"))
    return named.select(*named.columns[:-1], label.alias("predicted_label"), (chance / total).alias("probability"))


def mean_probabilities(frames: list[DataFrame], key: str, keep: list[str]) -> DataFrame:
    """Average the ``probs`` arrays of several scored frames with the same rows (joined on key)."""
    base = frames[0].select(key, *keep, F.col("probs").alias("p0"))
    for i, f in enumerate(frames[1:], start=1):
        base = base.join(f.select(key, F.col("probs").alias(f"p{i}")), key)
    total = F.col("p0")
    for i in range(1, len(frames)):
        total = F.zip_with(total, F.col(f"p{i}"), lambda a, b: a + b)
    n = float(len(frames))
    return base.select(key, *keep, F.transform(total, lambda x: x / F.lit(n)).alias("probs"))


def dense_features(col: str) -> Column:
    """An array<double> column as an ML dense vector."""
    return array_to_vector(F.col(col))


def save(spark: SparkSession, model: PipelineModel, path: str) -> bool:
    """Save a model beside ``path`` and rename the folder, so that ``path`` only ever holds a whole model.

    Returns whether this save took the name; False if another run was first.
    """
    part = f"{path}-{uuid.uuid4().hex[:12]}"
    model.write().save(part)
    source, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (part, path))
    files = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return not files.exists(target) and files.rename(source, target)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_path(root: str, name: str, key: str) -> str:
    return os.path.join(root, "textpulse-models", name, key)

