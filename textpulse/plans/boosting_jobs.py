"""Boosted decision trees for the humanitarian classes, on dense features of the texts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions import text as tx
from textpulse.operators import features as ft
from textpulse.operators import metrics as mt
from textpulse.operators import models as md
from textpulse.plans.model_jobs import ROWS_PER_FIT_PARTITION, saved_or_fit
from textpulse.sources import corpus
from textpulse.sources.tables import new_output_dir, read_table, write_parquet

ROUNDS = 20


def text_vectors(docs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``docs`` with ``features``: the mean word vector of the text, and the number of words that have one."""
    dim = len(vectors.select("vector").first()[0])
    means = ft.mean_embedding(docs.select("tweet_id", tx.word_tokens("tweet_text").alias("tokens")), vectors, dim)
    return docs.join(means, "tweet_id").withColumn("features", F.concat("vector", F.array(F.col("n_known").cast("double")))).drop("vector", "n_known")


def boosted_trees_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees, one series for each class; predicted classes of the test documents.

    The fitted trees are saved. Macro F1 after the first and after the last round is written beside the predictions.
    """
    usable = corpus.usable_rows(read_table(spark, data_dir, "labelled_posts"))
    vectors = read_table(spark, data_dir, "word_vectors")

    def documents(split: str) -> DataFrame:
        docs = usable.where(F.col("split") == split).groupBy("tweet_id").agg(F.min(F.struct("tweet_text", "class_label")).alias("d")).select("tweet_id", "d.*")
        return text_vectors(docs, vectors).select("tweet_id", "class_label", md.dense_features("features").alias("features"))

    folder = new_output_dir(spark, "boosted-trees")
    classes = tuple(r[0] for r in usable.where("split = 'train'").select("class_label").distinct().orderBy("class_label").collect())

    def fit(rounds: int) -> PipelineModel:
        docs = write_parquet(documents("train"), f"{folder}/train_{rounds}")
        # Each round runs many short jobs, so few tasks with many rows each are fastest.
        train = md.with_label_index(docs.coalesce(1 + docs.count() // ROWS_PER_FIT_PARTITION), classes).persist()
        model = Pipeline(stages=[md.boosted_trees(rounds, len(classes))]).fit(train)
        train.unpersist()
        return model

    test, scores = write_parquet(documents("test"), f"{folder}/test"), []
    for rounds in (1, ROUNDS):
        model = saved_or_fit(spark, f"boosted_trees_{rounds}", data_dir, lambda: fit(rounds), ("labelled_posts", "word_vectors"))
        found = md.boosted_predictions(model.stages[0], test, ["tweet_id", F.col("class_label").alias("true_label")], classes)
        found = write_parquet(found, f"{folder}/round_{rounds}")
        scores.append(mt.summary_scores(found).withColumn("round", F.lit(rounds)))
    write_parquet(scores[0].unionByName(scores[1]), f"{folder}/scores")
    return found
