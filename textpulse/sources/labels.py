"""Class labels delivered by scoring runs and human labellers.

The *current* label of a post is its row with the latest ``labelled_at``; ties go to the smallest
``labeller`` and then the smallest ``class_label``. The choice is an order-independent ``min_by``
aggregate, so any batching or repeated delivery of the input gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL_COLUMNS = ("class_label", "confidence", "labeller", "labelled_at")


def latest_label_key() -> Column:
    """Smaller is more current: newest labelled_at, then smallest labeller, class_label, confidence."""
    return F.struct(-F.unix_micros("labelled_at"), F.col("labeller"), F.col("class_label"), F.col("confidence"))


def current_labels(labels: DataFrame, with_count: bool = False) -> DataFrame:
    """One row per post_id with the current label's columns (and the number of label rows)."""
    aggs = [F.min_by(F.struct(*LABEL_COLUMNS), latest_label_key()).alias("cur")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_labels"))
    out = labels.groupBy("post_id").agg(*aggs)
    return out.select("post_id", *[F.col("cur")[c].alias(c) for c in LABEL_COLUMNS],
                      *(["n_labels"] if with_count else []))


def latest_by_labeller(labels: DataFrame, labellers: list[str]) -> DataFrame:
    """Latest row per (labeller, post_id) for the given labellers: (labeller, post_id, class_label, confidence)."""
    key = F.struct(-F.unix_micros("labelled_at"), F.col("class_label"))
    return (
        labels.filter(F.col("labeller").isin(labellers))
        .groupBy("labeller", "post_id")
        .agg(F.min_by(F.struct("class_label", "confidence"), key).alias("cur"))
        .select("labeller", "post_id", F.col("cur.class_label").alias("class_label"),
                F.col("cur.confidence").alias("confidence"))
    )


def truth_prediction_pairs(labels: DataFrame, models: list[str]) -> DataFrame:
    """Posts labelled both by a human and by a model labeller.

    Truth = latest human label; prediction = latest label of each model labeller.
    Columns: labeller, post_id, true_label, predicted_label, confidence.
    """
    latest = latest_by_labeller(labels, ["human", *models])
    truth = latest.filter(F.col("labeller") == "human").select(
        "post_id", F.col("class_label").alias("true_label"))
    pred = latest.filter(F.col("labeller") != "human").select(
        "labeller", "post_id", F.col("class_label").alias("predicted_label"), "confidence")
    return pred.join(truth, "post_id").select(
        "labeller", "post_id", "true_label", "predicted_label", "confidence")
