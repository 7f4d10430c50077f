"""Classification metrics as aggregations over (truth, prediction) rows.

Everything reduces first to counts per (group, truth, prediction) — at most groups × classes²
rows — and the metric arithmetic runs on that small table. Macro F1 averages the F1 of every label
present in truth or prediction (0 where undefined); micro F1 equals accuracy for single-label data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The ten humanitarian classes of the labelled corpus.
CLASSES = (
    "caution_and_advice",
    "displaced_people_and_evacuations",
    "infrastructure_and_utility_damage",
    "injured_or_dead_people",
    "missing_or_found_people",
    "not_humanitarian",
    "other_relevant_information",
    "requests_or_urgent_needs",
    "rescue_volunteering_or_donation_effort",
    "sympathy_and_support",
)


def per_class_scores(pairs: DataFrame, group: Sequence[str] = (), truth: str = "true_label",
                     pred: str = "predicted_label") -> DataFrame:
    """(group..., label, tp, n_true, n_pred, precision, recall, f1) for labels in truth ∪ prediction."""
    group = list(group)
    cells = pairs.groupBy(*group, F.col(truth).alias("t"), F.col(pred).alias("p")).agg(F.count(F.lit(1)).alias("c"))
    as_true = cells.select(*group, F.col("t").alias("label"), F.col("c").alias("n_true"),
                           F.lit(0).cast("long").alias("n_pred"),
                           F.when(F.col("t") == F.col("p"), F.col("c")).otherwise(0).alias("tp"))
    as_pred = cells.select(*group, F.col("p").alias("label"), F.lit(0).cast("long").alias("n_true"),
                           F.col("c").alias("n_pred"), F.lit(0).cast("long").alias("tp"))
    per = as_true.unionByName(as_pred).groupBy(*group, "label").agg(
        F.sum("tp").alias("tp"), F.sum("n_true").alias("n_true"), F.sum("n_pred").alias("n_pred"))
    precision = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    recall = F.when(F.col("n_true") > 0, F.col("tp") / F.col("n_true")).otherwise(0.0)
    f1 = F.when(F.col("n_true") + F.col("n_pred") > 0, 2 * F.col("tp") / (F.col("n_true") + F.col("n_pred"))).otherwise(0.0)
    return per.select(*group, "label", "tp", "n_true", "n_pred", precision.alias("precision"),
                      recall.alias("recall"), f1.alias("f1"))


def summary_scores(pairs: DataFrame, group: Sequence[str] = (), truth: str = "true_label",
                   pred: str = "predicted_label") -> DataFrame:
    """(group..., n_pairs, accuracy, f1_macro, f1_micro)."""
    group = list(group)
    per = per_class_scores(pairs, group, truth, pred)
    agg = per.groupBy(*group).agg(F.sum("tp").alias("correct"), F.sum("n_true").alias("n_pairs"),
                                  F.avg("f1").alias("f1_macro"))
    acc = F.col("correct") / F.col("n_pairs")
    return agg.select(*group, "n_pairs", acc.alias("accuracy"), "f1_macro", acc.alias("f1_micro"))


def confusion(pairs: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Counts of every (true, predicted) cell of the class grid, zeros included, with grand-total share."""
    spark = pairs.sparkSession
    grid = spark.createDataFrame([(t, p) for t in classes for p in classes], "true_label string, predicted_label string")
    counts = pairs.groupBy("true_label", "predicted_label").agg(F.count(F.lit(1)).alias("n"))
    out = grid.join(counts, ["true_label", "predicted_label"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return out.withColumn("share", F.when(total > 0, F.col("n") / total).otherwise(0.0))


def precision_recall_points(pairs: DataFrame) -> DataFrame:
    """Per predicted class and each distinct confidence t: tp, fp, precision and recall of
    'predicted c with confidence >= t' against the truth."""
    scored = pairs.filter(F.col("confidence").isNotNull())
    positives = scored.groupBy(F.col("true_label").alias("class_label")).agg(F.count(F.lit(1)).alias("pos"))
    at = scored.groupBy(F.col("predicted_label").alias("class_label"), F.col("confidence").alias("threshold")).agg(
        F.sum(F.when(F.col("true_label") == F.col("predicted_label"), 1).otherwise(0)).alias("tp_at"),
        F.sum(F.when(F.col("true_label") != F.col("predicted_label"), 1).otherwise(0)).alias("fp_at"))
    w = Window.partitionBy("class_label").orderBy(F.col("threshold").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = at.withColumn("tp", F.sum("tp_at").over(w).cast("long")).withColumn("fp", F.sum("fp_at").over(w).cast("long"))
    out = cum.join(positives, "class_label", "left")
    return out.select("class_label", "threshold", "tp", "fp", (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                      F.when(F.col("pos") > 0, F.col("tp") / F.col("pos")).alias("recall"))
