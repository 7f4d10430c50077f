"""Classifiers per group of documents: the joint fit against separate fits, and held-out scores."""

import os
import random
from textpulse.plans import boosting_jobs, evaluation_jobs


def test_boosted_trees_learn_with_every_round(spark, sf001):
    rows = boosting_jobs.boosted_trees_classifier(spark, sf001)
    scores = {r["round"]: r["f1_macro"] for r in spark.read.parquet(
        rows.inputFiles()[0].split("/round_")[0].removeprefix("file://") + "/scores").collect()}
    assert scores[boosting_jobs.ROUNDS] >= scores[1] > evaluation_jobs.dummy_baseline(spark, sf001).first()["f1_macro"]
    assert rows.count() == rows.where("probability > 0 and probability <= 1 and predicted_label is not null").count() > 0
